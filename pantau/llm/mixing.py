"""Mix document sources to target shares by systematic sampling.

Each source gets a target number of words. Its documents all expect the same
number of copies, target over size; copies are laid end to end, and a document
is taken once for every whole number that its stretch crosses after one random
offset. Documents lie in order of size, so the words taken stay close to the
target, and no document is taken more often than its expectation rounded up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import read_table

WEIGHTS = (5, 2, 1)
STRIPS = 16


def word_count(text) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: float = 3.0) -> DataFrame:
    """Adds ``target`` to ``source, source_size`` rows, one per source.

    Sources in code point order, null last, take ``weights`` in turn and share the
    total size by them. No target exceeds ``max_copies`` times its source's size;
    what is over goes to the others by weight. In order of cap to weight, the
    sources at their cap come first, and the level that the others share follows
    from running sums.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.array(*map(F.lit, weights))[(place % len(weights)).cast("int")].cast("double")
    capped = sizes.withColumn("_w", weight).withColumn("_cap", F.col("source_size") * F.lit(max_copies))
    order = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    heavy = F.sum("_w").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = capped.withColumn("_level", left / heavy).withColumn("_open", F.col("_cap") > F.col("_w") * F.col("_level"))
    shared = F.min(F.when(F.col("_open"), F.struct(F.col("_cap") / F.col("_w"), "_level"))).over(everything)["_level"]
    target = F.when(F.col("_open"), F.col("_w") * shared).otherwise(F.col("_cap"))
    return level.withColumn("target", target).drop("_w", "_cap", "_level", "_open")


def copies(docs: DataFrame, seed: int = 42, weights: tuple[int, ...] = WEIGHTS, max_copies: float = 3.0) -> DataFrame:
    """How often the mix takes each document: ``doc_id, source, size, text_key, source_size, target, copies``.

    One row per input row, repeated rows included. The random offset of a source
    depends on ``seed`` and its name alone, so runs over the same rows agree.
    Running counts come from strips of similar size within a source, whose totals
    are summed first, so no task reads a whole source.
    """
    narrow = stage(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("text").alias("text_key")), "mix")
    rows = narrow.count()
    strips = max(STRIPS, rows // 500_000)
    band = F.floor(8 * F.log2(F.col("size") + 1)).cast("int")
    laid = narrow.withColumns({"_band": band, "_strip": F.pmod(F.xxhash64("doc_id", "text_key", F.lit(seed)), F.lit(strips))})
    totals = laid.groupBy("source", "_band", "_strip").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_words"))
    sizes = totals.groupBy("source").agg(F.sum("_words").alias("source_size"))
    targets = source_targets(sizes, weights, max_copies).withColumn(
        "_expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    )
    earlier = Window.partitionBy("source").orderBy("_band", "_strip").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n", "_words")
    # Offsets are multiples of 2^-20, so that sums with whole numbers of copies stay exact.
    start = F.pmod(F.xxhash64(F.lit(seed), F.coalesce("source", F.lit("\0"))), F.lit(1 << 20)) / F.lit(float(1 << 20))
    limits = targets.select(F.col("source").alias("_source"), "source_size", "target", "_expected", start.alias("_start"))
    plan = offsets.join(limits, F.col("source").eqNullSafe(F.col("_source"))).drop("source")
    plan = plan.withColumnsRenamed({"_band": "_b", "_strip": "_s"})
    rank = F.row_number().over(Window.partitionBy("source", "_band", "_strip").orderBy("size", "doc_id", "text_key"))
    here = [F.col("source").eqNullSafe(F.col("_source")), F.col("_band") == F.col("_b"), F.col("_strip") == F.col("_s")]
    placed = laid.withColumn("_rank", rank).join(plan, here)
    upto = lambda n: F.floor(F.col("_start") + F.col("_expected") * n)
    rank = F.col("_before") + F.col("_rank")
    taken = F.least(upto(rank) - upto(rank - 1), F.ceil("_expected"))
    return placed.select("doc_id", "source", "size", "text_key", "source_size", "target", taken.cast("long").alias("copies"))


def mix(docs: DataFrame, seed: int = 42) -> DataFrame:
    """The mixed collection: each row of ``docs`` as often as the mix takes it, with all its columns.

    Rows that agree in ``doc_id``, ``source`` and ``text`` share their copies as
    evenly as whole numbers allow.
    """
    key = ["doc_id", "source", "text_key"]
    taken = copies(docs, seed).groupBy(*key).agg(F.sum("copies").alias("_copies"), F.count(F.lit(1)).alias("_rows"))
    taken = taken.select(*(F.col(k).alias(f"_{k}") for k in key), "_copies", "_rows").where("_copies > 0")
    # The row travels as one column, so that its own columns can have any names.
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    same = [F.col("row.doc_id").eqNullSafe(F.col("_doc_id")), F.col("row.source").eqNullSafe(F.col("_source")), F.xxhash64("row.text") == F.col("_text_key")]
    joined = rows.join(taken, same)
    alike = Window.partitionBy("_doc_id", "_source", "_text_key").orderBy(F.lit(1))
    # Only repeated rows need a number; the rest take all their copies.
    once = joined.where("_rows = 1").withColumn("_i", F.lit(1))
    repeated = joined.where("_rows > 1").withColumn("_i", F.row_number().over(alike))
    share = F.floor(F.col("_copies") * F.col("_i") / F.col("_rows")) - F.floor(F.col("_copies") * (F.col("_i") - 1) / F.col("_rows"))
    out = once.unionByName(repeated).withColumn("_share", share.cast("int")).where("_share > 0")
    return out.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_share"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from every document, with its source's size and target."""
    mixed = copies(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
