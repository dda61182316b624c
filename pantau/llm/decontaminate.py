"""Find benchmark passages in documents with a prefix-filtered set join.

An item is cut into windows of ten words, and a window into shingles of five. A
document that contains a window contains all its shingles, so one of them is
enough to look for: the rarest in the documents, which gives the fewest
candidates. Where it occurs, its place in the window fixes where the window
would have to lie; what lies within the document is then compared word by word.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import broadcast_if_small, stage
from ..sources.tables import read_table

WINDOW = 10
SHINGLE = 5
# Letters and digits, and every character beyond ASCII. Naming what belongs to a word
# is several times as fast in Java as excluding what does not.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"


def words(text) -> Column:
    """The words of a text with A-Z in lower case; none for null."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.coalesce(F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def runs(items, size) -> Column:
    """Every run of ``size`` consecutive elements, as arrays; the array must have at least that many."""
    return F.transform(F.sequence(F.lit(1), F.size(items) - size + 1), lambda i: F.slice(items, i, size))


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows of ``item_id, text`` rows: ``passage`` (its words) and ``item_ids`` that have it.

    An item with fewer words than a window, but not none, is one window.
    """
    found = items.select("item_id", words("text").alias("_w"))
    whole = F.when(F.size("_w") > 0, runs(F.col("_w"), F.least(F.size("_w"), F.lit(window))))
    cut = found.select("item_id", F.explode_outer(whole).alias("passage"))
    return cut.where("passage is not null").groupBy("passage").agg(F.collect_set("item_id").alias("item_ids"))


def _occurrences(docs: DataFrame, wanted: DataFrame, length: int, window: int) -> DataFrame:
    """Where shingles of one length occur: ``doc_id, text_key, shingle, at``, and the words around.

    ``wanted`` is small enough to be copied to every task, so documents are not shuffled.
    The outer explode keeps the optimizer from filtering on the hashes first, which
    would cut every text into words once for each of its words.
    """
    around = window - length
    cut = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("_w"))
    hashes = F.transform(F.sequence(F.lit(1), F.size("_w") - length + 1), lambda i: F.xxhash64(F.slice("_w", i, length)))
    hashed = cut.withColumn("_h", F.when(F.size("_w") >= length, hashes))
    placed = hashed.select("doc_id", "text_key", "_w", F.posexplode_outer("_h").alias("at", "shingle"))
    first = F.greatest(F.col("at") - around, F.lit(0))
    return placed.join(F.broadcast(wanted), "shingle").select(
        "doc_id", "text_key", "shingle", "at", first.alias("first"),
        F.slice("_w", first + 1, F.lit(window + around)).alias("words"),
    )


def passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block: int = 500_000) -> DataFrame:
    """Every place in ``docs`` where a window of ``items`` occurs.

    Returns ``doc_id, text_key`` (a hash of the text, since ids may repeat),
    ``start, end`` in words, the end exclusive, and ``item_ids``. Null and empty
    texts have no words and never match. Windows are handled in blocks of about
    ``block``, which bounds what is copied to every task however many items there are.
    """
    every = stage(item_windows(items, window), "windows")
    blocks = max(1, -(-every.count() // block))
    found = None
    for part in range(blocks):
        own = every.where(F.pmod(F.xxhash64("passage"), F.lit(blocks)) == part)
        length = F.least(F.size("passage"), F.lit(SHINGLE))
        hashes = F.transform(runs(F.col("passage"), length), lambda s: F.xxhash64(s))
        shingles = own.select("passage", "item_ids", length.alias("length"), F.posexplode(hashes).alias("offset", "shingle"))
        lengths = [r.length for r in shingles.select("length").distinct().orderBy("length").collect()] or [SHINGLE]
        spots = None
        for n in lengths:
            here = _occurrences(docs, shingles.where(F.col("length") == n).select("shingle").distinct(), n, window)
            spots = here if spots is None else spots.unionByName(here)
        spots = stage(spots, "shingles")
        # The necessary token of each window: its rarest shingle over all documents.
        rarity = spots.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"))
        rarest = shingles.join(rarity, "shingle").groupBy("passage").agg(
            F.min(F.struct("n", "offset", "shingle")).alias("rarest"), F.first("item_ids").alias("item_ids")
        )
        prefix = rarest.select("passage", "item_ids", "rarest.offset", "rarest.shingle")
        start = F.col("at") - F.col("offset")
        matches = (
            spots.join(F.broadcast(prefix), "shingle")
            .where(start >= F.col("first"))
            .where(F.slice("words", start - F.col("first") + 1, F.size("passage")) == F.col("passage"))
            .select("doc_id", "text_key", start.alias("start"), (start + F.size("passage")).alias("end"), "item_ids")
        )
        found = matches if found is None else found.unionByName(matches)
    return found


def covered(spans) -> Column:
    """How many positions lie in at least one of the ``start, end`` spans."""
    zero = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n"))
    step = lambda a, s: F.struct(
        F.greatest(a["upto"], s["end"]).alias("upto"),
        (a["n"] + F.greatest(s["end"] - F.greatest(a["upto"], s["start"]), F.lit(0))).alias("n"),
    )
    return F.aggregate(F.sort_array(spans), zero, step, lambda a: a["n"])


def contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """Contaminated documents: ``doc_id, text_key, n_hit`` (words inside any match) and ``item_ids``, sorted as text."""
    hits = passages(docs, items, window).groupBy("doc_id", "text_key").agg(
        F.collect_set(F.struct("start", "end")).alias("_spans"), F.collect_set("item_ids").alias("_ids")
    )
    ids = F.sort_array(F.transform(F.array_distinct(F.flatten("_ids")), lambda i: i.cast("string")))
    return hits.select("doc_id", "text_key", covered("_spans").alias("n_hit"), ids.alias("item_ids"))


def _same_document(doc_id, text) -> Column:
    return F.col(doc_id).eqNullSafe(F.col("_id")) & (F.xxhash64(text) == F.col("_key"))


def decontaminate(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark passage; all columns stay, whatever their names."""
    found = contamination(docs.select("doc_id", "text"), items).select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    clean = rows.join(broadcast_if_small(found, "contaminated"), _same_document("row.doc_id", "row.text"), "left_anti")
    return clean.select("row.*")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document: words, words hit, and the items they come from."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination(docs, read_table(spark, tables_dir, "benchmark")).withColumnsRenamed({"doc_id": "_id", "text_key": "_key"})
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("n"))
    joined = counted.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key")), "left")
    ids = F.coalesce("item_ids", F.array().cast("array<string>"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id", F.col("n").cast("long").alias("n_words"), hit.alias("n_hit"), F.size(ids).cast("long").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
    )
