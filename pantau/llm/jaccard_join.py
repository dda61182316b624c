"""Near-duplicate classes by a chosen-path similarity join on word shingles.

Texts are sets of five-word shingles. A run splits all sets by a sampled shared
token (the shingle that comes first under a random order), splits what is still
large again, and compares all sets within the small buckets that remain. Two sets
as alike as the threshold stay together in a run with a known chance, so runs are
repeated until the chance of missing such a pair is below the target.

Equal word sequences are one set throughout. Buckets that no split makes small,
such as a large family of near copies, are compared in blocks by many tasks, so
every link is counted, while only one row for each text leaves a comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graph import components
from ..session import broadcast_if_small, stage
from ..sources.tables import read_table

SHINGLE = 5
DEPTH = 3  # splits before a bucket counts as unsplittable
SMALL = 64  # sets that are compared without another split
BLOCK = 256  # sets of a large bucket that one task compares with as many others
SKETCH = 64  # sampled tokens of a set; estimates likeness before sets are fetched
MARGIN = 0.2  # how far below the threshold an estimate may lie (over three standard errors)

NOT_WORD = bytes(range(0x30)) + bytes(range(0x3A, 0x61)) + bytes(range(0x7B, 0x80))
SPACES = bytes.maketrans(NOT_WORD, b" " * len(NOT_WORD))
ORDERS = np.random.default_rng(20).integers(1, 1 << 63, SKETCH, dtype=np.uint64) | np.uint64(1)


def words(text: str | None) -> list[bytes]:
    """Letters and digits in lower case, and all beyond ASCII, as words; none for null."""
    return (text or "").encode().lower().translate(SPACES).split()


def shingles(tokens: list[bytes]) -> np.ndarray:
    """Distinct hashes of all runs of five words; a shorter text is one run."""
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens))
    length = min(SHINGLE, len(h))
    mixed = np.zeros(len(h) - length + 1 if length else 0, np.uint64)
    for i in range(length):
        mixed = (mixed ^ h[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key`` (a hash of the text), ``key`` (a 128-bit hash of its word sequence) and ``sketch``;
    the last two are null for a text without words."""

    def sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys, found = [], []
            for text in batch["text"]:
                tokens = words(text)
                keys.append(xxhash.xxh3_128_digest(b" ".join(tokens)) if tokens else None)
                found.append(_sketch(shingles(tokens)) if tokens else None)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "text_key": batch["text_key"], "key": keys, "sketch": found})

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    return rows.mapInPandas(sample, f"doc_id {kind}, text_key long, key binary, sketch array<int>")


def _sketch(hashes: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each random order."""
    least = np.full(SKETCH, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), 4096):
        least = np.minimum(least, (hashes[at : at + 4096, None] * ORDERS).min(0))
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def buckets(sets: DataFrame, runs: int) -> DataFrame:
    """Where each set ends up: ``key, run, bucket, n``, for buckets of ``n`` > 1 sets."""
    token = lambda run, level: F.element_at("sketch", (run * DEPTH + level) % SKETCH + 1)
    path = [F.struct(F.lit(r).alias("run"), *(
        F.xxhash64(F.lit(r), *(token(r, i) for i in range(level + 1))).alias(f"b{level}") for level in range(DEPTH)
    )) for r in range(runs)]
    left = sets.select("key", F.inline(F.array(*path)))
    found = None
    for level in range(DEPTH):
        sizes = left.groupBy(f"b{level}").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        sized = stage(left.join(sizes, f"b{level}"), "paths")
        final = sized if level == DEPTH - 1 else sized.where(F.col("n") <= SMALL)
        final = final.select("key", "run", F.col(f"b{level}").alias("bucket"), "n")
        found = final if found is None else found.unionByName(final)
        left = sized.where(F.col("n") > SMALL).drop("n", f"b{level}")
    return found


def cells(found: DataFrame, sets: DataFrame, runs: int) -> DataFrame:
    """A row for each comparison that a set takes part in, with all that is known of it.

    A bucket within ``BLOCK`` is one cell. A larger one is cut into blocks, with a
    cell for each pair of blocks. ``path`` holds the buckets of all runs: a pair is
    compared only in the first run that brings it together.
    """
    gathered = found.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("run", F.struct("bucket", "n")))).alias("at"))
    path = F.array(*(F.coalesce(F.col("at")[r]["bucket"], F.lit(0)) for r in range(runs)))
    spread = gathered.withColumn("path", path).select("key", "path", F.explode("at").alias("run", "b"))
    blocks = F.ceil(F.col("b.n") / BLOCK).cast("int")
    placed = spread.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("key"), F.col("blocks")).cast("int"))
    cut = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("b.bucket", F.least("block", "other"), F.greatest("block", "other"))
    return cut.select(cell.alias("cell"), "key", "run", "path", "block", (F.col("block") != F.col("other")).alias("across")).join(
        sets.select("key", "copies", "sketch"), "key")


def _grouped(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches sorted by ``cell``, cut so that no cell is divided; a cell has a bounded number of rows."""
    kept = None
    for batch in batches:
        if not len(batch):
            continue
        batch = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
        begin = int(np.searchsorted(batch["cell"].to_numpy(), batch["cell"].iloc[-1]))
        kept = batch.iloc[begin:].reset_index(drop=True)
        if begin:
            yield batch.iloc[:begin]
    if kept is not None:
        yield kept


def _pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row pairs to compare: of one cell, of different blocks if it joins two, and not together in an earlier run."""
    cell, run, block, across = (rows[c].to_numpy() for c in ("cell", "run", "block", "across"))
    path = np.stack(rows["path"].to_numpy())
    earlier = np.arange(path.shape[1]) < run[:, None]
    a = np.arange(len(rows))
    step = 0
    while True:
        step += 1
        a = a[a + step < len(rows)]
        a = a[cell[a] == cell[a + step]]
        if not len(a):
            return
        b = a + step
        fresh = ~((path[a] == path[b]) & (path[a] != 0) & earlier[a]).any(1) & (~across[a] | (block[a] != block[b]))
        yield a[fresh], b[fresh]


def _by_cell(rows: DataFrame, compare: Callable, schema: str) -> DataFrame:
    return rows.repartition("cell").sortWithinPartitions("cell").mapInPandas(compare, schema)


def likely(rows: DataFrame, threshold: float) -> DataFrame:
    """The rows whose sketch is near that of another row of their cell."""
    kept = ["cell", "key", "run", "path", "block", "across", "copies"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _grouped(batches):
            sketch = np.stack(group["sketch"].to_numpy())
            near = np.zeros(len(group), bool)
            for a, b in _pairs(group):
                close = (sketch[a] == sketch[b]).mean(1) >= threshold - MARGIN
                near[a[close]] = near[b[close]] = True
            yield group.loc[near, kept]

    return _by_cell(rows, compare, "cell long, key binary, run int, path array<long>, block int, across boolean, copies long")


def linked(rows: DataFrame, threshold: float) -> DataFrame:
    """Exact comparison of ``hashes``: for each linked row ``key, links`` (texts it is linked to, copies
    counted) and ``root``, one set of those that the links of its cell connect."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _grouped(batches):
            sets = [set(h.tolist()) for h in group["hashes"]]
            size, copies, keys = np.array([len(s) for s in sets]), group["copies"].to_numpy(), group["key"].to_numpy()
            links, root = np.zeros(len(sets), np.int64), list(range(len(sets)))

            def top(i: int) -> int:
                while root[i] != i:
                    root[i] = i = root[root[i]]
                return i

            for a, b in _pairs(group):
                possible = np.minimum(size[a], size[b]) >= threshold * np.maximum(size[a], size[b])
                for i, j in zip(a[possible].tolist(), b[possible].tolist()):
                    common = len(sets[i] & sets[j])
                    if common >= threshold * (size[i] + size[j] - common):
                        links[i] += copies[j]
                        links[j] += copies[i]
                        root[top(i)] = top(j)
            own = np.flatnonzero(links)
            yield pd.DataFrame({"key": keys[own], "links": links[own], "root": [keys[top(i)] for i in own]})

    return _by_cell(rows, compare, "key binary, links long, root binary")


def hashed_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``key, hashes`` of the sets in ``wanted`` (``key, doc_id`` of one document each), from their texts."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            tokens = [words(t) for t in batch["text"]]
            yield pd.DataFrame({
                "key": [xxhash.xxh3_128_digest(b" ".join(t)) for t in tokens], "hashes": [shingles(t).view(np.int64) for t in tokens]})

    ids = broadcast_if_small(wanted.select(F.col("doc_id").alias("_id")).distinct(), "wanted")
    texts = docs.select("doc_id", "text").join(ids, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
    made = texts.select("text").mapInPandas(cut, "key binary, hashes array<long>")
    # Ids may repeat, so only the sets asked for are kept, once each.
    return made.join(wanted.select("key"), "key", "left_semi").dropDuplicates(["key"])


def near_duplicates(docs: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, text_key, class_key, class_id, n_links, class_size``.

    Documents are linked when the Jaccard index of their shingle sets is at least
    ``threshold``; classes are what links connect, named by their smallest
    ``doc_id``. ``n_links`` counts all other documents linked to this one, copies
    included. Where ids repeat, two classes can have one name; ``class_key`` tells them
    apart, as ``text_key``, a hash of the text, does for documents. ``recall`` is the chance to find a pair right at the threshold; closer
    pairs are found more surely, and what is reported is always checked exactly.
    Null texts and those without words are linked to nothing and form a class each.
    """
    runs = math.ceil(math.log(1 - recall) / math.log(1 - threshold**DEPTH))
    read = stage(sketches(docs), "sketches")
    sets = read.where("key is not null").groupBy("key").agg(
        F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch"))
    sets = stage(sets, "sets")
    close = stage(likely(cells(buckets(sets, runs), sets, runs), threshold), "likely")
    wanted = sets.select("key", "doc_id").join(close.select("key").distinct(), "key", "left_semi")
    links = stage(linked(close.join(hashed_sets(docs, wanted), "key"), threshold), "links")
    classes = components(links.select(F.col("key").alias("src"), F.col("root").alias("dst")))
    counted = links.groupBy("key").agg(F.sum("links").alias("links"))
    known = sets.where("copies > 1").select("key").union(counted.select("key")).distinct().join(
        sets.select("key", "copies", "doc_id"), "key").join(counted, "key", "left").join(
        classes.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    named = known.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("copies").alias("class_size"))
    info = known.join(named, "component").select(
        "key", F.xxhash64("component").alias("class_key"), "class_id", "class_size", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return read.select("doc_id", "text_key", "key").join(stage(info, "classes"), "key", "left").select(
        "doc_id", "text_key", F.coalesce("class_key", "text_key").alias("class_key"), F.when(F.col("class_size").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("class_size", F.lit(1)).cast("long").alias("class_size"),
    )


def first_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate class; all its columns stay as they are."""
    found = near_duplicates(docs).where("class_size > 1")
    rows = found.groupBy("class_key", "doc_id", "text_key").agg(F.count(F.lit(1)).alias("n"))
    kept = found.groupBy("class_key").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("_kept"))
    kept = kept.select(F.col("class_key").alias("_class"), "_kept.doc_id", F.col("_kept.text_key").alias("_text")).withColumnRenamed("doc_id", "_doc")
    marked = rows.join(kept, (F.col("class_key") == F.col("_class")) & F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("text_key") == F.col("_text")), "left")
    marked = marked.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("_text").isNotNull().alias("_stays"), (F.col("n") > 1).alias("_again"))
    # The row travels as one column, so that its own columns can have any names.
    whole = docs.select(F.struct(*docs.columns).alias("row"))
    here = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("row.text") == F.col("_key"))
    joined = whole.join(broadcast_if_small(marked.where("not _stays or _again"), "copies"), here, "left")
    single = joined.where("_id is null and _key is null").select("row.*")
    return single.unionByName(joined.where("_stays").dropDuplicates(["_id", "_key"]).select("row.*"))


def document_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates(read_table(spark, tables_dir, "documents")).drop("text_key", "class_key")
