"""Exact duplicates by an extendible-hash index kept in shared files.

Every text has a 64-bit key. A directory of ``2 ** depth`` places, one for each
beginning of a key, points to buckets; a bucket that would hold too much is split by
its next bit, and the directory doubles when such a bucket had only one place left.
Each bucket thus owns a range of keys. Its task reads the entries in order of key,
chains texts that share one, and compares their bytes.

Tasks merge the equal texts that they read before anything is shuffled, so a text that
much of the collection repeats reaches its bucket once for each reading task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import read_table

BUCKET = 64 << 20  # bytes of text that a bucket should hold at most
HELD = 32 << 20  # bytes of distinct texts that a reading task merges at a time
OWNERS = 20_000  # tasks that share the buckets, at most
DEEPEST = 20  # bits that the directory can grow to


def entries(docs: DataFrame, key_bits: int = 64) -> DataFrame:
    """The distinct texts that each task finds: ``entry, key, text, text_sha256, size, doc_ids``.

    ``text`` has A-Z in lower case, null counts as empty. ``doc_ids`` is in descending
    order, nulls last. ``key_bits`` below 64 makes more texts share a key.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[bytes, list] = {}
        held = 0
        for batch in batches:
            ids = batch.column("doc_id")
            texts = pc.ascii_lower(pc.fill_null(batch.column("text"), "")).cast(batch_type(batch)).to_pylist()
            for text, doc in zip(texts, ids.to_pylist()):
                own = seen.get(text)
                if own is None:
                    own = seen[text] = []
                    held += len(text)
                own.append(doc)
            if held > HELD:
                yield packed(seen, ids.type)
                seen, held = {}, 0
        if seen:
            yield packed(seen, ids.type)

    def batch_type(batch: pa.RecordBatch) -> pa.DataType:
        return pa.large_binary() if pa.types.is_large_string(batch.column("text").type) else pa.binary()

    def packed(seen: dict[bytes, list], id_type: pa.DataType) -> pa.RecordBatch:
        keys = np.fromiter(map(xxhash.xxh3_64_intdigest, seen), np.uint64, len(seen)) >> np.uint64(64 - key_bits)
        keys <<= np.uint64(64 - key_bits)
        ranked = [sorted(own, key=lambda d: (d is not None, d), reverse=True) if len(own) > 1 else own for own in seen.values()]
        return pa.RecordBatch.from_arrays([
            pa.array(keys.view(np.int64)), pa.array(seen, pa.binary()), pa.array([hashlib.sha256(t).hexdigest() for t in seen]),
            pa.array(map(len, ranked), pa.int64()), pa.array(ranked, pa.list_(id_type)),
        ], ["key", "text", "text_sha256", "size", "doc_ids"])

    found = docs.select("doc_id", "text").mapInArrow(
        merge, f"key long, text binary, text_sha256 string, size long, doc_ids array<{kind}>")
    return found.withColumn("entry", F.monotonically_increasing_id())


def directory(sizes: np.ndarray, bucket: int) -> np.ndarray:
    """The bucket of each beginning of a key, from ``2 ** n`` sizes in order of key.

    Starts with one bucket in one place. Buckets above ``bucket`` are split by their next
    bit for as long as there are bits; what is still too large is left to chaining.
    """
    bits = len(sizes).bit_length() - 1
    upto = np.concatenate([[0], np.cumsum(sizes)])
    depth, places = 0, np.zeros(1, np.int64)  # places hold where their bucket begins, in units of ``sizes``
    local = {0: 0}
    while True:
        full = [b for b, own in local.items() if own < bits and upto[b + (1 << (bits - own))] - upto[b] > bucket]
        if not full:
            break
        if any(local[b] == depth for b in full):
            depth, places = depth + 1, np.repeat(places, 2)
        for b in full:
            local[b] += 1
            half = 1 << (bits - local[b])
            local[b + half] = local[b]
            first, width = b >> (bits - depth), half >> (bits - depth)
            places[first + width : first + 2 * width] = b + half
    return np.unique(np.repeat(places, len(sizes) // len(places)), return_inverse=True)[1]


def build(docs: DataFrame, bucket: int = BUCKET, key_bits: int = 64) -> tuple[DataFrame, DataFrame]:
    """The staged ``entries`` of ``docs`` and the index over them.

    The index has a row for each entry, ``bucket, key, entry, first, keep_id, group_size``.
    ``first`` marks the entry that holds the row to keep, one for every distinct text.
    """
    found = stage(entries(docs, key_bits), "entries")
    top = F.shiftrightunsigned(F.col("key"), 64 - DEEPEST)
    # At most 2 ** DEEPEST sums, whatever the size of the collection.
    sums = found.groupBy(top.alias("top")).agg(F.sum(F.length("text") + 64).alias("bytes")).toArrow()
    sizes = np.zeros(1 << DEEPEST, np.int64)
    sizes[sums["top"].to_numpy()] = sums["bytes"].to_numpy()
    begins = np.flatnonzero(np.diff(directory(sizes, bucket), prepend=-1))  # of each bucket's range of keys
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["bucket", "key", "entry", "first", "keep_id", "group_size"]

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy().view(np.uint64) >> np.uint64(64 - DEEPEST)
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(begins, keys.astype(np.int64), "right") - 1), *batch.columns], ["bucket", *batch.schema.names])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, chain, done, size = None, [], [], 0
        for batch in batches:
            id_type = batch.column("largest").type
            for bucket, key, entry, text, n, largest in zip(*(c.to_pylist() for c in batch.columns)):
                if (bucket, key) != place:
                    done += chain
                    place, chain = (bucket, key), []
                    if size > HELD or len(done) > 50_000:
                        yield rows(done, id_type)
                        done, size = [], 0
                same = next((c for c in chain if c[2] == text), None)
                if same is None:
                    chain.append([bucket, key, text, largest, n, [entry]])
                    size += len(text)
                    continue
                same[4] += n
                if largest is not None and (same[3] is None or largest > same[3]):
                    same[3] = largest
                    same[5].insert(0, entry)
                else:
                    same[5].append(entry)
        if place is not None:
            yield rows(done + chain, id_type)

    def rows(chains: list, id_type: pa.DataType) -> pa.RecordBatch:
        flat = [(b, k, e, not i, keep, n) for b, k, _, keep, n, own in chains for i, e in enumerate(own)]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), id_type, pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*flat), kinds)], names)

    read = found.select("key", "entry", "text", "size", F.col("doc_ids")[0].alias("largest"))
    owned = read.mapInArrow(locate, f"bucket long, key long, entry long, text binary, size long, largest {kind}")
    # Each task owns neighbouring buckets, and so one range of keys.
    owners = min(len(begins), OWNERS)
    owned = owned.repartitionById(owners, F.floor(F.col("bucket") * owners / len(begins)).cast("int"))
    owned = owned.sortWithinPartitions("bucket", "key", "entry")
    index = owned.mapInArrow(compare, f"bucket long, key long, entry long, first boolean, keep_id {kind}, group_size long")
    return found, stage(index, "exact-index")


def exact_groups(docs: DataFrame, bucket: int = BUCKET, key_bits: int = 64) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they agree after A-Z are in lower case; null counts as empty.
    Of equal texts the row with the largest ``doc_id`` is kept, one of them if that id
    repeats; null ids are smaller than all others. No rows give no rows.
    """
    found, index = build(docs, bucket, key_bits)
    joined = found.select("entry", "text_sha256", "doc_ids").join(index.select("entry", "first", "keep_id", "group_size"), "entry")
    return joined.select("first", "keep_id", "group_size", "text_sha256", F.posexplode("doc_ids").alias("at", "doc_id")).select(
        "doc_id", "keep_id", "group_size", (F.col("first") & (F.col("at") == 0)).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts that every document belongs to, and whether it is the one that stays."""
    return exact_groups(read_table(spark, tables_dir, "documents"))
