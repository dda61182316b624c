"""Near-duplicate detection by MinHash signatures and banding (locality-sensitive hashing)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text
from ..session import stage

SET = ["set_a", "set_b"]


def jaccard(a, b) -> F.Column:
    """Exact Jaccard index of two distinct-element arrays."""
    inter = F.size(F.array_intersect(a, b))
    return inter / (F.size(a) + F.size(b) - inter)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def _shingles(words: pa.ListArray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all runs of ``k`` word hashes, list by list, and the list each comes from."""
    size = words.value_lengths().to_numpy()
    flat = words.flatten().to_numpy().view(np.uint64)
    runs = np.maximum(size - (k - 1), 0)
    owner = np.repeat(np.arange(len(words)), runs)
    at = np.arange(len(owner)) + np.repeat((np.cumsum(size) - size) - (np.cumsum(runs) - runs), runs)
    found = np.zeros(len(owner), np.uint64)
    for i in range(k):
        found = _mix(found ^ flat[at + i])
    found = found[np.lexsort((found, owner))]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[fresh], owner[fresh]


def signed(df: DataFrame, bands: int, rows: int, seed: int, k: int = 3) -> DataFrame:
    """``id``, the ``k``-token shingles of ``tweet`` as a set of hashes ``sh``, two hashes that name the set
    (so that different sets do not meet by chance however many there are), and a key for each band of its
    MinHash values. Rows with fewer than ``k`` tokens are dropped."""
    orders = np.random.default_rng(seed).integers(1, 1 << 63, (bands, rows), dtype=np.uint64) | np.uint64(1)
    keys = [f"key_{i}" for i in range(bands)]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sh, owner = _shingles(batch.column("words"), k)
            if not len(sh):
                continue
            begins = np.flatnonzero(np.diff(owner, prepend=-1))
            names = [np.add.reduceat(_mix(sh ^ np.uint64(i)), begins) for i in (1, 2)]
            for band, own in enumerate(orders):
                key = np.full(len(begins), band + 1, np.uint64)
                for order in own:
                    key = _mix(key ^ np.minimum.reduceat(sh * order, begins))
                names.append(key)
            sets = pa.ListArray.from_arrays(pa.array(np.append(begins, len(sh)), pa.int32()), pa.array(sh.view(np.int64)))
            ids = batch.column("id").take(pa.array(owner[begins]))
            yield pa.RecordBatch.from_arrays([ids, sets, *(pa.array(x.view(np.int64)) for x in names)], ["id", "sh", *SET, *keys])

    hashed = df.select("id", F.transform(F.coalesce(text.word_tokens("tweet"), F.array()), lambda t: F.xxhash64(t)).alias("words"))
    kind = df.schema["id"].dataType.simpleString()
    return hashed.mapInArrow(sign, f"id {kind}, sh array<long>, " + ", ".join(f"{c} long" for c in SET + keys))


def near_duplicates(df: DataFrame, threshold: float = 0.8, bands: int = 12, rows: int = 5, seed: int = 7) -> DataFrame:
    """Pairs ``id_a < id_b`` whose shingle sets have Jaccard index >= ``threshold``.

    Rows with identical shingle sets (copy-paste campaigns) are first grouped,
    so banding runs once per distinct set. Each distinct set gets
    ``bands * rows`` MinHash values; sets agreeing on all values of some band
    become candidates (probability ``1 - (1 - J^rows)^bands``, about 0.99 at
    J = 0.8 and 0.03 at J = 0.3). Candidates are deduplicated across bands and
    kept only if their exact Jaccard index passes; then every pair of member
    ids is output, including the pairs inside one group (similarity 1).
    """
    posts = stage(signed(df, bands, rows, seed), "signed")
    members = posts.select("id", *SET)
    keys = [f"key_{i}" for i in range(bands)]
    sets = posts.groupBy(*SET).agg(*(F.min(c).alias(c) for c in keys))
    keyed = sets.select(*SET, F.explode(F.array(*keys)).alias("key"))
    # Most keys belong to one set only; what is left to pair is small.
    shared = keyed.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("n > 1").drop("n")
    shared = stage(shared, "shared")
    side = lambda d, s: d.select(F.struct(*SET).alias(f"k{s}"), *(c for c in d.columns if c not in SET))
    a, b = side(shared, "a"), side(shared, "b")
    cand = a.join(b, "key").where("ka < kb").select("ka", "kb").distinct()
    # One copy of each set that may have a near duplicate.
    compared = posts.select(*SET, "sh").join(shared.select(*SET).distinct(), SET, "left_semi").dropDuplicates(SET)
    scored = (
        cand.join(side(compared, "a").withColumnRenamed("sh", "sa"), "ka")
        .join(side(compared, "b").withColumnRenamed("sh", "sb"), "kb")
        .select("ka", "kb", jaccard("sa", "sb").cast("double").alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )
    across = (
        scored.join(side(members, "a").withColumnRenamed("id", "ia"), "ka")
        .join(side(members, "b").withColumnRenamed("id", "ib"), "kb")
        .select(F.least("ia", "ib").alias("id_a"), F.greatest("ia", "ib").alias("id_b"), "similarity")
    )
    m1, m2 = members.withColumnRenamed("id", "id_a"), members.withColumnRenamed("id", "id_b")
    within = m1.join(m2, SET).where("id_a < id_b").select("id_a", "id_b", F.lit(1.0).alias("similarity"))
    return across.unionByName(within)
