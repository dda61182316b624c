"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the ``k`` smallest distinct hashes of a text's five-word
shingles. Two of them estimate how alike the texts are, how far one contains the
other, and how many distinct shingles each has. Fingerprints of parts merge into
exactly the fingerprint of the whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .decontaminate import runs, words

SIZE = 64
SHINGLE = 5


def fingerprint(text, size: int = SIZE) -> Column:
    """The ``size`` smallest distinct shingle hashes of a text, rising.

    A text of fewer than five words is one shingle; one without words, null
    included, has an empty fingerprint.
    """
    hashed = lambda w: F.transform(runs(w, F.least(F.size(w), F.lit(SHINGLE))), lambda s: F.xxhash64(s))
    # One pass over the words: the outer transform names them, so they are extracted once.
    hashes = F.flatten(F.transform(F.array(words(text)), lambda w: F.when(F.size(w) > 0, hashed(w)).otherwise(F.array().cast("array<long>"))))
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def merged(a, b, size: int = SIZE) -> Column:
    """The fingerprint of two parts together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def merge_groups(prints: DataFrame, *keys: str, column: str = "fingerprint", size: int = SIZE) -> DataFrame:
    """One merged fingerprint for each group of ``keys``, however many parts it has.

    Only each task's smallest hashes of a group are shuffled. A group whose parts
    are all empty has no row.
    """
    hashes = prints.select(*keys, F.explode_outer(column).alias("_h")).where("_h is not null")
    place = F.dense_rank().over(Window.partitionBy(*keys).orderBy("_h"))
    smallest = hashes.withColumn("_place", place).where(F.col("_place") <= size)
    return smallest.groupBy(*keys).agg(F.sort_array(F.collect_set("_h")).alias(column))


def distinct_shingles(a, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    share = (F.element_at(a, -1).cast("double") + 2.0**63) / 2.0**64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / share)


def resemblance(a, b, size: int = SIZE) -> Column:
    """Estimated Jaccard index of two texts' shingles; 1 for two empty fingerprints."""
    both = merged(a, b, size)
    common = F.size(F.array_intersect(both, F.array_intersect(a, b)))
    return F.when(F.size(both) == 0, 1.0).otherwise(common / F.size(both))


def containment(a, b, size: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too; 1 if the first has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merged(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def as_text(a) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
