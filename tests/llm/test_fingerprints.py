import random

import pytest
from pyspark.sql import functions as F

from pantau.llm import fingerprints as fp


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_estimates_against_whole_sets(spark):
    rng = random.Random(5)
    word = lambda: f"w{rng.randrange(500)}"
    pairs = []
    for n in (0, 1, 4, 5, 30, 400, 3000):
        for keep in (0.0, 0.5, 0.9, 1.0):
            a = [word() for _ in range(n)]
            pairs.append((" ".join(a), " ".join(a[: int(n * keep)] + [word() for _ in range(n - int(n * keep))])))
    pairs += [(None, ""), ("", "a b")]
    rows = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": fp.fingerprint("a"), "y": fp.fingerprint("b")})
    got = rows.select("a", "b", "x", "y", fp.resemblance("x", "y").alias("r"), fp.containment("x", "y").alias("c"), fp.distinct_shingles("x").alias("n"))
    for r in got.collect():
        a, b = shingles(r.a), shingles(r.b)
        assert r.r == pytest.approx(len(a & b) / len(a | b) if a | b else 1, abs=0.25)
        assert r.c == pytest.approx(len(a & b) / len(a) if a else 1, abs=0.35)
        assert r.n == pytest.approx(len(a), rel=0.45)
        assert (r.x == r.y) == (a == b) and len(r.x) == min(64, len(a))


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(1)
    parts = [(g, " ".join(f"w{rng.randrange(99)}" for _ in range(80)), "extra") for g in (1, 1, 1, 2, None) for _ in range(9)]
    prints = spark.createDataFrame(parts + [(3, None, "x")], "g long, text string, _h string").withColumn("fingerprint", fp.fingerprint("text"))
    merged = {r.g: r.fingerprint for r in fp.merge_groups(prints, "g").collect()}
    own = {}
    for r in prints.collect():
        own.setdefault(r.g, set()).update(r.fingerprint)
    assert merged == {g: sorted(h)[:64] for g, h in own.items() if h}
    two = prints.limit(1).select(fp.merged(F.array(F.lit(3), F.lit(1)), F.array(F.lit(2), F.lit(3))).alias("m")).collect()[0].m
    assert two == [1, 2, 3]
