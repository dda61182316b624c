import math

import pytest
from pyspark.sql import functions as F

from pantau.llm import mixing


def shares(sizes, weights=(5, 2, 1), most=3.0):
    """Targets by handing the excess on, round by round."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / rest for s in names}
        over = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 1, "b": 5, "é": 1000, None: 20, "Z": 0}, {"a": 10, "b": 10_000}, {"x": 7}, {None: 3, "": 50, "q": 1}, {"a": 0},
])
def test_targets_hand_on_what_is_over_the_cap(spark, sizes):
    rows = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: pytest.approx(r.target) for r in rows} == shares(sizes)


def test_taken_words_come_near_the_target(spark):
    # A source with a third of all rows, copies of one row, null and empty texts and sources.
    rows = [(i, "w " * (i % 37), "big" if i % 3 == 0 else f"s{i % 7}", 1) for i in range(6000)]
    rows += [(7, "same text here", "s1", 1)] * 500 + [(None, None, None, 1)] * 3 + [(i, "", "empty", 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = mixing.copies(docs).toPandas()
    assert len(got) == len(rows)
    assert (got["copies"] <= 3).all() and (got["copies"] >= 0).all()
    for _, own in got.groupby("source", dropna=False):
        expected = own["target"].iloc[0]
        assert math.isclose((own["size"] * own["copies"]).sum(), expected, rel_tol=0.02, abs_tol=40)
    again = mixing.copies(docs.orderBy(F.desc("doc_id"))).toPandas()
    key = ["doc_id", "text_key", "copies"]
    assert got[key].fillna(-1).value_counts().to_dict() == again[key].fillna(-1).value_counts().to_dict()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == got["copies"].sum()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.copies(docs).count() == 0 and mixing.mix(docs).count() == 0
