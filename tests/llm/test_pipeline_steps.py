"""The steps that filter or change whole rows keep every column, whatever its name."""

import pytest

from pantau.llm import credentials, decontaminate, jaccard_join, mixing, toxicity

NAMES = ["_id", "_key", "_rows", "_i", "_found", "_row", "row", "found", "_copy", "_share", "key", "n"]
PASSAGE = " ".join(f"word{i}" for i in range(20))

# Made-up documents: two near copies, one with the passage, one with an invented password, odd ones.
DOCS = [
    (1, " ".join(f"a{i}" for i in range(60)), "x"), (2, " ".join(f"a{i}" for i in range(59)), "x"), (3, f"see {PASSAGE} here", "y"),
    (4, "password=notarealone123 is set", "y"), (5, None, None), (6, "", "y"), (None, "no id", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*row, *(f"{name}{i}" for name in NAMES)) for i, row in enumerate(DOCS)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in NAMES))


def kept(found, docs):
    """Ids of the rows that are left; their other columns must be as they were."""
    assert found.columns == docs.columns
    others = lambda df: {tuple(r) for r in df.drop("text").collect()}
    assert others(found) <= others(docs)
    return sorted({r.doc_id for r in found.collect()}, key=str)


def test_filters_keep_all_columns(docs, spark):
    items = spark.createDataFrame([(9, PASSAGE)], "item_id long, text string")
    assert kept(decontaminate.decontaminate(docs, items), docs) == [1, 2, 4, 5, 6, None]
    assert kept(jaccard_join.first_of_each_class(docs), docs) == [1, 3, 4, 5, 6, None]
    assert 3 in kept(mixing.mix(docs), docs)


def test_secrets_keep_all_columns(docs):
    clean = credentials.redact(docs)
    assert kept(clean, docs) == [1, 2, 3, 4, 5, 6, None]
    assert [r.text for r in clean.where("doc_id = 4").collect()] == ["[secret] is set"]
    found = credentials.credentials(docs)
    assert found.columns == [*docs.columns, "secrets", "links"]
    assert {tuple(r) for r in found.select(docs.columns).collect()} == {tuple(r) for r in docs.collect()}


def test_scores_keep_all_columns(docs):
    scored = toxicity.score(docs, toxicity.Grammar({}))
    assert scored.columns == [*docs.columns, "toxicity"] and scored.count() == len(DOCS)
