"""Learned scores of made-up texts; the abuse in them is invented for the test."""

import os
import random

import numpy as np
import pytest

from pantau.llm import quality, toxicity

GRAMMAR = toxicity.Grammar({"idiot$": 1.0, "schurk": 0.8})


def test_clauses_under_modifiers():
    total = GRAMMAR.total
    assert total("an Idiot.") == 1.0 and total("der Schurkerei") == 0.8
    assert total("you idiot") > total("idiot") > total("he is not an idiot") > total("she said he is not an idiot") > 0
    assert total("you. kill time") == total("idiotic") == total("") == 0 < total("you I will kill")
    assert total("you idiot. not here. idiot") == pytest.approx(2.5)
    assert total("idiot " * 20_000) == 20_000 and total("a" * 200_000) == 0


def test_a_target_counts_on_either_side():
    assert GRAMMAR.total("idiot, you") == GRAMMAR.total("you idiot") == 1.5
    assert GRAMMAR.total("an idiot, she said") == 1.0


def test_clause_factors_follow_the_labels(spark):
    """In these made-up texts only what is neither denied nor reported is called toxic."""
    rng = random.Random(2)
    frames = [("an idiot", 1, 80), ("you idiot", 1, 80), ("not an idiot", 0, 15), ("she said idiot", 0, 15), ("a fine day", 0, 400), ("you did well", 0, 400)]
    rows = [(f"{' '.join(rng.choices('abcdefgh', k=6))}. {text}", label) for text, label, n in frames for _ in range(n)]
    grammar = toxicity.fit(spark.createDataFrame(rows, "text string, label int"))
    assert all(grammar.factors[s] < toxicity.FACTORS[s] for s in (toxicity.NEGATION, toxicity.REPORT))
    chance = lambda text: grammar.probability(np.array([grammar.total(text)]))[0]
    assert chance("an idiot") > 0.5 > chance("not an idiot") and chance("he said idiot") < 0.5


def test_ordinal_likelihood_and_its_derivatives():
    rng = np.random.default_rng(1)
    value, cuts, label = rng.normal(size=40), np.array([-0.7, 0.2, 1.5]), rng.integers(0, 4, 40)
    chance, pull, push = quality.likelihood(value, cuts, label)
    every = [np.exp(quality.likelihood(value, cuts, np.full(40, g))[0]) for g in range(4)]
    assert np.allclose(np.sum(every, 0), 1)
    step = 1e-6
    assert np.allclose(pull, (quality.likelihood(value + step, cuts, label)[0] - chance) / step, atol=1e-4)
    for k in range(3):
        moved = cuts + step * (np.arange(3) == k)
        assert np.allclose(push[:, k], (quality.likelihood(value, moved, label)[0] - chance) / step, atol=1e-4)


def test_fitted_thresholds_are_the_likeliest(spark):
    """Without anything to tell texts apart, the tails are the shares of the grades."""
    rows = [("same text", g) for g in [0] * 20 + [1] * 30 + [2] * 50]
    model = quality.fit(spark.createDataFrame(rows, "text string, label int"), grades=3, rounds=2000)
    assert model.tails(["same text"])[0] == pytest.approx([0.8, 0.5], abs=0.01)


def held_out_accuracy(spark, query, column, small):
    rows = query(spark, small).where("held_out").toPandas()
    labels = spark.read.parquet(f"{small}/labels.parquet").toPandas().merge(rows, on="doc_id")
    return labels, labels[column]


def test_held_out_documents(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    found, predicted = held_out_accuracy(spark, toxicity.document_toxicity, "predicted", tables)
    toxic = found["toxic"] == 1
    assert predicted[toxic].mean() > 0.8 and predicted[~toxic].mean() < 0.02
    found, selected = held_out_accuracy(spark, quality.document_quality, "selected", tables)
    good = found["quality"] == 1
    assert selected[good].mean() > 0.97 and selected[~good].mean() < 0.15


def test_grades_are_ordered_and_odd_rows_have_one(spark):
    rng = random.Random(0)
    line = lambda g: " ".join(rng.choice(["xx", "yy"] if rng.random() < g / 2 else ["--", "=="]) for _ in range(40))
    sample = spark.createDataFrame([(line(g), g) for g in (0, 1, 2) * 60], "text string, label int")
    model = quality.fit(sample, grades=3)
    assert np.all(np.diff(model.thresholds) >= 0)
    docs = spark.createDataFrame([(line(0), 1), (line(1), 1), (line(2), 1), (None, 1), ("", 1), ("x" * 100_000, 1)], "text string, tails int")
    rows = quality.grade(docs, model).collect()
    assert rows[0].expected_grade < rows[1].expected_grade < rows[2].expected_grade
    assert all(1 >= r.tails[0] >= r.tails[1] >= 0 for r in rows) and rows[3] == rows[4].__class__(*rows[3])
    empty = quality.fit(sample.limit(0), grades=3)
    assert quality.grade(docs.limit(0), empty).count() == 0 and empty.tails(["a"]).shape == (1, 2)


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "a", 5), (None, None, 5)], "doc_id long, text string, toxicity int")
    labels = spark.createDataFrame([(1, None), (None, 1), (9, 1)], "doc_id long, toxic int")
    scored = toxicity.score(docs, toxicity.train_grammar(docs, labels)).collect()
    assert len({r.toxicity for r in scored}) == 1 and 0 <= scored[0].toxicity < 0.5
    assert toxicity.score(docs.limit(0), GRAMMAR).count() == 0
