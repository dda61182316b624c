import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pyspark.sql import functions as F

from pantau.llm import class_ngrams as lm


def test_texts_are_split_between_white_space(monkeypatch):
    monkeypatch.setattr(lm, "CHUNK", 12)
    texts = ["", " \x0b", "A b", None, "\x0cÉ\x1cZ\u00a0x\ty\r\n", "a text longer than all the others", "b b "]
    found = []
    for ids, distinct, begins in lm.split(pa.array([None, *texts]).slice(1)):
        found += [b" ".join(distinct[i].as_py() for i in part) for part in np.split(ids, begins[1:])]
    assert found == [b" ".join([*(t or "").encode().lower().split(), b""]) for t in texts]


def test_exchange_separates_two_languages():
    rng = random.Random(4)
    ids = [rng.randrange(10) + 10 * (i // 50 % 2) for i in range(20_000)]
    bigrams = np.zeros((21, 21))
    np.add.at(bigrams, (ids[:-1], ids[1:]), 1)
    found = lm.exchange(bigrams, 20, classes=2)
    assert len(set(found[:10])) == len(set(found[10:20])) == 1 and found[0] != found[10]


def test_words_outside_the_most_frequent_get_the_class_of_their_neighbours(spark):
    """Seldom words with one ending stand in two kinds of places; the classes tell them apart."""
    rng = random.Random(5)
    names = lambda kind: [f"{kind}{i}" for i in range(lm.CLUSTERED // 2)]
    first, second = names("x"), names("y")
    lines = [" ".join(w for _ in range(10) for w in (rng.choice(first), rng.choice(second))) for _ in range(3000)]
    lines += [f"{rng.choice(first)} late{i}zz {rng.choice(first)} {rng.choice(second)} early{i}zz {rng.choice(second)}" for i in range(50) for _ in range(8)]
    model = lm.train(spark.createDataFrame([(t,) for t in lines], "text string"))
    tests = [(0, "x1 late7zz x2 y2"), (1, "x1 early7zz x2 y2"), (2, "x1 y1 early7zz y2"), (3, "x1 y1 late7zz y2")]
    score = {r.doc_id: r.score for r in lm.score(spark.createDataFrame(tests, "doc_id long, text string"), model).collect()}
    assert score[0] > score[1] + 1 and score[2] > score[3] + 1


def test_scores_of_known_and_unknown_words(spark, monkeypatch):
    monkeypatch.setattr(lm, "LEXICON", 30)  # most words take the joined path
    rng = random.Random(7)
    line = lambda n: " ".join(f"{rng.choice('aB')}{int(rng.expovariate(0.05))}" for _ in range(n))
    train = [line(rng.randrange(60)) for _ in range(200)] + [None, "", "é x É"]
    test = [(i, line(40) + " new new") for i in range(30)] + [(5, None), (None, ""), (7, "A1\tb2"), (7, "A1\tb2")]
    model = lm.train(spark.createDataFrame([(t, 1) for t in train], "text string, n int"))
    tokens = lambda t: [w.decode() for w in (t or "").encode().lower().split()] + ["\n"]
    c = Counter(w for t in train for w in tokens(t))
    assert (model.tokens, model.types) == (sum(c.values()), len(c))
    got = lm.score(spark.createDataFrame([(*x, "w") for x in test], "doc_id long, text string, word string"), model).collect()
    by_hand = []
    for i, t in test:
        w = tokens(t)
        by_hand.append((i, len(w), sum(c[x] > 0 for x in w), sum(math.log10((c[x] + 1) / (sum(c.values()) + len(c) + 1)) for x in w)))
    key = lambda r: (str(r[0]), r[1], round(r[3], 6))
    for r, own in zip(sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in got), key=key), sorted(by_hand, key=key), strict=True):
        assert r[:3] == own[:3] and r[3] == pytest.approx(own[3])
    assert all(r.score < 0 for r in got)


def test_probabilities_of_next_words_sum_to_one(spark):
    model = lm.train(spark.createDataFrame([("a b a c zz zy",), ("b a",)], "text string"))
    vocabulary = ["a", "b", "c", "zz", "zy"]
    unknown = {lm.zlib.crc32(bytes([x, y])) % lm.ENDINGS: chr(x) + chr(y) for x in range(97, 122) for y in range(97, 122)}
    rows = lm.score(spark.createDataFrame([(i, f"a {w}") for i, w in enumerate(vocabulary + list(unknown.values()))] + [(-1, "a")], "doc_id long, text string"), model)
    end = model.unit_class[lm.END]
    total = 0.0
    for r in rows.collect():
        word = (vocabulary + list(unknown.values()))[r.doc_id] if r.doc_id >= 0 else None
        unit = model.lexicon[word.encode()][0] if word and word.encode() in model.lexicon else lm.CLUSTERED + lm.zlib.crc32(word.encode()[-2:]) % lm.ENDINGS if word else lm.END
        total += 10 ** (r.score - (model.transitions[model.unit_class[unit], end] if word else 0))
    first = model.transitions[end, model.unit_class[model.lexicon[b"a"][0]]] + math.log10(model.lexicon[b"a"][1]) - model.emissions[model.unit_class[model.lexicon[b"a"][0]]]
    assert total == pytest.approx(10**first, rel=1e-6)


def test_scores_stay_with_their_documents(spark):
    model = lm.train(spark.createDataFrame([(f"w{i % 40} w{i % 7}",) for i in range(400)], "text string"))
    docs = spark.createDataFrame([((1 << 60) + i if i else None, " ".join(["w1"] * i)) for i in range(300)], "doc_id long, text string")
    for rows in (docs, docs.repartition(7), docs.repartition(3).orderBy(F.desc("doc_id"))):
        assert {(r.doc_id, r.n_tokens) for r in lm.score(rows, model).collect()} == {((1 << 60) + i if i else None, i + 1) for i in range(300)}


def test_exchange_finds_the_best_class_for_every_word():
    """No single word can move to another class and make the text likelier."""
    rng = np.random.default_rng(3)
    bigrams = np.zeros((13, 13))
    np.add.at(bigrams, tuple(rng.integers(0, 13, (2, 600))), 1)
    own = lm.exchange(bigrams, 12, classes=3, sweeps=50)

    def likelihood(classes):
        member = np.eye(4)[classes]
        table = member.T @ bigrams @ member
        gain = lambda x: (x * np.log(np.maximum(x, 1))).sum()
        return gain(table) - gain(table.sum(0)) - gain(table.sum(1))

    best = likelihood(own)
    for word in range(12):
        for other in range(3):
            assert likelihood(np.where(np.arange(13) == word, other, own)) <= best + 1e-6


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    model = lm.train(none)
    assert lm.score(none, model).count() == 0
    assert lm.score(spark.createDataFrame([(1, "a b")], none.schema), model).collect()[0].n_known == 0
