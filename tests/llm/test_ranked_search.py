"""Ranked search against scoring every document, and against plain SQL."""

import math
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np

from pantau.llm import ranked_search


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m.group().lower(), t) for t in found]


def by_hand(docs, items, top=10):
    vectors = [(doc, Counter(terms(text))) for doc, text in docs]
    vectors = [(doc, v) for doc, v in vectors if v]
    df = Counter(t for _, v in vectors for t in v)
    n_docs, length = len(vectors), sum(v.total() for _, v in vectors)
    asked = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    rows = []
    for item, own in asked.items():
        found = []
        for doc, v in vectors:
            m = 10 + 90 * v.total() * n_docs // length
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * v[t] // (1000 * v[t] + 8 * m))
                for t in own if t in v)
            if score > 0:
                found.append((-score, doc is None, doc))
        rows += [(item, i, doc, -score) for i, (score, _, doc) in enumerate(sorted(found)[:top], 1)]
    return sorted(rows, key=str)


def rows_of(found):
    return sorted((tuple(r) for r in found.select("item_id", "rank", "doc_id", "score").collect()), key=str)


def test_ranks_like_scoring_every_document(spark):
    rng = random.Random(8)
    vocabulary = [f"w{i}é" if i % 5 else f"W{i}" for i in range(300)]
    line = lambda n: " ".join(vocabulary[min(int(rng.expovariate(0.03)), 299)] for _ in range(n))
    docs = [(i, line(rng.randrange(1, 60))) for i in range(1500)]
    docs += [(2000 + i, docs[3][1]) for i in range(200)] + [(1, None), (3000, ""), (3001, "..."), (None, docs[5][1]), ((1 << 60) + 1, docs[5][1]), (3002, line(30_000))]
    items = [(i, f"{line(12)}, {line(3).upper()}") for i in range(40)] + [(50, docs[3][1]), (51, None), (52, "nowhere"), (3, line(4)), (None, docs[9][1])]
    table = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(3)
    queries = spark.createDataFrame(items, "item_id long, text string")
    assert rows_of(ranked_search.search(table, queries)) == by_hand(docs, items)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a c")], "item_id string, text string")
    assert ranked_search.search(docs.limit(0), items).count() == 0
    assert ranked_search.search(docs, items.limit(0)).count() == 0
    assert [r.item_id for r in ranked_search.search(docs, items).collect()] == ["x"]


def test_bounds_leave_most_documents_out():
    rng = np.random.default_rng(4)
    own = [np.unique(rng.integers(0, 4000, 20)) for _ in range(5000)]
    tree = ranked_search.Tree(np.arange(5000), np.full(5000, 100), own, [np.ones(len(t), np.int64) for t in own])
    scored = []
    nodes, tree.nodes = tree.nodes, type("Watched", (list,), {"__getitem__": lambda self, i: (scored.append(i), list.__getitem__(self, i))[1]})(tree.nodes)
    found = tree.search(own[77], np.full(4000, 10), [(1, None)] * 9)
    assert found[0][1] == 77
    leaves = [i for i in scored if not nodes[i].children]
    assert sum(nodes[i].end - nodes[i].first for i in leaves) < 5000


def test_documents_match_sql(spark, small_dir):
    con = duckdb.connect()
    for table in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{small_dir}/{table}.parquet'")
    with open(os.path.join(os.path.dirname(ranked_search.__file__), "ranked_search.sql")) as statement:
        want = con.execute(statement.read()).fetchall()
    assert rows_of(ranked_search.benchmark_neighbours(spark, small_dir)) == sorted(want, key=str)
