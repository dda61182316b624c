"""Exact duplicates against grouping in plain Python, with forced key collisions."""

import hashlib
import random
import re

import numpy as np

from pantau.llm import exact_index


def lowered(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def by_hand(docs):
    groups = {}
    for doc, text in docs:
        groups.setdefault(lowered(text), []).append(doc)
    rows = []
    for text, ids in groups.items():
        ids.sort(key=lambda d: (d is not None, d), reverse=True)
        rows += [(d, ids[0], len(ids), not i, hashlib.sha256(text.encode()).hexdigest()) for i, d in enumerate(ids)]
    return sorted(rows, key=str)


def rows_of(found):
    return sorted((tuple(r) for r in found.select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()), key=str)


def test_groups_equal_texts_also_when_keys_collide(spark):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choice("aAbÉé") for _ in range(rng.randrange(5)))) for i in range(400)]
    docs += [(1000, None), (1001, ""), (1002, " "), (None, "a"), (None, None), (None, "only here"), (7, docs[7][1]), (2000, "x" * 300_000), (2001, "X" * 300_000)]
    table = spark.createDataFrame([(d, t, "x", 1) for d, t in docs], "doc_id long, text string, key string, entry int").repartition(5)
    want = by_hand(docs)
    assert rows_of(exact_index.exact_groups(table)) == want
    assert rows_of(exact_index.exact_groups(table, bucket=2000, key_bits=3)) == want


def test_other_ids_and_empty_tables(spark):
    docs = spark.createDataFrame([("b", "T"), ("a", "t"), ("c", "u")], "doc_id string, text string")
    assert rows_of(exact_index.exact_groups(docs)) == by_hand([("b", "T"), ("a", "t"), ("c", "u")])
    assert exact_index.exact_groups(docs.limit(0)).count() == 0


def test_directory_splits_full_buckets_only():
    sizes = np.array([1, 1, 1, 1, 50, 1, 8, 9])
    assert exact_index.directory(sizes, 100).tolist() == [0] * 8
    assert exact_index.directory(sizes, 16).tolist() == [0, 0, 0, 0, 1, 2, 3, 4]
    whole = exact_index.directory(np.full(1 << 12, 3), 24)
    assert np.bincount(whole).tolist() == [8] * 512


def test_index_holds_each_text_once(spark):
    docs = spark.createDataFrame([(i, f"Text {i % 10}") for i in range(200)], "doc_id long, text string").repartition(4)
    entries, index = exact_index.build(docs, bucket=200)
    held = entries.join(index.where("first"), "entry").collect()
    assert sorted(bytes(r.text).decode() for r in held) == [f"text {i}" for i in range(10)]
    assert index.count() == entries.count()
    assert index.select("bucket").distinct().count() > 1
