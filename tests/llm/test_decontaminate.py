"""Benchmark passages in made-up documents, against a search at every position."""

import random
import re
import time

from pyspark.sql import functions as F

from pantau.llm import decontaminate


def tokens(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def by_hand(docs, items, size=10):
    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(1, len(w) - size + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    result = []
    for doc, text in docs:
        w, hit, ids = tokens(text), set(), set()
        for length in {len(x) for x in windows}:
            for i in range(len(w) - length + 1):
                if own := windows.get(tuple(w[i : i + length])):
                    hit.update(range(i, i + length))
                    ids |= own
        if hit:
            result.append((doc, len(hit), sorted(ids)))
    return sorted(result, key=str)


def test_matches_every_occurrence(spark):
    rng = random.Random(3)
    line = lambda n: " ".join(rng.choice(["a", "b", "Éa", "éa", "C9"]) for _ in range(n))
    items = [(i, line(rng.choice([1, 3, 9, 10, 11, 30]) if i > 3 else 25)) for i in range(12)] + [(90, None), (91, " .,"), (92, ""), (3, line(12))]
    docs = [(i, f"{line(rng.randrange(40))}, {rng.choice(items)[1]}-{line(5)}") for i in range(60)]
    docs += [(100, items[0][1].upper()), (100, items[1][1] * 3), (101, None), (102, ""), (None, items[2][1]), (103, items[0][1]), (103, items[0][1])]
    found = decontaminate.contamination(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    got = sorted(((r.doc_id, r.n_hit, r.item_ids) for r in found.collect()), key=str)
    assert got == by_hand(dict.fromkeys(docs), items)


def test_blocks_extra_columns_and_empty_tables(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, passage, "x"), (2, "w1 w2", "y"), (3, None, "z")], "doc_id long, text string, item_ids string")
    items = spark.createDataFrame([(7, passage, 1)], "item_id long, text string, doc_id long")
    assert [r.doc_id for r in decontaminate.decontaminate(docs, items).orderBy("doc_id").collect()] == [2, 3]
    whole = {(r.start, r.end) for r in decontaminate.passages(docs, items, block=4).collect()}
    assert whole == {(i, i + 10) for i in range(21)}
    assert decontaminate.decontaminate(docs, items.limit(0)).count() == 3
    assert decontaminate.decontaminate(docs.limit(0), items).count() == 0


def test_words_hold_every_character_but_ascii_marks(spark):
    # Made-up text: each ASCII character, and the first and last ones of each length in UTF-8.
    marks = [chr(i) for i in range(128)] + ["\x80", "\u07ff", "\u0800", "\ud7ff", "\ue000", "\uffff", "\U00010000", "\U0010ffff"]
    df = spark.createDataFrame([(f"x{c}y",) for c in marks], "text string")
    assert [r.w for r in df.select(decontaminate.words("text").alias("w")).collect()] == [tokens(f"x{c}y") for c in marks]


def test_words_are_found_faster_than_by_excluding_marks(spark):
    df = spark.range(0, 8000, 1, 2).select(F.repeat(F.concat(F.lit("Some words, and ünïcode "), F.col("id")), 40).alias("text")).cache()
    excluding = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

    def seconds(pattern):
        begin = time.perf_counter()
        df.agg(F.sum(F.regexp_count("text", F.lit(pattern)))).collect()
        return time.perf_counter() - begin

    took = {p: min(seconds(p) for _ in range(4)) for p in (excluding, decontaminate.WORD)}
    df.unpersist()
    assert took[decontaminate.WORD] < 0.75 * took[excluding]
