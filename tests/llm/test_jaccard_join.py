import random

from pantau.llm import jaccard_join as jj


def by_hand(docs, threshold=0.8):
    """Links of every pair, classes by walking them."""
    sets = []
    for _, text in docs:
        w = jj.words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    n = len(docs)
    near = {i: [j for j in range(n) if j != i and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j])] for i in range(n)}
    out, seen = {}, set()
    for i in range(n):
        group, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - group
            group |= new
            todo += new
        out[i] = (docs[i][0], min(docs[j][0] for j in group), len(near[i]), len(group))
    return sorted(out.values())


def test_classes_and_links_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jj, "SMALL", 4)  # so that small tables split buckets and compare blocks
    monkeypatch.setattr(jj, "BLOCK", 8)
    rng = random.Random(11)
    word = lambda: f"w{rng.randrange(3000)}"
    docs = []
    for family in (40, 12, 5, 2, 2, 1, 1, 1):
        own = [word() for _ in range(120)]
        for _ in range(family):
            text = list(own)
            for _ in range(rng.randrange(3)):
                text[rng.randrange(120)] = word()
            docs.append(" ".join(text))
    docs += [docs[0]] * 20 + [docs[0].upper() + "!"] + ["", "short text", "Short, text", "a b c d e", "..."]
    docs = list(enumerate(docs))
    got = jj.near_duplicates(spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, key string"), recall=0.999999).drop("text_key", "class_key")
    assert sorted(tuple(r) for r in got.collect()) == by_hand(docs)


def test_repeated_and_missing_ids_and_empty_tables(spark):
    text = " ".join(f"t{i}" for i in range(50))
    rows = [(1, text), (1, "some other words that are quite different here"), (None, None), (None, text + " more"), (2, None), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((tuple(r) for r in jj.near_duplicates(docs).drop("text_key", "class_key").collect()), key=str)
    assert got == sorted([(1, 1, 1, 2), (1, 1, 0, 1), (None, None, 0, 1), (None, 1, 1, 2), (2, 2, 0, 1), (2, 2, 0, 1)], key=str)
    kept = jj.first_of_each_class(docs.union(docs.where("doc_id = 1")))
    assert sorted((tuple(r) for r in kept.collect()), key=str) == sorted([*rows[:3], *rows[4:]], key=str)
    assert jj.near_duplicates(docs.limit(0)).count() == 0
