import os
import re

import numpy as np
from pyspark.sql import functions as F

from pantau.functions import times
from pantau.operators import graph, models, similarity
from pantau.plans import lake_reports, warehouse_reports


def _latest(spark, d):
    return graph.latest_copy_per_id(spark.read.parquet(os.path.join(d, "raw_posts.parquet")))


def _edges_python(spark, d):
    edges = {}
    for r in _latest(spark, d).select("user", "entities").collect():
        if r.user is None or r.user.screen_name is None:
            continue
        src = r.user.screen_name.lower()
        mentions = (r.entities.user_mentions if r.entities is not None else None) or []
        for dst in {m.lower() for m in mentions if m}:
            if dst != src:
                edges[(src, dst)] = edges.get((src, dst), 0) + 1
    return edges


def _pagerank_numpy(edges, d=0.85):
    names = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(names)}
    n = len(names)
    w = np.zeros((n, n))
    for (s, t), c in edges.items():
        w[idx[s], idx[t]] = c
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        share = np.divide(r, out, out=np.zeros(n), where=out > 0)
        new = (1 - d) / n + d * (share @ w + dangling / n)
        if np.abs(new - r).max() < 1e-15:
            r = new
            break
        r = new
    return dict(zip(names, r))


def test_pagerank_matches_power_iteration(spark, small_dir):
    want = _pagerank_numpy(_edges_python(spark, small_dir))
    got = {r.screen_name: r.rank for r in lake_reports.mention_graph_pagerank(spark, small_dir).collect()}
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_pagerank_with_dangling_nodes(spark):
    # Made-up graph: a -> b, b -> c, c has no out-edges, d -> c twice.
    edges = spark.createDataFrame([("a", "b", 1.0), ("b", "c", 1.0), ("d", "c", 2.0)], "src string, dst string, w double")
    want = _pagerank_numpy({("a", "b"): 1, ("b", "c"): 1, ("d", "c"): 2})
    got = {r.screen_name: r.rank for r in graph.pagerank(edges).collect()}
    for k, v in want.items():
        assert abs(got[k] - v) < 1e-9


def test_components_match_union_find(spark, small_dir):
    edges = _edges_python(spark, small_dir)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, t in edges:
        a, b = find(s), find(t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    groups = {}
    for n in {n for e in edges for n in e}:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.screen_name: (r.component, r.size) for r in lake_reports.mention_graph_components(spark, small_dir).collect()}
    assert got == want


def test_reply_threads_with_cycle(spark):
    # Made-up reply links: 1 <- 2 <- 3, 1 <- 4, 5 -> missing, 6 <-> 7 cycle, 8 -> 7.
    posts = spark.createDataFrame(
        [(1, None), (2, 1), (3, 2), (4, 1), (5, 99), (6, 7), (7, 6), (8, 7)], "id long, reply_to long"
    )
    got = sorted(tuple(r) for r in graph.reply_threads(posts).collect())
    assert got == [(1, 4, 2)]


def test_reply_threads_match_python(spark, mid_dir):
    latest = _latest(spark, mid_dir).select("id", "in_reply_to_status_id").collect()
    parent = {r.id: r.in_reply_to_status_id for r in latest}
    parent = {k: (v if v in parent else None) for k, v in parent.items()}
    threads = {}
    for pid in parent:
        seen, cur, depth = set(), pid, 0
        while parent[cur] is not None and cur not in seen:
            seen.add(cur)
            cur = parent[cur]
            depth += 1
        if parent[cur] is not None:
            continue
        n, m = threads.get(cur, (0, 0))
        threads[cur] = (n + 1, max(m, depth))
    want = sorted((k, n, m) for k, (n, m) in threads.items() if n > 1)
    got = sorted(tuple(r) for r in lake_reports.reply_thread_sizes(spark, mid_dir).collect())
    assert got == want


def _shingle_sets(rows):
    out = {}
    for pid, tweet in rows:
        toks = [t for t in re.split("[^a-z0-9]+", (tweet or "").lower()) if t]
        if len(toks) >= 3:
            out[pid] = {" ".join(toks[i : i + 3]) for i in range(len(toks) - 2)}
    return out


def test_near_duplicates_recall_and_exact_similarity(spark, small_dir):
    rows = {(r.id, r.tweet) for r in spark.read.parquet(os.path.join(small_dir, "warehouse_posts.parquet")).select("id", "tweet").collect()}
    sets = _shingle_sets(rows)
    ids = sorted(sets)
    target = set()
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                target.add((a, b))
    got = {(r.id_a, r.id_b): r.similarity for r in warehouse_reports.near_duplicate_posts(spark, small_dir).collect()}
    for (a, b), s in got.items():
        assert a < b
        exact = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        assert abs(s - exact) < 1e-12 and s >= 0.7
    if target:
        assert len(target & set(got)) >= 0.95 * len(target)


def test_near_duplicates_on_made_up_templates(spark):
    # Made-up posts: a template with one changed word, and an unrelated text.
    base = "update nilai saham abcd naik dua persen hari ini menurut data bursa efek jakarta sore"
    texts = [(1, base), (2, base.replace("sore", "pagi")), (3, base), (4, "beli sukuk ritel seri baru minggu depan ya")]
    df = spark.createDataFrame(texts, "id long, tweet string")
    got = {(r.id_a, r.id_b) for r in similarity.near_duplicates(df).collect()}
    assert got == {(1, 2), (1, 3), (2, 3)}


def test_language_model_holdout_accuracy(spark, mid_dir):
    latest = _latest(spark, mid_dir).select("seq", "id", "full_text", "lang")
    assert models.holdout_accuracy(models.labelled_posts(latest)) >= 0.95


def test_language_fill_is_deterministic(spark, small_dir):
    a = sorted(tuple(r) for r in lake_reports.language_fill_model(spark, small_dir).collect())
    b = sorted(tuple(r) for r in lake_reports.language_fill_model(spark, small_dir).collect())
    assert a == b
    assert all(p in ("in", "en") and 0.0 <= q <= 1.0 for _, p, q in a)


def test_forecast_backtest_within_a_quarter(spark, mid_dir):
    # At the smallest scales a keyword has a handful of mentions a day, and counting
    # noise alone exceeds the error bar, so the backtest runs on the largest tables.
    big_dir = os.path.join(os.path.dirname(mid_dir), "sf0.1")
    series = warehouse_reports._daily_series(spark, big_dir)
    for r in models.backtest_error(series).collect():
        assert r.abs_error <= 0.25 * r.actual, r
    out = warehouse_reports.keyword_volume_forecast(spark, mid_dir)
    assert out.count() == 21
    assert out.where(F.col("forecast") < 0).count() == 0


def test_approximate_reports_within_bounds(spark, mid_dir):
    exact = {r.date: r.authors for r in warehouse_reports.daily_active_authors(spark, mid_dir).collect()}
    for r in warehouse_reports.approx_daily_active_authors(spark, mid_dir).collect():
        assert abs(r.authors_est - exact[r.date]) <= 0.05 * exact[r.date]
    w = spark.read.parquet(os.path.join(mid_dir, "warehouse_posts.parquet")).distinct()
    lengths = {}
    for r in w.where("created_at IS NOT NULL AND tweet IS NOT NULL").select(
        times.offset_date("created_at").alias("d"), F.length("tweet").alias("n")
    ).collect():
        lengths.setdefault(r.d, []).append(r.n)
    for r in warehouse_reports.approx_text_length_quantiles(spark, mid_dir).collect():
        xs = sorted(lengths[r.date])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            target = q * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n
    rows = {(r.id, r.tweet) for r in w.select("id", "tweet").collect()}
    counts = {}
    for _, t in rows:
        for tok in {x for x in re.split("[^a-z0-9]+", (t or "").lower()) if x}:
            counts[tok] = counts.get(tok, 0) + 1
    got = {r.term: r.posts_est for r in warehouse_reports.approx_top_terms(spark, mid_dir).collect()}
    assert len(got) <= 50
    assert {t for t, c in counts.items() if c >= 0.01 * len(rows)} <= set(got) or len(got) == 50
    for t, c in got.items():
        assert abs(c - counts[t]) <= 0.001 * len(rows)


def test_stratified_sample_is_reproducible(spark, mid_dir):
    a = warehouse_reports.stratified_sample_per_keyword(spark, mid_dir)
    rows = a.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, warehouse_reports.stratified_sample_per_keyword(spark, mid_dir).collect()))
    for r in rows:
        assert r.keyword in (r.tweet or "").lower()
    assert a.groupBy("keyword", "id").count().where("count > 1").count() == 0
    assert {k: n for k, n in a.groupBy("keyword").count().collect()} == {"saham": 100, "reksadana": 100, "sukuk": 100}


def test_components_of_a_long_chain_and_small_graphs(spark):
    names = [f"n{i:03d}" for i in range(500)]
    pairs = list(zip(names[1:], names[:-1])) + [("z1", "z2"), ("z2", "z3"), ("z3", "z1"), ("loop", "loop")]
    got = {r.node: r.component for r in graph.components(spark.createDataFrame(pairs, "src string, dst string")).collect()}
    assert got == {**{n: "n000" for n in names}, "z1": "z1", "z2": "z1", "z3": "z1"}
    assert graph.components(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_near_duplicates_with_words_put_in_front(spark):
    # Shingles keep their hashes wherever they stand in a text.
    base = [" ".join(f"w{i}x{n}" for n in range(60)) for i in range(40)]
    rows = [(2 * i, t) for i, t in enumerate(base)] + [(2 * i + 1, f"new words {t}") for i, t in enumerate(base)]
    df = spark.createDataFrame(rows, "id long, tweet string")
    assert similarity.near_duplicates(df).count() >= 38


def test_near_duplicates_read_every_text_once(spark):
    # Reading and cutting texts is the costly part, so all later steps share one pass.
    read = spark.sparkContext.accumulator(0)

    def seen(tweet):
        read.add(1)
        return tweet

    rows = [(i, f"made up post number {i // 2} about bonds and shares of series {i // 2}") for i in range(20)]
    df = spark.createDataFrame(rows, "id long, tweet string").withColumn("tweet", F.udf(seen, "string")("tweet"))
    assert {(r.id_a, r.id_b) for r in similarity.near_duplicates(df).where("similarity = 1").collect()} == {(i, i + 1) for i in range(0, 20, 2)}
    assert read.value == len(rows)
