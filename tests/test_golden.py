"""End-to-end golden case: fourteen hand-written messages through dedup, curation and marts."""

import datetime as dt

from pyspark.sql import functions as F

from pantau.operators import curate, marts

# Made-up posts for the test: (seq, id, UTC time, author, lang, text).
MESSAGES = [
    (1, 1, "2022-12-28 08:00:00", "ani", "in", "Beli saham https://t.co/a"),
    (2, 2, "2022-12-28 16:59:59", "ani", "in", "REKSADANA aman!"),
    (3, 3, "2022-12-28 17:00:00", "ani", "in", "#Saham & sukuk, saham!"),
    (4, 3, "2022-12-28 17:00:00", "ani", "in", "#Saham & sukuk, saham!"),
    (5, 4, "2022-12-29 03:00:00", "budi", "in", "RT @ani: saham"),
    (6, 5, "2022-12-29 03:10:00", "budi", "in", "Lihat chart @ani saham"),
    (7, 6, "2022-12-29 03:20:00", "budi", "en", "Buy sukuk now"),
    (8, 7, "2022-12-29 03:30:00", "budi", "in", "Beli sukuk"),
    (9, 3, "2022-12-28 17:00:00", "ani", "in", "#Saham & sukuk, saham lagi!"),
    (10, 8, "2022-12-29 17:30:00", "budi", "in", "investasi saham naik"),
    (11, 9, "2022-12-29 04:00:00", "citra", "in", None),
    (12, 10, "2022-12-29 05:00:00", "citra", "in", "reksadana \U0001F600"),
    (13, 11, "2022-12-29 05:30:00", "citra", "in", "Cuan reksadana."),
    (14, 12, "2022-12-30 06:00:00", "dewi", "in", "Jual saham"),
]


def raw_frame(spark):
    rows = []
    for seq, pid, t, user, lang, txt in MESSAGES:
        created = dt.datetime.strptime(t, "%Y-%m-%d %H:%M:%S").strftime("%a %b %d %H:%M:%S +0000 %Y")
        rows.append((seq, pid, str(pid), created, (user,), txt, lang))
    return spark.createDataFrame(
        rows, "seq long, id long, id_str string, created_at string, user struct<screen_name:string>, full_text string, lang string"
    )


def test_golden(spark):
    raw = raw_frame(spark).withColumn("topic_partition", F.lit(0))
    no_repeats = curate.drop_consecutive_repeats(raw, order_col="seq", bucket_width=4)
    assert no_repeats.count() == 13
    timed = curate.with_post_time(no_repeats)
    assert curate.dedup_last_write(timed).count() == 12
    curated = curate.curate_posts(no_repeats)
    rows = {r.id: r.tweet for r in curated.collect()}
    assert rows == {
        1: "Beli saham", 2: "REKSADANA aman", 3: "Saham sukuk saham lagi", 7: "Beli suku",
        8: "vestasi saham na", 10: "reksadana", 11: "Cuan reksadana", 12: "Jual saham",
    }
    assert marts.total_tweet(curated).collect()[0][0] == 8
    per_kw = {r.keyword: r.total for r in marts.total_tweet_per_keyword(curated).collect()}
    assert per_kw == {"saham": 4, "reksadana": 3, "sukuk": 1}
    assert {tuple(r) for r in marts.per_keyword_branches(curated).collect()} == set(per_kw.items())
    ex = [dt.date(2022, 12, 28)]
    daily = {tuple(r) for r in marts.total_tweet_daily_per_keyword(curated, excluded_dates=ex).collect()}
    assert daily == {
        (dt.date(2022, 12, 29), "saham", 1), (dt.date(2022, 12, 29), "reksadana", 2),
        (dt.date(2022, 12, 29), "sukuk", 1), (dt.date(2022, 12, 30), "saham", 2),
    }
    hourly = {tuple(r) for r in marts.total_tweet_hourly_per_keyword(curated, excluded_dates=ex).collect()}
    assert hourly == {(0, "saham", 2), (0, "sukuk", 1), (12, "reksadana", 2), (13, "saham", 1)}
    top = [tuple(r) for r in marts.most_active_user(curated).collect()]
    assert top == [("ani", 3, 1), ("budi", 2, 2), ("citra", 2, 2)]


def test_empty_input(spark):
    empty = raw_frame(spark).limit(0)
    curated = curate.curate_posts(empty)
    assert marts.total_tweet(curated).collect()[0][0] == 0
    assert sorted(tuple(r) for r in marts.total_tweet_per_keyword(curated).collect()) == [
        ("reksadana", 0), ("saham", 0), ("sukuk", 0)
    ]
    assert marts.total_tweet_daily_per_keyword(curated).count() == 0
    assert marts.most_active_user(curated).count() == 0


def test_rank_ties_share_and_gap(spark):
    counts = spark.createDataFrame([("a", 5), ("b", 3), ("c", 3), ("d", 2), (None, 3)], "user_name string, total_tweet long")
    ranked = {r.user_name: r.rank for r in marts.competition_rank(counts).collect()}
    assert ranked == {"a": 1, "b": 2, "c": 2, None: 2, "d": 5}


def test_daily_and_hourly_totals_agree(spark, mid_dir):
    import os

    w = spark.read.parquet(os.path.join(mid_dir, "warehouse_posts.parquet")).distinct()
    daily = marts.total_tweet_daily_per_keyword(w).groupBy("keyword").agg(F.sum("total").alias("t"))
    hourly = marts.total_tweet_hourly_per_keyword(w).groupBy("keyword").agg(F.sum("total").alias("t"))
    assert sorted(map(tuple, daily.collect())) == sorted(map(tuple, hourly.collect()))
    mentions = marts.keyword_mentions(w).groupBy("keyword").count()
    assert sorted(map(tuple, mentions.collect())) == sorted(map(tuple, marts.total_tweet_per_keyword(w).collect()))
