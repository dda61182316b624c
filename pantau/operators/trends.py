"""Reports over curated posts: audiences, keyword trends, shares and calendars.

Inputs are curated posts (``id, created_at, user_name, tweet, language``).
Verbatim repeats are collapsed by the caller or with ``marts.collapse_repeats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import text, times
from . import curate, marts


def _kws(keywords):
    return config.normalize_keywords(keywords)


def daily_authors(df: DataFrame, approx_rsd: float | None = None, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Distinct authors and posts per local date (null time or author left out).

    With ``approx_rsd`` the author count is a HyperLogLog++ estimate with that
    relative standard deviation, which needs no shuffle of author names.
    """
    d = df.where(F.col("created_at").isNotNull() & F.col("user_name").isNotNull()).select(
        times.offset_date("created_at", offset_hours).alias("date"), "user_name"
    )
    if approx_rsd is None:
        authors = F.count_distinct("user_name").alias("authors")
    else:
        authors = F.approx_count_distinct("user_name", approx_rsd).alias("authors_est")
    return d.groupBy("date").agg(authors, F.count(F.lit(1)).alias("posts"))


def new_authors_daily(df: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Authors seen for the first time per local date, and the running total of authors."""
    first = (
        df.where(F.col("created_at").isNotNull() & F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(F.min(times.offset_date("created_at", offset_hours)).alias("date"))
    )
    per_day = first.groupBy("date").agg(F.count(F.lit(1)).alias("new_authors"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select(
        "date", "new_authors", F.sum("new_authors").over(running).cast("long").alias("cumulative_authors")
    )


def daily_keyword_series(df: DataFrame, keywords=config.KEYWORDS, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Mentioning rows per (date, keyword) for every date from the first to the last
    date with any row, zeros included (``daily``)."""
    kws = _kws(keywords)
    d = df.where(F.col("created_at").isNotNull()).select(
        times.offset_date("created_at", offset_hours).alias("date"), marts.hits_of(df, kws).alias("hits")
    )
    counts = (
        d.withColumn("keyword", F.explode("hits"))
        .groupBy("date", "keyword")
        .agg(F.count(F.lit(1)).alias("daily"))
    )
    spine = (
        d.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi")).alias("date"))
        .select("date", F.explode(F.array(*[F.lit(k) for k in kws])).alias("keyword"))
    )
    return spine.join(counts, ["date", "keyword"], "left").select(
        "date", "keyword", F.coalesce("daily", F.lit(0)).cast("long").alias("daily")
    )


def rolling_totals(series: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day sums of ``daily`` per keyword (``rolling_7d``)."""
    w = Window.partitionBy("keyword").orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    return series.withColumn("rolling_7d", F.sum("daily").over(w).cast("long"))


def spike_days(series: DataFrame, days: int = 7, min_daily: int = 20, factor: float = 2.0) -> DataFrame:
    """Days whose count is at least ``min_daily`` and above ``factor`` x the mean of the
    ``days`` preceding calendar days; days without a full history are skipped."""
    w = Window.partitionBy("keyword").orderBy(F.unix_date("date")).rangeBetween(-days, -1)
    first = Window.partitionBy("keyword")
    s = series.withColumn("baseline", F.sum("daily").over(w) / F.lit(float(days))).withColumn(
        "_start", F.min("date").over(first)
    )
    return s.where(
        (F.datediff("date", "_start") >= days)
        & (F.col("daily") >= min_daily)
        & (F.col("daily") > F.lit(factor) * F.col("baseline"))
    ).select("date", "keyword", "daily", F.col("baseline").cast("double"))


def keyword_cooccurrence(df: DataFrame, keywords=config.KEYWORDS) -> DataFrame:
    """Rows mentioning both keywords of each unordered pair, one row per pair (zeros kept)."""
    kws = sorted(_kws(keywords))
    pairs = [(a, b) for i, a in enumerate(kws) for b in kws[i + 1 :]]
    wide = df.agg(
        *[
            F.count_if(marts.mentions_of(df, a) & marts.mentions_of(df, b)).alias(f"p{i}")
            for i, (a, b) in enumerate(pairs)
        ]
    )
    stack = ", ".join(f"'{a}', '{b}', p{i}" for i, (a, b) in enumerate(pairs))
    return wide.selectExpr(f"stack({len(pairs)}, {stack}) as (keyword_a, keyword_b, posts)").select(
        "keyword_a", "keyword_b", F.col("posts").cast("long")
    )


def keyword_daily_share(df: DataFrame, keywords=config.KEYWORDS, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per date: posts, and for every keyword its mentioning rows and their share."""
    kws = _kws(keywords)
    wide = (
        df.where(F.col("created_at").isNotNull())
        .groupBy(times.offset_date("created_at", offset_hours).alias("date"))
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.count_if(marts.mentions_of(df, k)).alias(f"m{i}") for i, k in enumerate(kws)],
        )
    )
    stack = ", ".join(f"'{k}', m{i}" for i, k in enumerate(kws))
    return wide.selectExpr("date", "posts", f"stack({len(kws)}, {stack}) as (keyword, mentions)").select(
        "date",
        "keyword",
        "posts",
        F.col("mentions").cast("long"),
        (F.col("mentions") / F.col("posts")).cast("double").alias("share"),
    )


def weekday_hour_matrix(df: DataFrame, keywords=config.KEYWORDS, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Mentioning rows per ISO weekday, local hour and keyword."""
    d = df.where(F.col("created_at").isNotNull()).select(
        times.iso_weekday("created_at", offset_hours).alias("weekday"),
        times.offset_hour("created_at", offset_hours).cast("int").alias("hour"),
        F.explode(marts.hits_of(df, keywords)).alias("keyword"),
    )
    return d.groupBy("weekday", "hour", "keyword").agg(F.count(F.lit(1)).alias("total"))


def hourly_volume_series(df: DataFrame, keywords=config.KEYWORDS) -> DataFrame:
    """Mentioning rows per UTC hour and keyword, for every hour between the first and
    last hour present, zero hours included."""
    kws = _kws(keywords)
    d = df.where(F.col("created_at").isNotNull()).select(
        times.hour_start("created_at").alias("hour_start"), marts.hits_of(df, kws).alias("hits")
    )
    counts = (
        d.withColumn("keyword", F.explode("hits"))
        .groupBy("hour_start", "keyword")
        .agg(F.count(F.lit(1)).alias("total"))
    )
    spine = (
        d.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
        .where(F.col("lo").isNotNull())
        .select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
        .select("hour_start", F.explode(F.array(*[F.lit(k) for k in kws])).alias("keyword"))
    )
    return spine.join(counts, ["hour_start", "keyword"], "left").select(
        "hour_start", "keyword", F.coalesce("total", F.lit(0)).cast("long").alias("total")
    )


def author_keyword_affinity(df: DataFrame, keywords=config.KEYWORDS) -> DataFrame:
    """Per author and keyword: the author's posts, mentions of the keyword and their share.

    One aggregate per author (partial counts absorb hot accounts), then unpivoted.
    """
    kws = _kws(keywords)
    wide = (
        df.where(F.col("user_name").isNotNull())
        .groupBy("user_name")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            *[F.count_if(marts.mentions_of(df, k)).alias(f"m{i}") for i, k in enumerate(kws)],
        )
    )
    stack = ", ".join(f"'{k}', m{i}" for i, k in enumerate(kws))
    return (
        wide.selectExpr("user_name", "posts", f"stack({len(kws)}, {stack}) as (keyword, mentions)")
        .where(F.col("mentions") > 0)
        .select(
            "user_name",
            "keyword",
            "posts",
            F.col("mentions").cast("long"),
            (F.col("mentions") / F.col("posts")).cast("double").alias("share"),
        )
    )


def _length(df: DataFrame):
    """Text length: the precomputed ``len`` column when present, else of ``tweet``."""
    return F.col("len") if "len" in df.columns else F.char_length("tweet")


def length_profile(df: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per local date: posts and min, max, mean and lower median of text length."""
    d = df.where(F.col("created_at").isNotNull() & _length(df).isNotNull()).select(
        times.offset_date("created_at", offset_hours).alias("date"), _length(df).alias("len")
    )
    return d.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.min("len").cast("int").alias("min_len"),
        F.max("len").cast("int").alias("max_len"),
        F.avg("len").cast("double").alias("avg_len"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY len)").cast("int").alias("p50_len"),
    )


def approx_length_quantiles(df: DataFrame, accuracy: int = 10000, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per local date: posts and approximate 50th, 90th and 99th length percentiles
    (rank error at most 1/``accuracy`` of the day's posts)."""
    d = df.where(F.col("created_at").isNotNull() & _length(df).isNotNull()).select(
        times.offset_date("created_at", offset_hours).alias("date"), _length(df).alias("len")
    )
    q = d.groupBy("date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.percentile_approx("len", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return q.select(
        "date",
        "posts",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def load_audit(df: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per local date (null time as one date): rows, distinct rows, distinct ids, repeats."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        copies.groupBy(times.offset_date("created_at", offset_hours).alias("date"))
        .agg(
            F.sum("_copies").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
            F.count_distinct("id").alias("distinct_ids"),
        )
        .withColumn("repeated", F.col("rows") - F.col("distinct_rows"))
    )


def stratified_sample(df: DataFrame, keywords=config.KEYWORDS, k: int = 100, seed: int = 42) -> DataFrame:
    """Up to ``k`` rows per keyword, drawn uniformly without replacement from the rows
    mentioning it. The draw orders rows by a seeded hash of their id, so the same seed
    and input give the same sample; the per-keyword limit runs before the shuffle."""
    d = df.select("id", "tweet", F.explode(marts.hits_of(df, keywords)).alias("keyword"))
    w = Window.partitionBy("keyword").orderBy(F.xxhash64(F.lit(seed), "id"), "id")
    return d.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= k).select("keyword", "id", "tweet")


def weekly_retention(df: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per local week (starting Monday): active authors, those who post again the next
    week, and their share. The last week of the data has no next week and is left out.

    Author-weeks are joined to the author-weeks shifted back by seven days, an
    equi-join on (author, week), so even the busiest author is one row per week.
    """
    d = times.offset_date("created_at", offset_hours)
    weeks = (
        df.where(F.col("created_at").isNotNull() & F.col("user_name").isNotNull())
        .select("user_name", F.date_sub(d, F.weekday(d)).alias("week"))
        .distinct()
    )
    again = weeks.select("user_name", F.date_sub("week", 7).alias("week"))
    flagged = weeks.join(again.withColumn("_again", F.lit(True)), ["user_name", "week"], "left")
    per_week = flagged.groupBy("week").agg(
        F.count(F.lit(1)).alias("authors"), F.count_if(F.col("_again").isNotNull()).alias("retained")
    )
    # One row per calendar week, so the window over all weeks stays small.
    last = F.max("week").over(Window.partitionBy())
    return per_week.withColumn("_last", last).where(F.col("week") < F.col("_last")).select(
        "week", "authors", "retained", (F.col("retained") / F.col("authors")).cast("double").alias("retention")
    )


def keyword_counts_in_zone(df: DataFrame, zone: str) -> DataFrame:
    """Mentioning rows per keyword and calendar date of ``zone`` (an IANA name), with the
    hours that this date has there. The session must be in UTC."""
    dated = df.where(F.col("created_at").isNotNull()).withColumn("date", times.local_date("created_at", zone))
    counts = marts.explode_keywords(dated).groupBy("date", "keyword").agg(F.count(F.lit(1)).alias("total"))
    hours = (times.zone_midnight(F.date_add("date", 1), zone) - times.zone_midnight("date", zone)) / 3600.0
    return counts.withColumn("day_hours", hours).withColumn("per_hour", F.col("total") / F.col("day_hours"))


def keyword_hours_in_zone(df: DataFrame, zone: str) -> DataFrame:
    """Mentioning rows per keyword, date and hour that clocks in ``zone`` (an IANA name) show, and for
    how many minutes they show it. The session must be in UTC."""
    shown = times.local_hour_start("created_at", zone).alias("shown")
    hits = marts.explode_keywords(df.where(F.col("created_at").isNotNull()))
    counts = hits.groupBy(shown, "keyword").agg(F.count(F.lit(1)).alias("total"))
    return counts.select(
        F.to_date("shown").alias("date"), F.hour("shown").alias("hour"), "keyword", "total",
        times.minutes_shown("shown", zone).alias("clock_minutes"))


def tone_shares(df: DataFrame) -> DataFrame:
    """Per local date and keyword: mentioning posts and the shares of positive and negative ones."""
    d = df.withColumn("date", times.offset_date("created_at"))
    return marts.explode_keywords(d).groupBy("date", "keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg((F.col("tone") == "positive").cast("double")).alias("positive_share"),
        F.avg((F.col("tone") == "negative").cast("double")).alias("negative_share"),
    )


def keyword_counts_as_known(raw: DataFrame, days: int = 7, keywords=config.KEYWORDS) -> DataFrame:
    """Keyword counts of each local day as they stood 0 to ``days`` days after it, and as they stand now.

    Each copy of a post becomes known on the day it lands. One aggregation finds
    the post's last copy known by each day, so that a post landed many times
    is combined before the shuffle.
    """
    kws = config.normalize_keywords(keywords)
    tweet = F.when(
        ~curate.is_retweet_or_empty("full_text") & (F.col("lang") == config.LANGUAGE), text.clean_text("full_text")
    )
    copies = curate.with_post_time(raw).where(F.col("local_date").isNotNull()).select(
        "id", "seq", "local_date", tweet.alias("tweet"),
        F.date_diff(times.offset_date("landed_at"), "local_date").alias("known"),
    )
    # The matched keywords as the bits of one number, which an aggregate can hold in place.
    hits = marts.hits_of(copies, kws)
    bits = sum((F.array_contains(hits, k).cast("long") * (1 << i) for i, k in enumerate(kws)), F.lit(0))
    copies = copies.select("id", "seq", "local_date", "known", bits.alias("bits"))
    stages = [F.col("known") <= n for n in range(days + 1)] + [F.lit(True)]
    last = copies.groupBy("local_date", "id").agg(
        *[F.max_by("bits", F.when(seen, F.col("seq"))).alias(f"s{n}") for n, seen in enumerate(stages)]
    )
    totals = last.groupBy("local_date").agg(
        *[
            F.count_if(F.col(f"s{n}").bitwiseAND(1 << i) != 0).alias(f"t{n}_{i}")
            for n in range(days + 2)
            for i in range(len(kws))
        ]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(k).alias("keyword"), F.lit(n).alias("days_after"),
                F.col(f"t{n}_{i}").alias("total"), F.col(f"t{days + 1}_{i}").alias("final"),
            )
            for n in range(days + 1)
            for i, k in enumerate(kws)
        ]
    )
    return totals.select("local_date", F.inline(rows)).withColumn(
        "complete", F.when(F.col("final") > 0, F.col("total") / F.col("final"))
    )
