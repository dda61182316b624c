"""The five summary marts and the operators they are built from.

Inputs are curated posts (``id, created_at, user_name, tweet, language``).
Rows repeated verbatim, as a day loaded twice leaves them, count once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import keywords as kw
from ..functions import times


def collapse_repeats(df: DataFrame, *derived) -> DataFrame:
    """Rows repeated verbatim once.

    With ``derived`` columns, only ``id`` and those are kept before the
    distinct: copies share an id and all their values, so this is the same
    set of rows while shuffling only the narrow columns a report needs.
    """
    if not derived:
        return df.distinct()
    return df.select(F.col("id"), *derived).distinct()


def exclude_local_dates(df: DataFrame, dates=config.EXCLUDED_DATES, date_col: str = "date") -> DataFrame:
    """Drop rows on the listed local dates, and rows with a null date with them."""
    c = F.col(date_col)
    dates = list(dates)
    cond = c.isNotNull()
    if dates:
        cond = cond & ~c.isin([F.lit(d) for d in dates])
    return df.where(cond)


def hits_of(df: DataFrame, keywords=config.KEYWORDS, text_col: str = "tweet"):
    """The keywords each row mentions: the precomputed ``hits`` column when present
    (see ``with_hits``), else matched on ``text_col``."""
    if "hits" in df.columns:
        return F.col("hits")
    return kw.keyword_hits(text_col, keywords)


def with_hits(keywords=config.KEYWORDS, text_col: str = "tweet"):
    """A ``hits`` column to derive before collapsing repeats, so that only the matched
    keywords, not the text, travel through the shuffle."""
    return kw.keyword_hits(text_col, keywords).alias("hits")


def mentions_of(df: DataFrame, keyword: str, text_col: str = "tweet"):
    """Whether each row mentions ``keyword`` (from ``hits`` when present)."""
    if "hits" in df.columns:
        return F.array_contains("hits", keyword.lower())
    return kw.mentions(text_col, keyword)


def explode_keywords(df: DataFrame, keywords=config.KEYWORDS, text_col: str = "tweet") -> DataFrame:
    """One row per row and keyword it mentions (``keyword`` column); rows without any vanish."""
    return df.withColumn("keyword", F.explode(hits_of(df, keywords, text_col)))


def total_tweet(df: DataFrame) -> DataFrame:
    """The number of rows, whatever their content; 0 on empty input."""
    return df.agg(F.count(F.lit(1)).alias("total_tweet"))


def total_tweet_per_keyword(df: DataFrame, keywords=config.KEYWORDS, text_col: str = "tweet") -> DataFrame:
    """Rows mentioning each keyword, one row per keyword even at zero.

    One scan: a ``count_if`` per keyword in a single aggregate, then unpivoted.
    """
    kws = config.normalize_keywords(keywords)
    wide = df.agg(*[F.count_if(mentions_of(df, k, text_col)).alias(f"k{i}") for i, k in enumerate(kws)])
    stack = ", ".join(f"'{k}', k{i}" for i, k in enumerate(kws))
    return wide.selectExpr(f"stack({len(kws)}, {stack}) as (keyword, total)").select(
        "keyword", F.col("total").cast("long")
    )


def total_tweet_daily_per_keyword(
    df: DataFrame,
    keywords=config.KEYWORDS,
    excluded_dates=config.EXCLUDED_DATES,
    offset_hours: int = config.OFFSET_HOURS,
) -> DataFrame:
    """Mentioning rows per local date and keyword, excluded dates left out."""
    d = df.select(times.offset_date("created_at", offset_hours).alias("date"), hits_of(df, keywords).alias("hits"))
    d = explode_keywords(exclude_local_dates(d, excluded_dates), keywords)
    return d.groupBy("date", "keyword").agg(F.count(F.lit(1)).alias("total"))


def total_tweet_hourly_per_keyword(
    df: DataFrame,
    keywords=config.KEYWORDS,
    excluded_dates=config.EXCLUDED_DATES,
    offset_hours: int = config.OFFSET_HOURS,
) -> DataFrame:
    """Mentioning rows per local hour of day and keyword, pooled over the kept days."""
    d = df.select(
        times.offset_date("created_at", offset_hours).alias("date"),
        times.offset_hour("created_at", offset_hours).alias("hour"),
        hits_of(df, keywords).alias("hits"),
    )
    d = explode_keywords(exclude_local_dates(d, excluded_dates), keywords)
    return d.groupBy("hour", "keyword").agg(F.count(F.lit(1)).alias("total"))


def repeat_posters(df: DataFrame, min_posts: int = config.MIN_POSTS) -> DataFrame:
    """Posts per author (null name is a group), authors with at least ``min_posts``."""
    return (
        df.groupBy("user_name")
        .agg(F.count(F.lit(1)).alias("total_tweet"))
        .where(F.col("total_tweet") >= min_posts)
    )


def competition_rank(counts: DataFrame, count_col: str = "total_tweet", rank_col: str = "rank") -> DataFrame:
    """Competition rank: 1 + the number of rows with a strictly larger count (ties share, gaps follow).

    Computed from the histogram of counts, whose size is the number of
    distinct count values, so no single task sees every author.
    """
    hist = counts.groupBy(count_col).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(count_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select(
        count_col, (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("long").alias(rank_col)
    )
    return counts.join(hist, count_col, "left").select(*counts.columns, rank_col)


def rank_users(counts: DataFrame, count_col: str = "total_tweet") -> DataFrame:
    """Competition rank over a bounded input: ``rank()`` ordered by count descending, as a long."""
    w = Window.orderBy(F.col(count_col).desc())
    return counts.withColumn("rank", F.rank().over(w).cast("long"))


def most_active_user(df: DataFrame, k: int = config.TOP_K, min_posts: int = config.MIN_POSTS) -> DataFrame:
    """The ``k`` busiest repeat authors with competition ranks.

    Ties at the cut are broken by name (nulls last); ranks are taken over the
    kept ``k`` rows, which hold every author with a larger count.
    """
    return busiest(repeat_posters(df, min_posts), k)


def busiest(counts: DataFrame, k: int = config.TOP_K) -> DataFrame:
    """The ``k`` authors with the highest ``total_tweet``, ranked."""
    top = counts.orderBy(F.col("total_tweet").desc(), F.col("user_name").asc_nulls_last()).limit(k)
    return rank_users(top).select("user_name", "total_tweet", "rank")


def repeat_posters_ranked(df: DataFrame, min_posts: int = config.MIN_POSTS) -> DataFrame:
    """The full leaderboard of repeat authors with competition ranks, no limit."""
    return competition_rank(repeat_posters(df, min_posts)).select("user_name", "total_tweet", "rank")


def day_counts(posts: DataFrame) -> DataFrame:
    """Counts of each local date from which all five marts follow: ``hour, keyword, user_name, total, local_date``.

    Posts per author have no keyword, mentions per hour and keyword no author. Rows
    repeated verbatim count once.
    """
    p = collapse_repeats(posts, times.offset_date("created_at").alias("local_date"), times.offset_hour("created_at").alias("hour"),
                         "created_at", "user_name", with_hits())
    none = lambda kind: F.lit(None).cast(kind)
    author = F.struct(none("long").alias("hour"), none("string").alias("keyword"), F.col("user_name").alias("user_name"))
    mention = lambda k: F.struct(F.col("hour").alias("hour"), k.alias("keyword"), none("string").alias("user_name"))
    rows = p.select("local_date", F.inline(F.concat(F.array(author), F.transform("hits", mention))))
    return rows.groupBy("hour", "keyword", "user_name", "local_date").agg(F.count(F.lit(1)).alias("total")).select(
        "hour", "keyword", "user_name", "total", "local_date")


def marts_from_day_counts(counts: DataFrame, keywords=config.KEYWORDS, excluded_dates=config.EXCLUDED_DATES) -> dict[str, DataFrame]:
    """The five marts by name, from ``day_counts`` rows."""
    added = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("total"))), F.lit(0))
    posts, mentions = counts.where("keyword is null"), counts.where("keyword is not null")
    kws = config.normalize_keywords(keywords)
    wide = mentions.agg(*(added(F.col("keyword") == k).alias(k) for k in kws))
    dated = exclude_local_dates(mentions, excluded_dates, "local_date").withColumnRenamed("local_date", "date")
    authors = posts.groupBy("user_name").agg(F.sum("total").alias("total_tweet")).where(F.col("total_tweet") >= config.MIN_POSTS)
    return {
        "total_tweet": posts.agg(added(F.lit(True)).alias("total_tweet")),
        "total_tweet_per_keyword": wide.unpivot([], kws, "keyword", "total"),
        "total_tweet_daily_per_keyword": dated.groupBy("date", "keyword").agg(F.sum("total").alias("total")),
        "total_tweet_hourly_per_keyword": dated.groupBy("hour", "keyword").agg(F.sum("total").alias("total")),
        "most_active_user": busiest(authors),
    }


def union_keyword_branches(branches) -> DataFrame:
    """Stack per-keyword results, keeping duplicates."""
    return reduce(DataFrame.unionByName, branches)


def per_keyword_branches(df: DataFrame, keywords=config.KEYWORDS, text_col: str = "tweet") -> DataFrame:
    """Per-keyword totals written as one filtered count per keyword, stacked (one scan per keyword)."""
    return union_keyword_branches(
        [
            df.where(kw.mentions(text_col, k)).agg(F.count(F.lit(1)).alias("total")).select(
                F.lit(k).alias("keyword"), "total"
            )
            for k in config.normalize_keywords(keywords)
        ]
    )


def keyword_mentions(df: DataFrame, keywords=config.KEYWORDS, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Fact table: one row per (post, keyword mentioned), with local date and hour."""
    return explode_keywords(df, keywords).select(
        "id",
        "keyword",
        times.offset_date("created_at", offset_hours).alias("local_date"),
        times.offset_hour("created_at", offset_hours).alias("local_hour"),
    )
