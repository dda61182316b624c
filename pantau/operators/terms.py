"""Word and hashtag rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import keywords as kw
from ..functions import text, times


def _top_per_group(df: DataFrame, group: str, count_col: str, item: str, k: int, rank_col: str = "rank") -> DataFrame:
    """Keep the ``k`` items with the largest count per group, ties by item ascending."""
    w = Window.partitionBy(group).orderBy(F.col(count_col).desc(), F.col(item).asc())
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)


def companions(tweet: str, keywords) -> Column:
    """The distinct tokens of a text that contain none of the keywords."""
    toks = F.array_distinct(text.word_tokens(tweet))
    return F.filter(toks, lambda t: ~F.exists(F.array(*[F.lit(x) for x in keywords]), lambda x: t.contains(x)))


def spike_causes(posts: DataFrame, spikes: DataFrame, keywords=config.KEYWORDS, days: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` terms that gained most among the posts of each spike (``date, keyword``).

    A term's gain is its share of that day's posts on the keyword less its share of those of the
    ``days`` before, rounded to six decimals; only gains count. ``posts`` must be free of repeats.
    """
    kws = config.normalize_keywords(keywords)
    near = spikes.select(
        F.col("date").alias("spike"), "keyword", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("before")
    ).withColumn("date", F.date_sub("spike", F.col("before")))
    dated = posts.where(F.col("created_at").isNotNull()).select(
        times.offset_date("created_at").alias("date"), "user_name", companions("tweet", kws).alias("terms"),
        F.explode(kw.keyword_hits("tweet", kws)).alias("keyword"))
    rows = dated.join(near, ["date", "keyword"]).withColumn("now", F.col("before") == 0)
    # An empty term stands for all posts.
    counted = rows.select("spike", "keyword", "now", "user_name", F.explode(F.concat(F.array(F.lit("")), "terms")).alias("term"))
    counts = counted.groupBy("spike", "keyword", "term").agg(
        F.count_if("now").alias("posts"), F.count_if(~F.col("now")).alias("earlier"),
        F.count_distinct(F.when(F.col("now"), F.col("user_name"))).alias("authors"))
    sizes = counts.where("term = ''").select("spike", "keyword", F.col("posts").alias("all_posts"), F.col("earlier").alias("all_earlier"))
    shares = counts.where("term <> ''").join(sizes, ["spike", "keyword"]).select(
        F.col("spike").alias("date"), "keyword", "term", "posts", "authors", (F.col("posts") / F.col("all_posts")).alias("share"),
        F.coalesce(F.try_divide("earlier", "all_earlier"), F.lit(0.0)).alias("usual_share"))
    gained = shares.withColumn("gain", F.round(F.col("share") - F.col("usual_share"), 6)).where("gain > 0")
    order = Window.partitionBy("date", "keyword").orderBy(F.desc("gain"), "term")
    ranked = gained.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("date", "keyword", "rank", "term", "posts", "authors", "share", "usual_share")


def top_terms_per_keyword(df: DataFrame, keywords=config.KEYWORDS, k: int = 20) -> DataFrame:
    """Per keyword, the ``k`` tokens found in most of the rows mentioning it.

    Tokens containing any keyword are left out; a row counts once per token.
    """
    kws = config.normalize_keywords(keywords)
    d = df.select(F.explode(kw.keyword_hits("tweet", kws)).alias("keyword"), companions("tweet", kws).alias("toks"))
    counts = (
        d.select("keyword", F.explode("toks").alias("term"))
        .groupBy("keyword", "term")
        .agg(F.count(F.lit(1)).alias("posts"))
    )
    return _top_per_group(counts, "keyword", "posts", "term", k).select("keyword", "rank", "term", "posts")


def top_terms(df: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` tokens that occur in most rows, counted once per row.

    Counting is a map-side combined aggregate, so each task holds at most its
    own vocabulary; the top ``k`` is taken without a global sort.
    """
    counts = (
        df.select(F.explode(F.array_distinct(text.word_tokens("tweet"))).alias("term"))
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("posts_est"))
    )
    return counts.orderBy(F.col("posts_est").desc(), F.col("term").asc()).limit(k)


def top_hashtags_daily(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per local date, the ``k`` lower-cased hashtags used by most posts (ties by tag).

    ``posts`` has ``local_date`` and ``entities``; each post counts once per tag.
    """
    tags = posts.where(F.col("local_date").isNotNull()).select(
        "local_date",
        F.explode(
            F.array_distinct(
                F.filter(F.transform("entities.hashtags", lambda h: F.lower(h)), lambda h: h.isNotNull() & (h != ""))
            )
        ).alias("hashtag"),
    )
    counts = tags.groupBy("local_date", "hashtag").agg(F.count(F.lit(1)).alias("posts"))
    return _top_per_group(counts, "local_date", "posts", "hashtag", k).select("local_date", "rank", "hashtag", "posts")
