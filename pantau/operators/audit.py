"""Audits of the raw lake: what each curation stage removes, lateness, edits, validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import times
from ..functions.keywords import keyword_hits
from .curate import dedup_last_write, is_retweet_or_empty, with_post_time


def curation_funnel(raw: DataFrame, language: str = config.LANGUAGE) -> DataFrame:
    """Per local date (null as its own row): rows landed, unique posts after last-write
    dedup, those that are not retweets or null, and those in the kept language.

    Landed rows are counted map-side per day; the dedup keeps one row per
    (id, local date) with a group limit before the shuffle, so even a post
    landed millions of times reaches one task as a handful of rows.
    """
    timed = with_post_time(raw).select("seq", "id", "local_date", "full_text", "lang")
    landed = timed.groupBy("local_date").agg(F.count(F.lit(1)).alias("landed"))
    kept = ~is_retweet_or_empty("full_text")
    stages = dedup_last_write(timed).groupBy(F.col("local_date").alias("_d")).agg(
        F.count(F.lit(1)).alias("unique_posts"),
        F.count_if(kept).alias("non_retweets"),
        F.count_if(kept & (F.col("lang") == language)).alias("indonesian"),
    )
    return landed.join(stages, landed["local_date"].eqNullSafe(stages["_d"])).select(
        "local_date", "landed", "unique_posts", "non_retweets", "indonesian"
    )


def unique_lake_posts(raw: DataFrame, *cols) -> DataFrame:
    """The last written copy per (id, local date) with ``cols`` carried."""
    timed = with_post_time(raw).select("seq", "id", "local_date", *cols)
    return dedup_last_write(timed)


def language_mix(unique_posts: DataFrame) -> DataFrame:
    """Per local date and source language code: posts and their share of the day."""
    counts = unique_posts.groupBy("local_date", "lang").agg(F.count(F.lit(1)).alias("posts"))
    day = Window.partitionBy("local_date")
    return counts.withColumn("share", (F.col("posts") / F.sum("posts").over(day)).cast("double"))


def retweet_share(unique_posts: DataFrame) -> DataFrame:
    """Per local date: unique posts, those the retweet rule removes, null texts, share."""
    rt = F.coalesce(F.lower("full_text").contains("rt @"), F.lit(False))
    return (
        unique_posts.groupBy("local_date")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.count_if(rt).alias("retweets"),
            F.count_if(F.col("full_text").isNull()).alias("null_text"),
        )
        .withColumn("share", (F.col("retweets") / F.col("posts")).cast("double"))
    )


def late_arrivals(raw: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Per local date: posts, posts first landing after the next day's run window
    closed (local midnight two days on), and the largest landing lag in seconds."""
    timed = with_post_time(raw, offset_hours=offset_hours).where(F.col("post_time").isNotNull())
    first = timed.groupBy("id", "local_date").agg(
        F.min("landed_at").alias("first_landing"),
        F.min_by("post_time", F.struct("landed_at", "seq")).alias("post_time"),
    )
    lag = F.floor((F.unix_micros("first_landing") - F.unix_micros("post_time")) / F.lit(1_000_000)).cast("long")
    deadline = times.local_midnight_utc(F.date_add("local_date", 2), offset_hours)
    return first.groupBy("local_date").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("first_landing") >= deadline).alias("missed"),
        F.max(lag).alias("max_lag_seconds"),
    )


def edited_posts(raw: DataFrame) -> DataFrame:
    """Ids that landed with two or more distinct texts (null counting as one text)."""
    return (
        raw.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            (F.count_distinct("full_text") + F.max(F.col("full_text").isNull().cast("int"))).cast("long").alias("texts"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
        .where(F.col("texts") >= 2)
    )


def validate_posts(raw: DataFrame) -> DataFrame:
    """Rows breaking a rule curation relies on, with the broken rule names in order:
    ``no_text``, ``bad_time``, ``no_author``, ``bad_lang``."""
    checks = [
        ("no_text", F.col("full_text").isNull()),
        ("bad_time", times.parse_created_at("created_at").isNull()),
        ("no_author", F.col("user").isNull() | F.col("user.screen_name").isNull()),
        ("bad_lang", F.col("lang").isNull() | ~F.col("lang").rlike(r"^[a-z]{2,3}\z")),
    ]
    problems = F.filter(F.array(*[F.when(c, F.lit(n)) for n, c in checks]), lambda x: x.isNotNull())
    return raw.select("seq", problems.alias("problems")).where(F.size("problems") > 0)


def author_profiles(raw: DataFrame) -> DataFrame:
    """One row per author account: profile fields from its highest-seq row, row and
    post counts, and its seq range. Hot accounts are combined map-side."""
    a = raw.where(F.col("user").isNotNull() & F.col("user.id").isNotNull())
    prof = F.max_by(
        F.struct(
            F.col("user.screen_name").alias("screen_name"),
            F.col("user.name").alias("name"),
            F.col("user.followers_count").alias("followers_count"),
            F.col("user.verified").alias("verified"),
        ),
        F.col("seq"),
    )
    return a.groupBy(F.col("user.id").alias("user_id")).agg(
        prof.alias("p"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
    ).select("user_id", "p.*", "rows", "posts", "first_seq", "last_seq")


def posting_client(source) -> F.Column:
    """The client name inside a source anchor: text between the first ``>`` and the next ``<``."""
    c = F.col(source) if isinstance(source, str) else source
    pattern = r"^[^>]*>([^<]*)<"
    return F.when(c.rlike(pattern), F.trim(F.regexp_extract(c, pattern, 1)))


def cleaning_keyword_loss(curated: DataFrame, keywords=config.KEYWORDS) -> DataFrame:
    """Per local date and keyword: curated rows that mention it before and after the
    cleaning, and the mentions that the cleaning lost and gained.

    ``curated`` carries the ``full_text`` that each ``tweet`` was cleaned from.
    """
    d = curated.select(
        "local_date", keyword_hits("full_text", keywords).alias("before"), keyword_hits("tweet", keywords).alias("after")
    )
    d = d.withColumn("keyword", F.explode(F.array_union("before", "after")))
    written, counted = (F.array_contains(c, F.col("keyword")) for c in ("before", "after"))
    return d.groupBy("local_date", "keyword").agg(
        F.count_if(written).alias("written"),
        F.count_if(counted).alias("counted"),
        F.count_if(written & ~counted).alias("lost"),
        F.count_if(counted & ~written).alias("gained"),
    )


def posts_to_refetch(copies: DataFrame, damaged: DataFrame) -> DataFrame:
    """Posts without a usable copy, with the reason and how many other posts reply to them.

    ``copies`` has ``id, created_at, full_text, in_reply_to_status_id`` of everything that arrived; a copy is
    usable when it has a text and a readable time. ``damaged`` has the ``id`` that each broken
    message shows. A post is ``incomplete`` if it has copies, ``damaged`` if only broken
    messages show it, and ``missing`` if only replies name it.
    """
    usable = F.col("full_text").isNotNull() & times.parse_created_at("created_at").isNotNull()
    no = F.lit(False)
    facts = copies.select("id", F.lit(True).alias("copy"), usable.alias("usable"), no.alias("shown"), F.lit(0).cast("long").alias("replies"))
    shown = damaged.where("id is not null").select("id", no, no, F.lit(True), F.lit(0).cast("long"))
    links = copies.where("in_reply_to_status_id is not null").select(F.col("in_reply_to_status_id").alias("to"), "id").distinct()
    replies = links.groupBy("to").agg(F.count_if(F.col("id") != F.col("to")).alias("replies")).select("to", no, no, no, "replies")
    posts = facts.union(shown).union(replies).groupBy("id").agg(
        F.bool_or("copy").alias("copy"), F.bool_or("usable").alias("usable"), F.bool_or("shown").alias("shown"), F.sum("replies").alias("replies"))
    reason = F.when(F.col("copy"), "incomplete").when(F.col("shown"), "damaged").otherwise("missing")
    return posts.where(~F.col("usable")).select("id", reason.alias("reason"), "replies")
