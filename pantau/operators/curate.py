"""Curation: from landed raw posts to the five curated columns.

Steps, in the order the daily job applies them: parse the post time and its
local date, keep the last written copy per (id, local date), drop retweets
and null texts, keep one language, pick and rename the kept fields, clean
the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config
from ..functions import keywords as kw
from ..functions import payload, text, times
from .ordering import previous_value


def with_post_time(
    df: DataFrame,
    source_col: str = "created_at",
    time_col: str = "post_time",
    date_col: str = "local_date",
    offset_hours: int = config.OFFSET_HOURS,
) -> DataFrame:
    """Add the parsed post time and its local calendar date (both null when unreadable)."""
    return df.withColumn(time_col, times.parse_created_at(source_col)).withColumn(
        date_col, times.offset_date(time_col, offset_hours)
    )


def track_keywords(df: DataFrame, terms=config.KEYWORDS, text_col: str = "full_text") -> DataFrame:
    """Admit posts whose text has a tracked term as a whole token; adds ``terms``."""
    return df.where(F.col(text_col).isNotNull()).withColumn(
        "terms", kw.search_terms_matched(text_col, terms)
    ).where(F.size("terms") > 0)


def is_retweet_or_empty(text_col) -> F.Column:
    """True when a text is null or contains ``rt @`` in any case, anywhere."""
    c = F.col(text_col) if isinstance(text_col, str) else text_col
    return c.isNull() | F.lower(c).contains("rt @")


def drop_retweets(df: DataFrame, text_col: str = "tweet") -> DataFrame:
    """Drop null texts and texts containing ``rt @`` in any case (so ``chart @x`` goes too)."""
    return df.where(~is_retweet_or_empty(text_col))


def filter_language(df: DataFrame, language: str = config.LANGUAGE, lang_col: str = "language") -> DataFrame:
    """Keep one exact, case-sensitive language code."""
    return df.where(F.col(lang_col) == F.lit(language))


def dedup_last_write(
    df: DataFrame, keys=("id", "local_date"), order_col: str = "seq"
) -> DataFrame:
    """Keep the row with the highest ``order_col`` per key; null key parts group together.

    Planned as a window with a group limit, so duplicates within an input
    partition are already dropped before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def drop_consecutive_repeats(
    df: DataFrame,
    partition_col: str = "topic_partition",
    order_col: str = "msg_offset",
    id_col: str = "id",
    bucket_width: int = 1 << 20,
) -> DataFrame:
    """Drop a row whose id equals that of the row just before it in its partition,
    so ``A A B A`` becomes ``A B A``. Rows with a null id should be removed first."""
    with_prev = previous_value(df, partition_col, order_col, id_col, "_prev_id", bucket_width)
    return with_prev.where(~F.col(id_col).eqNullSafe(F.col("_prev_id"))).drop("_prev_id")


def curate_posts(
    raw: DataFrame,
    language: str = config.LANGUAGE,
    edge_chars: str = config.EDGE_CHARS,
    offset_hours: int = config.OFFSET_HOURS,
    extra_cols=(),
) -> DataFrame:
    """Curated rows of raw posts over every local day, with ``local_date``.

    Per (id, local date) the highest-``seq`` copy wins; then null and retweet
    texts and other languages are dropped, and the text is cleaned. Rows with
    an unreadable time keep a null ``created_at`` and ``local_date`` and are
    deduplicated as one day. ``extra_cols`` are raw columns carried from the
    kept copy.
    """
    timed = with_post_time(raw, offset_hours=offset_hours)
    last = dedup_last_write(
        timed.select(
            "seq", "id", "post_time", "local_date",
            F.col("user.screen_name").alias("user_name"),
            F.col("full_text").alias("tweet"),
            F.col("lang").alias("language"),
            *extra_cols,
        )
    )
    kept = filter_language(drop_retweets(last), language)
    return kept.select(
        "id",
        F.col("post_time").alias("created_at"),
        "user_name",
        text.clean_text("tweet", edge_chars).alias("tweet"),
        "language",
        "local_date",
        *extra_cols,
    )


def latest_per_id(df: DataFrame, time_col: str = "created_at") -> DataFrame:
    """One row per id: the latest ``time_col``, nulls last (ties by local date, then tweet)."""
    w = Window.partitionBy("id").orderBy(
        F.col(time_col).desc_nulls_last(), F.col("local_date").desc_nulls_last(), F.col("tweet").asc_nulls_last()
    )
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode topic messages: ``ok``, ``reason`` and the typed post fields.

    Every parsed field is null for a message that is not a UTF-8 JSON object.
    """
    text_col = payload.message_text("value")
    reason = payload.decode_failure("value")
    parsed = F.when(reason.isNull(), payload.parse_post(text_col))
    return (
        messages.withColumn("reason", reason)
        .withColumn("ok", F.col("reason").isNull())
        .withColumn("_p", parsed)
        .select(
            *[c for c in messages.columns if c not in ("value", "msg_key")],
            "ok",
            "reason",
            payload.post_id("_p").alias("id"),
            F.col("_p.created_at").alias("created_at"),
            F.col("_p.user.screen_name").alias("screen_name"),
            F.col("_p.full_text").alias("full_text"),
            F.col("_p.lang").alias("lang"),
            F.col("_p").alias("post"),
            text_col.alias("payload"),
        )
    )
