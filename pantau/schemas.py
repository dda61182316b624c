"""Schemas of the raw posts, the lake, the topic and the curated table."""

from __future__ import annotations

from pyspark.sql import types as T

USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("followers_count", T.LongType()),
        T.StructField("verified", T.BooleanType()),
    ]
)

ENTITIES = T.StructType(
    [
        T.StructField("hashtags", T.ArrayType(T.StringType())),
        T.StructField("user_mentions", T.ArrayType(T.StringType())),
        T.StructField("urls", T.ArrayType(T.StringType())),
    ]
)

# Fields of a post payload that the pipeline reads; payloads may carry more.
POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("id_str", T.StringType()),
        T.StructField("created_at", T.StringType()),
        T.StructField("user", USER),
        T.StructField("full_text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.LongType()),
        T.StructField("favorite_count", T.LongType()),
        T.StructField("in_reply_to_status_id", T.LongType()),
        T.StructField("is_quote_status", T.BooleanType()),
        T.StructField("source", T.StringType()),
        T.StructField("entities", ENTITIES),
    ]
)

# Landed raw posts: the payload fields plus landing order and time.
RAW_POST = T.StructType(
    [T.StructField("seq", T.LongType()), T.StructField("landed_at", T.TimestampType())]
    + list(POST.fields)
)

# One topic message as a consumer receives it.
FEED_MESSAGE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("msg_key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The lake's line envelope: arrival order, the verbatim payload and its routing fields.
LAKE_LINE = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("payload", T.StringType()),
    ]
)

# The curated post table (and search document) columns.
CURATED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("tweet", T.StringType()),
        T.StructField("language", T.StringType()),
    ]
)

# Tone labels that people gave to a sample of the curated posts.
POST_TONE = T.StructType([T.StructField("post_id", T.LongType()), T.StructField("tone", T.StringType())])

# What the marts need to know of a local day of the history.
DAY_COUNT = T.StructType(
    [
        T.StructField("hour", T.LongType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("total", T.LongType()),
    ]
)

CURATED_COLUMNS = [f.name for f in CURATED.fields]
