"""Streaming reports: each runs its streaming job over the captured topic (or the
raw posts) until everything available is consumed, then reads the result.

Checkpoints and outputs go to a fresh folder below the shared work folder, so
every run starts from the earliest offset; rerunning a job with the same
folder resumes it instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..functions import payload, text, times
from ..operators import curate, marts
from ..session import scratch_path, use_utc
from ..sources import feed, lake, tables, warehouse
from ..streaming import jobs
from . import feed_reports, lake_reports
from . import jobs as batch


def _dataset_glob(tables_dir: str, name: str) -> str:
    """A glob naming one table's Parquet data, whether stored as a file or a folder."""
    return f"{tables_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


LAKE_ROWS = T.StructType(
    [
        T.StructField("msg_offset", T.LongType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("id", T.LongType()),
        T.StructField("payload", T.StringType()),
        T.StructField("local_date", T.DateType()),
    ]
)


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return feed.read_post_stream(spark, "parquet", _dataset_glob(tables_dir, "feed_messages"))


def ingest_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages moved into the date-partitioned raw lake."""
    root = scratch_path(spark, "ingest")
    jobs.ingest_stream(_topic(spark, tables_dir), f"{root}/lake", f"{root}/quarantine", f"{root}/checkpoints")
    landed = jobs.read_output(spark, f"{root}/lake", LAKE_ROWS)
    return landed.select("msg_offset", "topic_partition", "local_date", "id", "payload")


def _first_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each post, from the log of a stream over the whole topic."""
    root = scratch_path(spark, "copies")
    jobs.log_copies(_topic(spark, tables_dir), f"{root}/log", f"{root}/checkpoints")
    return jobs.first_copies(jobs.read_output(spark, f"{root}/log", jobs.COPY))


def _flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message with its repeat flag, from the log of a stream over the whole topic."""
    root = scratch_path(spark, "messages")
    jobs.log_messages(_topic(spark, tables_dir), f"{root}/log", f"{root}/checkpoints")
    return jobs.repeat_flags(jobs.read_output(spark, f"{root}/log", jobs.MESSAGE_RANGE))


def stream_first_copy_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first copy of each post id on the topic."""
    return _first_copies(spark, tables_dir).select("msg_offset", "id")


def stream_curate_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Topic messages curated into the day partitions of a curated table, micro-batch by micro-batch."""
    root = scratch_path(spark, "feed-curation")
    table = f"pantau_warehouse.feed_{root.rsplit('-', 1)[-1]}"
    warehouse.create_curated_table(spark, table, f"{root}/curated")
    jobs.curate_feed(_topic(spark, tables_dir), table, f"{root}/checkpoints")
    return spark.table(table).select(*schemas.CURATED_COLUMNS)


def stream_keyword_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-keyword mention totals over the live topic; every keyword has a row."""
    return marts.total_tweet_per_keyword(jobs.curate_copies(_first_copies(spark, tables_dir)))


def stream_hourly_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-hour tumbling event-time windows of keyword mentions, late rows included."""
    return jobs.windowed_keyword_counts(jobs.curate_copies(_first_copies(spark, tables_dir)), "1 hour")


def stream_daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Jakarta-day tumbling windows (starting 17:00 UTC) of keyword mentions."""
    curated = jobs.curate_copies(_first_copies(spark, tables_dir))
    counts = jobs.windowed_keyword_counts(curated, "1 day", "17 hours")
    return counts.select(times.offset_date("window_start").alias("date"), "keyword", "total")


def stream_author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session windows of author activity: posts at most 30 minutes apart."""
    return jobs.author_sessions(_first_copies(spark, tables_dir))


def stream_unanswered_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions about the instruments on the live topic that nobody answered within a day."""
    root = scratch_path(spark, "arrivals")
    jobs.log_latest_arrival(_topic(spark, tables_dir), f"{root}/log", f"{root}/checkpoints")
    latest = jobs.read_output(spark, f"{root}/log", T.StructType([jobs.COPY["arrival_ts"]]))
    return jobs.unanswered_questions(_first_copies(spark, tables_dir), latest)


def stream_consecutive_repeat_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The poller's skip-the-same-post rule over the live topic, in offset order per partition."""
    return _flags(spark, tables_dir).where("ok AND id IS NOT NULL AND NOT is_repeat").select("msg_offset", "id")


def stream_feed_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour: messages, undecodable ones, ones without time, repeats."""
    return jobs.feed_health(_flags(spark, tables_dir))


def stream_lake_to_curated_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts curated incrementally into their day partitions as they land."""
    use_utc(spark)
    root = scratch_path(spark, "lake-curation")
    raw = spark.readStream.schema(schemas.RAW_POST).parquet(_dataset_glob(tables_dir, "raw_posts"))
    table = f"pantau_warehouse.streamed_{root.rsplit('-', 1)[-1]}"
    warehouse.create_curated_table(spark, table, f"{root}/curated")
    jobs.lake_to_curated(raw, f"{root}/lake", table, f"{root}/checkpoints/lake")
    return spark.table(table)


def topic_to_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain from topic messages over a JSON lake and the history to all five marts."""
    root = scratch_path(spark, "topic-to-marts")
    table = f"pantau_warehouse.chain_{root.rsplit('-', 1)[-1]}"
    warehouse.create_curated_table(spark, table, f"{root}/history")
    batch.load_history(marts.collapse_repeats(tables.warehouse_posts(spark, tables_dir)), table)
    return batch.topic_to_marts(spark, _topic(spark, tables_dir), table, root)


def keyword_counts_by_field(spark: SparkSession, tables_dir: str, field: str = "place.full_name") -> DataFrame:
    """Keyword mentions split by any field of the payload, read from a JSON lake that keeps posts whole.

    ``field`` is a path of key names joined by dots, also one that no schema declares.
    """
    root = scratch_path(spark, "fields")
    jobs.land_json_posts(_topic(spark, tables_dir), f"{root}/lake", f"{root}/quarantine", f"{root}/checkpoints")
    posts = lake.scan_payloads(spark, f"{root}/lake").withColumn("value", payload.field_text("payload", field))
    curated = curate.curate_posts(posts.drop("payload"), extra_cols=("value",))
    return marts.explode_keywords(curated).groupBy("value", "keyword").agg(F.count(F.lit(1)).alias("posts"))


# Plain-SQL statements of the streams' final results over a view named ``feed_messages``
# (and ``raw_posts`` for the incremental lake curation).
_POST_FIELDS = f"""{feed_reports.DECODED_MESSAGES_CTE},
f AS (SELECT msg_offset, topic_partition, arrival_ts, id, txt,
             {feed_reports.json_string_sql('$.created_at')} AS created_at,
             {feed_reports.json_string_sql('$.user.screen_name')} AS screen_name,
             {feed_reports.json_string_sql('$.full_text')} AS full_text,
             {feed_reports.json_string_sql('$.lang')} AS lang
      FROM p JOIN (SELECT msg_offset AS o, arrival_ts FROM feed_messages) a ON a.o = p.msg_offset
      WHERE reason IS NULL),
t AS (SELECT *, {lake_reports.POST_TIME_EXPR} AS post_time FROM f),
first AS (SELECT * FROM t WHERE id IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY id ORDER BY arrival_ts, msg_offset) = 1),
cur AS (SELECT id, post_time AS created_at, screen_name AS user_name, {lake_reports.clean_sql('full_text')} AS tweet,
               lang AS language FROM first
        WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in'),
kw(keyword) AS (VALUES ('saham'), ('reksadana'), ('sukuk'))"""

INGEST_STREAM_SQL = f"""
WITH {_POST_FIELDS}
SELECT msg_offset, topic_partition, CAST(post_time + INTERVAL 7 HOUR AS DATE) AS local_date,
       CASE WHEN json_type(txt, '$.id_str') = 'VARCHAR' AND regexp_full_match(json_extract_string(txt, '$.id_str'), '[0-9]+')
            THEN TRY_CAST(json_extract_string(txt, '$.id_str') AS BIGINT) END AS id,
       txt AS payload
FROM t
"""

STREAM_FIRST_COPY_DEDUP_SQL = f"WITH {_POST_FIELDS} SELECT msg_offset, id FROM first"

STREAM_CURATE_FEED_SQL = f"WITH {_POST_FIELDS} SELECT * FROM cur"

STREAM_KEYWORD_TOTALS_SQL = f"""
WITH {_POST_FIELDS}
SELECT kw.keyword, (SELECT count(*) FROM cur WHERE contains(lower(cur.tweet), kw.keyword)) AS total FROM kw
"""

STREAM_HOURLY_KEYWORD_COUNTS_SQL = f"""
WITH {_POST_FIELDS}
SELECT date_trunc('hour', created_at) AS window_start, keyword, count(*) AS total
FROM cur JOIN kw ON contains(lower(cur.tweet), kw.keyword) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_DAILY_KEYWORD_COUNTS_SQL = f"""
WITH {_POST_FIELDS}
SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS date, keyword, count(*) AS total
FROM cur JOIN kw ON contains(lower(cur.tweet), kw.keyword) WHERE created_at IS NOT NULL GROUP BY 1, 2
"""

STREAM_AUTHOR_SESSIONS_SQL = f"""
WITH {_POST_FIELDS},
s AS (SELECT screen_name, post_time,
             CASE WHEN post_time - lag(post_time) OVER (PARTITION BY screen_name ORDER BY post_time) <= INTERVAL 30 MINUTE
                  THEN 0 ELSE 1 END AS starts
      FROM first WHERE screen_name IS NOT NULL AND post_time IS NOT NULL),
g AS (SELECT *, sum(starts) OVER (PARTITION BY screen_name ORDER BY post_time ROWS UNBOUNDED PRECEDING) AS session FROM s)
SELECT screen_name, min(post_time) AS session_start, max(post_time) AS session_end, count(*) AS posts
FROM g GROUP BY screen_name, session
"""

STREAM_UNANSWERED_QUESTIONS_SQL = f"""
WITH {_POST_FIELDS},
q AS (SELECT cur.* FROM cur JOIN first USING (id)
      WHERE cur.created_at IS NOT NULL AND EXISTS (SELECT 1 FROM kw WHERE contains(lower(cur.tweet), kw.keyword))
        AND contains(regexp_replace(regexp_replace(full_text, 'http{text.NON_SPACE}+', '', 'g'), 'bit[^\n]ly/{text.NON_SPACE}+', '', 'g'), '?')
        AND cur.created_at <= (SELECT max(arrival_ts) FROM feed_messages) - INTERVAL 24 HOUR),
r AS (SELECT CASE WHEN json_type(txt, '$.in_reply_to_status_id') IN ('BIGINT', 'UBIGINT')
                  THEN TRY_CAST(json_extract(txt, '$.in_reply_to_status_id') AS BIGINT) END AS reply, post_time, screen_name FROM first)
SELECT id, created_at, user_name, tweet FROM q
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.reply = q.id AND r.post_time <= q.created_at + INTERVAL 24 HOUR
                                    AND coalesce(lower(r.screen_name) <> lower(q.user_name), true))
"""

STREAM_CONSECUTIVE_REPEAT_FILTER_SQL = feed_reports.DROP_CONSECUTIVE_REPEATS_SQL

STREAM_FEED_HEALTH_SQL = f"""
WITH {feed_reports.DECODED_MESSAGES_CTE},
k AS (SELECT msg_offset, id, lag(id) OVER (PARTITION BY topic_partition ORDER BY msg_offset) AS prev
      FROM p WHERE reason IS NULL AND id IS NOT NULL),
h AS (SELECT date_trunc('hour', fm.arrival_ts) AS window_start, p.reason,
             CASE WHEN p.reason IS NULL THEN {lake_reports.POST_TIME_EXPR.replace('created_at', feed_reports.json_string_sql('$.created_at'))} END AS post_time,
             k.prev IS NOT NULL AND k.prev = k.id AS repeat
      FROM p JOIN feed_messages fm USING (msg_offset) LEFT JOIN k USING (msg_offset))
SELECT window_start, count(*) AS messages, count(*) FILTER (WHERE reason IS NOT NULL) AS bad,
       count(*) FILTER (WHERE reason IS NULL AND post_time IS NULL) AS no_time,
       count(*) FILTER (WHERE repeat) AS repeats
FROM h GROUP BY window_start
"""

STREAM_LAKE_TO_CURATED_DAILY_SQL = lake_reports.CURATE_ALL_DAYS_SQL

_CURATED_DAYS = f"""dated AS (SELECT *, CAST(post_time + INTERVAL 7 HOUR AS DATE) AS local_date FROM t WHERE id IS NOT NULL),
u AS (SELECT * FROM dated QUALIFY row_number() OVER (PARTITION BY id, local_date ORDER BY msg_offset DESC) = 1),
c AS (SELECT id, post_time AS created_at, screen_name AS user_name, {lake_reports.clean_sql('full_text')} AS tweet, local_date, txt
      FROM u WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in')"""

KEYWORD_COUNTS_BY_FIELD_SQL = f"""
WITH {_POST_FIELDS}, {_CURATED_DAYS}
SELECT CASE WHEN json_type(txt, '$.place.full_name') NOT IN ('NULL', 'ARRAY', 'OBJECT')
            THEN json_extract_string(txt, '$.place.full_name') END AS value, keyword, count(*) AS posts
FROM c JOIN kw ON contains(lower(c.tweet), kw.keyword) GROUP BY 1, 2
"""

TOPIC_TO_MARTS_SQL = f"""
WITH {_POST_FIELDS}, {_CURATED_DAYS},
s AS (SELECT * FROM c QUALIFY row_number() OVER (
          PARTITION BY id ORDER BY created_at DESC NULLS LAST, local_date DESC NULLS LAST, tweet) = 1),
merged AS (SELECT id, created_at, user_name, tweet FROM s UNION ALL
      SELECT id, created_at, user_name, tweet FROM (SELECT DISTINCT * FROM warehouse_posts) WHERE id NOT IN (SELECT id FROM s)),
k AS (SELECT keyword, CAST(created_at + INTERVAL 7 HOUR AS DATE) AS date,
             CAST(extract(hour FROM created_at + INTERVAL 7 HOUR) AS BIGINT) AS hour
      FROM merged JOIN kw ON contains(lower(merged.tweet), kw.keyword)),
days AS (SELECT * FROM k WHERE date IS NOT NULL AND date <> DATE '2023-09-01'),
a AS (SELECT user_name, count(*) AS total FROM merged GROUP BY 1 HAVING count(*) > 1 ORDER BY total DESC, user_name NULLS LAST LIMIT 10)
SELECT 'total_tweet' AS mart, NULL::DATE AS date, NULL::BIGINT AS hour, NULL AS keyword, NULL AS user_name, count(*) AS total, NULL::BIGINT AS rank FROM merged
UNION ALL SELECT 'total_tweet_per_keyword', NULL, NULL, kw.keyword, NULL, (SELECT count(*) FROM k WHERE k.keyword = kw.keyword), NULL FROM kw
UNION ALL SELECT 'total_tweet_daily_per_keyword', date, NULL, keyword, NULL, count(*), NULL FROM days GROUP BY date, keyword
UNION ALL SELECT 'total_tweet_hourly_per_keyword', NULL, hour, keyword, NULL, count(*), NULL FROM days GROUP BY hour, keyword
UNION ALL SELECT 'most_active_user', NULL, NULL, NULL, user_name, total, rank() OVER (ORDER BY total DESC) FROM a
"""
