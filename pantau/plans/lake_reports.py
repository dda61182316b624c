"""Reports and jobs over the landed raw posts (``raw_posts``).

Each report takes a session and the folder holding the input tables. The
``*_SQL`` constants state the same results in plain SQL over a view named
``raw_posts`` (and ``warehouse_posts`` where both are read).
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import text, times
from ..operators import audit, curate, marts, terms, trends
from ..session import scratch_path, use_utc
from ..sources import feed, lake, search, tables, warehouse
from . import jobs, warehouse_reports


# The local day used when a report needs one fixed day: the day before the default instant.
DEFAULT_DAY = lake.previous_local_day(config.DEFAULT_AS_OF)


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.raw_posts(spark, tables_dir)


def clean_sql(x: str) -> str:
    """The nine cleaning steps as a SQL expression over ``x``."""
    ns, punct = text.NON_SPACE, text.PUNCTUATION
    s = f"regexp_replace({x}, 'http{ns}+', '', 'g')"
    s = f"regexp_replace({s}, 'bit[^\\n]ly/{ns}+', '', 'g')"
    s = f"trim({s}, '[link]')"
    s = f"regexp_replace({s}, '[^\\x00-\\x7F]', '', 'g')"
    s = f"regexp_replace({s}, '\\n+', '', 'g')"
    s = f"regexp_replace({s}, '{punct}+', ' ', 'g')"
    s = f"regexp_replace({s}, ' +', ' ', 'g')"
    return f"trim({s}, ' ')"


_SHAPE = times.CREATED_AT_SHAPE.strip("^$")
POST_TIME_EXPR = (
    f"CASE WHEN regexp_full_match(created_at, '{_SHAPE}') "
    "THEN try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') END"
)
_TIMED = f"""t AS (SELECT *, {POST_TIME_EXPR} AS post_time FROM raw_posts),
td AS (SELECT *, CAST(post_time + INTERVAL 7 HOUR AS DATE) AS local_date FROM t)"""
_UNIQUE = "u AS (SELECT * FROM td QUALIFY row_number() OVER (PARTITION BY id, local_date ORDER BY seq DESC) = 1)"
_CURATED = f"""c AS (SELECT id, post_time AS created_at, "user".screen_name AS user_name, {clean_sql('full_text')} AS tweet,
       lang AS language, local_date, source, retweet_count, favorite_count FROM u
       WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in')"""
_KEYWORDS = "kw(keyword) AS (VALUES ('saham'), ('reksadana'), ('sukuk'))"


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine-step cleaning applied to every raw post text."""
    raw = _raw(spark, tables_dir)
    return raw.where(F.col("full_text").isNotNull()).select("seq", text.clean_text("full_text").alias("tweet"))


CLEAN_POST_TEXT_SQL = f"SELECT seq, {clean_sql('full_text')} AS tweet FROM raw_posts WHERE full_text IS NOT NULL"


def parse_post_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw post's time as a UTC instant, with its Jakarta date and hour."""
    raw = _raw(spark, tables_dir)
    ts = times.parse_created_at("created_at")
    return raw.select(
        "seq",
        ts.alias("created_utc"),
        times.offset_date(ts).alias("local_date"),
        times.offset_hour(ts).cast("int").alias("local_hour"),
    )


PARSE_POST_TIMES_SQL = f"""
WITH {_TIMED}
SELECT seq, post_time AS created_utc, local_date,
       CAST(extract(hour FROM post_time + INTERVAL 7 HOUR) AS INTEGER) AS local_hour FROM td
"""


def project_and_filter_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five kept fields of Indonesian non-retweet posts, before cleaning."""
    raw = _raw(spark, tables_dir)
    p = raw.select("seq", "id", "created_at", F.col("user.screen_name").alias("user_name"),
                   F.col("full_text").alias("tweet"), F.col("lang").alias("language"))
    return curate.filter_language(curate.drop_retweets(p))


PROJECT_AND_FILTER_POSTS_SQL = """
SELECT seq, id, created_at, "user".screen_name AS user_name, full_text AS tweet, lang AS language
FROM raw_posts WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in'
"""


def track_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw posts matching a tracked term as a whole word, with the terms matched."""
    return curate.track_keywords(_raw(spark, tables_dir)).select("seq", "terms")


TRACK_KEYWORDS_SQL = """
WITH tok AS (SELECT seq, unnest(regexp_split_to_array(lower(full_text), '[^a-z0-9_]+')) AS tk
             FROM raw_posts WHERE full_text IS NOT NULL)
SELECT seq, list_sort(list_distinct(list(tk))) AS terms FROM tok
WHERE tk IN ('saham', 'reksadana', 'sukuk') GROUP BY seq
"""


def dedup_last_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last written copy of each post per Jakarta day."""
    timed = curate.with_post_time(_raw(spark, tables_dir)).select("seq", "id", "local_date")
    return curate.dedup_last_write(timed)


DEDUP_LAST_WRITE_SQL = f"WITH {_TIMED}, {_UNIQUE} SELECT seq, id, local_date FROM u"


def scan_previous_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake posts of the Jakarta day before the default instant, copies included."""
    return lake.scan_previous_day(_raw(spark, tables_dir), config.DEFAULT_AS_OF).select("seq", "id")


SCAN_PREVIOUS_DAY_SQL = f"WITH {_TIMED} SELECT seq, id FROM td WHERE local_date = DATE '2024-04-01'"


def curation_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day, lake rows surviving each curation stage."""
    return audit.curation_funnel(_raw(spark, tables_dir))


CURATION_FUNNEL_SQL = f"""
WITH {_TIMED},
r AS (SELECT *, row_number() OVER (PARTITION BY id, local_date ORDER BY seq DESC) = 1 AS last FROM td)
SELECT local_date, count(*) AS landed, count(*) FILTER (WHERE last) AS unique_posts,
       count(*) FILTER (WHERE last AND full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @')) AS non_retweets,
       count(*) FILTER (WHERE last AND full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in') AS indonesian
FROM r GROUP BY local_date
"""


def edited_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts that landed more than once with different text."""
    return audit.edited_posts(_raw(spark, tables_dir))


EDITED_POSTS_SQL = """
SELECT id, count(*) AS copies,
       CAST(count(DISTINCT full_text) + max(CASE WHEN full_text IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS texts,
       min(seq) AS first_seq, max(seq) AS last_seq
FROM raw_posts GROUP BY id
HAVING count(DISTINCT full_text) + max(CASE WHEN full_text IS NULL THEN 1 ELSE 0 END) >= 2
"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day, posts that first landed too late for the next day's run."""
    return audit.late_arrivals(_raw(spark, tables_dir))


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {_TIMED},
f AS (SELECT id, local_date, min(landed_at) AS first_landing, arg_min(post_time, landed_at) AS post_time
      FROM td WHERE post_time IS NOT NULL GROUP BY 1, 2)
SELECT local_date, count(*) AS posts,
       count(*) FILTER (WHERE first_landing >= CAST(local_date + INTERVAL 1 DAY AS TIMESTAMP) + INTERVAL 17 HOUR) AS missed,
       CAST(max(floor((epoch_us(first_landing) - epoch_us(post_time)) / 1000000)) AS BIGINT) AS max_lag_seconds
FROM f GROUP BY 1
"""


def language_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day, unique lake posts by source language code."""
    return audit.language_mix(audit.unique_lake_posts(_raw(spark, tables_dir), "lang")).select(
        "local_date", "lang", "posts", "share"
    )


LANGUAGE_MIX_DAILY_SQL = f"""
WITH {_TIMED}, {_UNIQUE},
g AS (SELECT local_date, lang, count(*) AS posts FROM u GROUP BY 1, 2)
SELECT local_date, lang, posts, posts / sum(posts) OVER (PARTITION BY local_date) AS share FROM g
"""


def retweet_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day, the share of unique lake posts the retweet rule removes."""
    return audit.retweet_share(audit.unique_lake_posts(_raw(spark, tables_dir), "full_text"))


RETWEET_SHARE_DAILY_SQL = f"""
WITH {_TIMED}, {_UNIQUE}
SELECT local_date, count(*) AS posts, count(*) FILTER (WHERE contains(lower(full_text), 'rt @')) AS retweets,
       count(*) FILTER (WHERE full_text IS NULL) AS null_text,
       count(*) FILTER (WHERE contains(lower(full_text), 'rt @')) / count(*) AS share
FROM u GROUP BY 1
"""


def top_hashtags_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most used hashtags per Jakarta day among unique lake posts."""
    u = audit.unique_lake_posts(_raw(spark, tables_dir), "entities")
    return terms.top_hashtags_daily(u)


TOP_HASHTAGS_DAILY_SQL = f"""
WITH {_TIMED}, {_UNIQUE},
h AS (SELECT DISTINCT id, local_date, lower(tag) AS hashtag FROM u, unnest(entities.hashtags) AS x(tag)
      WHERE local_date IS NOT NULL AND tag IS NOT NULL AND tag <> ''),
c AS (SELECT local_date, hashtag, count(*) AS posts FROM h GROUP BY 1, 2),
r AS (SELECT local_date, CAST(row_number() OVER (PARTITION BY local_date ORDER BY posts DESC, hashtag) AS INTEGER) AS rank,
             hashtag, posts FROM c)
SELECT * FROM r WHERE rank <= 10
"""


def validate_raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake rows breaking a rule curation needs, with the rules broken; the failing
    rows are written to a quarantine table."""
    failing = audit.validate_posts(_raw(spark, tables_dir))
    return warehouse.replace_mart(failing, f"pantau_quarantine.invalid_posts_{_run_id(spark)}")


VALIDATE_RAW_POSTS_SQL = f"""
WITH {_TIMED},
p AS (SELECT seq, list_filter([
        CASE WHEN full_text IS NULL THEN 'no_text' END,
        CASE WHEN post_time IS NULL THEN 'bad_time' END,
        CASE WHEN "user" IS NULL OR "user".screen_name IS NULL THEN 'no_author' END,
        CASE WHEN lang IS NULL OR NOT regexp_full_match(lang, '[a-z]{{2,3}}') THEN 'bad_lang' END], lambda x: x IS NOT NULL) AS problems
      FROM td)
SELECT * FROM p WHERE len(problems) > 0
"""


def author_profile_latest(spark: SparkSession, tables_dir: str, since=config.DEFAULT_AS_OF) -> DataFrame:
    """Each author account's profile as last seen in the lake, upserted by account id
    into an author dimension table.

    The table first gets what had landed before ``since``; the accounts seen later are then merged into it.
    """
    raw, table = _raw(spark, tables_dir), f"pantau_warehouse.authors_{_run_id(spark)}"
    jobs.update_author_profiles(spark, raw.where(F.col("landed_at") < F.lit(since)), table)
    return jobs.update_author_profiles(spark, raw, table, since)


AUTHOR_PROFILE_LATEST_SQL = """
SELECT "user".id AS user_id,
       arg_max_null("user".screen_name, seq) AS screen_name, arg_max_null("user".name, seq) AS name,
       arg_max_null("user".followers_count, seq) AS followers_count, arg_max_null("user".verified, seq) AS verified,
       count(*) AS rows, count(DISTINCT id) AS posts, min(seq) AS first_seq, max(seq) AS last_seq
FROM raw_posts WHERE "user" IS NOT NULL AND "user".id IS NOT NULL GROUP BY 1
"""


def _curated(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    return curate.curate_posts(_raw(spark, tables_dir), extra_cols=list(extra))


def client_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword mentions per posting client."""
    c = _curated(spark, tables_dir, ["source"])
    return (
        marts.explode_keywords(c.select(audit.posting_client("source").alias("client"), "tweet"))
        .groupBy("client", "keyword")
        .agg(F.count(F.lit(1)).alias("posts"))
    )


CLIENT_KEYWORD_COUNTS_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_KEYWORDS}
SELECT CASE WHEN regexp_matches(source, '^[^>]*>([^<]*)<') THEN trim(regexp_extract(source, '^[^>]*>([^<]*)<', 1), ' ') END AS client,
       keyword, count(*) AS posts
FROM c JOIN kw ON contains(lower(c.tweet), kw.keyword) GROUP BY 1, 2
"""


def engagement_per_keyword_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day and keyword: curated posts with their latest retweets and likes."""
    c = _curated(spark, tables_dir, ["retweet_count", "favorite_count"]).where(F.col("local_date").isNotNull())
    return (
        marts.explode_keywords(c)
        .groupBy("local_date", "keyword")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum(F.coalesce("retweet_count", F.lit(0))).cast("long").alias("retweets"),
            F.sum(F.coalesce("favorite_count", F.lit(0))).cast("long").alias("likes"),
        )
    )


ENGAGEMENT_PER_KEYWORD_DAILY_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_KEYWORDS}
SELECT local_date, keyword, count(*) AS posts, CAST(sum(coalesce(retweet_count, 0)) AS BIGINT) AS retweets,
       CAST(sum(coalesce(favorite_count, 0)) AS BIGINT) AS likes
FROM c JOIN kw ON contains(lower(c.tweet), kw.keyword) WHERE local_date IS NOT NULL GROUP BY 1, 2
"""


def keyword_totals_from_lake(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated Indonesian non-retweet posts mentioning each instrument, from the raw lake."""
    return marts.total_tweet_per_keyword(_curated(spark, tables_dir))


KEYWORD_TOTALS_FROM_LAKE_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}
SELECT 'saham' AS keyword, count(*) AS total FROM c WHERE contains(lower(tweet), 'saham')
UNION ALL SELECT 'reksadana', count(*) FROM c WHERE contains(lower(tweet), 'reksadana')
UNION ALL SELECT 'sukuk', count(*) FROM c WHERE contains(lower(tweet), 'sukuk')
"""


def _run_id(spark: SparkSession) -> str:
    return scratch_path(spark, "run").rsplit("-", 1)[-1]


def _run_table(spark: SparkSession, name: str) -> str:
    """A curated table of its own for one report run, below the shared work folder."""
    root = scratch_path(spark, name)
    table = f"pantau_warehouse.{name}_{root.rsplit('-', 1)[-1]}"
    warehouse.create_curated_table(spark, table, f"{root}/table")
    return table


def curate_all_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill: curate every local day of the lake and replace their partitions."""
    table = _run_table(spark, "curated")
    warehouse.load_curated_days(_curated(spark, tables_dir), table)
    return spark.table(table)


CURATE_ALL_DAYS_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}
SELECT id, created_at, user_name, tweet, language, local_date FROM c
"""


def curate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curate one Jakarta day (the default report day) into the warehouse and search feed."""
    table = _run_table(spark, "curated_day")
    return jobs.curate_day(spark, tables.raw_posts(spark, tables_dir), DEFAULT_DAY, table, scratch_path(spark, "search"))


CURATE_DAY_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}
SELECT id, created_at, user_name, tweet, language FROM c WHERE local_date = DATE '2024-04-01'
"""


def _latest_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curate.latest_per_id(_curated(spark, tables_dir))


def export_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search-index feed: one JSON document per curated post, keyed by id."""
    docs = search.search_documents(_latest_source(spark, tables_dir))
    search.export_search_documents(docs, "posts", path=scratch_path(spark, "search"))
    return docs


def _merged_history(spark: SparkSession, tables_dir: str, source: DataFrame) -> DataFrame:
    """The repaired curated history, in a table of this run, upserted with ``source`` by id."""
    table = _run_table(spark, "history")
    jobs.load_history(marts.collapse_repeats(tables.warehouse_posts(spark, tables_dir)), table)
    return jobs.merge_into_history(spark, table, source)


def merge_into_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the lake's curated posts into the repaired curated history table by id."""
    return _merged_history(spark, tables_dir, _curated(spark, tables_dir))


_LATEST = "s AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY id ORDER BY created_at DESC NULLS LAST, local_date DESC NULLS LAST, tweet) = 1)"
_MERGED = """m AS (SELECT id, created_at, user_name, tweet, language FROM s
       UNION ALL
       SELECT * FROM (SELECT DISTINCT * FROM warehouse_posts) w WHERE w.id NOT IN (SELECT id FROM s))"""

MERGE_INTO_WAREHOUSE_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_LATEST}, {_MERGED}
SELECT * FROM m
"""


def keyword_hours_in_zone(spark: SparkSession, tables_dir: str, zone: str = "Europe/Amsterdam") -> DataFrame:
    """Hourly keyword mentions in the merged history by the clocks of a named time zone."""
    return trends.keyword_hours_in_zone(merge_into_warehouse(spark, tables_dir), zone)


KEYWORD_HOURS_IN_ZONE_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_LATEST}, {_MERGED}, {_KEYWORDS},
h AS (SELECT date_trunc('hour', created_at AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Amsterdam') AS shown, keyword, count(*) AS total
      FROM (SELECT CAST(created_at AS TIMESTAMP) AS created_at, tweet FROM m) x JOIN kw ON contains(lower(x.tweet), kw.keyword)
      WHERE created_at IS NOT NULL GROUP BY 1, 2),
minutes AS (SELECT date_trunc('hour', t AT TIME ZONE 'UTC' AT TIME ZONE 'Europe/Amsterdam') AS shown, count(*) AS n
            FROM range((SELECT min(shown) FROM h) - INTERVAL 1 DAY, (SELECT max(shown) FROM h) + INTERVAL 1 DAY, INTERVAL 1 MINUTE) r(t)
            GROUP BY 1)
SELECT CAST(shown AS DATE) AS date, CAST(hour(shown) AS INTEGER) AS hour, keyword, total, CAST(n AS INTEGER) AS clock_minutes
FROM h JOIN minutes USING (shown)
"""

DEFAULT_SINCE = config.DEFAULT_AS_OF


def publish_curated_changes(spark: SparkSession, tables_dir: str, since=DEFAULT_SINCE) -> DataFrame:
    """Posts added, changed or removed since an instant, sent to a warehouse table and a search index.

    The table and the index first get what had landed before ``since``.
    """
    raw, table, path = _raw(spark, tables_dir), _run_table(spark, "published"), scratch_path(spark, "search")
    jobs.publish_changes(spark, raw.where(F.col("landed_at") < F.lit(since)), table, path)
    return jobs.publish_changes(spark, raw, table, path, since)


PUBLISH_CURATED_CHANGES_SQL = f"""
WITH old AS (WITH {_TIMED.replace("FROM raw_posts", "FROM raw_posts WHERE landed_at < TIMESTAMP '2024-04-02 03:00:00'")},
                  {_UNIQUE}, {_CURATED}, {_LATEST} SELECT id, created_at, user_name, tweet, language FROM s),
now AS (WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_LATEST} SELECT id, created_at, user_name, tweet, language FROM s)
SELECT coalesce(now.id, old.id) AS id,
       CASE WHEN old.id IS NULL THEN 'added' WHEN now.id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       now.created_at, now.user_name, now.tweet, now.language
FROM now FULL JOIN old ON now.id = old.id
WHERE old.id IS NULL OR now.id IS NULL
   OR (now.created_at, now.user_name, now.tweet, now.language) IS DISTINCT FROM (old.created_at, old.user_name, old.tweet, old.language)
"""


def full_history_daily_keyword_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full chain: curate every lake day into the curated table, merge those rows
    into the history by id, then replace the daily keyword mart from the history."""
    curated = _run_table(spark, "curated")
    warehouse.load_curated_days(_curated(spark, tables_dir), curated)
    merged = _merged_history(spark, tables_dir, spark.table(curated))
    mart = marts.total_tweet_daily_per_keyword(merged)
    return warehouse.replace_mart(mart, f"{warehouse_reports.MART_DATABASE}.full_history_daily_keyword_counts")


FULL_HISTORY_DAILY_KEYWORD_COUNTS_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_LATEST}, {_MERGED}, {_KEYWORDS}
SELECT CAST(created_at + INTERVAL 7 HOUR AS DATE) AS date, keyword, count(*) AS total
FROM m JOIN kw ON contains(lower(m.tweet), kw.keyword)
WHERE created_at IS NOT NULL AND CAST(created_at + INTERVAL 7 HOUR AS DATE) NOT IN (DATE '2023-09-01')
GROUP BY 1, 2
"""


def publish_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lake posts encoded as unkeyed JSON messages in landing order, written offline."""
    messages = feed.encode_posts(_raw(spark, tables_dir))
    feed.publish_posts(messages, sink="text", path=scratch_path(spark, "topic"))
    return messages


def compact_lake_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the posts in a date-partitioned lake, then compact the default day in place."""
    root = scratch_path(spark, "lake")
    raw = _raw(spark, tables_dir)
    lake.land_posts(raw, f"{root}/posts")
    table = f"pantau_lake.posts_{root.rsplit('-', 1)[-1]}"
    warehouse.ensure_database(spark, "pantau_lake")
    lake.register_lake(spark, table, f"{root}/posts", raw.schema)
    return lake.compact_day(spark, table, DEFAULT_DAY, root).drop("local_date")


COMPACT_LAKE_DAY_SQL = f"WITH {_TIMED} SELECT * EXCLUDE (post_time, local_date) FROM td WHERE local_date = DATE '2024-04-01'"


def mention_graph_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts ranked by PageRank in the mention network."""
    from ..operators import graph

    return graph.pagerank(graph.mention_edges(graph.latest_copy_per_id(_raw(spark, tables_dir))))


def mention_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities of accounts: connected components of the mention graph."""
    from ..operators import graph

    return graph.connected_components(graph.mention_edges(graph.latest_copy_per_id(_raw(spark, tables_dir))))


def reply_thread_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply threads by root post, with their size and depth."""
    from ..operators import graph

    latest = graph.latest_copy_per_id(_raw(spark, tables_dir))
    return graph.reply_threads(latest.select("id", F.col("in_reply_to_status_id").alias("reply_to")))


def language_fill_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indonesian-versus-English labels for posts whose source language is missing."""
    from ..operators import graph, models

    with_text = _raw(spark, tables_dir).where(F.col("full_text").isNotNull())
    latest = graph.latest_copy_per_id(with_text).select("seq", "id", "full_text", "lang")
    model = models.fit_language_model(models.labelled_posts(latest))
    return models.predict_language(model, models.unlabelled_posts(latest))


def hashtag_keyword_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day, hashtag and instrument: curated posts using the hashtag that
    mention the instrument, to see which campaign tags drive mentions."""
    c = _curated(spark, tables_dir, ["entities"]).where(F.col("local_date").isNotNull())
    tags = F.array_distinct(
        F.filter(F.transform("entities.hashtags", lambda h: F.lower(h)), lambda h: h.isNotNull() & (h != ""))
    )
    d = marts.explode_keywords(c).select("local_date", "keyword", F.explode(tags).alias("hashtag"))
    return d.groupBy("local_date", "hashtag", "keyword").agg(F.count(F.lit(1)).alias("posts"))


HASHTAG_KEYWORD_TREND_SQL = f"""
WITH {_TIMED}, {_UNIQUE},
c AS (SELECT id, {clean_sql('full_text')} AS tweet, local_date, entities FROM u
      WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in' AND local_date IS NOT NULL),
{_KEYWORDS},
h AS (SELECT DISTINCT id, local_date, keyword, lower(tag) AS hashtag
      FROM c JOIN kw ON contains(lower(c.tweet), kw.keyword), unnest(c.entities.hashtags) AS x(tag)
      WHERE tag IS NOT NULL AND tag <> '')
SELECT local_date, hashtag, keyword, count(*) AS posts FROM h GROUP BY 1, 2, 3
"""


def cleaning_keyword_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day and keyword, the mentions that text cleaning hides or invents."""
    return audit.cleaning_keyword_loss(_curated(spark, tables_dir, ["full_text"]))


CLEANING_KEYWORD_LOSS_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_KEYWORDS},
c AS (SELECT local_date, lower(full_text) AS before, lower({clean_sql('full_text')}) AS after FROM u
      WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in'),
h AS (SELECT local_date, keyword, contains(before, keyword) AS w, contains(after, keyword) AS c FROM c, kw)
SELECT local_date, keyword, count(*) FILTER (WHERE w) AS written, count(*) FILTER (WHERE c) AS counted,
       count(*) FILTER (WHERE w AND NOT c) AS lost, count(*) FILTER (WHERE c AND NOT w) AS gained
FROM h WHERE w OR c GROUP BY 1, 2
"""


def keyword_counts_as_known(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyword counts of each Jakarta day as known zero to seven days later, against the final ones."""
    return trends.keyword_counts_as_known(_raw(spark, tables_dir))


KEYWORD_COUNTS_AS_KNOWN_SQL = f"""
WITH {_TIMED}, {_KEYWORDS},
n AS (SELECT CAST(n AS INTEGER) AS n FROM range(9) r(n)),
v AS (SELECT td.*, n FROM td, n WHERE local_date IS NOT NULL
      AND (n = 8 OR CAST(landed_at + INTERVAL 7 HOUR AS TIMESTAMP) < local_date + n + 1)),
w AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id, local_date, n ORDER BY seq DESC) = 1),
m AS (SELECT local_date, n, keyword, count(*) AS total FROM w, kw
      WHERE full_text IS NOT NULL AND NOT contains(lower(full_text), 'rt @') AND lang = 'in'
        AND contains(lower({clean_sql('full_text')}), keyword) GROUP BY ALL),
g AS (SELECT local_date, keyword, n FROM (SELECT DISTINCT local_date FROM td WHERE local_date IS NOT NULL), kw, n WHERE n < 8)
SELECT g.local_date, g.keyword, g.n AS days_after, coalesce(m.total, 0) AS total, coalesce(f.total, 0) AS final,
       m2.total / f.total AS complete
FROM g LEFT JOIN m ON (m.local_date, m.keyword, m.n) = (g.local_date, g.keyword, g.n)
LEFT JOIN m f ON (f.local_date, f.keyword, f.n) = (g.local_date, g.keyword, 8),
LATERAL (SELECT coalesce(m.total, 0) AS total) m2
"""


def erase_account(spark: SparkSession, tables_dir: str, screen_name: str = "pantaupasar_zx") -> DataFrame:
    """All posts of one account removed from a lake and a history loaded with the given tables."""
    root = scratch_path(spark, "erasure")
    stored, history = f"pantau_lake.erasure_{root.rsplit('-', 1)[-1]}", _run_table(spark, "history")
    raw = _raw(spark, tables_dir)
    lake.land_posts(raw, f"{root}/posts")
    warehouse.ensure_database(spark, "pantau_lake")
    lake.register_lake(spark, stored, f"{root}/posts", raw.schema)
    jobs.load_history(tables.warehouse_posts(spark, tables_dir), history)
    return jobs.erase_account(spark, stored, history, screen_name, f"{root}/search")


ERASE_ACCOUNT_SQL = f"""
WITH {_TIMED},
r AS (SELECT 'lake' AS store, id, local_date, lower("user".screen_name) AS name, "user".id AS account FROM td
      UNION ALL
      SELECT 'history', id, CAST(created_at + INTERVAL 7 HOUR AS DATE), lower(user_name), NULL FROM warehouse_posts),
gone AS (SELECT id FROM r WHERE name = 'pantaupasar_zx'
         OR account IN (SELECT account FROM r WHERE name = 'pantaupasar_zx' AND account IS NOT NULL))
SELECT store, local_date, count(*) FILTER (WHERE id IN (SELECT id FROM gone)) AS removed,
       count(*) FILTER (WHERE id NOT IN (SELECT id FROM gone)) AS kept
FROM r GROUP BY 1, 2 HAVING removed > 0
"""


REPLY_THREAD_SIZES_SQL = """
WITH RECURSIVE posts AS (SELECT id, arg_max_null(in_reply_to_status_id, seq) AS reply FROM raw_posts GROUP BY id),
linked AS (SELECT p.id, CASE WHEN q.id IS NOT NULL THEN p.reply END AS parent
           FROM posts p LEFT JOIN posts q ON q.id = p.reply),
walk(id, root, depth) AS (
    SELECT id, id, 0 FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.id, w.root, w.depth + 1 FROM linked l JOIN walk w ON l.parent = w.id)
SELECT root AS root_id, count(*) AS posts, CAST(max(depth) AS INTEGER) AS max_depth
FROM walk GROUP BY root HAVING count(*) > 1
"""

MENTION_GRAPH_COMPONENTS_SQL = """
WITH RECURSIVE latest AS (SELECT * FROM raw_posts QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
e AS (SELECT DISTINCT lower("user".screen_name) AS src, lower(m) AS dst
      FROM latest, unnest(entities.user_mentions) AS x(m)
      WHERE "user".screen_name IS NOT NULL AND m IS NOT NULL AND m <> '' AND lower(m) <> lower("user".screen_name)),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
reach(node, other) AS (SELECT a, a FROM u UNION SELECT r.node, u.b FROM reach r JOIN u ON u.a = r.other)
SELECT node AS screen_name, min(other) AS component, count(*) AS size FROM reach GROUP BY node
"""


EXPORT_SEARCH_DOCUMENTS_SQL = f"""
WITH {_TIMED}, {_UNIQUE}, {_CURATED}, {_LATEST}
SELECT id AS doc_id,
       CAST(json_object('id', id, 'created_at', strftime(created_at, '%Y-%m-%dT%H:%M:%SZ'), 'user_name', user_name,
                        'tweet', tweet, 'language', language) AS VARCHAR) AS doc
FROM s
"""

PUBLISH_POSTS_SQL = """
SELECT seq, CAST(json_object('id', id, 'id_str', id_str, 'created_at', created_at, 'user', "user", 'full_text', full_text,
                             'lang', lang, 'retweet_count', retweet_count, 'favorite_count', favorite_count,
                             'in_reply_to_status_id', in_reply_to_status_id, 'is_quote_status', is_quote_status,
                             'source', source, 'entities', entities) AS VARCHAR) AS value
FROM raw_posts
"""
