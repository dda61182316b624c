"""Reports over the curated history (``warehouse_posts``).

Each function takes a session and the folder holding the input tables and
returns the report as a DataFrame. Verbatim repeats, left by days loaded
twice, count once everywhere. The ``*_SQL`` constants state the same
results in plain SQL over a view named ``warehouse_posts``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import times
from ..operators import audiences, fulltext, marts, models, terms, trends
from ..session import scratch_path, stage, use_utc
from ..sources import tables
from ..sources.warehouse import replace_mart, replace_table_rows

MART_DATABASE = "pantau_marts"

_DISTINCT = "w AS (SELECT DISTINCT * FROM warehouse_posts)"
_KEYWORDS = "kw(keyword) AS (VALUES ('saham'), ('reksadana'), ('sukuk'))"
_LOCAL = "CAST(created_at + INTERVAL 7 HOUR AS DATE)"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return tables.warehouse_posts(spark, tables_dir)


def total_tweet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart: the number of curated posts in the whole history."""
    w = _posts(spark, tables_dir)
    return replace_mart(marts.total_tweet(marts.collapse_repeats(w, F.lit(0).alias("_"))), f"{MART_DATABASE}.total_tweet")


TOTAL_TWEET_SQL = f"WITH {_DISTINCT} SELECT count(*) AS total_tweet FROM w"


def total_tweet_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart: posts mentioning each keyword over all history, one row per keyword."""
    w = _posts(spark, tables_dir)
    d = marts.collapse_repeats(w, marts.with_hits())
    return replace_mart(marts.total_tweet_per_keyword(d), f"{MART_DATABASE}.total_tweet_per_keyword")


TOTAL_TWEET_PER_KEYWORD_SQL = f"""
WITH {_DISTINCT}
SELECT 'saham' AS keyword, count(*) AS total FROM w WHERE contains(lower(tweet), 'saham')
UNION ALL
SELECT 'reksadana', count(*) FROM w WHERE contains(lower(tweet), 'reksadana')
UNION ALL
SELECT 'sukuk', count(*) FROM w WHERE contains(lower(tweet), 'sukuk')
"""


def total_tweet_daily_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart: posts per Jakarta date and keyword, the partial first day left out."""
    w = _posts(spark, tables_dir)
    d = marts.collapse_repeats(w, "created_at", marts.with_hits())
    return replace_mart(marts.total_tweet_daily_per_keyword(d), f"{MART_DATABASE}.total_tweet_daily_per_keyword")


TOTAL_TWEET_DAILY_PER_KEYWORD_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS}
SELECT {_LOCAL} AS date, keyword, count(*) AS total
FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword)
WHERE created_at IS NOT NULL AND {_LOCAL} NOT IN (DATE '2023-09-01')
GROUP BY 1, 2
"""


def total_tweet_hourly_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart: posts per Jakarta hour of day and keyword, pooled over the kept days."""
    w = _posts(spark, tables_dir)
    d = marts.collapse_repeats(w, "created_at", marts.with_hits())
    return replace_mart(marts.total_tweet_hourly_per_keyword(d), f"{MART_DATABASE}.total_tweet_hourly_per_keyword")


TOTAL_TWEET_HOURLY_PER_KEYWORD_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS}
SELECT CAST(extract(hour FROM created_at + INTERVAL 7 HOUR) AS BIGINT) AS hour, keyword, count(*) AS total
FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword)
WHERE created_at IS NOT NULL AND {_LOCAL} NOT IN (DATE '2023-09-01')
GROUP BY 1, 2
"""


def most_active_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart: the ten busiest repeat authors with competition ranks."""
    w = _posts(spark, tables_dir)
    d = marts.collapse_repeats(w, "user_name")
    return replace_mart(marts.most_active_user(d), f"{MART_DATABASE}.most_active_user")


MOST_ACTIVE_USER_SQL = f"""
WITH {_DISTINCT},
c AS (SELECT user_name, count(*) AS total_tweet FROM w GROUP BY user_name HAVING count(*) > 1),
r AS (SELECT user_name, total_tweet, CAST(rank() OVER (ORDER BY total_tweet DESC) AS BIGINT) AS rank FROM c)
SELECT * FROM r ORDER BY total_tweet DESC, user_name ASC NULLS LAST LIMIT 10
"""


def repeat_posters_ranked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every author with more than one post, with count and competition rank."""
    w = _posts(spark, tables_dir)
    return marts.repeat_posters_ranked(marts.collapse_repeats(w, "user_name"))


REPEAT_POSTERS_RANKED_SQL = f"""
WITH {_DISTINCT},
c AS (SELECT user_name, count(*) AS total_tweet FROM w GROUP BY user_name HAVING count(*) > 1)
SELECT user_name, total_tweet, CAST(rank() OVER (ORDER BY total_tweet DESC) AS BIGINT) AS rank FROM c
"""


def keyword_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table: one row per post and keyword it mentions, with Jakarta date and hour."""
    w = _posts(spark, tables_dir)
    return marts.keyword_mentions(marts.collapse_repeats(w, "created_at", marts.with_hits()))


KEYWORD_MENTIONS_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS}
SELECT id, keyword, {_LOCAL} AS local_date,
       CAST(extract(hour FROM created_at + INTERVAL 7 HOUR) AS BIGINT) AS local_hour
FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword)
"""


def exclude_local_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated history without the excluded Jakarta dates (and without null times)."""
    w = _posts(spark, tables_dir)
    d = marts.collapse_repeats(w).withColumn("date", times.offset_date("created_at"))
    return marts.exclude_local_dates(d).drop("date")


EXCLUDE_LOCAL_DATES_SQL = f"""
WITH {_DISTINCT}
SELECT * FROM w WHERE created_at IS NOT NULL AND {_LOCAL} NOT IN (DATE '2023-09-01')
"""


def repair_warehouse_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated history with rows loaded twice collapsed to one, replacing a catalog
    copy of the history in place."""
    w = _posts(spark, tables_dir)
    table = f"pantau_warehouse.repair_{scratch_path(spark, 'run').rsplit('-', 1)[-1]}"
    replace_mart(w, table)
    return replace_table_rows(spark, marts.collapse_repeats(spark.table(table)), table)


REPAIR_WAREHOUSE_DUPLICATES_SQL = f"WITH {_DISTINCT} SELECT * FROM w"


def warehouse_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta date: rows, distinct rows, distinct ids and repeated rows."""
    return trends.load_audit(_posts(spark, tables_dir))


WAREHOUSE_LOAD_AUDIT_SQL = f"""
WITH c AS (SELECT id, created_at, user_name, tweet, language, count(*) AS n
           FROM warehouse_posts GROUP BY ALL)
SELECT {_LOCAL} AS date, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows,
       count(DISTINCT id) AS distinct_ids, CAST(sum(n) - count(*) AS BIGINT) AS repeated
FROM c GROUP BY 1
"""


def daily_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors and posts per Jakarta date, exactly counted."""
    w = _posts(spark, tables_dir)
    return trends.daily_authors(marts.collapse_repeats(w, "created_at", "user_name"))


DAILY_ACTIVE_AUTHORS_SQL = f"""
WITH {_DISTINCT}
SELECT {_LOCAL} AS date, count(DISTINCT user_name) AS authors, count(*) AS posts
FROM w WHERE created_at IS NOT NULL AND user_name IS NOT NULL GROUP BY 1
"""


def approx_daily_active_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per Jakarta date (HyperLogLog++, 1% relative error)."""
    w = _posts(spark, tables_dir)
    return trends.daily_authors(marts.collapse_repeats(w, "created_at", "user_name"), approx_rsd=0.01)


def new_authors_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Authors seen for the first time per Jakarta date, with the running total."""
    w = _posts(spark, tables_dir)
    return trends.new_authors_daily(marts.collapse_repeats(w, "created_at", "user_name"))


NEW_AUTHORS_DAILY_SQL = f"""
WITH {_DISTINCT},
f AS (SELECT user_name, min({_LOCAL}) AS date FROM w
      WHERE created_at IS NOT NULL AND user_name IS NOT NULL GROUP BY 1),
d AS (SELECT date, count(*) AS new_authors FROM f GROUP BY 1)
SELECT date, new_authors, CAST(sum(new_authors) OVER (ORDER BY date) AS BIGINT) AS cumulative_authors FROM d
"""


def _daily_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = _posts(spark, tables_dir)
    return trends.daily_keyword_series(marts.collapse_repeats(w, "created_at", marts.with_hits()))


def keyword_rolling_7day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven-day trailing mention totals per keyword over a gap-free calendar."""
    return trends.rolling_totals(_daily_series(spark, tables_dir)).select("date", "keyword", "daily", "rolling_7d")


_SERIES = f"""
WITH {_DISTINCT}, {_KEYWORDS},
d AS (SELECT {_LOCAL} AS date, tweet FROM w WHERE created_at IS NOT NULL),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d),
c AS (SELECT date, keyword, count(*) AS n FROM d JOIN kw ON contains(lower(d.tweet), kw.keyword) GROUP BY 1, 2),
s AS (SELECT cal.date, kw.keyword, CAST(coalesce(c.n, 0) AS BIGINT) AS daily
      FROM cal CROSS JOIN kw LEFT JOIN c ON c.date = cal.date AND c.keyword = kw.keyword)
"""

KEYWORD_ROLLING_7DAY_SQL = (
    _SERIES
    + """
SELECT a.date, a.keyword, a.daily, CAST(sum(b.daily) AS BIGINT) AS rolling_7d
FROM s a JOIN s b ON a.keyword = b.keyword AND b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY 1, 2, 3
"""
)


def keyword_spike_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which a keyword's mentions are at least 20 and twice their 7-day mean."""
    return trends.spike_days(_daily_series(spark, tables_dir))


KEYWORD_SPIKE_DAYS_SQL = (
    _SERIES
    + """,
b AS (SELECT a.date, a.keyword, a.daily, sum(p.daily) / 7.0 AS baseline
      FROM s a JOIN s p ON a.keyword = p.keyword AND p.date BETWEEN a.date - INTERVAL 7 DAY AND a.date - INTERVAL 1 DAY
      WHERE a.date >= (SELECT min(date) FROM s) + INTERVAL 7 DAY
      GROUP BY 1, 2, 3)
SELECT date, keyword, daily, CAST(baseline AS DOUBLE) AS baseline FROM b WHERE daily >= 20 AND daily > 2 * baseline
"""
)


def keyword_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts mentioning both instruments of each pair."""
    w = _posts(spark, tables_dir)
    return trends.keyword_cooccurrence(marts.collapse_repeats(w, marts.with_hits()))


KEYWORD_COOCCURRENCE_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS}
SELECT a.keyword AS keyword_a, b.keyword AS keyword_b,
       (SELECT count(*) FROM w WHERE contains(lower(tweet), a.keyword) AND contains(lower(tweet), b.keyword)) AS posts
FROM kw a JOIN kw b ON a.keyword < b.keyword
"""


def keyword_daily_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each day's posts that mention each keyword (zeros kept)."""
    w = _posts(spark, tables_dir)
    return trends.keyword_daily_share(marts.collapse_repeats(w, "created_at", marts.with_hits()))


KEYWORD_DAILY_SHARE_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS},
d AS (SELECT {_LOCAL} AS date, tweet FROM w WHERE created_at IS NOT NULL),
p AS (SELECT date, count(*) AS posts FROM d GROUP BY 1),
m AS (SELECT date, keyword, count(*) AS n FROM d JOIN kw ON contains(lower(d.tweet), kw.keyword) GROUP BY 1, 2)
SELECT p.date, kw.keyword, p.posts, CAST(coalesce(m.n, 0) AS BIGINT) AS mentions,
       coalesce(m.n, 0) / p.posts AS share
FROM p CROSS JOIN kw LEFT JOIN m ON m.date = p.date AND m.keyword = kw.keyword
"""


def keyword_weekday_hour_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mentions per Jakarta ISO weekday, hour of day and keyword."""
    w = _posts(spark, tables_dir)
    return trends.weekday_hour_matrix(marts.collapse_repeats(w, "created_at", marts.with_hits()))


KEYWORD_WEEKDAY_HOUR_MATRIX_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS}
SELECT CAST(isodow(created_at + INTERVAL 7 HOUR) AS INTEGER) AS weekday,
       CAST(extract(hour FROM created_at + INTERVAL 7 HOUR) AS INTEGER) AS hour, keyword, count(*) AS total
FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword)
WHERE created_at IS NOT NULL GROUP BY 1, 2, 3
"""


def hourly_volume_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly mentions per keyword over a gap-free hour calendar."""
    w = _posts(spark, tables_dir)
    return trends.hourly_volume_series(marts.collapse_repeats(w, "created_at", marts.with_hits()))


HOURLY_VOLUME_SERIES_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS},
d AS (SELECT date_trunc('hour', created_at) AS hour_start, tweet FROM w WHERE created_at IS NOT NULL),
cal AS (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM d),
c AS (SELECT hour_start, keyword, count(*) AS n FROM d JOIN kw ON contains(lower(d.tweet), kw.keyword) GROUP BY 1, 2)
SELECT cal.hour_start, kw.keyword, CAST(coalesce(c.n, 0) AS BIGINT) AS total
FROM cal CROSS JOIN kw LEFT JOIN c ON c.hour_start = cal.hour_start AND c.keyword = kw.keyword
"""


def author_keyword_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per author and instrument: posts, mentions and the share about it."""
    w = _posts(spark, tables_dir)
    return trends.author_keyword_affinity(marts.collapse_repeats(w, "user_name", marts.with_hits()))


AUTHOR_KEYWORD_AFFINITY_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS},
a AS (SELECT user_name, count(*) AS posts FROM w WHERE user_name IS NOT NULL GROUP BY 1),
m AS (SELECT user_name, keyword, count(*) AS mentions FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword)
      WHERE user_name IS NOT NULL GROUP BY 1, 2)
SELECT m.user_name, m.keyword, a.posts, m.mentions, m.mentions / a.posts AS share
FROM m JOIN a USING (user_name)
"""


def post_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily distribution of curated text lengths (min, max, mean, lower median)."""
    w = _posts(spark, tables_dir)
    return trends.length_profile(marts.collapse_repeats(w, "created_at", F.char_length("tweet").alias("len")))


POST_LENGTH_PROFILE_SQL = f"""
WITH {_DISTINCT},
d AS (SELECT {_LOCAL} AS date, CAST(length(tweet) AS INTEGER) AS len FROM w
      WHERE created_at IS NOT NULL AND tweet IS NOT NULL),
r AS (SELECT date, len, count(*) OVER (PARTITION BY date ORDER BY len) AS le,
             count(*) OVER (PARTITION BY date) AS n FROM d)
SELECT date, any_value(n) AS posts, min(len) AS min_len, max(len) AS max_len,
       CAST((SELECT avg(len) FROM d d2 WHERE d2.date = r.date) AS DOUBLE) AS avg_len,
       min(len) FILTER (WHERE le * 2 >= n) AS p50_len
FROM r GROUP BY date
"""


def approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate daily 50th, 90th and 99th percentiles of curated text length."""
    w = _posts(spark, tables_dir)
    return trends.approx_length_quantiles(marts.collapse_repeats(w, "created_at", F.char_length("tweet").alias("len")))


def top_terms_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty words most often accompanying each instrument."""
    w = _posts(spark, tables_dir)
    return terms.top_terms_per_keyword(marts.collapse_repeats(w, "tweet"))


TOP_TERMS_PER_KEYWORD_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS},
t AS (SELECT DISTINCT w.id, kw.keyword, tok AS term
      FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword),
      unnest(regexp_split_to_array(lower(w.tweet), '[^a-z0-9]+')) AS u(tok)
      WHERE tok <> '' AND NOT contains(tok, 'saham') AND NOT contains(tok, 'reksadana') AND NOT contains(tok, 'sukuk')),
c AS (SELECT keyword, term, count(*) AS posts FROM t GROUP BY 1, 2),
r AS (SELECT keyword, CAST(row_number() OVER (PARTITION BY keyword ORDER BY posts DESC, term) AS INTEGER) AS rank,
             term, posts FROM c)
SELECT * FROM r WHERE rank <= 20
"""


def approx_top_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifty words found in most curated posts."""
    w = _posts(spark, tables_dir)
    return terms.top_terms(marts.collapse_repeats(w, "tweet"))


def stratified_sample_per_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible uniform sample of up to 100 posts per keyword."""
    w = _posts(spark, tables_dir)
    return trends.stratified_sample(marts.collapse_repeats(w, "tweet"))


def near_duplicate_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of curated posts whose word 3-shingles have Jaccard index of at least 0.8."""
    from ..operators import similarity

    w = _posts(spark, tables_dir)
    return similarity.near_duplicates(marts.collapse_repeats(w, "tweet"))


def keyword_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast daily mentions per keyword for the next seven Jakarta days."""
    from ..operators import models

    return models.forecast_daily(_daily_series(spark, tables_dir))


def author_retention_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta week: active authors and the share who post again the next week."""
    w = _posts(spark, tables_dir)
    return trends.weekly_retention(marts.collapse_repeats(w, "created_at", "user_name"))


AUTHOR_RETENTION_WEEKLY_SQL = f"""
WITH {_DISTINCT},
aw AS (SELECT DISTINCT user_name, date_trunc('week', {_LOCAL}) AS week FROM w
       WHERE created_at IS NOT NULL AND user_name IS NOT NULL),
g AS (SELECT a.week, count(*) AS authors,
             count(*) FILTER (WHERE EXISTS (SELECT 1 FROM aw b WHERE b.user_name = a.user_name
                                            AND b.week = a.week + INTERVAL 7 DAY)) AS retained
      FROM aw a GROUP BY a.week)
SELECT CAST(week AS DATE) AS week, authors, retained, retained / authors AS retention
FROM g WHERE week < (SELECT max(week) FROM aw)
"""


KEYWORD_VOLUME_FORECAST_SQL = (
    _SERIES
    + """,
l AS (SELECT keyword, max(date) AS last FROM s GROUP BY keyword),
m AS (SELECT s.keyword, l.last, quantile_cont(s.daily, 0.5) AS level
      FROM s JOIN l USING (keyword) WHERE s.date > l.last - INTERVAL 28 DAY GROUP BY s.keyword, l.last)
SELECT CAST(m.last + INTERVAL (h) DAY AS DATE) AS date, m.keyword, CAST(greatest(m.level, 0) AS DOUBLE) AS forecast
FROM m, range(1, 8) AS r(h)
"""
)


APPROX_TOP_TERMS_SQL = f"""
WITH {_DISTINCT},
t AS (SELECT DISTINCT id, tok AS term FROM w, unnest(regexp_split_to_array(lower(w.tweet), '[^a-z0-9]+')) AS u(tok)
      WHERE tok <> '')
SELECT term, count(*) AS posts_est FROM t GROUP BY term ORDER BY posts_est DESC, term LIMIT 50
"""


NEAR_DUPLICATE_POSTS_SQL = f"""
WITH {_DISTINCT},
tk AS (SELECT id, list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9]+'), lambda t: t <> '') AS toks FROM w),
sh AS (SELECT DISTINCT id, array_to_string(toks[i:i + 2], ' ') AS shingle
       FROM tk, range(1, len(toks) - 1) AS r(i) WHERE len(toks) >= 3),
n AS (SELECT id, count(*) AS size FROM sh GROUP BY id),
p AS (SELECT a.id AS id_a, b.id AS id_b, count(*) AS inter FROM sh a JOIN sh b ON a.shingle = b.shingle AND a.id < b.id
      GROUP BY 1, 2)
SELECT id_a, id_b, inter / (na.size + nb.size - inter) AS similarity
FROM p JOIN n na ON na.id = p.id_a JOIN n nb ON nb.id = p.id_b
WHERE inter / (na.size + nb.size - inter) >= 0.8
"""


def keyword_counts_in_zone(spark: SparkSession, tables_dir: str, zone: str = "Europe/Amsterdam") -> DataFrame:
    """Daily keyword mentions by the calendar of a named time zone, with the length of each day."""
    d = marts.collapse_repeats(_posts(spark, tables_dir), "created_at", marts.with_hits())
    return trends.keyword_counts_in_zone(d, zone)


KEYWORD_COUNTS_IN_ZONE_SQL = f"""
WITH {_DISTINCT}, {_KEYWORDS},
d AS (SELECT CAST(created_at AT TIME ZONE 'Europe/Amsterdam' AS DATE) AS date, keyword, count(*) AS total
      FROM w JOIN kw ON contains(lower(w.tweet), kw.keyword) WHERE created_at IS NOT NULL GROUP BY 1, 2),
h AS (SELECT *, (epoch(CAST(date + 1 AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')
                 - epoch(CAST(date AS TIMESTAMP) AT TIME ZONE 'Europe/Amsterdam')) / 3600 AS day_hours FROM d)
SELECT date, keyword, total, day_hours, total / day_hours AS per_hour FROM h
"""



def keyword_audience_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct authors per Jakarta date and instrument: on the date, and in the 7 and 30 days ending with it."""
    return audiences.audience_reach(_posts(spark, tables_dir))


KEYWORD_AUDIENCE_REACH_SQL = f"""
WITH d AS (SELECT DISTINCT {_LOCAL} AS date, user_name, lower(tweet) AS tweet FROM warehouse_posts
           WHERE created_at IS NOT NULL AND user_name IS NOT NULL),
kw(keyword) AS (VALUES ('saham'), ('reksadana'), ('sukuk'), ('any')),
a AS (SELECT DISTINCT date, keyword, user_name FROM d JOIN kw
      ON contains(tweet, keyword) AND keyword <> 'any'
         OR keyword = 'any' AND (contains(tweet, 'saham') OR contains(tweet, 'reksadana') OR contains(tweet, 'sukuk'))),
cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM d)
SELECT cal.date, kw.keyword, count(DISTINCT user_name) FILTER (WHERE a.date = cal.date) AS authors_1d,
       count(DISTINCT user_name) FILTER (WHERE a.date > cal.date - 7) AS authors_7d, count(DISTINCT user_name) AS authors_30d
FROM cal CROSS JOIN kw LEFT JOIN a ON a.keyword = kw.keyword AND a.date BETWEEN cal.date - 29 AND cal.date
GROUP BY 1, 2
"""


def instrument_journeys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many authors who took up one instrument later took up another, and how soon."""
    return audiences.journeys(_posts(spark, tables_dir))


INSTRUMENT_JOURNEYS_SQL = f"""
WITH {_KEYWORDS},
f AS (SELECT user_name, keyword, min(created_at) AS at FROM warehouse_posts JOIN kw ON contains(lower(tweet), keyword)
      WHERE created_at IS NOT NULL AND user_name IS NOT NULL GROUP BY 1, 2),
p AS (SELECT x.keyword AS from_keyword, y.keyword AS to_keyword FROM kw x JOIN kw y ON x.keyword <> y.keyword),
m AS (SELECT p.*, a.user_name, CAST(ceil((epoch_us(b.at) - epoch_us(a.at)) / 86400000000) AS INTEGER) AS days
      FROM p JOIN f a ON a.keyword = from_keyword LEFT JOIN f b ON b.keyword = to_keyword AND b.user_name = a.user_name
      WHERE b.at IS NULL OR b.at > a.at)
SELECT from_keyword, to_keyword, count(user_name) AS authors, count(days) AS moved,
       CASE WHEN count(user_name) > 0 THEN count(days) / count(user_name) END AS share, quantile_disc(days, 0.5) AS median_days
FROM p LEFT JOIN m USING (from_keyword, to_keyword) GROUP BY 1, 2
"""


def keyword_spike_causes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words that gained most on each day that an instrument's mentions jumped."""
    posts = marts.collapse_repeats(_posts(spark, tables_dir), "created_at", "user_name", "tweet")
    return terms.spike_causes(posts, keyword_spike_days(spark, tables_dir))


KEYWORD_SPIKE_CAUSES_SQL = f"""
WITH spikes AS ({KEYWORD_SPIKE_DAYS_SQL}), {_DISTINCT},
r AS (SELECT s.date, s.keyword, {_LOCAL} = s.date AS now, w.id, user_name, tweet
      FROM spikes s JOIN w ON contains(lower(tweet), s.keyword) AND {_LOCAL} BETWEEN s.date - 7 AND s.date),
n AS (SELECT date, keyword, count(*) FILTER (WHERE now) AS posts, count(*) FILTER (WHERE NOT now) AS earlier FROM r GROUP BY 1, 2),
t AS (SELECT DISTINCT date, keyword, now, id, user_name, term FROM r, unnest(regexp_split_to_array(lower(tweet), '[^a-z0-9]+')) AS u(term)
      WHERE term <> '' AND NOT contains(term, 'saham') AND NOT contains(term, 'reksadana') AND NOT contains(term, 'sukuk')),
c AS (SELECT date, keyword, term, count(*) FILTER (WHERE now) AS posts, count(DISTINCT user_name) FILTER (WHERE now) AS authors,
             count(*) FILTER (WHERE NOT now) AS earlier FROM t GROUP BY 1, 2, 3),
g AS (SELECT c.date, c.keyword, term, c.posts, authors, c.posts / n.posts AS share,
             CASE WHEN n.earlier > 0 THEN c.earlier / n.earlier ELSE 0 END AS usual_share FROM c JOIN n USING (date, keyword))
SELECT date, keyword,
       CAST(row_number() OVER (PARTITION BY date, keyword ORDER BY round(share - usual_share, 6) DESC, term) AS INTEGER) AS rank,
       term, posts, authors, share, usual_share
FROM g WHERE round(share - usual_share, 6) > 0
QUALIFY rank <= 10
"""


# What people looking for investment advice typed.
SEARCH_TEXTS = ("saham dividen", "reksadana pemula aman", "sukuk ritel kupon")


def search_curated_posts(
    spark: SparkSession, tables_dir: str, queries=SEARCH_TEXTS, index: str | None = None
) -> DataFrame:
    """The ten best posts of the history for each search text; ``index`` names an index built before."""
    if index is None:
        index = scratch_path(spark, "fulltext")
        fulltext.build_index(_posts(spark, tables_dir), index)
    return fulltext.search(spark, index, queries)


SEARCH_CURATED_POSTS_SQL = f"""
WITH {_DISTINCT},
docs AS (SELECT id, list_filter(regexp_split_to_array(lower(tweet), '[^a-z0-9]+'), lambda t: t <> '') AS terms FROM w),
d AS (SELECT id, terms, len(terms) AS l FROM docs WHERE len(terms) > 0),
q AS (SELECT DISTINCT query, unnest(string_split(query, ' ')) AS term
      FROM (VALUES {', '.join(f"('{q}')" for q in SEARCH_TEXTS)}) v(query)),
p AS (SELECT id, l, term, count(*) AS f FROM (SELECT id, l, unnest(terms) AS term FROM d) GROUP BY ALL),
n AS (SELECT term, count(*) AS n FROM p GROUP BY term),
a AS (SELECT count(*) AS total, avg(l) AS mean FROM d),
s AS (SELECT query, id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * l / mean)), 6) AS score
      FROM q JOIN p USING (term) JOIN n USING (term), a GROUP BY query, id),
r AS (SELECT query, CAST(row_number() OVER (PARTITION BY query ORDER BY score DESC, id) AS INTEGER) AS rank, id, score,
             count(*) OVER (PARTITION BY query) AS hits FROM s)
SELECT * FROM r WHERE rank <= 10
"""


def keyword_sentiment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per Jakarta day and keyword, the shares of positive and negative posts.

    The tone of a post comes from a model of the labelled sample; its accuracy on
    labels kept out of training goes to the ``tone_model_accuracy`` table.
    """
    posts = _posts(spark, tables_dir)
    labelled = stage(models.labelled_tones(posts, tables.post_tones(spark, tables_dir)), "tones")
    replace_mart(models.tone_accuracy(labelled), f"{MART_DATABASE}.tone_model_accuracy")
    mentioning = posts.withColumn("hits", marts.hits_of(posts)).where("size(hits) > 0 AND created_at IS NOT NULL")
    judged = models.with_tone(models.fit_tone_model(labelled), mentioning)
    return trends.tone_shares(marts.collapse_repeats(judged, "created_at", "hits", "tone"))
