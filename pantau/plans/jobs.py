"""The pipeline's end-to-end batch jobs: daily curation and the mart refresh."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config, schemas
from ..functions import keywords, times
from ..operators import audit, curate, marts
from ..session import broadcast_if_small, scratch_path, stage, use_utc
from ..sources import lake, search, tables, warehouse
from ..streaming import jobs as streams

MART_TABLES = (
    "total_tweet",
    "total_tweet_per_keyword",
    "total_tweet_daily_per_keyword",
    "total_tweet_hourly_per_keyword",
    "most_active_user",
)


def curate_day(
    spark: SparkSession,
    raw: DataFrame,
    day: _dt.date | None = None,
    table: str = "pantau_warehouse.curated_posts",
    search_path: str | None = None,
    mode: str = "overwrite",
    index: str = "posts",
) -> DataFrame:
    """Curate one local day of raw posts into the warehouse table and the search feed.

    ``raw`` is the lake (date-partitioned, so the day filter prunes folders):
    the ingested payload envelope or landed post columns, or any frame of raw
    posts. ``day`` defaults to yesterday in Jakarta.
    The day's partition is replaced, so a rerun changes nothing; the search
    documents are written from the loaded partition, keyed by id.
    """
    use_utc(spark)
    day = day or lake.previous_local_day(_dt.datetime.now(_dt.timezone.utc))
    if "payload" in raw.columns:
        raw = lake.posts_from_envelope(raw)
    dated = raw if "local_date" in raw.columns else lake.with_lake_date(raw)
    day_rows = dated.where(F.col("local_date") == F.lit(day))
    curated = curate.curate_posts(day_rows.drop("local_date"))
    warehouse.load_curated_day(curated, table, day, mode)
    loaded = spark.table(table).where(F.col("local_date") == F.lit(day)).select(*schemas.CURATED_COLUMNS)
    docs = search.search_documents(loaded)
    search.export_search_documents(docs, index, path=search_path or scratch_path(spark, "search"))
    return loaded


def curate_lake_days(spark: SparkSession, raw: DataFrame, table: str) -> DataFrame:
    """Curate every local day of the lake at once and replace each day's partition."""
    use_utc(spark)
    if "payload" in raw.columns:
        raw = lake.posts_from_envelope(raw).drop("local_date")
    warehouse.load_curated_days(curate.curate_posts(raw), table)
    return spark.table(table)


def refresh_marts(spark: SparkSession, history: DataFrame, database: str = "pantau_marts") -> DataFrame:
    """Rebuild the five marts from the whole curated history in one run.

    Verbatim repeats are collapsed once into a staged copy that all five
    marts read. Returns one row per mart with its row count.
    """
    use_utc(spark)
    # A text matters only for the keywords in it, and those are all that is shuffled of it.
    matched = F.array_join(keywords.keyword_hits("tweet", config.KEYWORDS), "\n").alias("tweet")
    repaired = stage(marts.collapse_repeats(history.select("id", "created_at", "user_name", matched)), "history")
    results = {
        "total_tweet": marts.total_tweet(repaired),
        "total_tweet_per_keyword": marts.total_tweet_per_keyword(repaired),
        "total_tweet_daily_per_keyword": marts.total_tweet_daily_per_keyword(repaired),
        "total_tweet_hourly_per_keyword": marts.total_tweet_hourly_per_keyword(repaired),
        "most_active_user": marts.most_active_user(repaired),
    }
    summary = None
    for name, df in results.items():
        written = warehouse.replace_mart(df, f"{database}.{name}")
        row = written.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("mart"), "rows")
        summary = row if summary is None else summary.unionByName(row)
    return summary


def update_marts(spark: SparkSession, history_table: str, days, database: str = "pantau_marts") -> None:
    """Bring the five marts up to date after the posts of ``days`` changed in the history.

    Counts per day are kept beside the history, so only those days are read again. The
    first run counts every day.
    """
    use_utc(spark)
    counts = f"{history_table}_day_counts"
    posts = spark.table(history_table)
    warehouse.create_day_table(spark, counts, schemas.DAY_COUNT)
    if not spark.table(counts).take(1):
        days = warehouse.days_of(posts)
    if days:
        warehouse.replace_days(spark, counts, stage(marts.day_counts(posts.where(warehouse.in_days(days))), "day-counts"), days)
    for name, df in marts.marts_from_day_counts(spark.table(counts)).items():
        warehouse.replace_mart(df, f"{database}.{name}")


def refresh_marts_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild all five marts from the curated history table; one row per mart."""
    return refresh_marts(spark, tables.warehouse_posts(spark, tables_dir))


def load_history(posts: DataFrame, table: str) -> None:
    """Load curated posts into a history table partitioned by local date."""
    warehouse.load_curated_days(posts.withColumn("local_date", times.offset_date("created_at")), table)


def merge_into_history(spark: SparkSession, table: str, curated: DataFrame) -> DataFrame:
    """Upsert curated rows (with ``local_date``) into a history table by id and return the history.

    The latest row of each id counts. Days that neither lose nor gain rows keep their files.
    """
    source = stage(curate.latest_per_id(curated).select(*schemas.CURATED_COLUMNS, "local_date"), "merge")
    warehouse.replace_posts(spark, table, source.select("id"), source)
    return spark.table(table).select(*schemas.CURATED_COLUMNS)


def erase_account(
    spark: SparkSession,
    lake_table: str,
    history_table: str,
    screen_name: str,
    search_path: str,
    index: str = "posts",
    database: str = "pantau_marts",
) -> DataFrame:
    """Remove all posts of one account from the lake, the history, the search index and the marts.

    A row is the account's when its author has this name in any case, or has the user id
    of a lake row with this name. Every copy of such a row's post goes, also one without
    author data; posts of others that mention the account stay. Returns, per store and
    local date that lost rows, the numbers of rows removed and kept.
    """
    use_utc(spark)
    stored, history = spark.table(lake_table), spark.table(history_table)
    author = stored.select("id", F.col("user.id").alias("account"), F.lower("user.screen_name").alias("name"))
    name = F.lower(F.lit(screen_name))
    accounts = author.where((F.col("name") == name) & F.col("account").isNotNull()).select("account").distinct()
    by_name = author.where(F.col("name") == name).select("id")
    by_account = author.join(broadcast_if_small(accounts, "accounts"), "account", "left_semi").select("id")
    by_user_name = history.where(F.lower("user_name") == name).select("id")
    ids = stage(by_name.union(by_account).union(by_user_name).distinct(), "erased")
    removed = [
        warehouse.replace_posts(spark, table, ids).select(F.lit(store).alias("store"), "local_date", "removed", "kept")
        for store, table in (("lake", lake_table), ("history", history_table))
    ]
    search.delete_search_documents(ids, index, search_path)
    refresh_marts(spark, spark.table(history_table), database)
    return removed[0].unionByName(removed[1])


def mart_rows(spark: SparkSession, database: str = "pantau_marts") -> DataFrame:
    """All rows of the five marts in one table: ``mart, date, hour, keyword, user_name, total, rank``."""
    kinds = {"date": "date", "hour": "long", "keyword": "string", "user_name": "string", "total": "long", "rank": "long"}
    rows = None
    for mart in MART_TABLES:
        df = spark.table(f"{database}.{mart}").withColumnRenamed("total_tweet", "total")
        cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(kind).alias(c) for c, kind in kinds.items()]
        df = df.select(F.lit(mart).alias("mart"), *cols)
        rows = df if rows is None else rows.unionByName(df)
    return rows


def topic_to_marts(
    spark: SparkSession, messages: DataFrame, history_table: str, root: str, database: str = "pantau_marts"
) -> DataFrame:
    """The whole chain: land the stream ``messages`` in a JSON lake, curate the days that got
    new posts, bring what changed into the history, the search documents and the marts.

    All files and checkpoints are below ``root``; a run with the same ``root`` goes on
    where the last one stopped, and one without new messages writes nothing.
    """
    use_utc(spark)
    streams.land_json_posts(messages, f"{root}/lake", f"{root}/quarantine", f"{root}/checkpoints")
    by_day = f"{history_table}_by_day"
    warehouse.create_curated_table(spark, by_day, f"{root}/by-day")

    def process(batch: DataFrame, batch_id: int) -> None:
        days = warehouse.days_of(batch)
        if days:
            changed = curate_changed_days(spark, f"{root}/lake", by_day, history_table, days, f"{root}/search")
            update_marts(spark, history_table, changed, database)

    streams.follow_lake(spark, f"{root}/lake", process, f"{root}/checkpoints/curation")
    if not spark.catalog.tableExists(f"{database}.{MART_TABLES[-1]}"):
        update_marts(spark, history_table, set(), database)
    return mart_rows(spark, database)


def curate_changed_days(spark: SparkSession, lake_path: str, by_day: str, history_table: str, days, search_path: str) -> set:
    """Curate ``days`` of a JSON lake anew and carry over to the history and search index what changed.

    ``by_day`` holds the curated posts of each lake day. The history has each post once, as
    of its latest day. Returns the days of the history that lost or gained rows.
    """
    raw = lake.with_post_id(spark.read.schema(lake.DATED_POST).json(lake_path).where(warehouse.in_days(days)).drop("local_date"))
    fresh = stage(curate.curate_posts(raw), "curated")
    before = spark.table(by_day).where(warehouse.in_days(days))
    ids = stage(fresh.exceptAll(before).union(before.exceptAll(fresh)).select("id").distinct(), "changed-ids")
    if not ids.take(1):
        return set()
    warehouse.replace_days(spark, by_day, fresh, days)
    now = stage(curate.latest_per_id(spark.table(by_day).join(ids, "id", "left_semi")), "changed")
    lost = warehouse.replace_posts(spark, history_table, ids, now)
    search.export_search_documents(search.search_documents(now), "posts", path=search_path)
    search.delete_search_documents(ids.join(now, "id", "left_anti"), "posts", search_path)
    return warehouse.days_of(lost) | warehouse.days_of(now)


SENT_UNTIL = "pantau.sent_until"


def publish_changes(
    spark: SparkSession, raw: DataFrame, table: str, search_path: str, since: _dt.datetime | None = None, index: str = "posts"
) -> DataFrame:
    """Send what changed in the raw posts since the last run to a curated table and the search index.

    Only posts with a row landed at ``since`` or later are curated and compared with what
    ``table`` holds. ``since`` defaults to the latest landing time that the last run saw, which the
    table remembers. Returns one row for each post that was ``added``, ``changed`` or ``removed``, with its present
    columns, all null when it is gone. A second run returns no rows and writes nothing.
    """
    use_utc(spark)
    warehouse.create_curated_table(spark, table)
    known = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    mark = F.lit(since) if since else F.lit(known.get(SENT_UNTIL)).cast("timestamp")
    landed = raw if since is None and SENT_UNTIL not in known else raw.where(F.col("landed_at") >= mark)
    ids = broadcast_if_small(landed.select("id").distinct(), "landed-ids")
    now = curate.latest_per_id(curate.curate_posts(raw.join(ids, "id", "left_semi")))
    sent = spark.table(table).join(ids, "id", "left_semi")
    others = [c for c in schemas.CURATED_COLUMNS if c != "id"]
    both = sent.select("id", F.struct(*others).alias("old")).join(
        now.select("id", F.struct(*others).alias("new"), "local_date"), "id", "full")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    changes = stage(both.where(~F.col("old").eqNullSafe(F.col("new"))).select("id", change.alias("change"), "new.*", "local_date"), "changes")
    if changes.take(1):
        present = changes.where("change != 'removed'")
        warehouse.replace_posts(spark, table, changes.select("id"), present)
        search.export_search_documents(search.search_documents(present), index, path=search_path)
        search.delete_search_documents(changes.where("change = 'removed'"), index, search_path)
    until = landed.agg(F.max("landed_at").cast("string").alias("at")).first().at
    if until and until != known.get(SENT_UNTIL):
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{SENT_UNTIL}' = '{until}')")
    return changes.drop("local_date")


def update_author_profiles(spark: SparkSession, raw: DataFrame, table: str, since: _dt.datetime | None = None) -> DataFrame:
    """Bring an author dimension table up to date with the raw posts landed at ``since`` or later, or with all.

    Only the accounts of those posts are counted again, over all their posts; a post without a landing
    time counts as new. Returns the whole dimension.
    """
    if since is not None:
        new = F.coalesce(F.col("landed_at") >= F.lit(since), F.lit(True))
        accounts = broadcast_if_small(raw.where(new).select(F.col("user.id").alias("_account")).distinct(), "accounts")
        raw = raw.join(accounts, F.col("user.id") == F.col("_account"), "left_semi")
    return warehouse.merge_into_table(spark, table, audit.author_profiles(raw), "user_id")
