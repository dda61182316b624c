"""The warehouse: curated table loads, merges, repairs and mart replacement.

Tables are Parquet datasets registered in the session catalog with explicit
locations, so a connector-backed catalog can take their place unchanged.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..session import stage, work_dir


def warehouse_root(spark: SparkSession) -> str:
    """Default root for warehouse table locations, below the shared work folder."""
    return f"{work_dir(spark)}/warehouse"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a database if absent, at ``location`` or below the warehouse root."""
    loc = location or f"{warehouse_root(spark)}/{database}.db"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{loc}'")


def _split(table: str) -> tuple[str, str]:
    db, _, name = table.rpartition(".")
    return db or "default", name


def table_location(spark: SparkSession, table: str) -> str:
    db, name = _split(table)
    return f"{warehouse_root(spark)}/{db}.db/{name}"


def replace_mart(df: DataFrame, table: str, location: str | None = None) -> DataFrame:
    """Replace a mart table with a query result (``CREATE OR REPLACE TABLE ... AS``).

    Each replacement is written to a fresh folder, and only then is the table
    pointed at it, so readers see either the old or the new mart.
    """
    spark = df.sparkSession
    db, name = _split(table)
    ensure_database(spark, db)
    base = location or table_location(spark, table)
    path = f"{base}/v-{uuid.uuid4().hex[:12]}"
    df.write.mode("overwrite").parquet(path)
    qualified = f"`{db}`.`{name}`"
    if spark.catalog.tableExists(f"{db}.{name}") and spark.table(qualified).schema == spark.read.parquet(path).schema:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{path}'")
        spark.catalog.refreshTable(qualified)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {qualified}")
        spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{path}'")
    return spark.table(qualified)


def create_curated_table(spark: SparkSession, table: str, location: str | None = None) -> None:
    """Create the curated table, partitioned by local date, if it does not exist."""
    create_day_table(spark, table, schemas.CURATED, location)


def create_day_table(spark: SparkSession, table: str, schema: T.StructType, location: str | None = None) -> None:
    """Create a table partitioned by ``local_date`` if it does not exist; days already stored there are found."""
    if spark.catalog.tableExists(table):
        return
    db, name = _split(table)
    ensure_database(spark, db)
    loc = location or table_location(spark, table)
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "local_date")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{db}`.`{name}` ({cols}, local_date date) "
        f"USING parquet PARTITIONED BY (local_date) LOCATION '{loc}'"
    )
    try:
        spark.read.schema(schema).parquet(loc)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        return
    spark.sql(f"MSCK REPAIR TABLE `{db}`.`{name}`")


def load_curated_day(df: DataFrame, table: str, day: _dt.date, mode: str = "overwrite") -> None:
    """Load one local day of curated rows.

    ``overwrite`` replaces exactly that day's partition (a static partition
    spec, so other days are never touched and an empty day clears stale rows);
    ``append`` adds rows as the original loader did.
    """
    spark = df.sparkSession
    create_curated_table(spark, table)
    view = f"_curated_day_{uuid.uuid4().hex[:8]}"
    df.select(*schemas.CURATED_COLUMNS).createOrReplaceTempView(view)
    verb = "OVERWRITE" if mode == "overwrite" else "INTO"
    db, name = _split(table)
    spark.sql(
        f"INSERT {verb} `{db}`.`{name}` PARTITION (local_date = DATE '{day.isoformat()}') "
        f"SELECT {', '.join(schemas.CURATED_COLUMNS)} FROM {view}"
    )
    spark.catalog.dropTempView(view)


def load_curated_days(df: DataFrame, table: str) -> None:
    """Replace every local-date partition present in ``df`` (null dates included)."""
    create_curated_table(df.sparkSession, table)
    load_days(df, table)


def load_days(df: DataFrame, table: str) -> None:
    """Replace the partitions of ``table`` whose local dates occur in ``df`` (see ``load_partitions``)."""
    load_partitions(df, table, "local_date")


def load_partitions(df: DataFrame, table: str, by: str) -> None:
    """Replace the partitions of ``table`` whose values of its partition column ``by`` occur in ``df``.

    ``df`` may read the table itself: new files are moved in only when all are written.
    """
    spark = df.sparkSession
    db, name = _split(table)
    view = f"_partitions_{uuid.uuid4().hex[:8]}"
    cols = ", ".join(f"`{c}`" for c in spark.table(table).columns if c != by)
    # Rebalanced by partition: few files in each; adaptive execution splits an oversized one.
    df.hint("rebalance", by).createOrReplaceTempView(view)
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        spark.sql(f"INSERT OVERWRITE `{db}`.`{name}` PARTITION ({by}) SELECT {cols}, {by} FROM {view}")
    finally:
        spark.conf.set(key, before)
        spark.catalog.dropTempView(view)


def in_days(days) -> Column:
    """Whether ``local_date`` is one of ``days``, which may hold None."""
    return F.coalesce(F.col("local_date").isin([d for d in days if d is not None]), F.lit(None in days))


def days_of(df: DataFrame) -> set[_dt.date | None]:
    """The distinct ``local_date`` values: one for each day of the calendar, whatever the size of the table."""
    return {r["local_date"] for r in df.select("local_date").distinct().collect()}


def replace_days(spark: SparkSession, table: str, rows: DataFrame, days) -> None:
    """Make ``rows`` all that a table partitioned by ``local_date`` holds of ``days``."""
    filled = days_of(rows)
    if filled:
        load_days(rows, table)
    for day in set(days) - filled:
        _empty_day(spark, table, day)
    spark.catalog.refreshTable(table)


def replace_posts(spark: SparkSession, table: str, ids: DataFrame, new: DataFrame | None = None) -> DataFrame:
    """Remove the posts named in ``ids`` (one ``id`` column, distinct) from a table
    partitioned by ``local_date`` and add the rows of ``new``.

    Only days that lose or gain rows are rewritten. Returns ``local_date``,
    ``removed`` and ``kept`` (numbers of rows) for each day that lost some.
    """
    stored = spark.table(table)
    marked = stored.select("id", "local_date").join(ids.select("id", F.lit(True).alias("_gone")), "id", "left")
    lost = stage(
        marked.groupBy("local_date")
        .agg(F.count("_gone").alias("removed"), F.count_if(F.col("_gone").isNull()).alias("kept"))
        .where("removed > 0"),
        "removed",
    )
    emptied, touched = days_of(lost.where("kept = 0")), days_of(lost)
    gaining = days_of(new) if new is not None else set()
    if not touched | gaining:
        return lost
    rows = stored.where(in_days(touched | gaining)).join(ids, "id", "left_anti").select(*stored.columns)
    load_days(rows if new is None else rows.unionByName(new.select(*stored.columns)), table)
    for day in emptied - gaining:
        _empty_day(spark, table, day)
    spark.catalog.refreshTable(table)
    return lost


def add_posts(spark: SparkSession, table: str, new: DataFrame) -> None:
    """Add the rows of ``new`` to a table partitioned by ``local_date``, in place of those with
    the same id on the same day. Only the days of ``new`` are read and rewritten."""
    days = days_of(new)
    if not days:
        return
    stored = spark.table(table)
    kept = stored.where(in_days(days)).join(new.select("id"), "id", "left_anti").select(*stored.columns)
    load_days(kept.unionByName(new.select(*stored.columns)), table)
    spark.catalog.refreshTable(table)


def _empty_day(spark: SparkSession, table: str, day: _dt.date | None) -> None:
    view = f"_nothing_{uuid.uuid4().hex[:8]}"
    schema = T.StructType([f for f in spark.table(table).schema.fields if f.name != "local_date"])
    spark.createDataFrame([], schema).createOrReplaceTempView(view)
    value = "NULL" if day is None else f"DATE '{day.isoformat()}'"
    spark.sql(f"INSERT OVERWRITE {table} PARTITION (local_date = {value}) SELECT * FROM {view}")
    spark.catalog.dropTempView(view)


def merge_by_key(target: DataFrame, source: DataFrame, key: str, cols=None) -> DataFrame:
    """Upsert: source rows replace target rows with the same key; the rest stay.

    ``source`` must hold one row per key. The anti join shuffles both sides on
    the key once; nothing is broadcast unless the runtime finds a side small.
    """
    cols = list(cols or source.columns)
    kept = target.select(*cols).join(source.select(key), key, "left_anti")
    return kept.unionByName(source.select(*cols))


def merge_by_id(target: DataFrame, source: DataFrame) -> DataFrame:
    """Upsert curated posts by id (see ``merge_by_key``)."""
    return merge_by_key(target, source, "id", schemas.CURATED_COLUMNS)


def merge_into_table(spark: SparkSession, table: str, source: DataFrame, key: str, parts: int = 64) -> DataFrame:
    """Upsert ``source``, which has one row per ``key``, into a catalog table and return the table's rows.

    The table is kept in ``parts`` partitions by a hash of the key (column ``part``). Only those
    with a new or changed row are rewritten, so a rerun with the same source writes nothing.
    A null key is a key like any other. The first call creates the table.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
    columns = source.columns
    source = stage(source.withColumn("part", part), "upsert")
    if not spark.catalog.tableExists(table):
        db, name = _split(table)
        ensure_database(spark, db)
        path = f"{table_location(spark, table)}/v-{uuid.uuid4().hex[:12]}"
        source.hint("rebalance", "part").write.partitionBy("part").format("parquet").option("path", path).saveAsTable(f"{db}.{name}")
        return spark.table(table).select(*columns)
    stored = spark.table(table).select(*source.columns)
    changed = stage(source.subtract(stored), "changed")
    touched = [r.part for r in changed.select("part").distinct().collect()]
    if touched:
        held = stored.where(F.col("part").isin(touched))
        new = changed.select(F.col(key).alias("_key"))
        kept = held.join(new, held[key].eqNullSafe(new["_key"]), "left_anti")
        load_partitions(kept.unionByName(changed), table, "part")
        spark.catalog.refreshTable(table)
    return spark.table(table).select(*columns)


def replace_table_rows(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace a table's rows with ``df`` (which may read the table itself).

    The rows are first written to a fresh folder, then the table is pointed
    at it, so the old files are never overwritten while being read.
    """
    return replace_mart(df, table)
