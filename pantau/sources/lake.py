"""The raw lake: posts stored by the local date of their event time.

Layout: ``<lake>/local_date=<yyyy-mm-dd>/part-*.parquet`` (unreadable times in
the null-date folder). Every payload column is kept, nested ones included.
"""

from __future__ import annotations

import datetime as _dt
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import config, schemas
from ..functions import payload
from ..operators.curate import with_post_time


# A landed post and the day that it is stored under.
DATED_POST = T.StructType([*schemas.RAW_POST.fields, T.StructField("local_date", T.DateType())])


def with_lake_date(raw: DataFrame, offset_hours: int = config.OFFSET_HOURS) -> DataFrame:
    """Add ``local_date``, the local date of each post's event time (null when unreadable)."""
    return with_post_time(raw, offset_hours=offset_hours).drop("post_time")


def land_posts(raw: DataFrame, path: str, mode: str = "append") -> None:
    """Write posts into the lake, one folder per local date of event time.

    Rows are rebalanced by date before writing: each day goes to few tasks, so
    it gets few files, and adaptive execution splits a day holding a large
    share of all rows over several tasks (no sampling pass over the input).
    """
    df = raw if "local_date" in raw.columns else with_lake_date(raw)
    df.hint("rebalance", "local_date").write.mode(mode).partitionBy("local_date").parquet(path)


def scan_lake(spark: SparkSession, path: str, schema=None, fmt: str = "parquet") -> DataFrame:
    """Read the lake; with ``schema`` no inference pass is made.

    A JSON lake holds one post per line with its landing order ``seq``. It is read
    with the declared post schema, and a post without an integer ``id`` takes that of ``id_str``.
    """
    if fmt == "json":
        return with_post_id(spark.read.schema(schema or schemas.RAW_POST).json(path).drop("local_date"))
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """The posts of a JSON lake with ``payload``, the whole post as a variant, which also holds
    the fields that no schema declares."""
    lines = spark.read.text(path)
    posts = lines.select(F.from_json("value", schemas.RAW_POST).alias("post"), F.try_parse_json("value").alias("payload"))
    return with_post_id(posts.select("post.*", "payload"))


def with_post_id(posts: DataFrame) -> DataFrame:
    """Posts with the ``id`` of ``id_str`` where they have no integer ``id``."""
    return posts.withColumn("id", F.coalesce("id", payload.digits_to_long("id_str")))


def previous_local_day(as_of: _dt.datetime, offset_hours: int = config.OFFSET_HOURS) -> _dt.date:
    """The local date before the local date of an instant."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=_dt.timezone.utc)
    local = as_of.astimezone(_dt.timezone.utc) + _dt.timedelta(hours=offset_hours)
    return local.date() - _dt.timedelta(days=1)


def scan_previous_day(
    lake: DataFrame, as_of: _dt.datetime | None = None, offset_hours: int = config.OFFSET_HOURS
) -> DataFrame:
    """Rows of the local day before ``as_of`` (default: now). On a date-partitioned
    lake the filter prunes every other folder."""
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    df = lake if "local_date" in lake.columns else with_lake_date(lake, offset_hours)
    return df.where(F.col("local_date") == F.lit(previous_local_day(as_of, offset_hours)))


def register_lake(spark: SparkSession, table: str, path: str, schema=None) -> None:
    """Register a lake folder as a catalog table partitioned by ``local_date`` and
    discover its days. ``schema`` (the landed columns) lets an empty lake register."""
    if schema is None:
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    else:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != "local_date")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({cols}, local_date date) USING parquet "
            f"PARTITIONED BY (local_date) LOCATION '{path}'"
        )
    spark.sql(f"MSCK REPAIR TABLE {table}")


def _partition_value(day: _dt.date | None) -> str:
    return "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()


def _partition_spec(day: _dt.date | None) -> str:
    return f"local_date = '{_partition_value(day)}'"


def compact_day(spark: SparkSession, table: str, day: _dt.date | None, root: str, files: int | None = None,
                rows_per_file: int = 2_000_000) -> DataFrame:
    """Rewrite one local day of a lake table into few large files, row for row.

    The number of files is ``files``, or enough files of about
    ``rows_per_file`` rows each.

    The day is written to a fresh folder and the partition is then pointed at
    it in one catalog operation, so readers see either the old or the new
    files, never a half-written day. Other days are untouched.
    """
    cond = F.col("local_date").isNull() if day is None else F.col("local_date") == F.lit(day)
    day_rows = spark.table(table).where(cond).drop("local_date")
    partitions = spark.sql(f"SHOW PARTITIONS {table}")
    if not partitions.where(F.col("partition") == f"local_date={_partition_value(day)}").take(1):
        return spark.table(table).where(cond)
    if files is None:
        files = max(1, math.ceil(day_rows.count() / rows_per_file))
    target = f"{root.rstrip('/')}/compacted-{uuid.uuid4().hex[:12]}"
    day_rows.repartition(files).write.parquet(target)
    spark.sql(f"ALTER TABLE {table} PARTITION ({_partition_spec(day)}) SET LOCATION '{target}'")
    spark.catalog.refreshTable(table)
    return spark.table(table).where(cond)


def posts_from_envelope(lake_rows: DataFrame) -> DataFrame:
    """Posts from the ingested lake's envelope (``msg_offset, topic_partition, id,
    payload, local_date``): the payload parsed into post columns, ``seq`` taken from
    the message offset so the last written copy wins."""
    parsed = lake_rows.withColumn("_p", payload.parse_post("payload"))
    cols = [F.col(f"_p.{f.name}").alias(f.name) for f in schemas.POST.fields]
    extra = ["local_date"] if "local_date" in lake_rows.columns else []
    return parsed.select(F.col("msg_offset").alias("seq"), *cols, *extra)
