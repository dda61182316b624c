"""Reading the input tables of a deployment: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .. import schemas


def read_table(spark: SparkSession, tables_dir: str, name: str, schema=None) -> DataFrame:
    """``<tables_dir>/<name>.parquet`` as a DataFrame, read with ``schema`` when given
    (otherwise the Parquet footer's)."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed raw posts, one row per landed object, with the declared post schema."""
    return read_table(spark, tables_dir, "raw_posts", schemas.RAW_POST)


def warehouse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The curated post history as earlier daily loads left it."""
    return read_table(spark, tables_dir, "warehouse_posts", schemas.CURATED)


def feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured messages of the post topic."""
    return read_table(spark, tables_dir, "feed_messages", schemas.FEED_MESSAGE)


def post_tones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tone labels of a sample of the curated history."""
    return read_table(spark, tables_dir, "post_tones", schemas.POST_TONE)
