"""Session helpers: shared work folder and time-zone policy."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.functions import broadcast


def use_utc(spark: SparkSession) -> None:
    """Render and interpret zoneless timestamps in UTC, as the pipeline's times are UTC instants."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``),
    or a folder in the catalog's warehouse where that setting is absent.

    Streaming checkpoints, intermediate tables and report outputs are written
    below it, so that they survive the loss of any executor.
    """
    path = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work"
    )
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique location below the work folder for one run of a job."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stage(df, name: str):
    """Write an intermediate result below the shared work folder and read it back.

    This cuts the lineage (and the plan) of iterative or multi-use results, and
    lets work lost with an executor restart from the written copy.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def broadcast_if_small(df, name: str, rows: int = 1_000_000):
    """A staged copy of ``df``, marked for broadcast when it has at most ``rows`` rows.

    Meant for narrow rows such as keys: a larger table is joined by a shuffle.
    """
    staged = stage(df, name)
    return broadcast(staged) if staged.count() <= rows else staged
