"""Reproducible folds and bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(doc_id, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` parts by the CRC-32 of its id as text.

    A missing id counts as empty text, so every row has a definite fold.
    """
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == fold


def labelled(docs: DataFrame, labels: DataFrame, label: Column, max_rows: int) -> DataFrame:
    """``text, label`` of at most about ``max_rows`` labelled documents, chosen by a hash of their ids.

    A document labelled more than once takes its highest label; null labels are
    left out. The bound makes it safe to broadcast the chosen ids, so the
    documents are filtered where they are read.
    """
    rated = labels.select("doc_id", label.cast("int").alias("label")).where("doc_id is not null and label is not null")
    rated = rated.groupBy("doc_id").agg(F.max("label").alias("label"))
    share = min(1.0, max_rows / max(1, rated.count()))
    chosen = rated.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "label")
