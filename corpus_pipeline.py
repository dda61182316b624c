"""Prepare a collection of documents for training: filter, deduplicate, clean and mix.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run``
writes every stage's result to shared storage and hands it to the next. All
stages but the last keep the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pantau.llm import credentials, decontaminate, jaccard_join, mixing, toxicity
from pantau.session import stage
from pantau.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that are more likely toxic than not; learns from the ``labels`` table."""
    grammar = toxicity.train_grammar(docs, read_table(spark, tables_dir, "labels"))
    scored = toxicity.score(docs.withColumn("_row", F.struct(*docs.columns)), grammar)
    return scored.where("toxicity < 0.5").select("_row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With one document of each class of near duplicates."""
    return jaccard_join.first_of_each_class(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Without documents that contain a passage of the ``benchmark`` table."""
    return decontaminate.decontaminate(docs, read_table(spark, tables_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With every secret in a text replaced by a mark, and ``n_chars`` of the new text."""
    masked = credentials.redact(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """With documents as often as their source's target share asks for."""
    return mixing.mix(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("benchmark passages", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table after all stages."""
    docs = read_table(spark, tables_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
