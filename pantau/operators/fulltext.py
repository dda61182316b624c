"""Ranked full-text search (BM25) over curated posts, through an index kept as Parquet.

The index has two parts: ``postings``, one row per term and post, sorted by
term so that a search reads only the files and row groups of its own terms,
and ``totals``, the number of posts and their mean length.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text
from ..session import stage


def build_index(posts: DataFrame, path: str) -> None:
    """Write the index of ``posts`` (``id``, ``tweet``) to the new folder ``path``.

    Rows repeated verbatim count once; posts without a term are left out.
    """
    terms = text.word_tokens("tweet").alias("terms")
    docs = stage(posts.select("id", terms).where(F.size("terms") > 0).distinct(), "index-documents")
    docs.agg(F.count(F.lit(1)).alias("posts"), F.avg(F.size("terms")).alias("mean_length")).write.parquet(f"{path}/totals")
    postings = (
        docs.select("id", F.size("terms").alias("length"), F.explode("terms").alias("term"))
        .groupBy("term", "id", "length")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )
    # The id spreads a frequent term over several files.
    postings.repartitionByRange("term", "id").sortWithinPartitions("term", "id").write.parquet(f"{path}/postings")


def search(spark: SparkSession, path: str, queries: Iterable[str], best: int = 10) -> DataFrame:
    """The ``best`` posts for each search text: ``query, rank, id, score, hits``.

    A post is a hit when it shares a term with the text; ``hits`` counts them all.
    Equal scores, to six decimals, are ranked by id. Texts without hits give no row.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(text.word_tokens("query"))).alias("term"))
    wanted = [r["term"] for r in asked.select("term").distinct().collect()]
    postings = spark.read.parquet(f"{path}/postings").where(F.col("term").isin(wanted))
    totals = spark.read.parquet(f"{path}/totals").first()
    having = postings.groupBy("term").agg(F.count(F.lit(1)).alias("having"))
    rarity = F.log(1 + (totals["posts"] - F.col("having") + 0.5) / (F.col("having") + 0.5))
    f, length = F.col("occurrences"), F.col("length") / F.lit(totals["mean_length"])
    weighted = asked.join(having, "term").select("query", "term", rarity.alias("rarity"))
    scores = (
        postings.join(weighted, "term")
        .groupBy("query", "id")
        .agg(F.round(F.sum(F.col("rarity") * 2.2 * f / (f + 0.3 + 0.9 * length)), 6).alias("score"))
    )
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "id")
    top = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    hits = scores.groupBy("query").agg(F.count(F.lit(1)).alias("hits"))
    return top.join(hits, "query").select("query", "rank", "id", "score", "hits")
