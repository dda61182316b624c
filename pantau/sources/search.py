"""The search-index feed: one JSON document per curated post, keyed by post id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import payload


def search_documents(curated: DataFrame) -> DataFrame:
    """``doc_id`` and ``doc``: the curated columns as a JSON object, nulls written as null,
    times as UTC text ``yyyy-MM-ddTHH:mm:ssZ`` (the session must be UTC)."""
    created = F.date_format("created_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("created_at")
    return curated.select(
        F.col("id").alias("doc_id"),
        payload.encode_json(F.col("id"), created, "user_name", "tweet", "language").alias("doc"),
    )


def export_search_documents(docs: DataFrame, index: str, sink: str = "bulk", path: str | None = None, options=None) -> None:
    """Write documents to an index.

    ``sink="bulk"`` writes newline-delimited bulk requests (an ``index`` action
    carrying the id, then the document) below ``path/index``; the folder is
    created on first write. ``sink="elasticsearch"`` uses the public Spark
    connector with the id as document id, so a reload replaces documents.
    """
    if sink == "elasticsearch":
        (
            docs.select(F.col("doc").alias("value"))
            .write.format("org.elasticsearch.spark.sql")
            .option("es.resource", index)
            .option("es.input.json", "true")
            .option("es.mapping.id", "id")
            .option("es.index.auto.create", "true")
            .options(**(options or {}))
            .mode("append")
            .save()
        )
        return
    action = F.concat(F.lit('{"index":{"_index":"' + index + '","_id":'), F.col("doc_id").cast("string"), F.lit("}}"))
    lines = docs.select(F.concat_ws("\n", action, F.col("doc")).alias("value"))
    lines.write.mode("append").text(f"{path.rstrip('/')}/{index}")


def delete_search_documents(ids: DataFrame, index: str, path: str) -> None:
    """Write a bulk ``delete`` request below ``path/index`` for each ``id``; deleting twice does no harm."""
    action = F.concat(F.lit('{"delete":{"_index":"' + index + '","_id":'), F.col("id").cast("string"), F.lit("}}"))
    ids.select(action.alias("value")).write.mode("append").text(f"{path.rstrip('/')}/{index}")
