"""Keys that lead results back to the rows of a document table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["key_id", "key_text"]


def key_columns() -> list[Column]:
    """A key of doc_id and text that is never null.

    Only rows with the same id and the same text share a key, so a repeated row
    gets the same result each time, and two texts under one id keep apart.
    """
    return [F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias(KEY[0]),
            F.xxhash64(F.col("doc_id").isNull(), F.col("text").isNull(), "text").alias(KEY[1])]


def keyed(documents: DataFrame) -> DataFrame:
    """``documents`` (doc_id, text) as doc_id, text and the key."""
    return documents.select("doc_id", "text", *key_columns())
