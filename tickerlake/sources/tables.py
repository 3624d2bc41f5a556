"""Stored tables as Parquet under one folder, one ``<name>.parquet`` each.

Reads are lazy; Catalyst pushes filters and column selections down into the
Parquet scan, so callers select and filter freely afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the session's default parallelism.

    A table stored as one large file or row group scans in a single task, and
    CPU-heavy work right after the scan (JSON parsing, model fitting) would
    then run on one core.  Such a scan is repartitioned round-robin once; a
    scan that already has enough splits, as any large table has, is returned
    unchanged and pays no extra shuffle.  Filters and column pruning still
    reach the scan through the repartition.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def bar_docs(spark: SparkSession, base: str) -> DataFrame:
    """Stored bar documents: oid, id, stockid and the bar columns."""
    return read_table(spark, base, "bar_docs")


def company_docs(spark: SparkSession, base: str) -> DataFrame:
    """Stored company documents: oid, id, ticker, name, logo, createdtime."""
    return read_table(spark, base, "company_docs")


def feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw topic records of the quote feed, spread for parsing."""
    return spread(read_table(spark, base, "feed_records"))
