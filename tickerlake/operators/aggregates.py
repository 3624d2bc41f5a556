"""Grouped counts and sums over stored bars.

All are hash aggregates with a partial (map-side) step, so a hot ticker adds
one partial row per map task to the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.schemas import BAR_COLUMNS


def sum_close_by_ticker(bars: DataFrame) -> DataFrame:
    """Sum of non-null closes per exact ticker (null when all are null)."""
    return bars.groupBy("ticker").agg(F.sum("close").alias("sum_close"))


def count_by_ticker(bars: DataFrame) -> DataFrame:
    """Row count per exact ticker; also the list of distinct tickers."""
    return bars.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))


def row_counts(df: DataFrame, predicate) -> DataFrame:
    """Total rows and rows matching ``predicate`` in one pass."""
    return df.agg(F.count(F.lit(1)).alias("n_rows"),
                  F.count_if(F.coalesce(predicate, F.lit(False))).alias("n_period"))


def stage_bars(bars: DataFrame, distinct: bool = True) -> DataFrame:
    """The eight bar columns, optionally as distinct whole rows."""
    staged = bars.select(*BAR_COLUMNS)
    return staged.distinct() if distinct else staged


def distinct_keys_on_date(bars: DataFrame, date: str) -> DataFrame:
    """Distinct ``(id, ticker, date)`` stored for one day, as a load audit."""
    return bars.filter(F.col("date") == F.lit(date)).select("id", "ticker", "date").distinct()
