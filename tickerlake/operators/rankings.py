"""Recency rankings of bars per ticker, built to survive a hot ticker.

A full ranking never sorts a whole ticker in one task.  Rows are first
reduced to one count per ``(ticker, date)`` (partial aggregation on the map
side), the small per-day table is ranked per ticker, and the ranks are joined
back on ``(ticker, date)``, which spreads a hot ticker over its dates.

Top-k filters (``rank <= k``) over a ranking window are planned by Catalyst as
a ``WindowGroupLimit`` that already cuts each ticker to its top rows inside
every map task, so only a handful of rows per ticker reach the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str],
                    order: list[str] | None = None) -> DataFrame:
    """Inner join treating null keys as equal (planned as an equi-join).

    With ``order``, rows of equal keys are also numbered from 1 in that order, as ``position``.  ``right``
    must then have exactly one row for each combination of keys in ``left``.  That row is shuffled together
    with those of ``left`` and sorted before them, so one window hands out its values and numbers the rest.
    """
    if order is not None:
        # Shuffled by all keys before they meet: a side that lies by one key would stay so, and a hot one fill a task.
        both = left.withColumn("_left", F.lit(True)).repartition(*keys).unionByName(
            right.withColumn("_left", F.lit(False)).repartition(*keys), allowMissingColumns=True)
        so_far = (Window.partitionBy(*keys).orderBy("_left", *order)
                  .rowsBetween(Window.unboundedPreceding, Window.currentRow))
        values = {c: F.first(c).over(so_far) for c in right.columns if c not in keys}
        return (both.withColumns({**values, "position": F.row_number().over(so_far) - 1})
                .where("_left").drop("_left"))
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r_{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def day_ranks(bars: DataFrame, ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Per ``(ticker, date)``: row count, dense recency rank (newest 1, null
    dates last), gapped rank (1 + rows with a strictly newer date), the
    number of rows on newer dates, and the ticker's total row count."""
    per_day = bars.groupBy(ticker, date).agg(F.count(F.lit(1)).alias("day_rows"))
    newest_first = Window.partitionBy(ticker).orderBy(F.col(date).desc_nulls_last())
    newer = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(ticker)
    return (per_day
            .withColumn("dense_rank", F.dense_rank().over(newest_first))
            .withColumn("newer_rows", F.coalesce(F.sum("day_rows").over(newer), F.lit(0)))
            .withColumn("rank", (F.col("newer_rows") + 1).cast("int"))
            .withColumn("ticker_rows", F.sum("day_rows").over(whole)))


def with_recency_ranks(bars: DataFrame, ticker: str = "ticker", date: str = "date",
                       order: list[str] | None = None) -> DataFrame:
    """Every row with ``dense_rank``, ``rank``, ``newer_rows`` and ``ticker_rows``, and with its
    ``position`` among the rows of its ticker and date when their ``order`` is given."""
    ranks = day_ranks(bars, ticker, date).drop("day_rows")
    return _null_safe_join(bars, ranks, [ticker, date], order)


def recency_dense_rank(bars: DataFrame) -> DataFrame:
    """Rank 1 is each ticker's newest date; equal dates share a rank, no gaps."""
    ranked = with_recency_ranks(bars)
    return ranked.select("oid", "ticker", "date", F.col("dense_rank").cast("int").alias("rank"))


def recency_rank(fact: DataFrame) -> DataFrame:
    """Rank with gaps: 1 plus the rows of the ticker with a strictly newer date.
    Listed by date, then ticker, both descending."""
    ranked = with_recency_ranks(fact)
    cols = [c for c in fact.columns]
    return (ranked.select(*cols, F.col("rank"))
            .orderBy(F.col("date").desc(), F.col("ticker").desc()))


def two_way_rank(fact: DataFrame, tie_break: str = "id") -> DataFrame:
    """``rownum`` numbers a ticker's rows from the newest; ``ranking`` numbers
    them from the oldest (1 for the highest ``rownum``).

    ``rownum`` is the count of rows on newer dates plus the row's position
    among rows of its own date, so only one ``(ticker, date)`` group is ever
    sorted in a task.  The logo is not in the result and so breaks no ties.
    """
    cols = [c for c in fact.columns if c != "logo"]
    ties = [tie_break] + [c for c in cols if c not in ("ticker", "date", tie_break)]
    ranked = with_recency_ranks(fact, order=ties)
    rownum = (F.col("newer_rows") + F.col("position")).cast("int")
    return (ranked
            .withColumn("rownum", rownum)
            .withColumn("ranking", (F.col("ticker_rows") - F.col("rownum") + 1).cast("int"))
            .select(*cols, "rownum", "ranking")
            .orderBy("ranking", "ticker"))


def top_dates(bars: DataFrame, k: int, ticker: str = "ticker", date: str = "date") -> DataFrame:
    """Rows of each ticker's ``k`` most recent dates, with their dense rank.

    Rows with a null date are ignored.  Planned as a ``WindowGroupLimit``.
    """
    w = Window.partitionBy(ticker).orderBy(F.col(date).desc())
    return (bars.filter(F.col(date).isNotNull())
            .withColumn("rank", F.dense_rank().over(w).cast("int"))
            .filter(F.col("rank") <= k))


def top_rows(df: DataFrame, k: int, partition: str, order: list) -> DataFrame:
    """The first ``k`` rows per partition key in the given order, numbered ``rn``."""
    w = Window.partitionBy(partition).orderBy(*order)
    return df.withColumn("rn", F.row_number().over(w)).filter(F.col("rn") <= k)


def top_recent(bars: DataFrame, k: int = 2) -> DataFrame:
    """Rows of each ticker's ``k`` most recent dates (dense recency rank <= k)."""
    return top_dates(bars, k).select("oid", "ticker", "date", "close", "rank")


def global_row_number(df: DataFrame, order: list, name: str = "row_number") -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without gathering them in one
    task: rows are range-partitioned and sorted, each partition is counted,
    and a row's number is its partition's offset plus its local position.
    Only one count per partition (a proven, small bound) is broadcast."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    part = ordered.withColumn("_part", F.spark_partition_id())
    local = Window.partitionBy("_part").orderBy(*order)
    numbered = part.withColumn("_pos", F.row_number().over(local))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    return (numbered.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
            .withColumn(name, F.col("_offset") + F.col("_pos"))
            .drop("_part", "_pos", "_offset"))


def ticker_directory(bars: DataFrame) -> DataFrame:
    """Distinct non-null tickers numbered from 1 in ascending text order; the
    number is written as text."""
    tickers = bars.select("ticker").filter(F.col("ticker").isNotNull()).distinct()
    return (global_row_number(tickers, [F.col("ticker")], "_n")
            .select(F.col("_n").cast("string").alias("id"), "ticker"))
