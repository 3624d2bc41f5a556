"""Filters behind the query endpoints and the model's period selection.

Each is a plain predicate, so Catalyst pushes it into the Parquet scan
(``PushedFilters``) where the column allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.dates import ntz, previous_month


def ticker_history(bars: DataFrame, ticker: str) -> DataFrame:
    """All bars of one ticker; the argument is upper-cased first and then
    compared exactly, so stored lower-case tickers do not match."""
    return bars.filter(F.col("ticker") == F.lit(ticker.upper()))


def company_lookup(companies: DataFrame, ticker: str | None = None) -> DataFrame:
    """All companies, or those whose ticker equals the upper-cased argument."""
    if ticker is None:
        return companies
    return companies.filter(F.col("ticker") == F.lit(ticker.upper()))


def bar_lookup(bars: DataFrame, date: str, ticker: str | None = None) -> DataFrame:
    """One day's bars, or one ticker's bar on that day (exact equality)."""
    cond = F.col("date") == F.lit(date)
    if ticker is not None:
        cond = cond & (F.col("ticker") == F.lit(ticker))
    return bars.filter(cond)


def filter_periods(bars: DataFrame, periods: list[str]) -> DataFrame:
    """Bars whose date text contains any of the year or year-month periods."""
    cond = None
    for p in periods:
        c = F.col("date").contains(p)
        cond = c if cond is None else cond | c
    return bars.filter(cond)


def filter_previous_month(bars: DataFrame, as_of: str) -> DataFrame:
    """Bars of the calendar month before the day ``as_of``."""
    return bars.filter(F.col("date").startswith(previous_month(as_of)))


def filter_company_names(companies: DataFrame, substring: str, pattern: str) -> DataFrame:
    """Companies whose name contains ``substring`` (case-sensitive) or matches
    the regular expression ``pattern``; ``matched`` says which."""
    has_sub = F.col("name").contains(substring)
    has_pat = F.col("name").rlike(pattern)
    return (companies.filter(has_sub | has_pat)
            .select("oid", "ticker", "name",
                    F.when(has_sub, F.lit("substring")).otherwise(F.lit("pattern"))
                    .alias("matched")))


def customer_by_id(customers: DataFrame, customer_id: int) -> DataFrame:
    """All received rows of one customer (integer equality)."""
    return customers.filter(F.col("customer_id") == F.lit(customer_id))


def orders_after(orders: DataFrame, instant: str) -> DataFrame:
    """Orders purchased strictly after ``instant``; purchase times are read as
    timestamps without time zone and unreadable ones are left out."""
    purchased = ntz(F.col("order_purchase_timestamp"))
    return orders.filter(purchased > F.lit(instant).cast("timestamp_ntz"))


def prediction_lookup(predictions: DataFrame, date: str, ticker: str | None = None) -> DataFrame:
    """Stored predictions for a day, optionally for one ticker (the argument upper-cased first)."""
    return bar_lookup(predictions, date, ticker.upper() if ticker else None)
