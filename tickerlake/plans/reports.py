"""Ready-made reports over a data folder: each takes ``(spark, base)``.

``base`` is the folder holding the stored tables (``bar_docs.parquet`` and so
on).  The standard run parameters are module constants below; the operator
functions they call take every parameter explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import aggregates, boards, indicators, joins, lookups, rankings
from tickerlake.sources import feed as feedsrc
from tickerlake.sources.tables import bar_docs, company_docs, feed_records, read_table

# Standard run parameters of the daily reports.
REPORT_DAY = "2025-10-24"          # the day the board shows
PRIOR_DAY = "2025-10-23"           # the trading day before it
BOARD_AS_OF = "2025-10-27"         # when the scheduled board is posted (UTC)
LOOKUP_TICKER = "kqrx"             # the ticker asked for by the history endpoint
COMPANY_TICKER = "vltz"            # the ticker asked for by the company endpoint
BAR_TICKER = "KQRX"                # the ticker asked for by the bar endpoint
PERIODS = ["2025-04", "2025-06"]   # periods of the model's training selection
COUNT_PERIOD = "2025-10"           # period counted by the load audit
SCORING_AS_OF = "2025-11-05"       # scoring runs for the month before this day
NAME_SUBSTRING = "Persero"         # state-owned companies carry this word
NAME_PATTERN = '".*"'              # a name holding a quoted part
CUSTOMER_ID = 7
PREDICTION_DATE, PREDICTION_TICKER = "2025-10-24", "kqrx"
ORDERS_AFTER = "2025-06-01 00:00:00"
PAGE, PAGE_SIZE = 2, 7

BAR_OUT = ["oid", "id", "ticker", "date", "open", "high", "low", "close", "volume"]


# ---- lookups -------------------------------------------------------------

def ticker_history(spark: SparkSession, base: str) -> DataFrame:
    """All stored bars of the requested ticker (argument upper-cased)."""
    return lookups.ticker_history(bar_docs(spark, base), LOOKUP_TICKER).select(*BAR_OUT)


def company_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Companies whose ticker equals the upper-cased argument."""
    return lookups.company_lookup(company_docs(spark, base), COMPANY_TICKER).select(
        "oid", "id", "ticker", "name", "logo", "createdtime")


def bar_lookup(spark: SparkSession, base: str) -> DataFrame:
    """One ticker's stored bar on the report day."""
    return lookups.bar_lookup(bar_docs(spark, base), REPORT_DAY, BAR_TICKER).select(*BAR_OUT)


def filter_periods(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars in any of the training periods."""
    return lookups.filter_periods(bar_docs(spark, base), PERIODS).select(*BAR_OUT)


def filter_previous_month(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars of the month before the scoring day."""
    return lookups.filter_previous_month(bar_docs(spark, base), SCORING_AS_OF).select(*BAR_OUT)


def filter_company_names(spark: SparkSession, base: str) -> DataFrame:
    """State-owned companies by name, and names with a quoted part."""
    return lookups.filter_company_names(company_docs(spark, base), NAME_SUBSTRING, NAME_PATTERN)


def customer_versions_by_id(spark: SparkSession, base: str) -> DataFrame:
    """Every received row of one customer."""
    return lookups.customer_by_id(read_table(spark, base, "shop_customers"), CUSTOMER_ID)


def orders_after(spark: SparkSession, base: str) -> DataFrame:
    """Orders purchased strictly after the cut-off instant."""
    return lookups.orders_after(read_table(spark, base, "shop_orders"), ORDERS_AFTER).select(
        "order_id", "cust_id", "order_status", "order_purchase_timestamp")


def prediction_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Stored predictions of one day, and of one ticker on that day, without scoring anything."""
    stored = read_table(spark, base, "stored_predictions").select(
        "oid", "id", "ticker", "date", "open", "high", "low", "close", "volume")
    day = lookups.prediction_lookup(stored, PREDICTION_DATE)
    ticker = lookups.prediction_lookup(stored, PREDICTION_DATE, PREDICTION_TICKER)
    return day.select(F.lit("day").alias("lookup"), "*").unionByName(
        ticker.select(F.lit("ticker").alias("lookup"), "*"))


# ---- aggregates ----------------------------------------------------------

def bar_row_counts(spark: SparkSession, base: str) -> DataFrame:
    """Total stored bars and those of the audited period, in one row."""
    return aggregates.row_counts(bar_docs(spark, base), F.col("date").contains(COUNT_PERIOD))


def sum_close_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.sum_close_by_ticker(bar_docs(spark, base))


def count_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.count_by_ticker(bar_docs(spark, base))


def stage_bars_distinct(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.stage_bars(bar_docs(spark, base), distinct=True)


def conform_bar_docs(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars with the declared bar schema only."""
    return aggregates.stage_bars(bar_docs(spark, base), distinct=False)


def stage_companies(spark: SparkSession, base: str) -> DataFrame:
    return company_docs(spark, base).select("oid", "id", "ticker", "name", "logo")


def distinct_keys_on_date(spark: SparkSession, base: str) -> DataFrame:
    return aggregates.distinct_keys_on_date(bar_docs(spark, base), REPORT_DAY)


def latest_by_key(spark: SparkSession, base: str) -> DataFrame:
    """Current bar per id from the feed log, with its record's position and time."""
    return feedsrc.latest_bars(feed_records(spark, base))


# ---- joins ---------------------------------------------------------------

def fact_stocks(spark: SparkSession, base: str) -> DataFrame:
    return joins.fact_stocks(bar_docs(spark, base), company_docs(spark, base))


def match_companies(spark: SparkSession, base: str) -> DataFrame:
    return joins.match_companies(bar_docs(spark, base), company_docs(spark, base))


def unmatched_tickers(spark: SparkSession, base: str) -> DataFrame:
    return joins.unmatched_keys(bar_docs(spark, base), company_docs(spark, base), "ticker",
                                "bars", "companies")


def pair_last_two(spark: SparkSession, base: str) -> DataFrame:
    return boards.pair_last_two(bar_docs(spark, base)).select(
        "ticker", "id", "date", "close", "prev_id", "prev_date", "prev_close")


def pair_dates(spark: SparkSession, base: str) -> DataFrame:
    return boards.pair_dates(bar_docs(spark, base), company_docs(spark, base), REPORT_DAY,
                             PRIOR_DAY).select("oid", "id", "ticker", "close", "prev_close",
                                               "name", "logo")


# ---- rankings ------------------------------------------------------------

def recency_dense_rank(spark: SparkSession, base: str) -> DataFrame:
    return rankings.recency_dense_rank(bar_docs(spark, base))


def recency_rank(spark: SparkSession, base: str) -> DataFrame:
    return rankings.recency_rank(fact_stocks(spark, base))


def two_way_rank(spark: SparkSession, base: str) -> DataFrame:
    return rankings.two_way_rank(fact_stocks(spark, base))


def ticker_directory(spark: SparkSession, base: str) -> DataFrame:
    return rankings.ticker_directory(bar_docs(spark, base))


def top_recent(spark: SparkSession, base: str) -> DataFrame:
    return rankings.top_recent(bar_docs(spark, base), 2)


# ---- prices over time ----------------------------------------------------

def price_indicators(spark: SparkSession, base: str) -> DataFrame:
    """Averages over 20 days, volatility, relative strength and drawdown of every daily close."""
    found = indicators.price_indicators(bar_docs(spark, base), span=20, strength_span=14)
    return found.select("oid", "ticker", "date", "close", "change", F.col("avg").alias("avg_20"),
                        F.col("ema").alias("ema_20"), F.col("volatility").alias("volatility_20"),
                        F.col("rsi").alias("rsi_14"), "drawdown")


def similar_tickers(spark: SparkSession, base: str) -> DataFrame:
    """The five tickers whose daily changes move most closely with each ticker's own."""
    return indicators.similar_tickers(bar_docs(spark, base), partners=5, least_days=20)


# ---- boards --------------------------------------------------------------

def board_latest(spark: SparkSession, base: str) -> DataFrame:
    """The flagship board: newest bar per ticker against its previous date."""
    return boards.board_latest(bar_docs(spark, base), company_docs(spark, base))


def board_ratio(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_ratio(bar_docs(spark, base), company_docs(spark, base), BOARD_AS_OF)


def board_on_date(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_on_date(bar_docs(spark, base), company_docs(spark, base), REPORT_DAY,
                                PRIOR_DAY)


def board_page(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_page(board_on_date(spark, base), PAGE, PAGE_SIZE)


def board_numeric_earliest(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_numeric(fact_stocks(spark, base), "earliest")


def board_numeric_latest(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_numeric(fact_stocks(spark, base), "latest")


def board_latest_json(spark: SparkSession, base: str) -> DataFrame:
    return boards.board_json(board_latest(spark, base))
