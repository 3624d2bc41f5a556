"""Each report equals its reference SQL run by DuckDB over the same tables."""

import pytest

from tests.oracle import assert_same, duck
from tickerlake.plans import report_sql, reports

NAMES = [
    "ticker_history", "company_lookup", "bar_lookup", "filter_periods",
    "filter_previous_month", "filter_company_names", "customer_versions_by_id", "orders_after", "prediction_lookup",
    "bar_row_counts", "sum_close_by_ticker", "count_by_ticker", "stage_bars_distinct",
    "conform_bar_docs", "stage_companies", "distinct_keys_on_date", "fact_stocks",
    "match_companies", "unmatched_tickers", "pair_last_two", "pair_dates",
    "recency_dense_rank", "recency_rank", "ticker_directory", "top_recent", "board_latest",
    "board_ratio", "board_on_date", "board_page", "board_numeric_earliest",
    "board_numeric_latest", "price_indicators", "similar_tickers",
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    import os
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_sql(spark, folder, name):
    df = getattr(reports, name)(spark, folder)
    sql = getattr(report_sql, name.upper() + "_SQL")
    assert_same(df, duck(folder), sql)


def test_two_way_rank_numbers(spark, sf001):
    """rownum and ranking agree with SQL as multisets within each (ticker, date)."""
    df = reports.two_way_rank(spark, sf001)
    con = duck(sf001)
    assert_same(df, con, report_sql.TWO_WAY_RANK_SQL, ignore=("rownum", "ranking"))
    got = sorted(tuple(r) for r in df.select("ticker", "date", "rownum", "ranking").collect())
    want = sorted(con.execute(
        f"SELECT ticker, date, rownum, ranking FROM ({report_sql.TWO_WAY_RANK_SQL})").fetchall())
    assert got == want
