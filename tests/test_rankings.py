"""Recency rankings on small tables made up for the test, with repeated rows and rows without a date."""

import re

import pytest

from tickerlake.operators import rankings

FACT = "id string, ticker string, name string, date string, close double, logo string"
ROWS = [
    ("A_3", "A", "Alpha", "2025-01-03", 3.0, "x"), ("A_2", "A", "Alpha", "2025-01-02", 2.0, "x"),
    ("A_2", "A", "Alpha", "2025-01-02", 2.0, "y"), ("A_2", "A", "Alpha", "2025-01-02", 1.0, None),
    (None, "A", "Alpha", "2025-01-02", None, "x"), ("A_0", "A", "Alpha", None, 9.0, "x"),
    ("A_0", "A", "Alpha", None, 9.0, "x"), ("A_e", "A", "Alpha", "", 8.0, "x"),
    ("B_1", "B", None, None, 1.0, None),
]


@pytest.fixture
def fact(spark):
    """The table, with joins planned as for tables too large to broadcast."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield spark.createDataFrame(ROWS, FACT)
    spark.conf.set(name, before)


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning") + plan.count("Exchange rangepartitioning")


def test_two_way_rank_of_odd_rows(fact):
    got = [(r["id"], r["date"], r["close"], r["rownum"], r["ranking"]) for r in rankings.two_way_rank(fact).collect()]
    assert got == [
        ("A_0", None, 9.0, 8, 1), ("B_1", None, 1.0, 1, 1), ("A_0", None, 9.0, 7, 2), ("A_e", "", 8.0, 6, 3),
        ("A_2", "2025-01-02", 2.0, 5, 4), ("A_2", "2025-01-02", 2.0, 4, 5), ("A_2", "2025-01-02", 1.0, 3, 6),
        (None, "2025-01-02", None, 2, 7), ("A_3", "2025-01-03", 3.0, 1, 8)]


def test_two_way_rank_shuffles_rows_twice(fact):
    """Once by day and once for the listing; the other three shuffles carry one row per day."""
    assert shuffles(rankings.two_way_rank(fact)) == 5


def test_two_way_rank_spreads_a_ticker_over_its_dates(fact):
    """Also when the rows come partitioned by ticker, as a join with many companies leaves them."""
    plan = rankings.two_way_rank(fact.repartition("ticker"))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"Exchange hashpartitioning\(ticker#\d+, date#\d+", plan)
