"""Jobs that run again on their own output, and loads that must not lose data."""

import json
from datetime import datetime

import pytest
from pyspark.sql import Row
from tickerlake.plans.jobs import BOARD_AS_OF, refresh_board
from tickerlake.sources.tables import bar_docs, company_docs
from tickerlake.streaming.tables import ChangedRows


def rows(df):
    return sorted(map(repr, df.collect()))


def test_board_refresh_is_stable_and_takes_new_bars(spark, sf001, tmp_path):
    bars, companies = bar_docs(spark, sf001), company_docs(spark, sf001)
    fewer = bars.where("date < '2025-10-20'")
    run = lambda b: refresh_board(spark, b, companies, BOARD_AS_OF, f"{tmp_path}/enriched", f"{tmp_path}/copies")
    run(fewer)
    second = rows(run(bars))
    assert len(second) >= bars.join(companies, "ticker").count()
    assert rows(run(bars)) == second


def test_replayed_batch_leaves_the_table_unchanged(spark, tmp_path):
    table = ChangedRows(spark, f"{tmp_path}/t", "id string, at long", "id", ["at"])
    assert table.current().collect() == []
    for batch, at in ((0, 2), (1, 1), (1, 1)):
        table.add(spark.createDataFrame([Row(id="a", at=at), Row(id=f"b{batch}", at=at), Row(id=None, at=9)],
                                        table.schema), ("query", batch))
    assert table.rows().count() == 4
    assert rows(table.current()) == rows(spark.createDataFrame(
        [Row(id="a", at=2), Row(id="b0", at=2), Row(id="b1", at=1)]))
