"""Warehouse reports and checks equal their reference SQL in DuckDB."""

import os

import pytest

from tests.oracle import assert_same, duck
from tickerlake.plans import warehouse_reports, warehouse_sql

NAMES = ["stage_states", "stage_orders", "snapshot_initial", "snapshot_advance",
         "dim_customers", "customer_orders_status", "check_not_null", "check_unique",
         "check_accepted_values", "check_relationship", "check_no_key_loss", "check_has_rows",
         "check_report"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", NAMES)
def test_warehouse_matches_sql(spark, folder, name):
    df = getattr(warehouse_reports, name)(spark, folder)
    assert_same(df, duck(folder), getattr(warehouse_sql, name.upper() + "_SQL"))
