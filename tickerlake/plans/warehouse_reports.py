"""Warehouse reports and data checks over a data folder: each takes
``(spark, base)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import quality, warehouse
from tickerlake.operators.joins import fact_stocks
from tickerlake.schemas import ACCEPTED_ORDER_STATUSES
from tickerlake.sources.tables import bar_docs, company_docs, read_table


def _customers(spark, base):
    return read_table(spark, base, "shop_customers")


def _orders(spark, base):
    return read_table(spark, base, "shop_orders")


def _states(spark, base):
    return read_table(spark, base, "shop_states")


def stage_states(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.stage_states(_states(spark, base))


def stage_orders(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.stage_orders(_orders(spark, base))


def snapshot_initial(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.snapshot_initial(_customers(spark, base))


def snapshot_advance(spark: SparkSession, base: str) -> DataFrame:
    """Customer history after every load."""
    return warehouse.history_from_loads(_customers(spark, base))


def dim_customers(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.dim_customers(snapshot_advance(spark, base), _states(spark, base))


def customer_orders_status(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.customer_orders_status(_orders(spark, base), dim_customers(spark, base))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_not_null(_orders(spark, base), "order_id").select(
        "order_id", "cust_id", "order_status", "order_purchase_timestamp")


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_unique(customer_orders_status(spark, base), "order_id")


def check_accepted_values(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_accepted_values(customer_orders_status(spark, base), "order_status",
                                         ACCEPTED_ORDER_STATUSES)


def check_relationship(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_relationship(_orders(spark, base), "cust_id", _customers(spark, base),
                                      "customer_id")


def check_no_key_loss(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_no_key_loss(snapshot_advance(spark, base), dim_customers(spark, base))


def check_has_rows(spark: SparkSession, base: str) -> DataFrame:
    return quality.check_has_rows(bar_docs(spark, base), F.col("id").isNotNull())


def check_report(spark: SparkSession, base: str) -> DataFrame:
    """Every declared check with its failure count and status."""
    orders_status = customer_orders_status(spark, base)
    facts = fact_stocks(bar_docs(spark, base), company_docs(spark, base))
    return quality.check_report([
        quality.failures("not_null_order_id", check_not_null(spark, base)),
        quality.failures("unique_order_id", quality.check_unique(orders_status, "order_id"),
                         "n_records"),
        quality.failures("accepted_order_status", quality.check_accepted_values(
            orders_status, "order_status", ACCEPTED_ORDER_STATUSES), "n_records"),
        quality.failures("orders_customer_relationship", check_relationship(spark, base)),
        quality.failures("customer_no_key_loss", check_no_key_loss(spark, base)),
        quality.failures("not_null_fact_stocks_id", quality.check_not_null(facts, "id")),
    ])
