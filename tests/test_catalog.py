"""Published tables and views, queried by name."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same, duck
from tickerlake.plans import catalog, job_sql, reports


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_every_object_answers_to_its_name(spark, folder):
    for _ in range(2):
        assert_same(catalog.publish_catalog(spark, folder), duck(folder), job_sql.PUBLISH_CATALOG_SQL)
    kinds = {t.name: t.tableType for t in spark.catalog.listTables()}
    assert all(kinds[name] == "EXTERNAL" for name in catalog.TABLES)
    assert all(kinds[name] == "VIEW" for name in catalog.VIEWS)


def test_views_follow_a_replaced_table(spark, folder):
    catalog.publish_catalog(spark, folder)
    fact = reports.fact_stocks(spark, folder)
    one = fact.where(F.col("ticker") == fact.agg(F.max("ticker")).first()[0])
    catalog.replace_table(spark, "fact_stocks", one, "unused, as the table exists")
    assert spark.table("stock_view").count() == one.count()
    catalog.replace_table(spark, "fact_stocks", fact.limit(0), "unused, as the table exists")
    assert {r.name: r.n_rows for r in catalog.published(spark).collect()}["stock_view"] == 0


def test_missing_ids_replace_nothing(spark, folder):
    catalog.publish_catalog(spark, folder)
    before = spark.table("dim_stocks").count()
    with pytest.raises(ValueError, match="id"):
        catalog.replace_table(spark, "dim_stocks", spark.table("dim_stocks").withColumn("id", F.lit(None)), "unused")
    assert spark.table("dim_stocks").count() == before
