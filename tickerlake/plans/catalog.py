"""Stock and warehouse data published as named tables and views in the session's catalog.

Tables have declared columns and their own files; views are stored as SQL text and keep no rows, so
they follow the tables under them.  The files stay where they are after a session ends, and the
next one that publishes to the same folder takes them over.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import joins, quality, warehouse
from tickerlake.schemas import BAR_COLUMNS, COMPANY_COLUMNS
from tickerlake.session import kept_folder
from tickerlake.sources.tables import bar_docs, company_docs, read_table

_BAR = "ticker STRING, date STRING, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume BIGINT"

TABLES = {
    "dim_stocks": f"id STRING NOT NULL, {_BAR}",
    "dim_companies": "id STRING NOT NULL, ticker STRING, name STRING, logo STRING",
    "fact_stocks": f"id STRING, name STRING, {_BAR}, logo STRING",
    "fact_orders": """order_id STRING, customer_id BIGINT, order_status STRING,
        order_purchase_timestamp TIMESTAMP_NTZ, order_approved_at TIMESTAMP_NTZ,
        order_delivered_carrier_date TIMESTAMP_NTZ, order_delivered_customer_date TIMESTAMP_NTZ,
        order_estimated_delivery_date TIMESTAMP_NTZ""",
    "dim_customers": """customer_id BIGINT, zipcode STRING, city STRING, state_code STRING,
        state_name STRING, datetime_created TIMESTAMP_NTZ, datetime_updated TIMESTAMP_NTZ,
        valid_from TIMESTAMP_NTZ, valid_to TIMESTAMP_NTZ""",
}

VIEWS = {
    # A ticker's rows numbered from the newest (rownum) and from the oldest (ranking).  Days are
    # counted first, so that no task sorts more than the rows of one ticker and day.
    "stock_view": """
        WITH days AS (
          SELECT ticker, date, count(*) AS n FROM fact_stocks GROUP BY ticker, date),
        placed AS (
          SELECT ticker, date, sum(n) OVER (PARTITION BY ticker) AS total,
                 coalesce(sum(n) OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS newer
          FROM days),
        numbered AS (
          SELECT f.*, total, CAST(newer + row_number() OVER (
                   PARTITION BY f.ticker, f.date
                   ORDER BY id, name, open, high, low, close, volume, logo) AS INT) AS rownum
          FROM fact_stocks f JOIN placed p ON f.ticker <=> p.ticker AND f.date <=> p.date)
        SELECT id, ticker, name, date, open, high, low, close, volume, logo, rownum,
               CAST(total - rownum + 1 AS INT) AS ranking
        FROM numbered""",
    # Each ticker's oldest row against the next one.
    "last_stock_view": """
        WITH pairs AS (
          SELECT ticker, max_by(close, ranking) AS lastclose,
                 min_by(struct(id, name, date, open, high, low, close, volume, logo), ranking) AS r
          FROM stock_view WHERE ranking <= 2 GROUP BY ticker HAVING count(*) = 2)
        SELECT r.id, ticker, r.name, r.date, r.open, r.high, r.low, r.close, lastclose,
               r.close - lastclose AS changevalue,
               try_divide(r.close - lastclose, lastclose) * 100 AS changepercent, r.volume, r.logo
        FROM pairs""",
    # Orders with the customer's address at the time of purchase.
    "customer_orders_status": """
        SELECT o.*, c.zipcode AS customer_zipcode, c.city AS customer_city,
               c.state_code AS customer_state_code, c.state_name AS customer_state_name
        FROM fact_orders o JOIN dim_customers c
          ON o.customer_id = c.customer_id AND o.order_purchase_timestamp BETWEEN c.valid_from AND c.valid_to""",
}


def replace_table(spark: SparkSession, name: str, rows: DataFrame, folder: str) -> None:
    """Create the table ``name`` of ``TABLES`` if it is missing and replace its rows.

    A null in a required column stops the job before any row of the table is replaced."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({TABLES[name]}) USING parquet LOCATION '{folder}/{name}'")
    for column in TABLES[name].split(","):
        if column.endswith("NOT NULL") and not quality.check_not_null(rows, column.split()[0]).isEmpty():
            raise ValueError(f"rows for {name} lack {column.split()[0]}")
    rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)


def publish(spark: SparkSession, folder: str, bars: DataFrame, companies: DataFrame, orders: DataFrame,
            customers: DataFrame, states: DataFrame) -> None:
    """Replace all tables and views; tables keep their files under ``folder``."""
    replace_table(spark, "dim_stocks", bars.select(*BAR_COLUMNS), folder)
    replace_table(spark, "dim_companies", companies.select(*COMPANY_COLUMNS), folder)
    replace_table(spark, "fact_stocks", joins.fact_stocks(spark.table("dim_stocks"), spark.table("dim_companies")), folder)
    replace_table(spark, "fact_orders", warehouse.stage_orders(orders), folder)
    replace_table(spark, "dim_customers", warehouse.dim_customers(warehouse.history_from_loads(customers), states), folder)
    for name, query in VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")


def published(spark: SparkSession) -> DataFrame:
    """name, kind (table or view) and n_rows of everything published, each queried by its name."""
    kinds = {**dict.fromkeys(TABLES, "table"), **dict.fromkeys(VIEWS, "view")}
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count("*").alias("n_rows")).select(F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows")
        for name, kind in kinds.items()])


def publish_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Publish the stored stock and warehouse data by name, and list what is published."""
    publish(spark, kept_folder(spark, "catalog"), bar_docs(spark, base), company_docs(spark, base),
            *(read_table(spark, base, name) for name in ("shop_orders", "shop_customers", "shop_states")))
    return published(spark)
