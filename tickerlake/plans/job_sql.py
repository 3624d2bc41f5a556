"""Reference SQL for the jobs and scans in ``jobs`` and ``model_reports``,
written for DuckDB over the stored tables registered as views under their
own names.  The test suite compares each with the Spark result of the same
name; the jobs never execute this SQL.
"""

from tickerlake.plans.report_sql import (BOARD_NUMERIC_EARLIEST_SQL, BOARD_RATIO_SQL,
                                         FACT_STOCKS_SQL)
from tickerlake.plans.warehouse_sql import CUSTOMER_ORDERS_STATUS_SQL, DIM_CUSTOMERS_SQL

# The numeric board published from the reloaded bar and company tables.
PUBLISH_RANKED_VIEWS_SQL = BOARD_NUMERIC_EARLIEST_SQL

# Fact rows of each ticker's two newest dates.
REFRESH_RECENT_VIEW_SQL = f"""
WITH fact AS ({FACT_STOCKS_SQL}),
ranked AS (
  SELECT *, CAST(dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST)
                 AS INTEGER) AS rank
  FROM fact)
SELECT * FROM ranked WHERE rank <= 2
"""

# Fact rows with the two-decimal board's fields of the same id, ticker and name.
REFRESH_BOARD_MERGE_SQL = f"""
WITH target AS ({FACT_STOCKS_SQL}), board AS ({BOARD_RATIO_SQL})
SELECT t.id, t.ticker, t.name, t.date, t.open, t.high, t.low, t.close, t.volume, t.logo,
       b.change, b.changeval, b.changepercent, b.postdate
FROM target t LEFT JOIN board b ON t.id = b.id AND t.ticker = b.ticker AND t.name = b.name
"""

# Stored bars come back from Avro files unchanged.
AVRO_ROUND_TRIP_SQL = ("SELECT oid, id, stockid, ticker, date, open, high, low, close, volume "
                       "FROM bar_docs")

# Ticker and date values of the September 2025 rows, numbered in byte order.
INDEX_ALPHABETICAL_SQL = """
WITH month AS (SELECT ticker, date FROM bar_docs WHERE date LIKE '2025-09%'),
vals AS (
  SELECT DISTINCT 'ticker' AS kind, ticker AS value FROM month WHERE ticker IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'date' AS kind, date AS value FROM month WHERE date IS NOT NULL)
SELECT kind, value,
       CAST(row_number() OVER (PARTITION BY kind ORDER BY value) - 1 AS INTEGER) AS slot
FROM vals
"""

# Result items of successful responses: one row per array element.
_ITEMS = """
ok AS (
  SELECT resp_id, endpoint, fetched_at, body FROM api_responses
  WHERE status = 200 AND json_valid(body)
    AND json_type(body, '$.data.results') = 'ARRAY'),
items AS (
  SELECT resp_id, endpoint, fetched_at, CAST(e.key AS INTEGER) + 1 AS pos, e.value AS item
  FROM ok, json_each(ok.body, '$.data.results') AS e)
"""


def _double(name: str) -> str:
    return f"TRY_CAST(item->>'$.{name}' AS DOUBLE)"


# Integer text reads exactly; other numbers and numeric text truncate toward zero.
_VOLUME = ("CASE WHEN regexp_matches(item->>'$.volume', '^\\s*[+-]?[0-9]+\\s*$') "
           "THEN TRY_CAST(trim(item->>'$.volume') AS BIGINT) "
           "ELSE TRY_CAST(trunc(TRY_CAST(item->>'$.volume' AS DOUBLE)) AS BIGINT) END")

SCAN_API_ENVELOPES_SQL = f"""
WITH {_ITEMS}
SELECT resp_id, endpoint, pos,
       item->>'$.ticker' AS ticker, item->>'$.date' AS date, item->>'$.name' AS name,
       item->>'$.logo' AS logo, item->>'$.change' AS change, item->>'$.percent' AS percent,
       {_double('open')} AS open, {_double('high')} AS high, {_double('low')} AS low,
       {_double('close')} AS close, {_VOLUME} AS volume
FROM items
"""

INGEST_API_HISTORY_SQL = f"""
WITH {_ITEMS}
SELECT resp_id, pos, fetched_at,
       (item->>'$.ticker') || '_' || (item->>'$.date') AS id,
       item->>'$.ticker' AS ticker, item->>'$.date' AS date,
       {_double('open')} AS open, {_double('high')} AS high, {_double('low')} AS low,
       {_double('close')} AS close, {_VOLUME} AS volume
FROM items WHERE endpoint = 'historical'
"""

# Company items stamped with the fetch time in UTC+7 as text.
NORMALIZE_COMPANIES_SQL = f"""
WITH {_ITEMS}
SELECT resp_id, pos, item->>'$.ticker' AS id, item->>'$.ticker' AS ticker,
       item->>'$.name' AS name, item->>'$.logo' AS logo,
       strftime(CAST(fetched_at AS TIMESTAMP) + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S')
         AS createdtime
FROM items WHERE endpoint = 'companies'
"""

# Rows of each published table and view.
PUBLISH_CATALOG_SQL = f"""
SELECT 'dim_stocks' AS name, 'table' AS kind, count(*) AS n_rows FROM bar_docs
UNION ALL SELECT 'dim_companies', 'table', count(*) FROM company_docs
UNION ALL SELECT 'fact_stocks', 'table', count(*) FROM ({FACT_STOCKS_SQL})
UNION ALL SELECT 'fact_orders', 'table', count(*) FROM shop_orders
UNION ALL SELECT 'dim_customers', 'table', count(*) FROM ({DIM_CUSTOMERS_SQL})
UNION ALL SELECT 'stock_view', 'view', count(*) FROM ({FACT_STOCKS_SQL})
UNION ALL SELECT 'last_stock_view', 'view', count(*) FROM ({BOARD_NUMERIC_EARLIEST_SQL})
UNION ALL SELECT 'customer_orders_status', 'view', count(*) FROM ({CUSTOMER_ORDERS_STATUS_SQL})
"""

# Bars with their company, dumped by day and restored unchanged.
RESTORE_DAILY_DUMPS_SQL = """
SELECT b.oid AS bar_oid, c.oid AS company_oid, b.id, b.ticker, c.name, b.date, b.open, b.high, b.low, b.close, b.volume,
       c.logo
FROM bar_docs b JOIN company_docs c ON b.ticker = c.ticker
"""
