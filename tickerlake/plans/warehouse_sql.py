"""Reference SQL for the warehouse reports, written for DuckDB over the
stored tables registered as views under their own names."""

STAGE_STATES_SQL = """
SELECT TRY_CAST(state_identifier AS INTEGER) AS state_id,
       substr(state_code, 1, 2) AS state_code, substr(st_name, 1, 30) AS state_name
FROM shop_states
"""

STAGE_ORDERS_SQL = """
SELECT order_id, cust_id AS customer_id, order_status,
       TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
       TRY_CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
       TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
       TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
       TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
FROM shop_orders
"""

_PER_LOAD = """
per_load AS (
  SELECT * FROM shop_customers
  QUALIFY row_number() OVER (
    PARTITION BY customer_id, load_no
    ORDER BY TRY_CAST(datetime_updated AS TIMESTAMP) DESC NULLS LAST,
             datetime_updated DESC NULLS LAST, zipcode DESC NULLS LAST, city DESC NULLS LAST,
             state_code DESC NULLS LAST, datetime_created DESC NULLS LAST) = 1)
"""

_VERSION_COLUMNS = """
customer_id, zipcode, city, state_code, datetime_created, datetime_updated,
md5(coalesce(CAST(customer_id AS VARCHAR), '') || '|' || coalesce(datetime_updated, ''))
  AS scd_id,
datetime_updated AS updated_at, datetime_updated AS valid_from
"""

SNAPSHOT_INITIAL_SQL = f"""
WITH {_PER_LOAD}
SELECT {_VERSION_COLUMNS}, CAST(NULL AS VARCHAR) AS valid_to FROM per_load WHERE load_no = 1
"""

_HISTORY = f"""
{_PER_LOAD},
marked AS (
  SELECT *, max(TRY_CAST(datetime_updated AS TIMESTAMP)) OVER (
              PARTITION BY customer_id ORDER BY load_no
              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max,
            count(*) OVER (PARTITION BY customer_id ORDER BY load_no
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM per_load),
accepted AS (
  SELECT * FROM marked
  WHERE seen = 0 OR TRY_CAST(datetime_updated AS TIMESTAMP) > prev_max),
history AS (
  SELECT {_VERSION_COLUMNS},
         lead(datetime_updated) OVER (PARTITION BY customer_id ORDER BY load_no) AS valid_to
  FROM accepted)
"""

SNAPSHOT_ADVANCE_SQL = f"WITH {_HISTORY} SELECT * FROM history"

_DIM = f"""
{_HISTORY},
states AS (SELECT substr(state_code, 1, 2) AS state_code, substr(st_name, 1, 30) AS state_name
           FROM shop_states),
dim AS (
  SELECT h.customer_id, h.zipcode, h.city, h.state_code, s.state_name,
         TRY_CAST(h.datetime_created AS TIMESTAMP) AS datetime_created,
         TRY_CAST(h.datetime_updated AS TIMESTAMP) AS datetime_updated,
         TRY_CAST(h.valid_from AS TIMESTAMP) AS valid_from,
         coalesce(TRY_CAST(h.valid_to AS TIMESTAMP), TIMESTAMP '9999-12-31 00:00:00')
           AS valid_to
  FROM history h JOIN states s ON s.state_code = h.state_code)
"""

DIM_CUSTOMERS_SQL = f"WITH {_DIM} SELECT * FROM dim"

_ORDERS_STATUS = f"""
{_DIM},
staged AS ({STAGE_ORDERS_SQL}),
status AS (
  SELECT o.*, d.zipcode AS customer_zipcode, d.city AS customer_city,
         d.state_code AS customer_state_code, d.state_name AS customer_state_name
  FROM staged o JOIN dim d ON o.customer_id = d.customer_id
   AND d.valid_from <= o.order_purchase_timestamp AND o.order_purchase_timestamp <= d.valid_to)
"""

CUSTOMER_ORDERS_STATUS_SQL = f"WITH {_ORDERS_STATUS} SELECT * FROM status"

CHECK_NOT_NULL_SQL = """
SELECT order_id, cust_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE order_id IS NULL
"""

CHECK_UNIQUE_SQL = f"""
WITH {_ORDERS_STATUS}
SELECT order_id AS unique_field, count(*) AS n_records FROM status
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
"""

CHECK_ACCEPTED_VALUES_SQL = f"""
WITH {_ORDERS_STATUS}
SELECT order_status AS value_field, count(*) AS n_records FROM status
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'invoiced', 'shipped', 'processing', 'canceled',
                           'unavailable')
GROUP BY order_status
"""

CHECK_RELATIONSHIP_SQL = """
SELECT cust_id AS from_field FROM shop_orders o
WHERE cust_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.cust_id)
"""

CHECK_NO_KEY_LOSS_SQL = f"""
WITH {_DIM}
SELECT 'history' AS side, customer_id FROM history h
WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = h.customer_id)
UNION ALL
SELECT 'dimension' AS side, customer_id FROM dim d
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.customer_id = d.customer_id)
"""

CHECK_HAS_ROWS_SQL = """
SELECT count(*) AS n_rows, count(*) > 0 AS passed FROM bar_docs WHERE id IS NOT NULL
"""

CHECK_REPORT_SQL = f"""
WITH {_ORDERS_STATUS},
counts AS (
  SELECT 'not_null_order_id' AS check_name,
         (SELECT count(*) FROM shop_orders WHERE order_id IS NULL) AS failures
  UNION ALL
  SELECT 'unique_order_id', (SELECT coalesce(sum(n), 0) FROM (
      SELECT count(*) AS n FROM status WHERE order_id IS NOT NULL
      GROUP BY order_id HAVING count(*) > 1))
  UNION ALL
  SELECT 'accepted_order_status', (SELECT count(*) FROM status
      WHERE order_status IS NOT NULL AND order_status NOT IN
        ('delivered', 'invoiced', 'shipped', 'processing', 'canceled', 'unavailable'))
  UNION ALL
  SELECT 'orders_customer_relationship', (SELECT count(*) FROM shop_orders o
      WHERE cust_id IS NOT NULL
        AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.cust_id))
  UNION ALL
  SELECT 'customer_no_key_loss', (
      (SELECT count(*) FROM history h
       WHERE NOT EXISTS (SELECT 1 FROM dim d WHERE d.customer_id = h.customer_id))
    + (SELECT count(*) FROM dim d
       WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.customer_id = d.customer_id)))
  UNION ALL
  SELECT 'not_null_fact_stocks_id', (SELECT count(*) FROM bar_docs b
      JOIN company_docs c ON b.ticker = c.ticker WHERE b.id IS NULL))
SELECT check_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM counts
"""
