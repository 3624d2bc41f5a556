"""Reference SQL for the reports in ``reports``, written for DuckDB.

Each constant states, over the stored tables registered as views under their
own names, what the report of the same name returns.  The test suite runs
both and compares the rows; the Spark reports never execute this SQL.
"""

BAR_OUT = "oid, id, ticker, date, open, high, low, close, volume"

TICKER_HISTORY_SQL = f"SELECT {BAR_OUT} FROM bar_docs WHERE ticker = 'KQRX'"

COMPANY_LOOKUP_SQL = ("SELECT oid, id, ticker, name, logo, createdtime FROM company_docs "
                      "WHERE ticker = 'VLTZ'")

BAR_LOOKUP_SQL = f"SELECT {BAR_OUT} FROM bar_docs WHERE date = '2025-10-24' AND ticker = 'KQRX'"

FILTER_PERIODS_SQL = (f"SELECT {BAR_OUT} FROM bar_docs "
                      "WHERE date LIKE '%2025-04%' OR date LIKE '%2025-06%'")

FILTER_PREVIOUS_MONTH_SQL = f"SELECT {BAR_OUT} FROM bar_docs WHERE date LIKE '2025-10%'"

FILTER_COMPANY_NAMES_SQL = """
SELECT oid, ticker, name,
       CASE WHEN contains(name, 'Persero') THEN 'substring' ELSE 'pattern' END AS matched
FROM company_docs
WHERE contains(name, 'Persero') OR regexp_matches(name, '".*"')
"""

CUSTOMER_VERSIONS_BY_ID_SQL = "SELECT * FROM shop_customers WHERE customer_id = 7"

ORDERS_AFTER_SQL = """
SELECT order_id, cust_id, order_status, order_purchase_timestamp FROM shop_orders
WHERE TRY_CAST(order_purchase_timestamp AS TIMESTAMP) > TIMESTAMP '2025-06-01 00:00:00'
"""

PREDICTION_LOOKUP_SQL = """
SELECT lookup, p.* FROM stored_predictions p, (VALUES ('day'), ('ticker')) l(lookup)
WHERE date = '2025-10-24' AND (lookup = 'day' OR ticker = 'KQRX')
"""

BAR_ROW_COUNTS_SQL = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE contains(date, '2025-10')) AS n_period
FROM bar_docs
"""

SUM_CLOSE_BY_TICKER_SQL = "SELECT ticker, sum(close) AS sum_close FROM bar_docs GROUP BY ticker"

COUNT_BY_TICKER_SQL = "SELECT ticker, count(*) AS n FROM bar_docs GROUP BY ticker"

STAGE_BARS_DISTINCT_SQL = ("SELECT DISTINCT id, ticker, date, open, high, low, close, volume "
                           "FROM bar_docs")

CONFORM_BAR_DOCS_SQL = "SELECT id, ticker, date, open, high, low, close, volume FROM bar_docs"

STAGE_COMPANIES_SQL = "SELECT oid, id, ticker, name, logo FROM company_docs"

DISTINCT_KEYS_ON_DATE_SQL = ("SELECT DISTINCT id, ticker, date FROM bar_docs "
                             "WHERE date = '2025-10-24'")

FACT_STOCKS_SQL = """
SELECT b.id, b.ticker, c.name, b.date, b.open, b.high, b.low, b.close, b.volume, c.logo
FROM bar_docs b JOIN company_docs c ON b.ticker = c.ticker
"""

MATCH_COMPANIES_SQL = """
SELECT b.oid AS bar_oid, c.oid AS company_oid, b.id, c.ticker, c.name, c.logo
FROM bar_docs b JOIN company_docs c ON lower(b.ticker) = lower(c.ticker)
"""

UNMATCHED_TICKERS_SQL = """
SELECT 'bars' AS side, ticker FROM bar_docs b
WHERE NOT EXISTS (SELECT 1 FROM company_docs c WHERE c.ticker = b.ticker)
UNION ALL
SELECT 'companies' AS side, ticker FROM company_docs c
WHERE NOT EXISTS (SELECT 1 FROM bar_docs b WHERE b.ticker = c.ticker)
"""

_RANKED_BARS = """
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC) AS rk
  FROM bar_docs WHERE date IS NOT NULL)
"""

PAIR_LAST_TWO_SQL = f"""
WITH {_RANKED_BARS}
SELECT a.ticker, a.id, a.date, a.close, b.id AS prev_id, b.date AS prev_date,
       b.close AS prev_close
FROM ranked a JOIN ranked b ON a.ticker = b.ticker AND a.rk = 1 AND b.rk = 2
"""

_PAIR_DATES = """
prior AS (
  SELECT ticker, close AS prev_close FROM bar_docs WHERE date = '2025-10-23'
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY oid DESC) = 1),
comp AS (
  SELECT ticker, name, logo FROM company_docs
  QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY oid DESC) = 1),
paired AS (
  SELECT b.*, p.prev_close, c.name, c.logo
  FROM bar_docs b LEFT JOIN prior p ON p.ticker = b.ticker
  LEFT JOIN comp c ON c.ticker = b.ticker
  WHERE b.date = '2025-10-24')
"""

PAIR_DATES_SQL = f"""
WITH {_PAIR_DATES}
SELECT oid, id, ticker, close, prev_close, name, logo FROM paired
"""

RECENCY_DENSE_RANK_SQL = """
SELECT oid, ticker, date,
       CAST(dense_rank() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST) AS INTEGER)
         AS rank
FROM bar_docs
"""

_FACT = f"fact AS ({FACT_STOCKS_SQL})"

RECENCY_RANK_SQL = f"""
WITH {_FACT}
SELECT *, CAST(rank() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST) AS INTEGER)
            AS rank
FROM fact
"""

TWO_WAY_RANK_SQL = f"""
WITH {_FACT},
numbered AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY ticker ORDER BY date DESC NULLS LAST)
                 AS INTEGER) AS rownum
  FROM fact)
SELECT id, ticker, name, date, open, high, low, close, volume, rownum,
       CAST(dense_rank() OVER (PARTITION BY ticker ORDER BY rownum DESC) AS INTEGER) AS ranking
FROM numbered
"""

TICKER_DIRECTORY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ticker) AS VARCHAR) AS id, ticker
FROM (SELECT DISTINCT ticker FROM bar_docs WHERE ticker IS NOT NULL)
"""

TOP_RECENT_SQL = f"""
WITH {_RANKED_BARS}
SELECT oid, ticker, date, close, CAST(rk AS INTEGER) AS rank FROM ranked WHERE rk <= 2
"""

_LATEST_PAIRS = f"""
{_RANKED_BARS},
pairs AS (
  SELECT a.id, a.date, a.ticker, a.open, a.high, a.low, a.close, a.volume, b.close AS p
  FROM ranked a JOIN ranked b ON a.ticker = b.ticker AND a.rk = 1 AND b.rk = 2),
board AS (
  SELECT pairs.*, c.name, c.logo FROM pairs JOIN company_docs c ON c.ticker = pairs.ticker)
"""

BOARD_LATEST_SQL = f"""
WITH {_LATEST_PAIRS},
labelled AS (SELECT *, round(close - p, 0) AS change FROM board)
SELECT id, date, ticker, open, high, low, close, volume, change,
  CASE WHEN change > 0 THEN '+' || CAST(CAST(change AS BIGINT) AS VARCHAR)
       WHEN change < 0 THEN CAST(CAST(change AS BIGINT) AS VARCHAR)
       ELSE '0' END AS changeval,
  CASE WHEN change IS NULL OR change = 0 THEN '0%'
       WHEN p = 0 THEN NULL
       ELSE (CASE WHEN change > 0 THEN '+' ELSE '-' END)
            || CAST(CAST(trunc(abs(change / p * 100)) AS BIGINT) AS VARCHAR) || '%' END
    AS changepercent,
  CASE WHEN close > p THEN 'Up' WHEN close < p THEN 'Down' ELSE 'Stay' END AS status,
  name, logo
FROM labelled
"""

BOARD_RATIO_SQL = f"""
WITH {_LATEST_PAIRS},
labelled AS (SELECT *, round_even((close - p) * 100, 0) / 100 AS change FROM board)
SELECT id, ticker, date, open, high, low, close, volume, change,
  (CASE WHEN change > 0 THEN '+' ELSE '' END) || CAST(change AS VARCHAR) AS changeval,
  CASE WHEN p = 0 THEN NULL
       ELSE (CASE WHEN change > 0 THEN '+' ELSE '' END)
            || CAST(round_even(change / p * 100, 0) / 100 AS VARCHAR) || '%' END
    AS changepercent,
  name, logo, '2025-10-27 07:00:00' AS postdate
FROM labelled
"""

# Two decimals, half up on the exact binary value: exact ties are odd
# multiples of 1/8, where round() (half away from zero) is exact.
_FIXED2 = ("CASE WHEN abs({x}) * 8 = floor(abs({x}) * 8) AND CAST(floor(abs({x}) * 8) AS BIGINT) % 2 = 1 "
           "THEN printf('%.2f', round({x}, 2)) ELSE printf('%.2f', {x}) END")

_BOARD_ON_DATE = f"""
{_PAIR_DATES},
day_board AS (
  SELECT oid, id, ticker, date, open, high, low, close, volume, close - prev_close AS change,
         (close - prev_close) / prev_close * 100 AS pct, prev_close, name, logo
  FROM paired),
labelled AS (
  SELECT oid, id, ticker, date, open, high, low, close, volume, change,
    (CASE WHEN change > 0 THEN '+' ELSE '' END) || {_FIXED2.format(x='change')} AS changeval,
    CASE WHEN prev_close IS NULL OR prev_close = 0 THEN NULL
         WHEN change = 0 THEN '0%'
         ELSE (CASE WHEN pct > 0 THEN '+' ELSE '' END) || {_FIXED2.format(x='pct')} || '%' END
      AS changepercent,
    name, logo
  FROM day_board)
"""

BOARD_ON_DATE_SQL = f"WITH {_BOARD_ON_DATE} SELECT * FROM labelled"

BOARD_PAGE_SQL = f"""
WITH {_BOARD_ON_DATE},
numbered AS (
  SELECT CAST(row_number() OVER (ORDER BY ticker DESC, oid ASC) AS INTEGER) AS position, *
  FROM labelled)
SELECT position, oid, ticker, close, changeval, changepercent FROM numbered
WHERE position BETWEEN 8 AND 14
"""

_NUMERIC = """
WITH fact AS ({fact}),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY ticker
                               ORDER BY date {direction}, id, close, name, logo, open, high,
                                        low, volume) AS rn
  FROM fact)
SELECT a.id, a.ticker, a.name, a.date, a.open, a.high, a.low, a.close, b.close AS lastclose,
       a.close - b.close AS changevalue,
       CASE WHEN b.close = 0 THEN NULL ELSE (a.close - b.close) / b.close * 100 END
         AS changepercent,
       a.volume, a.logo
FROM numbered a JOIN numbered b ON a.ticker = b.ticker AND a.rn = 1 AND b.rn = 2
"""

BOARD_NUMERIC_EARLIEST_SQL = _NUMERIC.format(fact=FACT_STOCKS_SQL, direction="ASC")
BOARD_NUMERIC_LATEST_SQL = _NUMERIC.format(fact=FACT_STOCKS_SQL, direction="DESC")

_CHANGES = """
daily AS (
  SELECT ticker, date, max(oid) AS oid, arg_max(close, oid) AS close
  FROM bar_docs WHERE close > 0 AND close < 'inf'::DOUBLE GROUP BY ticker, date),
changes AS (
  SELECT *, row_number() OVER days AS n, lag(date) OVER days AS prev_date, close - lag(close) OVER days AS step,
         close / lag(close) OVER days - 1 AS change
  FROM daily WINDOW days AS (PARTITION BY ticker ORDER BY date))
"""

PRICE_INDICATORS_SQL = f"""
WITH RECURSIVE {_CHANGES},
smoothed AS (
  SELECT ticker, n, close AS ema FROM changes WHERE n = 1
  UNION ALL
  SELECT c.ticker, c.n, ema + 2.0::DOUBLE / 21 * (c.close - ema)
  FROM smoothed s JOIN changes c ON c.ticker = s.ticker AND c.n = s.n + 1)
SELECT oid, ticker, date, close, change,
       CASE WHEN n >= 20 THEN avg(close) OVER last_20 END AS avg_20,
       ema AS ema_20,
       CASE WHEN n >= 21 THEN stddev_samp(change) OVER last_20 END AS volatility_20,
       CASE WHEN n >= 15 AND sum(abs(step)) OVER last_14 > 0
            THEN 100 * sum(greatest(step, 0)) OVER last_14 / sum(abs(step)) OVER last_14 END AS rsi_14,
       close / max(close) OVER (PARTITION BY ticker ORDER BY date ROWS UNBOUNDED PRECEDING) - 1 AS drawdown
FROM changes JOIN smoothed USING (ticker, n)
WINDOW last_20 AS (PARTITION BY ticker ORDER BY date ROWS 19 PRECEDING),
       last_14 AS (PARTITION BY ticker ORDER BY date ROWS 13 PRECEDING)
"""

SIMILAR_TICKERS_SQL = f"""
WITH {_CHANGES},
pairs AS (
  SELECT a.ticker, b.ticker AS partner, round(corr(a.change, b.change), 6) AS correlation, count(*) AS days
  FROM changes a JOIN changes b ON a.date = b.date AND a.prev_date = b.prev_date AND a.ticker <> b.ticker
  GROUP BY a.ticker, b.ticker
  HAVING count(*) >= 20 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change))
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY correlation DESC, partner) AS rank,
       partner, correlation, days
FROM pairs
QUALIFY rank <= 5
"""
