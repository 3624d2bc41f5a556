"""End-to-end jobs: ingest, scheduled board refresh, warehouse build and
publishing.  Each job takes ``(spark, base)`` and writes its tables under a
fresh folder in the shared work area, so reruns never read what they write.
"""

from __future__ import annotations

import logging
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.dates import literal_local_stamp
from tickerlake.operators import boards, joins, quality, rankings, upserts, warehouse
from tickerlake.operators.records import merge_bar_company_json as merge_json
from tickerlake.operators.records import validate_bars
from tickerlake.schemas import ACCEPTED_ORDER_STATUSES, BAR_COLUMNS
from tickerlake.session import work_folder
from tickerlake.sources import api, dumps, files, history, topics
from tickerlake.sources.feed import latest_bars
from tickerlake.sources.tables import bar_docs, company_docs, feed_records, read_table
from tickerlake.streaming.tables import AppendedRows, ChangedRows, latest_by

log = logging.getLogger(__name__)

BOARD_AS_OF = "2025-10-27"   # when the scheduled board is posted (UTC)
RUN_DATE = "2025-10-27"      # date stamped on exported files
HISTORY_RANGE = ("2025-06-02", "2025-08-29")

BOARD_FIELDS = ["change", "changeval", "changepercent", "postdate"]

BAR_TABLE = T.StructType([
    T.StructField("oid", T.StringType()), T.StructField("id", T.StringType(), False),
    T.StructField("stockid", T.StringType()), T.StructField("ticker", T.StringType()),
    T.StructField("date", T.StringType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("volume", T.LongType()),
])
COMPANY_TABLE = T.StructType([
    T.StructField("oid", T.StringType()), T.StructField("id", T.StringType(), False),
    T.StructField("ticker", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("logo", T.StringType()), T.StructField("createdtime", T.StringType()),
])


# ---- ingest ----------------------------------------------------------------

def avro_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Stored bars written as Avro files and read back under the bar table's
    declared types: the file form of the Avro bar topic."""
    path = f"{work_folder(spark, 'avro')}/bars"
    topics.write_avro_files(bar_docs(spark, base).select(*BAR_TABLE.fieldNames()), path)
    return topics.read_avro_files(spark, path, BAR_TABLE)


def ingest_api_history(spark: SparkSession, base: str) -> DataFrame:
    """Typed, keyed bars from the history responses, published to the bar
    topic keyed by id, with a company record per bar published for every
    company (its newest item of the companies responses) whose ticker matches ignoring case.
    Failed and empty responses give nothing."""
    responses = read_table(spark, base, "api_responses")
    bars = api.history_bars(responses)
    work = work_folder(spark, "ingest")
    bars.select(F.col("id").alias("key"),
                F.to_json(F.struct(*BAR_COLUMNS)).alias("value")) \
        .write.mode("append").parquet(f"{work}/topics/market.bars")
    companies = latest_by(api.company_items(responses), ["ticker"], F.struct("createdtime", "resp_id", "pos"))
    matched = bars.select("id", F.lower("ticker").alias("_t")).join(
        companies.select(F.lower("ticker").alias("_t"), "ticker", "name", "logo",
                         "createdtime"), "_t")
    matched.select(F.col("id").alias("key"),
                   F.to_json(F.struct(F.col("ticker").alias("id"), "ticker", "name", "logo",
                                      "createdtime")).alias("value")) \
        .write.mode("append").parquet(f"{work}/topics/market.companies")
    return bars


def _history_pages(spark: SparkSession, base: str) -> DataFrame:
    trending = api.envelope_items(read_table(spark, base, "api_responses"), "trending").select(
        F.col("item")["ticker"].alias("ticker")).where("ticker is not null")
    answers = history.stored_answers(read_table(spark, base, "history_pages"))
    return history.fetch_pages(trending, answers, work_folder(spark, "history"))


def scan_history(spark: SparkSession, base: str) -> DataFrame:
    """The summer's bars of every trending ticker, from the service's stored answers.

    Tickers of which a page failed give nothing and are logged; ``history_failures`` lists them."""
    pages = _history_pages(spark, base)
    log.info("tickers without a history: %s", history.failed_tickers(pages).count())
    return history.history_items(pages, *HISTORY_RANGE)


def history_failures(spark: SparkSession, base: str) -> DataFrame:
    """Trending tickers whose history could not be read, with the page and status at fault."""
    return history.failed_tickers(_history_pages(spark, base))


def backfill_stored_bars(spark: SparkSession, base: str) -> DataFrame:
    """Bars that the service's stored answers hold and the stored bars lack, added to a collection of these."""
    work = work_folder(spark, "backfill")
    bar_docs(spark, base).write.parquet(f"{work}/bar_docs")
    answers = history.stored_answers(read_table(spark, base, "history_pages"))
    added = history.fill_gaps(spark, f"{work}/bar_docs", answers, work)
    log.info("tickers without a history: %s", spark.read.parquet(f"{work}/failed").count())
    return added


def scan_api_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Every item of every successful market-service response, typed."""
    return api.scan_envelopes(read_table(spark, base, "api_responses"))


def normalize_companies(spark: SparkSession, base: str) -> DataFrame:
    """Keyed company records from the companies responses, stamped with the
    local fetch time."""
    return api.company_items(read_table(spark, base, "api_responses"))


def normalize_changelog(spark: SparkSession, base: str) -> DataFrame:
    """Changelog bar records under lower-case names, copies counted once."""
    from tickerlake.operators.records import conform_changelog
    from tickerlake.sources.feed import distinct_records, on_topics
    feed = distinct_records(on_topics(feed_records(spark, base), ["market.bars.latest"]))
    return conform_changelog(feed)


def validate_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Validate bar records: passing ones go to the typed bar table, failing
    ones with payload and reason to a quarantine table; returns the failures."""
    checked = validate_bars(feed_records(spark, base))
    work = work_folder(spark, "validate")
    checked.write.mode("overwrite").parquet(f"{work}/checked")
    stored = spark.read.parquet(f"{work}/checked")
    stored.filter(F.col("reason").isNull()).select(*BAR_COLUMNS, "topic", "shard", "msg_offset") \
        .write.mode("overwrite").parquet(f"{work}/bars")
    stored.filter(F.col("reason").isNotNull()).select("topic", "shard", "msg_offset", "payload", "reason") \
        .write.mode("overwrite").parquet(f"{work}/quarantine")
    return spark.read.parquet(f"{work}/quarantine").select("topic", "shard", "msg_offset",
                                                          "reason")


def merge_bar_company_json(spark: SparkSession, base: str) -> DataFrame:
    return merge_json(feed_records(spark, base))


def merge_feed_into_bar_docs(spark: SparkSession, base: str) -> DataFrame:
    """Upsert the feed's current bars into the stored bar collection,
    replacing whole documents of known ids and inserting new ones."""
    current = f"{work_folder(spark, 'merge')}/current"
    # Written once, as the upsert reads it twice and the feed's payloads are costly to parse.
    latest_bars(feed_records(spark, base)).select(*BAR_COLUMNS).write.parquet(current)
    updates = spark.read.parquet(current)
    stored = bar_docs(spark, base).select("stockid", *BAR_COLUMNS)
    return upserts.upsert_replace(stored, updates, "id").select("stockid", *BAR_COLUMNS)


def audit_stored_bars(spark: SparkSession, base: str) -> DataFrame:
    """Load audit: bars that the store lacks, has without the feed knowing them, or holds
    with other values than the feed's current ones, on the days that the feed covers."""
    current = latest_bars(feed_records(spark, base)).select(*BAR_COLUMNS)
    stored = bar_docs(spark, base).join(current.select("date").distinct(), "date", "left_semi")
    return quality.check_same_rows(current, stored, "id", [c for c in BAR_COLUMNS if c != "id"])


def restore_daily_dumps(spark: SparkSession, base: str) -> DataFrame:
    """The enriched bars, each with the object ids of its bar and company, dumped to files by trading
    day and restored from them."""
    companies = company_docs(spark, base).select("ticker", "name", "logo", F.col("oid").alias("company_oid"))
    documents = bar_docs(spark, base).withColumnRenamed("oid", "bar_oid").join(companies, "ticker").select(
        "bar_oid", "company_oid", "id", "ticker", "name", "date", "open", "high", "low", "close", "volume", "logo")
    work = work_folder(spark, "dumps")
    dumps.dump_by_day(documents, f"{work}/days")
    return dumps.restore_days(spark, f"{work}/days", documents.schema, f"{work}/collection")


# ---- scheduled board refresh -------------------------------------------------------

def refresh_board(spark: SparkSession, bars: DataFrame, companies: DataFrame, as_of: str,
                  enriched_root: str, warehouse_root: str) -> DataFrame:
    """Merge the two-decimal board into the enriched table and copy the
    inputs to the warehouse.

    Each run adds its board rows to those posted before, and the enriched table holds every current
    fact row with the board fields posted last for its ``(id, ticker, name)``.  Rows that have left
    the board so keep theirs.  A run with the same posting time replaces that run's rows, so running
    it again changes nothing.  The warehouse copies replace earlier copies."""
    keys = ["id", "ticker", "name"]
    posted = AppendedRows(spark, f"{enriched_root}/posted", ", ".join(f"{k} string" for k in keys)
                          + ", change double, changeval string, changepercent string, postdate string")
    posting = int(re.sub(r"\D", "", literal_local_stamp(as_of)))
    posted.add(boards.board_ratio(bars, companies, as_of).select(*keys, *BOARD_FIELDS), ("board", posting))
    last = posted.named().groupBy(*keys).agg(F.max("batch").alias("batch"))
    board = posted.named().join(last, [*keys, "batch"]).select(*keys, *BOARD_FIELDS)
    merged = upserts.upsert_fields(joins.fact_stocks(bars, companies), board, keys, BOARD_FIELDS)
    merged.write.mode("overwrite").parquet(f"{enriched_root}/table")
    bars.write.mode("overwrite").parquet(f"{warehouse_root}/stock")
    companies.write.mode("overwrite").parquet(f"{warehouse_root}/company")
    return spark.read.parquet(f"{enriched_root}/table")


def refresh_board_merge(spark: SparkSession, base: str) -> DataFrame:
    work = work_folder(spark, "refresh-board")
    out = refresh_board(spark, bar_docs(spark, base), company_docs(spark, base), BOARD_AS_OF,
                        f"{work}/enriched", f"{work}/warehouse")
    return out.select("id", "ticker", "name", "date", "open", "high", "low", "close", "volume",
                      "logo", *BOARD_FIELDS)


# ---- ranked views ------------------------------------------------------------------

def refresh_recent(fact: DataFrame, table: str) -> DataFrame:
    """Rebuild the stored table of each ticker's two most recent fact rows
    (dense recency rank 1 or 2), replacing its whole content."""
    recent = rankings.top_dates(fact, 2)
    recent.write.mode("overwrite").parquet(table)
    return fact.sparkSession.read.parquet(table)


def refresh_recent_view(spark: SparkSession, base: str) -> DataFrame:
    fact = joins.fact_stocks(bar_docs(spark, base), company_docs(spark, base))
    table = f"{work_folder(spark, 'recent-view')}/table"
    return refresh_recent(fact, table).select(
        "id", "ticker", "name", "date", "open", "high", "low", "close", "volume", "logo", "rank")


def publish_views(spark: SparkSession, bars: DataFrame, companies: DataFrame, run_date: str,
                  work: str) -> DataFrame:
    """Export, reload, gate, and publish the ranked and numeric board views.

    Each table is exported to a dated CSV file with a header, then loaded
    into a typed table that the load replaces (create if missing, truncate,
    load; ``id`` is required).  Publishing runs only when the reloaded bar
    table has a row with an id; otherwise the job fails and publishes nothing.
    """
    loaded = {}
    for name, df, schema in (("stock", bars, BAR_TABLE), ("company", companies, COMPANY_TABLE)):
        csv = files.export_csv(df.select(*[f.name for f in schema.fields]), f"{work}/export",
                               name, run_date)
        typed = files.read_csv(spark, csv, schema)
        missing_id = quality.check_not_null(typed, "id").limit(1).count()
        if missing_id:
            raise RuntimeError(f"{name} export has rows without id")
        typed.write.mode("overwrite").parquet(f"{work}/tables/{name}")
        loaded[name] = spark.read.parquet(f"{work}/tables/{name}")
    quality.require_rows(loaded["stock"], F.col("id").isNotNull(), "stock")
    fact = joins.fact_stocks(loaded["stock"], loaded["company"])
    ranked = rankings.two_way_rank(fact)
    ranked.write.mode("overwrite").parquet(f"{work}/views/stock_update_status")
    numeric = boards.board_numeric(fact, "earliest")
    numeric.write.mode("overwrite").parquet(f"{work}/views/last_stock")
    refresh_recent(fact, f"{work}/views/recent_stock")
    return spark.read.parquet(f"{work}/views/last_stock")


def publish_ranked_views(spark: SparkSession, base: str) -> DataFrame:
    work = work_folder(spark, "publish")
    return publish_views(spark, bar_docs(spark, base), company_docs(spark, base), RUN_DATE, work)


# ---- warehouse build -----------------------------------------------------------

def customer_history(spark: SparkSession, folder: str) -> ChangedRows:
    """The stored customer history, of which each load added the versions that it changed."""
    columns = ", ".join(f"{c} {'long' if c == 'customer_id' else 'string'}" for c in warehouse.HISTORY_COLUMNS)
    return ChangedRows(spark, folder, f"{columns}, load_no int", "scd_id", ["load_no"])


def advance_history(spark: SparkSession, customers: DataFrame, folder: str) -> DataFrame:
    """Apply the loads of ``customers`` that the history in ``folder`` lacks, in order; the history after them.

    A load that was cut off is applied again, as it counts only once it is written."""
    history = customer_history(spark, folder)
    last = history.named().agg(F.coalesce(F.max("batch"), F.lit(0))).first()[0]
    loads = customers.where(F.col("load_no") > last).select("load_no").distinct().orderBy("load_no")
    for (load,) in loads.collect():
        before = history.current().select(*warehouse.HISTORY_COLUMNS)
        changes = warehouse.history_changes(before, customers.where(F.col("load_no") == load))
        history.add(changes.withColumn("load_no", F.lit(load)), ("loads", load))
    return history.current().select(*warehouse.HISTORY_COLUMNS)


def build_in(spark: SparkSession, base: str, wh: str) -> DataFrame:
    """Daily warehouse build in the folder ``wh``: advance the customer history by the new loads, stage
    the sources, build the stock and customer marts, run every data check and return the report."""
    customers = read_table(spark, base, "shop_customers")
    orders = read_table(spark, base, "shop_orders")
    states = read_table(spark, base, "shop_states")
    bars, companies = bar_docs(spark, base), company_docs(spark, base)

    history = advance_history(spark, customers, f"{wh}/snapshots/customers")

    staged = {
        "stg_state": warehouse.stage_states(states),
        "stg_orders": warehouse.stage_orders(orders),
        "stg_customers": warehouse.stage_customer_versions(history),
        "stg_stock": bars.select(*BAR_COLUMNS).distinct(),
        "stg_company": companies.select("id", "ticker", "name", "logo"),
    }
    for name, df in staged.items():
        df.write.mode("overwrite").parquet(f"{wh}/staging/{name}")
    stg = {name: spark.read.parquet(f"{wh}/staging/{name}") for name in staged}

    fact = joins.fact_stocks(stg["stg_stock"], stg["stg_company"])
    fact.write.mode("overwrite").parquet(f"{wh}/marts/fact_stocks")
    fact = spark.read.parquet(f"{wh}/marts/fact_stocks")
    dim = warehouse.dim_customers(history, states)
    dim.write.mode("overwrite").parquet(f"{wh}/marts/dim_customers")
    dim = spark.read.parquet(f"{wh}/marts/dim_customers")
    status = warehouse.customer_orders_status(orders, dim)
    status.write.mode("overwrite").parquet(f"{wh}/marts/customer_orders_status")
    status = spark.read.parquet(f"{wh}/marts/customer_orders_status")
    rankings.two_way_rank(fact).write.mode("overwrite").parquet(
        f"{wh}/marts/stock_update_status")

    report = quality.check_report([
        quality.failures("not_null_order_id", quality.check_not_null(orders, "order_id")),
        quality.failures("unique_order_id", quality.check_unique(status, "order_id"),
                         "n_records"),
        quality.failures("accepted_order_status", quality.check_accepted_values(
            status, "order_status", ACCEPTED_ORDER_STATUSES), "n_records"),
        quality.failures("orders_customer_relationship", quality.check_relationship(
            orders, "cust_id", customers, "customer_id")),
        quality.failures("customer_no_key_loss", quality.check_no_key_loss(history, dim)),
        quality.failures("not_null_fact_stocks_id", quality.check_not_null(fact, "id")),
    ])
    report.write.mode("overwrite").parquet(f"{wh}/check_report")
    out = spark.read.parquet(f"{wh}/check_report")
    for row in out.collect():
        log.info("check %s: %s (%s failures)", row["check_name"], row["status"], row["failures"])
    return out


def build_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """A first warehouse build over all loads so far; the report of its data checks."""
    return build_in(spark, base, work_folder(spark, "warehouse"))
