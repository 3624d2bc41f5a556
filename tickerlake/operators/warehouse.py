"""The retail warehouse: staging, a type-2 customer history, marts.

The customer history keeps one version per customer and validity interval.
A received row opens a new version when its update time is strictly later
than the customer's open version; the open version is then closed at that
time.  Equal or earlier times change nothing, and customers missing from a
load stay open.

Because the open version's update time is always the latest time accepted
so far, a row is accepted exactly when its time is later than every earlier
load's row of the same customer.  That lets the whole history be built in
one pass with a window over each customer's loads (at most one row per
load after reduction), instead of a driver loop over loads;
``history_changes`` gives what a single new load changes in a stored
history, for the daily job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.dates import ntz
from tickerlake.schemas import CUSTOMER_COLUMNS, ORDER_TIME_COLUMNS

HISTORY_COLUMNS = CUSTOMER_COLUMNS + ["scd_id", "updated_at", "valid_from", "valid_to"]
FAR_FUTURE = "9999-12-31 00:00:00"


def _order_time(col: str = "datetime_updated") -> Column:
    """Update time as a sortable value: the timestamp, then the text."""
    return F.struct(ntz(F.col(col)).alias("t"), F.col(col).alias("s"))


def scd_id(key: Column, updated: Column) -> Column:
    """Version id: MD5 of the key text, a pipe and the update time, with
    nulls as empty text."""
    return F.md5(F.concat(F.coalesce(key.cast("string"), F.lit("")), F.lit("|"),
                          F.coalesce(updated, F.lit(""))))


def latest_per_load(source: DataFrame) -> DataFrame:
    """One row per ``(customer_id, load_no)``: exact repeats count once and
    the row with the latest update time wins (ties broken by the row's
    values, so reruns agree)."""
    payload = [c for c in CUSTOMER_COLUMNS if c != "customer_id"]
    best = F.max_by(F.struct(*payload), F.struct(_order_time(), *[F.col(c) for c in payload]))
    return (source.groupBy("customer_id", "load_no").agg(best.alias("_r"))
            .select("customer_id", "load_no", *[F.col("_r")[c].alias(c) for c in payload]))


def _as_version(rows: DataFrame, valid_to: Column) -> DataFrame:
    return rows.select(*CUSTOMER_COLUMNS,
                       scd_id(F.col("customer_id"), F.col("datetime_updated")).alias("scd_id"),
                       F.col("datetime_updated").alias("updated_at"),
                       F.col("datetime_updated").alias("valid_from"),
                       valid_to.cast("string").alias("valid_to"))


def snapshot_initial(source: DataFrame, first_load: int = 1) -> DataFrame:
    """Every customer of the first load becomes an open version."""
    first = latest_per_load(source.filter(F.col("load_no") == first_load))
    return _as_version(first, F.lit(None))


def history_from_loads(source: DataFrame) -> DataFrame:
    """The full history after applying every load in ``load_no`` order."""
    per_load = latest_per_load(source).withColumn("_t", ntz(F.col("datetime_updated")))
    by_load = Window.partitionBy("customer_id").orderBy("load_no")
    earlier = by_load.rowsBetween(Window.unboundedPreceding, -1)
    accepted = (per_load
                .withColumn("_prev_max", F.max("_t").over(earlier))
                .withColumn("_seen", F.count(F.lit(1)).over(earlier))
                .filter((F.col("_seen") == 0) | (F.col("_t") > F.col("_prev_max"))))
    closing = F.lead("datetime_updated").over(Window.partitionBy("customer_id").orderBy("load_no"))
    return _as_version(accepted.withColumn("_to", closing), F.col("_to"))


def history_changes(history: DataFrame, load: DataFrame) -> DataFrame:
    """What one load changes in a stored history: versions that it closes, with their new end, and
    open versions for changed and new customers."""
    incoming = latest_per_load(load.withColumn("load_no", F.lit(0))).drop("load_no")
    current = history.where("valid_to is null").select("customer_id", F.struct(*history.columns).alias("current"))
    newer = incoming.join(current, "customer_id", "left").where(
        F.col("current").isNull() | (ntz(F.col("datetime_updated")) > ntz(F.col("current.updated_at"))))
    closed = newer.where("current is not null").select("current.*", F.col("datetime_updated").alias("_end")).withColumn(
        "valid_to", F.col("_end"))
    return closed.select(*HISTORY_COLUMNS).unionByName(_as_version(newer, F.lit(None)))


def stage_states(states: DataFrame) -> DataFrame:
    """Typed id, two-character code and name cut to thirty characters; the
    columns bind by position."""
    ident, code, name = states.columns[:3]
    return states.select(F.col(ident).try_cast("int").alias("state_id"),
                         F.substring(F.col(code), 1, 2).alias("state_code"),
                         F.substring(F.col(name), 1, 30).alias("state_name"))


def stage_orders(orders: DataFrame) -> DataFrame:
    """Rename the customer column and type the five time columns."""
    return orders.select("order_id", F.col("cust_id").alias("customer_id"), "order_status",
                         *[ntz(F.col(c)).alias(c) for c in ORDER_TIME_COLUMNS])


def stage_customer_versions(history: DataFrame) -> DataFrame:
    """History versions with typed times; open versions end at 9999-12-31."""
    return history.select(
        "customer_id", "zipcode", "city", "state_code",
        ntz(F.col("datetime_created")).alias("datetime_created"),
        ntz(F.col("datetime_updated")).alias("datetime_updated"),
        ntz(F.col("valid_from")).alias("valid_from"),
        F.coalesce(ntz(F.col("valid_to")), F.lit(FAR_FUTURE).cast("timestamp_ntz"))
        .alias("valid_to"))


def dim_customers(history: DataFrame, states: DataFrame) -> DataFrame:
    """Every version joined to its state on the exact code; unknown codes drop
    out.  The state list is small, so adaptive execution broadcasts it once
    its measured size is under the threshold; a large list stays a shuffle join."""
    staged = stage_states(states).select("state_code", "state_name")
    versions = stage_customer_versions(history)
    return (versions.join(staged, "state_code")
            .select("customer_id", "zipcode", "city", "state_code", "state_name",
                    "datetime_created", "datetime_updated", "valid_from", "valid_to"))


def customer_orders_status(orders: DataFrame, dim: DataFrame, inclusive: bool = True
                           ) -> DataFrame:
    """Orders joined to the customer version valid at purchase time.

    An equi-join on customer with a range condition on the version's
    interval; both ends are inclusive by default, so an order placed exactly
    at a version boundary matches both versions.  ``inclusive=False`` makes
    the interval half-open."""
    staged = stage_orders(orders)
    d = dim.select("customer_id", "valid_from", "valid_to",
                   F.col("zipcode").alias("customer_zipcode"),
                   F.col("city").alias("customer_city"),
                   F.col("state_code").alias("customer_state_code"),
                   F.col("state_name").alias("customer_state_name"))
    purchase = staged["order_purchase_timestamp"]
    upper = purchase <= d["valid_to"] if inclusive else purchase < d["valid_to"]
    cond = ((staged["customer_id"] == d["customer_id"]) & (d["valid_from"] <= purchase) & upper)
    return staged.join(d, cond).select(
        staged["order_id"], staged["customer_id"], "order_status", *ORDER_TIME_COLUMNS,
        "customer_zipcode", "customer_city", "customer_state_code", "customer_state_name")
