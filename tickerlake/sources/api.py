"""Responses of the market data service, unnested into typed item rows.

A successful response body is ``{"status", "message", "data": {"results":
[...]}}``.  Items are trending entries (ticker, change, percent), companies
(ticker, name, logo) or daily history bars.  Error statuses, HTML pages,
unparsable bodies and empty result arrays give no rows.  Parsing is one
``from_json`` per body and a ``posexplode``; everything runs in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlake.functions.dates import local_stamp
from tickerlake.functions.json_fields import PAYLOAD_MAP, as_bigint, as_double, field

ENVELOPE = T.StructType([
    T.StructField("data", T.StructType([
        T.StructField("results", T.ArrayType(PAYLOAD_MAP)),
    ])),
])

TEXT_FIELDS = ["ticker", "date", "name", "logo", "change", "percent"]
PRICE_FIELDS = ["open", "high", "low", "close"]


def envelope_items(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per result item of every status-200 response: ``resp_id``,
    ``endpoint``, ``fetched_at``, ``pos`` (1-based) and the item as a map."""
    ok = responses.filter(F.col("status") == 200)
    if endpoint is not None:
        ok = ok.filter(F.col("endpoint") == endpoint)
    parsed = ok.select("resp_id", "endpoint", "fetched_at",
                       F.from_json("body", ENVELOPE)["data"]["results"].alias("_items"))
    return parsed.select("resp_id", "endpoint", "fetched_at",
                         F.posexplode("_items").alias("_pos", "item")) \
        .select("resp_id", "endpoint", "fetched_at", (F.col("_pos") + 1).cast("int").alias("pos"),
                "item")


def scan_envelopes(responses: DataFrame) -> DataFrame:
    """Every item of every successful response, typed: text fields as given,
    prices double and volume bigint (numbers or numeric text)."""
    items = envelope_items(responses)
    item = F.col("item")
    return items.select(
        "resp_id", "endpoint", "pos",
        *[field(item, n).alias(n) for n in TEXT_FIELDS],
        *[as_double(field(item, n)).alias(n) for n in PRICE_FIELDS],
        as_bigint(field(item, "volume")).alias("volume"))


def history_bars(responses: DataFrame) -> DataFrame:
    """Typed, keyed bar records from the history endpoint; ``id`` is ticker,
    an underscore and date as given."""
    items = envelope_items(responses, "historical")
    item = F.col("item")
    ticker, date = field(item, "ticker"), field(item, "date")
    return items.select(
        "resp_id", "pos", "fetched_at",
        F.concat(ticker, F.lit("_"), date).alias("id"),
        ticker.alias("ticker"), date.alias("date"),
        *[as_double(field(item, n)).alias(n) for n in PRICE_FIELDS],
        as_bigint(field(item, "volume")).alias("volume"))


def company_items(responses: DataFrame) -> DataFrame:
    """Keyed company records from the companies endpoint, stamped with the
    local (UTC+7) time the response was fetched."""
    items = envelope_items(responses, "companies")
    item = F.col("item")
    return items.select(
        "resp_id", "pos",
        field(item, "ticker").alias("id"), field(item, "ticker").alias("ticker"),
        field(item, "name").alias("name"), field(item, "logo").alias("logo"),
        local_stamp(F.col("fetched_at")).alias("createdtime"))
