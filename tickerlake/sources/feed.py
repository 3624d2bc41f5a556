"""The quote feed: raw topic records turned into typed bar and company records.

The feed is a table (or stream) of ``topic, shard, msg_offset, msg_key,
msg_time, payload``.  Topic names are compared lower-cased, so ``Market.Bars``
is the bar topic.  Redelivered copies share ``(topic, shard, msg_offset)``.
Feed order is ``msg_time``, then ``shard``, then ``msg_offset``; the topic is
a final tie-break so "last record" is always well defined.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.json_fields import field, parse_object, typed_bar_fields
from tickerlake.schemas import (BAR_COLUMNS, BAR_TOPICS, BARS_TOPIC, CHANGELOG_TOPIC,
                                COMPANIES_TOPIC, RECORD_KEY)

META_COLUMNS = ["topic", "shard", "msg_offset", "msg_key", "msg_time"]


def feed_order() -> Column:
    """A comparable struct that sorts records in feed order."""
    return F.struct(F.col("msg_time"), F.col("shard"), F.col("msg_offset"), F.col("topic"))


def on_topics(feed: DataFrame, topics: Iterable[str]) -> DataFrame:
    """Records whose lower-cased topic is one of ``topics``."""
    return feed.filter(F.lower(F.col("topic")).isin(list(topics)))


def distinct_records(feed: DataFrame) -> DataFrame:
    """One row per ``(topic, shard, msg_offset)``: redelivered copies count once."""
    return feed.dropDuplicates(RECORD_KEY)


def market_records(feed: DataFrame) -> DataFrame:
    """Bar and company records with the fields of both, their names read ignoring case.

    ``bar_records`` and ``company_records`` take this table like a feed and parse nothing again, so
    a job that reads the records more than once can keep it and parse each payload once.
    """
    obj, keys = F.col("_obj"), F.col("_obj_keys")
    company = [field(obj, n, True, keys).alias(n) for n in ("name", "logo", "createdtime")]
    return (parse_object(on_topics(feed, [*BAR_TOPICS, COMPANIES_TOPIC]).select(*META_COLUMNS, "payload"))
            .select(*META_COLUMNS, "payload", obj.isNotNull().alias("is_object"),
                    *typed_bar_fields(obj, keys=keys), *company))


def bar_records(feed: DataFrame, topics: Iterable[str] = BAR_TOPICS,
                ignore_case: bool = True) -> DataFrame:
    """Bar records with their metadata, the parsed payload flag and typed fields.

    ``is_object`` is false for payloads that are not JSON objects; their bar
    columns are null.
    """
    if "is_object" in feed.columns:
        return on_topics(feed, topics).select(*META_COLUMNS, "payload", "is_object", *BAR_COLUMNS)
    obj, keys = F.col("_obj"), F.col("_obj_keys")
    return (parse_object(on_topics(feed, topics).select(*META_COLUMNS, "payload"))
            .select(*META_COLUMNS, "payload", obj.isNotNull().alias("is_object"),
                    *typed_bar_fields(obj, ignore_case, keys=keys)))


def company_records(feed: DataFrame, topics: Iterable[str] = (COMPANIES_TOPIC,),
                    ignore_case: bool = True) -> DataFrame:
    """Company records with metadata and the payload's id, ticker, name, logo
    and createdtime (text kept exactly)."""
    names = ("id", "ticker", "name", "logo", "createdtime")
    if "is_object" in feed.columns:
        return on_topics(feed, topics).select(*META_COLUMNS, "payload", "is_object", *names)
    obj, keys = F.col("_obj"), F.col("_obj_keys")
    cols = [field(obj, n, ignore_case, keys).alias(n) for n in names]
    return (parse_object(on_topics(feed, topics).select(*META_COLUMNS, "payload"))
            .select(*META_COLUMNS, "payload", obj.isNotNull().alias("is_object"), *cols))


def changelog_records(feed: DataFrame) -> DataFrame:
    """Changelog bar records conformed to lower-case names; the window bounds
    the changelog carries are dropped."""
    obj, keys = F.col("_obj"), F.col("_obj_keys")
    return (parse_object(on_topics(feed, [CHANGELOG_TOPIC]).select(*META_COLUMNS, "payload"))
            .select(*META_COLUMNS, obj.isNotNull().alias("is_object"),
                    field(obj, "stockid", True, keys).alias("stockid"),
                    *typed_bar_fields(obj, True, keys=keys)))


def latest_per_key(records: DataFrame, key: str | list[str], columns: list[str],
                   order: Column | None = None) -> DataFrame:
    """The last record per key in feed order, as whole rows.

    A grouped ``max_by`` aggregates partially on each map task before the
    shuffle, so a hot key costs one row per map task, not one per record.
    Redelivered copies are identical, so they need no separate removal.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = order if order is not None else feed_order()
    payload = [c for c in columns if c not in keys]
    latest = (records
              .filter(F.expr(" AND ".join(f"`{k}` IS NOT NULL" for k in keys)))
              .groupBy(*keys)
              .agg(F.max_by(F.struct(*payload), order).alias("_last")))
    return latest.select(*keys, *[F.col("_last")[c].alias(c) for c in payload])


def latest_bars(feed: DataFrame) -> DataFrame:
    """Current bar per payload id over both bar topics, with the record's
    shard, offset and time."""
    bars = bar_records(feed).filter(F.col("is_object"))
    cols = BAR_COLUMNS + ["shard", "msg_offset", "msg_time"]
    return latest_per_key(bars, "id", cols).select(*cols)


__all__ = ["feed_order", "on_topics", "distinct_records", "market_records", "bar_records", "company_records",
           "changelog_records", "latest_per_key", "latest_bars",
           "BARS_TOPIC"]
