"""Feed operators against a plain-Python model of the feed (tests/feed_model.py)."""

import math
import os
from collections import defaultdict
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests import feed_model
from tickerlake.plans import jobs, reports
from tickerlake.sources.tables import bar_docs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    if hasattr(a, "replace") and hasattr(b, "replace") and not isinstance(a, str):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def test_latest_by_key(spark, folder):
    want = feed_model.latest_bars(feed_model.feed_rows(folder))
    got = {r["id"]: r.asDict() for r in reports.latest_by_key(spark, folder).collect()}
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert _same_value(got[key][col], value), (key, col, got[key][col], value)


def test_validate_feed_records(spark, folder):
    want = feed_model.validation_failures(feed_model.feed_rows(folder))
    got = {(r["topic"], r["shard"], r["msg_offset"]): r["reason"]
           for r in jobs.validate_feed_records(spark, folder).collect()}
    assert got == want


def expected_quotes(rows):
    quotes = defaultdict(list)
    for rec in feed_model.distinct(rows):
        pairs = feed_model.parse_pairs(rec["payload"])
        if pairs is None or rec["topic"].lower() not in feed_model.BAR_TOPICS:
            continue
        bar, at = feed_model.typed_bar(pairs), rec["msg_time"].replace(tzinfo=None)
        if None not in (bar["id"], bar["ticker"], bar["close"]) and bar["date"] == str(at.date()):
            quotes[bar["ticker"], at.replace(minute=0, second=0, microsecond=0)].append(
                (at, rec["shard"], rec["msg_offset"], rec["topic"], bar["close"]))
    return quotes


def expected_candles(rows):
    quotes = expected_quotes(rows)
    return sorted((*key, min(q)[4], max(x[4] for x in q), min(x[4] for x in q), max(q)[4], len(q)) for key, q in quotes.items())


def expected_alerts(rows, folder):
    closes = {}
    for bar in sorted(pq.read_table(os.path.join(folder, "bar_docs.parquet")).to_pylist(), key=lambda b: b["oid"]):
        if bar["close"] is not None and 0 < bar["close"] < math.inf:
            closes.setdefault(bar["ticker"], {})[bar["date"]] = bar["close"]
    jumps = defaultdict(list)
    for (ticker, _), quotes in expected_quotes(rows).items():
        for quote in quotes:
            day, known = str(quote[0].date()), closes.get(ticker, {})
            before = max((d for d in known if d < day), default=None)
            if before and abs(quote[4] - known[before]) * 20 >= known[before]:
                jumps[ticker, day].append((*quote, known[before]))
    first = {key: min(found) for key, found in jumps.items()}
    return sorted((*key, j[0], j[4], j[5], "Up" if j[4] > j[5] else "Down") for key, j in first.items())


ALERT = ["ticker", "date", "alert_time", "close", "prev_close", "direction"]


def _rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def _assert_rows(got: dict, want: dict):
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert _same_value(got[key][col], value), (key, col, got[key][col], value)


def test_audit_of_stored_bars(spark, folder):
    fields = ("ticker", "date", "open", "high", "low", "close", "volume")
    feed = {r["id"]: tuple(r[c] for c in fields) for r in reports.latest_by_key(spark, folder).collect()}
    days = {values[1] for values in feed.values()}
    stored = {}
    for r in bar_docs(spark, folder).collect():
        if r["date"] in days:
            stored.setdefault(r["id"], []).append(tuple(r[c] for c in fields))
    want = [(k, "missing_in_store" if k not in stored else "missing_in_feed" if k not in feed else "differs",
             len(stored.get(k, []))) for k in feed.keys() | stored.keys()
            if k not in feed or feed[k] not in stored.get(k, [])]
    got = [tuple(r) for r in jobs.audit_stored_bars(spark, folder).collect()]
    assert len({status for _, status, _ in got}) > 1
    assert sorted(got) == sorted(want)
