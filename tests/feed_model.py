"""A plain-Python model of the quote feed, record by record.

It reads the feed table with pyarrow and parses each payload with the
standard ``json`` module, so the Spark operators can be checked against an
independent, obviously-correct version on small folders.
"""

from __future__ import annotations

import json
import math
import os

import pyarrow.parquet as pq

BAR_TOPICS = ("market.bars", "market.bars.latest")
BAR_FIELDS = ("id", "ticker", "date", "open", "high", "low", "close", "volume")
PRICES = ("open", "high", "low", "close")


def feed_rows(base: str) -> list[dict]:
    return pq.read_table(os.path.join(base, "feed_records.parquet")).to_pylist()


def _text(value):
    """A JSON value as the text Spark keeps in a string map."""
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return json.dumps(value, separators=(",", ":"))


class _Number(str):
    """Number text kept exactly as written in the payload."""


def parse_pairs(payload: str):
    """Field name and value-text pairs in payload order, or None when the
    payload is not a JSON object."""
    try:
        obj = json.loads(payload, object_pairs_hook=lambda pairs: pairs,
                         parse_float=_Number, parse_int=_Number)
    except (ValueError, TypeError):
        return None
    if not isinstance(obj, list):
        return None
    out = []
    for key, value in obj:
        if isinstance(value, _Number):
            out.append((key, str(value)))
        elif isinstance(value, list):
            out.append((key, json.dumps(_plain(value), separators=(",", ":"))))
        else:
            out.append((key, _text(value)))
    return out


def _plain(value):
    if isinstance(value, list) and value and all(isinstance(p, tuple) for p in value):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, _Number):
        return json.loads(value)
    return value


def lookup(pairs, name: str, ignore_case: bool = True):
    for key, value in pairs:
        if (key.lower() if ignore_case else key) == name:
            return True, value
    return False, None


def as_double(text):
    if text is None:
        return None
    try:
        return float(text)
    except ValueError:
        return None


def as_bigint(text):
    if text is None:
        return None
    try:
        return int(text.strip())
    except ValueError:
        pass
    number = as_double(text)
    if number is None or math.isnan(number) or math.isinf(number):
        return None
    return int(number)


def typed_bar(pairs, ignore_case: bool = True) -> dict:
    row = {}
    for name in BAR_FIELDS:
        _, value = lookup(pairs, name, ignore_case)
        if name in PRICES:
            value = as_double(value)
        elif name == "volume":
            value = as_bigint(value)
        row[name] = value
    return row


def order_key(rec: dict):
    return (rec["msg_time"], rec["shard"], rec["msg_offset"], rec["topic"])


def distinct(rows):
    seen, out = set(), []
    for rec in rows:
        key = (rec["topic"], rec["shard"], rec["msg_offset"])
        if key not in seen:
            seen.add(key)
            out.append(rec)
    return out


def latest_bars(rows) -> dict:
    """Last bar record per payload id in feed order."""
    best = {}
    for rec in rows:
        if rec["topic"].lower() not in BAR_TOPICS:
            continue
        pairs = parse_pairs(rec["payload"])
        if pairs is None:
            continue
        bar = typed_bar(pairs)
        if bar["id"] is None:
            continue
        current = best.get(bar["id"])
        if current is None or order_key(rec) > current[0]:
            best[bar["id"]] = (order_key(rec), {**bar, "shard": rec["shard"],
                                                "msg_offset": rec["msg_offset"],
                                                "msg_time": rec["msg_time"]})
    return {k: v[1] for k, v in best.items()}


def validation_failures(rows) -> dict:
    """Reason per failing distinct bar record."""
    out = {}
    for rec in distinct(rows):
        if rec["topic"].lower() not in BAR_TOPICS:
            continue
        key = (rec["topic"], rec["shard"], rec["msg_offset"])
        pairs = parse_pairs(rec["payload"])
        if pairs is None:
            out[key] = "not_json"
            continue
        values = {n: lookup(pairs, n)[1] for n in BAR_FIELDS}
        if any(v is None for v in values.values()):
            out[key] = "missing_value"
        elif any(as_double(values[n]) is None for n in PRICES + ("volume",)):
            out[key] = "bad_number"
    return out


def routes(rows) -> dict:
    targets = {"market.bars": "bars", "market.bars.latest": "bars_latest",
               "market.companies": "companies"}
    out = {}
    for rec in distinct(rows):
        pairs = parse_pairs(rec["payload"])
        if pairs is None or not lookup(pairs, "id")[0]:
            target = "rejected"
        else:
            target = targets.get(rec["topic"].lower(), "unknown")
        out[(rec["topic"], rec["shard"], rec["msg_offset"])] = target
    return out


def _latest(rows, topics, key_of, value_of):
    best = {}
    for rec in rows:
        if rec["topic"].lower() not in topics:
            continue
        pairs = parse_pairs(rec["payload"])
        if pairs is None:
            continue
        key = key_of(pairs, rec)
        if key is None:
            continue
        current = best.get(key)
        if current is None or order_key(rec) > current[0]:
            best[key] = (order_key(rec), value_of(pairs, rec))
    return {k: v[1] for k, v in best.items()}


def latest_companies(rows) -> dict:
    """Last company record per exact payload ticker."""
    return _latest(rows, ("market.companies",), lambda p, r: lookup(p, "ticker")[1],
                   lambda p, r: {n: lookup(p, n)[1]
                                 for n in ("id", "ticker", "name", "logo", "createdtime")})


def live_enriched(rows) -> dict:
    """Current bars (records with id and ticker) joined to the current
    company of exactly the same ticker."""
    bars = _latest(rows, BAR_TOPICS,
                   lambda p, r: (lookup(p, "id")[1] if lookup(p, "ticker")[1] is not None
                                 else None),
                   lambda p, r: typed_bar(p))
    companies = {t: c for t, c in latest_companies(rows).items() if c["id"] is not None}
    return {i: {**b, "name": companies[b["ticker"]]["name"],
                "logo": companies[b["ticker"]]["logo"]}
            for i, b in bars.items() if b["ticker"] in companies}


def table_join(rows) -> dict:
    """Per non-null record key, its last bar and last company, when both exist."""
    keyed = [r for r in rows if r["msg_key"] is not None]
    bars = _latest(keyed, ("market.bars",), lambda p, r: r["msg_key"], lambda p, r: typed_bar(p))
    comps = _latest(keyed, ("market.companies",), lambda p, r: r["msg_key"],
                    lambda p, r: {n: lookup(p, n)[1] for n in ("name", "logo")})
    return {k: {**b, **comps[k]} for k, b in bars.items() if k in comps}


def changelog_table(rows) -> dict:
    """Per non-null id, the conformed fields of its last changelog record."""
    return _latest(rows, ("market.bars.latest",), lambda p, r: lookup(p, "id")[1],
                   lambda p, r: {**typed_bar(p), "stockid": lookup(p, "stockid")[1]})


def board_pairs(current_bars: dict) -> list[tuple]:
    """Per ticker, each bar on the newest date against each on the next older date."""
    by_ticker = {}
    for bar in current_bars.values():
        if bar["ticker"] is None or bar["date"] is None:
            continue
        by_ticker.setdefault(bar["ticker"], []).append(bar)
    out = []
    for ticker, bars in by_ticker.items():
        dates = sorted({b["date"] for b in bars}, reverse=True)
        if len(dates) < 2:
            continue
        newest = [b for b in bars if b["date"] == dates[0]]
        older = [b for b in bars if b["date"] == dates[1]]
        for cur in newest:
            for prev in older:
                c, p = cur["close"], prev["close"]
                if c is None or p is None:
                    change, status = None, "Stay"
                else:
                    diff = c - p
                    change = float(math.copysign(math.floor(abs(diff) + 0.5), diff))
                    status = "Up" if c > p else "Down" if c < p else "Stay"
                out.append((ticker, cur["id"], cur["date"], c, prev["date"], p, change, status))
    return out
