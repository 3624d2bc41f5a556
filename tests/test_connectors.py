"""Connectors: Avro files, topic messages, store reads and the history source."""

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tests.oracle import assert_same, duck
from tickerlake.plans import job_sql, jobs
from tickerlake.sources import history, topics
from tickerlake.sources.tables import bar_docs, table_path


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_avro_round_trip_is_exact(spark, folder):
    assert_same(jobs.avro_round_trip(spark, folder), duck(folder), job_sql.AVRO_ROUND_TRIP_SQL)


def test_topic_messages_round_trip(spark, folder):
    bars = bar_docs(spark, folder).select("id", "ticker", "date", "close", "volume")
    messages = topics.topic_messages(bars, "id", topic="market.bars")
    assert messages.columns == ["key", "value", "topic"]
    schema = T.StructType([bars.schema[c] for c in bars.columns])
    back = messages.select(F.from_json("value", schema).alias("r")).select("r.*")
    assert sorted(map(tuple, back.collect()), key=repr) == \
        sorted(map(tuple, bars.collect()), key=repr)
    keys = messages.filter(F.col("key").isNotNull() | F.col("key").isNull())
    assert keys.count() == bars.count()


def test_read_store_applies_schema_and_predicate(spark, folder):
    schema = T.StructType([T.StructField("id", T.StringType()),
                           T.StructField("close", T.DoubleType())])
    got = topics.read_store(spark, "parquet", {"path": table_path(folder, "bar_docs")},
                            schema, F.col("close") > 100)
    assert got.columns == ["id", "close"]
    want = bar_docs(spark, folder).filter(F.col("close") > 100).select("id", "close")
    assert sorted(map(tuple, got.collect()), key=repr) == \
        sorted(map(tuple, want.collect()), key=repr)


def made_up_fetch(ticker, page):
    """A stand-in market service with two pages a ticker, made up for the test: QQQ fails on its
    second page, ZZZ has no rows, ERR raises."""
    if ticker == "QQQ" and page == 2:
        return 429, "Too Many Requests"
    if ticker == "ERR":
        raise ConnectionError("connection reset")
    results = [] if ticker == "ZZZ" else [
        {"ticker": ticker, "date": f"2025-10-0{page}", "open": 10, "close": "11.5", "volume": "2000"},
        {"ticker": ticker, "date": f"2025-10-2{page}", "open": 11, "close": None, "volume": 1000}]
    return 200, json.dumps({"status": "success", "data": {"pages": 0 if ticker == "ZZZ" else 2, "results": results}})


def test_history_from_an_injected_service(spark, tmp_path):
    tickers = spark.createDataFrame([(t,) for t in ["AAA", "BBB", "QQQ", "ZZZ", "ERR", "AAA"]], "ticker string")
    pages = history.fetch_pages(tickers, history.ask_service(made_up_fetch, tasks=3), str(tmp_path))
    assert sorted(map(tuple, history.failed_tickers(pages).collect())) == [("ERR", 1, None), ("QQQ", 2, 429)]
    bars = history.history_items(pages, "2025-10-01", "2025-10-21").collect()
    assert sorted((b.id, b.page, b.pos, b.open, b.close, b.volume) for b in bars) == sorted(
        row for t in ("AAA", "BBB") for row in [
            (f"{t}_2025-10-01", 1, 1, 10.0, 11.5, 2000), (f"{t}_2025-10-02", 2, 1, 10.0, 11.5, 2000),
            (f"{t}_2025-10-21", 1, 2, 11.0, None, 1000)])


def number(value):
    try:
        return float(value)
    except (TypeError, ValueError):
        return None


def results_of(answer):
    """Result items and page count of an answer, or None for a failed one."""
    if answer is None or answer["status"] != 200:
        return None
    try:
        data = json.loads(answer["body"])["data"]
        return (data["results"], int(data.get("pages") or 0)) if isinstance(data["results"], list) else None
    except (ValueError, KeyError, TypeError):
        return None


def test_stored_history_is_followed_page_by_page(spark, folder):
    table = lambda name: spark.read.parquet(table_path(folder, name)).collect()
    newest = {}
    for answer in sorted(table("history_pages"), key=lambda r: r.page_id):
        newest[answer["ticker"], answer["page"]] = answer
    trending = {item["ticker"] for r in table("api_responses") if r.endpoint == "trending" and (found := results_of(r))
                for item in found[0]}
    want, failed = [], {}
    for ticker in trending:
        first = results_of(newest.get((ticker, 1)))
        pages = range(1, max(1, first[1] if first else 1) + 1)
        bad = [page for page in pages if results_of(newest.get((ticker, page))) is None]
        if bad:
            failed[ticker] = (bad[0], newest[ticker, bad[0]]["status"] if (ticker, bad[0]) in newest else None)
            continue
        for page in pages:
            answer = newest[ticker, page]
            want += [(answer["page_id"], k, page, f"{i['ticker']}_{i['date']}", i["ticker"], i["date"],
                      *[number(i.get(c)) for c in ("open", "high", "low", "close", "volume")])
                     for k, i in enumerate(results_of(answer)[0], 1) if "2025-06-02" <= i["date"] <= "2025-08-29"]
    got = [tuple(r) for r in jobs.scan_history(spark, folder).collect()]
    assert want and sorted(got, key=repr) == sorted(
        ((*w[:10], None if w[10] is None else int(w[10])) for w in want), key=repr)
    assert failed and {r.ticker: (r.page, r.status) for r in jobs.history_failures(spark, folder).collect()} == failed


def test_preview_runs_on_a_stream(spark, folder, tmp_path):
    bars = bar_docs(spark, folder)
    bars.write.parquet(str(tmp_path / "bars"))
    stream = spark.readStream.schema(bars.schema).parquet(str(tmp_path / "bars"))
    query = topics.preview(stream.select("id", "close"), "bars_preview", rows=3)
    query.awaitTermination()
    assert query.exception() is None


def test_gaps_are_filled_once(spark, folder, tmp_path):
    table = lambda name: spark.read.parquet(table_path(folder, name)).collect()
    newest, stored = {}, table("bar_docs")
    for answer in sorted(table("history_pages"), key=lambda r: r.page_id):
        newest[answer["ticker"], answer["page"]] = answer
    known, want = {b["id"] for b in stored}, {}
    for ticker in {b["ticker"].upper() for b in stored}:
        first = results_of(newest.get((ticker, 1)))
        answers = [newest.get((ticker, page)) for page in range(1, max(1, first[1] if first else 1) + 1)]
        if any(results_of(answer) is None for answer in answers):
            continue
        for answer in answers:
            for k, item in enumerate(results_of(answer)[0]):
                if item.get("ticker") is None or item.get("date") is None:
                    continue
                name = f"{item['ticker']}_{item['date']}"
                if name not in known and (name not in want or want[name][0] < (answer["page_id"], k)):
                    want[name] = (answer["page_id"], k), number(item.get("open")), number(item.get("close"))
    got = jobs.backfill_stored_bars(spark, folder).collect()
    assert want and {b["id"]: (b["open"], b["close"]) for b in got} == {name: w[1:] for name, w in want.items()}
    assert len(got) == len(want)

    store, answers = f"{tmp_path}/bars", history.stored_answers(spark.read.parquet(table_path(folder, "history_pages")))
    bar_docs(spark, folder).write.parquet(store)
    assert history.fill_gaps(spark, store, answers, f"{tmp_path}/first").count() == len(want)
    assert spark.read.parquet(f"{tmp_path}/first/failed").count() > 0
    assert spark.read.parquet(store).join(bar_docs(spark, folder), "id", "left_anti").count() == len(want)
    assert history.fill_gaps(spark, store, answers, f"{tmp_path}/second").count() == 0
