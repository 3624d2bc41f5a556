"""Scans, merges and scoring jobs against plain-Python and pandas versions."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests import feed_model
from tests.oracle import assert_same, duck
from tests.test_feed import _same_value
from tickerlake.operators import warehouse
from tickerlake.plans import jobs, model_reports, report_sql, reports, warehouse_sql
from tickerlake.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _key(rec):
    return (rec["topic"], rec["shard"], rec["msg_offset"])


def _check_rows(got: dict, want: dict):
    assert set(got) == set(want)
    for key, row in want.items():
        for col, value in row.items():
            assert _same_value(got[key][col], value), (key, col, got[key][col], value)


def test_normalize_changelog(spark, folder):
    want = {}
    for rec in feed_model.distinct(feed_model.feed_rows(folder)):
        if rec["topic"].lower() != "market.bars.latest":
            continue
        pairs = feed_model.parse_pairs(rec["payload"])
        if pairs is None:
            continue
        want[(rec["shard"], rec["msg_offset"])] = {
            **feed_model.typed_bar(pairs), "stockid": feed_model.lookup(pairs, "stockid")[1]}
    got = {(r["shard"], r["msg_offset"]): r.asDict()
           for r in jobs.normalize_changelog(spark, folder).collect()}
    _check_rows(got, want)


def test_merge_bar_company_json(spark, folder):
    rows = [r for r in feed_model.feed_rows(folder) if r["msg_key"] is not None]
    last = {}
    for rec in rows:
        topic = rec["topic"].lower()
        if topic not in ("market.bars", "market.companies"):
            continue
        slot = last.setdefault(rec["msg_key"], {})
        if topic not in slot or feed_model.order_key(rec) > feed_model.order_key(slot[topic]):
            slot[topic] = rec
    want = {}
    for key, slot in last.items():
        if len(slot) < 2:
            continue
        bar = feed_model.parse_pairs(slot["market.bars"]["payload"])
        comp = feed_model.parse_pairs(slot["market.companies"]["payload"])
        if bar is None or comp is None:
            want[key] = "parse-error"
            continue
        doc = {**feed_model.typed_bar(bar, ignore_case=False),
               **{n: feed_model.lookup(comp, n, False)[1] for n in ("name", "logo")}}
        want[key] = {k: v for k, v in doc.items() if v is not None}
    got = {}
    for r in jobs.merge_bar_company_json(spark, folder).collect():
        got[r["msg_key"]] = r["merged"] if r["merged"] == "parse-error" else {
            k: v for k, v in json.loads(r["merged"]).items() if v is not None}
    assert got == want


def test_merge_feed_into_bar_docs(spark, folder):
    updates = feed_model.latest_bars(feed_model.feed_rows(folder))
    stored = pd.read_parquet(os.path.join(folder, "bar_docs.parquet"))
    cols = ["stockid", "id", "ticker", "date", "open", "high", "low", "close", "volume"]
    kept = [tuple(r) for r in stored[~stored["id"].isin(set(updates))][cols]
            .astype(object).where(stored.notna(), None).itertuples(index=False)]
    new = [(None, *[u[c] for c in cols[1:]]) for u in updates.values()]

    def norm(rows):
        return sorted((tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in r)
                       for r in rows), key=repr)
    got = [tuple(r) for r in jobs.merge_feed_into_bar_docs(spark, folder).select(*cols).collect()]
    assert norm(got) == norm(kept + new)


def test_board_latest_json(spark, folder):
    rows = reports.board_latest(spark, folder)
    want = sorted((json.dumps({k: v for k, v in r.asDict().items() if v is not None},
                              sort_keys=True, default=str) for r in rows.collect()))
    docs = reports.board_latest_json(spark, folder).collect()
    got = sorted(json.dumps({k: v for k, v in json.loads(d["doc"]).items() if v is not None},
                            sort_keys=True, default=str) for d in docs)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        gd, wd = json.loads(g), json.loads(w)
        assert gd.keys() == wd.keys()
        for k in gd:
            if isinstance(wd[k], float):
                assert math.isclose(gd[k], wd[k], rel_tol=1e-12), k
            else:
                assert gd[k] == wd[k], k


def test_assemble_features(spark, sf001):
    bars = pd.read_parquet(os.path.join(sf001, "bar_docs.parquet"))
    usable = bars.dropna(subset=["open", "high", "low", "close", "volume"]).set_index("oid")
    blocks = []
    for kind in ("ticker", "date"):
        counts = usable[kind].value_counts()
        ordered = [v for v, _ in sorted(counts.items(),
                                        key=lambda kv: (-kv[1], kv[0].encode("utf-8")))]
        blocks.append(np.stack([(usable[kind] == v).to_numpy(float) for v in ordered], axis=1))
    blocks.append(usable[["open", "high", "low", "volume"]].to_numpy(float))
    dense = np.concatenate(blocks, axis=1)
    sd = dense.std(axis=0, ddof=1)
    scaled = np.divide(dense, sd, out=np.zeros_like(dense), where=sd != 0)
    got = model_reports.assemble_features(spark, sf001).toPandas().set_index("oid")
    assert (got["size"] == dense.shape[1]).all()
    for i, oid in enumerate(usable.index):
        row = got.loc[oid]
        nz = np.flatnonzero(scaled[i])
        assert list(row["indices"]) == list(nz)
        assert np.allclose(row["values"], scaled[i][nz], rtol=1e-9)


def _month_acceptance(scored: pd.DataFrame, stored: pd.DataFrame):
    truth = stored.dropna(subset=["close"]).assign(
        id=lambda d: d["ticker"] + "_" + d["date"])[["id", "close"]]
    merged = scored.merge(truth, on="id", suffixes=("", "_true"))
    base = math.sqrt(((merged["close_true"] - merged["close_true"].mean()) ** 2).mean())
    err = math.sqrt(((merged["close"] - merged["close_true"]) ** 2).mean())
    assert err <= 0.5 * base


def test_score_previous_month(spark, sf001):
    bars = pd.read_parquet(os.path.join(sf001, "bar_docs.parquet"))
    month = bars[bars["date"].fillna("").str.startswith("2025-10")].dropna(
        subset=["open", "high", "low", "volume"])
    scored = model_reports.score_previous_month(spark, sf001).toPandas()
    assert len(scored) == len(month)
    assert sorted(scored["open"]) == sorted(int(v) for v in month["open"])
    _month_acceptance(scored, month)


def test_predictions_for_date(spark, sf001):
    bars = pd.read_parquet(os.path.join(sf001, "bar_docs.parquet"))
    day = bars[bars["date"] == "2025-10-24"].dropna(subset=["open", "high", "low", "volume"])
    served = model_reports.predictions_for_date(spark, sf001).toPandas()
    assert len(served) == len(day)
    assert set(served["date"]) <= {"2025-10-24"}
    if len(served) >= 10:
        _month_acceptance(served, day)


def test_build_warehouse_reports_every_check(spark, folder):
    report = jobs.build_warehouse(spark, folder).toPandas()
    assert report["check_name"].is_unique and len(report) >= 6
    assert set(report["status"]) <= {"pass", "fail"}
    assert ((report["failures"] > 0) == (report["status"] == "fail")).all()


def test_warehouse_marts_hold_their_reports(spark, folder, tmp_path):
    for _ in range(2):
        jobs.build_in(spark, folder, str(tmp_path))
    for mart, sql in (("fact_stocks", report_sql.FACT_STOCKS_SQL.replace("bar_docs", f"({report_sql.STAGE_BARS_DISTINCT_SQL})")),
                      ("dim_customers", warehouse_sql.DIM_CUSTOMERS_SQL),
                      ("customer_orders_status", warehouse_sql.CUSTOMER_ORDERS_STATUS_SQL)):
        assert_same(spark.read.parquet(f"{tmp_path}/marts/{mart}"), duck(folder), sql)
    ranked = spark.read.parquet(f"{tmp_path}/marts/stock_update_status")
    assert ranked.count() == spark.read.parquet(f"{tmp_path}/marts/fact_stocks").count()


def test_history_grows_load_by_load(spark, folder, tmp_path):
    customers = read_table(spark, folder, "shop_customers")
    history = jobs.customer_history(spark, str(tmp_path))
    for load in (1, 2, 4, 4):
        found = jobs.advance_history(spark, customers.where(F.col("load_no") <= load), str(tmp_path))
        whole = warehouse.history_from_loads(customers.where(F.col("load_no") <= load))
        assert sorted(map(repr, found.collect())) == sorted(map(repr, whole.select(*found.columns).collect()))
    assert history.batches() == customers.select("load_no").distinct().count()
    second = history.named().where("batch = 2").count()
    assert 0 < second <= 2 * customers.where("load_no = 2").count()


def test_served_predictions_are_not_rescored(spark, sf001, tmp_path):
    store = str(tmp_path / "predictions")
    first = model_reports.serve_predictions(spark, sf001, store, "2025-10-24", "2025-11-05")
    first_rows = sorted(map(tuple, first.collect()))
    files = sorted(p.name for p in (tmp_path / "predictions").iterdir())
    stamps = {p.name: p.stat().st_mtime_ns for p in (tmp_path / "predictions").iterdir()}
    again = model_reports.serve_predictions(spark, sf001, store, "2025-10-24", "2025-11-05")
    assert sorted(map(tuple, again.collect())) == first_rows
    assert sorted(p.name for p in (tmp_path / "predictions").iterdir()) == files
    assert {p.name: p.stat().st_mtime_ns for p in (tmp_path / "predictions").iterdir()} == stamps
