"""Feature stages against pandas, and estimators against held-out error bounds."""

import math
import os
import threading

import numpy as np
import pandas as pd
import pytest
from tickerlake.plans import model_reports


@pytest.fixture(scope="module")
def bars(sf001):
    return pd.read_parquet(os.path.join(sf001, "bar_docs.parquet"))


@pytest.fixture(scope="module")
def usable(bars):
    return bars.dropna(subset=["open", "high", "low", "close", "volume"])


def _pandas(df):
    return df.toPandas()


def test_split_covers_each_row_once_with_share(spark, sf001, usable):
    parts = _pandas(model_reports.split_train_test(spark, sf001))
    assert sorted(parts["oid"]) == sorted(usable["oid"])
    share = (parts["part"] == "train").mean()
    assert 0.67 <= share <= 0.73
    again = _pandas(model_reports.split_train_test(spark, sf001))
    assert parts.sort_values("oid").reset_index(drop=True).equals(
        again.sort_values("oid").reset_index(drop=True))


def test_index_by_frequency(spark, sf001, bars):
    got = _pandas(model_reports.index_by_frequency(spark, sf001))
    for kind in ("ticker", "date"):
        counts = bars[kind].dropna().value_counts()
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        want = {value: (n, slot) for slot, (value, n) in enumerate(ordered)}
        mine = got[got["kind"] == kind]
        assert {r.value: (r.n, r.slot) for r in mine.itertuples()} == want


def test_scale_features(spark, sf001, usable):
    got = _pandas(model_reports.scale_features(spark, sf001)).set_index("oid")
    for col in ("open", "high", "low", "volume"):
        s = usable[col].astype(float).std(ddof=1)
        want = (usable.set_index("oid")[col].astype(float) / s) if s else 0.0
        assert np.allclose(got.loc[usable["oid"], col + "_s"].to_numpy(),
                           want.loc[usable["oid"]].to_numpy(), rtol=1e-9)


def test_select_features(spark, sf001, usable):
    got = _pandas(model_reports.select_features(spark, sf001)).set_index("feature")
    r2 = {c: usable[c].astype(float).corr(usable["close"]) ** 2
          for c in ("open", "high", "low", "volume")}
    for c, value in r2.items():
        assert math.isclose(got.loc[c, "r2"], value, rel_tol=1e-9)
    best = max(r2, key=lambda c: (r2[c], -list(r2).index(c)))
    assert got[got["selected"]].index.tolist() == [best]


def test_prediction_rmse(spark, sf001, bars):
    got = model_reports.prediction_rmse(spark, sf001).collect()[0]
    both = bars.dropna(subset=["open", "close"])
    assert got["n"] == len(both)
    assert math.isclose(got["rmse"], math.sqrt(((both["open"] - both["close"]) ** 2).mean()),
                        rel_tol=1e-9)


def test_one_hot_matches_index(spark, sf001, usable):
    got = _pandas(model_reports.one_hot_encode(spark, sf001)).set_index("oid")
    for kind in ("ticker", "date"):
        counts = usable[kind].value_counts()
        ordered = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))
        slot = {value: i for i, (value, _) in enumerate(ordered)}
        want = usable.set_index("oid")[kind].map(slot)
        assert (got.loc[want.index, kind + "_slot"] == want).all()
        assert (got[kind + "_size"] == len(slot)).all()


def _rmse(pred, actual):
    return math.sqrt(float(np.mean((np.asarray(pred) - np.asarray(actual)) ** 2)))


@pytest.mark.parametrize("name", ["train_price_model", "fit_elastic_net", "fit_tree"])
def test_held_out_error_halves_mean_baseline(spark, sf001, usable, name):
    scored = _pandas(getattr(model_reports, name)(spark, sf001))
    test_oids = set(scored["oid"])
    train = usable[~usable["oid"].isin(test_oids)]
    assert 0.2 * len(usable) < len(scored) < 0.4 * len(usable)
    baseline = _rmse(np.full(len(scored), train["close"].mean()), scored["close"])
    assert _rmse(scored["prediction"], scored["close"]) <= 0.5 * baseline


def test_selected_linear_halves_mean_baseline(spark, sf001, bars):
    scored = _pandas(model_reports.fit_selected_linear(spark, sf001))
    month = bars[bars["date"].fillna("").str.startswith("2025-09")].dropna(
        subset=["open", "high", "low", "close"])
    assert sorted(scored["oid"]) == sorted(month["oid"])
    baseline = _rmse(np.full(len(scored), scored["close"].mean()), scored["close"])
    assert _rmse(scored["prediction"], scored["close"]) <= 0.5 * baseline


def test_score_requests(spark, sf001, bars):
    requests = pd.read_parquet(os.path.join(sf001, "score_requests.parquet"))
    scored = _pandas(model_reports.score_requests(spark, sf001))
    assert sorted(scored["req_id"]) == sorted(requests.dropna(subset=["volume"])["req_id"])
    known = bars.dropna(subset=["close"]).groupby(["ticker", "date"]).filter(lambda g: len(g) == 1)
    merged = scored.merge(known[["ticker", "date", "close"]], on=["ticker", "date"],
                          suffixes=("", "_true"))
    if len(merged) >= 10:
        baseline = _rmse(np.full(len(merged), merged["close_true"].mean()), merged["close_true"])
        assert _rmse(merged["close"], merged["close_true"]) <= 0.5 * baseline


def test_backtest_uses_earlier_months_only(spark, sf001, usable):
    month = usable["date"].str[:7]
    found = {r["month"]: r for r in model_reports.backtest_price_model(spark, sf001).collect()}
    assert set(found) == set(month) - {month.min()}
    for name, row in found.items():
        train, test = usable[month < name], usable[month == name]
        assert (row["train_rows"], row["test_rows"]) == (len(train), len(test))
        assert row["baseline_rmse"] == pytest.approx(_rmse(train["close"].mean(), test["close"]))
        assert row["open_rmse"] == pytest.approx(_rmse(test["open"], test["close"]))
        assert row["rmse"] <= row["baseline_rmse"] / 2


def _made_up_bars(spark):
    """Made-up bars of three months."""
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"ticker": rng.integers(0, 5, 300).astype(str), "date": rng.choice(
        ["2025-03-03", "2025-03-04", "2025-04-01", "2025-04-02", "2025-05-05"], 300), **{
            c: rng.normal(100, 9, 300) for c in ("open", "high", "low")}, "volume": rng.integers(1, 99, 300)})
    return spark.createDataFrame(rows.assign(close=rows["open"] + 1))
