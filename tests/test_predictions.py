"""Choosing a model, serving predictions by ticker, and listing scored requests again."""

import math
import os

import pandas as pd
import pytest
from tickerlake.plans import model_reports
from tickerlake.session import kept_folder
from tickerlake.sources.tables import bar_docs, read_table


@pytest.fixture(scope="module")
def bars(sf001):
    return pd.read_parquet(os.path.join(sf001, "bar_docs.parquet"))


def rmse(a, b):
    return math.sqrt(((a - b) ** 2).mean())


def test_last_scored_requests_are_listed_without_scoring(spark, sf001):
    requests = pd.read_parquet(os.path.join(sf001, "score_requests.parquet")).dropna(subset=["volume"])
    listed = model_reports.list_last_scored(spark, sf001).toPandas()
    assert sorted(listed["req_id"]) == sorted(requests[requests["date"] >= "2025-10-01"]["req_id"])
    again = model_reports.last_scored(spark.newSession()).toPandas()
    assert again.sort_values("req_id").reset_index(drop=True).equals(listed.sort_values("req_id").reset_index(drop=True))


def test_scoring_nothing_replaces_the_last_result_too(spark, sf001):
    model_reports.score_requests(spark, sf001)
    assert model_reports.last_scored(spark).count() > 0
    model_reports.score_into(read_table(spark, sf001, "score_requests").where("false"),
                             model_reports.saved_model_path(spark, sf001), kept_folder(spark, "last-scored"))
    assert model_reports.last_scored(spark).collect() == []


def test_scoring_a_month_replaces_all_predictions(spark, sf001):
    first = model_reports.score_previous_month(spark, sf001)
    n = first.count()
    assert model_reports.score_previous_month(spark, sf001).count() == n
    assert spark.read.parquet(kept_folder(spark, "predictions")).count() == n


def test_changed_bars_get_a_new_model(spark, sf001, tmp_path):
    path = model_reports.saved_model_path(spark, sf001)
    assert model_reports.saved_model_path(spark, sf001) == path
    bar_docs(spark, sf001).where("date < '2025-05-01'").write.parquet(f"{tmp_path}/bar_docs.parquet")
    assert model_reports.saved_model_path(spark, str(tmp_path)) != path


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_only_missing_predictions_are_scored(spark, data_root, name):
    folder, day = os.path.join(data_root, name), model_reports.SERVE_DAY
    bars = pd.read_parquet(os.path.join(folder, "bar_docs.parquet"))
    stored = pd.read_parquet(os.path.join(folder, "stored_predictions.parquet"))
    today = bars[bars["date"] == day]
    asked = set(today["ticker"].str.upper())
    kept = stored[(stored["date"] == day) & stored["ticker"].isin(asked)]
    new = today[today["ticker"].isin(asked - set(kept["ticker"]))].dropna(subset=["open", "high", "low", "volume"])
    found = model_reports.predictions_by_ticker(spark, folder).toPandas()
    old = found[found["source"] == "stored"]
    pd.testing.assert_frame_equal(old[kept.columns].sort_values("oid").reset_index(drop=True),
                                  kept.sort_values("oid").reset_index(drop=True), check_dtype=False)
    scored = found[found["source"] == "scored"].merge(new, on="oid", suffixes=("", "_bar"))
    assert len(scored) == len(new) == (found["source"] == "scored").sum() > 0
    assert (scored["open"] == scored["open_bar"].astype(int)).all()
    known = scored.dropna(subset=["close_bar"])
    assert rmse(known["close"], known["close_bar"]) <= bars["close"].std(ddof=0) / 2


def test_asking_again_scores_nothing(spark, sf001, tmp_path):
    bars, day = bar_docs(spark, sf001), model_reports.SERVE_DAY
    tickers = bars.where(f"date = '{day}'").select("ticker").distinct()
    read_table(spark, sf001, "stored_predictions").write.parquet(f"{tmp_path}/store")
    ask = lambda model: model_reports.answer_tickers(tickers, bars, day, f"{tmp_path}/store", model)

    def no_model():
        raise AssertionError("scored again")

    first = ask(lambda: model_reports.saved_model_path(spark, sf001))
    again = ask(no_model)
    assert {r.source for r in again.collect()} == {"stored"}
    rows = lambda df: sorted(map(repr, df.drop("source").select("oid", "id", "close").collect()))
    assert rows(again) == rows(first)
