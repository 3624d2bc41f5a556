"""Feature tables, model fits and scoring over a data folder: each report
takes ``(spark, base)``.

Fitted models and prediction tables live under the shared folder, where later
sessions find them.  The close-price model that the scoring reports load is
fitted once for the stored bars as they are; changed bars get a new model.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.ml import features, models
from tickerlake.operators import lookups
from tickerlake.session import kept_folder, work_folder
from tickerlake.sources.tables import bar_docs, read_table
from tickerlake.streaming.tables import exists

log = logging.getLogger(__name__)

SPLIT_SEED = 42
TRAIN_SHARE = 0.7
SCORING_AS_OF = "2025-11-05"     # scoring runs for the month before this day
SERVE_DAY = "2025-10-24"         # the day whose predictions are served
ONE_MONTH = "2025-09"            # the one-month model's month
INDEX_MONTH = "2025-09"          # month indexed alphabetically

# The estimators to choose from, by the names under which users know them.
ESTIMATORS = {"modelGaussian": "default", "modelLinear": "elastic_net", "modelDT": "tree"}
SCORED_BEFORE = "2025-10-01"     # day that parts earlier price requests from later ones

PREDICTION = "id string, ticker string, date string, open int, high int, low int, close int, volume long"
SCORED_REQUEST = ("req_id long, id string, ticker string, date string, open double, high double, low double, "
                  "volume long, close double")


def _usable(spark: SparkSession, base: str) -> DataFrame:
    return features.usable_rows(bar_docs(spark, base))


def _split(spark: SparkSession, base: str) -> DataFrame:
    return _usable(spark, base).withColumn(
        "part", features.split_part(F.col("oid"), SPLIT_SEED, TRAIN_SHARE))


# ---- feature tables ---------------------------------------------------------

def split_train_test(spark: SparkSession, base: str) -> DataFrame:
    """Each usable bar assigned to ``train`` (about 70%) or ``test``."""
    return _split(spark, base).select("oid", "part")


def index_by_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Frequency index of ticker and date values over all stored bars."""
    return features.frequency_index(bar_docs(spark, base))


def index_alphabetical(spark: SparkSession, base: str) -> DataFrame:
    """Alphabetical index of ticker and date values over one month's bars."""
    month = bar_docs(spark, base).filter(F.col("date").startswith(INDEX_MONTH))
    return features.alphabetical_index(month)


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Each usable bar's ticker and date one-hot slots and vector sizes."""
    rows = _usable(spark, base)
    return features.one_hot_slots(rows, features.frequency_index(rows))


def scale_features(spark: SparkSession, base: str) -> DataFrame:
    """Continuous features divided by their sample standard deviation."""
    return features.scale_continuous(_usable(spark, base))


def select_features(spark: SparkSession, base: str) -> DataFrame:
    """The continuous feature most correlated with the close."""
    return features.select_best_feature(_usable(spark, base))


def assemble_features(spark: SparkSession, base: str) -> DataFrame:
    """Each usable bar's scaled feature vector in sparse form."""
    return features.assembled_vectors(_usable(spark, base))


def prediction_rmse(spark: SparkSession, base: str) -> DataFrame:
    """Error of the open price taken as a stand-in prediction of the close."""
    return models.rmse(bar_docs(spark, base), prediction="open")


# ---- fits -------------------------------------------------------------------------

def _fit_and_score(spark: SparkSession, base: str, kind: str, name: str) -> DataFrame:
    """Fit on the training share, save, reload, and score the test share."""
    split = _split(spark, base)
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")
    fitted = models.fit(train, kind)
    folder = work_folder(spark, name)
    models.save(fitted, f"{folder}/model")
    scored = models.load(f"{folder}/model").transform(test)
    metrics = models.rmse(scored)
    metrics.write.mode("overwrite").parquet(f"{folder}/metrics")
    log.info("%s test rmse: %s", name, spark.read.parquet(f"{folder}/metrics").first())
    return scored


def train_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Default close-price model scored on held-out bars after a save and reload."""
    scored = _fit_and_score(spark, base, "default", "price-model")
    return scored.select("oid", "id", "ticker", "date", "close", "prediction")


def fit_elastic_net(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_score(spark, base, "elastic_net", "elastic-net").select(
        "oid", "close", "prediction")


def fit_tree(spark: SparkSession, base: str) -> DataFrame:
    return _fit_and_score(spark, base, "tree", "tree").select("oid", "close", "prediction")


def fit_selected_linear(spark: SparkSession, base: str) -> DataFrame:
    """One-month model scored on its own training rows."""
    month = features.usable_rows(bar_docs(spark, base).filter(
        F.col("date").startswith(ONE_MONTH)), ["open", "high", "low", "close"])
    fitted = models.fit(month, "selected_linear")
    return fitted.transform(month).select("oid", "close", "prediction")


def choose_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Errors of the three estimators on the same held-out bars; the best one is saved for scoring."""
    split = _split(spark, base)
    fitted, errors = models.compare(split.where("part = 'train'"), split.where("part = 'test'"), ESTIMATORS)
    best = next(row["model"] for row in errors if row["chosen"])
    models.save(fitted[best], kept_folder(spark, "chosen-model"))
    return spark.createDataFrame(
        errors, "model string, test_rows long, rmse double, baseline_rmse double, chosen boolean")


def backtest_price_model(spark: SparkSession, base: str) -> DataFrame:
    """Error of the default model in each month, fitted on earlier months only as in real use."""
    return spark.createDataFrame(models.backtest(_usable(spark, base)), "month string, train_rows long, test_rows long, "
                                 "rmse double, baseline_rmse double, open_rmse double")


# ---- scoring ------------------------------------------------------------------------

def saved_model_path(spark: SparkSession, base: str) -> str:
    """Folder of the default model fitted on every usable bar of ``base``.

    The folder is named by a digest of these bars, so that a model is fitted once and never serves
    bars that have changed since."""
    usable = _usable(spark, base)
    digest = usable.agg(F.count("*"), F.sum(F.xxhash64(*usable.columns).cast("decimal(20)"))).first()
    path = f"{kept_folder(spark, 'close-model')}/{digest[0]}-{digest[1]}"
    if not exists(spark, f"{path}/complete/_SUCCESS"):
        models.save(models.fit(usable, "default"), f"{path}/model")
        spark.range(1).write.mode("overwrite").parquet(f"{path}/complete")
    return f"{path}/model"


def as_predictions(rows: DataFrame, model_path: str, *columns: str) -> DataFrame:
    """Bars with their estimated close, all prices truncated toward zero to integers, and further ``columns``."""
    usable = features.usable_rows(rows, ["open", "high", "low", "volume"])
    scored = models.load(model_path).transform(usable.withColumnRenamed("close", "stored_close"))
    return scored.select(
        *columns, F.concat(F.col("ticker"), F.lit("_"), F.col("date")).alias("id"), "ticker", "date",
        *[F.col(c).try_cast("int").alias(c) for c in ("open", "high", "low")],
        F.col("prediction").try_cast("int").alias("close"), "volume")


def score_month(spark: SparkSession, base: str, model_path: str, as_of: str) -> DataFrame:
    """The bars of the month before ``as_of`` as predictions."""
    return as_predictions(lookups.filter_previous_month(bar_docs(spark, base), as_of), model_path)


def score_previous_month(spark: SparkSession, base: str) -> DataFrame:
    """Score last month's bars and replace the whole prediction table."""
    table = kept_folder(spark, "predictions")
    score_month(spark, base, saved_model_path(spark, base), SCORING_AS_OF) \
        .write.mode("overwrite").parquet(table)
    return spark.read.schema(PREDICTION).parquet(table)


def score_into(requests: DataFrame, model_path: str, table: str) -> None:
    """Replace ``table`` by the estimated closes of the ``requests`` that have a volume, also when there are none."""
    scored = models.load(model_path).transform(requests.where("volume is not null"))
    scored.select("req_id", F.concat(F.col("ticker"), F.lit("-"), F.col("date")).alias("id"), "ticker", "date",
                  "open", "high", "low", "volume", F.col("prediction").alias("close")) \
        .write.mode("overwrite").parquet(table)


def last_scored(spark: SparkSession) -> DataFrame:
    """The price requests that were scored last, in this or an earlier session."""
    table = kept_folder(spark, "last-scored")
    if not exists(spark, table):
        return spark.createDataFrame([], SCORED_REQUEST)
    return spark.read.schema(SCORED_REQUEST).parquet(table)


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    """Estimated close for each price request with a volume; ``last_scored`` lists them again."""
    score_into(read_table(spark, base, "score_requests"), saved_model_path(spark, base), kept_folder(spark, "last-scored"))
    return last_scored(spark)


def list_last_scored(spark: SparkSession, base: str) -> DataFrame:
    """Score the earlier price requests, then the later ones, and list what was scored last."""
    requests, model = read_table(spark, base, "score_requests"), saved_model_path(spark, base)
    for part in (F.col("date") < SCORED_BEFORE, F.col("date") >= SCORED_BEFORE):
        score_into(requests.where(part), model, kept_folder(spark, "last-scored"))
    return last_scored(spark)


def answer_tickers(tickers: DataFrame, bars: DataFrame, day: str, store: str, model: Callable[[], str]) -> DataFrame:
    """The predictions of ``tickers`` for ``day``: stored ones, and new ones where the store has none.

    Tickers match exactly.  Only bars of tickers without a stored prediction are scored, by the
    model whose path ``model()`` gives, and added to the ``store``; when there are none, the model
    is not even asked for.  ``source`` tells stored predictions from those scored now."""
    spark = tickers.sparkSession
    stored = spark.read.parquet(store).where(F.col("date") == day)
    found = stored.join(tickers, "ticker", "left_semi").withColumn("source", F.lit("stored"))
    missing = features.usable_rows(bars.where(F.col("date") == day), ["open", "high", "low", "volume"]).join(
        tickers, "ticker", "left_semi").join(stored, "ticker", "left_anti")
    if missing.isEmpty():
        return found
    scored = f"{work_folder(spark, 'new-predictions')}/rows"
    as_predictions(missing, model(), "oid").write.parquet(scored)
    new = spark.read.parquet(scored)
    new.write.mode("append").parquet(store)
    return found.unionByName(new.withColumn("source", F.lit("scored")))


def predictions_by_ticker(spark: SparkSession, base: str) -> DataFrame:
    """The serving day's prediction for every ticker traded on it, scoring only what is not stored yet."""
    store = f"{work_folder(spark, 'prediction-store')}/table"
    read_table(spark, base, "stored_predictions").write.parquet(store)
    bars = bar_docs(spark, base)
    tickers = bars.where(F.col("date") == SERVE_DAY).select(F.upper("ticker").alias("ticker")).distinct()
    return answer_tickers(tickers, bars, SERVE_DAY, store, lambda: saved_model_path(spark, base)).select(
        "source", "oid", "id", "ticker", "date", "open", "high", "low", "close", "volume")


def serve_predictions(spark: SparkSession, base: str, store: str, day: str, as_of: str
                      ) -> DataFrame:
    """Stored predictions for ``day``; when the day has bars but no stored
    predictions, last month's scoring runs first and replaces the store."""
    stored = spark.read.parquet(store) if exists(spark, store) else None
    has_predictions = stored is not None and not stored.filter(F.col("date") == day).isEmpty()
    has_bars = not bar_docs(spark, base).filter(F.col("date") == day).isEmpty()
    if has_bars and not has_predictions:
        score_month(spark, base, saved_model_path(spark, base), as_of) \
            .write.mode("overwrite").parquet(store)
        stored = spark.read.parquet(store)
    if stored is None:
        return spark.createDataFrame([], PREDICTION)
    return lookups.prediction_lookup(stored, day)


def predictions_for_date(spark: SparkSession, base: str) -> DataFrame:
    store = f"{work_folder(spark, 'served-predictions')}/table"
    return serve_predictions(spark, base, store, SERVE_DAY, SCORING_AS_OF)
