"""Daily history of many tickers from the market data service, page by page.

All first pages are asked for at once, then all further pages that they announce, so a scan takes
two rounds of requests however long a history is.  Who answers is a function from requests (ticker,
page) to answers (the same with page_id, status and body): ``ask_service`` calls a live service from
the executors, ``stored_answers`` looks up answers kept in a table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.functions.json_fields import as_bigint, as_double, field
from tickerlake.schemas import BAR_COLUMNS
from tickerlake.streaming.tables import latest_by

Answers = Callable[[DataFrame], DataFrame]

_BODY = "data struct<pages: string, results: array<map<string, string>>>"
PRICES = ("open", "high", "low", "close")


def ask_service(fetch: Callable[[str, int], tuple[int, str]], tasks: int = 64) -> Answers:
    """Answers of a live service.  ``fetch(ticker, page)`` returns the HTTP status and the body.

    ``tasks`` requests run at a time.  When ``fetch`` raises, the status is null and the body says why."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for requests in batches:
            answers = []
            for ticker, page in zip(requests["ticker"], requests["page"]):
                try:
                    answers.append(fetch(ticker, int(page)))
                except Exception as problem:
                    answers.append((None, f"{type(problem).__name__}: {problem}"))
            status, body = zip(*answers) if answers else ((), ())
            yield requests.assign(status=pd.array(status, "Int32"), body=body)

    def answers(requests: DataFrame) -> DataFrame:
        found = requests.repartition(tasks).mapInPandas(ask, "ticker string, page int, status int, body string")
        return found.withColumn("page_id", F.xxhash64("ticker", "page"))

    return answers


def stored_answers(pages: DataFrame) -> Answers:
    """The newest stored answer, by page_id, to each request; none leaves its columns null."""
    columns = ["ticker", "page", "page_id", "status", "body"]
    newest = latest_by(pages.select(*columns), ["ticker", "page"], F.col("page_id"))
    return lambda requests: requests.join(newest, ["ticker", "page"], "left")


def fetch_pages(tickers: DataFrame, answers: Answers, folder: str) -> DataFrame:
    """page_id, status, number of announced pages and result items of every page of ``tickers`` (ticker).

    Answers are written under ``folder`` before they are read, so that nothing is asked for twice.
    ``results`` is null where an answer is missing, not 200, or holds no results."""
    spark = tickers.sparkSession
    body = F.from_json("body", _BODY)["data"]
    parsed = F.when(F.col("status") == 200, body)

    def asked(requests: DataFrame, name: str) -> DataFrame:
        answers(requests.select("ticker", "page")).write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}").select(
            "ticker", "page", "page_id", "status", parsed["pages"].try_cast("int").alias("pages"),
            parsed["results"].alias("results"))

    first = asked(tickers.select("ticker").distinct().withColumn("page", F.lit(1)), "first")
    further = first.where("results is not null and pages > 1").select(
        "ticker", F.explode(F.sequence(F.lit(2), "pages")).alias("page"))
    return first.unionByName(asked(further, "further"))


def failed_tickers(pages: DataFrame) -> DataFrame:
    """Tickers with a page that could not be read: the first such page and its status, null without an answer."""
    return pages.where("results is null").groupBy("ticker").agg(
        F.min(F.struct("page", "status")).alias("first")).select("ticker", "first.page", "first.status")


def history_items(pages: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Typed bars from the pages of all tickers that did not fail, dated ``start`` to ``end`` if these are given.

    ``pos`` is a bar's place on its page, from 1; ``id`` is ticker, underscore and date as given."""
    whole = pages.join(failed_tickers(pages), "ticker", "left_anti")
    item = F.col("item")
    items = whole.select("page_id", "page", F.posexplode("results").alias("at", "item"))
    typed = items.select(
        "page_id", (F.col("at") + 1).alias("pos"), "page",
        F.concat(field(item, "ticker"), F.lit("_"), field(item, "date")).alias("id"),
        field(item, "ticker").alias("ticker"), field(item, "date").alias("date"),
        *[as_double(field(item, name)).alias(name) for name in PRICES],
        as_bigint(field(item, "volume")).alias("volume"))
    if start is not None:
        typed = typed.where(F.col("date") >= start)
    return typed if end is None else typed.where(F.col("date") <= end)


def lacking_bars(items: DataFrame, stored: DataFrame) -> DataFrame:
    """The newest item of each id that no row of ``stored`` has; items without ticker or date are skipped."""
    newest = latest_by(items.where("ticker is not null and date is not null").select("page_id", "pos", *BAR_COLUMNS),
                       ["id"], F.struct("page_id", "pos"))
    return newest.join(stored.select("id"), "id", "left_anti").select(*BAR_COLUMNS)


def fill_gaps(spark: SparkSession, store: str, answers: Answers, folder: str) -> DataFrame:
    """Add the bars that the collection at ``store`` lacks to it, and return them.

    The history of all its tickers, in upper case, is asked for; stored bars never change.  Tickers
    that failed are written to ``failed`` under ``folder``, with the page and status at fault."""
    stored = spark.read.parquet(store)
    pages = fetch_pages(stored.select(F.upper("ticker").alias("ticker")).where("ticker is not null"), answers, folder)
    failed_tickers(pages).write.mode("overwrite").parquet(f"{folder}/failed")
    # Written first, so that the collection isn't read while it grows.
    lacking_bars(history_items(pages), stored).write.mode("overwrite").parquet(f"{folder}/lacking")
    added = spark.read.parquet(f"{folder}/lacking")
    blank = [F.lit(None).cast(kind).alias(name) for name, kind in stored.dtypes if name not in BAR_COLUMNS]
    added.select("*", *blank).select(*stored.columns).write.mode("append").parquet(store)
    return added
