"""Alerts for tickers whose quotes jump away from the last stored close.

Each micro-batch adds the first jump that it saw per ticker and day.  Readers take the first of
these, so a jump that arrives late but came earlier replaces the alert, and repeated records change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.streaming.candles import QUOTE_ORDER, feed_quotes
from tickerlake.streaming.feed_jobs import feed_stream, start
from tickerlake.streaming.tables import AppendedRows, batch_name

JUMP = ("ticker string, date string, "
        "jump struct<msg_time: timestamp, shard: int, msg_offset: long, topic: string, close: double, prev_close: double>")


def previous_closes(days: DataFrame, closes: DataFrame) -> DataFrame:
    """``prev_close`` for each ticker and date of ``days``: the newest of ``closes`` before that date.

    Both sides are put in one order per ticker, instead of being compared day by day."""
    asked = days.select("ticker", "date", F.lit(None).cast("double").alias("close"), F.lit(True).alias("asked"))
    known = closes.select("ticker", "date", "close", F.lit(False).alias("asked"))
    merged = asked.unionByName(known).groupBy("ticker", "date").agg(
        F.max("close").alias("close"), F.max("asked").alias("asked"))
    earlier = Window.partitionBy("ticker").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    return merged.withColumn("prev_close", F.last("close", ignorenulls=True).over(earlier)).where(
        "asked and prev_close is not null").select("ticker", "date", "prev_close")


def first_jumps(feed: DataFrame, closes: DataFrame, percent: float = 5.0) -> DataFrame:
    """The first quote per ticker and day that lies ``percent`` or more away from the last of ``closes``."""
    quotes = feed_quotes(feed).select("ticker", "date", *QUOTE_ORDER, "close")
    compared = quotes.join(previous_closes(quotes.select("ticker", "date").distinct(), closes), ["ticker", "date"])
    jumps = compared.where(F.abs(F.col("close") - F.col("prev_close")) * (100 / percent) >= F.col("prev_close"))
    return jumps.groupBy("ticker", "date").agg(F.min(F.struct(*QUOTE_ORDER, "close", "prev_close")).alias("jump"))


def stream_price_alerts(spark: SparkSession, feed: str, closes: DataFrame, table_root: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the alerts of all quotes at ``feed``, to be read by ``price_alerts``.

    ``closes`` (ticker, date, close; one row per ticker and date) is read again for each batch."""
    table = AppendedRows(spark, table_root, JUMP)
    return start(feed_stream(spark, feed).writeStream.foreachBatch(
        lambda batch, number: table.add(first_jumps(batch, closes), batch_name(batch, number))), checkpoint, trigger)


def price_alerts(spark: SparkSession, table_root: str) -> DataFrame:
    """One alert per ticker and date: when its first jump came, both closes, and whether it went Up or Down."""
    first = AppendedRows(spark, table_root, JUMP).rows().groupBy("ticker", "date").agg(F.min("jump").alias("j"))
    return first.select("ticker", "date", F.col("j.msg_time").alias("alert_time"), "j.close", "j.prev_close",
                        F.when(F.col("j.close") > F.col("j.prev_close"), "Up").otherwise("Down").alias("direction"))
