"""Hourly price candles per ticker from the quotes of the feed.

Each micro-batch reduces its quotes to one partial candle per ticker and hour and adds it to the
table.  Partial candles know when their first and last quote came, so reading merges them into the
same candle in whatever order the quotes arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerlake.schemas import BAR_TOPICS, RECORD_KEY
from tickerlake.sources.feed import bar_records, on_topics
from tickerlake.streaming.feed_jobs import start, feed_stream
from tickerlake.streaming.tables import AppendedRows, batch_name

_QUOTE = "struct<msg_time: timestamp, shard: int, msg_offset: long, topic: string, close: double>"
PARTIAL = f"ticker string, hour_start timestamp, first {_QUOTE}, last {_QUOTE}, high double, low double, quotes long"


QUOTE_ORDER = ["msg_time", "shard", "msg_offset", "topic"]


def feed_quotes(feed: DataFrame) -> DataFrame:
    """The quotes among the feed's records: bars of the UTC day on which they were sent.

    Bars that are sent again on later days, and those without a ticker or a price, are no quotes."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("msg_time") / 86400).cast("int")).cast("string")
    return bar_records(feed).where(
        F.col("id").isNotNull() & F.col("ticker").isNotNull() & (F.col("date") == day)
        & F.col("close").isNotNull() & ~F.isnan("close"))


def partial_candles(feed: DataFrame) -> DataFrame:
    """One candle per ticker and hour from the quotes among the feed's records."""
    quote = F.struct(*QUOTE_ORDER, "close")
    return feed_quotes(feed).groupBy("ticker", F.window("msg_time", "1 hour")["start"].alias("hour_start")).agg(
        F.min(quote).alias("first"), F.max(quote).alias("last"), F.max("close").alias("high"),
        F.min("close").alias("low"), F.count("*").alias("quotes"))


def stream_hourly_candles(spark: SparkSession, feed: str, table_root: str, checkpoint: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Keep the candles of all quotes at ``feed``, to be read by ``hourly_candles``.

    Redelivered copies count once, however late they come: the stream remembers the position of
    every bar record.
    """
    table = AppendedRows(spark, table_root, PARTIAL)
    records = on_topics(feed_stream(spark, feed), BAR_TOPICS).dropDuplicates(RECORD_KEY)
    return start(records.writeStream.foreachBatch(
        lambda batch, number: table.add(partial_candles(batch), batch_name(batch, number))), checkpoint, trigger)


def hourly_candles(spark: SparkSession, table_root: str) -> DataFrame:
    """ticker, hour_start (UTC), open, high, low, close and number of quotes of each candle."""
    return AppendedRows(spark, table_root, PARTIAL).rows().groupBy("ticker", "hour_start").agg(
        F.min("first")["close"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max("last")["close"].alias("close"), F.sum("quotes").alias("quotes"))
