"""Benchmark decontamination: a prefix-filtered join of documents with benchmark windows.

An item's windows are its runs of ten consecutive words; a shorter item is one window.  To
contain a window, a text must contain each of its words, so it is enough to look for the
window's rarest word in the corpus: that is its prefix.  A text's words meet the prefixes in
one hash join; the offset of the prefix tells where the window would have to lie, which must
fit into the text, and the words there are compared one by one.

Everything is built-in column functions.  Null texts and texts without words have no hits.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.rows import KEY, keyed
from tickerlake.session import shared_root

WINDOW = 10
#: ASCII characters but digits and letters, which separate words; A-Z count as a-z.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
#: The most windows to hand to every executor; more are joined by a shuffle instead.
BROADCAST_WINDOWS = 300_000


def words(text: Column) -> Column:
    """The words of a text, with A-Z in lower case; none for null."""
    plain = F.translate(text, SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(plain, " "), ""), F.array().cast("array<string>"))


def item_windows(items: DataFrame, size: int) -> DataFrame:
    """item_id, window (its words as one text) for every window of ``items`` (item_id, text)."""
    tokens = items.where("item_id is not null").select("item_id", words(F.col("text")).alias("w")).where("size(w) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))
    return tokens.select("item_id", F.explode(F.transform(starts, lambda i: F.array_join(F.slice("w", i, size), " "))).alias("window"))


def window_prefixes(windows: DataFrame, texts: DataFrame) -> DataFrame:
    """window, its rarest word in ``texts`` (w) and that word's offset, and the length; windows with absent words go."""
    vocabulary = windows.select(F.explode(F.split("window", " ")).alias("word")).distinct()
    small = vocabulary.count() <= BROADCAST_WINDOWS
    found = texts.select(F.explode("w").alias("word")).join(F.broadcast(vocabulary) if small else vocabulary, "word")
    frequency = found.groupBy("word").agg(F.count("*").alias("n"))
    placed = windows.select("window").distinct().select("window", F.posexplode(F.split("window", " ")).alias("offset", "word"))
    return placed.join(frequency, "word", "left").groupBy("window").agg(
        F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset")).alias("rarest")
    ).where("rarest.n > 0").select("window", F.col("rarest.word").alias("word"), F.col("rarest.offset").alias("offset"),
                                        F.size(F.split("window", " ")).alias("length"))


def window_hits(texts: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Key, window, first and stop word of each occurrence of a window in ``texts`` (key, w)."""
    small = prefixes.count() <= BROADCAST_WINDOWS
    longest = 0 if small else prefixes.agg(F.max("length")).first()[0] or 0
    placed = texts.select(*KEY, "w", F.posexplode("w").alias("at", "word"))
    first = F.col("at") - F.col("offset")
    stop = first + F.col("length")
    if small:
        fits = (first >= 0) & (stop <= F.size("w"))
        return placed.join(F.broadcast(prefixes), "word").where(
            fits & (F.array_join(F.slice("w", F.greatest(first, F.lit(0)) + 1, F.col("length")), " ") == F.col("window"))
        ).select(*KEY, "window", first.alias("first"), stop.alias("stop"))
    # A shuffled row carries only the words that a window around it can reach.
    low = F.greatest(F.col("at") - longest + 1, F.lit(0))
    near = placed.select(*KEY, "at", "word", low.alias("low"), F.slice("w", low + 1, 2 * longest).alias("w"))
    return near.join(prefixes, "word").where(
        (first >= F.col("low"))
        & (F.array_join(F.slice("w", F.greatest(first - F.col("low"), F.lit(0)) + 1, F.col("length")), " ") == F.col("window"))
    ).select(*KEY, "window", first.alias("first"), stop.alias("stop"))


def covered(spans: Column) -> Column:
    """How many positions the sorted (first, stop) spans cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("to"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(s["stop"] - F.greatest(s["first"], a["to"]), F.lit(0))).alias("n"),
        F.greatest(a["to"], s["stop"]).alias("to")), lambda a: a["n"])


def contamination(documents: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """How much of each row of ``documents`` (doc_id, text) lies in ``items`` (item_id, text).

    Returns doc_id, n_words, n_hit (words inside an occurrence of a window), item_ids (sorted as
    strings) and the row's key, one row per input row.
    """
    rows = keyed(documents)
    texts = rows.select(*KEY, words(F.col("text")).alias("w"))
    windows = item_windows(items, size)
    shared_root(documents.sparkSession)
    hits = window_hits(texts, window_prefixes(windows, texts).checkpoint())
    spans = hits.groupBy(*KEY).agg(
        F.sort_array(F.collect_set(F.struct("first", "stop"))).alias("spans"),
        F.collect_set("window").alias("windows"))
    found = spans.select(*KEY, covered(F.col("spans")).alias("n_hit"), F.explode("windows").alias("window")).join(
        windows.distinct(), "window").groupBy(*KEY, "n_hit").agg(
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    return rows.select("doc_id", *KEY, F.size(words(F.col("text"))).alias("n_words")).join(
        found, KEY, "left").select(
        "doc_id", F.col("n_words").cast("long"), F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), *KEY)
