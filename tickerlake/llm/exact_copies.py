"""Exact copies of whole texts, with the most frequent ones settled before the shuffle.

Texts are equal when they are identical after each run of white space has become one blank.
Their digests are grouped in two ways.  Misra-Gries counters find the digests that make up a
notable share of all rows; the exact size and least id of these few groups are aggregated and
broadcast, so that their rows never move.  All other digests are grouped by an ordinary
shuffle, in which no group is large any more.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import shared_root

#: Digests counted at once.  Groups of more than 2 / COUNTERS of all rows are settled without
#: a shuffle, and no more than COUNTERS groups are broadcast.
COUNTERS = 10_000


def text_digest(text: Column) -> Column:
    """SHA-256 of the text in UTF-8 with single blanks for white space; null counts as empty."""
    return F.unhex(F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " "), 256))


def misra_gries(digests: Iterator[pd.Series], counters: int) -> pd.Series:
    """Counts of frequent values, each too low by at most a ``counters``-th of all values."""
    counts = pd.Series(dtype="int64")
    for batch in digests:
        counts = counts.add(batch.value_counts(), fill_value=0).astype("int64")
        if len(counts) > counters:
            counts = counts - counts.nlargest(counters + 1).iloc[-1]
            counts = counts[counts > 0]
    return counts


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of ``digest``, among them all that fill over 2 / ``counters`` of the rows."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = misra_gries((batch["digest"] for batch in batches), counters)
        yield pd.DataFrame({"digest": found.index, "n": found.to_numpy()})

    least = digests.count() / counters
    partial = digests.select("digest").mapInPandas(count, "digest binary, n long")
    return partial.groupBy("digest").agg(F.sum("n").alias("n")).where(F.col("n") > least).select("digest")


def mark_copies(documents: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """doc_id, digest, keep_id, group_size and kept for each row of ``documents`` (doc_id, text, ...).

    Of equal texts the row with the least doc_id stays, and keep_id names it; group_size counts
    the rows.  A row that is repeated with its id counts each time and stays or goes with its
    repetition.  Rows without an id give way to those with one; a group without any id has a null
    keep_id, and its rows are kept.  Null and empty texts are equal.
    """
    shared_root(documents.sparkSession)
    rows = documents.select("doc_id", text_digest(F.col("text")).alias("digest")).checkpoint()
    size, least = F.count("*"), F.min("doc_id")
    winners = rows.join(F.broadcast(frequent_digests(rows, counters)), "digest").groupBy("digest").agg(
        size.alias("group_size"), least.alias("keep_id")).checkpoint()
    large = rows.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    small = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "digest", "doc_id", size.over(group).alias("group_size"), least.over(group).alias("keep_id"))
    return large.unionByName(small).select("doc_id", "digest", "keep_id", "group_size",
                                           F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
