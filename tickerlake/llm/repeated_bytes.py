"""Exact removal of long repeated strings by column-wise suffix sorting of many texts at once.

Texts are read as UTF-8 bytes.  A string of ``length`` bytes that occurs twice also repeats its
anchor, the piece of ``ANCHOR`` bytes in it with the least hash.  Around each anchor lies a
snippet with all strings that have this anchor.  Snippets that repeat as a whole are settled by
their hashes.  Of the others only those matter whose anchor occurs in different surroundings;
they are sorted together, lined up at their anchors: every round inserts one symbol per snippet,
from the last column to the first, and updates the order of all suffixes and the lengths of
the prefixes that neighbours share.  Strings that share ``length`` symbols are equal, and all but
the earliest are repeats.

Earlier means a smaller doc_id (null ids last, then a hash of the text), or an earlier start in
the same text.  Rows with the same id and text are one text and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.near_texts import _BYTE_CODES, mixed, powers

ANCHOR = 32
#: Snippets that are sorted together, if their anchors allow it.
BATCH = 150_000
DOC = ["place", "twin"]


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def anchors(raw: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts of the anchors of all strings in ``raw``, with the hashes of anchor and snippet."""
    n, reach = len(raw), length - ANCHOR
    if n < length:
        return np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0, "i8")
    codes = np.frombuffer(raw, np.uint8)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, "u8")
    np.cumsum(_BYTE_CODES[codes] * up[:n], out=sums[1:])
    value = mixed((sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n + 1 - ANCHOR])
    least, at, width = value, np.arange(len(value), dtype="i4"), 1
    while width <= reach:
        step = min(width, reach + 1 - width)
        right = least[step:] < least[:-step]
        least = np.where(right, least[step:], least[:-step])
        at = np.where(right, at[step:], at[:-step])
        width += step
    start = np.unique(at).astype("i8")
    low, high = np.maximum(start - reach, 0), np.minimum(start + length, n)
    around = (sums[high] - sums[low]) * down[low] + (start - low).astype("u8") * np.uint64(1 << 20) + (high - start).astype("u8")
    # Half of an anchor's hash groups well enough; the snippet's hash is what tells texts apart.
    return start, value[start].view("i8") >> 32, mixed(around).view("i8")


def repeated_starts(columns: np.ndarray, first: np.ndarray, stop: np.ndarray, age: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` symbols repeat an older one at the same column.

    ``columns``: a row per column, a symbol per snippet; ``first``, ``stop``: the columns that a snippet
    fills; ``age``: its rank from the oldest.  Returns a mask like ``columns`` over starts.
    """
    width, count = columns.shape
    out = np.zeros((max(width - length + 1, 0), count), bool)
    order, shared = np.arange(count), np.zeros(count + 1, "i4")
    shared[1:count] = 1 << 20
    for column in range(width - 1, -1, -1):
        symbol = columns[column][order]
        turn = np.argsort(symbol, kind="stable")
        symbol, order = symbol[turn], order[turn]
        ranges = np.stack([turn[:-1] + 1, turn[1:] + 1], axis=1).ravel()
        fresh = np.zeros(count + 1, "i4")
        if count > 1:
            same = symbol[1:] == symbol[:-1]
            fresh[1:count] = np.where(same, np.minimum.reduceat(shared, ranges)[::2] + 1, 0)
        shared = fresh
        if column < len(out):
            valid = (first[order] <= column) & (column + length <= stop[order])
            # A snippet that ends early shares no more than it has.
            starts = np.flatnonzero(np.concatenate([[True], shared[1:count] < length]))
            ages = np.where(valid, age[order], count)
            oldest = np.repeat(np.minimum.reduceat(ages, starts), np.diff(np.append(starts, count)))
            out[column][order] = valid & (ages > oldest)
    return out


def spans_of(mask: np.ndarray, length: int) -> Iterator[tuple[int, int, int]]:
    """(snippet, first, stop) of the runs that marked starts cover, by column."""
    padded = np.zeros((mask.shape[1], mask.shape[0] + 2), np.int8)
    padded[:, 1:-1] = mask.T
    turns = np.diff(padded, axis=1)
    row, begin = np.nonzero(turns == 1)
    _, end = np.nonzero(turns == -1)
    yield from zip(row.tolist(), begin.tolist(), (end + length - 1).tolist())


def repeats_in(snippets: pd.DataFrame, length: int) -> pd.DataFrame:
    """Repeated spans of ``snippets`` (anchor, place, twin, at, text), which hold all with these anchors."""
    reach, count = length - ANCHOR, len(snippets)
    at, texts = snippets["at"].to_numpy(), snippets["text"].tolist()
    first = np.maximum(reach - at, 0)
    grid = np.zeros((count, reach + length), np.uint8)
    stop = first + np.array([len(t) for t in texts])
    for k, text in enumerate(texts):
        grid[k, first[k]:stop[k]] = np.frombuffer(text, np.uint8)
    # Repeated rows are one text, so that their snippets are of one age.
    born = np.stack([snippets["place"].to_numpy(), snippets["twin"].to_numpy(), at])
    order = np.lexsort(born[::-1])
    age = np.zeros(count, "i8")
    age[order[1:]] = np.cumsum((born[:, order[1:]] != born[:, order[:-1]]).any(axis=0))
    found = list(spans_of(repeated_starts(np.ascontiguousarray(grid.T), first, stop, age, length), length))
    row = np.array([f[0] for f in found], "i8")
    shift = at[row] - reach
    return pd.DataFrame({"place": snippets["place"].to_numpy()[row], "twin": snippets["twin"].to_numpy()[row],
                         "first": shift + np.array([f[1] for f in found], "i8"),
                         "stop": shift + np.array([f[2] for f in found], "i8")})


def anchor_rows(texts: DataFrame, length: int) -> DataFrame:
    """place, twin, at, anchor, around for every anchor in ``texts`` (place, twin, text)."""

    @F.pandas_udf("at array<int>, anchor array<int>, around array<long>")
    def listed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([anchors(as_bytes(text), length) for text in batch], columns=["at", "anchor", "around"])

    found = texts.select(*DOC, listed("text").alias("s"))
    return found.select(*DOC, F.explode(F.arrays_zip(F.col("s.at").alias("at"), F.col("s.anchor").alias(
        "anchor"), F.col("s.around").alias("around"))).alias("a")).select(*DOC, "a.*")


def repeated_anchors(texts: DataFrame, length: int) -> DataFrame:
    """place, twin and a (at, anchor, whole) per text: the anchors whose snippets may hold repeats.

    ``whole``: the snippet as such is a copy of an earlier one; the others have to be compared.
    """
    same_around = Window.partitionBy("anchor", "around").orderBy(*DOC, "at")
    same_anchor = Window.partitionBy("anchor")
    rows = anchor_rows(texts, length).withColumn("whole", F.rank().over(same_around) > 1).withColumn(
        "differ", F.min("around").over(same_anchor) < F.max("around").over(same_anchor)).where("whole or differ")
    return rows.groupBy(*DOC).agg(F.collect_set(F.struct("at", "anchor", "whole")).alias("a"))


def compared_spans(texts: DataFrame, found: DataFrame, length: int) -> DataFrame:
    """place, twin, first, stop of repeats in the snippets of ``found`` that aren't copies as a whole."""
    reach = length - ANCHOR
    schema = "place long, twin int, at int, anchor int, text binary"
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for place, twin, text, a in zip(*(batch.column(c).to_pylist() for c in (*DOC, "text", "a"))):
                raw = as_bytes(text)
                rows += [(place, twin, x["at"], x["anchor"], raw[max(x["at"] - reach, 0):x["at"] + length])
                         for x in a if not x["whole"]]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 names=[*DOC, "at", "anchor", "text"])

    snippets = texts.join(found, DOC).mapInArrow(cut, schema).repartition("anchor").sortWithinPartitions("anchor")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            if size + len(batch) > BATCH:
                # Snippets with the last anchor so far may go on in the next batch.
                joint = pd.concat([*waiting, batch])
                done = (joint["anchor"] != joint["anchor"].iloc[-1]).to_numpy()
                if done.any():
                    yield repeats_in(joint[done], length)
                waiting = [joint[~done]]
            else:
                waiting.append(batch)
            size = sum(map(len, waiting))
        if size:
            yield repeats_in(pd.concat(waiting), length)

    return snippets.mapInPandas(compare, "place long, twin int, first int, stop int")


def drop_repeated_bytes(documents: DataFrame, length: int = 100) -> DataFrame:
    """Drop each byte covered by a string of ``length`` bytes that also starts earlier.

    ``documents``: doc_id, text.  Returns doc_id, n_bytes, n_removed, n_spans (runs of dropped bytes) and
    kept (the other bytes), one row per input row.  Null texts are empty.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("place"),
                             F.hash("text").alias("twin"), "text")
    found = repeated_anchors(texts, length)
    spans = compared_spans(texts, found, length).groupBy(*DOC).agg(
        F.collect_list(F.struct("first", "stop")).alias("spans"))
    reach = length - ANCHOR

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cleaned(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for batch, anchored, compared in batches:
            rows = []
            for text, copies, spans in zip(batch, anchored, compared):
                raw = as_bytes(text)
                ends = [(max(a["at"] - reach, 0), min(a["at"] + length, len(raw)))
                        for a in (copies if copies is not None else ()) if a["whole"]]
                ends += [(s["first"], s["stop"]) for s in (spans if spans is not None else ())]
                if not ends:
                    rows.append((len(raw), 0, 0, raw))
                    continue
                turns = np.zeros(len(raw) + 2, "i4")
                first, stop = np.array(ends).T
                np.add.at(turns, first + 1, 1)
                np.add.at(turns, stop + 1, -1)
                gone = np.cumsum(turns)[:-1] > 0
                rows.append((len(raw), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()),
                             np.frombuffer(raw, np.uint8)[~gone[1:]].tobytes()))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    joined = texts.join(found, DOC, "left").join(spans, DOC, "left")
    return joined.select("doc_id", cleaned("text", "a", "spans").alias("c")).select("doc_id", "c.*")
