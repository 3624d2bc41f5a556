"""Boilerplate lines: templates of lines, as for log messages, that recur in different documents.

Words with digits are variable fields and count as one word; lines with the same words are one
template.  A line of nothing but variable fields stands for itself.  A template that recurs in
documents that differ otherwise is dropped from all of them.

Copies of a document repeat all its lines, which must not empty them: they are left to
de-duplication of documents.  So two documents only count as different if what they do not share
differs.  Lines that both hold say nothing about that, however many they are.  Of the other lines,
copies share most runs of words, as they differ in single words or line breaks, and different
documents hardly any.  Each document carries a sketch for this comparison: the least hashes of
runs of words in each of its lines.  A group of copies counts once, whatever its size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.near_texts import mixed, powers
from tickerlake.llm.rows import KEY, key_columns
from tickerlake.session import shared_root

RUN = 3
#: Hashes that a sketch holds of each line, and lines that it holds at most.
LINE_HASHES, SKETCH_LINES = 8, 64
#: Copies share at least this part of the hashes of lines that only one of them holds.
COPIED_PART = 0.2
#: Words that recur by chance no more: a template's length times the documents it needs.
CHANCE_WORDS = 30
#: Sketches that are compared in one go.
COMPARED = 256
#: Characters of texts that are hashed together.
TEXT_AT_ONCE = 200_000

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_DIGIT = np.isin(np.arange(256), np.arange(48, 58))
_BYTE_CODES = np.random.default_rng(12).integers(0, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0xD6E8FEB86659FD93)
_NO_LINES = np.zeros(0, "i8")


def word_hashes(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each word, whether it is a variable field, and the number of its line."""
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    turns = np.diff(inside)
    first, stop = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    up, down = powers(len(raw) + 1)
    sums, digits = np.zeros(len(raw) + 1, "u8"), np.flatnonzero(_DIGIT[raw])
    np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], out=sums[1:])
    each = mixed((sums[stop] - sums[first]) * down[first] + (stop - first).astype("u8"))
    variable = np.searchsorted(digits, stop) > np.searchsorted(digits, first) if len(digits) else np.zeros(len(each), bool)
    return each, variable, np.searchsorted(np.flatnonzero(raw == 10), first)


def templates(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number, template and length in fixed words of each line with words; first word of each; masked words."""
    each, variable, line = word_hashes(text)
    if not len(each):
        return _NO_LINES, _NO_LINES, _NO_LINES, _NO_LINES, each
    starts = np.flatnonzero(np.diff(line, prepend=-1))
    words = np.diff(starts, append=len(each))
    fixed = np.add.reduceat((~variable).astype("i8"), starts)
    masked = np.where(variable & np.repeat(fixed > 0, words), np.uint64(1), each)
    place = np.arange(len(each)) - np.repeat(starts, words)
    leaf = mixed(np.add.reduceat(mixed(masked + place.astype("u8") * _STEP), starts) + words.astype("u8"))
    return line[starts], leaf.view("i8"), np.where(fixed > 0, fixed, words), starts, masked


def line_sketches(leaf: np.ndarray, starts: np.ndarray, masked: np.ndarray) -> np.ndarray:
    """A row per line: a hash of its template, then the least hashes of the runs of words that begin in it."""
    padded = np.concatenate([masked, np.zeros(RUN - 1, "u8")])
    runs = np.zeros(len(masked), "u8")
    for k in range(RUN):
        runs = runs * _STEP + padded[k:k + len(masked)]
    line = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(masked)))
    runs = np.sort((line.astype("u8") << np.uint64(32)) | (mixed(runs) >> np.uint64(32))).astype("u4")
    place = np.arange(len(masked)) - starts[line]
    kept = place < LINE_HASHES
    rows = np.zeros((len(starts), 1 + LINE_HASHES), "u4")
    rows[:, 0] = leaf.view("u8") >> np.uint64(32)
    rows[:, 1:] = runs[starts][:, None]
    rows[line[kept], 1 + place[kept]] = runs[kept]
    return rows


def sketch(rows: np.ndarray) -> bytes:
    """The rows of a text's lines, one for each template, those with the least hashes first."""
    rows = rows[np.unique(rows[:, 0], return_index=True)[1]]
    return rows[np.argsort(rows[:, 1], kind="stable")[:SKETCH_LINES]].tobytes()


def are_copies(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sketches are of copies: one has no line of its own, or such lines share runs of words."""
    if len(a) == SKETCH_LINES or len(b) == SKETCH_LINES:
        seen = min(x[-1, 1] for x in (a, b) if len(x) == SKETCH_LINES)
        a, b = a[a[:, 1] <= seen], b[b[:, 1] <= seen]
    both = set(a[:, 0].tolist()) & set(b[:, 0].tolist())
    own = [{h for row in x.tolist() if row[0] not in both for h in row[1:]} for x in (a, b)]
    return len(own[0] & own[1]) >= COPIED_PART * min(map(len, own))


def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Templates of each text, their lengths, and its sketch."""
    for texts in batches:
        rows, waiting, size = [], [], 0
        for text in texts:
            waiting.append(text)
            size += len(text)
            if size >= TEXT_AT_ONCE:
                rows += described_together(waiting)
                waiting, size = [], 0
        rows += described_together(waiting) if waiting else ()
        yield pd.DataFrame(rows, columns=["leaves", "lengths", "sketch"])


def described_together(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, bytes]]:
    """As ``described``; texts are hashed as one, since most are short."""
    # A line of its own after each text keeps runs of words from crossing into the next one.
    line, leaf, length, starts, masked = templates("".join([f"{text}\n\0 \0\n" for text in texts]))
    rows = line_sketches(leaf, starts, masked)
    ends = np.cumsum([text.count("\n") + 2 for text in texts]) - 1
    for low, high in zip(np.searchsorted(line, np.append(0, ends[:-1] + 1)).tolist(), np.searchsorted(line, ends).tolist()):
        leaves, at = np.unique(leaf[low:high], return_index=True)
        yield leaves, length[low:high][at].astype("i4"), sketch(rows[low:high]) if high > low else b""


def different(sketches: pd.Series, enough: pd.Series) -> pd.Series:
    """Sketches of documents of which none is a copy of another, up to ``enough``."""
    out = []
    for group, limit in zip(sketches, enough):
        found: list[tuple[bytes, np.ndarray]] = []
        for raw in sorted(group) if group is not None else ():
            rows = np.frombuffer(raw, "u4").reshape(-1, 1 + LINE_HASHES)
            if not any(are_copies(rows, other) for _, other in found):
                found.append((raw, rows))
                if len(found) >= limit:
                    break
        out.append([raw for raw, _ in found])
    return pd.Series(out)


def without_lines(texts: pd.Series, dropped: pd.Series) -> pd.DataFrame:
    """Texts without the lines of the ``dropped`` templates, and the number of those lines."""
    out = []
    for text, leaves in zip(texts, dropped):
        if text is None:
            out.append((None, 0))
            continue
        line, leaf, *_ = templates(text)
        gone = set(line[np.isin(leaf, leaves)].tolist())
        out.append(("\n".join(x for i, x in enumerate(text.split("\n")) if i not in gone), len(gone)))
    return pd.DataFrame(out, columns=["text", "n"])


def recurring_templates(documents: DataFrame, enough: Column) -> DataFrame:
    """leaf of the templates in ``documents`` (leaves, lengths, sketch) that ``enough`` different ones hold.

    ``enough`` is an expression of the template's ``length``.
    """
    compared = F.pandas_udf(different, "array<binary>")
    # Sketches are long, so they are left out until it is known which templates recur at all.
    texts = documents.select(F.xxhash64("sketch", "leaves").alias("content"), "sketch", "leaves", "lengths")
    lines = texts.select("content", F.explode(F.arrays_zip("leaves", "lengths")).alias("x")).select(
        "content", F.col("x.leaves").alias("leaf"), F.col("x.lengths").alias("length")).distinct()
    often = lines.groupBy("leaf").agg(F.count("*").alias("n"), F.min("length").alias("length")).withColumn(
        "enough", enough.cast("int")).where("n >= enough").select("leaf", "n", "enough")
    held = lines.join(often, "leaf").groupBy("content").agg(F.collect_list(F.struct("leaf", "n", "enough")).alias("held"))
    sketches = texts.select("content", "sketch").join(held, "content").dropDuplicates(["content"])
    part = F.pmod(F.xxhash64("sketch"), F.ceil(F.col("n") / COMPARED))
    parts = sketches.select("sketch", F.inline("held")).withColumn("part", part).groupBy("leaf", "enough", "part").agg(
        F.collect_set("sketch").alias("sketches")).select("leaf", "enough", compared("sketches", "enough").alias("found"))
    merged = parts.groupBy("leaf", "enough").agg(
        F.max(F.size("found")).alias("most"), F.count("*").alias("parts"), F.flatten(F.collect_list("found")).alias("found"))
    open_ones = F.when((F.col("parts") > 1) & (F.col("most") < F.col("enough")), F.col("found"))
    return merged.select("leaf", "enough", "most", F.size(compared(open_ones, "enough")).alias("together")).where(
        F.greatest("most", "together") >= F.col("enough")).select("leaf")


def drop_boilerplate(documents: DataFrame, chance_words: int = CHANCE_WORDS) -> DataFrame:
    """``documents`` (doc_id, text, ...) without the lines whose template recurs in different documents.

    Adds n_dropped, the number of dropped lines; all other columns and all rows stay.  Short lines
    recur by chance, so a template of n words has to be in ``chance_words`` / n different documents,
    and in two at least.  Lines without words part paragraphs and stay.  A null text stays null.
    """
    shared_root(documents.sparkSession)
    columns = [c for c in documents.columns if c not in ("text", "n_dropped")]
    rows = documents.select(F.struct(*columns).alias("kept"), "text", *key_columns())
    described_as = F.pandas_udf(described, "leaves array<long>, lengths array<int>, sketch binary")
    marked = documents.where("text is not null").select(*key_columns(), described_as("text").alias("d")).select(
        *KEY, "d.*").where("size(leaves) > 0").checkpoint()
    recurring = recurring_templates(marked, F.greatest(F.lit(2), F.ceil(chance_words / F.col("length"))))
    dropped = marked.select(*KEY, F.explode("leaves").alias("leaf")).join(recurring, "leaf").groupBy(*KEY).agg(
        F.collect_set("leaf").alias("dropped"))
    held = F.col("dropped").isNotNull()
    rest = F.pandas_udf(without_lines, "text string, n long")(F.when(held, F.col("text")), "dropped")
    parsed = rows.join(dropped, KEY, "left").withColumn("rest", rest)
    text = F.when(held, F.col("rest.text")).otherwise(F.col("text"))
    whole = [text.alias("text") if c == "text" else F.col("kept")[c].alias(c)
             for c in documents.columns if c != "n_dropped"]
    return parsed.select(*whole, F.coalesce("rest.n", F.lit(0)).cast("long").alias("n_dropped"))
