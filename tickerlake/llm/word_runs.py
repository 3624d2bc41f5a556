"""Periodic runs of words, such as a phrase that a text repeats over and over.

A run is a stretch of words in which words ``period`` apart are identical, which holds at least
four periods and six words, and which no neighbouring word extends.

Runs are found in a grammar.  As in Re-Pair, frequent pairs of neighbours are replaced by new
symbols until one symbol is left for each text; pairs without a more frequent neighbour are
replaced in the same pass, so that a text of n words takes about log n passes.  Every run crosses
the seam between the two parts of some symbol and lies within that symbol, so seams are searched
once for each symbol, however often it occurs.  What they hold is then moved to all places of the
symbol, and runs that are part of a longer one are merged into it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words whose grammar is built in one go; a longer text is taken alone.
WORDS_AT_ONCE = 1 << 18

FOUND = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
_MIX = np.uint64(0x9E3779B97F4A7C15)


def frequent_pairs(symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of pairs to replace, none of which overlap, and a number for each that equal pairs share.

    A pair is replaced where both overlapping pairs are less frequent, by powers of two; a fixed
    order settles ties.  ``ends`` marks the last symbol of each text.
    """
    inner = np.flatnonzero(~ends[:-1])
    codes = (symbols[inner] << 32) | symbols[inner + 1]
    pairs, which, counts = np.unique(codes, return_inverse=True, return_counts=True)
    order = np.lexsort(((pairs.astype("u8") * _MIX) >> np.uint64(20), np.log2(counts).astype("i8")))
    ranks = np.empty(len(pairs), "i8")
    ranks[order] = np.arange(1, len(pairs) + 1)
    rank = np.zeros(len(symbols) + 1, "i8")
    rank[inner + 1] = ranks[which]
    # Equal ranks side by side are one word repeated: every other pair of them is replaced.
    first = np.flatnonzero(np.diff(rank, prepend=-1))
    value = rank[first]
    top = np.ones(len(first), bool)
    top[1:] &= value[1:] > value[:-1]
    top[:-1] &= value[:-1] > value[1:]
    size = np.diff(first, append=len(rank))
    place = np.arange(len(rank)) - np.repeat(first, size)
    chosen = np.flatnonzero(np.repeat(top & (value > 0), size) & (place % 2 == 0)) - 1
    return chosen, rank[chosen + 1]


def seams_with_period(words: np.ndarray, start: np.ndarray, seam: np.ndarray, stop: np.ndarray
                      ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the symbol, period and side of the seam where words repeat at three test places.

    Half of a run that crosses the seam lies on one side of it, two periods and three words at
    least.  All periods that fit the symbol are tried, on both sides.
    """
    tried = (stop - start) // LEAST_PERIODS
    symbol = np.repeat(np.arange(len(start)), tried)
    period = np.arange(len(symbol)) - np.repeat(np.cumsum(tried) - tried, tried) + 1
    found = []
    for side in (1, -1):
        half = np.maximum(LEAST_WORDS // 2, LEAST_PERIODS // 2 * period)
        fits = half <= (stop - seam if side > 0 else seam - start)[symbol]
        s, p, reach = symbol[fits], period[fits], (half - period)[fits]
        for part in (0, 2, 1):
            at = (seam[s] if side > 0 else seam[s] - 1) + side * ((reach - 1) * part // 2)
            same = words[at] == words[at + side * p]
            s, p, reach = s[same], p[same], reach[same]
        found.append((s, p, np.full(len(s), side)))
    return tuple(map(np.concatenate, zip(*found)))


def runs_at_seam(words: np.ndarray, seam: int, periods: np.ndarray, sides: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, stop and period of the longest runs in ``words`` beside ``seam`` for the tested ``periods``."""
    found = []
    order = np.argsort(periods, kind="stable")
    periods, sides = periods[order], sides[order]
    while len(periods):
        period, side = int(periods[0]), int(sides[0])
        half = max(LEAST_WORDS // 2, LEAST_PERIODS // 2 * period)
        low, high = (seam, seam + half) if side > 0 else (seam - half, seam)
        periods, sides = periods[1:], sides[1:]
        if not np.array_equal(words[low:high - period], words[low + period:high]):
            continue
        breaks = np.flatnonzero(words[:-period] != words[period:])
        k = np.searchsorted(breaks, low)
        start = int(breaks[k - 1]) + 1 if k else 0
        stop = (int(breaks[k]) if k < len(breaks) else len(words) - period) + period
        if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
            found.append((start, stop, period))
        # Multiples of the period are none of their own where this run holds all that speaks for them.
        halves = np.maximum(LEAST_WORDS // 2, LEAST_PERIODS // 2 * periods)
        inside = np.where(sides > 0, (start <= seam) & (seam + halves <= stop), (start <= seam - halves) & (seam <= stop))
        own = ~(inside & (periods % period == 0))
        periods, sides = periods[own], sides[own]
    return found


def periodic_runs(words: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Rows of start, stop and period of all runs in texts of ``sizes`` words that follow each other in ``words``."""
    found = [np.zeros((0, 3), "i8")]
    symbols, starts = words.astype("i8"), np.arange(len(words) + 1)
    ends = np.zeros(len(words), bool)
    ends[np.cumsum([s for s in sizes if s], dtype="i8") - 1] = True
    following = int(symbols.max(initial=0)) + 1
    while not ends.all():
        places, names = frequent_pairs(symbols, ends)
        kinds, example, kind = np.unique(names, return_index=True, return_inverse=True)
        start, seam, stop = (starts[places[example] + k] for k in range(3))
        long = np.flatnonzero(stop - start >= LEAST_WORDS)
        symbol, period, side = seams_with_period(words, start[long], seam[long], stop[long])
        for s in np.unique(symbol):
            k, tested = long[s], symbol == s
            runs = runs_at_seam(words[start[k]:stop[k]], seam[k] - start[k], period[tested], side[tested])
            for place in starts[places[kind == k]] if runs else ():
                found.append(np.array(runs) + [place, place, 0])
        symbols[places] = following + kind
        following += len(kinds)
        ends[places] = ends[places + 1]
        rest = np.ones(len(symbols), bool)
        rest[places + 1] = False
        symbols, ends, starts = symbols[rest], ends[rest], np.append(starts[:-1][rest], starts[-1])
    return merged(np.concatenate(found))


def merged(runs: np.ndarray) -> np.ndarray:
    """``runs`` without those that lie within another one of the same period, by start and period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + runs[:, 2] * (runs[:, 1].max(initial=0) + 1)
    runs = runs[reach > np.maximum.accumulate(np.append(-1, reach))[:-1]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def described(texts: list[list[bytes]]) -> Iterator[tuple[list[dict], str]]:
    """The runs of each text, given as words, and the text without repetitions."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), "i8")
    sizes = [len(text) for text in texts]
    runs = periodic_runs(words, sizes)
    offsets = np.cumsum([0, *sizes])
    bounds = np.searchsorted(runs[:, 0], offsets)
    for text, offset, low, high in zip(texts, offsets, bounds, bounds[1:]):
        own = (runs[low:high] - [offset, offset, 0]).tolist()
        if own:
            kept = np.ones(len(text), bool)
            for start, stop, period in own:
                kept[start + period:stop] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        yield ([{"start": a, "length": b - a, "period": p} for a, b, p in own], b" ".join(text).decode())


def find_runs(text: Column) -> Column:
    """The periodic runs of whole texts and the texts without repetitions: a struct of ``FOUND``.

    Words are what white space (blank, tab, line breaks) separates, numbered from 0.  Runs are in
    order of start and period.  ``collapsed`` leaves out each word that a run holds after its first
    period and joins the others by single blanks.  Null, empty and blank texts have no runs and an
    empty ``collapsed``.
    """

    @F.pandas_udf(FOUND)
    def runs(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows, waiting, words = [], [], 0
            for text in texts:
                waiting.append((text or b"").split())
                words += len(waiting[-1])
                if words >= WORDS_AT_ONCE:
                    rows += described(waiting)
                    waiting, words = [], 0
            rows += described(waiting)
            yield pd.DataFrame(rows, columns=["runs", "collapsed"])

    return runs(text.cast("binary"))
