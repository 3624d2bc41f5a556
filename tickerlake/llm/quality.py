"""Text quality: a generalised additive model with pairwise interactions.

Each feature of a text falls into a bin.  Rounds of boosting visit the features in turn and
add a shallow tree over the bins of one feature to its lookup table; then the pairs of
features whose joint bins still explain most of the error get two-dimensional tables in the
same way.  A score is the logistic of the sum of one table entry per feature and pair, so it
can be read off the tables and is computed for a batch of texts by indexing.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.samples import labelled_sample

FEATURES = ("log_words", "letters", "upper", "digits", "symbols", "bars", "word_length", "distinct_words",
            "repeated_neighbours", "line_length", "distinct_lines", "sentence_ends")
BINS = 24
PAIRS = 6

_CLASSES = np.zeros((6, 256), "i8")
_CLASSES[0, [*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_CLASSES[1, range(65, 91)] = 1
_CLASSES[2, range(48, 58)] = 1
_CLASSES[3, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{}~"]] = 1
_CLASSES[4, ord("|")] = 1
_CLASSES[5, ord(".")] = 1


def text_features(text: str | None) -> list[float]:
    """The values of ``FEATURES`` for one whole text; null counts as empty."""
    text = text or ""
    counts = np.bincount(np.frombuffer(text.encode("utf-8", "replace"), np.uint8), minlength=256)
    letters, upper, digits, symbols, bars, stops = (_CLASSES @ counts).tolist()
    words, lines = text.split(), text.split("\n")
    n, size = max(len(words), 1), max(int(counts.sum()), 1)
    same = sum(map(str.__eq__, words, words[1:]))
    return [np.log1p(len(words)), letters / size, upper / max(letters, 1), digits / size, symbols / n, bars / n,
            len(text) / n, len(set(words)) / n ** 0.9, same / n, n / len(lines), len(set(lines)) / len(lines), stops / n]


@dataclass(frozen=True)
class QualityModel:
    """Bin edges per feature and the lookup tables: one per feature, one per chosen pair."""

    edges: tuple[np.ndarray, ...]
    base: float
    singles: np.ndarray
    pairs: tuple[tuple[int, int], ...]
    grids: np.ndarray

    def bins(self, values: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, values[:, k]) for k, e in enumerate(self.edges)], axis=1)

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of feature values."""
        b = self.bins(values)
        total = self.base + self.singles[np.arange(len(self.edges)), b].sum(axis=1)
        for k, (i, j) in enumerate(self.pairs):
            total = total + self.grids[k, b[:, i], b[:, j]]
        return 1 / (1 + np.exp(-total))


def split_once(slope: np.ndarray, weight: np.ndarray) -> tuple[float, int]:
    """The best gain of cutting ordered bins in two, and after which bin."""
    g, h = np.cumsum(slope)[:-1], np.cumsum(weight)[:-1]
    total_g, total_h = slope.sum(), weight.sum()
    gain = g ** 2 / (h + 1) + (total_g - g) ** 2 / (total_h - h + 1) - total_g ** 2 / (total_h + 1)
    at = int(gain.argmax()) if len(gain) else 0
    return (float(gain[at]) if len(gain) else 0.0), at + 1


def shallow_tree(slope: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Leaf values over ordered bins of a tree of depth two: at most four constant pieces."""
    cuts = [0, len(slope)]
    for _ in range(2):
        for low, high in list(zip(cuts, cuts[1:])):
            gain, at = split_once(slope[low:high], weight[low:high])
            if gain > 1e-6:
                cuts.append(low + at)
        cuts = sorted(set(cuts))
    out = np.zeros(len(slope))
    for low, high in zip(cuts, cuts[1:]):
        out[low:high] = slope[low:high].sum() / (weight[low:high].sum() + 1)
    return out


def shallow_grid(slope: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """The like over two features: one cut along the first, then one along the second on either side."""
    out, gain = np.zeros_like(slope), 0.0
    _, at = split_once(slope.sum(axis=1), weight.sum(axis=1))
    for rows in (slice(0, at), slice(at, None)):
        _, cut = split_once(slope[rows].sum(axis=0), weight[rows].sum(axis=0))
        for cols in (slice(0, cut), slice(cut, None)):
            g, h = slope[rows, cols].sum(), weight[rows, cols].sum()
            out[rows, cols] = g / (h + 1)
            gain += g ** 2 / (h + 1)
    return out, gain


def fit_quality_model(values: np.ndarray, labels: np.ndarray, rounds: int = 120, rate: float = 0.2) -> QualityModel:
    """Fit on feature rows and 0/1 labels.  Without both labels the score is the share of ones."""
    count = len(FEATURES)
    edges = tuple(np.unique(np.quantile(values[:, k], np.linspace(0, 1, BINS)[1:-1])) if len(values) else np.zeros(0)
                  for k in range(count))
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = QualityModel(edges, float(np.log(share / (1 - share))), np.zeros((count, BINS)), (), np.zeros((0, BINS, BINS)))
    if len(set(labels.tolist())) < 2:
        return model
    b = model.bins(values)
    total = np.full(len(labels), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for k in range(count):
            g, h = slopes()
            tree = rate * shallow_tree(np.bincount(b[:, k], g, BINS), np.bincount(b[:, k], h, BINS))
            model.singles[k] += tree
            total += tree[b[:, k]]

    def joint(i: int, j: int) -> tuple[np.ndarray, float]:
        g, h = slopes()
        cell = b[:, i] * BINS + b[:, j]
        return shallow_grid(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (g, h)))

    pairs = tuple(sorted(combinations(range(count), 2), key=lambda p: -joint(*p)[1])[:PAIRS])
    grids = np.zeros((len(pairs), BINS, BINS))
    for _ in range(rounds // 2):
        for k, (i, j) in enumerate(pairs):
            tree = rate * joint(i, j)[0]
            grids[k] += tree
            total += tree[b[:, i], b[:, j]]
    return QualityModel(edges, model.base, model.singles, pairs, grids)


def learn_quality(labelled: DataFrame, sample_size: int = 4000) -> QualityModel:
    """Fit on at most ``sample_size`` rows of ``labelled`` (doc_id, text, label 0 or 1)."""
    rows = labelled_sample(labelled, sample_size)
    values = np.array([text_features(t) for t, _ in rows]).reshape(-1, len(FEATURES))
    return fit_quality_model(values, np.array([int(label) for _, label in rows], float))


def quality_score(text: Column, model: QualityModel) -> Column:
    """A score from 0 to 1 per whole text, higher for better texts; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            values = np.array([text_features(t) for t in texts]).reshape(-1, len(FEATURES))
            yield pd.Series(model.score(values))

    return score(text)
