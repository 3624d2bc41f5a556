"""Language identification: averaged hashed subword embeddings under a linear softmax.

A text is its lower-cased letters with single breaks between words.  Every run of two and
of three characters is hashed to an embedding row; the mean of the rows goes through a
linear softmax.  Embeddings and softmax are learnt together by stochastic gradient descent
in numpy.  As both are linear, a trained model is one table of log-odds per hash, so that
scoring a text is one histogram and one product.

Scores are calibrated by a temperature on examples left out of training.  A text is rejected
if its score falls below what nearly all left-out texts reach, or if it has no letter.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.samples import labelled_sample

UNDETERMINED = "und"
HASH_BITS = 13
DIMENSIONS = 16
#: The share of left-out texts of known language that the rejection threshold may lose.
REJECTED_SHARE = 0.001

_letters: list[np.ndarray] = []


def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    if not _letters:
        _letters.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _letters[0]


def subword_counts(text: str | None) -> np.ndarray | None:
    """How often each subword hash occurs in ``text``; None if it has no letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), "<u4")
    codes = np.where(letters()[codes], codes, np.uint32(32))
    if not (codes != 32).any():
        return None
    codes = np.concatenate([[32], codes, [32]]).astype("u4")
    keep = np.ones(len(codes), bool)
    keep[1:] = (codes[1:] != 32) | (codes[:-1] != 32)
    codes = codes[keep]
    pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:] * np.uint32(0x85EBCA6B)
    triples = pairs[:-1] * np.uint32(0xC2B2AE35) + codes[2:] * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - HASH_BITS)
    return np.bincount(np.concatenate([pairs >> shift, triples >> shift]), minlength=1 << HASH_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Log-odds of each language per subword hash, calibrated; ``threshold``: the least accepted score."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, calibrated score, and whether the prediction is accepted."""
        counts = subword_counts(text)
        if counts is None or not self.languages:
            return UNDETERMINED, 0.0, False
        odds = (counts @ self.table / counts.sum() + self.bias) / self.temperature
        odds = np.exp(odds - odds.max())
        best = int(odds.argmax())
        score = float(odds[best] / odds.sum())
        return self.languages[best], score, score >= self.threshold


def softmax(odds: np.ndarray) -> np.ndarray:
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(examples: list[tuple[str, str]], epochs: int = 12, rate: float = 4.0,
                       seed: int = 7) -> LanguageModel:
    """Fit on (text, language) pairs; every tenth is left out for calibration."""
    size, count = 1 << HASH_BITS, 0
    means, known_as = np.zeros((len(examples), size), "f4"), []
    for text, lang in examples:
        counts = subword_counts(text)
        if counts is not None:
            means[count] = counts / counts.sum()
            known_as.append(lang)
            count += 1
    languages = tuple(sorted(set(known_as)))
    if not languages:
        return LanguageModel((), np.zeros((size, 0), "f4"), np.zeros(0, "f4"), 1.0, 1.0)
    labels = np.array([languages.index(lang) for lang in known_as])
    held = np.arange(count) % 10 == 9
    if held.sum() < 20:
        held = np.zeros(count, bool)
    rng = np.random.default_rng(seed)
    embeddings = rng.normal(0, 0.1, (size, DIMENSIONS)).astype("f4")
    weights = rng.normal(0, 0.1, (DIMENSIONS, len(languages))).astype("f4")
    bias, train = np.zeros(len(languages), "f4"), np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        order = rng.permutation(train)
        for start in range(0, len(order), 32):
            rows = order[start:start + 32]
            hidden = means[rows] @ embeddings
            slope = softmax(hidden @ weights + bias)
            slope[np.arange(len(rows)), labels[rows]] -= 1
            slope /= len(rows)
            back = slope @ weights.T
            weights -= step * hidden.T @ slope
            bias -= step * 0.1 * slope.sum(axis=0)
            embeddings -= step * 30 * means[rows].T @ back
    table = embeddings @ weights
    left = np.flatnonzero(held) if held.any() else train
    odds = means[left] @ table + bias
    known = labels[left]
    loss = {t: -np.log(softmax(odds / t)[np.arange(len(left)), known] + 1e-12).mean()
            for t in np.geomspace(0.2, 20, 60)}
    temperature = float(min(loss, key=loss.get))
    scores = softmax(odds / temperature)
    right = scores.max(axis=1)[scores.argmax(axis=1) == known]
    threshold = float(min(0.5, np.quantile(right, REJECTED_SHARE) * 0.9)) if len(right) else 0.5
    return LanguageModel(languages, table.astype("f4"), bias, temperature, threshold)


def learn_languages(documents: DataFrame, sample_size: int = 2000) -> LanguageModel:
    """Fit on at most ``sample_size`` rows of ``documents`` (doc_id, text, lang), as many of each language as can be."""
    return fit_language_model(labelled_sample(documents.select("doc_id", "text", F.col("lang").alias("label")),
                                              sample_size, per_label=True))


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct per whole text: ``lang_pred``, ``score`` from 0 to 1 and ``accepted``.

    Null texts and texts without a letter are ``und`` with score 0 and not accepted.
    """

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([model.predict(t) for t in texts], columns=["lang_pred", "score", "accepted"])

    return predict(text)
