"""Near-duplicate embeddings: inverted lists, product-quantised residuals, exact rerank.

Vectors, scaled to length one, belong to the list of the nearest coarse centre.  What is left
after the centre is cut into subspaces, each replaced by the code of its nearest codeword.
A vector close to the plane halfway to another centre enters that list too, so that two near
vectors meet in some list though each is in few.  They are compared in the first list that they
share, which makes both count the link or neither.  In a list, distances to the coded vectors are
sums of table entries; as each vector's coding error is known, they rule out pairs with certainty.
The rest is compared exactly, in double precision.

Equal vectors count as one throughout, with their number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.session import shared_root

#: Numbers in the vectors of a list that one task holds against as many others.
TILE_NUMBERS = 1 << 19
SUBSPACES = 8
CODEWORDS = 64
SLACK = 1e-4


def distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Euclidean distances of all rows of ``x`` to all rows of ``y``."""
    squares = (x ** 2).sum(axis=1)[:, None] + (y ** 2).sum(axis=1) - 2 * x @ y.T
    return np.sqrt(np.maximum(squares, 0))


def centres(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 6) -> np.ndarray:
    """``count`` cluster centres of ``points`` by Lloyd's rounds."""
    found = points[rng.choice(len(points), min(count, len(points)), replace=False)]
    for _ in range(rounds):
        near = distances(points, found).argmin(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, near, points)
        filled = np.bincount(near, minlength=len(found))
        found = np.where(filled[:, None] > 0, sums / np.maximum(filled, 1)[:, None], found)
    return found


@dataclass(frozen=True)
class VectorIndex:
    """Coarse centres and the codewords of each subspace of the residuals."""

    coarse: np.ndarray
    words: list[np.ndarray]

    def parts(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.words), axis=1)

    def encoded(self, residuals: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of residuals, and how far each lies from what its codes stand for."""
        codes = np.stack([distances(p, w).argmin(axis=1) for p, w in zip(self.parts(residuals), self.words)], axis=1)
        decoded = np.concatenate([w[codes[:, k]] for k, w in enumerate(self.words)], axis=1)
        return codes, np.linalg.norm(residuals - decoded, axis=1)

    def looked_up(self, residuals: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Distances of residuals to coded vectors, as sums of table entries."""
        total = np.zeros((len(residuals), len(codes)), "f4")
        for k, (part, words) in enumerate(zip(self.parts(residuals), self.words)):
            total += (distances(part, words) ** 2).astype("f4")[:, codes[:, k]]
        return np.sqrt(total)

    def lists_near(self, x: np.ndarray, margin: float) -> list[np.ndarray]:
        """Each vector's own list, and those whose planes halfway between centres lie within ``margin`` of it."""
        far = distances(x, self.coarse)
        own = far.argmin(axis=1)
        between = distances(self.coarse, self.coarse)[own]
        to_plane = (far ** 2 - far[np.arange(len(x)), own][:, None] ** 2) / np.maximum(2 * between, 1e-9)
        return [np.flatnonzero(p) for p in to_plane <= margin]


def thinned(points: np.ndarray, apart: float) -> np.ndarray:
    """``points`` without those nearer than ``apart`` to one that stays, so that no group of near vectors is cut up."""
    near, stays = distances(points, points) < apart, np.ones(len(points), bool)
    for k in range(len(points)):
        if stays[k]:
            stays[k + 1:] &= ~near[k, k + 1:]
    return points[stays]


def fit_index(sample: np.ndarray, lists: int, radius: float, seed: int = 5) -> VectorIndex:
    """Fit on unit vectors, with at most ``lists`` centres that lie ``radius`` or more apart."""
    rng = np.random.default_rng(seed)
    coarse = thinned(centres(sample, lists, rng), radius)
    residuals = sample - coarse[distances(sample, coarse).argmin(axis=1)]
    parts = np.array_split(residuals, min(SUBSPACES, sample.shape[1]), axis=1)
    return VectorIndex(coarse, [centres(p, CODEWORDS, rng) for p in parts])


def unit(rows: pd.Series) -> np.ndarray:
    x = np.stack(rows.to_list()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, similarity: float = 0.95, sample_size: int = 20_000,
                 list_size: int = 64, most_lists: int = 2048, reach: float = 1.0) -> DataFrame:
    """Links of each row of ``vectors`` (vec_id, embedding) by cosine similarity.

    Returns vec_id, n_links (other rows with at least that similarity) and component_id (the least vec_id
    that links reach), one row per input row.  Vectors that are null, zero, or hold null or
    non-finite numbers are linked with nothing.  Vectors of different lengths aren't linked either.
    The index is fitted on at most ``sample_size`` vectors per length; every vector is indexed.
    ``reach`` says how far beyond its own list a vector is looked up, in units of the distance by which
    vectors just similar enough usually differ in one direction.  A link is missed only if its two
    vectors differ by over twice that much towards another centre; ``inf`` misses none, at the price of
    far more lists per vector.
    """
    shared_root(vectors.sparkSession)
    sound = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.coalesce(sound & F.exists("embedding", lambda v: v != 0), F.lit(False))
    rows = vectors.select("vec_id", F.when(usable, F.xxhash64("embedding")).alias("node"), "embedding")
    distinct = rows.where("node is not null").groupBy("node").agg(
        F.first("embedding").alias("embedding"), F.count("*").alias("copies")).checkpoint()
    links = None
    for (width, count) in [tuple(r) for r in distinct.groupBy(F.size("embedding")).count().collect()]:
        found = _links(distinct.where(F.size("embedding") == width), count, similarity, sample_size,
                       max(1, min(most_lists, count // list_size)), reach)
        links = found if links is None else links.unionByName(found)
    if links is None:
        return vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    links = links.checkpoint()
    counts = links.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    parts = connected_components(links.where("b is not null").select("a", "b"))
    placed = rows.drop("embedding").join(distinct.select("node", "copies"), "node", "left").join(
        counts, "node", "left").join(parts, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("component is not null").groupBy("component").agg(F.min("vec_id").alias("component_id"))
    return placed.join(least, "component", "left").select(
        "vec_id", (F.coalesce("copies", F.lit(1)) - 1 + F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def _links(distinct: DataFrame, count: int, similarity: float, sample_size: int, lists: int, reach: float) -> DataFrame:
    """Rows (a, null, copies linked with a) and rows (a, b, 0) that connect what is linked."""
    share = min(1.0, 1.1 * sample_size / count)
    sample = distinct.where(F.pmod("node", F.lit(1 << 40)) <= int(share * (1 << 40))).select("embedding").limit(sample_size)
    points = unit(sample.toPandas()["embedding"])
    radius, width = float(np.sqrt(max(0.0, 2 - 2 * similarity))), points.shape[1]
    index = fit_index(points, lists, radius)
    margin = radius * min(1.0, reach / np.sqrt(width)) + SLACK

    @F.pandas_udf("array<int>")
    def placed(batch: pd.Series) -> pd.Series:
        return pd.Series(index.lists_near(unit(batch), margin))

    where = distinct.withColumn("lists", placed("embedding"))
    # Long lists are cut into tiles, and each tile meets each; there are at most as many sizes as centres.
    sizes = where.select(F.explode("lists").alias("list")).groupBy("list").agg(
        F.ceil(F.count("*") * width / TILE_NUMBERS).cast("int").alias("tiles"))
    tile, other = F.pmod(F.xxhash64("node", F.lit(1)), F.col("tiles")).cast("int"), F.col("other")
    met = where.withColumn("list", F.explode("lists")).join(F.broadcast(sizes), "list").withColumn("tile", tile).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))).select(
        "list", F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"), "tile", "node", "copies", "lists", "embedding")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        here, low, high = (rows[name].iloc[0] for name in ("list", "i", "j"))
        left, right = np.flatnonzero(rows["tile"] == low), np.flatnonzero(rows["tile"] == high)
        ids, copies, x = rows["node"].to_numpy(), rows["copies"].to_numpy("f8"), unit(rows["embedding"])
        residuals = x - index.coarse[here]
        codes, error = index.encoded(residuals[right])
        # Which of the lists before this one each vector is in: pairs that share one are compared there.
        owner = np.repeat(np.arange(len(rows)), rows["lists"].map(len))
        every = np.concatenate(rows["lists"].to_list())
        names, at = np.unique(every[every < here], return_inverse=True)
        earlier = np.zeros((len(rows), len(names)), "f4")
        earlier[owner[every < here], at] = 1
        linked, group, joined = np.zeros(len(rows)), np.arange(len(rows)), []
        for start in range(0, len(left), 500):
            some = left[start:start + 500]
            near = index.looked_up(residuals[some], codes) <= radius + error + SLACK
            near &= ids[some][:, None] != ids[right]
            kept = np.flatnonzero(near.any(axis=0))
            met = right[kept]
            close = near[:, kept] & (x[some] @ x[met].T >= similarity) & (earlier[some] @ earlier[met].T == 0)
            linked[some] += close @ copies[met]
            if low != high:
                linked[met] += copies[some] @ close
            for k in np.flatnonzero(close.any(axis=1)):
                a, partners = some[k], met[close[k]]
                for other_group, first in zip(*np.unique(group[partners], return_index=True)):
                    if other_group != group[a]:
                        joined.append((ids[a], ids[partners[first]]))
                        group[group == other_group] = group[a]
        found = np.flatnonzero(linked)
        return pd.DataFrame({"a": np.array([*ids[found], *(a for a, _ in joined)], "i8"),
                             "b": pd.array([None] * len(found) + [b for _, b in joined], "Int64"),
                             "n": np.concatenate([linked[found], np.zeros(len(joined))]).astype("i8")})

    return met.groupBy("list", "i", "j").applyInPandas(compare, "a long, b long, n long")
