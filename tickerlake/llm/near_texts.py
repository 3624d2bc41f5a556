"""Near-duplicate texts: an exact Jaccard join of word shingles by parity sketches.

The shingles of a text are dealt into blocks by their hash, and each block keeps the XOR of
its shingles, so that a shingle in only one of two texts changes one block at most.  Texts of a
given similarity differ in at most so many shingles; with more blocks than that, they agree
in some block.  Sizes are banded, as the number of blocks depends on them.  There are blocks
to spare, which lets every text leave out its least filled ones: those say little and would
bring together texts that share nothing but a common phrase.

Agreeing blocks only tell which texts could be linked at all.  Connected groups of them are
compared in tiles of bounded size: bit sketches bound the difference from below, and what
passes is compared shingle by shingle.  A tile returns no more links than it needs to connect
its texts.  Texts with equal shingles count as one throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.llm.components import connected_components
from tickerlake.llm.rows import KEY, key_columns
from tickerlake.session import shared_root, shuffles_freed

#: Texts of a candidate group that one task compares with as many others at a time.
TILE = 400
BAND = 2.0
#: Shingle sets that a task remembers, to give the keys of each once.
REMEMBERED_SETS = 500_000

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_BYTE_CODES = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype="u8") * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 1
_powers: list[np.ndarray] = [np.ones(1, "u8"), np.ones(1, "u8")]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = 1 << n.bit_length()
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, "u8")
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, ASCII letters in lower case.

    A shorter text is one shingle; a text without words has none.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace").translate(_LOWER), np.uint8)
    inside = np.zeros(len(raw) + 2, np.int8)
    inside[1:-1] = ~_SPACE[raw]
    turns = np.diff(inside)
    first, stop = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    if not len(first):
        return np.zeros(0, "u8")
    up, down = powers(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, "u8")
    np.cumsum(_BYTE_CODES[raw] * up[:len(raw)], out=sums[1:])
    each = mixed((sums[stop] - sums[first]) * down[first] + (stop - first).astype("u8"))
    size = min(words, len(each))
    runs = np.zeros(len(each) - size + 1, "u8")
    for k in range(size):
        runs = (runs * np.uint64(0xD6E8FEB86659FD93)) + each[k:k + len(runs)]
    return np.unique(mixed(runs + np.uint64(size)))


@dataclass(frozen=True)
class Likeness:
    """The least Jaccard similarity of linked texts, ``part`` of ``whole``, on shingles of ``words`` words."""

    words: int = 5
    part: int = 80
    whole: int = 100

    def most_different(self, sizes: int) -> int:
        """The most shingles in one only of two linked texts that have ``sizes`` together."""
        return sizes * (self.whole - self.part) // (self.whole + self.part)

    def linked(self, a: np.ndarray, b: np.ndarray) -> bool:
        merged = np.concatenate([a, b])
        merged.sort()
        both = int((merged[1:] == merged[:-1]).sum())
        return self.whole * both >= self.part * (len(merged) - both)

    def block_keys(self, found: np.ndarray) -> np.ndarray:
        """Keys of the blocks by which a text meets every text it can be linked to."""
        size, out = len(found), []
        if not size:
            return np.zeros(0, "i8")
        band = max(0, math.floor(math.log(size, BAND)) - 1)
        while BAND ** band <= size * self.whole / self.part:
            low, high = math.ceil(BAND ** band), math.ceil(BAND ** (band + 1)) - 1
            if high >= max(size, low) and (apart := self.most_different(2 * high)):
                spare = 1 + apart // 5
                count = apart + 1 + spare
                block = (mixed(found + np.uint64(band)) % np.uint64(count)).astype("i8")
                order = np.argsort(block, kind="stable")
                filled = np.bincount(block, minlength=count)
                starts = np.flatnonzero(filled)
                xors = np.zeros(count, "u8")
                xors[starts] = np.bitwise_xor.reduceat(found[order], (np.cumsum(filled) - filled)[starts])
                # Two linked texts agree in more blocks than either leaves out, so one is left to meet in.
                partner = min(high, size * self.whole // self.part)
                least = np.sort(filled)[count - 1 - self.most_different(size + partner)]
                places = np.flatnonzero(filled >= least)
                out.append(mixed(xors[places] ^ mixed(places.astype("u8") * np.uint64(1024) + np.uint64(band + 1))))
            band += 1
        return np.concatenate(out).astype("i8") if out else np.zeros(0, "i8")


def shingle_sets(documents: DataFrame, like: Likeness) -> DataFrame:
    """Key, doc_id, n_shingles, node (a hash of the set; null if it is empty) and its block keys.

    A task gives the keys of equal sets once, so that no group of copies fills a key.
    """

    @F.pandas_udf("n long, node long, keys array<long>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        met: set[int] = set()
        for texts in batches:
            rows = []
            if len(met) > REMEMBERED_SETS:
                met.clear()
            for text in texts:
                found = shingles(text, like.words)
                node = int(mixed(np.array([mixed(found).sum(dtype="u8")]) + np.uint64(len(found))).view("i8")[0])
                rows.append((len(found), node if len(found) else None, None if node in met else like.block_keys(found)))
                met.add(node)
            yield pd.DataFrame({"n": [r[0] for r in rows], "node": pd.array([r[1] for r in rows], "Int64"),
                                "keys": [r[2] for r in rows]})

    return documents.select("doc_id", *key_columns(), described("text").alias("s")).select(
        "doc_id", *KEY, F.col("s.n").alias("n_shingles"), "s.node", "s.keys")


def roots_joined(pairs: Iterator[tuple[int, int]], root: list[int]) -> Iterator[tuple[int, int]]:
    """The pairs that connect parts not connected before."""
    for i, j in pairs:
        a, b = find(root, i), find(root, j)
        if a != b:
            root[max(a, b)] = min(a, b)
            yield i, j


def find(root: list[int], i: int) -> int:
    while root[i] != i:
        root[i] = root[root[i]]
        i = root[i]
    return i


def links_of_tile(found: list[np.ndarray], side: np.ndarray, like: Likeness) -> list[tuple[int, int]]:
    """Links that connect whatever is linked in a tile; ``side``: only texts of different sides are compared."""
    sizes = np.array([len(f) for f in found])
    bits = 1 << max(9, min(16, int(sizes.max() * 3).bit_length()))
    sketch = np.zeros((len(found), bits // 8), np.uint8)
    for k, f in enumerate(found):
        odd = np.bincount((f % np.uint64(bits)).astype("i8"), minlength=bits) & 1
        sketch[k] = np.packbits(odd.astype(bool))
    sketch = sketch.view("u8")
    root, out = list(range(len(found))), []
    for i in range(len(found) - 1):
        rest = np.arange(i + 1, len(found))
        bound = (sizes[i] + sizes[rest]) * (like.whole - like.part) // (like.whole + like.part)
        rest = rest[(np.abs(sizes[rest] - sizes[i]) <= bound) & ((side[rest] != side[i]) | (side[i] < 0))]
        bound = (sizes[i] + sizes[rest]) * (like.whole - like.part) // (like.whole + like.part)
        apart = np.bitwise_count(sketch[rest] ^ sketch[i]).sum(axis=1, dtype="i8")
        for j in rest[apart <= bound].tolist():
            if find(root, i) != find(root, j) and like.linked(found[i], found[j]):
                out.extend(roots_joined(iter([(i, j)]), root))
    return out


def near_duplicate_groups(documents: DataFrame, like: Likeness) -> DataFrame:
    """doc_id, n_shingles, component_id, group and the row's key, one row per row of ``documents`` (doc_id, text).

    component_id is the least doc_id that can be reached by links; a text without words is
    linked with nothing, keeps its own and has no group.  Null ids take part but never name a group.
    """
    shared_root(documents.sparkSession)
    with shuffles_freed(documents.sparkSession):
        return _grouped(documents, like)


def _grouped(documents: DataFrame, like: Likeness) -> DataFrame:
    described = shingle_sets(documents, like).checkpoint()
    sets = described.drop("keys")
    shared = described.where("node is not null").select("node", F.explode("keys").alias("key")).withColumn(
        "least", F.min("node").over(Window.partitionBy("key"))).where("least < node")
    candidates = connected_components(shared.select(F.col("node").alias("a"), F.col("least").alias("b")))
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    tiled = candidates.join(sizes, "component").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))

    one_each = sets.where("node is not null").groupBy("node").agg(F.min(F.struct(*KEY)).alias("k")).join(
        tiled, "node").select("k.*", "node", "component", "tile", "tiles")
    texts = documents.select("text", *key_columns()).join(one_each, KEY).dropDuplicates(["node"])
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    dealt = texts.withColumn("other", other).select(
        "component", F.least("tile", "other").alias("i"), F.greatest("tile", "other").alias("j"), "tile", "node", "text")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["i"].iloc[0] == rows["j"].iloc[0]
        side = np.full(len(rows), -1) if same else rows["tile"].to_numpy()
        node = rows["node"].to_numpy()
        links = links_of_tile([shingles(t, like.words) for t in rows["text"]], side, like)
        return pd.DataFrame([(node[i], node[j]) for i, j in links], columns=["a", "b"]).astype("int64")

    links = dealt.groupBy("component", "i", "j").applyInPandas(compare, "a long, b long")
    grouped = sets.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    least = grouped.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.col("component").alias("group"), *KEY)
