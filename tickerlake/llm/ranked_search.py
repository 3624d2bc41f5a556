"""Ranked lexical search: the documents that match each of a set of query texts best.

Documents are cut down to the terms that queries hold, and their term lists, most frequent term
first, are put into a prefix tree, where documents with the same frequent terms share a path.  A
subtree knows the highest count of each term and the least length norm of its documents.  Together
they bound what any of its documents can score, so a depth-first search leaves out subtrees that
cannot reach a query's best documents so far.  Scores are integers and exact.

Queries that share a subtree are scored together.  Sums stay exact in doubles, as they are integers
below 2^53 for queries of up to 100,000 different terms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.session import shared_root

#: Queries searched for in one pass over the documents.
QUERIES_AT_ONCE = 512
#: Documents scored together at the end of a path, and the length of the longest path.
LEAF, DEPTH = 64, 8
#: Sets in which the tasks' best documents are ranked before the final ranking.
PARTS = 64
_NO_ID = (1 << 63) - 1

# Letters, digits and all non-ASCII characters make up terms; only A to Z change case.
_TERM_BYTES = bytes(b if b >= 128 else ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(256))
VECTOR = "n long, terms array<int>, counts array<int>"


def split_terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return (text or b"").translate(_TERM_BYTES).split()


def restricted_vectors(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """doc_id, number of all terms, and the numbers and counts of those in ``vocabulary``, per document."""

    @F.pandas_udf(VECTOR)
    def vectors(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                words = split_terms(text)
                known = np.fromiter(map(vocabulary.get, words, repeat(-1)), "i4", len(words))
                rows.append((len(words), *np.unique(known[known >= 0], return_counts=True)))
            yield pd.DataFrame(rows, columns=["n", "terms", "counts"])

    return documents.select("doc_id", vectors(F.col("text").cast("binary")).alias("v")).select("doc_id", "v.*")


def gain(weight: np.ndarray, count: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What terms add to a score."""
    return weight * (1_000_000_000 * count // (1000 * count + 20 * norm))


class Best:
    """The ``size`` best documents of each query so far."""

    def __init__(self, queries: int, size: int):
        self.size, self.rows = size, np.zeros((3, 0), "i8")
        #: Score that a document needs to be among the best.
        self.least = np.ones(queries, "i8")

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        rows = np.concatenate([self.rows, [query, score, doc]], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        first = np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, np.arange(rows.shape[1]) - first < self.size]
        full, at = np.unique(self.rows[0], return_index=True)
        last = np.append(at[1:], self.rows.shape[1]) - 1
        complete = last - at + 1 == self.size
        self.least[full[complete]] = self.rows[1, last[complete]]


class Tree:
    """The prefix tree of some documents: sorted by their term lists, subtrees are ranges of documents."""

    def __init__(self, docs: np.ndarray, norms: np.ndarray, terms: list[np.ndarray], counts: list[np.ndarray]):
        order = [np.argsort(t) for t in terms]
        paths = np.full((len(terms), DEPTH), -1)
        for path, t, o in zip(paths, terms, order):
            path[:len(t)] = t[o[:DEPTH]]
        place = np.lexsort(paths.T[::-1])
        self.paths, self.docs, self.norms = paths[place], docs[place], norms[place]
        self.terms = np.concatenate([terms[i] for i in place])
        self.counts = np.concatenate([counts[i] for i in place]).astype("i8")
        self.bounds = np.cumsum([0, *(len(terms[i]) for i in place)])

    def children(self, low: int, high: int, depth: int) -> list[tuple[int, int]]:
        """Ranges that share one more term; neighbours with few documents stay together."""
        cuts = np.flatnonzero(np.diff(self.paths[low:high, depth])) + low + 1
        ranges: list[tuple[int, int]] = []
        for a, b in zip([low, *cuts.tolist()], [*cuts.tolist(), high]):
            if ranges and b - ranges[-1][0] <= LEAF:
                ranges[-1] = (ranges[-1][0], b)
            else:
                ranges.append((a, b))
        return ranges

    def search(self, weights: np.ndarray, uses: np.ndarray, best: Best) -> None:
        """Add to ``best`` what this tree has; ``uses`` tells which terms (rows) queries (columns) hold."""
        open_ranges = [(0, len(self.docs), 0, np.arange(uses.shape[1]))]
        highest = np.zeros(len(weights), "i8")
        while open_ranges:
            low, high, depth, queries = open_ranges.pop()
            held = slice(self.bounds[low], self.bounds[high])
            terms, counts = self.terms[held], self.counts[held]
            highest[:] = 0
            np.maximum.at(highest, terms, counts)
            present = np.flatnonzero(highest)
            most = gain(weights[present], highest[present], self.norms[low:high].min())
            used = uses[np.ix_(present, queries)].astype("f8")
            hopeful = most.astype("f8") @ used >= best.least[queries]
            queries = queries[hopeful]
            if not len(queries):
                continue
            if high - low > LEAF and depth < DEPTH:
                open_ranges += [(a, b, depth + 1, queries) for a, b in self.children(low, high, depth)]
                continue
            for a in range(low, high, LEAF):
                b = min(a + LEAF, high)
                part = slice(self.bounds[a] - held.start, self.bounds[b] - held.start)
                doc = np.repeat(np.arange(b - a), np.diff(self.bounds[a:b + 1]))
                gains = np.zeros((b - a, len(present)))
                gains[doc, np.searchsorted(present, terms[part])] = gain(
                    weights[terms[part]], counts[part], self.norms[a:b][doc])
                scores = (gains @ used[:, hopeful]).astype("i8")
                found, query = np.nonzero(scores >= best.least[queries])
                if len(found):
                    best.add(queries[query], scores[found, query], self.docs[a:b][found])


def search_block(documents: DataFrame, queries: list[list[bytes]], size: int) -> DataFrame:
    """query (its place in ``queries``), doc_id, score and rank of the best documents of each query."""
    spark = documents.sparkSession
    vocabulary = {t: k for k, t in enumerate(sorted(set(chain.from_iterable(queries))))}
    vectors = restricted_vectors(documents, vocabulary).checkpoint()
    total, length = vectors.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), "i8")
    for term, n in vectors.select(F.explode("terms").alias("t")).groupBy("t").count().collect():
        held[term] = n
    # Terms are numbered anew, the most frequent one first, as the tree orders them.
    order = np.argsort(-held, kind="stable")
    number = np.argsort(order).astype("i4")
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in held[order].tolist()], "i8")
    uses = np.zeros((len(vocabulary), len(queries)), bool)
    for k, terms in enumerate(queries):
        uses[number[[vocabulary[t] for t in terms]], k] = True
    shared = spark.sparkContext.broadcast((number, weights, uses))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, weights, uses = shared.value
        best = Best(uses.shape[1], size)
        for rows in batches:
            if len(rows):
                norms = 50 + 50 * rows["n"].to_numpy() * total // length
                Tree(rows["doc_id"].to_numpy(), norms, [number[t] for t in rows["terms"]], list(rows["counts"])).search(
                    weights, uses, best)
        yield pd.DataFrame(best.rows.T, columns=["query", "score", "doc_id"])

    found = vectors.where("size(terms) > 0").withColumn("doc_id", F.coalesce("doc_id", F.lit(_NO_ID))).mapInPandas(
        search, "query long, score long, doc_id long").withColumn("part", F.spark_partition_id() % PARTS)
    for group in (["query", "part"], ["query"]):
        best_first = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
        found = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= size)
    return found.select("query", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score")


def search(documents: DataFrame, queries: DataFrame, size: int = 50) -> DataFrame:
    """item_id, rank, doc_id and score of the ``size`` best ``documents`` for each row of ``queries``.

    ``documents`` holds doc_id (long) and text, ``queries`` item_id and text.  Only documents that
    share a term with the query are ranked, equal scores by ascending doc_id, those without an id
    last.  Repeated documents are ranked each; repeated queries count once, and different texts
    under one item_id are ranked each for itself.  Null and empty texts match nothing.
    """
    shared_root(documents.sparkSession)
    queries = queries.select("item_id", "text").distinct()
    blocks = max(1, math.ceil(queries.count() / QUERIES_AT_ONCE))
    found = []
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        names = documents.sparkSession.createDataFrame(
            [(k, row.item_id) for k, row in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        terms = [split_terms((row.text or "").encode()) for row in rows]
        found.append(search_block(documents, terms, size).join(F.broadcast(names), "query").select(
            "item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.unionByName, found)
