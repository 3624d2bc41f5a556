"""Bounded samples of labelled texts for fitting models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes of ids lie below this.
HASHES = 1 << 62


def hash_bound(size: int, rows: int) -> int:
    """The hash below which about ``size`` of ``rows`` rows lie, a few more to be safe; above 0 for any table."""
    return min(HASHES, max(1, (11 * size // 10 + 20) * HASHES // max(rows, 1)))


def labelled_sample(labelled: DataFrame, size: int, per_label: bool = False) -> list[tuple[str, object]]:
    """At most ``size`` (text, label) rows of ``labelled`` (doc_id, text, label), chosen by a hash of doc_id.

    With ``per_label``, labels share ``size`` evenly, so that a rare one has examples too; there must
    be few different labels.  The same rows give the same sample whatever their order or
    partitions.  Rows without a text, an id or a label are no examples.
    """
    usable = labelled.where("doc_id is not null and label is not null and text is not null").withColumn(
        "hash", F.shiftrightunsigned(F.xxhash64(F.col("doc_id").cast("string")), 2)).select("hash", "doc_id", "text", "label")
    counts = {r.label: r["count"] for r in usable.groupBy("label").count().collect()}
    share = max(1, size // max(len(counts), 1)) if per_label else size
    parts = [(usable.where(F.col("label") == label), n) for label, n in sorted(counts.items())] if per_label else [
        (usable, sum(counts.values()))]
    chosen = []
    for rows, n in parts:
        found = rows.where(F.col("hash") < hash_bound(share, n)).limit(2 * share).collect()
        chosen += sorted(found, key=lambda r: (r.hash, r.doc_id, r.text))[:share]
    return [(r.text, r.label) for r in sorted(chosen, key=lambda r: (r.hash, r.doc_id, r.text))]
