"""Feature stages of the close-price models, as DataFrame computations.

The models one-hot encode ticker and date and scale every feature by its
sample standard deviation without centring.  The functions here compute the
same quantities directly with aggregates and joins, so they can be inspected
and served as tables without building a vector column per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.rankings import global_row_number

CATEGORICAL = ["ticker", "date"]
CONTINUOUS = ["open", "high", "low", "volume"]


def usable_rows(bars: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Bars whose open, high, low, close and volume are all present."""
    required = required or ["open", "high", "low", "close", "volume"]
    cond = None
    for c in required:
        x = F.col(c).isNotNull()
        cond = x if cond is None else cond & x
    return bars.filter(cond)


def split_part(key: Column, seed: int = 42, train_share: float = 0.7) -> Column:
    """``train`` or ``test`` from a seeded hash of the row's key, so
    membership does not depend on partitioning or row order."""
    u = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return F.when(u < train_share, F.lit("train")).otherwise(F.lit("test"))


def frequency_index(df: DataFrame, kinds: list[str] = CATEGORICAL) -> DataFrame:
    """``kind, value, n, slot``: values numbered from 0, most frequent first,
    equal counts in ascending text order (as ``StringIndexer`` orders them)."""
    out = None
    for kind in kinds:
        counts = (df.filter(F.col(kind).isNotNull()).groupBy(F.col(kind).alias("value"))
                  .agg(F.count(F.lit(1)).alias("n")))
        numbered = global_row_number(counts, [F.col("n").desc(), F.col("value").asc()], "_rn")
        part = numbered.select(F.lit(kind).alias("kind"), "value", "n",
                               (F.col("_rn") - 1).cast("int").alias("slot"))
        out = part if out is None else out.unionByName(part)
    return out


def alphabetical_index(df: DataFrame, kinds: list[str] = CATEGORICAL) -> DataFrame:
    """``kind, value, slot``: values numbered from 0 in ascending text order."""
    out = None
    for kind in kinds:
        values = df.select(F.col(kind).alias("value")).filter(F.col("value").isNotNull()) \
            .distinct()
        numbered = global_row_number(values, [F.col("value").asc()], "_rn")
        part = numbered.select(F.lit(kind).alias("kind"), "value",
                               (F.col("_rn") - 1).cast("int").alias("slot"))
        out = part if out is None else out.unionByName(part)
    return out


def _kind_sizes(index: DataFrame) -> dict[str, int]:
    """Number of distinct values per kind (one small aggregate row per kind)."""
    rows = index.groupBy("kind").agg(F.count(F.lit(1)).alias("size")).collect()
    sizes = {r["kind"]: int(r["size"]) for r in rows}
    return {k: sizes.get(k, 0) for k in CATEGORICAL}


def one_hot_slots(rows: DataFrame, index: DataFrame, key: str = "oid") -> DataFrame:
    """Per row: each kind's vector size (distinct values) and the row's slot."""
    sizes = _kind_sizes(index)
    out = rows.select(key, *CATEGORICAL)
    for kind in CATEGORICAL:
        idx = index.filter(F.col("kind") == kind).select(
            F.col("value").alias(kind), F.col("slot").alias(f"{kind}_slot"))
        out = out.join(idx, kind, "left").withColumn(f"{kind}_size", F.lit(sizes[kind]))
    return out.select(key, *[c for k in CATEGORICAL for c in (f"{k}_size", f"{k}_slot")])


def sample_deviations(rows: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Sample standard deviation of each column, as one aggregate row."""
    r = rows.agg(*[F.stddev_samp(c).alias(c) for c in columns]).first()
    return {c: r[c] for c in columns}


def scale_continuous(rows: DataFrame, columns: list[str] = CONTINUOUS, key: str = "oid"
                     ) -> DataFrame:
    """Each column divided by its sample standard deviation (n - 1) over
    ``rows``, without centring; 0 when the deviation is 0."""
    stds = sample_deviations(rows, columns)
    return rows.select(key, *[
        (F.lit(0.0) if not stds[c] else F.col(c) / F.lit(float(stds[c]))).alias(f"{c}_s")
        for c in columns])


def select_best_feature(rows: DataFrame, candidates: list[str] = CONTINUOUS,
                        label: str = "close") -> DataFrame:
    """``feature, r2, selected``: squared Pearson correlation with the label;
    the largest is selected (ties: first listed)."""
    r = rows.agg(*[F.corr(c, label).alias(c) for c in candidates]).first()
    scores = [(c, None if r[c] is None else float(r[c]) ** 2) for c in candidates]
    best = None
    for c, v in scores:
        if v is not None and (best is None or v > best[1]):
            best = (c, v)
    spark = rows.sparkSession
    return spark.createDataFrame(
        [(c, v, best is not None and c == best[0]) for c, v in scores],
        "feature string, r2 double, selected boolean")


def assembled_vectors(rows: DataFrame, key: str = "oid") -> DataFrame:
    """The default model's scaled feature vector per row in sparse form:
    ``size``, ascending ``indices`` of non-zero values, and ``values``.

    Slots are the ticker one-hot (index_by_frequency order), the date
    one-hot, then open, high, low, volume.  A one-hot slot whose value occurs
    ``f`` times in ``n`` rows has sample deviation
    ``sqrt((f - f*f/n) / (n - 1))``, so each row's one-hot value is ``1 / s``
    (0 when ``s`` is 0); continuous values are divided by their deviation.
    """
    index = frequency_index(rows)
    n = rows.count()
    sizes = _kind_sizes(index)
    slot_std = F.sqrt((F.col("n") - F.col("n") * F.col("n") / F.lit(n)) / F.lit(max(n - 1, 1)))
    scaled_index = index.select(
        "kind", "value", "slot",
        F.when(slot_std == 0, F.lit(0.0)).otherwise(F.lit(1.0) / slot_std).alias("w"))
    stds = sample_deviations(rows, CONTINUOUS)
    out = rows.select(key, *CATEGORICAL, *[
        (F.lit(0.0) if not stds[c] else F.col(c) / F.lit(float(stds[c]))).alias(f"{c}_s")
        for c in CONTINUOUS])
    for kind in CATEGORICAL:
        idx = scaled_index.filter(F.col("kind") == kind).select(
            F.col("value").alias(kind), F.col("slot").alias(f"{kind}_slot"),
            F.col("w").alias(f"{kind}_w"))
        out = out.join(idx, kind, "left")
    out = out.withColumn("_nt", F.lit(sizes["ticker"])).withColumn("_nd", F.lit(sizes["date"]))
    base = F.col("_nt") + F.col("_nd")
    entries = F.array(
        F.struct(F.col("ticker_slot").alias("i"), F.col("ticker_w").alias("v")),
        F.struct((F.col("_nt") + F.col("date_slot")).alias("i"), F.col("date_w").alias("v")),
        *[F.struct((base + F.lit(k)).alias("i"), F.col(f"{c}_s").alias("v"))
          for k, c in enumerate(CONTINUOUS)])
    nonzero = F.filter(entries, lambda e: e["v"].isNotNull() & (e["v"] != 0))
    return out.select(key, (base + F.lit(len(CONTINUOUS))).cast("int").alias("size"),
                      F.transform(nonzero, lambda e: e["i"].cast("int")).alias("indices"),
                      F.transform(nonzero, lambda e: e["v"]).alias("values"))
