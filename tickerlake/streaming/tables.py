"""Tables that stream jobs keep up to date, one micro-batch at a time.

A micro-batch adds the rows that it changed, in a folder named by the query and the batch, and never
touches what is there.  Readers take the newest row of each key.  A batch that is replayed after a
failure writes its own folder again, and a query that starts from a new checkpoint, and counts its
batches from 0 again, adds to what is there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def latest_by(df: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Whole rows holding the greatest ``order`` per key (partial aggregation
    on the map side, so a hot key does not gather in one task)."""
    others = [c for c in df.columns if c not in key]
    return (df.groupBy(*key)
            .agg(F.max_by(F.struct(*others), order).alias("_w"))
            .select(*key, *[F.col("_w")[c].alias(c) for c in others]))


def batch_name(batch: DataFrame, number: int) -> tuple[str, int]:
    """The streaming query that hands over ``batch``, kept over restarts from its checkpoint, and the batch's number."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "none", number


class AppendedRows:
    """Rows with the columns of ``schema`` that micro-batches add under ``root``."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def add(self, rows: DataFrame, name: tuple[str, int]) -> None:
        """Add the ``rows`` of a batch, once however often the batch is replayed."""
        rows.write.mode("overwrite").parquet(f"{self.root}/query={name[0]}/batch={name[1]}")

    def named(self) -> DataFrame:
        """All rows with the ``query`` and ``batch`` that added them."""
        schema = f"{self.schema}, query string, batch long"
        if not exists(self.spark, self.root):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.root)

    def rows(self) -> DataFrame:
        return self.named().drop("query", "batch")

    def rows_of(self, name: tuple[str, int]) -> DataFrame:
        """The rows that one batch added."""
        return self.named().where((F.col("query") == name[0]) & (F.col("batch") == name[1])).drop("query", "batch")

    def before(self, name: tuple[str, int]) -> DataFrame:
        """All rows but those of one batch."""
        return self.named().where((F.col("query") != name[0]) | (F.col("batch") != name[1])).drop("query", "batch")

    def batches(self) -> int:
        return self.named().select("query", "batch").distinct().count()


class ChangedRows(AppendedRows):
    """A table of which micro-batches add changed rows; the row of a key with the greatest ``order`` counts.

    A late record therefore never restores an older value.  Rows replace each other as a whole:
    fields that the newer one lacks become null.  Rows without a key are left out.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str, key: str, order: list[str]):
        super().__init__(spark, root, schema)
        self.key, self.order = key, order

    def newest(self, rows: DataFrame) -> DataFrame:
        return latest_by(rows.where(F.col(self.key).isNotNull()), [self.key], F.struct(*self.order))

    def add(self, rows: DataFrame, name: tuple[str, int]) -> None:
        columns = [field.split(" ")[0] for field in self.schema.split(", ")]
        super().add(self.newest(rows).select(*columns), name)

    def current(self) -> DataFrame:
        return self.newest(self.rows())
