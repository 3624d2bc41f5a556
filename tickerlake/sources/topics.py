"""Topic messages and stores: encoding records for a message topic, Avro
files, and reads and writes through any Spark data source.

On a cluster the topic format is ``kafka`` and stores are ``mongodb``,
``jdbc`` or similar; callers pass the format and its options, so the library
names no endpoint and holds no credentials.  Without those connectors the
same functions run against files: the feed table stands in for a topic and
Avro goes through Spark's Avro file format.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark's Avro file format, addressed by class name: it works for files even
# where the short name ``avro`` is not registered.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Registry-framed messages start with a magic byte and a 4-byte schema id.
FRAME_HEADER_BYTES = 5


def topic_messages(df: DataFrame, key: str, columns: list[str] | None = None,
                   topic: str | None = None) -> DataFrame:
    """Rows as topic messages: ``key`` text and a JSON ``value`` of the chosen
    columns (every column by default), with the target ``topic`` when given.
    Null fields are left out of the JSON, as a JSON producer does."""
    cols = columns or df.columns
    out = df.select(F.col(key).cast("string").alias("key"),
                    F.to_json(F.struct(*cols)).alias("value"))
    return out.withColumn("topic", F.lit(topic)) if topic else out


def write_topic(messages: DataFrame, fmt: str = "kafka",
                options: dict[str, str] | None = None) -> None:
    """Send messages (``key``, ``value`` and optionally ``topic``) through a
    sink format, such as ``kafka`` with its bootstrap servers option."""
    messages.write.format(fmt).options(**(options or {})).save()


def read_topic_stream(spark: SparkSession, fmt: str = "kafka",
                      options: dict[str, str] | None = None) -> DataFrame:
    """A topic as a stream from its earliest offset, as feed records: topic,
    shard (partition), msg_offset, msg_key, msg_time and payload text."""
    opts = {"startingOffsets": "earliest", **(options or {})}
    raw = spark.readStream.format(fmt).options(**opts).load()
    return raw.select("topic", F.col("partition").alias("shard"),
                      F.col("offset").alias("msg_offset"),
                      F.col("key").cast("string").alias("msg_key"),
                      F.col("timestamp").alias("msg_time"),
                      F.col("value").cast("string").alias("payload"))


def decode_avro_messages(messages: DataFrame, avro_schema: str) -> DataFrame:
    """Typed records from registry-framed Avro message values.

    Needs Spark's Avro module on the cluster (``from_avro``)."""
    from pyspark.sql.avro.functions import from_avro
    body = F.expr(f"substring(value, {FRAME_HEADER_BYTES + 1})")
    return messages.select(from_avro(body, avro_schema).alias("r")).select("r.*")


def write_avro_files(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write rows as Avro files."""
    df.write.mode(mode).format(AVRO_FORMAT).save(path)


def read_avro_files(spark: SparkSession, path: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Read Avro files, conformed to ``schema`` when given (columns selected
    and cast in its order)."""
    df = spark.read.format(AVRO_FORMAT).load(path)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_store(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
               schema: T.StructType | None = None, predicate: Column | None = None
               ) -> DataFrame:
    """A collection or table of any store: declared schema only, when given,
    and the predicate applied (pushed down where the source supports it)."""
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    if schema is not None:
        df = df.select(*schema.fieldNames())
    return df.filter(predicate) if predicate is not None else df


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict[str, str],
              partition_column: str | None = None, lower: int | None = None,
              upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """A JDBC table, read in parallel ranges of ``partition_column`` when given."""
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str],
               mode: str = "append") -> None:
    """Write rows to a JDBC table.  Each partition commits on its own, so a
    failed job can leave a partial append; overwrite for re-runnable loads."""
    df.write.jdbc(url, table, mode=mode, properties=properties)


def preview(stream: DataFrame, name: str, rows: int = 20, trigger: dict | None = None):
    """Start a console preview of a stream: the driver prints at most ``rows``
    rows of each micro-batch, so a large stream is never gathered there.  For
    inspection only; nothing is checkpointed."""
    writer = (stream.writeStream.format("console").queryName(name).outputMode("append")
              .option("numRows", str(rows)).option("truncate", "false"))
    return writer.trigger(**(trigger or {"availableNow": True})).start()
