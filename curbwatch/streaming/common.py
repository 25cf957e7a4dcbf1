"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbwatch.schemas import RECORD

AVAILABLE_NOW = {"availableNow": True}


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The telemetry log as a stream of records with the declared schema.
    The file source records which files each micro-batch read in the
    checkpoint, so a restarted query resumes where it stopped."""
    reader = spark.readStream.schema(RECORD)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def record_stream(spark: SparkSession, source, max_files_per_trigger: int | None = None) -> DataFrame:
    """`source` as a record stream: a path is read with `message_stream`; a
    streaming DataFrame in the record layout (from Kafka, or spread over more
    partitions) is used as it is."""
    if isinstance(source, DataFrame):
        return source
    return message_stream(spark, source, max_files_per_trigger)


def stored(spark: SparkSession, path: str, schema: str | T.StructType) -> DataFrame:
    """A table that micro-batches write, read with its declared schema.  It is
    made first, empty, if no batch has written anything yet."""
    columns = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    empty = spark.createDataFrame([], T.StructType([*columns.fields, T.StructField("batch_id", T.LongType())]))
    empty.write.mode("ignore").partitionBy("batch_id").parquet(path)
    return spark.read.schema(empty.schema).parquet(path)


def once(records: DataFrame) -> DataFrame:
    """Each record once, however late it or a copy of it comes.

    The record ids seen are in Spark's state store, which the checkpoint covers.
    Without a watermark none is forgotten: a batch looks up only its own ids."""
    return records.dropDuplicates(["record_id"])


def first_of_each(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """For every value of `keys` the row that is least by `order`, given out in the
    batch that brings it.  `read_at`, the time of a row's batch, can be part of the
    order: where it comes first, later rows never replace earlier ones.

    The rows are an aggregate in the state store; write them in update mode."""
    others = [c for c in rows.columns if c not in (*keys, *order)]
    best = F.min(F.struct(*order, *[c for c in ("read_at",) if c not in order], *others)).alias("best")
    updated = rows.withColumn("read_at", F.current_timestamp()).groupBy(*keys).agg(best)
    return updated.where(F.col("best.read_at") == F.current_timestamp()).select(*[c if c in keys else f"best.{c}" for c in rows.columns])


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query with its checkpoint and trigger (by default: process what
    is available now, then stop)."""
    return writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW)).start()


def run(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start a query and wait for it when it is a bounded run."""
    q = start(writer, checkpoint, trigger)
    if (trigger or AVAILABLE_NOW).get("availableNow") or (trigger or {}).get("once"):
        q.awaitTermination()
    return q


def idempotent_batch_write(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None,
                           fmt: str = "parquet", spread_by: str | None = None) -> None:
    """Write one micro-batch so that a replay of the same batch id replaces
    its earlier output instead of adding to it: the batch id is the innermost
    partition and partitions are overwritten dynamically.

    With `partition_by`, rows are range-partitioned on the partition columns
    (then `spread_by`) first: each output partition gets a few files instead
    of one per task, while a partition holding most of the batch (one busy
    hour) is still split over many tasks."""
    if partition_by:
        keys = partition_by + ([spread_by] if spread_by else [])
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df = df.repartitionByRange(n, *keys)
    (df.withColumn("batch_id", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*((partition_by or []) + ["batch_id"]))
     .format(fmt).save(path))


def kafka_message_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                         starting_offsets: str = "earliest") -> DataFrame:
    """The telemetry topic read directly from Kafka, in the record layout.

    A record is identified by its partition and offset; `record_id` packs the
    two (offset in the high bits, partition in the low 10 bits) so jobs keyed
    by record id work unchanged.  Needs the Spark Kafka connector."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return raw.select((F.col("offset") * 1024 + F.col("partition")).alias("record_id"),
                      F.col("topic"), F.col("partition").alias("topic_partition"),
                      F.col("timestamp").alias("received_at"), F.col("value"))
