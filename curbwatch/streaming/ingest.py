"""Telemetry log to the drone lake, the quarantine and the split tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators import messages
from curbwatch.operators.activity import delivery_lag_seconds
from curbwatch.streaming.common import idempotent_batch_write, once, record_stream, run, stored

LAKE_PARTITIONS = ["year", "month", "day", "hour"]


def receipt_hour_parts(df: DataFrame) -> DataFrame:
    t = F.col("received_at")
    return (df.withColumn("year", F.year(t)).withColumn("month", F.month(t))
            .withColumn("day", F.dayofmonth(t)).withColumn("hour", F.hour(t)))


RECORDS = "record_id long, topic_partition int, received_at timestamp, value binary"
LATE = "record_id long, drone_id string, event_ts timestamp, received_at timestamp, lag_seconds double"
POSITIONS = "record_id long, drone_id string, violation_id string, date string, latitude double, longitude double"
VIOLATIONS = "record_id long, violation_id string, image_id string, violation_code int"
FLAT = ("record_id long, received_at timestamp, drone_id string, violation_id string, image_id string, violation_code int, "
        "date string, latitude double, longitude double, year int, month int, day int, hour int")


def read_message_stream(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Copy each distinct record once into `sink`, in whatever order they come."""
    records = record_stream(spark, source, max_files_per_trigger).select("record_id", "topic_partition", "received_at", "value")
    stored(spark, sink, RECORDS)

    def write(batch: DataFrame, batch_id: int) -> None:
        idempotent_batch_write(batch, sink, batch_id)

    return run(once(records).writeStream.foreachBatch(write), checkpoint, trigger)


def stream_ingest(spark: SparkSession, source: str | DataFrame, lake: str, quarantine: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Parse every distinct record once; parsed records become flat
    observations appended to `lake`, partitioned by the UTC year, month, day
    and hour of receipt; the others go to `quarantine` with their reason.
    Both writes are idempotent per micro-batch, and late records count."""
    decoded = messages.decode_records(record_stream(spark, source, max_files_per_trigger)).select(*messages.PARSED_COLUMNS, "reason")
    stored(spark, quarantine, "record_id long, received_at timestamp, reason string")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        flat = receipt_hour_parts(messages.flatten_messages(batch.filter(F.col("reason").isNull())))
        idempotent_batch_write(flat, lake, batch_id, LAKE_PARTITIONS, spread_by="record_id")
        idempotent_batch_write(batch.filter(F.col("reason").isNotNull())
                               .select("record_id", "received_at", "reason"), quarantine, batch_id)
        batch.unpersist()

    return run(once(decoded).writeStream.foreachBatch(write), checkpoint, trigger)


def write_split_tables(spark: SparkSession, source: str | DataFrame, positions: str, violations: str,
                       checkpoint: str, trigger: dict | None = None,
                       max_files_per_trigger: int | None = None):
    """Every parsed record to the positions table and every violation detail
    to the violations table; each micro-batch writes both exactly once."""
    parsed = messages.parsed_messages(record_stream(spark, source, max_files_per_trigger))
    stored(spark, positions, POSITIONS)
    stored(spark, violations, VIOLATIONS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        idempotent_batch_write(messages.split_positions(batch), positions, batch_id)
        idempotent_batch_write(messages.split_violations(batch), violations, batch_id)
        batch.unpersist()

    return run(once(parsed).writeStream.foreachBatch(write), checkpoint, trigger)


def stream_late_arrivals(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                         threshold_seconds: int = 3600, trigger: dict | None = None,
                         max_files_per_trigger: int | None = None):
    """Append to `sink` every record received more than `threshold_seconds`
    after its capture time (payload date read as UTC)."""
    parsed = messages.decode_records(record_stream(spark, source, max_files_per_trigger)).filter(F.col("reason").isNull())
    late = (delivery_lag_seconds(parsed).filter(F.col("lag_seconds") > threshold_seconds)
            .select("record_id", "drone_id", "event_ts", "received_at", "lag_seconds"))
    stored(spark, sink, LATE)

    def write(batch: DataFrame, batch_id: int) -> None:
        idempotent_batch_write(batch, sink, batch_id)

    return run(once(late).writeStream.foreachBatch(write), checkpoint, trigger)
