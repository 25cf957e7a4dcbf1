"""Urgent alerts as streams: the outbox, the one-per-millisecond queue rule
and the operators' inbox."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from curbwatch.functions.payload import epoch_millis_text
from curbwatch.operators import alerts as ops
from curbwatch.operators import messages
from curbwatch.streaming.common import first_of_each, idempotent_batch_write, record_stream, run, stored

INBOX_REFRESH = {"processingTime": "10 seconds"}

OUTBOX_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("dedup_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def envelope_stream(spark: SparkSession, source: str | DataFrame, codes=ops.URGENT_CODES) -> DataFrame:
    """Queue envelopes of urgent records, one per record as it arrives."""
    d = messages.decode_records(record_stream(spark, source))
    urgent = d.filter(F.col("reason").isNull() & F.col("violation_code").isin(list(codes)))
    ms = epoch_millis_text(F.col("received_at"))
    return urgent.select("record_id", ms.alias("group_id"), ms.alias("dedup_id"),
                         F.col("payload").alias("body"), "received_at")


def _send(rows: DataFrame, sink: str, schema: T.StructType, checkpoint: str, trigger: dict | None):
    stored(rows.sparkSession, sink, schema)

    def write(batch: DataFrame, batch_id: int) -> None:
        idempotent_batch_write(batch.select(*schema.names), sink, batch_id)

    return run(rows.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger)


def stream_alerts(spark: SparkSession, source: str | DataFrame, outbox: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Route urgent records to the alert outbox: one alert per millisecond id and
    body.  Repeats are suppressed and late alerts sent, however long ago the first was."""
    envelopes = envelope_stream(spark, record_stream(spark, source, max_files_per_trigger))
    return _send(first_of_each(envelopes, ["dedup_id", "body"], ["read_at", "record_id"]), outbox, OUTBOX_SCHEMA, checkpoint, trigger)


DEDUP_OUT = T.StructType([
    T.StructField("dedup_id", T.StringType()),
    T.StructField("record_id", T.LongType()),
    T.StructField("group_id", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
])


def stream_dedupe_alerts(spark: SparkSession, source: str | DataFrame, sink: str, checkpoint: str,
                         trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """The original queue rule: one alert per millisecond id, whatever its body.

    It is the one with the smallest record id; if that arrives after others of its
    millisecond, it replaces them (see `alerts_by_millisecond`)."""
    envelopes = envelope_stream(spark, record_stream(spark, source, max_files_per_trigger))
    return _send(first_of_each(envelopes, ["dedup_id"], ["record_id"]), sink, DEDUP_OUT, checkpoint, trigger)


def alerts_by_millisecond(spark: SparkSession, sink: str) -> DataFrame:
    """The alerts that `stream_dedupe_alerts` wrote, one for each id."""
    rows = stored(spark, sink, DEDUP_OUT)
    return rows.groupBy("dedup_id").agg(F.min_by(F.struct(*DEDUP_OUT.names), "record_id").alias("row")).select("row.*")


INBOX = T.StructType([T.StructField("body", T.StringType()), T.StructField("received_at", T.TimestampType())])


def stream_alert_inbox(spark: SparkSession, outbox: str, inbox: str, checkpoint: str,
                       trigger: dict | None = None):
    """Keep the inbox table of alert bodies with their first arrival.

    Reads the outbox as a stream (the checkpoint acknowledges what was read,
    so no alert is read twice and a restart resumes after the last
    acknowledged one).  Each refresh appends the bodies that are new or arrived
    earlier than known.  Dismissals are applied when the inbox is read
    (`open_alerts`), so they stay permanent."""
    stored(spark, outbox, OUTBOX_SCHEMA)
    alerts = spark.readStream.schema(T.StructType([*OUTBOX_SCHEMA.fields, T.StructField("batch_id", T.LongType())])).parquet(outbox)
    return _send(first_of_each(alerts.select(*INBOX.names), ["body"], ["received_at"]), inbox, INBOX, checkpoint, trigger or INBOX_REFRESH)


def open_alerts(spark: SparkSession, inbox: str, dismissals: DataFrame) -> DataFrame:
    """The open inbox: bodies with their first arrival minus every body ever dismissed."""
    held = stored(spark, inbox, INBOX).groupBy("body").agg(F.min("received_at").alias("first_seen"))
    return held.join(ops.dismissed_bodies(dismissals), "body", "left_anti")
