"""Batch jobs over the telemetry message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators import activity, distribution, messages, revisions
from curbwatch.session import run_dir, shared_dir, use_utc
from curbwatch.sources.tables import read_table, store


def records(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "drone_messages", parallel=True)


def parsed(spark: SparkSession, base: str) -> DataFrame:
    return messages.parse_messages(records(spark, base))


def strip_payload_prefix(spark: SparkSession, base: str) -> DataFrame:
    return messages.strip_payload_prefix(records(spark, base))


def parse_messages(spark: SparkSession, base: str) -> DataFrame:
    return parsed(spark, base)


def message_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Store the records that do not parse in a quarantine table of this run and
    return its rows."""
    return store(messages.message_rejects(records(spark, base)), f"{run_dir(spark, 'message_rejects')}/quarantine")


def flatten_messages(spark: SparkSession, base: str) -> DataFrame:
    return messages.flatten_messages(parsed(spark, base))


def recover_event_times(spark: SparkSession, base: str) -> DataFrame:
    return messages.recover_event_times(parsed(spark, base))


def split_positions(spark: SparkSession, base: str) -> DataFrame:
    return messages.split_positions(parsed(spark, base))


def split_violations(spark: SparkSession, base: str) -> DataFrame:
    return messages.split_violations(parsed(spark, base))


def encode_delimited(spark: SparkSession, base: str) -> DataFrame:
    return messages.encode_delimited(messages.flatten_messages(parsed(spark, base)))


def drone_activity_summary(spark: SparkSession, base: str) -> DataFrame:
    return activity.drone_activity_summary(parsed(spark, base))


def patrol_gaps(spark: SparkSession, base: str) -> DataFrame:
    """How long each part of the city went without a drone passing."""
    shared_dir(spark)
    return activity.patrol_gaps(parsed(spark, base))


def daily_report_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Every published version of the daily violation counts: the log's history at
    once, then its last date of receipt as a nightly run adds it."""
    log, path = records(spark, base), f"{run_dir(spark, 'daily_report_revisions')}/reports"
    last = F.lit(log.agg(F.to_date(F.max("received_at"))).first()[0]).cast("timestamp")
    for dates in (F.col("received_at") < last, F.col("received_at") >= last):
        revisions.add_revisions(messages.parse_messages(log.filter(dates)), path)
    return revisions.read_revisions(spark, path)


def duplicate_delivery_audit(spark: SparkSession, base: str) -> DataFrame:
    return activity.duplicate_delivery_audit(records(spark, base))


def approx_distinct_drones_daily(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_distinct_drones_daily(parsed(spark, base))


def approx_lag_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return activity.approx_lag_quantiles(parsed(spark, base))


def weighted_assign(spark: SparkSession, base: str) -> DataFrame:
    """A repeatable code per distinct record, drawn by the code weights."""
    ids = records(spark, base).select("record_id").distinct()
    return distribution.weighted_assign(ids, read_table(spark, base, "violation_codes"))


def ingest_reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """What upstream sends that cannot be loaded, per source and reason."""
    from curbwatch.operators import quality
    from curbwatch.operators import tickets as ticket_ops
    raw = ticket_ops.read_raw_tickets(read_table(spark, base, "ticket_exports"))
    return quality.ingest_reject_summary(messages.message_rejects(records(spark, base)),
                                         ticket_ops.validate_tickets(raw))
