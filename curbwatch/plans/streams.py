"""Bounded runs of the streaming jobs over the telemetry log.

Each job runs with an available-now trigger into a fresh folder under the
shared folder (its own checkpoint and sinks) and returns what it stored.
The same functions in `curbwatch.streaming` run continuously with a
processing-time trigger in production."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from curbwatch.session import run_dir, use_utc
from curbwatch.sources.tables import read_table, table_path
from curbwatch.streaming import alerts, ingest, windows
from curbwatch.streaming.common import message_stream, stored


def message_log(base: str) -> str:
    """Path pattern of the telemetry log for a file stream (a single file or a folder)."""
    return table_path(base, "drone_messages") + "*"


def log_stream(spark: SparkSession, base: str) -> DataFrame:
    """The telemetry log as a record stream."""
    return message_stream(spark, message_log(base))


def _prepare(spark: SparkSession, job: str) -> str:
    use_utc(spark)
    return run_dir(spark, job)


@contextmanager
def state_partitions(spark: SparkSession, n: int | None = None):
    """Start new streaming queries with `n` shuffle (and state) partitions,
    by default two per core.  A query keeps the partitioning of its state
    for life, so this only matters when it first starts; the session's
    setting is restored afterwards."""
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n or 2 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_message_stream(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "read_message_stream")
    with state_partitions(spark):
        ingest.read_message_stream(spark, log_stream(spark, base), f"{d}/records", f"{d}/checkpoint")
    return stored(spark, f"{d}/records", ingest.RECORDS).drop("batch_id")


def stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "stream_ingest")
    with state_partitions(spark):
        ingest.stream_ingest(spark, log_stream(spark, base), f"{d}/lake", f"{d}/quarantine", f"{d}/checkpoint")
    return spark.read.schema(f"{ingest.FLAT}, batch_id long").parquet(f"{d}/lake").select(
        "drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude",
        "year", "month", "day", "hour")


def write_split_tables(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "write_split_tables")
    with state_partitions(spark):
        ingest.write_split_tables(spark, log_stream(spark, base), f"{d}/positions", f"{d}/violations",
                                  f"{d}/checkpoint")
    return stored(spark, f"{d}/violations", ingest.VIOLATIONS).select("record_id", "violation_id", "image_id",
                                                        "violation_code")


def stream_late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "stream_late_arrivals")
    with state_partitions(spark):
        ingest.stream_late_arrivals(spark, log_stream(spark, base), f"{d}/late", f"{d}/checkpoint")
    return stored(spark, f"{d}/late", ingest.LATE).drop("batch_id")


def stream_alerts(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "stream_alerts")
    with state_partitions(spark):
        alerts.stream_alerts(spark, log_stream(spark, base), f"{d}/outbox", f"{d}/checkpoint")
    return stored(spark, f"{d}/outbox", alerts.OUTBOX_SCHEMA).drop("batch_id")


def stream_dedupe_alerts(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "stream_dedupe_alerts")
    with state_partitions(spark):
        alerts.stream_dedupe_alerts(spark, log_stream(spark, base), f"{d}/alerts", f"{d}/checkpoint")
    return alerts.alerts_by_millisecond(spark, f"{d}/alerts")


def stream_alert_inbox(spark: SparkSession, base: str) -> DataFrame:
    """Outbox stream, then the inbox stream reading it; returns the open inbox."""
    d = _prepare(spark, "stream_alert_inbox")
    with state_partitions(spark):
        alerts.stream_alerts(spark, log_stream(spark, base), f"{d}/outbox", f"{d}/outbox-checkpoint")
        alerts.stream_alert_inbox(spark, f"{d}/outbox", f"{d}/inbox", f"{d}/inbox-checkpoint",
                                  trigger={"availableNow": True})
    return alerts.open_alerts(spark, f"{d}/inbox", read_table(spark, base, "alert_dismissals"))


def stream_violation_counts_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Counts of all hours, those still open at the end of the log included."""
    d = _prepare(spark, "stream_violation_counts_hourly")
    with state_partitions(spark):
        windows.stream_violation_counts_hourly(spark, log_stream(spark, base), f"{d}/counts", f"{d}/checkpoint")
    return windows.hourly_counts(spark, f"{d}/counts", f"{d}/checkpoint")


def stream_drone_sessions(spark: SparkSession, base: str) -> DataFrame:
    """All sessions, those still open at the end of the log included."""
    d = _prepare(spark, "stream_drone_sessions")
    with state_partitions(spark):
        windows.stream_drone_sessions(spark, log_stream(spark, base), f"{d}/sessions", f"{d}/checkpoint")
    return windows.drone_sessions(spark, f"{d}/sessions", f"{d}/checkpoint")


def fleet_last_position(spark: SparkSession, base: str) -> DataFrame:
    d = _prepare(spark, "fleet_last_position")
    with state_partitions(spark):
        windows.fleet_last_position(spark, log_stream(spark, base), f"{d}/fleet", f"{d}/checkpoint")
    return windows.current_fleet(spark, f"{d}/fleet").select(
        "drone_id", "record_id", "received_at", "date", "latitude", "longitude")
