"""Batch jobs over urgent alerts.  The streaming jobs in
`curbwatch.streaming.alerts` produce the same rows continuously."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import alerts as ops
from curbwatch.plans.telemetry import records
from curbwatch.sources.tables import read_table


def envelopes(spark: SparkSession, base: str) -> DataFrame:
    return ops.alert_envelopes(records(spark, base))


def alert_rows(spark: SparkSession, base: str) -> DataFrame:
    """The alert outbox: one row per (dedup_id, body)."""
    return ops.distinct_alerts(envelopes(spark, base))


def dismissals(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "alert_dismissals")


def filter_alerts(spark: SparkSession, base: str) -> DataFrame:
    return ops.filter_alerts(records(spark, base))


def alert_envelopes(spark: SparkSession, base: str) -> DataFrame:
    return envelopes(spark, base)


def alert_details(spark: SparkSession, base: str) -> DataFrame:
    return ops.alert_details(alert_rows(spark, base))


def dismiss_alerts(spark: SparkSession, base: str) -> DataFrame:
    return ops.dismiss_alerts(alert_rows(spark, base), dismissals(spark, base))


def open_inbox(spark: SparkSession, base: str) -> DataFrame:
    return ops.open_inbox(alert_rows(spark, base), dismissals(spark, base))


def next_alerts(spark: SparkSession, base: str) -> DataFrame:
    return ops.next_alerts(open_inbox(spark, base))


def alert_response_times(spark: SparkSession, base: str) -> DataFrame:
    return ops.alert_response_times(alert_rows(spark, base), dismissals(spark, base))


def alerts_per_drone_day(spark: SparkSession, base: str) -> DataFrame:
    return ops.alerts_per_drone_day(alert_rows(spark, base))


def alert_backlog_daily(spark: SparkSession, base: str) -> DataFrame:
    """How the operators' backlog of open urgent alerts moves day by day."""
    return ops.alert_backlog_daily(alert_rows(spark, base), dismissals(spark, base))


def stale_open_alerts(spark: SparkSession, base: str, hours: float = 24.0) -> DataFrame:
    """Open alerts older than `hours` as of the latest receipt time in the log."""
    from pyspark.sql import functions as F
    now = records(spark, base).select(F.max("received_at")).scalar()
    return ops.stale_open_alerts(alert_rows(spark, base), dismissals(spark, base), now, hours)
