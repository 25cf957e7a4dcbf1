"""Aggregates over the telemetry stream: hourly code counts, drone patrol
sessions and the fleet's last positions.

Hours and sessions are written when they close.  Those still open are carried from
batch to batch beside the query's state.  A record that comes later still counts:
what it adds is written too, and adds up with the rest when the table is read."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.operators import messages
from curbwatch.sources import versions
from curbwatch.streaming.common import idempotent_batch_write, once, record_stream, run, stored

# A window or session is closed once a record received so long after its end has been read.
CLOSING_ALLOWANCE = "INTERVAL 10 MINUTES"
SESSION_GAP = "INTERVAL 30 MINUTES"

COUNTS = "window_start timestamp, violation_code int, n long, newest timestamp"
SESSION_PIECES = "drone_id string, first timestamp, last timestamp, records long, violations long, newest timestamp"
FLEET = "drone_id string, record_id long, received_at timestamp, date string, latitude double, longitude double"


def parsed_stream(spark: SparkSession, source: str | DataFrame, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed records in the order read, copies included."""
    return messages.decode_records(record_stream(spark, source, max_files_per_trigger)).filter(F.col("reason").isNull())


def _open(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/open"


def _write_closing(pieces: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame], end: Column, key: str,
                   schema: str, sink: str, checkpoint: str) -> Callable[[DataFrame, int], None]:
    """A batch writer: merges the `pieces` of new records with those still open,
    writes what has closed to `sink` and carries the rest on.

    Records without a `key` only move the clock.  The piece that holds the newest
    record is always open, so the clock is carried with it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        held = versions.read(batch.sparkSession, _open(checkpoint), schema, batch_id - 1)
        rows = merge(held.unionByName(pieces(batch))).persist()
        closed = F.coalesce(end + F.expr(CLOSING_ALLOWANCE) <= F.lit(rows.agg(F.max("newest")).first()[0]), F.lit(False))
        idempotent_batch_write(rows.filter(closed & F.col(key).isNotNull()), sink, batch_id)
        versions.replace(rows.filter(~closed), _open(checkpoint), batch_id)
        rows.unpersist()
    return write


def _written(spark: SparkSession, sink: str, checkpoint: str, schema: str, key: str, closed_only: bool) -> DataFrame:
    rows = stored(spark, sink, schema).drop("batch_id")
    return rows if closed_only else rows.unionByName(versions.read(spark, _open(checkpoint), schema).filter(F.col(key).isNotNull()))


HOUR_END = "window_start + INTERVAL 1 HOUR"


def _counts_of(records: DataFrame) -> DataFrame:
    return records.groupBy(F.date_trunc("hour", "received_at").alias("window_start"), "violation_code").agg(
        F.count(F.lit(1)).alias("n"), F.max("received_at").alias("newest"))


def _add_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "violation_code").agg(F.sum("n").alias("n"), F.max("newest").alias("newest"))


def stream_violation_counts_hourly(spark: SparkSession, source: str | DataFrame, counts: str, checkpoint: str,
                                   trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Records per violation code in each UTC hour of receipt, written once the hour
    closes; read with `hourly_counts`."""
    records = parsed_stream(spark, source, max_files_per_trigger).select("record_id", "received_at", "violation_code")
    stored(spark, counts, COUNTS)
    write = _write_closing(_counts_of, _add_counts, F.expr(HOUR_END), "violation_code", COUNTS, counts, checkpoint)
    return run(once(records).writeStream.foreachBatch(write), checkpoint, trigger)


def hourly_counts(spark: SparkSession, counts: str, checkpoint: str, closed_only: bool = False) -> DataFrame:
    """One row per hour and code with everything read so far, or only the hours that have closed."""
    rows = _add_counts(_written(spark, counts, checkpoint, COUNTS, "violation_code", closed_only))
    return rows.select("window_start", F.expr(HOUR_END).alias("window_end"), "violation_code", "n")


def merge_sessions(pieces: DataFrame) -> DataFrame:
    """Join pieces of sessions (first and last record, counts) of a drone that lie
    less than the session gap apart.  A piece has no such gap inside, so pieces of
    any records in any order give the sessions of them all."""
    earlier = Window.partitionBy("drone_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy("drone_id").orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)
    starts = F.coalesce(F.col("first") >= F.max("last").over(earlier) + F.expr(SESSION_GAP), F.lit(True))
    return (pieces.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(upto))
            .groupBy("drone_id", "session")
            .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("records").alias("records"),
                 F.sum("violations").alias("violations"), F.max("newest").alias("newest")).drop("session"))


def session_pieces(records: DataFrame) -> DataFrame:
    """Pieces of sessions from records.  Records of one drone are first summed by
    five-minute slot, which the gap can't split, so a busy drone is a few rows."""
    slots = records.groupBy("drone_id", F.window("received_at", "5 minutes").alias("slot")).agg(
        F.min("received_at").alias("first"), F.max("received_at").alias("last"), F.count(F.lit(1)).alias("records"),
        F.count_if("has_violation").alias("violations"), F.max("received_at").alias("newest"))
    return merge_sessions(slots.drop("slot"))


SESSION_END = f"last + {SESSION_GAP}"


def stream_drone_sessions(spark: SparkSession, source: str | DataFrame, sessions: str, checkpoint: str,
                          trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Patrol sessions per drone, written once they close: records less than 30
    minutes apart belong together; read with `drone_sessions`."""
    records = parsed_stream(spark, source, max_files_per_trigger).select("record_id", "received_at", "drone_id", "has_violation")
    stored(spark, sessions, SESSION_PIECES)
    write = _write_closing(session_pieces, merge_sessions, F.expr(SESSION_END), "drone_id", SESSION_PIECES, sessions, checkpoint)
    return run(once(records).writeStream.foreachBatch(write), checkpoint, trigger)


def drone_sessions(spark: SparkSession, sessions: str, checkpoint: str, closed_only: bool = False) -> DataFrame:
    """Every session with everything read so far, or only those that have closed.
    Late records that lengthen or join written sessions replace them here."""
    rows = merge_sessions(_written(spark, sessions, checkpoint, SESSION_PIECES, "drone_id", closed_only))
    return rows.select("drone_id", F.col("first").alias("session_start"), F.expr(SESSION_END).alias("session_end"), "records", "violations")


def latest_positions(parsed: DataFrame) -> DataFrame:
    """Per drone, the record with the greatest receipt time (then record id)."""
    p = F.max(F.struct("received_at", "record_id", "date", "latitude", "longitude")).alias("p")
    return (parsed.filter(F.col("drone_id").isNotNull() & F.col("latitude").isNotNull()
                          & F.col("longitude").isNotNull())
            .groupBy("drone_id").agg(p)
            .select("drone_id", "p.record_id", "p.received_at", "p.date", "p.latitude", "p.longitude"))


def fleet_last_position(spark: SparkSession, source: str | DataFrame, table: str, checkpoint: str,
                        trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Keep a table keyed by drone with its latest known position.

    The latest positions are an aggregate in the state store, one row per drone.
    Each micro-batch replaces the table; readers keep the last version until the
    new one is complete."""
    latest = latest_positions(parsed_stream(spark, source, max_files_per_trigger))

    def write(fleet: DataFrame, batch_id: int) -> None:
        versions.replace(fleet, table, batch_id)

    return run(latest.writeStream.outputMode("complete").foreachBatch(write), checkpoint, trigger)


def current_fleet(spark: SparkSession, table: str) -> DataFrame:
    """The latest position of every drone heard so far."""
    return versions.read(spark, table, FLEET)
