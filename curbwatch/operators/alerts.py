"""Urgent alerts: routing, queue envelopes, de-duplication and the operators' inbox.

An alert is a telemetry record whose payload parses and whose violation code
is urgent (100 by default).  Its body is the payload text exactly; group and
de-duplication ids are the record's receipt time in epoch milliseconds.
Bodies are compared as exact text everywhere.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions.payload import epoch_millis_text, parse_json_object
from curbwatch.operators.messages import parsed_messages, unique_records

URGENT_CODES = (100,)


def urgent_messages(records: DataFrame, codes=URGENT_CODES) -> DataFrame:
    """Parsed records with an urgent code, with their payload text, one per record."""
    p = parsed_messages(records, keep=["payload"])
    return unique_records(p.filter(F.col("violation_code").isin(list(codes))))


def filter_alerts(records: DataFrame, codes=URGENT_CODES) -> DataFrame:
    return urgent_messages(records, codes).select("record_id", "received_at", "drone_id",
                                                  "violation_id", "violation_code")


def envelopes_of(urgent: DataFrame) -> DataFrame:
    """Queue envelope of each urgent message: body and millisecond ids."""
    ms = epoch_millis_text(F.col("received_at"))
    return urgent.select("record_id", ms.alias("group_id"), ms.alias("dedup_id"),
                         F.col("payload").alias("body"), "received_at")


def alert_envelopes(records: DataFrame, codes=URGENT_CODES) -> DataFrame:
    return envelopes_of(urgent_messages(records, codes))


def distinct_alerts(envelopes: DataFrame) -> DataFrame:
    """One alert per (dedup_id, body): repeated deliveries of one body in one
    millisecond collapse; different bodies in one millisecond stay apart."""
    return (envelopes.groupBy("dedup_id", "body")
            .agg(F.min("group_id").alias("group_id"), F.min("received_at").alias("received_at"))
            .select("group_id", "dedup_id", "body", "received_at"))


def one_per_millisecond(envelopes: DataFrame) -> DataFrame:
    """The original queue rule: one alert per de-duplication id, the envelope
    with the smallest record id; other bodies of that millisecond are dropped."""
    best = F.min_by(F.struct("record_id", "group_id", "body", "received_at"), F.col("record_id"))
    return (envelopes.groupBy("dedup_id").agg(best.alias("e"))
            .select("dedup_id", "e.record_id", "e.group_id", "e.body", "e.received_at"))


def dismissed_bodies(dismissals: DataFrame) -> DataFrame:
    """Distinct dismissed bodies; several dismissals of one body act as one."""
    return dismissals.select("body").filter(F.col("body").isNotNull()).distinct()


def dismiss_alerts(alerts: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Alerts whose body no operator has dismissed (exact text)."""
    return (alerts.join(dismissed_bodies(dismissals), "body", "left_anti")
            .select("dedup_id", "body", "received_at"))


def first_seen(alerts: DataFrame) -> DataFrame:
    return alerts.groupBy("body").agg(F.min("received_at").alias("first_seen"))


def merge_alert_inbox(held: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct union of bodies keeping the earliest first_seen.

    Idempotent and order-free: merging a batch twice, or batches in any order,
    gives the same inbox."""
    return (held.select("body", "first_seen").unionByName(new.select("body", "first_seen"))
            .groupBy("body").agg(F.min("first_seen").alias("first_seen")))


def open_inbox(alerts: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Every distinct alert body minus bodies ever dismissed, with first_seen."""
    return first_seen(alerts).join(dismissed_bodies(dismissals), "body", "left_anti")


def next_alerts(inbox: DataFrame, k: int = 10) -> DataFrame:
    """The k open alerts with the smallest first_seen (ties: body byte order).

    A top-k: each partition keeps its k best rows before the final merge, so
    only k rows per partition move; the numbering window sees k rows."""
    top = inbox.orderBy(F.col("first_seen").asc(), F.col("body").asc()).limit(k)
    w = Window.orderBy(F.col("first_seen").asc(), F.col("body").asc())
    return top.select(F.row_number().over(w).cast("int").alias("position"), "body", "first_seen")


def alert_response_times(alerts: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Time from each dismissed alert's first arrival to its first dismissal."""
    d = (dismissals.groupBy("body")
         .agg(F.min("dismissed_at").alias("first_dismissed"), F.count(F.lit(1)).alias("dismissals")))
    j = first_seen(alerts).join(d, "body")
    secs = (F.unix_micros("first_dismissed") - F.unix_micros("first_seen")) / F.lit(1e6)
    return j.select("body", "first_seen", "first_dismissed", secs.alias("response_seconds"),
                    "dismissals")


def with_body_fields(df: DataFrame) -> DataFrame:
    """Parse each body once: drone id, date, latitude and longitude."""
    _, msg = parse_json_object(F.col("body"))
    return (df.withColumn("_m", msg)
            .withColumn("drone_id", F.col("_m.DroneId"))
            .withColumn("_date", F.col("_m.date"))
            .withColumn("latitude", F.col("_m.latitude"))
            .withColumn("longitude", F.col("_m.longitude"))
            .drop("_m"))


def alert_details(alerts: DataFrame) -> DataFrame:
    """Drone, day, time of day and location of each distinct alert body."""
    bodies = with_body_fields(alerts.select("body").distinct())
    return bodies.select("body", "drone_id",
                         F.substring("_date", 1, 10).alias("day"),
                         F.substring("_date", 12, 8).alias("time"),
                         "latitude", "longitude")


def alerts_per_drone_day(alerts: DataFrame) -> DataFrame:
    """Distinct alert bodies per drone and UTC day of receipt."""
    a = with_body_fields(alerts.select("body", "received_at"))
    return (a.groupBy("drone_id", F.to_date("received_at").alias("day"))
            .agg(F.count_distinct("body").alias("alerts")))


def alert_backlog_daily(alerts: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Per UTC day: alerts opened (first arrival), alerts closed (first
    dismissal after arrival) and alerts still open at the end of the day.

    An alert is open from its first arrival until its first dismissal; one
    dismissed before it ever arrived never opens.  Daily opened and closed
    counts are aggregated first; the running total runs over the day grid,
    one row per day of the span, which grows with time and not with data."""
    d = dismissals.groupBy("body").agg(F.min("dismissed_at").alias("closed_at"))
    spans = (first_seen(alerts).join(d, "body", "left")
             .filter(F.col("closed_at").isNull() | (F.col("closed_at") > F.col("first_seen"))))
    opened = spans.groupBy(F.to_date("first_seen").alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    closed = (spans.filter(F.col("closed_at").isNotNull())
              .groupBy(F.to_date("closed_at").alias("day")).agg(F.count(F.lit(1)).alias("closed")))
    events = opened.join(closed, "day", "full_outer")
    days = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi")) \
        .select(F.explode(F.sequence("lo", "hi")).alias("day"))
    daily = (days.join(events, "day", "left")
             .select("day", F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                     F.coalesce("closed", F.lit(0)).cast("long").alias("closed")))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("open_at_end", F.sum(F.col("opened") - F.col("closed")).over(running).cast("long"))


def stale_open_alerts(alerts: DataFrame, dismissals: DataFrame, as_of, hours: float = 24.0) -> DataFrame:
    """Open alerts that have waited longer than `hours` at time `as_of` (a
    timestamp column or literal), longest wait first, with the drone that
    raised them."""
    waited = (F.unix_micros(as_of) - F.unix_micros("first_seen")) / F.lit(3.6e9)
    stale = (open_inbox(alerts, dismissals).withColumn("waited_hours", waited)
             .filter(F.col("waited_hours") > hours))
    return (with_body_fields(stale).select("body", "drone_id", "first_seen", "waited_hours")
            .orderBy(F.col("waited_hours").desc(), F.col("body").asc()))
