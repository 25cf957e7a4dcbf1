"""Fleet activity and delivery audits over parsed telemetry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions.geo import strictly_inside
from curbwatch.functions.timeparts import parse_event_time

URGENT_CODE = 100


def drone_activity_summary(parsed: DataFrame, urgent_codes=(URGENT_CODE,)) -> DataFrame:
    """Per drone: records, violations, urgent alerts, first and last receipt
    and active days.  Partial aggregation absorbs a drone that sends a large
    share of the traffic; the distinct-day count is planned as a two-level
    aggregate on (drone, day), which stays small."""
    return (parsed.filter(F.col("drone_id").isNotNull())
            .groupBy("drone_id")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("has_violation")).alias("violations"),
                 F.count_if(F.col("violation_code").isin(list(urgent_codes))).alias("alerts"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"),
                 F.count_distinct(F.to_date("received_at")).alias("active_days")))


def duplicate_delivery_audit(records: DataFrame) -> DataFrame:
    """At-least-once delivery per topic partition.

    deliveries: rows; records: distinct record ids; redelivered_records: ids
    seen more than once; payload_resends: distinct records with a value minus
    distinct values (copies a drone resent as new records)."""
    per_record = (records.groupBy("topic_partition", "record_id")
                  .agg(F.count(F.lit(1)).alias("copies"), F.first("value").alias("value")))
    per_partition = per_record.groupBy("topic_partition").agg(
        F.sum("copies").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("copies") > 1).alias("redelivered_records"),
        F.count("value").alias("with_value"))
    values = (per_record.filter(F.col("value").isNotNull())
              .groupBy("topic_partition", "value").agg(F.count(F.lit(1)).alias("ids"))
              .groupBy("topic_partition").agg(F.sum(F.col("ids") - 1).alias("payload_resends")))
    return (per_partition.join(values, "topic_partition", "left")
            .select("topic_partition", F.col("deliveries").cast("long"), "records",
                    "redelivered_records",
                    F.coalesce(F.col("payload_resends"), F.lit(0)).cast("long").alias("payload_resends")))


def approx_distinct_drones_daily(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct drones per UTC day of receipt."""
    return (parsed.filter(F.col("drone_id").isNotNull())
            .groupBy(F.to_date("received_at").alias("day"))
            .agg(F.approx_count_distinct("drone_id", rsd).alias("drones")))


LAG_QUANTILES = (0.5, 0.9, 0.99)


def delivery_lag_seconds(parsed: DataFrame) -> DataFrame:
    """Seconds from capture (payload date as UTC wall clock) to receipt."""
    ts = parse_event_time(F.col("date"))
    return (parsed.select("record_id", "drone_id", "received_at", ts.alias("event_ts"))
            .filter(F.col("event_ts").isNotNull())
            .withColumn("lag_seconds",
                        (F.unix_micros("received_at") - F.unix_micros("event_ts")) / F.lit(1e6)))


def approx_lag_quantiles(parsed: DataFrame, qs=LAG_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of delivery lag (rank error at most 1/accuracy)."""
    lag = delivery_lag_seconds(parsed)
    arr = lag.agg(F.percentile_approx("lag_seconds", list(qs), accuracy).alias("v"))
    return arr.select(F.posexplode("v").alias("i", "lag_seconds")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        "lag_seconds")


CELLS_PER_DEGREE = 200


def patrol_gaps(parsed: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE) -> DataFrame:
    """How long each grid cell went without a drone, heartbeats included.

    The period runs from the first to the last time of all messages inside the
    service envelope; the time before a cell's first message and after its last
    count as gaps.  Of equally long gaps the earliest is given.  Days of a cell are
    summed up first, so a very busy cell is shared by many tasks."""
    seconds = F.unix_seconds("event_ts")
    seen = (parsed.select(parse_event_time(F.col("date")).alias("event_ts"), "latitude", "longitude")
            .filter(F.col("event_ts").isNotNull() & strictly_inside(F.col("longitude"), F.col("latitude"))))
    cell = ["cell_lat", "cell_lon"]
    moments = (seen.select(*[F.floor(F.col(c) * F.lit(float(cells_per_degree))).cast("int").alias(name) for c, name in zip(("latitude", "longitude"), cell)],
                           F.to_date("event_ts").alias("day"), seconds.alias("at"))
               .groupBy(*cell, "day", "at").agg(F.count(F.lit(1)).alias("n")))

    def gap(start: Column, end: Column) -> Column:
        return F.struct((end - start).alias("seconds"), (-start).alias("before"))  # the greatest is the longest, then the earliest

    within = Window.partitionBy(*cell, "day").orderBy("at")
    days = (moments.withColumn("gap", gap(F.lag("at", 1).over(within), F.col("at"))).groupBy(*cell, "day")
            .agg(F.sum("n").alias("n"), F.min("at").alias("first"), F.max("at").alias("last"), F.max(F.when(F.col("gap.seconds").isNotNull(), F.col("gap"))).alias("gap"))
            .checkpoint())
    start, end = days.agg(F.min("first"), F.max("last")).first()
    between = Window.partitionBy(*cell).orderBy("day")
    whole = days.withColumn("idle", gap(F.coalesce(F.lag("last").over(between), F.lit(start).cast("long")), F.col("first")))
    cells = whole.groupBy(*cell).agg(F.sum("n").alias("messages"), F.max("last").alias("last"), F.max("gap").alias("gap"), F.max("idle").alias("idle"))
    longest = F.greatest("gap", "idle", gap(F.col("last"), F.lit(end).cast("long")))
    return cells.select(*cell, "messages", F.timestamp_seconds("last").alias("last_seen"), longest.alias("longest")).select(
        *cell, "messages", "last_seen", F.col("longest.seconds").alias("longest_gap_seconds"), F.timestamp_seconds(-F.col("longest.before")).alias("gap_start"))
