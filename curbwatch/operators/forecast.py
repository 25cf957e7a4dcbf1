"""Hourly violation volume forecast by hour-of-week seasonal averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168


def hour_of_week(ts: F.Column) -> F.Column:
    """0 for Monday 00:00 to 167 for Sunday 23:00."""
    return (F.weekday(ts) * 24 + F.hour(ts)).cast("int")


def hourly_counts(events: DataFrame, ts: str = "event_ts") -> DataFrame:
    """(source, hour_start, n) of the rows of `events`."""
    return (events.filter(F.col(ts).isNotNull())
            .groupBy("source", F.date_trunc("hour", F.col(ts)).alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n")))


def forecast_week(counts: DataFrame, anchors: DataFrame, weeks: int | None = None) -> DataFrame:
    """Forecast the 168 hours after each source's anchor hour.

    The forecast of an hour is the mean count of the same hour of the week from
    the source's first hour up to the anchor, or over the last `weeks` weeks if
    given; hours without rows count 0.  `anchors` holds (source, anchor_hour),
    one row per source."""
    hours_back = F.timestamp_diff("HOUR", F.col("hour_start"), F.col("anchor_hour"))
    past = counts.join(F.broadcast(anchors), "source").withColumn("hours_back", hours_back).where("hour_start <= anchor_hour")
    if weeks is not None:
        past = past.where(F.col("hours_back") < weeks * HOURS_PER_WEEK)
    sums = (past.groupBy("source", (HOURS_PER_WEEK - F.col("hours_back") % HOURS_PER_WEEK).alias("hours_ahead"))
            .agg(F.sum("n").alias("n")))
    oldest = F.max("hours_back") if weeks is None else F.lit(weeks * HOURS_PER_WEEK - 1)
    spans = past.groupBy("source").agg(oldest.alias("oldest"))
    future = anchors.select("source", "anchor_hour", F.explode(F.sequence(F.lit(1), F.lit(HOURS_PER_WEEK))).alias("hours_ahead"))
    # How often the hour of the week occurs between the oldest hour and the anchor.
    times = F.floor((F.col("oldest") + F.col("hours_ahead")) / HOURS_PER_WEEK)
    hour_start = F.timestamp_add("HOUR", F.col("hours_ahead"), F.col("anchor_hour"))
    return (future.join(sums, ["source", "hours_ahead"], "left").join(spans, "source", "left")
            .withColumn("hour_start", hour_start)
            .select("source", "hour_start", hour_of_week(F.col("hour_start")).alias("hour_of_week"),
                    F.coalesce(F.try_divide(F.col("n"), times), F.lit(0.0)).alias("forecast")))


def anchor_hours(counts: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per source, the hour the forecast starts after: its latest hour with rows
    that is not later than its newest delivery.  Data can't be younger than its
    delivery, so typo dates in the future don't count.  `delivered` holds
    (source, delivery_hour), one row per source."""
    return (counts.join(F.broadcast(delivered), "source").where("hour_start <= delivery_hour")
            .groupBy("source").agg(F.max("hour_start").alias("anchor_hour")))
