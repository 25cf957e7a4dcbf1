"""Where enforcement falls short: violations that drones saw near each precinct
station against the tickets issued there.

Violations are counted per point before the nearest station is looked up, so the
many on one point cost one search."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions import tickets as tf
from curbwatch.functions.geo import great_circle_m, strictly_inside
from curbwatch.operators.joins import broadcast_if_small
from curbwatch.operators.tickets import with_validation

# Stations are compared one by one, as an array beside every point.
MAX_STATIONS = 1_000


def stations(precincts: DataFrame) -> DataFrame:
    """One row per distinct point: `station`, the least precinct number there."""
    return precincts.groupBy("latitude", "longitude").agg(F.min("precinct").alias("station"))


def nearest_station(latitude: Column, longitude: Column, precincts: DataFrame) -> Column:
    """The station nearest along a great circle, to the micrometre; of equally near
    ones the smallest.  Null without stations or without a point."""
    points = stations(precincts).limit(MAX_STATIONS + 1).collect()
    if len(points) > MAX_STATIONS:
        raise ValueError(f"more than {MAX_STATIONS} stations")
    if not points:
        return F.lit(None).cast("int")
    every = F.array(*[F.struct(*[F.lit(p[c]).alias(c) for c in ("station", "latitude", "longitude")]) for p in points])
    metres = F.transform(every, lambda s: F.struct(F.round(great_circle_m(latitude, longitude, s["latitude"], s["longitude"]), 6).alias("metres"), s["station"].alias("station")))
    return F.when(latitude.isNotNull() & longitude.isNotNull(), F.array_min(metres)["station"])


def _month(t: Column) -> Column:
    return F.trunc(t, "month").alias("month")


def violations_at_stations(curated: DataFrame, precincts: DataFrame) -> DataFrame:
    """Violations of the drones per nearest station and month."""
    seen = curated.filter((F.col("source") == "drones") & F.col("violation_id").isNotNull() & F.col("event_ts").isNotNull()
                          & strictly_inside(F.col("longitude"), F.col("latitude")))
    points = seen.groupBy("latitude", "longitude", _month(F.col("event_ts"))).agg(F.count(F.lit(1)).alias("n"))
    return (points.select(nearest_station(F.col("latitude"), F.col("longitude"), precincts).alias("station"), "month", "n")
            .filter(F.col("station").isNotNull()).groupBy("station", "month").agg(F.sum("n").alias("drone_violations")))


def tickets_at_stations(raw: DataFrame, precincts: DataFrame) -> DataFrame:
    """Accepted tickets per station of their precinct and month of issue.  Lines
    with identical text count once; unknown precincts have no station."""
    f = F.col("fields")
    issued = tf.iso_date_of_us_date(tf.field(f, tf.ISSUE_DATE)).cast("date")
    lines = with_validation(raw).filter("accepted").select("line", tf.precinct_number(tf.field(f, tf.PRECINCT)).alias("precinct"), _month(issued)).distinct()
    at = precincts.join(stations(precincts), ["latitude", "longitude"]).select("precinct", "station")
    return (lines.groupBy("precinct", "month").agg(F.count(F.lit(1)).alias("n")).join(broadcast_if_small(at), "precinct")
            .groupBy("station", "month").agg(F.sum("n").alias("tickets")))


def enforcement_gap(curated: DataFrame, raw_tickets: DataFrame, precincts: DataFrame) -> DataFrame:
    """Both counts per station and month in which either is above zero."""
    both = violations_at_stations(curated, precincts).join(tickets_at_stations(raw_tickets, precincts), ["station", "month"], "full")
    return both.select("station", "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("drone_violations", "tickets")])
