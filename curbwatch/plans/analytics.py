"""Exploratory jobs: hotspots and volume forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.geo import strictly_inside
from curbwatch.operators import clustering, enforcement, forecast, incidents, outcomes
from curbwatch.plans.lake import curated
from curbwatch.plans.telemetry import parsed
from curbwatch.plans.tickets import backfill_rows, raw_tickets
from curbwatch.session import run_dir, shared_dir
from curbwatch.sources.tables import read_table, store


def violation_hotspots(spark: SparkSession, base: str, k: int = 8) -> DataFrame:
    """k hotspot centres of drone violation locations (inside the service
    envelope) from the curated lake."""
    c = curated(spark, base)
    pts = c.filter((F.col("source") == "drones") & F.col("violation_id").isNotNull()
                   & strictly_inside(F.col("longitude"), F.col("latitude")))
    return clustering.violation_hotspots(pts.select("latitude", "longitude"), k=k)


def violation_volume_forecast(spark: SparkSession, base: str, weeks: int | None = None) -> DataFrame:
    """Hourly violation counts of each dataset for the week after its latest
    hour of data, from hour-of-week averages of all weeks before, or of the last `weeks`."""
    shared_dir(spark)
    c = curated(spark, base).filter(F.col("violation_id").isNotNull())
    counts = forecast.hourly_counts(c).checkpoint(eager=True)
    delivered = (read_table(spark, base, "lake_lines")
                 .groupBy(F.when(F.col("bucket") == "drone-lake", "drones").otherwise("tickets").alias("source"))
                 .agg(F.max(F.try_to_timestamp(F.substring("object_key", 1, 13), F.lit("yyyy/MM/dd/HH"))).alias("delivery_hour")))
    return forecast.forecast_week(counts, forecast.anchor_hours(counts, delivered), weeks=weeks)


def violation_incidents(spark: SparkSession, base: str) -> DataFrame:
    """Parking incidents: the drones' repeated sightings of one offence, merged."""
    return incidents.violation_incidents(incidents.sightings(parsed(spark, base)))


def enforcement_gap(spark: SparkSession, base: str) -> DataFrame:
    """Per station and month, violations seen by drones and tickets issued."""
    return enforcement.enforcement_gap(curated(spark, base), raw_tickets(spark, base), read_table(spark, base, "precincts"))


def incident_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Every parking incident with the ticket it led to, if any."""
    precincts = read_table(spark, base, "precincts")
    seen = store(incidents.sightings(parsed(spark, base)), f"{run_dir(spark, 'incident_outcomes')}/sightings")
    placed = outcomes.incidents_at_stations(incidents.violation_incidents(seen), seen, precincts)
    return outcomes.incident_outcomes(placed, outcomes.tickets_at_stations(backfill_rows(spark, base), precincts))
