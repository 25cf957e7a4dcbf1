"""Repeated sightings of one parked vehicle, merged into incidents.

Two sightings of one code are linked if they are close in space and in time; an
incident is everything that links connect.

Sightings first fall into blocks: a fine grid cell in a short time slot.  All of a
block are linked with each other, so a busy spot counts as a few blocks however
many sightings it has.  Blocks meet their neighbours through a much wider grid.  Two
blocks whose corners are all close enough are linked without a look at their
sightings; only where that leaves two groups apart are sightings compared."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.geo import EARTH_RADIUS_M, great_circle_m, strictly_inside
from curbwatch.functions.timeparts import parse_event_time
from curbwatch.operators.components import connected_components
from curbwatch.session import run_dir
from curbwatch.sources.tables import store

METRES = 100.0
MINUTES = 30
# A coarse cell is as wide as a link may reach and holds 3 x 3 fine ones, whose
# diagonal is half of that.  A slot is half as long as a link may last.
_FINE = 3
_SLOTS = 2
# Blocks meet in cells as wide as three coarse ones, for as long as a link may last.
_WIDE = 3
_BLOCK = ["violation_code", "slot", "fine_row", "fine_col"]


def sightings(parsed: DataFrame) -> DataFrame:
    """Parsed messages with a violation code, a readable time and a place inside the service envelope."""
    return (parsed.withColumn("event_ts", parse_event_time(F.col("date")))
            .filter(F.col("violation_code").isNotNull() & F.col("event_ts").isNotNull() & strictly_inside(F.col("longitude"), F.col("latitude")))
            .select("record_id", "violation_code", "drone_id", "event_ts", "latitude", "longitude"))


def _cell_width(row: Column, height: float) -> Column:
    """Degrees of longitude that a link may span in this grid row or beside it."""
    return F.lit(height) / F.cos(F.radians(F.least(F.lit(89.9), (F.abs(row) + 2) * F.lit(height))))


def _in_blocks(seen: DataFrame, height: float, micros: int) -> DataFrame:
    return (seen.withColumn("at", F.unix_micros("event_ts")).withColumn("slot", F.floor(F.col("at") / F.lit(micros / _SLOTS)))
            .withColumn("fine_row", F.floor(F.col("latitude") / F.lit(height / _FINE))).withColumn("row", F.floor(F.col("fine_row") / _FINE))
            .withColumn("fine_col", F.floor(F.col("longitude") / (_cell_width(F.col("row"), height) / _FINE))))


def _column(longitude: str, height: float, further: float = 0) -> Column:
    """Column of the wide grid in which the longitude, moved so many columns on, lies."""
    return F.floor(F.col(longitude) / _cell_width(F.col("row"), _WIDE * height) + further)


def _within_reach(blocks: DataFrame, height: float) -> DataFrame:
    """Every block (columns a_*) once for each cell of the wide grid that its links may
    reach, forward in time.  As the cells are wide, these are few."""
    period = F.floor(F.col("slot") / _SLOTS)
    a = blocks.select(*[F.col(c).alias(f"a_{c}") for c in blocks.columns], "violation_code", F.explode(F.sequence(period, period + 1)).alias("period"))
    a = a.select("*", F.explode(F.sequence(F.floor((F.col("a_row") - 1) / _WIDE), F.floor((F.col("a_row") + 1) / _WIDE))).alias("row"))
    # A block lies where its west end does, so to the west its own width counts too.
    west, east = _column("a_longitude_min", height, -(1 + 1 / _FINE) / _WIDE), _column("a_longitude_max", height, 1 / _WIDE)
    return a.select("*", F.explode(F.sequence(west, east)).alias("col"))


def _neighbours(blocks: DataFrame, height: float, metres: float, micros: int) -> DataFrame:
    """Pairs of blocks (columns a_* and b_*) that may hold a link, each once, and
    whether they `surely` do, wherever in them the sightings are."""
    b = blocks.select(*[F.col(c).alias(f"b_{c}") for c in blocks.columns], "violation_code",
                      F.floor(F.col("slot") / _SLOTS).alias("period"), F.floor(F.col("row") / _WIDE).alias("row"))
    b = b.withColumn("col", _column("b_longitude_min", height))

    def span(c: str) -> Column:
        return F.greatest(f"a_{c}_max", f"b_{c}_max") - F.least(f"a_{c}_min", f"b_{c}_min")

    def gap(c: str) -> Column:
        return F.greatest(F.lit(0), F.col(f"a_{c}_min") - F.col(f"b_{c}_max"), F.col(f"b_{c}_min") - F.col(f"a_{c}_max"))

    def metres_of(extent: Callable[[str], Column], parallel: Callable[..., Column]) -> Column:
        narrow = parallel(*[F.cos(F.radians(F.col(c))) for c in ("a_latitude_min", "a_latitude_max", "b_latitude_min", "b_latitude_max")])
        return F.lit(EARTH_RADIUS_M) * F.hypot(F.radians(extent("latitude")), F.radians(extent("longitude")) * narrow)

    later = (F.col("a_slot") < F.col("b_slot")) | (F.col("a_slot") == F.col("b_slot")) & (F.col("a_block") < F.col("b_block"))
    pairs = _within_reach(blocks, height).join(b, ["violation_code", "period", "row", "col"]).where(later)
    return (pairs.where((gap("at") <= micros) & (gap("latitude") <= height) & (metres_of(gap, F.least) <= metres * 1.0001))
            .withColumn("surely", (span("at") <= micros) & (metres_of(span, F.greatest) <= metres * 0.9999)))


def violation_incidents(seen: DataFrame, metres: float = METRES, minutes: int = MINUTES) -> DataFrame:
    """One row per incident among `sightings`: its least record id, code, number of
    sightings and of drones (null ids don't count), first and last time.

    Links join sightings of one code at most `metres` and `minutes` apart.  They
    don't reach across the 180th meridian."""
    out, micros = run_dir(seen.sparkSession, "violation_incidents"), minutes * 60_000_000
    height = math.degrees(metres / EARTH_RADIUS_M) * 1.0001  # a little more, for rounding
    placed = store(_in_blocks(seen, height, micros), f"{out}/sightings")
    extent = [f(c).alias(f"{c}_{name}") for c in ("latitude", "longitude", "at") for name, f in (("min", F.min), ("max", F.max))]
    blocks = store(placed.groupBy(*_BLOCK, "row").agg(F.min("record_id").alias("block"), *extent), f"{out}/blocks")
    pairs = store(_neighbours(blocks, height, metres, micros).select(
        *[f"{side}_{c}" for side in "ab" for c in ("block", *_BLOCK)], "surely"), f"{out}/pairs")

    def grouped(rows: DataFrame, roots: DataFrame, column: str) -> DataFrame:
        """`rows` with `column` replaced by the root of its group."""
        found = roots.select(F.col("node").alias(column), "root")
        return rows.join(found, column, "left").withColumn(column, F.coalesce("root", column)).drop("root")

    roots = connected_components(pairs.where("surely").select("a_block", "b_block"))
    apart = grouped(grouped(pairs.where("NOT surely"), roots, "a_block"), roots, "b_block").where("a_block != b_block")
    points = placed.select(*_BLOCK, "latitude", "longitude", "at").distinct()
    for side in "ab":
        apart = apart.join(points.select(*[F.col(c).alias(f"{side}_{c}") for c in points.columns]), [f"{side}_{c}" for c in _BLOCK])
    linked = apart.where((F.abs(F.col("a_at") - F.col("b_at")) <= micros) & (great_circle_m(
        F.col("a_latitude"), F.col("a_longitude"), F.col("b_latitude"), F.col("b_longitude")) <= metres))
    further = connected_components(linked.select("a_block", "b_block"))

    incident = grouped(grouped(blocks.select(*_BLOCK, "block"), roots, "block"), further, "block")
    by_drone = placed.groupBy(*_BLOCK, "drone_id").agg(F.count(F.lit(1)).alias("n"), F.min("event_ts").alias("first"), F.max("event_ts").alias("last"))
    return by_drone.join(incident, _BLOCK).groupBy(F.col("block").alias("incident_id"), "violation_code").agg(
        F.sum("n").alias("sightings"), F.count_distinct("drone_id").alias("drones"), F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))
