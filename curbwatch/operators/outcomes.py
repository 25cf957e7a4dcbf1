"""Which ticket each parking incident led to.

Incidents at a station wait in order for a ticket with their code; each ticket goes to
the one that has waited longest, and who waited too long leaves.  That order matters,
yet a busy station is not one long task.  Incidents leave in the order they came, so all
that one hour hands to the next is how many have left.  Whatever that number is, an hour
turns it into min(max(number + a, b), c).  Every hour finds its a, b and c by itself, a
short pass over the hours then tells each where it starts, and every hour deals its
tickets by itself.  Events and hours stream through the tasks in order, so memory grows
neither with a busy hour nor with a long history."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.functions.timeparts import parse_event_time
from curbwatch.operators.enforcement import nearest_station, stations
from curbwatch.operators.joins import broadcast_if_small
from curbwatch.session import run_dir, ship_module
from curbwatch.sources.tables import store

WINDOW_MINUTES = 120
_HOUR = 3_600_000_000
# What happens at one instant happens in this order.  An hour opens with what came before it.
_OPENS, _SEEN, _TICKET, _LEAVES = -1, 0, 1, 2
_QUEUE = ["station", "violation_code"]


def incidents_at_stations(incidents: DataFrame, sightings: DataFrame, precincts: DataFrame) -> DataFrame:
    """Incidents with the station nearest to the sighting that names them."""
    at = sightings.select(F.col("record_id").alias("incident_id"), nearest_station(F.col("latitude"), F.col("longitude"), precincts).alias("station"))
    return incidents.join(at, "incident_id").select("incident_id", *_QUEUE, "first_seen")


def tickets_at_stations(backfilled: DataFrame, precincts: DataFrame) -> DataFrame:
    """Backfilled tickets of known precincts with a code and a true time of issue, at
    their precinct's station.  Of lines with identical text the first counts."""
    issued = backfilled.withColumn("issued_at", parse_event_time(F.col("date"))).filter(
        F.col("time_valid") & F.col("geocode_matched") & F.col("violation_code").isNotNull() & F.col("issued_at").isNotNull())
    lines = issued.groupBy("line", "precinct", "violation_code", "issued_at").agg(F.min("line_id").alias("line_id"))
    at = precincts.join(stations(precincts), ["latitude", "longitude"]).select("precinct", "station")
    return lines.join(broadcast_if_small(at), "precinct").select("line_id", *_QUEUE, "issued_at")


def _effects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """a, b and c of each hour, from its events in order."""
    hour, a, b, c, came, gone = None, 0, 0, 0, 0, 0

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([dict(zip((*_QUEUE, "hour", "a", "b", "c"), row)) for row in rows], schema)

    for batch in batches:
        schema = pa.schema([*[batch.schema.field(k) for k in (*_QUEUE, "hour")], *[(k, pa.int64()) for k in "abc"]])
        ended = []
        for *key, kind, seen, left in zip(*[batch[k].to_pylist() for k in (*_QUEUE, "hour", "kind", "seen", "left")]):
            if kind == _OPENS:
                if hour:
                    ended.append((*hour, a, b, c))
                hour, a, b, c, came, gone = key, 0, 0, 1 << 62, seen, left
            elif kind == _SEEN:
                came += 1
            elif kind == _TICKET:
                a, b, c = a + 1, min(b + 1, came), min(c + 1, came)
            else:
                gone += 1
                b, c = max(b, gone), max(c, gone)
        yield table(ended)
    if hour:
        yield table([(*hour, a, b, c)])


def _starts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many have left before each of a queue's hours, in order, as `number`."""
    queue, number = None, 0
    for batch in batches:
        numbers = []
        for *key, a, b, c in zip(*[batch[k].to_pylist() for k in (*_QUEUE, "a", "b", "c")]):
            if key != queue:
                queue, number = key, 0
            numbers.append(number)
            number = min(max(number + a, b), c)
        yield pa.RecordBatch.from_arrays([*[batch[k] for k in (*_QUEUE, "hour")], pa.array(numbers, pa.int64())], [*_QUEUE, "hour", "number"])


def _dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Events with `number`, from 1: an incident's own, and that of the incident that
    gets this ticket; else null."""
    came = gone = number = 0
    for batch in batches:
        numbers = []
        for kind, seen, left, start in zip(*[batch[k].to_pylist() for k in ("kind", "seen", "left", "number")]):
            own = None
            if kind == _OPENS:
                came, gone, number = seen, left, start
            elif kind == _SEEN:
                own = came = came + 1
            elif kind == _LEAVES:
                gone += 1
                number = max(number, gone)
            elif number < came:
                own = number = number + 1
            numbers.append(own)
        names = [*_QUEUE, "at", "kind", "id"]
        yield pa.RecordBatch.from_arrays([*[batch[k] for k in names], pa.array(numbers, pa.int64())], [*names, "number"])


def incident_outcomes(incidents: DataFrame, tickets: DataFrame, minutes: int = WINDOW_MINUTES) -> DataFrame:
    """Every incident with the ticket it got, if any.

    In order of first_seen, then incident_id, each takes the earliest ticket (ties: the
    least line_id) of its station and code, issued up to `minutes` after it was first
    seen, that none before it took."""
    ship_module(sys.modules[__name__])

    def event(at: F.Column, kind: int, name: str) -> F.Column:
        return F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.col(name).alias("id"))

    first, issued = F.unix_micros("first_seen"), F.unix_micros("issued_at")
    events = incidents.select(*_QUEUE, F.inline(F.array(event(first, _SEEN, "incident_id"), event(first + minutes * 60_000_000, _LEAVES, "incident_id"))))
    events = events.union(tickets.dropna(subset=_QUEUE).select(*_QUEUE, F.inline(F.array(event(issued, _TICKET, "line_id")))))
    out = run_dir(incidents.sparkSession, "incident_outcomes")
    events = store(events.withColumn("hour", F.floor(F.col("at") / _HOUR)), f"{out}/events")

    hours = events.groupBy(*_QUEUE, "hour").agg(*[F.count_if(F.col("kind") == kind).alias(name) for name, kind in (("seen", _SEEN), ("left", _LEAVES))])
    before = Window.partitionBy(*_QUEUE).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    opening = hours.select(*_QUEUE, "hour", F.lit(_OPENS).alias("kind"), *[F.coalesce(F.sum(name).over(before), F.lit(0)).alias(name) for name in ("seen", "left")])

    def in_order(openings: DataFrame) -> DataFrame:
        rows = events.unionByName(openings, allowMissingColumns=True)
        return rows.repartition(*_QUEUE, "hour").sortWithinPartitions(*_QUEUE, "hour", "at", "kind", "id")

    key = ", ".join(f"{k} {kind}" for k, kind in events.select(*_QUEUE).dtypes)
    effects = in_order(opening).mapInArrow(_effects, f"{key}, hour long, a long, b long, c long")
    starts = effects.repartition(*_QUEUE).sortWithinPartitions(*_QUEUE, "hour").mapInArrow(_starts, f"{key}, hour long, number long")
    # Each hour's two openings, what came before and where it starts, become one.
    opening = opening.unionByName(starts, allowMissingColumns=True).groupBy(*_QUEUE, "hour").agg(
        F.lit(_OPENS).alias("kind"), *[F.max(name).alias(name) for name in ("seen", "left", "number")])
    dealt = in_order(opening).mapInArrow(_dealt, f"{key}, at long, kind int, id long, number long").where("number IS NOT NULL")

    def of(kind: int, column: str) -> F.Column:
        return F.max(F.when(F.col("kind") == kind, F.col(column)))

    return dealt.groupBy(*_QUEUE, "number").agg(
        of(_SEEN, "id").alias("incident_id"), F.timestamp_micros(of(_SEEN, "at")).alias("first_seen"),
        of(_TICKET, "id").alias("line_id"), F.timestamp_micros(of(_TICKET, "at")).alias("issued_at")).select(
            "incident_id", *_QUEUE, "first_seen", "line_id", "issued_at")
