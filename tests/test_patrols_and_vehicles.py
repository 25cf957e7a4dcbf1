"""Patrol gaps and vehicle histories against plain Python over the same rows."""

import collections
import datetime as dt
import math

from curbwatch.operators import messages
from curbwatch.plans import telemetry
from curbwatch.plans import tickets as ticket_plans
from curbwatch.sources.tables import read_table
from tests import reference as ref


def test_gaps_equal_sorting_each_cell(spark, odd):
    cells = collections.defaultdict(list)
    for r in messages.parse_messages(read_table(spark, odd, "drone_messages")).collect():
        at = r.date and ref.event_time(r.date)
        if at and r.latitude is not None and r.longitude is not None and 24.863836 < r.latitude < 50 and -126.790180 < r.longitude < -64.630926:
            cells[math.floor(r.latitude * 200.0), math.floor(r.longitude * 200.0)].append(at)
    start, end = min(map(min, cells.values())), max(map(max, cells.values()))
    want = {}
    for cell, times in cells.items():
        edges = [start, *sorted(times), end]
        length, before = max((b - a, start - a) for a, b in zip(edges, edges[1:]))
        want[cell] = (len(times), max(times), length.total_seconds(), start - before)
    got = {(r.cell_lat, r.cell_lon): tuple(r)[2:] for r in telemetry.patrol_gaps(spark, odd).collect()}
    assert got == want and any(len(t) > 3 for t in cells.values())


def test_no_patrols(spark):
    from curbwatch.operators.activity import patrol_gaps
    assert patrol_gaps(spark.createDataFrame([], "date string, latitude double, longitude double")).collect() == []


def test_vehicle_history_equals_grouping_lines(spark, odd):
    want = collections.defaultdict(set)
    for r in ticket_plans.backfill_rows(spark, odd).select("line", "violation_code", "date").collect():
        fields = ref.split_csv(r.line)
        plate, state = ("".join(c.upper() if "a" <= c <= "z" else c for c in x.strip(" ")) for x in fields[1:3])
        if plate:
            want[plate, state].add((r.line, r.violation_code, dt.date.fromisoformat(r.date[:10])))
    got = {(r.plate, r.state): tuple(r)[2:] for r in ticket_plans.vehicle_ticket_history(spark, odd).collect()}
    assert got == {k: (len(v), len({code for _, code, _ in v} - {None}), min(d for *_, d in v), max(d for *_, d in v)) for k, v in want.items()}
