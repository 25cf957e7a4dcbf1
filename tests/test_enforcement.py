"""Stations against looking at each one, and recovered event times."""

import datetime
import math
import random
from collections import Counter

from pyspark.sql import functions as F

from curbwatch.functions.timeparts import recover_event_time
from curbwatch.operators import enforcement
from curbwatch.plans import analytics
from curbwatch.plans import tickets as ticket_plans
from curbwatch.plans.lake import curated
from curbwatch.sources.tables import read_table


def metres(lat1, lon1, lat2, lon2):
    lat1, lon1, lat2, lon2 = map(math.radians, (lat1, lon1, lat2, lon2))
    return 2 * 6378137 * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2))


def test_gap_equals_looking_at_every_station(spark, odd):
    precincts = read_table(spark, odd, "precincts")
    points = {}
    for r in precincts.collect():
        points[r.latitude, r.longitude] = min(r.precinct, points.get((r.latitude, r.longitude), r.precinct))
    drones, tickets = Counter(), Counter()
    for r in curated(spark, odd).where("source = 'drones' AND violation_id IS NOT NULL AND event_ts IS NOT NULL").collect():
        if r.latitude is not None and r.longitude is not None and 24.863836 < r.latitude < 50 and -126.790180 < r.longitude < -64.630926:
            station = min((round(metres(r.latitude, r.longitude, *p), 6), s) for p, s in points.items())[1]
            drones[station, r.event_ts.date().replace(day=1)] += 1
    place = {r.precinct: points[r.latitude, r.longitude] for r in precincts.collect()}
    for r in ticket_plans.backfill_rows(spark, odd).select("line", "precinct", "date").distinct().collect():
        if r.precinct in place:
            tickets[place[r.precinct], datetime.date.fromisoformat(r.date[:10]).replace(day=1)] += 1
    got = {(r.station, r.month): (r.drone_violations, r.tickets) for r in analytics.enforcement_gap(spark, odd).collect()}
    assert got == {k: (drones[k], tickets[k]) for k in {*drones, *tickets}} and drones and tickets


def test_equally_near_stations(spark):
    random.seed(8)
    # Made-up stations: 9 and 4 lie as far to both sides, 5 and 3 share a point.
    precincts = spark.createDataFrame([(9, 41.0, -73.1), (4, 41.0, -72.9), (5, 42.0, -73.0), (3, 42.0, -73.0)], "precinct int, latitude double, longitude double")
    rows = spark.createDataFrame([(41.0, -73.0), (41.9, -73.0), (None, 1.0)], "y double, x double")
    assert [r[0] for r in rows.select(enforcement.nearest_station(F.col("y"), F.col("x"), precincts)).collect()] == [4, 3, None]
    assert rows.select(enforcement.nearest_station(F.col("y"), F.col("x"), precincts.limit(0))).first()[0] is None


def test_recovered_event_times(spark):
    # Made-up date texts in the forms that drones send, and some that name no time.
    cases = {"03/04/2023T10:15": (2023, 4, 3, 10, 15), "2023-04-02T10:15:07.250": (2023, 4, 2, 10, 15, 7), "04/13/2023T10:15:07": None,
             "31/12/2023T7:05:09.1": (2023, 12, 31, 7, 5, 9), "30/02/2023T10:15": None, "3/04/2023T10:15": None, "2023-04-02T10:15.5": None,
             "2023-04-02T10:15:07.": None, "03/04/2023T24:15": None, "03/04/0000T10:15": None, "03/04/2023 10:15": None, "": None}
    rows = spark.createDataFrame([(d,) for d in cases], "d string")
    got = {r.d: r.t for r in rows.select("d", recover_event_time(F.col("d")).alias("t")).collect()}
    assert got == {d: t and datetime.datetime(*t) for d, t in cases.items()}
