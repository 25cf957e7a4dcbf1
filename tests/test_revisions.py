"""Revisions: date by date, all at once and against counting in Python."""

import datetime
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import revisions
from curbwatch.plans import telemetry
from curbwatch.schemas import OBSERVATION_COLUMNS
from curbwatch.session import run_dir

SCHEMA = ("record_id long, received_at timestamp, drone_id string, violation_id string, image_id string, "
          "violation_code int, date string, latitude double, longitude double")


def counted(rows):
    """(day, code, published) -> revision, added, n"""
    first = {}
    for r in rows:
        if r.violation_code is not None and r.event_ts is not None:
            key = (r.event_ts.date(), *[r[c] for c in OBSERVATION_COLUMNS])
            first[key] = min(first.get(key, r.received_at), r.received_at)
    added = defaultdict(lambda: defaultdict(int))
    for key, received in first.items():
        added[key[0], key[4]][received.date()] += 1
    out = {}
    for (day, code), dates in added.items():
        n = 0
        for k, published in enumerate(sorted(dates), 1):
            n += dates[published]
            out[day, code, published] = (k, dates[published], n)
    return out


def stored(df):
    rows = df.collect()
    out = {tuple(r)[:3]: tuple(r)[3:] for r in rows}
    assert len(out) == len(rows)
    return out


def test_history_and_last_date_equal_counting(spark, odd):
    from curbwatch.functions.timeparts import parse_event_time
    rows = telemetry.parse_messages(spark, odd).withColumn("event_ts", parse_event_time(F.col("date"))).collect()
    want = counted(rows)
    assert stored(telemetry.daily_report_revisions(spark, odd)) == want and any(r[0] > 1 for r in want.values())


@pytest.fixture
def messages(spark):
    # Made-up messages of three dates: resent ones, late ones, a wrong clock and nulls.
    def at(day, hour=12):
        return datetime.datetime(2023, 4, day, hour)
    a, b = ("1", "v1", "i1", 38, "2023-04-01T10:00", 41.0, -73.0), (None, None, None, 38, "2023-04-01T11:00", None, None)
    late, ahead = ("2", "v2", "i2", 38, "2023-04-01T09:00", 41.0, -73.0), ("2", "v3", "i3", 38, "2023-04-09T09:00", 41.0, -73.0)
    rows = [(1, at(1), *a), (2, at(1), *a), (3, at(1), *b), (4, at(2), *a), (5, at(2), *b), (6, at(2), *late), (7, at(3), *late),
            (8, at(2), *ahead), (9, at(3, 0), "3", "v4", "i4", 38, "2023-04-01T10:00", 41.0, -73.0), (10, at(3), "3", None, None, None, "2023-04-01T10:00", 1.0, 1.0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_date_by_date_and_again(spark, messages):
    one, d = run_dir(spark, "test_revisions"), datetime.date
    revisions.add_revisions(messages, one)
    want = {(d(2023, 4, 1), 38, d(2023, 4, 1)): (1, 2, 2), (d(2023, 4, 1), 38, d(2023, 4, 2)): (2, 1, 3),
            (d(2023, 4, 1), 38, d(2023, 4, 3)): (3, 1, 4), (d(2023, 4, 9), 38, d(2023, 4, 2)): (1, 1, 1)}
    assert stored(revisions.read_revisions(spark, one)) == want
    several = run_dir(spark, "test_revisions")
    for day in (1, 2, 2, 3, 3):
        revisions.add_revisions(messages.where(F.dayofmonth("received_at") == day), several)
        assert stored(revisions.read_revisions(spark, several)) == {k: v for k, v in want.items() if k[2].day <= day}


def test_no_messages(spark, messages):
    path = run_dir(spark, "test_revisions")
    revisions.add_revisions(messages.limit(0), path)
    assert stored(revisions.read_revisions(spark, path)) == {}
