"""Outcomes against letting one incident after another choose; all rows are made up."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import outcomes
from curbwatch.plans import analytics

START = datetime.datetime(2023, 4, 1, 9, 30)
INCIDENT = "incident_id long, station int, violation_code int, first_seen timestamp"
TICKET = "line_id long, station int, violation_code int, issued_at timestamp"


def chosen(incidents, tickets, minutes):
    free, out = sorted(tickets, key=lambda t: (t[3], t[0])), {}
    for i in sorted(incidents, key=lambda i: (i[3], i[0])):
        fits = [t for t in free if t[1:3] == i[1:3] and i[3] <= t[3] <= i[3] + datetime.timedelta(minutes=minutes)]
        out[i[0]] = (*i[1:], fits[0][0] if fits else None, fits[0][3] if fits else None)
        free = [t for t in free if t not in fits[:1]]
    return out


def found(spark, incidents, tickets, minutes=120):
    rows = outcomes.incident_outcomes(spark.createDataFrame(incidents, INCIDENT), spark.createDataFrame(tickets, TICKET), minutes).collect()
    assert len(rows) == len(incidents)
    return {r.incident_id: tuple(r)[1:] for r in rows}


@pytest.mark.parametrize("minutes, incidents, tickets", [(120, 500, 500), (120, 700, 250), (30, 300, 700), (0, 500, 500)])
def test_outcomes_equal_choosing_in_turn(spark, minutes, incidents, tickets):
    random.seed(minutes + incidents)

    def rows(n):  # two thirds at one station; many share a minute
        return [(k * 7 % 1009, 5 if k % 3 else random.randrange(4), 38 if k % 3 else random.choice((19, 38)),
                 START + datetime.timedelta(minutes=random.randrange(60 * 24))) for k in range(n)]
    a, b = rows(incidents), rows(tickets)
    want = chosen(a, b, minutes)
    assert found(spark, a, b, minutes) == want
    assert 0 < sum(w[3] is not None for w in want.values()) < incidents


def test_a_busy_hour_streams_through_small_batches(spark):
    random.seed(3)
    a, b = [[(k, 1, 38, START + datetime.timedelta(seconds=random.randrange(9000))) for k in range(n)] for n in (400, 300)]
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(size)
    spark.conf.set(size, 7)
    try:
        assert found(spark, a, b, 20) == chosen(a, b, 20)
        got = outcomes.incident_outcomes(spark.createDataFrame(a, INCIDENT), spark.createDataFrame(b, TICKET))
        assert "collect_list" not in got._jdf.queryExecution().toString()  # no row holds an hour or a history
    finally:
        spark.conf.set(size, usual)


def test_both_ends_of_the_window_fit(spark):
    late, second = datetime.timedelta(hours=2), datetime.timedelta(microseconds=1)
    incidents = [(2, 1, 38, START), (1, 1, 38, START), (3, 1, 38, START + late + second), (4, 2, 38, START), (5, None, 38, START)]
    tickets = [(9, 1, 38, START), (8, 1, 38, START + late), (7, 1, 38, START + late), (6, 2, 38, START + late + second)]
    assert {k: v[3] for k, v in found(spark, incidents, tickets).items()} == {1: 9, 2: 7, 3: None, 4: None, 5: None}


def test_nothing_to_match(spark):
    assert found(spark, [], [(1, 1, 38, START)]) == {}
    assert found(spark, [(1, 1, 38, START)], []) == {1: (1, 38, START, None, None)}


def test_job_gives_every_incident_once(spark, small):
    got = analytics.incident_outcomes(spark, small)
    assert {r[0] for r in got.select("incident_id").collect()} == {r[0] for r in analytics.violation_incidents(spark, small).select("incident_id").collect()}
    assert got.count() == got.select("incident_id").distinct().count()
    taken = got.where(F.col("line_id").isNotNull())
    assert taken.count() == taken.select("line_id").distinct().count()
