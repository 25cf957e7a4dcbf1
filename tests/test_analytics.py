"""Hotspots and forecasts against brute-force recomputation."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from curbwatch.functions.geo import strictly_inside
from curbwatch.operators import forecast
from curbwatch.plans import analytics, lake


def test_hotspot_counts_follow_nearest_centre(spark, medium):
    got = analytics.violation_hotspots(spark, medium, k=5).collect()
    assert len(got) == 5
    c = lake.curated(spark, medium)
    pts = [(r.latitude, r.longitude) for r in c.filter(
        (F.col("source") == "drones") & F.col("violation_id").isNotNull()
        & strictly_inside(F.col("longitude"), F.col("latitude"))).collect()]
    centres = {r.hotspot: (r.center_latitude, r.center_longitude) for r in got}
    counts = collections.Counter(
        min(centres, key=lambda h: (p[0] - centres[h][0]) ** 2 + (p[1] - centres[h][1]) ** 2) for p in pts)
    assert {r.hotspot: r.violations for r in got} == {h: counts.get(h, 0) for h in centres}
    assert sum(r.violations for r in got) == len(pts)


def test_forecast_is_the_hour_of_week_mean(spark):
    # made-up hourly counts over three weeks for one dataset
    start = dt.datetime(2023, 5, 1)
    rows = [("drones", start + dt.timedelta(hours=h), (h * 7) % 5) for h in range(21 * 24) if h % 3]
    counts = spark.createDataFrame(rows, "source string, hour_start timestamp, n long")
    anchor = start + dt.timedelta(hours=21 * 24 - 1)
    anchors = spark.createDataFrame([("drones", anchor)], "source string, anchor_hour timestamp")
    got = {r.hour_start: r.forecast for r in forecast.forecast_week(counts, anchors, weeks=2).collect()}
    known = {t: n for _, t, n in rows}
    assert len(got) == 168
    for t, v in got.items():
        past = [anchor - dt.timedelta(hours=k) for k in range(2 * 168)]
        same = [known.get(p, 0) for p in past if p.weekday() == t.weekday() and p.hour == t.hour]
        assert abs(v - sum(same) / len(same)) < 1e-9


def test_forecast_averages_the_whole_history(spark):
    # made-up hourly counts: ten and a half weeks, busier long ago, and a dataset of two days
    anchor = dt.datetime(2023, 6, 30, 21)
    rows = [("tickets", anchor - dt.timedelta(hours=h), 1 + h // 100) for h in range(1764) if h % 3 or h == 1763]
    rows += [("drones", anchor - dt.timedelta(hours=h), 2) for h in range(48)]
    counts = spark.createDataFrame([*rows, ("tickets", dt.datetime(2044, 1, 1), 9)], "source string, hour_start timestamp, n long")
    anchors = spark.createDataFrame([("tickets", anchor), ("drones", anchor)], "source string, anchor_hour timestamp")
    known = {(s, t): n for s, t, n in rows}
    got = forecast.forecast_week(counts, anchors).collect()
    assert len(got) == 2 * 168
    for r in got:
        first = min(t for s, t in known if s == r.source)
        past = [r.hour_start - dt.timedelta(weeks=k) for k in range(1, 12)]
        same = [known.get((r.source, t), 0) for t in past if t >= first]
        assert abs(r.forecast - (sum(same) / len(same) if same else 0)) < 1e-9


def test_forecast_on_lake(spark, odd):
    got = analytics.violation_volume_forecast(spark, odd)
    per = {r.source: r.n for r in got.groupBy("source").agg(F.count("*").alias("n")).collect()}
    assert per and all(v == 168 for v in per.values())
    assert got.filter(F.col("forecast") < 0).count() == 0


def test_forecast_starts_after_the_last_delivered_hour(spark):
    day = dt.datetime(2023, 6, 30)
    counts = spark.createDataFrame([("tickets", day - dt.timedelta(hours=h), 5) for h in range(3000)] + [
        ("tickets", day + dt.timedelta(hours=5), 1), ("tickets", dt.datetime(2044, 1, 1), 1)], "source string, hour_start timestamp, n long")
    delivered = spark.createDataFrame([("tickets", day + dt.timedelta(hours=9))], "source string, delivery_hour timestamp")
    assert forecast.anchor_hours(counts, delivered).first().anchor_hour == day + dt.timedelta(hours=5)
