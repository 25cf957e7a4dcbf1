"""Lake typing, de-duplication and reports against the reference SQL."""

import collections
import re

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import observations as obs
from curbwatch.operators import quality, reports
from curbwatch.plans import lake, lake_sql
from curbwatch.sources.tables import read_table
from tests import reference as ref

NUMBER = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")

CASES = {
    "read_lake_glob": lake_sql.READ_LAKE_GLOB_SQL,
    "read_observations": lake_sql.READ_OBSERVATIONS_SQL,
    "dedupe_observations": lake_sql.DEDUPE_OBSERVATIONS_SQL,
    "parse_event_times": lake_sql.PARSE_EVENT_TIMES_SQL,
    "time_parts": lake_sql.TIME_PARTS_SQL,
    "row_totals": lake_sql.ROW_TOTALS_SQL,
    "violations_by_code": lake_sql.VIOLATIONS_BY_CODE_SQL,
    "violations_by_weekday": lake_sql.VIOLATIONS_BY_WEEKDAY_SQL,
    "violations_by_hour": lake_sql.VIOLATIONS_BY_HOUR_SQL,
    "counts_by_day_type": lake_sql.COUNTS_BY_DAY_TYPE_SQL,
    "counts_by_day_part": lake_sql.COUNTS_BY_DAY_PART_SQL,
    "avg_by_day_type": lake_sql.AVG_BY_DAY_TYPE_SQL,
    "avg_by_day_part": lake_sql.AVG_BY_DAY_PART_SQL,
    "weekday_ranking": lake_sql.WEEKDAY_RANKING_SQL,
    "code_distribution": lake_sql.CODE_DISTRIBUTION_SQL,
    "weekday_hour_matrix": lake_sql.WEEKDAY_HOUR_MATRIX_SQL,
    "code_by_day_part": lake_sql.CODE_BY_DAY_PART_SQL,
    "daily_violation_trend": lake_sql.DAILY_VIOLATION_TREND_SQL,
    "report_suite": lake_sql.REPORT_SUITE_SQL,
    "curate_observations": lake_sql.CURATE_OBSERVATIONS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, odd, name):
    df = getattr(lake, name)(spark, odd)
    assert ref.same_rows(df, ref.duck(odd), CASES[name]) is None


def test_event_time_rule(spark):
    # made-up date texts covering each rule of the event-time parser
    dates = ["2020-02-03T0:15:00", "2020-02-03T10:15", "2020-02-03T27:30:00", "2020-02-03T10:75",
             "2023-02-30T10:00:00", "2020-02-03T10:15:00.5", "09/03/2023T06:13:07",
             "2020-02-03T10:15:00 ", "2024-02-29T23:59:59", "2020-02-03T7:05"]
    df = spark.createDataFrame([(d,) for d in dates], "date string")
    got = {r.date: r.event_ts for r in obs.parse_event_times(df).collect()}
    assert got == {d: ref.event_time(d) for d in dates}


def test_event_time_can_require_seconds(spark):
    from curbwatch.functions.timeparts import parse_event_time
    # made-up dates with and without seconds
    df = spark.createDataFrame([("2020-02-03T10:15",), ("2020-02-03T10:15:07",)], "d string")
    got = [r.t for r in df.select(parse_event_time(F.col("d"), require_seconds=True).alias("t")).collect()]
    assert got[0] is None and got[1] is not None


def test_labels(spark):
    # made-up timestamps: Friday, Saturday, Sunday, the day-time edges and a null
    rows = [("2020-02-07T12:00:00",), ("2020-02-08T12:00:00",), ("2020-02-09T12:00:00",),
            ("2020-02-03T06:59:00",), ("2020-02-03T07:00:00",), ("2020-02-03T20:59:00",),
            ("2020-02-03T21:00:00",), ("bad",)]
    df = obs.time_parts(obs.parse_event_times(spark.createDataFrame(rows, "date string")))
    got = {r.date: (r.day_type, r.day_part, r.weekday, r.iso_weekday) for r in df.collect()}
    assert got["2020-02-07T12:00:00"] == ("Week day", "Day Time", "Fri", 5)
    assert got["2020-02-08T12:00:00"][0] == "Week-end day"
    assert got["2020-02-09T12:00:00"][:3] == ("Week-end day", "Day Time", "Sun")
    assert got["2020-02-03T06:59:00"][1] == "NightTime"
    assert got["2020-02-03T07:00:00"][1] == "Day Time"
    assert got["2020-02-03T20:59:00"][1] == "Day Time"
    assert got["2020-02-03T21:00:00"][1] == "NightTime"
    assert got["bad"] == (None, None, None, None)


def test_golden_averages(spark):
    day_types = spark.createDataFrame([("tickets", "Week day", 1367308), ("tickets", "Week-end day", 241690)],
                                      "source string, day_type string, n long")
    got = {r.day_type: r.avg_infractions for r in reports.avg_by_day_type(day_types).collect()}
    assert got == {"Week day": 273461, "Week-end day": 120845}
    parts = spark.createDataFrame([("tickets", "Day Time", 1437011), ("tickets", "NightTime", 171987)],
                                  "source string, day_part string, n long")
    got = {r.day_part: r.avg_infractions for r in reports.avg_by_day_part(parts).collect()}
    assert got == {"Day Time": 102643, "NightTime": 17198}


def test_laws(spark, odd):
    lines = read_table(spark, odd, "lake_lines")
    cur = obs.curate_observations(lines)
    totals = {r.source: r.n for r in reports.row_totals(cur).collect()}
    for rep, col in [(reports.counts_by_day_type, "day_type"), (reports.counts_by_day_part, "day_part")]:
        sums = {r.source: r.s for r in rep(cur).groupBy("source").agg(F.sum("n").alias("s")).collect()}
        assert sums == totals
    once = obs.dedupe_observations(obs.read_observations(lines))
    twice = obs.dedupe_observations(once)
    assert once.count() == twice.count()


def test_lake_line_quality(spark, odd):
    lines = ref.table(odd, "lake_lines")
    exp = collections.Counter()
    objects = collections.defaultdict(set)
    for r in lines:
        t = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        objects[(r["bucket"], t)].add(r["object_key"])
    for r in lines:
        b, line = r["bucket"], r["line"]
        t = line[:-1] if line.endswith("\r") else line
        f = t.split(";")
        get = (lambda i: f[i] if i < len(f) and f[i] != "" else None)
        if line.endswith("\r"):
            exp[(b, "trailing_cr")] += 1
        if len(f) != 7:
            exp[(b, "field_count")] += 1
        code = get(3)
        if code is not None and not (ref.INT_RE.fullmatch(code) and ref.int_or_none(code) is not None):
            exp[(b, "bad_code")] += 1
        if not (get(5) and NUMBER.fullmatch(get(5))) or not (get(6) and NUMBER.fullmatch(get(6))):
            exp[(b, "no_coordinates")] += 1
        if get(4) is not None and ref.event_time(get(4)) is None:
            exp[(b, "unparsed_date")] += 1
        if len(objects[(b, t)]) > 1:
            exp[(b, "replayed")] += 1
    got = {(r.bucket, r.issue): r.n for r in quality.lake_line_quality(read_table(spark, odd, "lake_lines")).collect()}
    assert got == {k: v for k, v in exp.items() if v > 0}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple(str(x) for x in t))


def test_append_is_idempotent(spark, odd, tmp_path):
    lines = read_table(spark, odd, "lake_lines").filter(F.col("bucket") == "drone-lake")
    want, path = _rows(obs.curate_observations(lines)), str(tmp_path / "curated")
    obs.write_curated(obs.curate_observations(lines.filter(F.col("line_id") % 2 == 0)), path)
    batch = obs.read_observations(lines)
    assert _rows(lake.append_observations(spark, path, batch)) == want
    assert _rows(lake.append_observations(spark, path, batch)) == want
    assert _rows(lake.append_observations(spark, path, batch.limit(0))) == want


def test_refreshed_reports_equal_reports_over_everything(spark, odd):
    rows = lake.delivered(spark, odd).union(obs.read_observations(read_table(spark, odd, "lake_lines")).select(*obs.DEDUPE_COLUMNS))
    want = reports.report_suite(reports.observation_summary(obs.with_event_time(rows.distinct())))
    got = lake.refresh_reports(spark, odd)
    assert _rows(got) == _rows(want)
    totals = {r.source: r.n for r in got.where("report = 'row_totals'").collect()}
    for report in ("by_day_type", "by_day_part"):
        assert {r.source: r.n for r in got.where(F.col("report") == report).groupBy("source").agg(F.sum("n").alias("n")).collect()} == totals
