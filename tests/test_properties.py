"""Property tests: the column parsers agree with the Python references on
generated text, and plans stay on the JVM side."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from curbwatch.functions import tickets as tf
from curbwatch.functions.timeparts import parse_event_time
from curbwatch.operators.joins import broadcast_if_small
from curbwatch.plans import alerts, geo, lake, telemetry, tickets
from tests import reference as ref

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

# generated export lines: commas, quotes, spaces and letters in any order
csv_lines = st.lists(st.text(alphabet='ab ,"', max_size=12), min_size=1, max_size=40)


@SETTINGS
@given(csv_lines)
def test_csv_split_matches_reference(spark, lines):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", tf.split_csv_line(F.col("line")).alias("f")).collect()}
    assert got == {i: ref.split_csv(s) for i, s in enumerate(lines)}


date_texts = st.one_of(
    st.builds(lambda y, mo, d, h, mi, s, sec: f"{y:04d}-{mo:02d}-{d:02d}T{h}:{mi:02d}" + (f":{s:02d}" if sec else ""),
              st.integers(0, 9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 30),
              st.integers(0, 61), st.integers(0, 61), st.booleans()),
    st.text(alphabet="0123456789-T:/. ", max_size=22))


@SETTINGS
@given(st.lists(date_texts, min_size=1, max_size=40))
def test_event_time_matches_reference(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, d string")
    got = {r.i: r.t for r in df.select("i", parse_event_time(F.col("d")).alias("t")).collect()}
    assert got == {i: ref.event_time(s) for i, s in enumerate(texts)}


time_texts = st.text(alphabet="0123456789APXap.", min_size=0, max_size=6)


@SETTINGS
@given(st.lists(time_texts, min_size=1, max_size=40))
def test_ticket_times_match_reference(spark, texts):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(texts)], "i int, t string")
    got = {r.i: (r.h, r.v) for r in df.select("i", tf.time_24h(F.col("t")).alias("h"),
                                                  tf.time_is_valid(F.col("t")).alias("v")).collect()}
    assert got == {i: ref.time_24h(s) for i, s in enumerate(texts)}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_sql_plans(spark, odd):
    for df in [lake.report_suite(spark, odd), telemetry.parse_messages(spark, odd),
               alerts.open_inbox(spark, odd), tickets.backfill_rows(spark, odd), geo.pixel_weights(spark, odd)]:
        p = _plan(df)
        assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_broadcast_only_under_the_bound(spark):
    small = spark.range(10)
    big = spark.range(100)
    j1 = spark.range(1000).join(broadcast_if_small(small, 50), "id")
    j2 = spark.range(1000).join(broadcast_if_small(big, 50), "id")
    assert "strategy=broadcast" in j1._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in j2._jdf.queryExecution().optimizedPlan().toString().lower()


def test_header_filter_and_pruning_reach_the_scan(spark, odd):
    plan = _plan(tickets.validate_tickets(spark, odd))
    assert "PushedFilters: [IsNotNull(line_no), GreaterThan(line_no,1)]" in plan
    scan = [ln for ln in plan.split("\n") if "FileScan parquet" in ln][0]
    assert "source_file" not in scan.split("ReadSchema")[-1]
