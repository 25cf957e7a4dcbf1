"""Every chain of operators accepts empty inputs and returns empty results."""

from curbwatch.operators import alerts, distribution, messages, observations, quality, reports
from curbwatch.schemas import RECORD

LAKE = "line_id long, bucket string, object_key string, line string"
POINTS = "point_id long, lat_text string, lon_text string"
DISMISSALS = "dismissal_id long, body string, dismissed_at timestamp, operator string"


def test_empty_telemetry_and_alerts(spark):
    recs = spark.createDataFrame([], RECORD)
    assert messages.parse_messages(recs).count() == 0
    assert messages.message_rejects(recs).count() == 0
    env = alerts.alert_envelopes(recs)
    rows = alerts.distinct_alerts(env)
    dis = spark.createDataFrame([], DISMISSALS)
    assert alerts.next_alerts(alerts.open_inbox(rows, dis)).count() == 0
    assert alerts.alert_backlog_daily(rows, dis).count() == 0
    assert alerts.alert_details(rows).count() == 0


def test_empty_lake(spark):
    cur = observations.curate_observations(spark.createDataFrame([], LAKE))
    suite = reports.report_suite(reports.observation_summary(cur))
    assert suite.count() == 0
    assert reports.code_distribution(reports.violations_by_code(cur).select("violation_code", "n")).count() == 0
    assert quality.lake_line_quality(spark.createDataFrame([], LAKE)).count() == 0


def test_zero_weights_draw_nothing(spark):
    codes = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], "violation_code int, weight long, description string")
    ids = spark.range(5).withColumnRenamed("id", "record_id")
    assert distribution.weighted_assign(ids, codes).count() == 0
