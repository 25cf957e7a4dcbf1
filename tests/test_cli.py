"""The command line runs registered jobs."""

from curbwatch.__main__ import main
from curbwatch.jobs import jobs


def test_registry_has_the_jobs():
    names = set(jobs())
    for n in ["report_suite", "parse_messages", "ticket_backfill", "heatmap_render", "stream_ingest",
              "alert_backlog_daily", "violation_volume_forecast"]:
        assert n in names
    assert "curated" not in names and "records" not in names


def test_run_a_job_to_a_folder(spark, small, tmp_path, capsys):
    out = str(tmp_path / "weekday")
    assert main(["weekday_ranking", small, "--out", out, "--show", "3"], spark=spark) == 0
    assert spark.read.parquet(out).count() > 0
    assert "weekday" in capsys.readouterr().out
