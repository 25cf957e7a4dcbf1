"""Reading the lake from files gives the same observations as the table."""

import os

from pyspark.sql import functions as F

from curbwatch.operators import observations as obs
from curbwatch.operators import reports
from curbwatch.sources.lake import read_lake_files, with_line_ids
from curbwatch.sources.tables import read_table
from tests import reference as ref


def test_lake_files_round_trip(spark, odd, tmp_path):
    root = tmp_path / "drone-lake"
    by_object = {}
    for r in ref.table(odd, "lake_lines"):
        if r["bucket"] == "drone-lake":
            by_object.setdefault(r["object_key"], []).append(r["line"])
    for key, lines in by_object.items():
        p = root / key
        os.makedirs(p.parent, exist_ok=True)
        # one object per key; lines keep their carriage returns
        p.write_bytes(("\n".join(lines) + "\n").encode("utf-8"))
    files = with_line_ids(read_lake_files(spark, str(root), "drone-lake"))
    table = read_table(spark, odd, "lake_lines").filter(F.col("bucket") == "drone-lake")
    cols = obs.DEDUPE_COLUMNS

    def rows(df):
        return sorted((tuple(r) for r in obs.dedupe_observations(obs.read_observations(df)).select(*cols).collect()),
                      key=lambda t: tuple(str(x) for x in t))
    assert rows(files) == rows(table)
    got_keys = {r.object_key for r in files.select("object_key").distinct().collect()}
    assert got_keys == set(by_object)


def test_preview_keeps_key_order(spark, odd):
    from curbwatch.plans import lake
    hours = lake.violations_by_hour(spark, odd)
    top = reports.preview(hours, ["source", "hour"], 5).collect()
    assert [(r.source, r.hour) for r in top] == sorted((r.source, r.hour) for r in hours.collect())[:5]
