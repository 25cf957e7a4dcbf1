"""Repair and compaction of the lake; observations and lines not read from a table are made up."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import lake_upkeep
from curbwatch.schemas import OBSERVATION
from curbwatch.sources import versions
from curbwatch.sources.tables import read_table

ROWS = [("1", "v", "i", 38, "2023-04-01T10:00", 41.0, -73.0)] * 5 + [("1", None, None, None, None, None, None)] * 3 + [
    ("2", "", "i", 38, "x", 0.0, -73.0), ("2", None, "i", 38, "x", 0.0, -73.0)]


def copies(df):
    return Counter(tuple(r) for r in df.collect())


def test_repair_restores_every_copy(spark, tmp_path):
    log, path = spark.createDataFrame(ROWS, OBSERVATION), str(tmp_path / "lake")
    spark.createDataFrame(ROWS[3:7] + [("9", None, None, 1, None, 1.0, 1.0)], OBSERVATION).write.parquet(path)
    missing = copies(lake_upkeep.repair_lake(log, path))
    assert missing == Counter([(*ROWS[0], 3), (*ROWS[5], 1), (*ROWS[8], 1), (*ROWS[9], 1)])
    lake = copies(spark.read.parquet(path))
    assert lake - Counter(ROWS) == Counter([("9", None, None, 1, None, 1.0, 1.0)]) and not Counter(ROWS) - lake
    assert lake_upkeep.repair_lake(log, path).count() == 0 and copies(spark.read.parquet(path)) == lake


def hour():
    return F.substring("object_key", 1, 13).alias("hour")


def compacted(spark, root):
    key = F.format_string("%04d/%02d/%02d/%02d", "year", "month", "day", "hour")
    return copies(lake_upkeep.read_compacted(spark, root).select(key, "bucket", "line"))


def test_compaction_keeps_every_line(spark, odd, tmp_path):
    lines, root = read_table(spark, odd, "lake_lines"), str(tmp_path)
    want = copies(lines.select(hour(), "bucket", "line"))
    for size in (1 << 20, 200):
        rows = lake_upkeep.compact_lake(lines, root, size).collect()
        assert compacted(spark, root) == want
        objects = {(r.bucket, r.hour): r.n for r in lines.groupBy("bucket", hour()).agg(F.count_distinct("object_key").alias("n")).collect()}
        assert {(r.bucket, f"{r.year:04}/{r.month:02}/{r.day:02}/{r.hour:02}"): r.objects for r in rows} == objects
        assert sum(r.lines for r in rows) == lines.count() and all(1 <= r.files <= r.objects for r in rows)
        assert size == 200 or all(r.files == 1 for r in rows)


def test_a_stopped_compaction_changes_nothing(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    schema = "bucket string, object_key string, line string"
    first = spark.createDataFrame([("b", "2023/04/01/10/a", "1;\r"), ("b", "2023/04/01/10/b", ""), ("b", "2023/04/01/10/b", "")], schema)
    lake_upkeep.compact_lake(first, root)
    before = compacted(spark, root)
    assert before == Counter([("2023/04/01/10", "b", "1;\r"), ("2023/04/01/10", "b", ""), ("2023/04/01/10", "b", "")])

    def stop(*_):
        raise RuntimeError("stopped before the version was listed")

    more = first.union(spark.createDataFrame([("b", "2023/04/01/11/a", "2")], schema))
    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(versions, "finish", stop)
        lake_upkeep.compact_lake(more, root)
    assert compacted(spark, root) == before
    lake_upkeep.compact_lake(more, root)
    assert compacted(spark, root) == before + Counter([("2023/04/01/11", "b", "2")])


def test_empty_lake(spark, tmp_path):
    assert lake_upkeep.read_compacted(spark, str(tmp_path)).count() == 0
    none = spark.createDataFrame([], "bucket string, object_key string, line string")
    assert lake_upkeep.compact_lake(none, str(tmp_path)).count() == 0
