"""Telemetry parsing against an independent Python parser."""

import os

from pyspark.sql import functions as F

from curbwatch.operators import messages, observations
from curbwatch.plans import telemetry
from curbwatch.sources.tables import read_table
from tests import reference as ref


def _expected(base):
    out = {}
    for r in ref.table(base, "drone_messages"):
        payload, prefix, reason, msg = ref.parse_payload(r["value"])
        out[r["record_id"]] = (r, payload, prefix, reason, msg)
    return out


def test_prefix_and_payload(spark, odd):
    got = {r.record_id: r for r in messages.strip_payload_prefix(
        read_table(spark, odd, "drone_messages")).collect()}
    exp = _expected(odd)
    assert set(got) == set(exp)
    for rid, (_, payload, prefix, _, _) in exp.items():
        assert got[rid].payload == payload, rid
        assert got[rid].prefix_bytes == prefix, rid


def test_parse_and_rejects_partition_the_records(spark, odd):
    records = read_table(spark, odd, "drone_messages")
    parsed = {r.record_id: r.asDict() for r in messages.parse_messages(records).collect()}
    rejects = {r.record_id: r.reason for r in messages.message_rejects(records).collect()}
    exp = _expected(odd)
    assert not set(parsed) & set(rejects)
    assert set(parsed) | set(rejects) == set(exp)
    for rid, (row, _, _, reason, msg) in exp.items():
        if reason is not None:
            assert rejects.get(rid) == reason, (rid, row["value"])
            continue
        want = ref.parsed_message(msg)
        have = parsed[rid]
        for k, v in want.items():
            assert ref.close(have[k], v), (rid, k, have[k], v, row["value"])


def test_encode_delimited_reads_back(spark, odd):
    """Encoding then typing the line as the lake does gives the flat row back."""
    flat = messages.flatten_messages(messages.parse_messages(read_table(spark, odd, "drone_messages")))
    lines = messages.encode_delimited(flat).withColumnRenamed("record_id", "line_id") \
        .withColumn("bucket", F.lit("drone-lake"))
    typed = observations.read_observations(lines).withColumnRenamed("line_id", "record_id")
    cols = ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    a = {r[0]: tuple(r[1:]) for r in flat.select("record_id", *cols).collect()}
    b = {r[0]: tuple(r[1:]) for r in typed.select("record_id", *cols).collect()}
    assert a == b
    assert lines.filter(F.size(F.split("line", ";", -1)) != 7).count() == 0


def test_split_layouts(spark, odd):
    parsed = messages.parse_messages(read_table(spark, odd, "drone_messages"))
    n = parsed.count()
    assert messages.split_positions(parsed).count() == n
    assert (messages.split_violations(parsed).count()
            == parsed.filter(F.col("has_violation")).count())


def test_only_one_whole_object_is_accepted(spark):
    good = '{"DroneId":"1"}'
    # Made-up payloads that go on after the object, or don't end.
    cases = {good: True, good + " \n": True, good + "]": False, good + "] junk": False, good + "," + good + "] x": False, good + "," + good: False,
             good + "} x": False, good + "}": False, good[:-1]: False, '{"DroneId":"1","x":[1,2]}': True, "{}": True}
    rows = spark.createDataFrame([(k, None, bytearray(text.encode())) for k, text in enumerate(cases)], "record_id long, received_at timestamp, value binary")
    got = {r.record_id: r.reason is None for r in messages.decode_records(rows).collect()}
    assert list(cases.values()) == [got[k] for k in range(len(cases))]


def test_rejects_are_stored_in_quarantine(spark, odd):
    want = sorted((rid, reason) for rid, (_, _, _, reason, _) in _expected(odd).items() if reason)
    for _ in range(2):  # a second run adds nothing
        got = telemetry.message_rejects(spark, odd)
        folders = {os.path.dirname(f) for f in got.inputFiles()}
        assert [os.path.basename(f) for f in folders] == ["quarantine"]
        stored = spark.read.parquet(*folders).select("record_id", "reason").collect()
        assert sorted(map(tuple, stored)) == want == sorted((r.record_id, r.reason) for r in got.collect())
