"""Streaming jobs: the final result equals the batch result in whatever order
records come, a restart neither loses nor repeats rows, and a replayed micro-batch writes nothing twice."""

import collections
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from curbwatch.operators import alerts as alert_ops
from curbwatch.operators import messages
from curbwatch.operators.activity import delivery_lag_seconds
from curbwatch.schemas import RECORD
from curbwatch.sources.tables import read_table
from curbwatch.streaming import alerts, ingest, windows
from tests import reference as ref

ONE = {"availableNow": True}


def _rows(df, cols=None):
    df = df.select(*(cols or df.columns))
    return collections.Counter(tuple(r) for r in df.collect())


def _split_log(base, folder, parts):
    """Write the message log as `parts` files in log order; return the paths."""
    t = pq.read_table(f"{base}/drone_messages.parquet")
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        piece = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append((piece, os.path.join(folder, f"part-{i}.parquet")))
    return paths


@pytest.fixture()
def two_part_log(small, tmp_path):
    """sf0.001 log in two files; the second appears only after the first run."""
    src = str(tmp_path / "log")
    parts = _split_log(small, src, 2)
    pq.write_table(parts[0][0], parts[0][1])

    def add_second():
        pq.write_table(parts[1][0], parts[1][1])
    return src, add_second


def test_ingest_equals_batch_across_restart(spark, small, two_part_log, tmp_path):
    src, add_second = two_part_log
    lake, quarantine, ck = (str(tmp_path / p) for p in ("lake", "quarantine", "ck"))
    ingest.stream_ingest(spark, src, lake, quarantine, ck)
    add_second()
    ingest.stream_ingest(spark, src, lake, quarantine, ck)
    records = read_table(spark, small, "drone_messages")
    cols = ["record_id", "drone_id", "violation_id", "image_id", "violation_code", "date",
            "latitude", "longitude"]
    assert _rows(spark.read.parquet(lake), cols) == _rows(messages.flatten_messages(
        messages.parse_messages(records)), cols)
    got = spark.read.parquet(lake)
    bad = got.filter((F.col("year") != F.year("received_at")) | (F.col("hour") != F.hour("received_at")))
    assert bad.count() == 0
    assert _rows(spark.read.parquet(quarantine), ["record_id", "reason"]) == \
        _rows(messages.message_rejects(records), ["record_id", "reason"])


def test_ingest_single_batch_on_odd_data(spark, odd, tmp_path):
    src = f"{odd}/drone_messages.parquet*"
    lake, quarantine, ck = (str(tmp_path / p) for p in ("lake", "quarantine", "ck"))
    ingest.stream_ingest(spark, src, lake, quarantine, ck)
    records = read_table(spark, odd, "drone_messages")
    cols = ["record_id", "drone_id", "violation_code", "date", "latitude", "longitude"]
    assert _rows(spark.read.parquet(lake), cols) == _rows(messages.flatten_messages(
        messages.parse_messages(records)), cols)


def test_replayed_batch_writes_nothing_twice(spark, small, tmp_path):
    src = str(tmp_path / "log")
    for piece, path in _split_log(small, src, 2):
        pq.write_table(piece, path)
    pos, vio, ck = (str(tmp_path / p) for p in ("positions", "violations", "ck"))
    ingest.write_split_tables(spark, src, pos, vio, ck, max_files_per_trigger=1)
    before = (spark.read.parquet(pos).count(), spark.read.parquet(vio).count())
    # simulate a failure after the last batch's writes but before its commit
    commits = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda s: (len(s), s))
    last = [c for c in commits if not c.startswith(".")][-1]
    os.remove(os.path.join(ck, "commits", last))
    crc = os.path.join(ck, "commits", f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)
    ingest.write_split_tables(spark, src, pos, vio, ck, max_files_per_trigger=1)
    after = (spark.read.parquet(pos).count(), spark.read.parquet(vio).count())
    assert before == after
    records = read_table(spark, small, "drone_messages")
    parsed = messages.parse_messages(records)
    assert _rows(spark.read.parquet(vio), ["record_id", "violation_id", "image_id", "violation_code"]) == \
        _rows(messages.split_violations(parsed))
    assert _rows(spark.read.parquet(pos), ["record_id", "drone_id", "violation_id", "date", "latitude",
                                          "longitude"]) == _rows(messages.split_positions(parsed))


def test_alert_streams_equal_batch_across_restart(spark, small, two_part_log, tmp_path):
    src, add_second = two_part_log
    outbox, ck1, dd, ck2, inbox, ck3 = (str(tmp_path / p) for p in
                                        ("outbox", "ck1", "dedup", "ck2", "inbox", "ck3"))
    for step in range(2):
        alerts.stream_alerts(spark, src, outbox, ck1)
        alerts.stream_dedupe_alerts(spark, src, dd, ck2)
        alerts.stream_alert_inbox(spark, outbox, inbox, ck3, trigger=ONE)
        if step == 0:
            add_second()
    records = read_table(spark, small, "drone_messages")
    env = alert_ops.alert_envelopes(records)
    assert _rows(spark.read.parquet(outbox), ["group_id", "dedup_id", "body", "received_at"]) == \
        _rows(alert_ops.distinct_alerts(env), ["group_id", "dedup_id", "body", "received_at"])
    assert _rows(spark.read.parquet(dd), ["dedup_id", "record_id", "body"]) == \
        _rows(alert_ops.one_per_millisecond(env), ["dedup_id", "record_id", "body"])
    dismissals = read_table(spark, small, "alert_dismissals")
    assert _rows(alerts.open_alerts(spark, inbox, dismissals)) == \
        _rows(alert_ops.open_inbox(alert_ops.distinct_alerts(env), dismissals), ["body", "first_seen"])


def test_hourly_counts_and_sessions(spark, small, two_part_log, tmp_path):
    src, add_second = two_part_log
    hc, ck1, ss, ck2, fl, ck3 = (str(tmp_path / p) for p in ("hourly", "ck1", "sessions", "ck2",
                                                              "fleet", "ck3"))
    for step in range(2):
        windows.stream_violation_counts_hourly(spark, src, hc, ck1)
        windows.stream_drone_sessions(spark, src, ss, ck2)
        windows.fleet_last_position(spark, src, fl, ck3)
        if step == 0:
            add_second()
    parsed = messages.parse_messages(read_table(spark, small, "drone_messages"))
    counts = windows.hourly_counts(spark, hc, ck1)
    want = (parsed.filter(F.col("violation_code").isNotNull())
            .groupBy(F.window("received_at", "1 hour").alias("w"), "violation_code").count()
            .select(F.col("w.start").alias("window_start"), "violation_code", F.col("count").alias("n")))
    assert _rows(counts, ["window_start", "violation_code", "n"]) == _rows(want)

    sessions = windows.drone_sessions(spark, ss, ck2)
    by_drone = collections.defaultdict(list)
    for r in parsed.filter(F.col("drone_id").isNotNull()).collect():
        by_drone[r.drone_id].append((r.received_at, r.has_violation))
    import datetime as dt
    gap = dt.timedelta(minutes=30)
    expected = collections.Counter()
    for d, evs in by_drone.items():
        evs.sort()
        start, last, n, v = evs[0][0], evs[0][0], 0, 0
        for t, hv in evs:
            if t - last >= gap:
                expected[(d, start, last + gap, n, v)] += 1
                start, n, v = t, 0, 0
            last, n, v = t, n + 1, v + int(bool(hv))
        expected[(d, start, last + gap, n, v)] += 1
    assert _rows(sessions, ["drone_id", "session_start", "session_end", "records", "violations"]) == expected

    fleet = windows.current_fleet(spark, fl)
    want = windows.latest_positions(parsed)
    cols = ["drone_id", "record_id", "received_at", "date", "latitude", "longitude"]
    assert _rows(fleet, cols) == _rows(want, cols)


def test_read_stream_and_late_arrivals(spark, odd, tmp_path):
    src = f"{odd}/drone_messages.parquet*"
    out, ck, late, ck2 = (str(tmp_path / p) for p in ("records", "ck", "late", "ck2"))
    ingest.read_message_stream(spark, src, out, ck)
    want = collections.Counter()
    seen = set()
    for r in ref.table(odd, "drone_messages"):
        if r["record_id"] not in seen:
            seen.add(r["record_id"])
            want[(r["record_id"], r["value"])] += 1
    got = collections.Counter((r.record_id, None if r.value is None else bytes(r.value))
                              for r in spark.read.parquet(out).collect())
    assert got == want
    ingest.stream_late_arrivals(spark, src, late, ck2)
    parsed = messages.parse_messages(read_table(spark, odd, "drone_messages"))
    batch = delivery_lag_seconds(parsed).filter(F.col("lag_seconds") > 3600)
    assert _rows(spark.read.parquet(late), ["record_id", "lag_seconds"]) == _rows(batch, ["record_id", "lag_seconds"])


def test_bounded_runs_over_a_spread_log(spark, small):
    """The plan functions spread a small log over the cores; results still
    equal the batch jobs."""
    from curbwatch.plans import streams
    records = read_table(spark, small, "drone_messages")
    env = alert_ops.alert_envelopes(records)
    cols = ["group_id", "dedup_id", "body", "received_at"]
    assert _rows(streams.stream_alerts(spark, small), cols) == _rows(alert_ops.distinct_alerts(env), cols)
    assert _rows(streams.stream_dedupe_alerts(spark, small), ["dedup_id", "record_id"]) == \
        _rows(alert_ops.one_per_millisecond(env), ["dedup_id", "record_id"])
    flat_cols = ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    assert _rows(streams.stream_ingest(spark, small), flat_cols) == \
        _rows(messages.flatten_messages(messages.parse_messages(records)), flat_cols)


def test_late_records_count_in_every_stream(spark, odd, tmp_path):
    """Three days of the log out of receipt order, a file per trigger, with a stop in between."""
    src, at = str(tmp_path / "log"), lambda name: str(tmp_path / name)
    days = read_table(spark, odd, "drone_messages").filter("received_at >= '2023-04-10' and received_at < '2023-04-13'")
    odd = at("days")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")  # as in the given log
    days.orderBy(F.xxhash64("record_id", "value")).coalesce(1).write.parquet(f"{odd}/drone_messages.parquet")
    parts = _split_log(odd, src, 4)
    for half in (parts[:2], parts[2:]):
        for piece, path in half:
            pq.write_table(piece, path)
        one = {"max_files_per_trigger": 1}
        ingest.read_message_stream(spark, src, at("records"), at("c1"), **one)
        ingest.stream_ingest(spark, src, at("lake"), at("quarantine"), at("c2"), **one)
        ingest.write_split_tables(spark, src, at("positions"), at("violations"), at("c3"), **one)
        ingest.stream_late_arrivals(spark, src, at("late"), at("c4"), **one)
        windows.stream_violation_counts_hourly(spark, src, at("hourly"), at("c5"), **one)
        windows.stream_drone_sessions(spark, src, at("sessions"), at("c6"), **one)
        windows.fleet_last_position(spark, src, at("fleet"), at("c7"), **one)
        alerts.stream_alerts(spark, src, at("outbox"), at("c8"), **one)
        alerts.stream_alert_inbox(spark, at("outbox"), at("inbox"), at("c9"), trigger=ONE)
    records = read_table(spark, odd, "drone_messages")
    parsed = messages.parse_messages(records).persist()
    read = lambda name: spark.read.parquet(at(name))
    assert read("records").count() == records.select("record_id").distinct().count()
    assert _rows(read("lake"), ["record_id", "drone_id", "date"]) == _rows(parsed, ["record_id", "drone_id", "date"])
    assert _rows(read("quarantine"), ["record_id", "reason"]) == _rows(messages.message_rejects(records), ["record_id", "reason"])
    assert _rows(read("positions"), ["record_id", "date"]) == _rows(parsed, ["record_id", "date"])
    assert _rows(read("late"), ["record_id"]) == _rows(delivery_lag_seconds(parsed).filter("lag_seconds > 3600"), ["record_id"])
    counted = parsed.filter("violation_code is not null")
    assert windows.hourly_counts(spark, at("hourly"), at("c5")).agg(F.sum("n")).first()[0] == counted.count()
    flown = parsed.filter("drone_id is not null")
    one_go = windows.merge_sessions(windows.session_pieces(flown))
    assert _rows(windows.drone_sessions(spark, at("sessions"), at("c6")), ["drone_id", "session_start", "records", "violations"]) == \
        _rows(one_go, ["drone_id", "first", "records", "violations"])
    assert _rows(windows.current_fleet(spark, at("fleet"))) == _rows(windows.latest_positions(parsed))
    env = alert_ops.distinct_alerts(alert_ops.alert_envelopes(records))
    assert _rows(read("outbox"), ["dedup_id", "body"]) == _rows(env, ["dedup_id", "body"])
    dismissals = spark.createDataFrame([], "body string, dismissed_at timestamp")
    assert _rows(alerts.open_alerts(spark, at("inbox"), dismissals)) == _rows(alert_ops.open_inbox(env, dismissals), ["body", "first_seen"])
    newest = parsed.agg(F.max("received_at")).first()[0]
    closed = windows.hourly_counts(spark, at("hourly"), at("c5"), closed_only=True)
    assert _rows(closed) == _rows(windows.hourly_counts(spark, at("hourly"), at("c5")).filter(F.col("window_end") + F.expr("INTERVAL 10 MINUTES") <= F.lit(newest)))


def test_hours_and_sessions_are_written_when_they_close(spark, tmp_path):
    """Made-up messages: violations and heartbeats of two drones, some of them late."""
    import datetime as dt
    src, at = str(tmp_path / "log"), lambda name: str(tmp_path / name)
    sent = []

    def receive(*records):
        rows = []
        for minute, drone, code in records:
            violation = f', "violation": {{"violationCode": "{code}"}}' if code else ""
            rows.append((len(sent) + len(rows), "t", 0, dt.datetime(2023, 4, 1, 10) + dt.timedelta(minutes=minute), f'{{"DroneId": "{drone}"{violation}}}'.encode()))
        sent.extend(rows)
        spark.createDataFrame(rows + sent[:1], RECORD).coalesce(1).write.mode("append").parquet(src)  # with a redelivered copy
        windows.stream_violation_counts_hourly(spark, src, at("hours"), at("c1"))
        windows.stream_drone_sessions(spark, src, at("sessions"), at("c2"))
        hours = [{(r.window_start.hour, r.violation_code): r.n for r in windows.hourly_counts(spark, at("hours"), at("c1"), x).collect()} for x in (True, False)]
        flown = [{(r.drone_id, r.session_start.hour * 60 + r.session_start.minute - 600): r.records for r in windows.drone_sessions(spark, at("sessions"), at("c2"), x).collect()}
                 for x in (True, False)]
        return hours, flown

    assert receive((5, 1, 38), (50, 1, 38), (65, 2, 38)) == ([{}, {(10, 38): 2, (11, 38): 1}], [{("1", 5): 1}, {("1", 5): 1, ("1", 50): 1, ("2", 65): 1}])
    # A heartbeat closes the hour from ten and the first session.
    assert receive((72, 2, None)) == ([{(10, 38): 2}, {(10, 38): 2, (11, 38): 1}], [{("1", 5): 1}, {("1", 5): 1, ("1", 50): 1, ("2", 65): 2}])
    # A late record corrects the closed hour and joins a written session with an open one.
    assert receive((30, 1, 38)) == ([{(10, 38): 3}, {(10, 38): 3, (11, 38): 1}], [{("1", 5): 1}, {("1", 5): 3, ("2", 65): 2}])
    assert receive((130, 3, None)) == ([{(10, 38): 3, (11, 38): 1}] * 2, [{("1", 5): 3, ("2", 65): 2}, {("1", 5): 3, ("2", 65): 2, ("3", 130): 1}])


def test_a_stopped_fleet_update_loses_no_drone(spark, small, tmp_path, monkeypatch):
    from curbwatch.sources import versions
    src, at = str(tmp_path / "log"), lambda name: str(tmp_path / name)
    os.makedirs(src)
    (first, one), (second, two) = _split_log(small, src, 2)
    pq.write_table(first, one)
    windows.fleet_last_position(spark, src, at("fleet"), at("ck"))
    before = _rows(windows.current_fleet(spark, at("fleet")))
    pq.write_table(second, two)

    def stop(*_):
        raise RuntimeError("stopped before the version was listed")

    with monkeypatch.context() as m, pytest.raises(Exception):
        m.setattr(versions, "finish", stop)
        windows.fleet_last_position(spark, src, at("fleet"), at("ck"))
    assert before and _rows(windows.current_fleet(spark, at("fleet"))) == before
    windows.fleet_last_position(spark, src, at("fleet"), at("ck"))
    assert _rows(windows.current_fleet(spark, at("fleet"))) == _rows(windows.latest_positions(messages.parse_messages(read_table(spark, small, "drone_messages"))))


def test_a_log_without_alerts_or_violations(spark, small, tmp_path):
    src, at = str(tmp_path / "log"), lambda name: str(tmp_path / name)
    quiet = messages.parse_messages(read_table(spark, small, "drone_messages")).filter("not has_violation").select("record_id")
    read_table(spark, small, "drone_messages").join(quiet, "record_id", "left_semi").limit(50).write.parquet(src)
    ingest.write_split_tables(spark, src, at("positions"), at("violations"), at("c1"))
    alerts.stream_alerts(spark, src, at("outbox"), at("c2"))
    alerts.stream_alert_inbox(spark, at("outbox"), at("inbox"), at("c3"), trigger=ONE)
    assert alerts.open_alerts(spark, at("inbox"), read_table(spark, small, "alert_dismissals")).count() == 0
    from curbwatch.streaming.common import stored
    assert stored(spark, at("violations"), ingest.VIOLATIONS).count() == 0 < stored(spark, at("positions"), ingest.POSITIONS).count()


def test_an_earlier_arrival_lowers_first_seen(spark, tmp_path):
    from datetime import datetime
    inbox, outbox, ck = (str(tmp_path / name) for name in ("inbox", "outbox", "ck"))
    dismissals = spark.createDataFrame([], "body string, dismissed_at timestamp")
    for batch, minute in enumerate((30, 5, 45)):
        spark.createDataFrame([("1", "1", "made-up alert", datetime(2023, 4, 1, 10, minute), batch)], "group_id string, dedup_id string, body string, received_at timestamp, batch_id long") \
            .write.mode("append").partitionBy("batch_id").parquet(outbox)
        alerts.stream_alert_inbox(spark, outbox, inbox, ck, trigger=ONE)
    assert [r.first_seen.minute for r in alerts.open_alerts(spark, inbox, dismissals).collect()] == [5]
