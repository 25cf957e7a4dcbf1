"""Alert routing, de-duplication and the inbox against a Python reference."""

import collections
import datetime as dt

from pyspark.sql import functions as F

from curbwatch.operators import alerts as ops
from curbwatch.plans import alerts as plans
from tests import reference as ref


def _urgent(base):
    """record_id -> (received_at, body) for parsed records with code 100."""
    out = {}
    for r in ref.table(base, "drone_messages"):
        payload, _, reason, msg = ref.parse_payload(r["value"])
        if reason is None and ref.parsed_message(msg)["violation_code"] == 100:
            out[r["record_id"]] = (r["received_at"].replace(tzinfo=None), payload)
    return out


def _ms(ts):
    return str((ts - dt.datetime(1970, 1, 1)) // dt.timedelta(milliseconds=1))


def test_envelopes(spark, odd):
    got = {r.record_id: (r.group_id, r.dedup_id, r.body, r.received_at)
           for r in plans.alert_envelopes(spark, odd).collect()}
    want = {rid: (_ms(t), _ms(t), body, t) for rid, (t, body) in _urgent(odd).items()}
    assert got == want


def test_filter_alerts_codes(spark):
    # made-up payloads: quoted and bare 100 qualify, "10" and heartbeats do not
    vals = [b'{"DroneId": "1", "violation": {"violationCode": "100"}, "date": "d"}',
            b'xx{"DroneId": "2", "violation": {"violationCode": 100}, "date": "d"}',
            b'{"DroneId": "3", "violation": {"violationCode": "10"}, "date": "d"}',
            b'{"DroneId": "4", "date": "d"}',
            b'{"DroneId": "5", "violation": {"violationCode": "abc"}, "date": "d"}']
    recs = spark.createDataFrame(
        [(i, "t", 0, dt.datetime(2023, 1, 1, 0, 0, i), bytearray(v)) for i, v in enumerate(vals)],
        "record_id long, topic string, topic_partition int, received_at timestamp, value binary")
    assert sorted(r.drone_id for r in ops.filter_alerts(recs).collect()) == ["1", "2"]


def test_distinct_alerts_and_queue_rule(spark, odd):
    urgent = _urgent(odd)
    by_key = {}
    for rid, (t, body) in urgent.items():
        k = (_ms(t), body)
        by_key[k] = min(by_key.get(k, t), t)
    got = {(r.dedup_id, r.body): r.received_at for r in plans.alert_rows(spark, odd).collect()}
    assert got == by_key
    first = {}
    for rid, (t, body) in sorted(urgent.items()):
        first.setdefault(_ms(t), (rid, body))
    got = {r.dedup_id: (r.record_id, r.body)
           for r in ops.one_per_millisecond(plans.envelopes(spark, odd)).collect()}
    assert got == first


def test_inbox_dismissals_and_next(spark, odd):
    urgent = _urgent(odd)
    first_seen = {}
    for t, body in urgent.values():
        first_seen[body] = min(first_seen.get(body, t), t)
    dismissed = collections.defaultdict(list)
    for d in ref.table(odd, "alert_dismissals"):
        dismissed[d["body"]].append(d["dismissed_at"].replace(tzinfo=None))
    open_ = {b: t for b, t in first_seen.items() if b not in dismissed}
    got = {r.body: r.first_seen for r in plans.open_inbox(spark, odd).collect()}
    assert got == open_
    top = sorted(open_.items(), key=lambda kv: (kv[1], kv[0].encode()))[:10]
    got = [(r.position, r.body, r.first_seen) for r in plans.next_alerts(spark, odd).collect()]
    assert got == [(i + 1, b, t) for i, (b, t) in enumerate(top)]
    resp = {r.body: (r.first_seen, r.first_dismissed, r.dismissals, r.response_seconds)
            for r in plans.alert_response_times(spark, odd).collect()}
    want = {b: (t, min(dismissed[b]), len(dismissed[b]), (min(dismissed[b]) - t).total_seconds())
            for b, t in first_seen.items() if b in dismissed}
    assert set(resp) == set(want)
    for b in want:
        assert resp[b][:3] == want[b][:3] and abs(resp[b][3] - want[b][3]) < 1e-6
    kept = plans.dismiss_alerts(spark, odd)
    assert kept.filter(F.col("body").isin(list(dismissed))).count() == 0


def test_merge_inbox_laws(spark):
    # made-up bodies and arrival times
    t = [dt.datetime(2023, 1, 1, h) for h in range(4)]
    held = spark.createDataFrame([("a", t[1]), ("b", t[2])], "body string, first_seen timestamp")
    new = spark.createDataFrame([("a", t[0]), ("c", t[3]), ("c", t[2])], "body string, first_seen timestamp")
    once = {r.body: r.first_seen for r in ops.merge_alert_inbox(held, new).collect()}
    assert once == {"a": t[0], "b": t[2], "c": t[2]}
    twice = ops.merge_alert_inbox(ops.merge_alert_inbox(held, new), new)
    assert {r.body: r.first_seen for r in twice.collect()} == once
    swapped = ops.merge_alert_inbox(new.groupBy("body").agg(F.min("first_seen").alias("first_seen")), held)
    assert {r.body: r.first_seen for r in swapped.collect()} == once


def test_alert_details(spark, odd):
    got = {r.body: (r.drone_id, r.day, r.time, r.latitude, r.longitude)
           for r in plans.alert_details(spark, odd).collect()}
    for _, body in _urgent(odd).values():
        m = ref.parsed_message(ref.parse_payload(body.encode())[3])
        d = m["date"]
        assert got[body] == (m["drone_id"], None if d is None else d[:10],
                             None if d is None else d[11:19], m["latitude"], m["longitude"])


def test_alert_backlog_daily(spark, odd):
    urgent = _urgent(odd)
    first = {}
    for t, body in urgent.values():
        first[body] = min(first.get(body, t), t)
    closed = {}
    for d in ref.table(odd, "alert_dismissals"):
        t = d["dismissed_at"].replace(tzinfo=None)
        closed[d["body"]] = min(closed.get(d["body"], t), t)
    spans = [(f, closed.get(b)) for b, f in first.items() if closed.get(b) is None or closed[b] > f]
    got = {r.day: (r.opened, r.closed, r.open_at_end) for r in plans.alert_backlog_daily(spark, odd).collect()}
    day = min(got)
    while day <= max(got):
        end = dt.datetime.combine(day, dt.time()) + dt.timedelta(days=1)
        opened = sum(1 for f, _ in spans if f.date() == day)
        shut = sum(1 for _, c in spans if c is not None and c.date() == day)
        still = sum(1 for f, c in spans if f < end and (c is None or c >= end))
        assert got[day] == (opened, shut, still), day
        day += dt.timedelta(days=1)


def test_alerts_per_drone_day(spark, odd):
    per = collections.defaultdict(set)
    for t, body in _urgent(odd).values():
        m = ref.parsed_message(ref.parse_payload(body.encode())[3])
        per[(m["drone_id"], t.date())].add(body)
    got = {(r.drone_id, r.day): r.alerts for r in plans.alerts_per_drone_day(spark, odd).collect()}
    assert got == {k: len(v) for k, v in per.items()}


def test_stale_open_alerts(spark, odd):
    urgent = _urgent(odd)
    now = max(r["received_at"].replace(tzinfo=None) for r in ref.table(odd, "drone_messages"))
    first = {}
    for t, body in urgent.values():
        first[body] = min(first.get(body, t), t)
    dismissed = {d["body"] for d in ref.table(odd, "alert_dismissals")}
    want = {b: (now - t).total_seconds() / 3600 for b, t in first.items()
            if b not in dismissed and (now - t).total_seconds() / 3600 > 24}
    got = plans.stale_open_alerts(spark, odd).collect()
    assert {r.body for r in got} == set(want)
    for r in got:
        assert abs(r.waited_hours - want[r.body]) < 1e-6
    assert [r.waited_hours for r in got] == sorted((r.waited_hours for r in got), reverse=True)
