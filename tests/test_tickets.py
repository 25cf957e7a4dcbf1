"""Ticket export jobs against a Python reference and the documented edge cases."""

import collections
import os

from pyspark.sql import functions as F

from curbwatch.functions import tickets as tf
from curbwatch.operators import observations as obs
from curbwatch.operators import tickets as ops
from curbwatch.plans import tickets as plans
from curbwatch.sources.tables import read_table
from tests import reference as ref


def _data_lines(base):
    return [r for r in ref.table(base, "ticket_exports") if r["line_no"] > 1]


def test_fields_match_reference_splitter(spark, odd):
    got = {r.line_id: (r.n_fields, r.fields) for r in plans.read_raw_tickets(spark, odd).collect()}
    lines = _data_lines(odd)
    assert len(got) == len(lines)
    for r in lines:
        f = ref.split_csv(r["line"])
        assert got[r["line_id"]] == (len(f), f), r["line"]


def test_quoted_fields(spark):
    # made-up export lines with quotes, doubled quotes and empty fields
    rows = [('a,"b, c",d',), ('"O""ALDER ST",,x',), (',',), ('',), ('"",""""',), ('"abc"def,g',)]
    df = spark.createDataFrame(rows, "line string").select(tf.split_csv_line(F.col("line")).alias("f"))
    got = [r.f for r in df.collect()]
    assert got == [ref.split_csv(r[0]) for r in rows]
    assert got[0] == ["a", "b, c", "d"] and got[1] == ['O"ALDER ST', "", "x"]


def test_validation_reasons(spark, odd):
    got = {r.line_id: r.reject_reason for r in plans.validate_tickets(spark, odd).collect()}
    for r in _data_lines(odd):
        assert got[r["line_id"]] == ref.ticket_reason(ref.split_csv(r["line"])), r["line"]


def test_time_rules(spark):
    # the documented conversions, including the odd-suffix rules
    cases = {"0752A": "07:52:00", "0143P": "13:43:00", "1240P": "12:40:00", "1215A": "00:15:00",
             "1215X": "00:15:00", "0015P": "12:15:00", "1330P": "01:30:00", "0752a": "19:52:00",
             "2730A": "27:30:00", "0775A": "07:75:00", "0752": "00:00:00", "07.2A": "00:00:00",
             "": "00:00:00"}
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r.t: (r.h, r.v) for r in df.select("t", tf.time_24h(F.col("t")).alias("h"),
                                                   tf.time_is_valid(F.col("t")).alias("v")).collect()}
    for k, v in cases.items():
        assert got[k] == (v, ref.time_24h(k)[1]), k
    assert got["2730A"][1] and got["0752a"][1] and not got["0752"][1] and not got[""][1]


def test_date_rules(spark):
    # made-up issue dates: valid, impossible, leap days, ISO, typo year
    cases = ["08/04/2013", "02/30/2023", "02/29/2024", "02/29/2023", "2023-01-05", "13/01/2023",
             "01/01/2032", "1/5/2023", "04/31/2023", "12/31/9999"]
    df = spark.createDataFrame([(c,) for c in cases], "d string")
    got = {r.d: r.iso for r in df.select("d", tf.iso_date_of_us_date(F.col("d")).alias("iso")).collect()}
    assert got == {c: ref.us_date_to_iso(c) for c in cases}


def test_backfill_rows(spark, odd):
    precincts = {r["precinct"]: r for r in ref.table(odd, "precincts")}
    got = {r.line_id: r for r in plans.backfill_rows(spark, odd).collect()}
    n_acc = 0
    for r in _data_lines(odd):
        f = ref.split_csv(r["line"])
        if ref.ticket_reason(f) is not None:
            assert r["line_id"] not in got
            continue
        n_acc += 1
        g = got[r["line_id"]]
        p = precincts.get(int(f[14]))
        assert g.precinct == int(f[14])
        assert g.geocode_matched == (p is not None)
        assert (g.latitude, g.longitude) == ((p["latitude"], p["longitude"]) if p else
                                             (tf.FALLBACK_LATITUDE, tf.FALLBACK_LONGITUDE))
        assert g.violation_id == f[0] and g.drone_id is None and g.image_id is None
        assert g.violation_code == ref.int_or_none(f[5])
        assert g.date == ref.us_date_to_iso(f[4]) + "T" + ref.time_24h(f[19])[0]
        assert g.time_valid == ref.time_24h(f[19])[1]
    assert len(got) == n_acc


def test_accepted_rejected_and_headers_cover_input(spark, odd):
    exports = read_table(spark, odd, "ticket_exports")
    raw = ops.read_raw_tickets(exports)
    acc = ops.backfill(raw, read_table(spark, odd, "precincts")).count()
    rej = ops.rejects(raw).count()
    headers = exports.filter(F.col("line_no") == 1).count()
    assert acc + rej + headers == exports.count()


def test_observation_lines_read_back(spark, odd):
    rows = plans.backfill_rows(spark, odd)
    lines = ops.observation_lines(rows).withColumn("bucket", F.lit("ticket-lake"))
    typed = {r.line_id: tuple(r)[2:] for r in obs.read_observations(lines).collect()}
    cols = ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    want = {r.line_id: tuple(r)[1:] for r in rows.select("line_id", *cols).collect()}
    assert typed == want


def test_top_codes_per_precinct(spark, odd):
    rows = plans.backfill_rows(spark, odd).collect()
    seen, counts = set(), collections.Counter()
    for r in rows:
        if r.violation_code is None or r.line in seen:
            continue
        seen.add(r.line)
        counts[(r.precinct, r.violation_code)] += 1
    per = collections.defaultdict(list)
    for (p, c), n in counts.items():
        per[p].append((-n, c))
    want = {(p, i + 1): (c, -n) for p, v in per.items() for i, (n, c) in enumerate(sorted(v)[:3])}
    got = {(r.precinct, r.rank): (r.violation_code, r.n) for r in plans.top_codes_per_precinct(spark, odd).collect()}
    assert got == want


def test_precinct_counts_sum_to_accepted(spark, odd):
    counts = plans.precinct_ticket_counts(spark, odd)
    total = counts.agg(F.sum("tickets")).first()[0]
    assert total == plans.backfill_rows(spark, odd).count()
    assert counts.filter(F.col("precinct") == 0).select("geocode_matched").first()[0] is False


def test_geocode_is_a_broadcast_join(spark, odd):
    plan = plans.geocode_precincts(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_backfill_rerun_adds_nothing(spark, odd, tmp_path):
    exports = read_table(spark, odd, "ticket_exports")
    precincts = read_table(spark, odd, "precincts")
    out = str(tmp_path / "backfill")
    plans.write_backfill(exports, precincts, out)
    first = (spark.read.parquet(f"{out}/rows").count(), spark.read.text(f"{out}/lake").count(),
             spark.read.parquet(f"{out}/rejects").count())
    plans.write_backfill(exports, precincts, out)
    second = (spark.read.parquet(f"{out}/rows").count(), spark.read.text(f"{out}/lake").count(),
              spark.read.parquet(f"{out}/rejects").count())
    assert first == second
    assert first[0] == first[1]


def test_ticket_time_quality(spark, odd):
    got = {r.source_file: (r.accepted, r.midnight_defaults) for r in plans.ticket_time_quality(spark, odd).collect()}
    want = collections.defaultdict(lambda: [0, 0])
    for r in _data_lines(odd):
        f = ref.split_csv(r["line"])
        if ref.ticket_reason(f) is None:
            want[r["source_file"]][0] += 1
            want[r["source_file"]][1] += 0 if ref.time_24h(f[19])[1] else 1
    assert got == {k: tuple(v) for k, v in want.items()}


def test_per_line_ticket_queries(spark, odd):
    lines = {r["line_id"]: ref.split_csv(r["line"]) for r in _data_lines(odd)}

    def at(f, i):
        return f[i] if i < len(f) else None
    got = {r.line_id: tuple(r)[1:] for r in plans.extract_ticket_fields(spark, odd).collect()}
    assert got == {k: (at(f, 0), at(f, 4), at(f, 5), at(f, 14), at(f, 19)) for k, f in lines.items()}
    times = {r.line_id: (r.time_text, r.time_24h, r.time_valid) for r in plans.normalize_ticket_times(spark, odd).collect()}
    assert times == {k: (f[19], *ref.time_24h(f[19])) for k, f in lines.items() if len(f) > 19}
    checks = {r.line_id: (r.time_text, r.time_valid) for r in plans.check_ticket_times(spark, odd).collect()}
    assert checks == {k: (t, v) for k, (t, _, v) in times.items()}
    dates = {r.line_id: (r.issue_date, r.date_iso) for r in plans.normalize_ticket_dates(spark, odd).collect()}
    assert dates == {k: (f[4], ref.us_date_to_iso(f[4])) for k, f in lines.items() if len(f) > 4}
    composed = {r.line_id: r.date for r in plans.compose_ticket_datetimes(spark, odd).collect()}
    want = {}
    for k, f in lines.items():
        if len(f) > 19:
            iso = ref.us_date_to_iso(f[4])
            want[k] = None if iso is None else iso + "T" + ref.time_24h(f[19])[0]
    assert composed == want


def test_written_ticket_lake_reads_back(spark, odd, tmp_path):
    out = str(tmp_path / "lake")
    plans.write_backfill(read_table(spark, odd, "ticket_exports"), read_table(spark, odd, "precincts"), out)
    text = spark.read.text(f"{out}/lake").select(F.monotonically_increasing_id().alias("line_id"),
                                                   F.lit("ticket-lake").alias("bucket"),
                                                   F.col("value").alias("line"))
    cols = ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    def key(t):
        return tuple(str(x) for x in t)
    typed = sorted((tuple(r) for r in obs.read_observations(text).select(*cols).collect()), key=key)
    stored = sorted((tuple(r) for r in spark.read.parquet(f"{out}/rows").select(*cols).collect()), key=key)
    assert typed == stored


def _stored(spark, df, table):
    """The table named `table` that `df` reads."""
    folders = {os.path.dirname(f) for f in df.inputFiles() if os.path.basename(os.path.dirname(f)) == table}
    assert len(folders) == 1
    return spark.read.parquet(folders.pop())


def test_validation_stores_the_rejected_lines(spark, odd):
    want = {r["line_id"]: (ref.ticket_reason(ref.split_csv(r["line"])), r["line"]) for r in _data_lines(odd)}
    for _ in range(2):  # a second run adds nothing
        got = plans.validate_tickets(spark, odd)
        stored = _stored(spark, got, "rejects").collect()
        assert sorted((r.line_id, r.reject_reason, r.line) for r in stored) == sorted((k, *v) for k, v in want.items() if v[0])
        assert sorted((r.line_id, r.accepted) for r in got.collect()) == sorted((k, v[0] is None) for k, v in want.items())


def test_observation_lines_are_stored_in_the_lake(spark, odd):
    want = sorted(map(tuple, ops.observation_lines(plans.backfill_rows(spark, odd), "source_file").collect()))
    for _ in range(2):  # a second run adds nothing
        got = plans.ticket_observation_lines(spark, odd)
        assert sorted(map(tuple, _stored(spark, got, "lake").select("line_id", "source_file", "line").collect())) == want
        assert sorted(map(tuple, got.collect())) == [(k, line) for k, _, line in want]


def test_a_corrected_file_leaves_no_old_reject(spark, odd, tmp_path):
    exports, precincts, out = read_table(spark, odd, "ticket_exports"), read_table(spark, odd, "precincts"), str(tmp_path / "tickets")

    def stored(lines):
        paths = plans.write_backfill(lines, precincts, out)
        return [{r.line_id for r in rows.collect()} for rows in (spark.read.parquet(paths["rows"]), plans.read_rejects(spark, paths["rejects"]))]

    accepted, rejected = stored(exports)
    assert rejected and accepted | rejected == {r.line_id for r in exports.filter("line_no > 1").collect()}
    # Made-up correction: the files come again without their bad lines.
    assert stored(exports.filter(~F.col("line_id").isin(list(rejected)))) == [accepted, set()]
