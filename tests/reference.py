"""Independent, single-machine reference implementations used by the tests
to check the Spark jobs on small inputs."""

from __future__ import annotations

import json
import math
import re

import pyarrow.parquet as pq


def table(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _no_constants(s):
    raise ValueError(s)


def parse_payload(value: bytes | None):
    """(payload, prefix_bytes, reason, message) for one record value."""
    if value is None:
        return None, None, "null_value", None
    i = value.find(b"{")
    if i < 0:
        return "", None, "no_json", None
    payload = value[i:].decode("utf-8", errors="replace")
    try:
        msg = json.loads(payload, parse_constant=_no_constants)
    except ValueError:
        return payload, i, "bad_json", None
    if not isinstance(msg, dict):
        return payload, i, "bad_json", None
    return payload, i, None, msg


def as_text(v):
    if v is None or isinstance(v, (dict, list)):
        return None if v is None else json.dumps(v, separators=(",", ":"))
    if isinstance(v, bool):
        return "true" if v else "false"
    return v if isinstance(v, str) else str(v)


def as_double(v):
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    return float(v)


INT_RE = re.compile(r"[+-]?[0-9]+")


def int_or_none(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not INT_RE.fullmatch(t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def parsed_message(msg: dict) -> dict:
    v = msg.get("violation")
    has = isinstance(v, dict)
    v = v if has else {}
    code_text = as_text(v.get("violationCode"))
    return {"drone_id": as_text(msg.get("DroneId")), "has_violation": has,
            "violation_id": as_text(v.get("violationId")), "image_id": as_text(v.get("imageId")),
            "violation_code_text": code_text, "violation_code": int_or_none(code_text),
            "date": as_text(msg.get("date")), "latitude": as_double(msg.get("latitude")),
            "longitude": as_double(msg.get("longitude"))}


EVENT_RE = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?")


def event_time(date):
    import datetime as dt
    if date is None:
        return None
    m = EVENT_RE.fullmatch(date)
    if not m:
        return None
    y, mo, d, h, mi, s = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s or 0))
    except ValueError:
        return None


def close(a, b, tol=1e-9):
    if a is None or b is None:
        return a is b
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    return a == b


def duck(base: str):
    import os

    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["drone_messages", "alert_dismissals", "ticket_exports", "lake_lines", "map_points",
              "precincts", "violation_codes"]:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


def _key(r):
    return tuple((x is None, str(x)) for x in r)


def same_rows(df, con, sql: str) -> str | None:
    """None when the DataFrame and the SQL give the same columns and rows."""
    got = sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=_key)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    if cols != df.columns:
        return f"columns {df.columns} != {cols}"
    want = sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)
    if len(got) != len(want):
        return f"{len(got)} rows != {len(want)} rows"
    for a, b in zip(got, want):
        if a != b:
            return f"{a} != {b}"
    return None


def split_csv(line: str) -> list[str]:
    """Comma-separated fields; a field starting with a quote runs to its
    closing quote ("" is a quote) when a comma or the end follows; otherwise
    text is kept as it is."""
    fields, i, n = [], 0, len(line)
    while True:
        j = i
        if j < n and line[j] == '"':
            k, buf, closed = j + 1, [], False
            while k < n:
                if line[k] == '"':
                    if k + 1 < n and line[k + 1] == '"':
                        buf.append('"')
                        k += 2
                        continue
                    closed = True
                    break
                buf.append(line[k])
                k += 1
            if closed and (k + 1 == n or line[k + 1] == ","):
                fields.append("".join(buf))
                i = k + 1
                if i == n:
                    return fields
                i += 1
                continue
        end = line.find(",", j)
        if end < 0:
            fields.append(line[j:])
            return fields
        fields.append(line[j:end])
        i = end + 1


def us_date_to_iso(text):
    import datetime as dt
    if text is None or not re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        return None
    m, d, y = int(text[:2]), int(text[3:5]), int(text[6:])
    if y == 0:
        leap = True
        ok = 1 <= m <= 12 and 1 <= d <= [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31][m - 1]
        return f"{text[6:]}-{text[:2]}-{text[3:5]}" if ok and leap else None
    try:
        dt.date(y, m, d)
    except ValueError:
        return None
    return f"{text[6:]}-{text[:2]}-{text[3:5]}"


def time_24h(t):
    if t is None or len(t) != 5 or not re.fullmatch(r"[0-9]{4}", t[:4]):
        return "00:00:00", False
    h, mm, s = int(t[:2]), t[2:4], t[4]
    if h == 12:
        hour = 12 if s == "P" else 0
    elif s == "A":
        hour = h
    else:
        hour = (h + 12) % 24
    return f"{hour:02d}:{mm}:00", True


def ticket_reason(fields):
    if len(fields) < 20 or all(f == "" for f in fields[19:]):
        return "short_line"
    p = fields[14]
    if not re.fullmatch(r"[0-9]+", p) or int(p) >= 2**31:
        return "bad_precinct"
    if us_date_to_iso(fields[4]) is None:
        return "bad_date"
    return None
