"""Telemetry records to typed drone messages, rejects and flat observations.

Parsing is narrow (no shuffle) and happens once per record.  The only shuffle
is the de-duplication of broker copies, which runs after the projection so it
moves the small parsed columns rather than the raw payload; copies are
identical rows, so parsing before or after de-duplicating gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.payload import code_number, parse_json_object, payload_text, prefix_bytes
from curbwatch.functions.timeparts import parse_event_time, recover_event_time
from curbwatch.operators.pinning import pin_columns

REASON_NULL_VALUE = "null_value"
REASON_NO_JSON = "no_json"
REASON_BAD_JSON = "bad_json"

PARSED_COLUMNS = ["record_id", "received_at", "drone_id", "has_violation", "violation_id",
                  "image_id", "violation_code_text", "violation_code", "date", "latitude",
                  "longitude"]


def decode_records(records: DataFrame) -> DataFrame:
    """Add `payload`, `prefix_bytes`, `reason` (null when the payload parses)
    and the parsed message fields to every record.  No rows are dropped.

    The parse result is pinned (see `pin_columns`), so a later filter on
    `reason` or a field does not make Spark run the JSON parser twice."""
    d = records.withColumn("payload", payload_text(F.col("value"))) \
        .withColumn("prefix_bytes", prefix_bytes(F.col("value")))
    ok, msg = parse_json_object(F.col("payload"))
    d = pin_columns(d.withColumn("_ok", ok).withColumn("_msg", msg), ["_ok", "_msg"])
    reason = (F.when(F.col("value").isNull(), F.lit(REASON_NULL_VALUE))
              .when(F.col("prefix_bytes").isNull(), F.lit(REASON_NO_JSON))
              .when(~F.col("_ok"), F.lit(REASON_BAD_JSON)))
    v = F.col("_msg.violation")
    return (d.withColumn("reason", reason)
            .withColumn("drone_id", F.col("_msg.DroneId"))
            .withColumn("has_violation", F.when(F.col("_ok"), v.isNotNull()))
            .withColumn("violation_id", v.violationId)
            .withColumn("image_id", v.imageId)
            .withColumn("violation_code_text", v.violationCode)
            .withColumn("violation_code", code_number(v.violationCode))
            .withColumn("date", F.col("_msg.date"))
            .withColumn("latitude", F.col("_msg.latitude"))
            .withColumn("longitude", F.col("_msg.longitude"))
            .drop("_ok", "_msg"))


def unique_records(df: DataFrame) -> DataFrame:
    """One row per record.  Broker redeliveries repeat whole rows, so the
    copies of a record are identical rows and a whole-row distinct (a hash
    aggregate with map-side combining) keeps exactly one per record id."""
    return df.distinct()


def strip_payload_prefix(records: DataFrame) -> DataFrame:
    """record_id, payload (JSON text from the first brace) and prefix_bytes."""
    return unique_records(records.select(
        "record_id", payload_text(F.col("value")).alias("payload"),
        prefix_bytes(F.col("value")).alias("prefix_bytes")))


def parsed_messages(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Accepted records with the typed message, before de-duplication.

    `keep` adds columns of the decoded record (such as `payload`)."""
    cols = PARSED_COLUMNS + [c for c in (keep or []) if c not in PARSED_COLUMNS]
    return decode_records(records).filter(F.col("reason").isNull()).select(*cols)


def parse_messages(records: DataFrame) -> DataFrame:
    """One row per distinct record whose payload is one valid JSON object."""
    return unique_records(parsed_messages(records))


def message_rejects(records: DataFrame) -> DataFrame:
    """One row per distinct record that does not parse, with its reason."""
    return unique_records(decode_records(records)
                          .filter(F.col("reason").isNotNull())
                          .select("record_id", "received_at", "reason"))


def flatten_messages(parsed: DataFrame) -> DataFrame:
    """The seven observation columns; heartbeats keep the violation fields null."""
    return parsed.select("record_id", "received_at", "drone_id", "violation_id", "image_id",
                         "violation_code", "date", "latitude", "longitude")


def split_positions(parsed: DataFrame) -> DataFrame:
    return parsed.select("record_id", "drone_id", "violation_id", "date", "latitude", "longitude")


def split_violations(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("has_violation"))
            .select("record_id", "violation_id", "image_id", "violation_code"))


def recover_event_times(parsed: DataFrame) -> DataFrame:
    """Messages whose date text the default rule can't read, with the time that
    `recover_event_time` finds in it, or null."""
    unread = parsed.filter(F.col("date").isNotNull() & parse_event_time(F.col("date")).isNull())
    return unread.select("record_id", "date", recover_event_time(F.col("date")).alias("event_ts"))


def observation_line(cols: list[str]) -> F.Column:
    """Join the columns with ';' as text; a null becomes an empty field."""
    return F.concat_ws(";", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def encode_delimited(flat: DataFrame) -> DataFrame:
    """One headerless ';' line per flat observation, the lake's text format."""
    return flat.select("record_id", observation_line(
        ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    ).alias("line"))
