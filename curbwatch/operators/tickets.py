"""Ticket export lines to geocoded observation rows.

Every step is narrow except the precinct lookup, which is a broadcast join
against the precinct dimension after a size check; the ticket rows themselves
are never shuffled.  A precinct that carries a large share of the tickets
(the fallback precinct 0, for instance) therefore costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions import tickets as tf
from curbwatch.functions.payload import code_number
from curbwatch.operators.joins import broadcast_if_small
from curbwatch.operators.messages import observation_line
from curbwatch.operators.pinning import pin_columns

REASON_SHORT_LINE = "short_line"
REASON_BAD_PRECINCT = "bad_precinct"
REASON_BAD_DATE = "bad_date"


def read_raw_tickets(exports: DataFrame) -> DataFrame:
    """Data lines (line 1 of each file is its header) split into their fields."""
    fields = tf.split_csv_line(F.col("line"))
    split = (exports.filter(F.col("line_no") > 1)
             .select("line_id", "source_file", "line_no", "line", fields.alias("fields")))
    return pin_columns(split, ["fields"]).withColumn("n_fields", F.size("fields"))


def extract_ticket_fields(raw: DataFrame) -> DataFrame:
    f = F.col("fields")
    return raw.select("line_id",
                      tf.field(f, tf.SUMMONS).alias("summons"),
                      tf.field(f, tf.ISSUE_DATE).alias("issue_date"),
                      tf.field(f, tf.CODE).alias("code_text"),
                      tf.field(f, tf.PRECINCT).alias("precinct_text"),
                      tf.field(f, tf.TIME).alias("time_text"))


def with_validation(raw: DataFrame) -> DataFrame:
    """Add `reject_reason` (the first failing check) and `accepted`."""
    f = F.col("fields")
    reason = (F.when(tf.is_short_line(f), F.lit(REASON_SHORT_LINE))
              .when(tf.precinct_number(tf.field(f, tf.PRECINCT)).isNull(), F.lit(REASON_BAD_PRECINCT))
              .when(tf.iso_date_of_us_date(tf.field(f, tf.ISSUE_DATE)).isNull(), F.lit(REASON_BAD_DATE)))
    return raw.withColumn("reject_reason", reason).withColumn("accepted", F.col("reject_reason").isNull())


def validate_tickets(raw: DataFrame) -> DataFrame:
    return with_validation(raw).select("line_id", "accepted", "reject_reason")


def check_ticket_times(raw: DataFrame) -> DataFrame:
    t = tf.field(F.col("fields"), tf.TIME)
    return (raw.filter(F.col("n_fields") > tf.TIME)
            .select("line_id", t.alias("time_text"), tf.time_is_valid(t).alias("time_valid")))


def normalize_ticket_times(raw: DataFrame) -> DataFrame:
    t = tf.field(F.col("fields"), tf.TIME)
    return (raw.filter(F.col("n_fields") > tf.TIME)
            .select("line_id", t.alias("time_text"), tf.time_24h(t).alias("time_24h"),
                    tf.time_is_valid(t).alias("time_valid")))


def normalize_ticket_dates(raw: DataFrame) -> DataFrame:
    d = tf.field(F.col("fields"), tf.ISSUE_DATE)
    return (raw.filter(F.col("n_fields") > tf.ISSUE_DATE)
            .select("line_id", d.alias("issue_date"), tf.iso_date_of_us_date(d).alias("date_iso")))


def ticket_datetime(fields: F.Column) -> F.Column:
    """ISO date, 'T' and the 24-hour time; null when the date is not valid."""
    return F.concat(tf.iso_date_of_us_date(tf.field(fields, tf.ISSUE_DATE)), F.lit("T"),
                    tf.time_24h(tf.field(fields, tf.TIME)))


def compose_ticket_datetimes(raw: DataFrame) -> DataFrame:
    return (raw.filter(F.col("n_fields") > tf.TIME)
            .select("line_id", ticket_datetime(F.col("fields")).alias("date")))


def geocode(accepted: DataFrame, precincts: DataFrame,
            fallback=(tf.FALLBACK_LATITUDE, tf.FALLBACK_LONGITUDE)) -> DataFrame:
    """Add precinct, latitude, longitude and geocode_matched.

    Unknown precincts (0 included) get the fallback point."""
    p = precincts.select("precinct", F.col("latitude").alias("_plat"),
                         F.col("longitude").alias("_plon"), F.lit(True).alias("_hit"))
    t = accepted.withColumn("precinct", tf.precinct_number(tf.field(F.col("fields"), tf.PRECINCT)))
    joined = t.join(broadcast_if_small(p), "precinct", "left")
    return (joined
            .withColumn("latitude", F.coalesce(F.col("_plat"), F.lit(fallback[0])))
            .withColumn("longitude", F.coalesce(F.col("_plon"), F.lit(fallback[1])))
            .withColumn("geocode_matched", F.coalesce(F.col("_hit"), F.lit(False)))
            .drop("_plat", "_plon", "_hit"))


def backfill(raw: DataFrame, precincts: DataFrame) -> DataFrame:
    """Accepted lines as observation rows, keeping line text and precinct."""
    acc = with_validation(raw).filter(F.col("accepted"))
    g = geocode(acc, precincts)
    f = F.col("fields")
    return g.select(
        "line_id", "source_file", "line", "precinct",
        F.lit(None).cast("string").alias("drone_id"),
        tf.field(f, tf.SUMMONS).alias("violation_id"),
        F.lit(None).cast("string").alias("image_id"),
        code_number(tf.field(f, tf.CODE)).alias("violation_code"),
        ticket_datetime(f).alias("date"),
        "latitude", "longitude",
        tf.time_is_valid(tf.field(f, tf.TIME)).alias("time_valid"),
        "geocode_matched")


BACKFILL_COLUMNS = ["line_id", "drone_id", "violation_id", "image_id", "violation_code", "date",
                    "latitude", "longitude", "time_valid", "geocode_matched"]


def rejects(raw: DataFrame) -> DataFrame:
    return (with_validation(raw).filter(~F.col("accepted"))
            .select("line_id", "source_file", "line_no", "reject_reason", "line"))


def observation_lines(rows: DataFrame, *keep: str) -> DataFrame:
    """The lake's ';' line of each backfilled ticket (drone and image ids empty),
    with the columns `keep`."""
    return rows.select("line_id", *keep, observation_line(
        ["drone_id", "violation_id", "image_id", "violation_code", "date", "latitude", "longitude"]
    ).alias("line"))


def precinct_ticket_counts(geocoded: DataFrame) -> DataFrame:
    return (geocoded.groupBy("precinct")
            .agg(F.count(F.lit(1)).alias("tickets"), F.max("geocode_matched").alias("geocode_matched")))


def top_codes_per_precinct(rows: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent codes per precinct (ties: smaller code first).

    Identical lines count once.  Counting happens before ranking, so the
    window only sees one row per (precinct, code)."""
    from pyspark.sql import Window
    counts = (rows.filter(F.col("violation_code").isNotNull())
              .select("line", "precinct", "violation_code").distinct()
              .groupBy("precinct", "violation_code").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("precinct").orderBy(F.col("n").desc(), F.col("violation_code").asc())
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("precinct", "rank", "violation_code", "n"))


def vehicle_ticket_history(raw: DataFrame) -> DataFrame:
    """Per vehicle (plate and state, without outer spaces and in upper case): its
    accepted tickets, their distinct codes, and the first and last day of issue.

    Lines with identical text count once, whichever files they are in; lines
    without a plate are left out."""
    f = F.col("fields")
    lower, upper = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    owner = [F.translate(F.trim(tf.field(f, place)), lower, upper).alias(name) for name, place in (("plate", tf.PLATE), ("state", tf.STATE))]
    issued = tf.iso_date_of_us_date(tf.field(f, tf.ISSUE_DATE)).cast("date").alias("issued")
    lines = with_validation(raw).filter("accepted").select("line", *owner, code_number(tf.field(f, tf.CODE)).alias("code"), issued).distinct()
    return lines.filter("plate != ''").groupBy("plate", "state").agg(
        F.count(F.lit(1)).alias("tickets"), F.count_distinct("code").alias("codes"), F.min("issued").alias("first_issued"), F.max("issued").alias("last_issued"))
