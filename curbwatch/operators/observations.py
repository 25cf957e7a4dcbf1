"""Lake lines to typed, de-duplicated observations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.text import empty_to_null, parse_decimal, parse_int, strip_one_cr
from curbwatch.functions.timeparts import (day_part, day_type, hour_label, iso_weekday,
                                          parse_event_time, weekday_name)
from curbwatch.schemas import CURATED, OBSERVATION_COLUMNS, SOURCE_OF_BUCKET

DEDUPE_COLUMNS = ["source"] + OBSERVATION_COLUMNS


def source_of_bucket(bucket: F.Column) -> F.Column:
    """'drones' for drone-lake, 'tickets' for ticket-lake."""
    expr = None
    for b, s in SOURCE_OF_BUCKET.items():
        expr = F.when(bucket == b, F.lit(s)) if expr is None else expr.when(bucket == b, F.lit(s))
    return expr


def lake_records(lake_lines: DataFrame) -> DataFrame:
    """Every lake line with its dataset and the delivery hour of its object path
    (`yyyy/MM/dd/HH/<name>`)."""
    parts = F.split(F.col("object_key"), "/")
    return lake_lines.select(
        "line_id",
        source_of_bucket(F.col("bucket")).alias("source"),
        *[F.get(parts, i).try_cast("int").alias(n) for i, n in enumerate(["year", "month", "day", "hour"])],
        "line")


def split_fields(line: F.Column) -> F.Column:
    """Fields of a ';' line after removing one trailing carriage return."""
    return F.split(strip_one_cr(line), ";", -1)


def typed_observation_columns(fields: F.Column) -> list[F.Column]:
    """The seven observation columns from the split fields of a lake line."""
    f = [empty_to_null(F.get(fields, i)) for i in range(7)]
    return [f[0].alias("drone_id"), f[1].alias("violation_id"), f[2].alias("image_id"),
            parse_int(f[3]).alias("violation_code"), f[4].alias("date"),
            parse_decimal(f[5]).alias("latitude"), parse_decimal(f[6]).alias("longitude")]


def read_observations(lake_lines: DataFrame) -> DataFrame:
    """Type each lake line as a seven-column observation (declared, never inferred)."""
    fields = split_fields(F.col("line"))
    return lake_lines.select("line_id", source_of_bucket(F.col("bucket")).alias("source"),
                             *typed_observation_columns(fields))


def read_positions(position_lines: DataFrame) -> DataFrame:
    """Type five-column position lines: drone id, violation id, date, latitude, longitude."""
    fields = split_fields(F.col("line"))
    f = [empty_to_null(F.get(fields, i)) for i in range(5)]
    return position_lines.select("line_id", f[0].alias("drone_id"), f[1].alias("violation_id"),
                                 f[2].alias("date"), parse_decimal(f[3]).alias("latitude"),
                                 parse_decimal(f[4]).alias("longitude"))


def dedupe_observations(observations: DataFrame) -> DataFrame:
    """One row per distinct observation; where a row came from plays no part.

    A hash aggregate on all columns: partial aggregation removes copies inside
    each input partition before the shuffle, so a heavily replayed row costs
    one row per partition on the wire."""
    return observations.select(*DEDUPE_COLUMNS).dropDuplicates(DEDUPE_COLUMNS)


def with_event_time(observations: DataFrame) -> DataFrame:
    return observations.withColumn("event_ts", parse_event_time(F.col("date")))


# Storage partition of a curated row: its dataset and the day of its event time.
# Rows whose date does not parse are dealt over a few partitions by their text.
UNPARSED_DAY = "unparsed"
UNPARSED_PARTS = 16


def with_event_day(curated: DataFrame) -> DataFrame:
    part = F.pmod(F.xxhash64("drone_id", "violation_id", "date"), F.lit(UNPARSED_PARTS))
    return curated.withColumn("event_day", F.coalesce(F.date_format("event_ts", "yyyy-MM-dd"),
                                                      F.concat_ws("-", F.lit(UNPARSED_DAY), part)))


def read_curated(spark, path: str) -> DataFrame:
    """The stored curated table with its declared schema (partition values are
    never type-inferred)."""
    return spark.read.schema(CURATED).parquet(path)


def write_curated(curated: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Store curated rows partitioned by dataset and event day, sorted by
    event time inside each file, so readers and merges can prune by day and
    Parquet statistics skip row groups.

    Rows are first brought together by partition, so a day gets a few files
    instead of one per task; adaptive execution splits a very large day."""
    days = with_event_day(curated).hint("rebalance", F.col("source"), F.col("event_day"))
    (days.sortWithinPartitions("source", "event_day", "event_ts")
     .write.mode(mode).partitionBy("source", "event_day").parquet(path))


def curate_observations(lake_lines: DataFrame) -> DataFrame:
    """De-duplicated observations of both datasets with their event time."""
    return with_event_time(dedupe_observations(read_observations(lake_lines)))


def parse_event_times(observations: DataFrame) -> DataFrame:
    """One row per distinct non-null date text with its timestamp."""
    return with_event_time(observations.select("date").filter(F.col("date").isNotNull()).distinct())


def with_time_parts(df: DataFrame, ts: str = "event_ts") -> DataFrame:
    """Add iso_weekday, weekday, hour_label, day_type and day_part of `ts`."""
    t = F.col(ts)
    return (df.withColumn("iso_weekday", iso_weekday(t))
            .withColumn("weekday", weekday_name(t))
            .withColumn("hour_label", hour_label(t))
            .withColumn("day_type", day_type(t))
            .withColumn("day_part", day_part(t)))


def time_parts(event_times: DataFrame) -> DataFrame:
    return with_time_parts(event_times).select("date", "iso_weekday", "weekday", "hour_label",
                                                "day_type", "day_part")


def null_safe_key(left: DataFrame, right: DataFrame, cols: list[str]):
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(right[c])
        cond = e if cond is None else cond & e
    return cond


def new_observations(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct rows of `batch` that `stored` does not hold (null equals null)."""
    b = dedupe_observations(batch)
    s = stored.select(*DEDUPE_COLUMNS)
    return b.join(s, null_safe_key(b, s, DEDUPE_COLUMNS), "left_anti")
