"""Counts of de-duplicated observations by code, weekday, hour, day type and day part.

Each report keeps its own filter and null handling:
  by code      rows with a code
  by weekday   rows with a violation id whose date parses
  by hour      the same rows as by weekday
  by day type  every row, heartbeats included; unparsed dates form a null group
  by day part  every row, as by day type
All are hash aggregates with partial aggregation, so a hot key (one code, one
weekday) is combined map-side and only small partial counts are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from curbwatch.functions.timeparts import (day_part, day_part_of_hour, day_type, day_type_of_weekday,
                                          hour_label, iso_weekday, per_day_rate, per_hour_rate,
                                          weekday_name)


def row_totals(curated: DataFrame) -> DataFrame:
    return curated.groupBy("source").agg(F.count(F.lit(1)).alias("n"))


def violations_by_code(curated: DataFrame) -> DataFrame:
    return (curated.filter(F.col("violation_code").isNotNull())
            .groupBy("source", "violation_code").agg(F.count(F.lit(1)).alias("n"))
            .orderBy("source", "violation_code"))


def _violations_with_time(curated: DataFrame) -> DataFrame:
    return curated.filter(F.col("violation_id").isNotNull() & F.col("event_ts").isNotNull())


def violations_by_weekday(curated: DataFrame) -> DataFrame:
    return (_violations_with_time(curated)
            .groupBy("source", weekday_name(F.col("event_ts")).alias("weekday"))
            .agg(F.count(F.lit(1)).alias("n")))


def violations_by_hour(curated: DataFrame) -> DataFrame:
    return (_violations_with_time(curated)
            .groupBy("source", hour_label(F.col("event_ts")).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n"))
            .orderBy("source", "hour"))


def counts_by_day_type(curated: DataFrame) -> DataFrame:
    return (curated.groupBy("source", day_type(F.col("event_ts")).alias("day_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def counts_by_day_part(curated: DataFrame) -> DataFrame:
    return (curated.groupBy("source", day_part(F.col("event_ts")).alias("day_part"))
            .agg(F.count(F.lit(1)).alias("n")))


def _keep_null_group_for(counts: DataFrame, label: str, keep_null_sources: list[str]) -> DataFrame:
    return counts.filter(F.col(label).isNotNull() | F.col("source").isin(keep_null_sources))


def avg_by_day_type(day_type_counts: DataFrame, keep_null_sources=("tickets",)) -> DataFrame:
    """Per-day average of each day type.  The null group of unparsed dates is
    kept for the sources in `keep_null_sources` and dropped for the others."""
    c = _keep_null_group_for(day_type_counts, "day_type", list(keep_null_sources))
    return c.select("source", "day_type", "n",
                    per_day_rate(F.col("day_type"), F.col("n")).alias("avg_infractions"))


def avg_by_day_part(day_part_counts: DataFrame, keep_null_sources=("tickets",)) -> DataFrame:
    """Per-hour average of each day part, with the same null-group rule."""
    c = _keep_null_group_for(day_part_counts, "day_part", list(keep_null_sources))
    return c.select("source", "day_part", "n",
                    per_hour_rate(F.col("day_part"), F.col("n")).alias("avg_infractions"))


def weekday_ranking(weekday_counts: DataFrame) -> DataFrame:
    """Weekdays of one source ranked by ascending count (busiest last).

    The input has at most seven rows, so the global window is bounded."""
    w = Window.orderBy(F.col("n").asc(), F.col("weekday").asc())
    return (weekday_counts.select(F.row_number().over(w).cast("int").alias("position"),
                                  "weekday", "n")
            .orderBy("position"))


def code_distribution(code_counts: DataFrame) -> DataFrame:
    """Count and share of each code; the total is a scalar subquery."""
    total = code_counts.select(F.sum("n")).scalar()
    return code_counts.select("violation_code", "n", (F.col("n") / total).alias("share"))


def weekday_hour_matrix(curated: DataFrame) -> DataFrame:
    t = F.col("event_ts")
    return (_violations_with_time(curated)
            .groupBy("source", iso_weekday(t).alias("iso_weekday"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


def code_by_day_part(curated: DataFrame) -> DataFrame:
    return (curated.filter(F.col("violation_code").isNotNull())
            .groupBy("source", "violation_code", day_part(F.col("event_ts")).alias("day_part"))
            .agg(F.count(F.lit(1)).alias("n")))


def daily_violation_trend(curated: DataFrame) -> DataFrame:
    return (curated.filter(F.col("violation_code").isNotNull() & F.col("event_ts").isNotNull())
            .groupBy("source", F.to_date("event_ts").alias("day"), "violation_code")
            .agg(F.count(F.lit(1)).alias("n")))


def observation_summary(curated: DataFrame) -> DataFrame:
    """Counts at the finest grain every standard report is a roll-up of:
    (source, violation_code, has violation id, iso weekday, hour).

    One scan and one small shuffle; the result has at most a few thousand
    rows per source whatever the data size, so every report after it is cheap."""
    t = F.col("event_ts")
    return (curated.groupBy("source", "violation_code",
                            F.col("violation_id").isNotNull().alias("has_violation_id"),
                            iso_weekday(t).alias("iso_weekday"), F.hour(t).alias("hour"))
            .agg(F.count(F.lit(1)).alias("n")))


REPORT_ORDER = ["row_totals", "by_code", "by_weekday", "by_hour", "by_day_type", "by_day_part"]


def report_suite(summary: DataFrame) -> DataFrame:
    """All standard reports in long form (source, report, bucket, n), rolled up
    from `observation_summary`."""
    s = summary
    dated = s.filter(F.col("has_violation_id") & F.col("iso_weekday").isNotNull())
    weekday_names = F.element_at(F.array(*[F.lit(d) for d in
                                           ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]]),
                                 F.col("iso_weekday"))
    parts = [
        s.groupBy("source").agg(F.sum("n").alias("n"))
         .select("source", F.lit("row_totals").alias("report"), F.lit("all").alias("bucket"), "n"),
        s.filter(F.col("violation_code").isNotNull()).groupBy("source", "violation_code")
         .agg(F.sum("n").alias("n"))
         .select("source", F.lit("by_code").alias("report"),
                 F.col("violation_code").cast("string").alias("bucket"), "n"),
        dated.groupBy("source", weekday_names.alias("bucket")).agg(F.sum("n").alias("n"))
             .select("source", F.lit("by_weekday").alias("report"), "bucket", "n"),
        dated.groupBy("source", F.lpad(F.col("hour").cast("string"), 2, "0").alias("bucket"))
             .agg(F.sum("n").alias("n"))
             .select("source", F.lit("by_hour").alias("report"), "bucket", "n"),
        s.groupBy("source", day_type_of_weekday(F.col("iso_weekday")).alias("bucket"))
         .agg(F.sum("n").alias("n"))
         .select("source", F.lit("by_day_type").alias("report"), "bucket", "n"),
        s.groupBy("source", day_part_of_hour(F.col("hour")).alias("bucket"))
         .agg(F.sum("n").alias("n"))
         .select("source", F.lit("by_day_part").alias("report"), "bucket", "n"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("source", "report", "bucket", F.col("n").cast("long").alias("n"))


def preview(report: DataFrame, order: list[str], n: int = 20) -> DataFrame:
    """The first n rows of a report in key order, for a console or a chart;
    the report itself always has every row."""
    return report.orderBy(*order).limit(n)
