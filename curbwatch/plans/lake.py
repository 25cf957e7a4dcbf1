"""Jobs over the observation lake: typing, de-duplication and the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.functions.text import empty_to_null
from curbwatch.operators import lake_upkeep, quality, reports
from curbwatch.operators import observations as obs
from curbwatch.plans import telemetry, tickets
from curbwatch.schemas import OBSERVATION, OBSERVATION_COLUMNS
from curbwatch.session import run_dir, use_utc
from curbwatch.sources.tables import read_table


def _lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base, "lake_lines", parallel=True)


def curated(spark: SparkSession, base: str) -> DataFrame:
    """De-duplicated, typed observations of both datasets with event times."""
    return obs.curate_observations(_lines(spark, base))


def read_lake_glob(spark: SparkSession, base: str) -> DataFrame:
    """Every line of every lake object with its dataset and delivery hour."""
    return obs.lake_records(_lines(spark, base))


def read_observations(spark: SparkSession, base: str) -> DataFrame:
    return obs.read_observations(_lines(spark, base))


def dedupe_observations(spark: SparkSession, base: str) -> DataFrame:
    return obs.dedupe_observations(obs.read_observations(_lines(spark, base)))


def parse_event_times(spark: SparkSession, base: str) -> DataFrame:
    return obs.parse_event_times(obs.read_observations(_lines(spark, base)))


def time_parts(spark: SparkSession, base: str) -> DataFrame:
    return obs.time_parts(parse_event_times(spark, base))


def curate_observations(spark: SparkSession, base: str) -> DataFrame:
    """Store the curated observation table as Parquet, partitioned by dataset
    and event day (see `observations.write_curated`), and return it as stored."""
    out = f"{run_dir(spark, 'curated')}/observations"
    obs.write_curated(curated(spark, base), out)
    return obs.read_curated(spark, out).select(*obs.DEDUPE_COLUMNS, "event_ts")


def row_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.row_totals(curated(spark, base))


def violations_by_code(spark: SparkSession, base: str) -> DataFrame:
    return reports.violations_by_code(curated(spark, base))


def violations_by_weekday(spark: SparkSession, base: str) -> DataFrame:
    return reports.violations_by_weekday(curated(spark, base))


def violations_by_hour(spark: SparkSession, base: str) -> DataFrame:
    return reports.violations_by_hour(curated(spark, base))


def counts_by_day_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.counts_by_day_type(curated(spark, base))


def counts_by_day_part(spark: SparkSession, base: str) -> DataFrame:
    return reports.counts_by_day_part(curated(spark, base))


def avg_by_day_type(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_by_day_type(counts_by_day_type(spark, base))


def avg_by_day_part(spark: SparkSession, base: str) -> DataFrame:
    return reports.avg_by_day_part(counts_by_day_part(spark, base))


def weekday_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Which day of the week sees the most drone violations (busiest last)."""
    by_day = violations_by_weekday(spark, base).filter(F.col("source") == "drones")
    return reports.weekday_ranking(by_day.select("weekday", "n"))


def code_distribution(spark: SparkSession, base: str) -> DataFrame:
    by_code = violations_by_code(spark, base).filter(F.col("source") == "drones")
    return reports.code_distribution(by_code.select("violation_code", "n"))


def weekday_hour_matrix(spark: SparkSession, base: str) -> DataFrame:
    return reports.weekday_hour_matrix(curated(spark, base))


def code_by_day_part(spark: SparkSession, base: str) -> DataFrame:
    return reports.code_by_day_part(curated(spark, base))


def daily_violation_trend(spark: SparkSession, base: str) -> DataFrame:
    return reports.daily_violation_trend(curated(spark, base))


def report_suite(spark: SparkSession, base: str) -> DataFrame:
    """All standard reports of both datasets from one scan of the lake.

    The lake is typed, de-duplicated and rolled up once into the small
    `observation_summary`, which is checkpointed to the shared folder; every
    report is a roll-up of it.  The reports are saved ordered by their key."""
    out = f"{run_dir(spark, 'report_suite')}/reports"
    summary = reports.observation_summary(curated(spark, base)).checkpoint(eager=True)
    suite = reports.report_suite(summary)
    order = F.array_position(F.array(*[F.lit(r) for r in reports.REPORT_ORDER]), F.col("report"))
    (suite.orderBy("source", order, "bucket").coalesce(1)
     .write.mode("overwrite").parquet(out))
    return suite


def lake_line_quality(spark: SparkSession, base: str) -> DataFrame:
    return quality.lake_line_quality(_lines(spark, base))


def approx_top_codes(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k most frequent codes across both datasets with their counts.

    Counts are exact: a hash aggregate with map-side combining on a key as
    small as a violation code costs less than a sketch and has no error."""
    coded = curated(spark, base).filter(F.col("violation_code").isNotNull())
    counts = coded.groupBy("violation_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col("violation_code").asc()).limit(k)


def append_observations(spark: SparkSession, stored_path: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of observation rows into the curated table at `stored_path`
    (as written by `observations.write_curated`).

    Only distinct rows the table does not already hold (all columns, null
    equal to null) are appended, so merging a batch twice, or batches in any
    order, leaves the same table.  A row can only already exist in the
    partition of its own dataset and event day, so just the partitions that the
    batch touches are read.  Returns the table after the merge."""
    fresh = obs.with_event_day(obs.with_event_time(obs.dedupe_observations(batch)))
    # One row per dataset with its days: as many as the calendar has, whatever the batch's size.
    touched = fresh.groupBy("source").agg(F.collect_set("event_day").alias("days")).collect()
    held = F.lit(False)
    for r in touched:
        held = held | ((F.col("source") == r.source) & F.col("event_day").isin(r.days))
    new = obs.new_observations(fresh, obs.read_curated(spark, stored_path).filter(held))
    obs.write_curated(obs.with_event_time(new), stored_path, mode="append")
    return obs.read_curated(spark, stored_path).select(*obs.DEDUPE_COLUMNS, "event_ts")


def delivered(spark: SparkSession, base: str) -> DataFrame:
    """What the telemetry and ticket jobs deliver, as observation rows.  Empty text is null, as in the lake."""
    rows = [telemetry.flatten_messages(spark, base).withColumn("source", F.lit("drones")),
            tickets.backfill_rows(spark, base).withColumn("source", F.lit("tickets"))]
    texts = {f.name for f in OBSERVATION if f.dataType.simpleString() == "string"}
    drones, ticketed = [r.select("source", *[empty_to_null(F.col(c)).alias(c) if c in texts else c for c in OBSERVATION_COLUMNS]) for r in rows]
    return drones.union(ticketed)


def stored_reports(spark: SparkSession, stored_path: str) -> DataFrame:
    """All standard reports from the curated table at `stored_path`, whose rows are distinct already."""
    return reports.report_suite(reports.observation_summary(obs.read_curated(spark, stored_path)).checkpoint())


def refresh_reports(spark: SparkSession, base: str) -> DataFrame:
    """Store the curated lake, add what the telemetry and ticket jobs delivered
    since, and report from the stored table."""
    stored_path = f"{run_dir(spark, 'refresh_reports')}/curated"
    obs.write_curated(curated(spark, base), stored_path)
    append_observations(spark, stored_path, delivered(spark, base))
    return stored_reports(spark, stored_path)


def compact_lake(spark: SparkSession, base: str) -> DataFrame:
    """Merge the small objects of each delivery hour of the lake into few files."""
    return lake_upkeep.compact_lake(_lines(spark, base), f"{run_dir(spark, 'compacted')}/lake")


def read_positions(position_lines: DataFrame) -> DataFrame:
    """Type five-column position lines with their declared layout."""
    return obs.read_positions(position_lines)
