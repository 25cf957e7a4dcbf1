"""Jobs over the ticket exports: validation, normalisation, geocoding and backfill."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from curbwatch.operators import tickets as ops
from curbwatch.session import run_dir, use_utc
from curbwatch.sources.tables import read_table, store


def raw_tickets(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return ops.read_raw_tickets(read_table(spark, base, "ticket_exports", parallel=True))


def _precincts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "precincts")


def read_raw_tickets(spark: SparkSession, base: str) -> DataFrame:
    return raw_tickets(spark, base).select("line_id", "source_file", "line_no", "n_fields", "fields")


def extract_ticket_fields(spark: SparkSession, base: str) -> DataFrame:
    return ops.extract_ticket_fields(raw_tickets(spark, base))


def validate_tickets(spark: SparkSession, base: str) -> DataFrame:
    """Store the rejected lines with their reason in a rejects table of this run
    and return them, as stored, after the accepted ones."""
    raw = raw_tickets(spark, base)
    rejects = store(ops.rejects(raw), f"{run_dir(spark, 'validate_tickets')}/rejects")
    return (ops.validate_tickets(raw).filter(F.col("accepted"))
            .union(rejects.select("line_id", F.lit(False).alias("accepted"), "reject_reason")))


def check_ticket_times(spark: SparkSession, base: str) -> DataFrame:
    return ops.check_ticket_times(raw_tickets(spark, base))


def normalize_ticket_times(spark: SparkSession, base: str) -> DataFrame:
    return ops.normalize_ticket_times(raw_tickets(spark, base))


def normalize_ticket_dates(spark: SparkSession, base: str) -> DataFrame:
    return ops.normalize_ticket_dates(raw_tickets(spark, base))


def compose_ticket_datetimes(spark: SparkSession, base: str) -> DataFrame:
    return ops.compose_ticket_datetimes(raw_tickets(spark, base))


def backfill_rows(spark: SparkSession, base: str) -> DataFrame:
    return ops.backfill(raw_tickets(spark, base), _precincts(spark, base))


def geocode_precincts(spark: SparkSession, base: str) -> DataFrame:
    return backfill_rows(spark, base).select("line_id", "precinct", "latitude", "longitude",
                                             "geocode_matched")


def precinct_ticket_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.precinct_ticket_counts(backfill_rows(spark, base))


def top_codes_per_precinct(spark: SparkSession, base: str) -> DataFrame:
    return ops.top_codes_per_precinct(backfill_rows(spark, base))


def vehicle_ticket_history(spark: SparkSession, base: str) -> DataFrame:
    return ops.vehicle_ticket_history(raw_tickets(spark, base))


def ticket_observation_lines(spark: SparkSession, base: str) -> DataFrame:
    """Store the observation lines with their export file in a ticket lake table
    of this run and return them from there."""
    lines = ops.observation_lines(backfill_rows(spark, base), "source_file")
    return store(lines, f"{run_dir(spark, 'ticket_observation_lines')}/lake").select("line_id", "line")


def write_backfill(exports: DataFrame, precincts: DataFrame, out: str) -> dict[str, str]:
    """Backfill ticket exports into the ticket lake under `out`.

    Writes three tables, each partitioned by export file with dynamic
    partition overwrite, so re-running the same files replaces their rows
    instead of adding them:
      lake/      the ';' observation lines (text)
      rows/      the typed observation rows (Parquet)
      rejects/   rejected lines with their reason (Parquet)
    The rejects also hold one row without a line_id for every file, so a corrected
    file without rejects replaces its old ones; read them with `read_rejects`.  The
    validated lines are persisted once and reused by the three writes, which bring
    each file's rows together first."""
    raw = ops.read_raw_tickets(exports).persist(StorageLevel.MEMORY_AND_DISK)
    paths = {table: f"{out}/{table}" for table in ("lake", "rows", "rejects")}
    files = exports.select("source_file").distinct()

    def by_file(rows: DataFrame) -> DataFrameWriter:
        return (rows.hint("rebalance", F.col("source_file")).write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic").partitionBy("source_file"))

    try:
        rows = ops.backfill(raw, precincts)
        by_file(ops.observation_lines(rows, "source_file").select("source_file", "line")).text(paths["lake"])
        by_file(rows.select("source_file", *ops.BACKFILL_COLUMNS)).parquet(paths["rows"])
        by_file(ops.rejects(raw).unionByName(files, allowMissingColumns=True)).parquet(paths["rejects"])
        return paths
    finally:
        raw.unpersist()


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    """The rejected lines that `write_backfill` wrote."""
    return spark.read.parquet(path).filter(F.col("line_id").isNotNull())


def ticket_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Run the backfill into a fresh folder and return the stored ticket rows."""
    use_utc(spark)
    paths = write_backfill(read_table(spark, base, "ticket_exports", parallel=True), _precincts(spark, base),
                           run_dir(spark, "ticket_backfill"))
    return spark.read.parquet(paths["rows"]).select(*ops.BACKFILL_COLUMNS)


def ticket_time_quality(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: accepted tickets and how many had a violation time of
    the wrong shape, which the backfill sets to midnight (so they inflate the
    night-time counts of the reports)."""
    rows = backfill_rows(spark, base)
    return (rows.groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("accepted"), F.count_if(~F.col("time_valid")).alias("midnight_defaults"))
            .withColumn("midnight_share", F.col("midnight_defaults") / F.col("accepted")))
