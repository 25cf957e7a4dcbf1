"""Every published version of the daily violation counts.

Late telemetry changes the count of a day that was already reported.  Each date of
receipt publishes a revision of the days it adds to, and revisions stay as they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from curbwatch.functions.timeparts import parse_event_time
from curbwatch.schemas import OBSERVATION_COLUMNS
from curbwatch.session import run_dir
from curbwatch.sources.tables import store

REVISION = "day date, violation_code int, published date, revision int, added long, n long"
_SEEN = ("drone_id string, violation_id string, image_id string, violation_code int, date string, "
         "latitude double, longitude double, day date, published date")


def first_receipts(parsed: DataFrame) -> DataFrame:
    """Violations with a readable time, once each however often they were sent, with
    their `day` and the date they were first received, `published`."""
    at = parse_event_time(F.col("date"))
    return (parsed.filter(F.col("violation_code").isNotNull()).withColumn("day", F.to_date(at)).filter(F.col("day").isNotNull())
            .groupBy(*OBSERVATION_COLUMNS, "day").agg(F.min(F.to_date("received_at")).alias("published")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    spark.createDataFrame([], schema).write.mode("ignore").partitionBy("published").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _write(rows: DataFrame, path: str) -> None:
    (rows.hint("rebalance", F.col("published")).sortWithinPartitions("published", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("published").parquet(path))


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """The revisions stored at `path`."""
    return _read(spark, f"{path}/revisions", REVISION).select("day", "violation_code", "published", "revision", "added", "n")


def add_revisions(parsed: DataFrame, path: str) -> None:
    """Publish what `parsed` messages add to the tables at `path`.

    They are all messages of one or more dates of receipt, later than those stored.
    Observations that an earlier date published don't count again.  Giving the same
    dates again, also after a stop halfway, writes the same rows in the same place."""
    spark = parsed.sparkSession
    batch = store(first_receipts(parsed), f"{run_dir(spark, 'add_revisions')}/batch")
    since = batch.agg(F.min("published")).first()[0]
    if since is None:
        return
    days = [r.day for r in batch.select("day").distinct().collect()]  # as many as the calendar has
    earlier = (F.col("published") < F.lit(since)) & F.col("day").isin(days)
    held = _read(spark, f"{path}/seen", _SEEN).filter(earlier)
    same = [batch[c].eqNullSafe(held[c]) for c in (*OBSERVATION_COLUMNS, "day")]
    _write(batch.join(held, same, "left_anti"), f"{path}/seen")

    added = (_read(spark, f"{path}/seen", _SEEN).filter((F.col("published") >= F.lit(since)) & F.col("day").isin(days))
             .groupBy("day", "violation_code", "published").agg(F.count(F.lit(1)).alias("added")))
    last = (read_revisions(spark, path).filter(earlier).groupBy("day", "violation_code")
            .agg(F.max("revision").alias("last_revision"), F.max("n").alias("last_n")))
    by_date = Window.partitionBy("day", "violation_code").orderBy("published")
    _write(added.join(last, ["day", "violation_code"], "left").select(
        "day", "violation_code", "published", (F.coalesce("last_revision", F.lit(0)) + F.row_number().over(by_date)).alias("revision"),
        "added", (F.coalesce("last_n", F.lit(0)) + F.sum("added").over(by_date)).alias("n")), f"{path}/revisions")
