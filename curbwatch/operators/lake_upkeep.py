"""Upkeep of the observation lake: put back what it lost, and merge small files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.schemas import OBSERVATION, OBSERVATION_COLUMNS
from curbwatch.session import run_dir
from curbwatch.sources import versions
from curbwatch.sources.tables import store

FILE_BYTES = 256 << 20
HOUR = ["bucket", "year", "month", "day", "hour"]


def missing_copies(log: DataFrame, lake: DataFrame) -> DataFrame:
    """Distinct observations that `log` holds more often than `lake`, with the
    difference as `missing`.  Null equals null.

    Both sides are counted before anything is compared, so an observation that
    was sent very often is one row for each input partition."""
    rows = log.select(*OBSERVATION_COLUMNS, F.lit(1).alias("copies")).union(lake.select(*OBSERVATION_COLUMNS, F.lit(-1)))
    return rows.groupBy(*OBSERVATION_COLUMNS).agg(F.sum("copies").alias("missing")).where("missing > 0")


def repair_lake(log: DataFrame, lake_path: str) -> DataFrame:
    """Append to the observation table at `lake_path` every copy that only `log`
    has, and return what was missing.  Running it again finds nothing."""
    spark = log.sparkSession
    missing = store(missing_copies(log, spark.read.schema(OBSERVATION).parquet(lake_path)), f"{run_dir(spark, 'repair_lake')}/missing")
    copies = missing.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "missing")))
    copies.select(*OBSERVATION_COLUMNS).write.mode("append").parquet(lake_path)
    return missing


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """Every line of the newest complete version under `root`, with its bucket and delivery hour."""
    schema = "line string, bucket string, year int, month int, day int, hour int"
    newest = versions.newest(spark, root)
    if newest is None:
        return spark.createDataFrame([], schema)
    # Only \n ends a line: carriage returns belong to it.
    return spark.read.schema(schema).option("lineSep", "\n").text(f"{root}/lines/version={newest}")


def compact_lake(lines: DataFrame, root: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Write `lines` (bucket, object_key, line) under `root` as text, split by bucket
    and delivery hour, in files of about `file_bytes`.

    Returns one row per hour with the objects merged, their lines and the files
    that now hold them.  Every line is kept as it is.  The result is a new version:
    readers keep the one before until all of it is written.  Without lines none is made."""
    spark = lines.sparkSession
    parts = F.split("object_key", "/")
    placed = lines.select("bucket", *[F.get(parts, i).try_cast("int").alias(c) for i, c in enumerate(HOUR[1:])], "object_key", "line")
    objects = placed.groupBy(*HOUR, "object_key").agg(F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("line") + 1).alias("bytes"))
    hours = store(objects.groupBy(*HOUR).agg(F.count(F.lit(1)).alias("objects"), F.sum("lines").alias("lines"), F.sum("bytes").alias("bytes")),
                  f"{run_dir(spark, 'compact_lake')}/hours")
    if hours.isEmpty():
        return hours.select(*HOUR, "objects", "lines", F.lit(0).cast("long").alias("files"))
    files = hours.select(*HOUR, F.least("objects", F.ceil(F.col("bytes") / file_bytes)).alias("files"))
    # Lines of one hour are dealt by their text and object, so a retried task deals them alike.
    dealt = placed.join(files, HOUR).withColumn("file", F.pmod(F.xxhash64("object_key", "line"), F.col("files")))
    version = (versions.newest(spark, root) or 0) + 1
    # This replaces what a run that stopped halfway may have left of this version.
    (dealt.repartition(*HOUR, "file").select("line", *HOUR).write.mode("overwrite").partitionBy(*HOUR)
     .text(f"{root}/lines/version={version}"))
    versions.finish(spark, root, version)
    written = read_compacted(spark, root).groupBy(*HOUR).agg(F.count_distinct("_metadata.file_path").alias("files"))
    return hours.join(written, HOUR).select(*HOUR, "objects", "lines", "files")
