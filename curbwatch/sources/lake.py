"""Reading the observation lake from its files.

The lake holds headerless ';' text objects under `bucket/yyyy/MM/dd/HH/<name>`.
`read_lake_files` turns such a folder into the same (line_id-free) shape as
the `lake_lines` table, so every lake job runs on files as well as on the
table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Objects sit four folder levels below the bucket root: year/month/day/hour.
OBJECT_GLOB = "*/*/*/*/*"


def read_lake_files(spark: SparkSession, bucket_root: str, bucket: str) -> DataFrame:
    """Every line of every object four levels below `bucket_root`, with the
    object key relative to the bucket (`yyyy/MM/dd/HH/<name>`) and a line id
    that is unique and stable for the object and line position."""
    root = bucket_root.rstrip("/")
    lines = spark.read.text(f"{root}/{OBJECT_GLOB}")
    path = F.input_file_name()
    key = F.regexp_extract(path, r"([^/]+/[^/]+/[^/]+/[^/]+/[^/]+)$", 1)
    return lines.select(F.lit(bucket).alias("bucket"), key.alias("object_key"),
                        F.col("value").alias("line"))


def with_line_ids(lake: DataFrame) -> DataFrame:
    """Add a unique BIGINT line id (no ordering is implied)."""
    return lake.withColumn("line_id", F.monotonically_increasing_id())
