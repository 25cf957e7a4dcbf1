"""Batch access to the input tables kept as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Round-robin a scan over the cluster's cores when it has far fewer input
    partitions than cores (a small file written as one row group cannot be
    split), so CPU-heavy parsing after it runs in parallel.  Large inputs
    already have many partitions and pass through unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores * min_share:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, base: str, name: str, parallel: bool = False) -> DataFrame:
    """Read table `name` from folder `base`; column pruning and filters reach
    the scan.  `parallel` spreads a scan with too few partitions (see `spread`)."""
    df = spark.read.parquet(table_path(base, name))
    return spread(df) if parallel else df


def store(df: DataFrame, path: str) -> DataFrame:
    """Write `df` as a new table at `path`, which must not exist yet, and return
    the rows stored there."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
