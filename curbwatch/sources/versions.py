"""Data that is rewritten safely: a version counts once it is listed as finished,
which happens after all of it has been written.

Two places take turns, for the data of `turn` as well as for the list, so a rewrite
that stops halfway leaves what readers see as it was, and nothing piles up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FINISHED = "version long"


def newest(spark: SparkSession, root: str) -> int | None:
    """The last finished version under `root`."""
    places = [f"{root}/finished/{k}" for k in (0, 1)]
    for place in places:
        spark.createDataFrame([], _FINISHED).write.mode("ignore").parquet(place)
    return spark.read.schema(_FINISHED).parquet(*places).agg(F.max("version")).first()[0]


def finish(spark: SparkSession, root: str, version: int) -> None:
    """From now on readers see `version`.  Saying so again changes nothing."""
    spark.createDataFrame([(version,)], _FINISHED).coalesce(1).write.mode("overwrite").parquet(f"{root}/finished/{version % 2}")


def turn(root: str, version: int) -> str:
    """Where `version` of data that only needs its last version lies."""
    return f"{root}/rows/{version % 2}"


def replace(rows: DataFrame, root: str, version: int) -> None:
    """Make `rows` the content of the table at `root`."""
    rows.write.mode("overwrite").parquet(turn(root, version))
    finish(rows.sparkSession, root, version)


def read(spark: SparkSession, root: str, schema: str, version: int | None = None) -> DataFrame:
    """The table at `root` as `replace` last wrote it, or its given `version` (the
    last or the one before); empty if there is none."""
    version = newest(spark, root) if version is None else version
    if version is None or version < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(turn(root, version))
