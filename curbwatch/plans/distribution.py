"""Jobs over the code weight table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.operators import distribution
from curbwatch.sources.tables import read_table


def cumulative_weights(spark: SparkSession, base: str) -> DataFrame:
    return distribution.cumulative_weights(read_table(spark, base, "violation_codes"))


def code_weight_drift(spark: SparkSession, base: str) -> DataFrame:
    """Do the drones' reported codes follow the code weights?  Observed share
    of each code in the drone lake against its configured share."""
    from pyspark.sql import functions as F

    from curbwatch.plans.lake import violations_by_code
    counts = violations_by_code(spark, base).filter(F.col("source") == "drones").select("violation_code", "n")
    return distribution.code_weight_drift(counts, read_table(spark, base, "violation_codes"))
