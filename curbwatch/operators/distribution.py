"""Code weights as cumulative intervals, and a repeatable weighted draw."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.operators.joins import broadcast_if_small

# Buckets of the draw range used to turn the interval lookup into an equi-join.
DRAW_BUCKETS = 1024


def cumulative_weights(codes: DataFrame) -> DataFrame:
    """One half-open range [lo, hi) per code in code order; weight-0 codes get
    an empty range.  The code table is a fixed-size dimension (one row per
    code), so the running total is a single ordered window over it."""
    total = codes.select(F.sum("weight")).scalar()
    running = Window.orderBy("violation_code").rowsBetween(Window.unboundedPreceding, 0)
    hi = F.sum("weight").over(running)
    return (codes.select("violation_code", F.col("weight").cast("long").alias("weight"),
                         hi.cast("long").alias("hi"))
            .select("violation_code", "weight", (F.col("hi") - F.col("weight")).alias("lo"), "hi")
            .select("violation_code", "weight", "lo", "hi",
                    (F.col("lo") / total).alias("share_lo"), (F.col("hi") / total).alias("share_hi")))


def draw_point(record_id: F.Column, total: F.Column) -> F.Column:
    """An integer in [0, total) fixed by the record id alone: a 64-bit hash
    reduced modulo the total weight, i.e. a uniform draw u = point / total."""
    return F.pmod(F.xxhash64(record_id), total)


def _bucket(point: F.Column, total: F.Column) -> F.Column:
    return F.floor(point / total * F.lit(DRAW_BUCKETS)).cast("int")


def weighted_assign(ids: DataFrame, codes: DataFrame) -> DataFrame:
    """Give each record id the code whose cumulative range holds its draw.

    The range lookup is an equi-join on a draw bucket: each code lists the
    buckets its range overlaps (at most DRAW_BUCKETS + codes rows in all, a
    bounded table that is broadcast after a size check), and the join keeps
    the one range that holds the point."""
    cw = cumulative_weights(codes).filter(F.col("hi") > F.col("lo"))
    total = codes.select(F.sum("weight")).scalar()
    ranges = cw.select("violation_code", "lo", "hi",
                       F.explode(F.sequence(_bucket(F.col("lo"), total),
                                            _bucket(F.col("hi") - 1, total))).alias("bucket"))
    points = ids.select("record_id", draw_point(F.col("record_id"), total).alias("point"))
    points = points.withColumn("bucket", _bucket(F.col("point"), total))
    r = broadcast_if_small(ranges)
    joined = points.join(r, (points.bucket == r.bucket) & (points.point >= r.lo) & (points.point < r.hi))
    return joined.select("record_id", "violation_code")


def code_weight_drift(code_counts: DataFrame, codes: DataFrame) -> DataFrame:
    """Observed share of each code next to its share in the weight table.

    Codes missing on either side count 0.  Both inputs are one row per code."""
    total_n = code_counts.select(F.sum("n")).scalar()
    total_w = codes.select(F.sum("weight")).scalar()
    j = code_counts.join(codes.select("violation_code", "weight"), "violation_code", "full_outer")
    observed = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    return j.select("violation_code", observed.alias("n"),
                    (observed / total_n).alias("observed_share"),
                    (F.coalesce(F.col("weight"), F.lit(0)) / total_w).alias("expected_share")) \
        .withColumn("share_diff", F.col("observed_share") - F.col("expected_share"))
