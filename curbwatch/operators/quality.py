"""Data-quality audits of the inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.functions.text import empty_to_null, strip_one_cr
from curbwatch.functions.timeparts import parse_event_time
from curbwatch.operators.observations import typed_observation_columns

ISSUES = ["trailing_cr", "field_count", "bad_code", "no_coordinates", "unparsed_date", "replayed"]


def lake_line_quality(lake_lines: DataFrame) -> DataFrame:
    """Lines with each kind of defect per bucket.

    One scan and one aggregate on (bucket, line text): every issue except the
    trailing carriage return depends on the text alone, and a text is
    'replayed' when its least and greatest object keys differ, so each group
    carries its line count, its carriage-return count and its object range.
    Partial aggregation absorbs a text repeated many times; the per-text
    checks then run once per distinct text, and a second aggregate per
    bucket sums the groups."""
    groups = (lake_lines.select("bucket", "object_key", strip_one_cr(F.col("line")).alias("text"),
                                F.col("line").endswith("\r").alias("cr"))
              .groupBy("bucket", "text")
              .agg(F.count(F.lit(1)).alias("k"), F.count_if("cr").alias("trailing_cr"),
                   (F.min("object_key") != F.max("object_key")).alias("replayed_text")))
    fields = F.split(F.col("text"), ";", -1)
    typed = typed_observation_columns(fields)
    date = empty_to_null(F.get(fields, 4))
    flags = {
        "field_count": F.size(fields) != 7,
        "bad_code": empty_to_null(F.get(fields, 3)).isNotNull() & typed[3].isNull(),
        "no_coordinates": typed[5].isNull() | typed[6].isNull(),
        "unparsed_date": date.isNotNull() & parse_event_time(date).isNull(),
        "replayed": F.col("replayed_text"),
    }
    k = F.col("k")
    per_group = groups.select("bucket", "trailing_cr",
                              *[F.when(f, k).otherwise(F.lit(0)).alias(n) for n, f in flags.items()])
    totals = per_group.groupBy("bucket").agg(*[F.sum(i).alias(i) for i in ISSUES])
    return (totals.select("bucket", F.explode(F.array(*[
        F.struct(F.lit(i).alias("issue"), F.col(i).cast("long").alias("n")) for i in ISSUES])).alias("x"))
        .select("bucket", "x.issue", "x.n")
        .filter(F.col("n") > 0))


def ingest_reject_summary(message_rejects: DataFrame, ticket_validation: DataFrame) -> DataFrame:
    """Rejected telemetry records and ticket lines per (source, reason)."""
    drones = (message_rejects.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("drones").alias("source"), "reason", "n"))
    tickets = (ticket_validation.filter(~F.col("accepted"))
               .groupBy(F.col("reject_reason").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
               .select(F.lit("tickets").alias("source"), "reason", "n"))
    return drones.unionByName(tickets)
