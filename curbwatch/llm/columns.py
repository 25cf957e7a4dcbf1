"""Columns that several corpus operators share.

Operators carry the caller's row in one struct, so its columns never clash
with the ones an operator adds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
# Copies of a small join side, over which the rows of one very common key are dealt.
SALTS = 16
KEY = ["id_key", "text_key"]


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[\x20\x09-\x0D]+")).otherwise(
        F.array().cast("array<string>"))


def row_key() -> list[Column]:
    """Never-null join key of a document: its id and a hash of its text.  Rows
    that repeat both share a key and are treated alike."""
    return [F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id_key"),
            F.xxhash64("text").alias("text_key")]


def join_salted(rows: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Inner join of many rows with few keys.  Rows of one key are dealt over
    `SALTS` tasks by their document, so a key that a third of all rows hold
    does not land in one."""
    copies = small.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.xxhash64(*KEY), F.lit(SALTS)).cast("int")).join(copies, [*on, "salt"]).drop("salt")


def without_lines(text: Column, removed: Column) -> Column:
    r"""`text` without the \n-separated lines at the 0-based positions `removed`."""
    lines = F.split(text, "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed)
    return F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
