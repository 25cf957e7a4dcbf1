r"""Line de-duplication by overlapping windows of three lines.

A passage that recurs in the corpus shares windows of three consecutive lines.
Each window's hash keeps its first occurrence (smallest doc_id, then position);
the lines that later occurrences cover are merged and removed.  Single lines
that happen to recur stay.

Everything is DataFrame functions.  Hashes are counted before the shuffle, and
a window that very many documents share is dealt over several tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.columns import KEY, join_salted, row_key, without_lines

WINDOW = 3


def line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: document key, first and last line position, hash.
    Lines compare without case and outer white space.  Blank lines are skipped,
    so a window can span them; texts with fewer than three other lines have none."""
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("i"), F.xxhash64(F.btrim(F.lower(x))).alias("h"), (F.btrim(x) != "").alias("filled"))),
                     lambda x: x.filled)
    numbered = docs.select(*row_key(), lines.alias("lines"))
    windows = F.transform(
        F.slice("lines", 1, F.greatest(F.size("lines") - (WINDOW - 1), F.lit(0))),
        lambda x, k: F.struct(x.i.alias("first"), F.get("lines", k + WINDOW - 1).i.alias("last"),
                              F.xxhash64(x.h, *[F.get("lines", k + j).h for j in range(1, WINDOW)]).alias("window_hash")))
    return numbered.select(*KEY, F.inline(windows))


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Per document key, the positions of the lines to remove."""
    windows = line_windows(docs)
    here = F.struct(*KEY, "first")
    repeated = (windows.groupBy("window_hash").agg(F.min(here).alias("kept"), F.max(here).alias("other"))
                .where("kept != other").select("window_hash", "kept"))
    later = join_salted(windows, repeated, ["window_hash"]).where(here != F.col("kept"))
    spans = later.groupBy(*KEY).agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    covered = F.array_distinct(F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"]))))
    return spans.select(*KEY, covered.alias("removed"))


def remove_repeated_lines(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Each document (`carry` columns, by default all, as the struct `doc`) with
    n_lines, n_removed and `cleaned`, its text without later occurrences.

    Null texts stay null and empty ones empty.  Rows that repeat both id and
    text are one document and are cleaned alike.  `docs` needs doc_id and text."""
    rows = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), *row_key(), "text").join(repeated_lines(docs), KEY, "left")
    cut = F.when(F.col("removed").isNull(), F.col("text")).otherwise(without_lines(F.col("text"), F.col("removed")))
    return rows.select("doc", F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).cast("long").alias("n_lines"),
                       F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
                       cut.alias("cleaned"))


def keep_first_passages(docs: DataFrame) -> DataFrame:
    """The documents without repeated passages, in the same columns.  A document
    of which nothing is left but white space was a copy and goes."""
    rows = remove_repeated_lines(docs).where((F.col("n_removed") == 0) | (F.btrim("cleaned") != ""))
    kept = rows.select(F.col("doc").withField("text", F.col("cleaned")).alias("doc")).select("doc.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in kept.columns else kept
