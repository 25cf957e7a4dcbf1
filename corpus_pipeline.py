"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and reads everything its predecessor
kept; `run` stores what a stage returns as Parquet before the next one reads it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from curbwatch.llm import decontamination, line_frequency, line_windows, packing, simhash
from curbwatch.session import run_dir
from curbwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Good documents, without lines that much of their host shares."""
    return line_frequency.keep_good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier document has."""
    return line_windows.keep_first_passages(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the benchmark table."""
    return decontamination.without_leaks(docs, read_table(spark, folder, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every piece of the remaining documents with its place in a training sequence."""
    return packing.pack_documents(docs)


STAGES = [("quality rules", quality_rules), ("line dedup", line_dedup), ("near-dedup", near_dedup),
          ("benchmark decontamination", decontaminate), ("best-fit packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of `folder`."""
    docs, out = read_table(spark, folder, "documents"), run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
