"""Corpus jobs over the tables of a folder.

Each takes (spark, folder) and returns one row per document or conversation
with a digest of what the operator made, from which the result can be checked
without moving the texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbwatch.llm import chat, context_tree, decontamination, line_frequency, line_windows, packing, repeats, simhash, slots, token_counts, toxicity, turn_repair
from curbwatch.session import run_dir
from curbwatch.sources.tables import read_table

SHARDS = 24
TOKEN_LIMIT = 512


def documents(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text", *columns)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return line_frequency.judge_documents(documents(spark, folder, "source"), ["doc_id"]).select(
        "doc.doc_id", *counts, "base_failed", "kept", F.coalesce(F.size("removed"), F.lit(0)).alias("n_boilerplate_lines"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest doc_id of its group."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), ["doc_id"])
    smallest = groups.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "root").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard of 24 with near-equal bytes, and its place there."""
    records = documents(spark, folder).withColumn("text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary")))
    placed = slots.shard_records(records, SHARDS, run_dir(spark, "slot_map"), carry=["doc_id", "text_crc32"])
    return placed.select("doc.doc_id", "size", "doc.text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("place").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def passage_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return line_windows.remove_repeated_lines(documents(spark, folder), ["doc_id"]).select(
        "doc.doc_id", "n_lines", "n_removed", F.col("cleaned").alias("text"))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format `conversations` for training and digest what the texts then say."""
    return chat.read_back(chat.format_conversations(conversations))


def repair_digests(conversations: DataFrame) -> DataFrame:
    """Faults of each conversation, the cheapest edits that mend it, and a digest of the outcome."""
    checked = turn_repair.find_faults(conversations)
    return turn_repair.fault_report(checked).join(turn_repair.read_edits(turn_repair.repair_turns(checked)), "conv_id")


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, by a context tree and by single words.
    Four fifths of the documents train; the others are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    return context_tree.score_documents(documents(spark, folder).withColumn("held_out", held_out))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    leaks = decontamination.leaks(F.col("text"), read_table(spark, folder, "benchmark"))
    return documents(spark, folder).select("doc_id", F.inline(leaks))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(documents(spark, folder))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's probability of each labelled category and whether it is toxic.

    The labels know two categories: low quality, which comes first in the chain,
    and toxic."""
    labels = read_table(spark, folder, "labels").select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    docs = documents(spark, folder)
    chain = toxicity.fit_chain(docs, labels, ["low_quality", "toxic"])
    p = F.col("probabilities")
    return toxicity.predict(docs, chain, ["doc_id"]).select(
        "doc.doc_id", p[0].alias("low_quality_probability"), p[1].alias("toxic_probability"), (p[1] >= chain[1].threshold).alias("toxic"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes removed as repeats of earlier documents, and a digest of the rest."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"])
    return repeats.remove_repeats(documents(spark, folder), digest=True).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.lower(F.hex("cleaned")).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of tokens and whether it exceeds `TOKEN_LIMIT`."""
    counts = token_counts.count_tokens(documents(spark, folder), ["doc_id"])
    return counts.select("doc.doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
