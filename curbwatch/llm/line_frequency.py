r"""Quality rules: lines that many documents of a host share, and repetition.

Navigation bars, notices and footers recur across the documents of one host.
A line is boilerplate if at least `MIN_DOCUMENTS` distinct texts of its host,
and `MIN_SHARE` of them, hold it.  Boilerplate lines are removed, and a
document that keeps less than `MIN_LEFT` of its characters is rejected.
Independently, documents with few words or much repetition are rejected.

Everything is DataFrame functions.  Only hashes of lines are shuffled, counted
before the shuffle; documents meet their boilerplate positions by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.columns import KEY, join_salted, row_key, without_lines, words
from curbwatch.operators.pinning import pin_columns

MIN_DOCUMENTS = 20
MIN_SHARE = 0.05
MIN_LEFT = 0.3
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
SYMBOLS = "[#*$%&|<>]"


def boilerplate_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_share: float = MIN_SHARE) -> DataFrame:
    """Per document key, the positions and characters of its boilerplate lines.

    Lines compare without case and outer white space; blank lines never count.
    Exact copies of a text count as one document.  A null source is a host of
    its own."""
    host = F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host")
    lines = (docs.select(*row_key(), host, F.posexplode(F.split("text", "\n")).alias("position", "line"))
             .select(*KEY, "host", "position", F.length("line").alias("chars"), F.btrim(F.lower("line")).alias("line"))
             .where("line != ''")
             .select(*KEY, "host", "position", "chars", F.xxhash64("line").alias("line_hash")))
    hosts = docs.select(host, row_key()[1]).groupBy("host").agg(F.count_distinct("text_key").alias("texts"))
    common = (lines.groupBy("host", "line_hash").agg(F.count_distinct("text_key").alias("n"))
              .where(F.col("n") >= min_documents).join(hosts, "host")
              .where(F.col("n") >= min_share * F.col("texts")).select("host", "line_hash"))
    return (join_salted(lines, common, ["host", "line_hash"]).groupBy(*KEY)
            .agg(F.collect_set(F.struct("position", "chars")).alias("lines"))
            .select(*KEY, F.col("lines.position").alias("removed"),
                    F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x.chars).alias("removed_chars")))


def _repeated_positions(hashes: Column, ranked: Column) -> Column:
    """Positions, in order, of the windows whose hash occurs more than once.
    `ranked` holds (hash, position) in order of hash."""
    same = lambda x, other: F.coalesce(x.h == other.h, F.lit(False))
    return F.sort_array(F.transform(
        F.filter(ranked, lambda x, i: same(x, F.get(ranked, i - 1)) | same(x, F.get(ranked, i + 1))), lambda x: x.i))


def measured(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Every document's key, `carry` columns (as the struct `doc`) and counts:
    n_words; word_chars, the characters in words; n_symbols; n_dup_lines, lines
    with a word that equal an earlier line; n_repeat_words, the words covered by
    `WINDOW`-word windows that occur more than once in the text."""
    split = docs.select(F.struct(*carry).alias("doc"), *row_key(), F.coalesce("text", F.lit("")).alias("text"),
                        words(F.col("text")).alias("words"))
    lines = F.filter(F.split("text", "\n"), lambda x: F.btrim(x, F.lit(" \t\n\x0b\f\r")) != "")
    hashed = split.select(
        "doc", *KEY, F.length("text").alias("n_chars"), F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"), lines.alias("lines"),
        F.transform(F.slice("words", 1, F.greatest(F.size("words") - (WINDOW - 1), F.lit(0))),
                    lambda w, i: F.xxhash64(w, *[F.get("words", i + k) for k in range(1, WINDOW)])).alias("hashes"))
    counts = ["doc", *KEY, "n_chars", "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    ranked = hashed.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).select(
        *counts, "hashes", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
            F.transform("hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))).alias("ranked"))
    found = ranked.select(*counts, _repeated_positions(F.col("hashes"), F.col("ranked")).alias("at"))
    covered = F.aggregate(
        F.transform("at", lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get("at", i + 1) - p, F.lit(WINDOW)))),
        F.lit(0).cast("long"), lambda n, x: n + x)
    rows = found.select(*counts, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))
    # A later filter on the counts would otherwise copy all of the above into itself, once for each use.
    return pin_columns(rows, ["n_chars", "n_words", "n_repeat_words"])


def judge_documents(docs: DataFrame, carry: list[str] | None = None, **limits) -> DataFrame:
    """Each document (`carry` columns, by default all, as the struct `doc`) with
    its counts, `removed` (positions of boilerplate lines, null for none),
    `base_failed` and `kept`.  Every row gets a verdict; null and empty texts
    have no words and fail.  `docs` needs doc_id, text and source."""
    rows = measured(docs, carry or docs.columns).join(boilerplate_lines(docs, **limits), KEY, "left")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = F.col("n_chars") - F.coalesce("removed_chars", F.lit(0))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~failed & (left >= MIN_LEFT * F.col("n_chars")))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their boilerplate lines; same columns."""
    text = F.when(F.col("removed").isNull(), F.col("doc.text")).otherwise(without_lines(F.col("doc.text"), F.col("removed")))
    kept = judge_documents(docs).where("kept").select(F.col("doc").withField("text", text).alias("doc")).select("doc.*")
    return kept.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in kept.columns else kept
