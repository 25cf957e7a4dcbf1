r"""Token counts of whole texts without their token ids.

Byte-level tokenizers cut a text into pre-tokens (a word with its space, a run
of signs) and then each pre-token into tokens, whatever stands around it.  So
every distinct pre-token of the corpus is tokenized once, joined to how often
each document has it, and the products are summed.

A bounded table of common pre-tokens is joined in memory; it only saves moving
the same few words for every document, and everything else takes the join."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbwatch.llm.columns import KEY, row_key
from curbwatch.llm.tokens import PATTERN
from curbwatch.session import run_dir
from curbwatch.sources.tables import store

TOKENIZER = "byte_bpe_50k.json"
# Bounds of the table of common pre-tokens: documents it is taken from, rows, letters of a row.
SAMPLED_DOCUMENTS = 16_000
COMMON_PIECES = 200_000
COMMON_LETTERS = 24

def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer file at `path`, by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        return f.read()


def special_strings(tokenizer: str) -> list[str]:
    """The strings that the tokenizer reads as one token wherever they stand,
    longest first.  Only tokenizers that cut as `PATTERN` does are accepted."""
    settings = json.loads(tokenizer)
    cut = settings["pre_tokenizer"] or {}
    if settings["normalizer"] or cut.get("type") != "ByteLevel" or cut["add_prefix_space"] or not cut["use_regex"]:
        raise ValueError("the tokenizer isn't a plain byte-level one")
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in settings["added_tokens"]):
        raise ValueError("an added token takes its surroundings with it")
    return sorted((t["content"] for t in settings["added_tokens"]), key=len, reverse=True)


def _ranges(letters: list[int]) -> str:
    """The code points `letters`, in order, as ranges of a Java character class."""
    at = np.array(letters)
    ends = np.flatnonzero(np.diff(at) > 1)
    return "".join(rf"\x{{{a:x}}}-\x{{{b:x}}}" for a, b in zip(at[[0, *(ends + 1)]].tolist(), at[[*ends, -1]].tolist()))


@lru_cache(1)
def cut_pattern(tokenizer: str) -> str:
    r"""`PATTERN` for Java, with the letters and digits that the tokenizer library
    knows.  Java's own tables can be older: they lack whole scripts, all of them
    above U+0870, which are looked up only for characters from there on."""
    from tokenizers import Tokenizer
    cut = Tokenizer.from_str(tokenizer).pre_tokenizer.pre_tokenize_str
    later = [c for c in range(0x870, 0x40000) if not 0xD800 <= c < 0xE000]
    pattern = PATTERN.replace("{White_Space}", "{IsWhite_Space}")
    for known, beside in ((r"\p{L}", "a"), (r"\p{N}", "1")):
        # A letter is cut together with a letter before it, a digit with a digit.
        ends = {b for _, (a, b) in cut("".join(f"{beside}{chr(c)}\n" for c in later)) if b - a == 2}
        own = _ranges([c for k, c in enumerate(later) if 3 * k + 2 in ends])
        pattern = pattern.replace(known, rf"[{known}[\x{{870}}-\x{{3FFFF}}&&[{own}]]]")
    return pattern


def with_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Key, `pieces` (all pre-tokens, special strings left out) and `specials`
    (how many of these there were) of every document."""
    specials = special_strings(tokenizer)
    text = F.coalesce("text", F.lit(""))
    parts = F.split(text, "|".join(rf"\Q{s}\E" for s in specials)) if specials else F.array(text)
    pattern = F.lit(cut_pattern(tokenizer))
    pieces = F.flatten(F.transform(parts, lambda part: F.regexp_extract_all(part, pattern, F.lit(0))))
    return docs.select(*row_key(), (F.size(parts) - 1).alias("specials"), pieces.alias("pieces"))


def tokens_of(piece: Column, tokenizer: str) -> Column:
    """Number of tokens of a pre-token."""
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one core per task
        from tokenizers import Tokenizer
        encode = Tokenizer.from_str(tokenizer).encode_batch_fast
        for pieces in batches:
            yield pa.array([len(e) for e in encode(pieces.to_pylist(), add_special_tokens=False)], pa.int64())
    return count(piece)


def common_pieces(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The most frequent pre-tokens of a sample of documents with their tokens:
    at most `COMMON_PIECES` rows of at most `COMMON_LETTERS` letters."""
    sampled = docs.sample(min(1.0, SAMPLED_DOCUMENTS / max(1, docs.count())), seed=1)
    counts = (with_pieces(sampled, tokenizer).select(F.explode("pieces").alias("piece"))
              .where(F.length("piece") <= COMMON_LETTERS).groupBy("piece").count())
    return counts.orderBy(F.desc("count"), "piece").limit(COMMON_PIECES).select("piece", tokens_of(F.col("piece"), tokenizer).alias("tokens"))


def count_tokens(docs: DataFrame, carry: list[str] | None = None, tokenizer: str | None = None) -> DataFrame:
    """Each document (`carry` columns, by default all, as the struct `doc`) with
    n_bytes (UTF-8) and n_tokens, as the library counts them without added tokens.

    `tokenizer` is the content of a tokenizer file (see `read_tokenizer`).  A null
    text counts as empty; rows that repeat both id and text each get their row."""
    tokenizer = tokenizer or read_tokenizer()
    out = f"{run_dir(docs.sparkSession, 'token_counts')}"
    common = F.broadcast(store(common_pieces(docs, tokenizer), f"{out}/common"))  # bounded by its constants
    found = with_pieces(docs, tokenizer)
    # The null before the pieces counts the rows that share a key.
    marked = found.select(*KEY, "specials", F.explode(F.concat(F.array(F.lit(None).cast("string")), "pieces")).alias("piece"))
    known = (marked.join(common, "piece", "left").where(F.col("tokens").isNotNull() | marked.piece.isNull())
             .groupBy(*KEY).agg(F.sum(F.coalesce("tokens", "specials")).alias("tokens"), F.count_if(marked.piece.isNull()).alias("copies")))
    others = store(found.select(*KEY, F.explode("pieces").alias("piece")).join(common, "piece", "left_anti").select(*KEY, "piece"), f"{out}/others")
    counted = others.select("piece").distinct().select("piece", tokens_of(F.col("piece"), tokenizer).alias("tokens"))
    frequencies = others.repartition("piece").groupBy("piece", *KEY).agg(F.count(F.lit(1)).alias("n"))
    rest = frequencies.join(counted, "piece").select(*KEY, (F.col("n") * F.col("tokens")).alias("tokens"), F.lit(0).cast("long").alias("copies"))
    totals = known.unionByName(rest).groupBy(*KEY).agg((F.sum("tokens") / F.sum("copies")).cast("long").alias("n_tokens"))
    texts = docs.select(F.struct(*(carry or docs.columns)).alias("doc"), *row_key(), F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return texts.join(totals, KEY).select("doc", "n_bytes", "n_tokens")
