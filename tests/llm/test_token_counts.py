"""Token counts against the tokenizers library; all texts are made up."""

import json
import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from curbwatch.llm import token_counts

SCHEMA = "doc_id long, text string, piece string, n int"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(token_counts.read_tokenizer())


def wrong(docs, tokenizer):
    got = token_counts.count_tokens(docs).collect()
    assert len(got) == docs.count()
    return [r for r in got if (r.n_tokens, r.n_bytes) != (
        len(tokenizer.encode(r.doc.text or "", add_special_tokens=False).ids), len((r.doc.text or "").encode()))]


def test_counts_equal_those_of_the_library(spark, tokenizer):
    random.seed(3)
    letters = " \n\t\r\x0b\x1c\x1f\x85\xa0　ab'sétl12!?中🙂_-ࡰ𱍐<|"
    texts = ["".join(random.choice(letters) for _ in range(80)) for _ in range(200)]
    texts += [None, "", "a" * 3000, " \n\n x  y", "<|endoftext|> a <|endoftext|>  b", "it's I'LL", "word " * 20_000]
    rows = [(k if k % 7 else None, text, "p", 1) for k, text in enumerate(texts)] + [(8, "three rows alike", None, 1)] * 3
    assert wrong(spark.createDataFrame(rows, SCHEMA), tokenizer) == []


def test_letters_of_all_scripts_are_cut_alike(spark, tokenizer):
    letters = [chr(c) for c in range(1, 0x32400) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{x}1!{x}{x}b" for x in letters[k:k + 500]) for k in range(0, len(letters), 500)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    cut = tokenizer.pre_tokenizer.pre_tokenize_str
    for r in docs.join(token_counts.with_pieces(docs, token_counts.read_tokenizer()), docs.doc_id == F.col("id_key")).collect():
        assert r.pieces == [r.text[a:b] for _, (a, b) in cut(r.text)]


def test_pieces_outside_the_common_table(spark, tokenizer, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON_PIECES", 3)
    docs = spark.createDataFrame([(k, f"one two two {'xyz' * k} three{k} one", "", 0) for k in range(50)], SCHEMA)
    assert wrong(docs, tokenizer) == []


def test_no_documents(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], SCHEMA)).collect() == []


def test_other_kinds_of_tokenizer_are_refused():
    settings = json.loads(token_counts.read_tokenizer())
    settings["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        token_counts.special_strings(json.dumps(settings))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f, pytest.raises(ValueError):
        token_counts.special_strings(f.read())
