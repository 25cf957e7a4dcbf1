"""Spelling variants against comparing every word with every other; all words are made up."""

import random
from collections import Counter

from curbwatch.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(a == b[:k] + b[k + 1:] for k in range(len(b)))


def slow_variants(counts, factor=10):
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= factor * n else None
        out[word] = [form, word, n, len(near), counts.get(form)]
    for word, row in out.items():
        while out[row[1]][0]:
            row[1] = out[row[1]][0]
    return {w: tuple(row) for w, row in out.items()}


def variants(spark, counts):
    words = spark.createDataFrame([(w, n, "mine") for w, n in counts.items()], "word string, n long, form string")
    rows = spelling.spelling_variants(words).collect()
    assert len(rows) == len(counts)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def test_variants_equal_comparing_all_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "_CHUNK", 50)
    monkeypatch.setattr(spelling, "_SEARCHED", 20)
    random.seed(5)
    counts = {}
    for length in (1, 2, 3, 6, 7, 8, 9):
        for _ in range(120):
            counts["".join(random.choice("abéß"[:3 + length % 2]) for _ in range(length))] = 10 ** random.randrange(8) + random.randrange(3)
    assert variants(spark, counts) == slow_variants(counts)


def test_chains_are_followed_to_the_end(spark):
    counts = {"a" * (40 - k) + "b" * k: 10 ** k for k in range(12)}
    got = variants(spark, counts)
    assert got == slow_variants(counts) and {r[1] for r in got.values()} == {"a" * 29 + "b" * 11}


def test_ties_take_the_first_word_and_none_is_fine(spark):
    counts = {"wordily": 1, "wordilz": 50, "wordila": 50, "unrelated": 7}
    assert variants(spark, counts)["wordily"] == ("wordila", "wordila", 1, 2, 50)
    assert variants(spark, {}) == {}


def test_words_of_texts(spark):
    texts = [None, "", "Longwords, LONGWORDS ÀÉÎÕÜßÿ short x" + "y" * 9, "longwords_longword2longwordß ÷×àéîõüßÿ"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "doc_id long, text string, run int")
    runs = [r.run for r in spelling.letter_runs(docs).collect()]
    assert Counter(runs) == Counter(["longwords"] * 3 + ["ÀÉÎÕÜßÿ", "x" + "y" * 9, "longword", "longwordß", "÷×àéîõüßÿ"])
    words = spelling.count_words(spelling.letter_runs(docs).withColumnRenamed("run", "word"))
    assert [tuple(r) for r in words.collect()] == [("longwords", 3)]
