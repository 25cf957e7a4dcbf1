"""Benchmark decontamination by spaced-seed hashing.

A seed mask looks at some of the words in a window and ignores the others, so a
leaked passage with replaced words still shares seeds with its benchmark item.
Each mask hashes every window of the benchmark and of the documents; where the
hashes meet, the words around the hit are compared one by one, and a stretch
that agrees well enough is a leak.

The benchmark goes to the tasks in blocks of bounded size, so documents are
neither shuffled nor joined, and each is read whole."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 1: the word must agree.  Together the masks hit every stretch that is similar enough,
# wherever its replaced words are; items of fewer than MIN_WORDS words have their own.
MASKS = ("110100111", "1110010011", "11001010011", "1101000001011")
SHORT_MASKS = ("1111", "11011", "10111", "11101")
MIN_SIMILARITY = 0.8
# A leak is at least so many words of an item, or the whole of a shorter one.
MIN_WORDS = 13
SHORTEST_ITEM = 5
BLOCK_CHARS = 8_000_000
LEAK = "array<struct<item_id: long, first_word: long, n_words: long, similarity: double>>"
_LEAK_TYPE = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("similarity", pa.float64())]))
_FACTORS = np.random.default_rng(1).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _seeds(ids: np.ndarray, mask: str) -> np.ndarray:
    """Hash of the looked-at words of the window that starts at each position;
    0 where one of them is in no benchmark item."""
    n = max(0, len(ids) - len(mask) + 1)
    total, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k, (place, mark) in enumerate(enumerate(mask)):
        if mark == "1":
            here = ids[place:place + n]
            known &= here > 0
            total += here * _FACTORS[k]
    return np.where(known, total | np.uint64(1), np.uint64(0))


class Benchmark:
    """Seeds of a block of benchmark items, and the search for them in texts."""

    def __init__(self, items: list[tuple[int, bytes]]) -> None:
        self.ids: dict[bytes, int] = {}
        self.items = [(item, np.array([self.ids.setdefault(w, len(self.ids) + 1) for w in text.lower().split()], np.uint64))
                      for item, text in items]
        self.items = [(item, ids) for item, ids in self.items if len(ids) >= SHORTEST_ITEM]
        self.tables = []
        for mask in (*MASKS, *SHORT_MASKS):
            found = [(seed, k, at) for k, (_, ids) in enumerate(self.items) if (len(ids) >= MIN_WORDS) == (mask in MASKS)
                     for at, seed in enumerate(_seeds(ids, mask).tolist())]
            if not found:
                continue
            found.sort()
            seeds = np.array([x[0] for x in found], np.uint64)
            sieve = np.zeros(1 << 22, bool)
            sieve[seeds >> np.uint64(42)] = True
            self.tables.append((mask, seeds, np.array([x[1:] for x in found], np.int64).reshape(-1, 2), sieve))

    def leaks(self, texts: list[bytes | None]) -> list[list[dict]]:
        """For each text, the best stretch of every item that leaked into it."""
        get = self.ids.get
        split = [(t or b"").lower().split() for t in texts]
        gap = [0] * max(map(len, MASKS))
        ids = np.array([x for words in split for x in (*[get(w, 0) for w in words], *gap)], np.uint64)
        starts = np.cumsum([0, *(len(words) + len(gap) for words in split)])
        diagonals: set[tuple[int, int, int]] = set()
        for mask, seeds, places, sieve in self.tables:
            windows = _seeds(ids, mask)
            at = np.flatnonzero(sieve[windows >> np.uint64(42)] & (windows > 0))
            left, right = (np.searchsorted(seeds, windows[at], side) for side in ("left", "right"))
            for position, a, b in zip(at[right > left].tolist(), left[right > left].tolist(), right[right > left].tolist()):
                doc = int(np.searchsorted(starts, position, "right")) - 1
                diagonals |= {(doc, int(k), position - int(starts[doc]) - int(offset)) for k, offset in places[a:b]}
        out: list[dict[int, dict]] = [{} for _ in texts]
        for doc, k, shift in sorted(diagonals):
            item, words = self.items[k]
            here = ids[starts[doc]:starts[doc] + len(split[doc])]
            if (found := _stretch(here, words, shift)) and found[1] > out[doc].get(item, {"n_words": 0})["n_words"]:
                out[doc][item] = {"item_id": item, "first_word": found[0], "n_words": found[1], "similarity": found[2]}
        return [list(x.values()) for x in out]


def _stretch(text: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, float] | None:
    """The longest stretch in which `text`, from word `shift` on, agrees with
    `item` in at least MIN_SIMILARITY of the words: first word, length, similarity."""
    low, high = max(0, -shift), min(len(item), len(text) - shift)
    same = text[low + shift:high + shift] == item[low:high]
    # A stretch is long enough where the running surplus of equal words doesn't fall.
    surplus = np.concatenate([[0.0], np.cumsum(same - MIN_SIMILARITY)])
    ends = np.maximum.accumulate(surplus[::-1])[::-1]
    last = len(surplus) - np.searchsorted(ends[::-1], surplus - 1e-9, "left") - 1
    length = last - np.arange(len(surplus))
    first = int(np.argmax(length))
    n = int(length[first])
    if n < min(MIN_WORDS, len(item)):
        return None
    return low + shift + first, n, float(same[first:first + n].mean())


def leaks(text: Column, benchmark: DataFrame, block_chars: int = BLOCK_CHARS) -> Column:
    """Column of the benchmark items that leaked into each `text`.

    `benchmark` has item_id and text.  Items of fewer than `SHORTEST_ITEM` words,
    null ones included, are too common to look for; null texts have no leaks.
    A benchmark of more than `block_chars` characters is searched in several blocks."""
    spark = benchmark.sparkSession
    items = benchmark.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    blocks = math.ceil((items.agg(F.sum(F.length("text"))).first()[0] or 0) / block_chars)
    found = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([(r.item_id, bytes(r.text)) for r in rows])
        found.append(_search(shared)(text.cast("binary")))
    return F.concat(*found) if found else F.array().cast(LEAK)


def _search(shared):
    built: list[Benchmark] = []

    @F.arrow_udf(LEAK)
    def search(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(Benchmark(shared.value))
        out: list[list[dict]] = []
        for k in range(0, len(texts), 256):
            out += built[0].leaks(texts[k:k + 256].to_pylist())
        return pa.array(out, _LEAK_TYPE)
    return search


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no passage of `benchmark`, in the same columns."""
    return (docs.select(F.struct(*docs.columns).alias("doc"), leaks(F.col("text"), benchmark).alias("leaks"))
            .where(F.size("leaks") == 0).select("doc.*"))
