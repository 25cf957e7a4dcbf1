"""Spelling variants: words that differ from a much more frequent one by a letter.

Two words are near if one letter was inserted, deleted or replaced.  They then
agree in the first half or in the last one, so words meet in groups that share a
half (of the word, or of the word read backwards).

Each group is a sorted list.  Where neighbours share a prefix, its row of the
edit matrix is computed once for the whole range that shares it, from the row of
the prefix before; only three cells can hold one edit or none.  A range whose
row exceeds one edit is skipped with all its words.  The ranges of one length
are handled together, for many words at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwatch.session import run_dir, shared_dir
from curbwatch.sources.tables import store

LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LETTERS = 7
MIN_COUNT = 2
# A word is a variant of a near one that is so many times as frequent.
FACTOR = 10
_CHUNK = 1 << 16
_SEARCHED = 1 << 14


def letter_runs(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(doc_id, run) for every maximal run of at least `min_letters` letters in the
    whole texts, A to Z in lower case.  Null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{min_letters},}}"), F.lit(0))
    lower = F.translate("run", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", lower.alias("run"))


def count_words(words: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """Distinct values of `word` that are long and frequent enough, with their number `n`."""
    return words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count)


def _halves(words: DataFrame) -> DataFrame:
    """Each word in the groups where near words meet.

    `short` is the length of the shorter word of a pair; its first `short // 2`
    letters or its last ones are those of the other word too.  Every word takes
    part as the shorter one and as the longer one."""
    length, short = F.length("word"), F.col("short")
    rows = words.select("word", "n", F.explode(F.array(length, length - 1)).alias("short"))
    sides = F.array(F.struct(F.lit(False).alias("backwards"), F.col("word").alias("spelled"), F.floor(short / 2).cast("int").alias("shared")),
                    F.struct(F.lit(True).alias("backwards"), F.reverse("word").alias("spelled"), F.ceil(short / 2).cast("int").alias("shared")))
    return rows.select("n", "short", F.inline(sides))


def near_in_sorted(letters: np.ndarray, lengths: np.ndarray, shared: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (x, y) of row numbers of words one edit apart, both ways round.

    `letters` holds distinct sorted words, one letter code a cell, zeros behind
    the end; only words that share their first `shared` letters are compared."""
    n, width = letters.shape
    differs = letters[1:] != letters[:-1]
    common = np.concatenate([[-1], differs.argmax(1)])  # letters shared with the word before
    padded = np.pad(letters, ((0, 0), (1, 2)))  # so that letter k is in column k + 1
    starts = [np.flatnonzero(common < depth) for depth in range(width + 2)]  # first word of each distinct prefix
    inner = [np.searchsorted(starts[d + 1], np.append(starts[d], n)) for d in range(width + 1)]
    for first in range(0, n, _SEARCHED):
        x = np.arange(first, min(n, first + _SEARCHED))
        node = np.searchsorted(starts[shared], x, "right") - 1
        # Edits between the prefix and the first depth - 1, depth and depth + 1 letters of x.
        row = np.tile(np.array([[1], [0], [1]], np.int8), len(x))
        for depth in range(shared, width + 1):
            children = inner[depth][node + 1] - inner[depth][node]
            parent = np.repeat(np.arange(len(x)), children)
            node = np.arange(len(parent)) - np.repeat(np.cumsum(children) - children, children) + inner[depth][node][parent]
            x, row, y = x[parent], row[:, parent], starts[depth + 1][node]
            letter = padded[y, depth + 1]
            ended = letter == 0
            if ended.any():
                end_x, end_y = x[ended], y[ended]
                place = lengths[end_x] - depth + 1
                near = (place >= 0) & (place <= 2) & (row[:, ended][np.clip(place, 0, 2), np.arange(len(end_x))] == 1)
                yield end_x[near], end_y[near]
            a, b, c = row
            before = np.minimum(a + (padded[x, depth] != letter), b + 1)
            here = np.minimum(np.minimum(b + (padded[x, depth + 1] != letter), c + 1), before + 1)
            after = np.minimum(c + (padded[x, depth + 2] != letter), here + 1)
            alive = ~ended & (np.minimum(np.minimum(before, here), after) <= 1)
            x, node, row = x[alive], node[alive], np.stack([before, here, after])[:, alive].astype(np.int8)
            if not len(x):
                break


_NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("near", pa.string()), ("near_n", pa.int64())])


def _near_words(spelled: list[str], counts: np.ndarray, short: int, backwards: bool, shared: int) -> pa.RecordBatch:
    """Per word with near words in this sorted list: their number and the most frequent."""
    array = np.array(spelled)
    letters, lengths = array.view(np.uint32).reshape(len(array), -1), np.char.str_len(array)
    words = np.array([w[::-1] for w in spelled]) if backwards else array
    ranked = np.lexsort((words, -counts))
    rank = np.empty(len(array), np.int64)
    rank[ranked] = np.arange(len(array))
    heads = np.array([w[:short // 2] for w in words.tolist()]) if backwards else words
    found, best = np.zeros(len(array), np.int64), np.full(len(array), len(array))
    for x, y in near_in_sorted(letters, lengths, shared):
        new = np.minimum(lengths[x], lengths[y]) == short
        if backwards:  # pairs that share the first half too are found there
            new &= heads[x] != heads[y]
        x, y = x[new], y[new]
        found += np.bincount(x, minlength=len(array))
        np.minimum.at(best, x, rank[y])
    rows = np.flatnonzero(found)
    near = ranked[best[rows]]
    return pa.RecordBatch.from_arrays([pa.array(words[rows].tolist(), pa.string()), pa.array(found[rows]), pa.array(words[near].tolist(), pa.string()), pa.array(counts[near])], schema=_NEAR)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n) for every word of `words` (distinct word, n) that
    has near ones: their number, and the most frequent (ties: the first in code
    point order) with its n.

    A group's words lie in their task as one row of letters each."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        kind = None

        def done() -> pa.RecordBatch:
            spelled, counts = zip(*held)
            return _near_words(list(spelled), np.array(counts, np.int64), *kind)

        for batch in batches:
            for n, short, backwards, spelled, shared in zip(*[c.to_pylist() for c in batch.columns]):
                # A list ends with its kind, or once it is long, between two groups.
                if held and (kind != (short, backwards, shared) or len(held) >= _CHUNK and held[-1][0][:shared] != spelled[:shared]):
                    yield done()
                    held = []
                kind = (short, backwards, shared)
                held.append((spelled, n))
        if held:
            yield done()

    groups = (_halves(words).withColumn("half", F.expr("left(spelled, shared)")).repartition("short", "backwards", "half")
              .sortWithinPartitions("short", "backwards", "spelled").select("n", "short", "backwards", "spelled", "shared"))
    found = groups.mapInArrow(search, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def spelling_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """Every word of `words` (distinct word, n) with its n_near near words.

    `form` is the most frequent near word, and form_n its n, if that is at least
    `factor` times the word's own; otherwise both are null.  `root` is where
    following the forms ends, the word itself if it has none."""
    spark = words.sparkSession
    shared_dir(spark)
    out = run_dir(spark, "spelling_variants")
    words = store(words.select("word", "n"), f"{out}/words")
    close = F.col("near_n") >= factor * F.col("n")
    forms = store(words.join(near_words(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(close, F.col("near")).alias("form"), F.when(close, F.col("near_n")).alias("form_n")), f"{out}/forms")
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # Each step multiplies n by the factor, so chains are short; every round doubles the steps taken.
    most, steps = forms.agg(F.max("n")).first()[0] or 1, 1
    while factor ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("onward"))
        roots, steps = roots.join(onward, "root", "left").select("word", F.coalesce("onward", "root").alias("root")).checkpoint(), 2 * steps
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
