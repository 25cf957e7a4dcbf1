"""Language-model scores of documents by context-tree weighting.

A text is coded byte by byte, each byte as eight binary decisions.  A decision's
probability mixes the Krichevsky-Trofimov estimates of every context depth, from
none to `DEPTH` preceding bytes, weighted by how well each depth would have
coded the training texts.

Documents are dealt into blocks.  A block asks for the contexts and words that
its own texts hold; Spark sums the training counts, weighs the tree in groups of
contexts that share their last two bytes, and sends each block its answers.  So
the model can outgrow any machine, and no task holds more than a block's share."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH = 5
BLOCK_BYTES = 20_000_000
_CHUNK = 500_000
EDGE = 0xFF  # before and after each text; no byte of UTF-8
END_WORD = -1  # key of the end of a text, which counts as a word
_TOP = 2  # contexts up to this depth - 1 are weighed last, in one small table
_U = np.uint64


def _contexts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of each text and its end, the DEPTH bytes before it and
    itself as one number; and where each text begins in that array."""
    pad = bytes([EDGE]) * DEPTH
    joined = np.frombuffer(b"".join(pad + t.lower() + pad[:1] for t in texts), np.uint8).astype(_U)
    lengths = np.array([len(t) + 1 for t in texts])
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]])
    keys = np.zeros(max(0, len(joined) - DEPTH), _U)
    for k in range(DEPTH + 1):
        keys = keys << _U(8) | joined[k:len(joined) - DEPTH + k]
    own = np.ones(len(keys), bool)  # drop those that end in the padding between texts
    for k in range(DEPTH):
        gaps = (starts + DEPTH * np.arange(len(texts)))[1:] - DEPTH + k
        own[gaps] = False
    return keys[own], starts


def _chunks(texts: Iterable[bytes]) -> Iterator[list[bytes]]:
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size >= _CHUNK:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


class _Counts:
    """Sums counts by key.  Sorts what has come in whenever that outgrows the sums."""

    def __init__(self) -> None:
        self.keys, self.n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self._new: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self._new.append((keys, n))
        if sum(len(k) for k, _ in self._new) > 300_000 + len(self.keys) // 2:
            self.settle()

    def settle(self) -> _Counts:
        keys = np.concatenate([self.keys, *(k for k, _ in self._new)])
        n = np.concatenate([self.n, *(n for _, n in self._new)])
        self._new.clear()
        order = np.argsort(keys)
        keys, n = keys[order], n[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        self.keys, self.n = keys[first], np.add.reduceat(n, first)
        return self


_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_BYTES = np.random.default_rng(2).integers(1, 2**63, 256, dtype=_U)


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the words of several texts, each text's followed by END_WORD, and
    where each text begins in them.  A key is a hash below END_WORD, so that it
    never equals that of a context."""
    joined = np.frombuffer(b"\n".join(t.lower() for t in texts) + b"\n", np.uint8)
    filled = ~_SPACE[joined]
    begins = filled & np.concatenate([[True], ~filled[:-1]])
    starts = np.flatnonzero(begins)
    edges = np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))
    if len(starts):
        letters = np.flatnonzero(filled)
        offsets = letters - starts[np.cumsum(begins)[letters] - 1]
        with np.errstate(over="ignore"):
            powers = np.cumprod(np.full(int(offsets.max()) + 1, 0x9E3779B97F4A7C15, _U))
            hashes = np.add.reduceat(_BYTES[joined[letters]] * powers[offsets], np.flatnonzero(offsets == 0))
            hashes = (hashes ^ hashes >> _U(32)) * _U(0xBF58476D1CE4E5B9)
        keys = -2 - ((hashes ^ hashes >> _U(29)) >> _U(2)).astype(np.int64)
    else:
        keys = np.zeros(0, np.int64)
    return np.insert(keys, edges, END_WORD), np.concatenate([[0], edges[:-1] + np.arange(1, len(texts))])


def _asked(block: pa.Table) -> pa.Table:
    """The distinct contexts and words of a block with their training counts."""
    counts = _Counts()
    counts.add(np.array([END_WORD]), np.array([0]))
    for held in (False, True):
        for chunk in _chunks(text for text, other in _texts(block) if other == held):
            for found in (_contexts(chunk)[0].astype(np.int64), _words(chunk)[0]):
                unique, n = np.unique(found, return_counts=True)
                counts.add(unique, n * (not held))
    counts.settle()
    return pa.table({"block": pa.array(np.full(len(counts.keys), block["block"][0].as_py(), np.int32)), "key": counts.keys, "n": counts.n})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural log of the gamma function for x > 0, by Stirling's series at x + 8."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5)
    return (z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series - sum(np.log(x + k) for k in range(8))


def _log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts by the KT estimator."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - math.log(math.pi) - _log_gamma(zeros + ones + 1)


def _weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A node's log weighted probability, and the weight of its own estimate.
    `below` is the sum of its children's log weighted probabilities."""
    own = _log_kt(zeros, ones)
    total = np.logaddexp(own, below) - math.log(2)
    return total, np.exp(own - math.log(2) - total)


def _subtrees(contexts: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Weighs the part of the tree at depth `_TOP` and deeper, for each of a
    byte's eight bits: the nodes at depth `_TOP` with zeros, ones and log weighted
    probability, and for each context the probability of its byte's bit."""
    byte = contexts & _U(255)
    for k in range(8):
        bit = (byte >> _U(7 - k) & _U(1)).astype(bool)
        prefix = byte >> _U(8 - k) | _U(1 << k)  # the bits decided before, after a leading 1
        levels, below, up = [], None, None
        node = (contexts >> _U(8)) << _U(8) | prefix
        for depth in range(DEPTH, _TOP - 1, -1):
            mask = _U((1 << 8 * (depth + 1)) - 1)
            ids, inverse = np.unique(node & mask, return_inverse=True)
            if depth == DEPTH:
                at = inverse
                ones, zeros = np.bincount(at, n * bit, len(ids)), np.bincount(at, n * ~bit, len(ids))
                total, weight = _log_kt(zeros, ones), np.ones(len(ids))
            else:
                at = inverse[at]
                ones, zeros = np.bincount(inverse, ones, len(ids)), np.bincount(inverse, zeros, len(ids))
                total, weight = _weigh(zeros, ones, np.bincount(inverse, total, len(ids)))
            levels.append((at, (ones + 0.5) / (ones + zeros + 1), weight))
            node = ids
        p = 0.0
        for at, one, weight in levels:
            own = np.where(bit, one[at], 1 - one[at])
            p = weight[at] * own + (1 - weight[at]) * p
        yield ids, zeros, ones, total, p


def _gathered(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = [(b.column(0).to_numpy(zero_copy_only=False), b.column(1).to_numpy(zero_copy_only=False)) for b in batches]
    keys = np.concatenate([x[0] for x in table]) if table else np.zeros(0, np.int64)
    return keys.astype(_U), np.concatenate([x[1] for x in table]) if table else np.zeros(0, np.int64)


def _crowns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes at depth `_TOP`, under the id of their parent."""
    for ids, zeros, ones, total, _ in _subtrees(*_gathered(batches)):
        parent = (ids & _U(0xFFFF)).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"node": parent, "zeros": zeros, "ones": ones, "below": total})


def _leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each context with the probabilities of its byte's bits from depth `_TOP` on."""
    contexts, n = _gathered(batches)
    p = np.stack([x[-1] + np.zeros(len(contexts)) for x in _subtrees(contexts, n)], 1).reshape(-1)
    offsets = pa.array(np.arange(0, len(p) + 1, 8, dtype=np.int32))
    yield pa.RecordBatch.from_pydict({"key": contexts.astype(np.int64), "last": (contexts & _U(0xFFFF)).astype(np.int32),
                                      "deep": pa.ListArray.from_arrays(offsets, pa.array(p))})


def _root(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From the at most 65,280 nodes at depth one: for each pair of last byte and
    next byte, what depths 0 and 1 add to each bit's probability, and their factor
    for that of the deeper ones."""
    rows = pa.Table.from_batches(list(batches))
    zeros, ones, below = (np.zeros(1 << 16) for _ in range(3))
    for out, name in ((zeros, "zeros"), (ones, "ones"), (below, "below")):
        out[rows["node"].to_numpy()] = rows[name].to_numpy()
    total, weight = _weigh(zeros, ones, below)
    top = [x.reshape(256, 256).sum(0) for x in (zeros, ones, total)]
    _, top_weight = _weigh(*top)
    one, top_one = (ones + 0.5) / (ones + zeros + 1), (top[1] + 0.5) / (top[0] + top[1] + 1)
    pair = np.arange(1 << 16)
    added, factor = np.zeros((1 << 16, 8)), np.zeros((1 << 16, 8))
    for k in range(8):
        prefix, bit = (pair & 255) >> (8 - k) | 1 << k, pair >> (7 - k) & 1
        node = pair >> 8 << 8 | prefix
        own, top_own = (np.where(bit == 1, p, 1 - p) for p in (one[node], top_one[prefix]))
        added[:, k] = top_weight[prefix] * top_own + (1 - top_weight[prefix]) * weight[node] * own
        factor[:, k] = (1 - top_weight[prefix]) * (1 - weight[node])
    offsets = pa.array(np.arange(0, (8 << 16) + 1, 8, dtype=np.int32))
    yield pa.RecordBatch.from_pydict({"last": pair.astype(np.int32), **{
        name: pa.ListArray.from_arrays(offsets, pa.array(x.reshape(-1))) for name, x in (("added", added), ("factor", factor))}})


def context_scores(contexts: DataFrame) -> DataFrame:
    """From (key, n), each context and next byte with its training count, to
    (key, value): log10 of the probability of that byte after that context."""
    groups = contexts.repartition(F.col("key").bitwiseAND(F.lit(0xFFFF00)))
    crowns = (groups.mapInArrow(_crowns, "node long, zeros double, ones double, below double")
              .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]))
    root = crowns.coalesce(1).mapInArrow(_root, "last int, added array<double>, factor array<double>")
    leaves = groups.mapInArrow(_leaves, "key long, last int, deep array<double>")
    bits = F.zip_with(F.zip_with("factor", "deep", lambda a, b: a * b), "added", lambda a, b: F.log10(a + b))
    return leaves.join(F.broadcast(root), "last").select("key", F.aggregate(bits, F.lit(0.0), lambda a, b: a + b).alias("value"))


def _texts(block: pa.Table) -> Iterator[tuple[bytes, bool]]:
    for batch in block.select(["text", "held_out"]).to_batches(max_chunksize=256):
        for text, held in zip(batch.column(0), batch.column(1)):
            yield text.as_py() or b"", held.as_py()


def _scored(docs: pa.Table, answers: pa.Table) -> pa.Table:
    """Scores of a block's documents from the answers for its contexts and words."""
    if not len(docs):  # a block that no document fell into still gets the totals
        return pa.table({"doc_id": pa.array([], pa.int64()), "held_out": pa.array([], pa.bool_()), **{
            name: pa.array([], pa.int64()) for name in ("n_tokens", "n_known", "train_tokens")}, **{
            name: pa.array([], pa.float64()) for name in ("base_score", "score")}})
    total = answers.filter(pc.is_valid(answers["train_tokens"])).slice(0, 1).to_pylist()[0]
    n, distinct = total["train_tokens"], total["train_distinct"]
    answers = answers.select(["key", "value"]).filter(pc.is_valid(answers["key"])).sort_by("key")
    keys, values = answers["key"].to_numpy(), answers["value"].to_numpy()
    places, parts = pd.Index(keys), []
    for chunk in _chunks(text for text, _ in _texts(docs)):
        found, starts = _contexts(chunk)
        score = np.add.reduceat(values[places.get_indexer(found.astype(np.int64))], starts)
        words, starts = _words(chunk)
        c = values[places.get_indexer(words)]
        base = np.add.reduceat(np.log10((c + 0.5) / (n + 0.5 * (distinct + 1))), starts)
        lengths = np.diff(np.append(starts, len(words)))
        parts.append((lengths, np.add.reduceat((c > 0).astype(np.int64), starts), np.full(len(chunk), n), base, score))
    names = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    return pa.table({"doc_id": docs["doc_id"], "held_out": docs["held_out"], **dict(zip(names, map(np.concatenate, zip(*parts))))})


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_documents(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score all `docs` (doc_id, text, held_out) with a model of those not held out.

    `score` is the log10 probability of the text, with A-Z lowered, and its end;
    divide by the number of bytes for a rate.  `base_score` is that of a model of
    single words, `n_known` the words (and end) that training texts have.  Null
    texts count as empty; a null held_out trains."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    dealt = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"), F.coalesce("held_out", F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int").alias("block")).repartition("block")
    asked = dealt.groupBy("block").applyInArrow(_asked, "block int, key long, n long").where("key is not null").repartition("key")
    # Every use of `asked` reads all its columns, and filters what was summed, so Spark runs and shuffles it once.
    counts = asked.groupBy("key").agg(F.sum("n").alias("n"), F.count("block").alias("blocks"), F.min("key").alias("id"))
    words = counts.where("id < 0 and blocks > 0").select("key", F.col("n").cast("double").alias("value"), "blocks")
    totals = words.where("blocks > 0").agg(F.coalesce(F.sum("value"), F.lit(0)).cast("long").alias("train_tokens"), F.count_if(F.col("value") > 0).alias("train_distinct"))
    contexts = context_scores(counts.where("id >= 0 and blocks > 0").select("key", "n"))
    answers = asked.join(contexts.union(words.select("key", "value")), "key").select(
        "block", "key", F.when(F.col("n").isNotNull(), F.col("value")).alias("value"))
    # Every block also gets the totals, in a row of its own.
    told = answers.select("block", "key", "value", F.lit(None).cast("long").alias("train_tokens"), F.lit(None).cast("long").alias("train_distinct")).union(
        totals.select(F.explode(F.sequence(F.lit(0), F.lit(int(blocks) - 1))), F.lit(None), F.lit(None), "train_tokens", "train_distinct"))
    return dealt.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(_scored, SCORES)
