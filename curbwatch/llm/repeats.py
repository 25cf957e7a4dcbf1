"""Removal of repeated passages by common-prefix interval trees.

Every byte of a `LENGTH`-byte string that also starts in a document with a
smaller id is removed.  Sorting all suffixes of a corpus would move each text
many times over, so only some are sorted: in every stretch of `LENGTH` bytes, the
`GRAM`-byte string with the smallest hash is an anchor, and equal stretches have
equal anchors.  Anchors that only one document has are dropped by their hash.

The suffixes at the others are sorted by Spark.  Within an anchor, a stack scan
over the common prefixes of neighbours yields the intervals of the suffix tree:
all occurrences that agree so far to the right.  In each interval the texts to
the left are compared the same way, which tells how far a repeat extends before
its occurrences part.  Spans of all anchors are merged per document.

Documents are dealt into blocks, which ask for the anchors of their own texts."""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

LENGTH = 50
GRAM = 20
BLOCK_BYTES = 24_000_000
_CHUNK = 2_000_000
_WHOLE = 2**31 - 1
_U = np.uint64


def _sliding(x: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """`pick` (minimum or maximum) of each `width` neighbouring values."""
    step = 1
    while 2 * step <= width:
        x, step = pick(x[:-step], x[step:]), 2 * step
    return pick(x[:step - width], x[width - step:]) if step < width else x


def _hashed_grams(data: np.ndarray) -> np.ndarray:
    """A hash of the GRAM bytes from each position on."""
    factor, step = _U(0x9E3779B97F4A7C15), 1
    grams = data.astype(_U) + _U(1)
    with np.errstate(over="ignore"):
        while 2 * step <= GRAM:
            grams = grams[:-step] * factor + grams[step:]
            factor, step = factor * factor, 2 * step
        if step < GRAM:  # two that overlap
            grams = grams[:step - GRAM] * factor + grams[GRAM - step:]
        grams = (grams ^ grams >> _U(29)) * _U(0xBF58476D1CE4E5B9)
        return grams ^ grams >> _U(32)


def anchors(grams: np.ndarray) -> np.ndarray:
    """Positions of the anchors: the grams whose hash is the smallest in some
    stretch of LENGTH bytes."""
    width = LENGTH - GRAM + 1
    if len(grams) < width:
        return np.zeros(0, np.int64)
    edge = np.zeros(width - 1, _U)
    smallest = np.concatenate([edge, _sliding(grams, width, np.minimum), edge])
    return np.flatnonzero(_sliding(smallest, width, np.maximum) == grams)


def _reign(grams: np.ndarray, at: np.ndarray, way: int) -> np.ndarray:
    """How many grams before (way -1) or after (1) each anchor have no smaller hash:
    so far reach the stretches that have it as their anchor."""
    n, on = np.zeros(len(at), np.int64), np.ones(len(at), bool)
    for k in range(1, LENGTH - GRAM + 1):
        other = at + way * k
        on &= (other >= 0) & (other < len(grams))
        on &= grams[np.where(on, other, at)] >= grams[at]
        n += on
    return n


def _chunks(block: pa.Table) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows of a block at a time with their joined bytes, the start of each
    text, all grams' hashes, and the positions and texts of the anchors."""
    unpack = zstandard.ZstdDecompressor().decompress
    rows: list[dict] = []
    size = 0
    for batch in block.to_batches(max_chunksize=256):
        for row in batch.to_pylist():
            row["text"] = unpack(row["text"])
            rows.append(row)
            size += len(row["text"])
            if size >= _CHUNK:
                yield rows, *_joined(rows)
                rows, size = [], 0
    if rows:
        yield rows, *_joined(rows)


def _joined(rows: list[dict]) -> tuple[np.ndarray, ...]:
    data = np.frombuffer(b"".join(r["text"] for r in rows), np.uint8)
    starts = np.cumsum([0, *(len(r["text"]) for r in rows)])
    grams = _hashed_grams(data) if len(data) >= GRAM else np.zeros(0, _U)
    at = anchors(grams)
    owner = np.searchsorted(starts, at, "right") - 1
    whole = at + GRAM <= starts[owner + 1]  # others reach into the next text
    return data, starts, grams, at[whole], owner[whole]


def _fresh(rows: list[dict], copies: set[tuple[int, int]]) -> np.ndarray:
    """Which rows are no copies, given as (id_key, version)."""
    return np.array([(r["id_key"], r["version"]) not in copies for r in rows])


def _listed(copies: pa.Table) -> set[tuple[int, int]]:
    return set(zip(copies["id_key"].to_pylist(), copies["version"].to_pylist()))


def _asked(block: pa.Table, copies: pa.Table) -> pa.Table:
    """The anchors of a block: one row each, two if several of its documents have it.
    Copies of an earlier document don't ask: their original does."""
    found, copied = [], _listed(copies)
    for rows, _, _, grams, at, owner in _chunks(block):
        own = _fresh(rows, copied)[owner]
        at, owner = at[own], owner[own]
        hashes = grams[at].astype(np.int64)
        ids = np.array([r["id_key"] for r in rows], np.int64)[owner]
        order = np.lexsort((ids, hashes))
        hashes, ids = hashes[order], ids[order]
        new = np.ones(len(ids), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (ids[1:] != ids[:-1])
        found.append(hashes[new])
    keys = np.sort(np.concatenate(found)) if found else np.zeros(0, np.int64)
    third = np.zeros(len(keys), bool)
    third[2:] = keys[2:] == keys[:-2]
    keys = keys[~third]
    number = block["block"][0].as_py() if len(block) else 0
    return pa.table({"block": pa.array(np.full(len(keys), number, np.int32)), "anchor": keys})


def _ambiguous(block: pa.Table) -> set[int]:
    """The ids that several differing texts of a block share.  Only these need the
    text's hash beside the id (`version`); for others it is 0, which takes no room."""
    texts = set(zip(block["id_key"].to_pylist(), block["version"].to_pylist()))
    return {id_key for id_key, n in Counter(id_key for id_key, _ in texts).items() if n > 1}


SUFFIXES = "anchor long, suffix binary, before binary, id_key long, version long, at int, block int"


def _suffixes(block: pa.Table, shared: pa.Table) -> pa.Table:
    """The suffixes at shared anchors, with the bytes before them, backwards.  Both
    reach as far as the stretches of LENGTH bytes that have this anchor.
    Copies of an earlier document, listed without an anchor, have none."""
    copies = _listed(shared.filter(pc.is_null(shared["anchor"])))
    keys = np.unique(shared["anchor"].drop_null().to_numpy())
    ambiguous = _ambiguous(block)
    out: dict[str, list] = {c.split()[0]: [] for c in SUFFIXES.split(", ")}
    for rows, data, starts, grams, at, owner in _chunks(block):
        hashes = grams[at].astype(np.int64)
        fresh = _fresh(rows, copies)
        place = np.minimum(np.searchsorted(keys, hashes), max(0, len(keys) - 1))
        wanted = fresh[owner] & (keys[place] == hashes) if len(keys) else np.zeros(len(at), bool)
        at, owner = at[wanted], owner[wanted]
        joined = data.tobytes()
        low, high = np.maximum(starts[owner], at - _reign(grams, at, -1)), np.minimum(starts[owner + 1], at + GRAM + _reign(grams, at, 1))
        out["anchor"].append(pa.array(hashes[wanted]))
        out["suffix"].append(pa.array([joined[a:b] for a, b in zip(at.tolist(), high.tolist())], pa.binary()))
        out["before"].append(pa.array([joined[a:b][::-1] for a, b in zip(low.tolist(), at.tolist())], pa.binary()))
        out["id_key"].append(pa.array(np.array([r["id_key"] for r in rows], np.int64)[owner]))
        out["version"].append(pa.array(np.array([r["version"] if r["id_key"] in ambiguous else 0 for r in rows], np.int64)[owner]))
        out["at"].append(pa.array((at - starts[owner]).astype(np.int32)))
        out["block"].append(pa.array(np.full(len(at), block["block"][0].as_py(), np.int32)))
    return pa.table({name: pa.chunked_array(parts) for name, parts in out.items()})


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def intervals(prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """The common-prefix intervals (length, first, last) of sorted strings, inner
    ones first; prefixes[i] is what string i shares with string i + 1."""
    stack: list[tuple[int, int]] = []
    for i, length in enumerate([*prefixes, 0]):
        first = i
        while stack and stack[-1][0] > length:
            shared, first = stack.pop()
            yield shared, first, i
        if length and (not stack or stack[-1][0] < length):
            stack.append((length, first))


def _reach(before: list[bytes], ids: list[int]) -> list[int]:
    """For each text to the left, how much of it one of a smaller id shares; -1: none is smaller."""
    order = sorted(range(len(ids)), key=before.__getitem__)
    best = [-1] * len(ids)
    for way in (order, order[::-1]):
        stack: list[tuple[int, int]] = []  # id, and what it shares with the one below
        last = b""
        for i in way:
            shared = _common(last, before[i])
            last = before[i]
            while stack and stack[-1][0] >= ids[i]:
                shared = min(shared, stack.pop()[1])
            if stack:
                best[i] = max(best[i], shared)
            stack.append((ids[i], shared))
    return best


def repeats_at_anchor(contexts: list[tuple[bytes, bytes, int]]) -> Iterator[tuple[int, int, int]]:
    """`contexts` has (suffix, text before it, id), sorted.  Yields (i, left, right):
    context i repeats one of a smaller id from `left` bytes before the anchor to
    `right` bytes after it, at least LENGTH in all."""
    prefixes = [_common(a[0], b[0]) for a, b in zip(contexts, contexts[1:])]
    for right, first, last in intervals(prefixes):
        group = contexts[first:last + 1]
        for i, left in enumerate(_reach([c[1] for c in group], [c[2] for c in group]), first):
            if left >= 0 and left + right >= LENGTH:
                yield i, left, right


SPANS = "block int, id_key long, version long, first int, last int"
_SPAN_TYPE = pa.schema([("block", pa.int32()), ("id_key", pa.int64()), ("version", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


def _spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans of documents, from suffixes sorted within their anchor.

    Occurrences in equal surroundings follow each other, the smallest id first:
    the others repeat it and pass through, and only one is kept for the tree."""
    out: list[tuple] = []
    contexts: list[tuple[bytes, bytes, int]] = []
    places: list[list[tuple]] = []
    anchor = None

    def finish() -> None:
        if len(contexts) > 1:
            for i, left, right in repeats_at_anchor(contexts):
                out.extend((*who, at - left, at + right) for *who, at in places[i])
        contexts.clear()
        places.clear()

    for batch in batches:
        for key, suffix, before, id_key, version, at, block in zip(*(c.to_pylist() for c in batch.columns)):
            if key != anchor:
                finish()
                anchor = key
            if contexts and contexts[-1][0] == suffix and contexts[-1][1] == before:
                if id_key == contexts[-1][2]:
                    places[-1].append((block, id_key, version, at))
                elif len(suffix) + len(before) >= LENGTH:
                    out.append((block, id_key, version, at - len(before), at + len(suffix)))
            else:
                contexts.append((suffix, before, id_key))
                places.append([(block, id_key, version, at)])
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _SPAN_TYPE)], schema=_SPAN_TYPE)
            out.clear()
    finish()
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*out), _SPAN_TYPE)], schema=_SPAN_TYPE)


CLEANED = "doc_id long, n_bytes long, spans array<struct<first: int, last: int>>, cleaned binary"


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[list[dict[str, int]], bytes]:
    """Merged spans, and the rest of the text."""
    merged: list[dict[str, int]] = []
    for first, last in sorted(spans):
        if merged and first <= merged[-1]["last"]:
            merged[-1]["last"] = max(merged[-1]["last"], last)
        else:
            merged.append({"first": first, "last": last})
    edges = [0, *(x for s in merged for x in (s["first"], s["last"])), len(text)]
    return merged, b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _cleaned(digest: bool):
    def clean(docs: pa.Table, spans: pa.Table) -> pa.Table:
        order, ambiguous = spans.sort_by("id_key") if len(spans) else spans, _ambiguous(docs)
        ids, versions, first, last = (order[c].to_numpy() for c in ("id_key", "version", "first", "last"))
        rows = []
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in docs.to_batches(max_chunksize=256):
            for row in batch.to_pylist():
                text = unpack(row["text"])
                a, b = np.searchsorted(ids, row["id_key"], "left"), np.searchsorted(ids, row["id_key"], "right")
                own = (versions[a:b] == row["version"]) | (row["id_key"] not in ambiguous)
                found = [(x, min(y, len(text))) for x, y in zip(first[a:b][own].tolist(), last[a:b][own].tolist()) if len(text) >= LENGTH]
                merged, rest = _cut(text, found)
                rows.append({"doc_id": row["doc_id"], "n_bytes": len(text), "spans": merged,
                             "cleaned": hashlib.sha256(rest).digest() if digest else rest})
        return pa.Table.from_pylist(rows, pa.schema([
            ("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("cleaned", pa.binary())]))
    return clean


@F.arrow_udf(returnType=T.BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Texts are moved once and kept for three uses; compressed, they take half the room."""
    pack = zstandard.ZstdCompressor(write_content_size=True).compress
    return pa.array([pack(t.as_py() or b"") for t in texts], pa.binary())


def remove_repeats(docs: DataFrame, digest: bool = False, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Each document's removed spans (in bytes) and what is left of its text.

    `docs` has doc_id and text; null texts are empty, a null id comes before all
    others, and texts of fewer than LENGTH bytes stay whole.  Repeats within one
    document or between rows of equal id stay.  With `digest`, `cleaned` is the
    SHA-256 of the rest instead."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = F.lit(size // block_bytes + 1)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id_key"),
                        F.xxhash64("text").alias("version"), F.pmod(F.xxhash64("doc_id", "text"), blocks).cast("int").alias("block"), "text")
    dealt = keyed.withColumn("text", _packed(F.col("text").cast("binary"))).repartition("block")
    own = keyed.where(F.octet_length("text") >= LENGTH).select("block", "id_key", "version")
    earliest = own.groupBy("version").agg(F.min("id_key").alias("earliest"), F.max("id_key").alias("latest")).where("earliest < latest")
    copies = own.join(earliest, "version").where("id_key > earliest").select("block", "id_key", "version").toDF("block", "id_key", "version")

    asked = dealt.groupBy("block").cogroup(copies.groupBy("block")).applyInArrow(_asked, "block int, anchor long")
    shared = (asked.withColumn("n", F.count("*").over(Window.partitionBy("anchor"))).where("n > 1")
              .select("block", "anchor", F.lit(None).cast("long").alias("id_key"), F.lit(None).cast("long").alias("version"))
              .union(copies.select("block", F.lit(None).cast("long"), "id_key", "version")))
    suffixes = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(_suffixes, SUFFIXES)
    sorted_suffixes = suffixes.repartition("anchor").sortWithinPartitions("anchor", "suffix", "before", "id_key")
    spans = sorted_suffixes.mapInArrow(_spans, SPANS).union(copies.select("*", F.lit(0), F.lit(_WHOLE)))
    return dealt.groupBy("block").cogroup(spans.groupBy("block")).applyInArrow(_cleaned(digest), CLEANED)
