"""Best-fit packing of tokenised documents into training sequences.

Documents longer than a sequence are cut; everything else stays whole.  The
plan is made by linear grouping: long pieces are sorted by length and cut into
groups of equal count, each length is rounded up to its group's largest, and
sequence configurations are optimised over these few sizes.  Then the actual
pieces take their places, and short ones go, longest first, where they fit best.

The plan needs only how many pieces have each length, so it is as small for a
billion documents as for a thousand.  Pieces find their place in it by length
and rank, which Spark numbers in many small groups."""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.tokens import Encoder, read_vocabulary
from curbwatch.session import shared_dir

CAPACITY = 1024
END = 2
GROUPS = 512
RANK_SALTS = 256
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def token_pieces(docs: DataFrame, vocabulary: bytes, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise whole texts (null: empty), end each with token `END`, and cut it
    into pieces of at most `capacity` tokens, of which only the first may be shorter."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = Encoder(shared.value), END.to_bytes(4, "little")
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            yield pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(zip(*rows), _SCHEMA)] if rows else
                                             [pa.array([], f.type) for f in _SCHEMA], schema=_SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECES)


def _fullest(sizes: np.ndarray, room: int) -> list[int]:
    """Indexes into `sizes` (ascending), repeats allowed, whose sum fills `room` best."""
    best, last = np.zeros(room + 1, np.int64), np.full(room + 1, -1)
    for space in range(1, room + 1):
        fits = sizes[:np.searchsorted(sizes, space, "right")]
        if len(fits):
            sums = fits + best[space - fits]
            last[space] = k = int(sums.argmax())
            best[space] = sums[k]
    chosen = []
    while last[room] >= 0:
        chosen.append(int(last[room]))
        room -= int(sizes[last[room]])
    return chosen


class Plan:
    """Where the n-th piece of each length goes.

    `bins` holds runs of sequences with equal contents: [first, count, room left].
    `places` has (length, first rank, pieces, first sequence, pieces a sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int = CAPACITY, groups: int = GROUPS) -> None:
        self.capacity, self.sequences = capacity, 0
        self.places: list[tuple[int, int, int, int, int, int]] = []
        self.rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: runs (first, count)
        long = {n: c for n, c in counts.items() if n > capacity // 8 and c}
        self._pack_long(long, groups)
        self._pack_short({n: c for n, c in counts.items() if n not in long and c})

    def _pack_long(self, counts: dict[int, int], groups: int) -> None:
        share = -(-sum(counts.values()) // groups) if counts else 1
        queues: list[list[list[int]]] = [[]]  # by group: [length, next rank, pieces left], longest first
        free = share
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                n = min(left, free)
                queues[-1].append([length, rank, n])
                rank, left, free = rank + n, left - n, free - n
                if not free:
                    queues.append([])
                    free = share
        queues = [q for q in queues if q][::-1]  # shortest group first
        sizes = np.array([q[0][0] for q in queues], np.int64)
        left = np.array([sum(x[2] for x in q) for q in queues], np.int64)
        while left.any():
            alive = np.flatnonzero(left)
            largest = int(alive[-1])
            pattern = [largest, *alive[_fullest(sizes[alive], self.capacity - int(sizes[largest]))].tolist()]
            used: dict[int, int] = defaultdict(int)
            pattern = [g for g in pattern if (used.__setitem__(g, used[g] + 1) or used[g] <= left[g])]
            times = min(int(left[g]) // pattern.count(g) for g in set(pattern))
            self._fill([queues[g] for g in pattern], times)
            for g in pattern:
                left[g] -= times

    def _fill(self, slots: list[list[list[int]]], times: int) -> None:
        """Give `times` new sequences one piece from the queue of each slot."""
        taken = []
        for queue in slots:
            runs, need = [], times
            while need:
                n = min(need, queue[0][2])
                runs.append((queue[0][0], queue[0][1], n))
                queue[0][1] += n
                queue[0][2] -= n
                need -= n
                if not queue[0][2]:
                    queue.pop(0)
            taken.append(runs)
        edges = sorted({0, *(int(x) for runs in taken for x in np.cumsum([r[2] for r in runs]))})
        at = [[0, 0] for _ in taken]  # run, pieces used of it
        for a, b in zip(edges, edges[1:]):
            offset = 0
            for runs, here in zip(taken, at):
                length, rank, n = runs[here[0]]
                self.places.append((length, rank + here[1], b - a, self.sequences + a, 1, offset))
                offset += length
                here[1] += b - a
                if here[1] == n:
                    here[:] = [here[0] + 1, 0]
            self.rooms[self.capacity - offset].append((self.sequences + a, b - a))
        self.sequences += times

    def _pack_short(self, counts: dict[int, int]) -> None:
        for length in sorted(counts, reverse=True):
            rank, left = 0, counts[length]
            while left:
                room = min((r for r, runs in self.rooms.items() if r >= length and runs), default=None)
                if room is None:
                    new = -(-left * length // self.capacity)
                    self.rooms[self.capacity].append((self.sequences, new))
                    self.sequences += new
                    continue
                first, n = self.rooms[room].pop()
                if n > left:
                    self.rooms[room].append((first + left, n - left))
                    n = left
                each = min(room // length, left // n)
                self.places.append((length, rank, n * each, first, each, self.capacity - room))
                self.rooms[room - each * length].append((first, n))
                rank, left = rank + n * each, left - n * each


def _ranked(pieces: DataFrame) -> DataFrame:
    """Numbers the pieces of each length from 0.  Each length is dealt over
    `RANK_SALTS` groups, so that no task numbers all pieces of a common one."""
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32", "row"), F.lit(RANK_SALTS)).cast("int"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (salted.groupBy("length", "salt").agg(F.count("*").alias("n"))
              .select("length", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    within = F.row_number().over(Window.partitionBy("length", "salt").orderBy("row")) - 1
    # At most one row for each length and salt.
    return salted.withColumn("within", within).join(F.broadcast(firsts), ["length", "salt"]).withColumn("rank", F.col("first") + F.col("within"))


def pack_documents(docs: DataFrame, vocabulary: bytes | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `capacity` tokens.

    Returns each piece with its place: doc_id, piece, start and length in the
    document's ids, ids_crc32, sequence_id and offset.  Every row is packed,
    null and empty texts as a single end token, repeated rows once each."""
    spark = docs.sparkSession
    shared_dir(spark)
    pieces = token_pieces(docs, vocabulary or read_vocabulary(), capacity).checkpoint()
    pieces = pieces.withColumn("row", F.monotonically_increasing_id())  # fixed by the checkpoint
    counts = {r.length: r["count"] for r in pieces.where(F.col("length") < capacity).groupBy("length").count().collect()}
    places = np.array(sorted(Plan(counts, capacity).places), np.int64).reshape(-1, 6)
    shared = spark.sparkContext.broadcast((places[:, 0] << 44 | places[:, 1], places))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        keys, table = shared.value
        length, rank = length.to_numpy(zero_copy_only=False), rank.to_numpy(zero_copy_only=False)
        found = table[np.searchsorted(keys, length << 44 | rank, "right") - 1] if len(rank) else table[:0]
        sequence, within = np.divmod(rank - found[:, 1], found[:, 4])
        return pa.StructArray.from_arrays([pa.array(found[:, 3] + sequence), pa.array(found[:, 5] + within * length)], ["sequence_id", "offset"])

    columns = [c.split()[0] for c in PIECES.split(", ")]
    short = _ranked(pieces.where(F.col("length") < capacity)).withColumn("place", place("length", "rank")).select(*columns, "place.*")
    full = pieces.where(F.col("length") == capacity).select(*columns, (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.union(full)
