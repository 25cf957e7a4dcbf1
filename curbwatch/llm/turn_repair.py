r"""Repair of conversations whose turns don't alternate.

A sound conversation is empty, or an optional system turn followed by user and
assistant turns in pairs.  Each turn can be kept (K), given the other role (R) or
deleted (D), and empty turns can be inserted (I).  The cheapest edits win, and
among these the ones whose letters come first in the alphabet.

Both rules are one number: its high digits are the cost, its low ones the edit
letters, left-aligned in a fixed width, where zeros mark the end.  An ordinary
minimum over these numbers, from the last turn to the first, then decides
everything, and the digits of the best one are the edits."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwatch.llm.columns import SPACES
from curbwatch.session import run_dir
from curbwatch.sources.tables import store

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

LETTERS = "DIKR"  # digits 1 to 4, in the order of the alphabet
_BITS = 3
DELETE, INSERT, RELABEL, CUT_OFF = 4, 3, 3, 3

# What may follow: at the start, after a system, a user and an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_EXPECTED = [_USER, _USER, _ASSISTANT, _USER]
_NAMES = {_USER: "user", _ASSISTANT: "assistant"}


def _after(state: int, initial: str) -> int | None:
    """The state after a turn of this role initial, or None where it can't stand."""
    if initial == "s" and state == _START:
        return _SYSTEM
    return _EXPECTED[state] if initial == "ua"[_EXPECTED[state] == _ASSISTANT] else None


def cheapest_edits(turns: list[tuple[str, str | None]]) -> str:
    """Edit letters, in order, for turns given as (role initial, fault).

    n turns take numbers of up to 3n + 2 digits, so time grows with the square
    of a conversation's length, memory with the length alone."""
    width = _BITS * (3 * len(turns) + 2)  # up to two insertions before each turn and at the end

    def edit(letter: str, cost: int, rest: int | None) -> int | None:
        if rest is None:
            return None
        digits = (rest & ((1 << width) - 1)) >> _BITS | (LETTERS.index(letter) + 1) << (width - _BITS)
        return (rest >> width) + cost << width | digits

    def least(*values: int | None) -> int | None:
        return min((v for v in values if v is not None), default=None)

    def with_insertions(best: list[int | None]) -> list[int | None]:
        after = best
        for _ in range(2):  # a third would only repeat a pair
            after = [least(v, edit("I", INSERT, after[_EXPECTED[state]])) for state, v in enumerate(best)]
        return after

    best = with_insertions([0, None, None, 0])
    for initial, fault in reversed(turns):
        cut_off = CUT_OFF if fault == TRUNCATED else 0
        before = []
        for state in range(4):
            options = [edit("D", DELETE, best[state])]
            if fault not in (BLANK, DUPLICATE):
                options.append(edit("R", RELABEL + cut_off, best[_EXPECTED[state]]))
                if (kept := _after(state, initial)) is not None:
                    options.append(edit("K", cut_off, best[kept]))
            before.append(least(*options))
        best = with_insertions(before)
    digits, edits = best[_START] & ((1 << width) - 1), []
    for place in range(width - _BITS, -1, -_BITS):
        if not (digit := digits >> place & 7):
            break
        edits.append(LETTERS[digit - 1])
    return "".join(edits)


_ORDER = ["turn", "role", "text"]


def find_faults(turns: DataFrame) -> DataFrame:
    """`turns` (conv_id, turn, role, text) with `fault`: blank, duplicate (same
    role and text as an earlier turn), truncated (ends without . ! or ?) or null.

    Turns are in order of `turn` (null first), then role and text.  Null roles
    and texts are empty."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    last = F.substring(F.btrim("text", F.lit(SPACES)), -1, 1)
    return rows.repartition("conv_id").withColumn("fault", F.when(last == "", BLANK).when(copy > 1, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED))


def fault_report(checked: DataFrame) -> DataFrame:
    """Per conversation of `find_faults`: gaps (turn numbers missing between the
    least and the greatest), turns of each fault, and illegal (neighbours whose
    roles can't follow each other)."""
    initial, before = F.substring("role", 1, 1), Window.partitionBy("conv_id").orderBy(*_ORDER)
    pairs = checked.select("*", F.concat(F.lag(initial).over(before), initial).alias("pair"), (~F.lag("turn").over(before).eqNullSafe(F.col("turn"))).alias("new"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if(F.col("new") & F.col("turn").isNotNull())
    return pairs.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"))


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[dict]]]:
    """The rows of each conversation in turn, without holding them."""
    rows = (row for batch in batches for row in batch.to_pylist())
    row = next(rows, None)

    def own(conv_id: int | None) -> Iterator[dict]:
        nonlocal row
        while row is not None and row["conv_id"] == conv_id:
            yield row
            row = next(rows, None)

    while row is not None:
        yield row["conv_id"], own(row["conv_id"])


def _batches(rows: Iterator[dict], schema: pa.Schema, most: int = 4_096) -> Iterator[pa.RecordBatch]:
    out = []
    for row in rows:
        out.append(row)
        if len(out) >= most:
            yield pa.RecordBatch.from_pylist(out, schema)
            out = []
    yield pa.RecordBatch.from_pylist(out, schema)


_AUDIT = pa.schema([("conv_id", pa.int64()), ("audit", pa.string())])
_EDIT = pa.schema([("conv_id", pa.int64()), ("place", pa.int32()), ("edit", pa.string()), ("cost", pa.int64()), ("role", pa.string()), ("text", pa.string())])
EDITS = "conv_id long, place int, edit string, cost long, role string, text string"


def repair_turns(checked: DataFrame) -> DataFrame:
    """One row per edit of each conversation of `find_faults`, in order within
    their partition: place (from 0), edit letter, cost, and the turn's role and
    text afterwards (of deleted turns, before).

    Deciding reads a role initial and a fault per turn, applying streams the
    texts, so a task never holds a conversation's texts.  Rows with a null
    conv_id are one conversation."""
    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches(({"conv_id": conv_id, "audit": cheapest_edits([(r["initial"], r["fault"]) for r in rows])}
                             for conv_id, rows in _conversations(batches)), _AUDIT)

    def applied(conv_id: int | None, rows: Iterator[dict]) -> Iterator[dict]:
        state, row = _START, next(rows)
        for place, edit in enumerate(row["audit"]):
            turn = next(rows) if edit != "I" else {"role": "", "text": "", "fault": None}
            cost = {"D": DELETE, "I": INSERT, "R": RELABEL, "K": 0}[edit] + (CUT_OFF if turn["fault"] == TRUNCATED and edit != "D" else 0)
            role = turn["role"]
            if edit in "IR":
                role = _NAMES[_EXPECTED[state]]
            if edit != "D":
                state = _after(state, role[:1])
            yield {"conv_id": conv_id, "place": place, "edit": edit, "cost": cost, "role": role, "text": turn["text"]}
        for _ in rows:
            raise RuntimeError(f"conversation {conv_id} has turns without an edit")

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((edit for conv_id, rows in _conversations(batches) for edit in applied(conv_id, rows)), _EDIT, 512)

    def ordered(rows: DataFrame, *first: str) -> DataFrame:
        return rows.repartition("conv_id").sortWithinPartitions("conv_id", *first, *_ORDER)

    light = ordered(checked).select("conv_id", F.substring("role", 1, 1).alias("initial"), "fault")
    audits = store(light.mapInArrow(decide, "conv_id long, audit string"), f"{run_dir(checked.sparkSession, 'turn_repair')}/audits")
    # A conversation's audit comes before its turns.
    both = checked.select("*", F.lit(None).cast("string").alias("audit"), F.lit(1).alias("kind")).unionByName(
        audits.withColumn("kind", F.lit(0)), allowMissingColumns=True)
    return ordered(both, "kind").select("conv_id", "role", "text", "fault", "audit").mapInArrow(apply, EDITS)


def read_edits(edits: DataFrame) -> DataFrame:
    r"""Per conversation of `repair_turns`: cost, audit (all edit letters) and
    repaired_sha256 of the turns left, as role:text joined by \n.  `edits` is
    read in the order in which it was written."""
    schema = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digest(conv_id: int | None, rows: Iterator[dict]) -> dict:
        cost, audit, left, joint = 0, [], hashlib.sha256(), ""
        for row in rows:
            audit.append(row["edit"])
            cost += row["cost"]
            if row["edit"] != "D":
                left.update(f"{joint}{row['role']}:{row['text']}".encode())
                joint = "\n"
        return {"conv_id": conv_id, "cost": cost, "audit": "".join(audit), "repaired_sha256": left.hexdigest()}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _batches((digest(conv_id, rows) for conv_id, rows in _conversations(batches)), schema)

    return edits.mapInArrow(read, "conv_id long, cost long, audit string, repaired_sha256 string")

