"""Finds faults in conversations and repairs their order of roles at the least cost.

Turns are ordered by number (null first), then role, then the hash of their text.
A turn without text is blank, one with a role and text seen earlier in the
conversation is a duplicate, and one whose last character is no full stop,
exclamation or question mark is truncated; the first that applies counts.
:mod:`cargolake.llm.turn_edits` finds the edits.

Three passes keep any conversation, however long, from gathering in one task's
memory. The first works without texts: repeated turns are counted before they are
shuffled, and sorted parts of conversations become runs of equal symbols. The
second plans the edits of a conversation from its runs, which are no longer than
the audit it returns. The third streams the texts in order through a hash, as
SHA-256 can only be taken in sequence.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.llm.staging import bound_batches
from cargolake.llm.turn_edits import BLANK, DUPLICATE, FAULTS, FINE, TRUNCATED, cheapest_edits, kind, symbol

_WHITE = " \t\n\x0b\x0c\r"
_ROWS_AT_ONCE = 4096
_LEGAL_PAIRS = ("su", "ua", "au")
_SEGMENT = "conv_id long, part int, symbols binary, lengths binary, first_turn long, last_turn long, turns long"
_PLAN = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
_REPAIRED = f"{_PLAN}, repaired_sha256 string"


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    """Rows as Arrow batches of a schema written in SQL."""
    types = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "string": pa.string()}
    fields = [field.split() for field in schema.split(", ")]

    def batch(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(zip(*held), fields)], [n for n, _ in fields])

    held = []
    for row in rows:
        held.append(row)
        if len(held) == _ROWS_AT_ONCE:
            yield batch(held)
            held = []
    if held:
        yield batch(held)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[column.to_pylist() for column in batch.columns])


def _text_hashes(text: Column) -> list[Column]:
    """128 bits that stand for a text."""
    return [F.xxhash64(text).alias("high"), F.xxhash64(F.lit(1), text).alias("low")]


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From a sorted part, one row per conversation in it: its runs of equal symbols and its turn numbers."""
    part = TaskContext.get().partitionId()

    def segments() -> Iterator[tuple]:
        for conv_id, turns in groupby(_rows(batches), key=lambda row: row[0]):
            symbols, lengths = bytearray(), array("q")
            first = last = None
            distinct = 0
            for _, turn, role, fault, seen_first, copies in turns:
                if turn is not None and turn != last:
                    first, last, distinct = turn if first is None else first, turn, distinct + 1
                new = 1 if seen_first and fault != BLANK else 0
                repeats = symbol(role, fault if fault == BLANK else DUPLICATE)
                for code, length in ((symbol(role, fault), new), (repeats, copies - new)):
                    if length and symbols and symbols[-1] == code:
                        lengths[-1] += length
                    elif length:
                        symbols.append(code)
                        lengths.append(length)
            yield conv_id, part, bytes(symbols), lengths.tobytes(), first, last, distinct

    return _batches(segments(), _SEGMENT)


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of faults and the edits of each conversation, from its segments in order."""

    def plan(conv_id: int | None, segments: list[dict]) -> tuple:
        runs: list[tuple[int, int]] = []
        first = last = None
        distinct = 0
        for segment in segments:
            for code, length in zip(segment["symbols"], memoryview(segment["lengths"]).cast("q")):
                if runs and runs[-1][0] == code:
                    length += runs.pop()[1]
                runs.append((code, length))
            if segment["turns"]:
                first = segment["first_turn"] if first is None else first
                distinct += segment["turns"] - (last == segment["first_turn"])
                last = segment["last_turn"]
        faults = [0] * FAULTS
        illegal = 0
        before = ""
        for code, length in runs:
            faults[code % FAULTS] += length
            # Within a run the same role follows itself, which is never legal.
            illegal += length - 1 + (before != "" and before + kind(code) not in _LEGAL_PAIRS)
            before = kind(code)
        gaps = 0 if first is None else last - first + 1 - distinct
        return conv_id, gaps, faults[BLANK], faults[DUPLICATE], faults[TRUNCATED], illegal, *cheapest_edits(runs)

    return _batches((plan(*row) for row in _rows(batches)), _PLAN)


class _Transcript:
    """The SHA-256 of a conversation while its edits are applied to its turns in order."""

    def __init__(self, audit: str):
        self.audit, self.at = audit, 0
        self.hash = hashlib.sha256()
        self.empty = True
        self.following = "user"

    def _write(self, role: str, text: str) -> None:
        self.hash.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False
        self.following = "assistant" if role[0] == "u" else "user"

    def insertions(self) -> None:
        while self.audit[self.at : self.at + 1] == "I":
            self._write(self.following, "")
            self.at += 1

    def turn(self, role: str, text: str) -> None:
        self.insertions()
        letter = self.audit[self.at]
        self.at += 1
        if letter != "D":
            self._write(role if letter == "K" else self.following, text)

    def digest(self) -> str:
        self.insertions()
        return self.hash.hexdigest()


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each conversation's plan with the digest of its repaired text; its plan, if any, comes before its turns."""
    width = len(_PLAN.split(", "))

    def conversations() -> Iterator[tuple]:
        for conv_id, rows in groupby(_rows(batches), key=lambda row: row[0]):
            plan, transcript = (conv_id, *[0] * (width - 2), ""), _Transcript("")
            for row in rows:
                if row[width] is not None:
                    transcript.turn(row[width], row[width + 1])
                elif row[width - 1] is not None:
                    plan, transcript = row[:width], _Transcript(row[width - 1])
            yield *plan, transcript.digest()

    return _batches(conversations(), _REPAIRED)


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """Faults and repair of every conversation in ``turns`` (conv_id, turn, role, text).

    Returns conv_id, ``gaps`` (turn numbers missing between the smallest and the
    largest), the counts ``blank``, ``duplicate``, ``truncated`` and ``illegal``
    (neighbours whose roles must not follow each other), ``cost`` and ``audit`` of the
    cheapest edits, and ``repaired_sha256`` of the repaired turns, each written
    ``role:text`` on a line of its own.

    A null role or text is one space. A null conv_id is a conversation like any
    other. ``conv_ids`` may name conversations to return even if no turn is left of
    them: with zeros, no edits and the digest of nothing. Repeated rows are
    duplicates, other columns are ignored, and without rows the result is empty.
    """
    bound_batches(turns.sparkSession)
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    shown = F.trim(F.col("text"), F.lit(_WHITE))
    complete = F.right(shown, F.lit(1)).isin(".", "!", "?")
    fault = F.when(shown == "", BLANK).when(complete, FINE).otherwise(TRUNCATED).alias("fault")
    order = ["conv_id", "turn", "role", "high", "low"]
    counted = (
        rows.select("conv_id", "turn", "role", fault, *_text_hashes(F.col("text")))
        .groupBy(*order, "fault")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    # One row per role and text of a conversation, so neither side of the join repeats a key.
    firsts = counted.groupBy("conv_id", "role", "high", "low").agg(F.min(F.struct("turn")).alias("first"))
    same = "c.conv_id <=> f.conv_id AND c.turn <=> f.first.turn AND c.role = f.role AND c.high = f.high AND c.low = f.low"
    marked = counted.alias("c").join(firsts.alias("f"), F.expr(same), "left")
    ordered = (
        marked.select("c.*", F.col("f.role").isNotNull().alias("is_first")).repartitionByRange(*order).sortWithinPartitions(*order)
    )
    segments = ordered.select("conv_id", "turn", "role", "fault", "is_first", "copies").mapInArrow(_segments, _SEGMENT)
    parts = F.array_sort(F.collect_list(F.struct("part", "symbols", "lengths", "first_turn", "last_turn", "turns")))
    plans = segments.groupBy("conv_id").agg(parts.alias("segments")).mapInArrow(_plans, _PLAN)

    streamed = plans.unionByName(rows, allowMissingColumns=True)
    if conv_ids is not None:
        streamed = streamed.unionByName(conv_ids.select("conv_id").distinct(), allowMissingColumns=True)
    is_turn = F.col("role").isNotNull()
    in_order = ["conv_id", is_turn, "turn", "role", *_text_hashes(F.col("text"))]
    columns = [field.split()[0] for field in _PLAN.split(", ")]
    return (
        streamed.repartition("conv_id").sortWithinPartitions(*in_order).select(*columns, "role", "text").mapInArrow(_repaired, _REPAIRED)
    )
