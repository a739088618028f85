"""Hierarchical packing of documents into training sequences of several context sizes.

Documents are tokenized, and each is routed by its length: whole windows of the
longest size are cut off first, and what remains goes to the smallest tier
that holds it. Each tier is packed from its longest piece down: a piece opens
a window, the gap behind it is filled with the largest pieces of this and the
shorter tiers that fit, and the last gap by cutting one more piece. So windows
are full, and few documents are cut. Only the last window of a partition can
be padded.

The sequences of a tier are then dealt into step groups of equal token counts,
in order of their attention cost (the sum of squared piece lengths), forwards
and backwards in turn, so that the groups of a step cost about the same.

Packing needs no shuffle: every partition packs its own documents in batches
of bounded size, so neither a large source nor a long document makes a task
grow beyond its share, and a lost executor repeats only its partitions.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from cargolake.llm.piece_ids import word_ids
from cargolake.llm.staging import bound_batches

_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long,"
    " sequence_id long, offset long, context int, step_group long"
)
_WIDTH = 4


@dataclass(frozen=True)
class PackingPlan:
    """``tiers``: context sizes, powers of two, ascending. ``end_id`` closes each document.
    ``group_windows``: sequences of the longest tier in a step group; shorter tiers have as many tokens.
    ``batch``: documents' remainders packed together."""

    tiers: tuple[int, ...] = (256, 512, 1024, 2048)
    end_id: int = 1
    group_windows: int = 8
    batch: int = 4096


@dataclass(order=True)
class _Piece:
    length: int
    order: int
    doc_id: int | None = field(compare=False)
    start: int = field(compare=False)
    ids: bytes = field(compare=False)
    doc_tokens: int = field(compare=False)

    def cut(self, length: int) -> tuple[_Piece, _Piece]:
        head, tail = self.ids[: length * _WIDTH], self.ids[length * _WIDTH :]
        return (
            _Piece(length, self.order, self.doc_id, self.start, head, self.doc_tokens),
            _Piece(self.length - length, self.order, self.doc_id, self.start + length, tail, self.doc_tokens),
        )


def _window(pool: list[_Piece], context: int) -> list[_Piece]:
    """Take one window from ``pool`` (sorted by length): always the longest piece that fits, then a cut one."""
    window, gap = [], context
    while gap and pool:
        at = bisect_right(pool, gap, key=lambda p: p.length) - 1
        if at < 0:
            head, tail = pool.pop(0).cut(gap)
            insort(pool, tail)
        else:
            head = pool.pop(at)
        window.append(head)
        gap -= head.length
    return window


class _Packer:
    """Packs the documents of one partition, a batch at a time."""

    def __init__(self, partition: int, plan: PackingPlan):
        self.plan = plan
        self.next_sequence = self.next_group = partition << 33
        self.pool: list[_Piece] = []
        self.ready: dict[int, list[list[_Piece]]] = {t: [] for t in plan.tiers}
        self.order = 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        longest, total = self.plan.tiers[-1], len(ids) // _WIDTH
        self.order += 1
        rest = _Piece(total, self.order, doc_id, 0, ids, total)
        while rest.length >= longest:
            whole, rest = rest.cut(longest)
            self.ready[longest].append([whole])
        if rest.length:
            insort(self.pool, rest)

    def full(self) -> bool:
        return len(self.pool) + len(self.ready[self.plan.tiers[-1]]) >= self.plan.batch

    def pack(self, last: bool = False) -> Iterator[tuple]:
        """Rows of all windows that can be filled; with ``last`` also of the one that cannot."""
        left = sum(p.length for p in self.pool)
        shorter = [*self.plan.tiers[-2::-1], 0]
        for context, below in zip(reversed(self.plan.tiers), shorter):
            while left >= context and self.pool[-1].length > below:
                self.ready[context].append(_window(self.pool, context))
                left -= context
        longest = self.plan.tiers[-1]
        while last and self.pool:
            self.ready[longest].append(_window(self.pool, longest))
        for context, windows in self.ready.items():
            yield from self._grouped(context, windows)
            windows.clear()

    def _grouped(self, context: int, windows: list[list[_Piece]]) -> Iterator[tuple]:
        groups = -(-len(windows) // (self.plan.group_windows * self.plan.tiers[-1] // context))
        windows.sort(key=lambda w: -sum(p.length**2 for p in w))
        for i, window in enumerate(windows):
            turn, place = divmod(i, groups)
            group = self.next_group + (groups - 1 - place if turn % 2 else place)
            offset = 0
            for p in window:
                yield p.doc_id, p.start, p.length, crc32(p.ids), p.doc_tokens, self.next_sequence, offset, context, group
                offset += p.length
            self.next_sequence += 1
        self.next_group += groups


def pack_documents(documents: DataFrame, tokenizer_path: str, plan: PackingPlan = PackingPlan()) -> DataFrame:
    """One row per piece of a document in a sequence; every token of every document is in exactly one.

    Columns: ``doc_id``; ``start`` (the document's tokens before the piece);
    ``length``; ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers); ``doc_tokens`` (with the end id); ``sequence_id``; ``offset``
    (of the piece in its sequence); ``context`` (the sequence's size);
    ``step_group``. A null or empty text is a document of its end id alone.
    Repeated rows are packed as often as they occur, null ids stay null, and an
    empty table gives an empty result.
    """
    bound_batches(documents.sparkSession)
    end = plan.end_id.to_bytes(_WIDTH, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_ids(tokenizer_path)
        packer = _Packer(TaskContext.get().partitionId(), plan)
        schema = pa.schema(
            [(n, pa.int32() if n == "context" else pa.int64()) for n in (c.split()[0] for c in _SCHEMA.split(","))]
        )

        def rows(last: bool = False) -> Iterator[pa.RecordBatch]:
            if found := list(packer.pack(last)):
                yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*found), schema)], schema=schema)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, encode(text.as_py() or "") + end)
                if packer.full():
                    yield from rows()
        yield from rows(last=True)

    return documents.select("doc_id", "text").mapInArrow(packed, _SCHEMA)
