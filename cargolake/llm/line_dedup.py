"""Removal of lines that several documents share, decided from hashes and returned as keep bitmaps.

A line's key is the line without white space at its ends and with A-Z in lower
case. Of the documents that hold a key, the one with the smallest doc_id keeps
all its lines with that key; the others lose theirs. Short lines are left alone.

Only 128-bit hashes of the keys travel. They are range-partitioned together
with document and position, so the occurrences of one very common line spread
over many tasks, and each task streams its sorted part: the first document of
a key keeps the line, later ones lose it. Where a key continues from one part
into the next, the part that begins with it cannot know its first document; the
lines in doubt are those of a single document, and they are settled from one
row per part. The result is a bitmap per document, and no text is moved.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargolake.llm.staging import bound_batches, staged

_LINES_AT_ONCE = 1 << 16
_KEYED = "high long, low long, doc_id long, text_id long, line long"
_FOUND = "doc_id long, text_id long, line long, part int, first_id long, first_high long, first_low long, last_id long, last_high long, last_low long"


def text_id(text: Column) -> Column:
    """Tells apart rows that share a doc_id."""
    return F.xxhash64(text)


def _keyed_lines(documents: DataFrame, min_chars: int) -> DataFrame:
    """(high, low, doc_id, text_id, line): the key hash of every line of at least ``min_chars`` characters."""

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_128_digest
        for batch in batches:
            doc_ids, text_ids = batch.column(0), batch.column(1)
            hashes, owners, numbers = [], [], []

            def chunk() -> pa.RecordBatch:
                pairs = np.frombuffer(b"".join(hashes), ">i8").reshape(-1, 2).astype("i8")
                rows = pa.array(owners, pa.int64())
                columns = [pairs[:, 0], pairs[:, 1], doc_ids.take(rows), text_ids.take(rows), pa.array(numbers, pa.int64())]
                return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["high", "low", "doc_id", "text_id", "line"])

            for row, text in enumerate(batch.column(2)):
                whole = text.as_buffer().to_pybytes() if text.is_valid else b""
                for number, line in enumerate(whole.split(b"\n")):
                    # Of bytes, strip() and lower() touch ASCII only.
                    key = line.strip().lower()
                    if len(key) < min_chars or (len(key) < 4 * min_chars and len(key.decode()) < min_chars):
                        continue
                    hashes.append(digest(key))
                    owners.append(row)
                    numbers.append(number)
                if len(hashes) >= _LINES_AT_ONCE:
                    yield chunk()
                    hashes, owners, numbers = [], [], []
            if hashes:
                yield chunk()

    return documents.select("doc_id", text_id(F.col("text")).alias("text_id"), "text").mapInArrow(lines, _KEYED)


def _later_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From one sorted part, the lines whose key an earlier document holds, those in doubt, and the part's ends.

    A line in doubt carries the number of its part. The last row of a part has no
    line: it gives the first key with its first document, and the last key with
    its first document in this part.
    """
    names = [field.split()[0] for field in _FOUND.split(", ")]
    null = np.iinfo(np.int64).min  # stands for a null doc_id, which sorts first as well
    part = TaskContext.get().partitionId()
    start = None  # first document and key of this part
    key = first = None  # the key being streamed, and its first document
    leading = True
    for batch in batches:
        if not batch.num_rows:
            continue
        high, low, text_ids, lines = (batch.column(i).to_numpy() for i in (0, 1, 3, 4))
        doc_ids = batch.column(2).fill_null(null).to_numpy()
        begins = np.ones(len(high), bool)
        begins[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
        begins[0] = key != (high[0], low[0])
        if start is None:
            start = (doc_ids[0], high[0], low[0])
            begins[0] = True
        runs = np.maximum.accumulate(np.where(begins, np.arange(len(high)), -1))
        firsts = np.where(runs < 0, first if first is not None else null, doc_ids[runs])
        in_doubt = np.zeros(len(high), bool)
        if leading:
            until = np.flatnonzero((high != start[1]) | (low != start[2]))
            leading = not len(until)
            in_doubt[: len(high) if leading else until[0]] = True
            in_doubt &= doc_ids == start[0]
        key, first = (high[-1], low[-1]), firsts[-1]
        out = (doc_ids != firsts) | in_doubt
        found, n = doc_ids[out], int(out.sum())
        nothing = pa.nulls(n, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(found, mask=found == null),
                pa.array(text_ids[out]),
                pa.array(lines[out]),
                pa.array(np.full(n, part, np.int32), mask=~in_doubt[out]),
                *[nothing] * 6,
            ],
            names,
        )
    if start is not None:
        ends = [[None], [None], [None], [part], *[[int(x)] for x in (*start, first, *key)]]
        types = [pa.int32() if name == "part" else pa.int64() for name in names]
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(ends, types)], names)


def _continued(ends: list) -> list[int]:
    """The parts whose lines in doubt belong to an earlier document, from the ends of all parts in order."""
    lost, key, first = [], None, None
    for part in sorted(ends, key=lambda r: r["part"]):
        starts_with = (part["first_high"], part["first_low"])
        whole = starts_with == (part["last_high"], part["last_low"])
        if starts_with == key and first != part["first_id"]:
            lost.append(part["part"])
        if not (whole and starts_with == key):
            key, first = (part["last_high"], part["last_low"]), part["last_id"]
    return lost


def repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_id, line): every line, counted from 0, whose key a document with a smaller doc_id holds too."""
    bound_batches(documents.sparkSession)
    order = ["high", "low", "doc_id", "text_id", "line"]
    parts = _keyed_lines(documents, min_chars).repartitionByRange(*order).sortWithinPartitions(*order)
    found = staged(parts.mapInArrow(_later_occurrences, _FOUND), "repeated-lines")
    # One row per part, whatever the number of lines.
    lost = _continued(found.filter(F.col("line").isNull()).collect())
    certain = F.col("part").isNull() | F.col("part").isin(lost)
    return found.filter(F.col("line").isNotNull() & certain).select("doc_id", "text_id", "line")


@F.pandas_udf(T.BinaryType())
def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    packed = []
    for n, lines in zip(n_lines, dropped):
        keep = np.ones(n, bool)
        if lines is not None:
            keep[lines] = False
        packed.append(zlib.compress(np.packbits(keep).tobytes(), 1))
    return pd.Series(packed)


def line_bitmaps(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text_id, n_lines, n_dropped, keep): which lines of each document stay.

    ``keep`` has one bit per line, first line in the highest bit, compressed with
    zlib. A null or empty text is one empty line. Rows that share a doc_id count as
    one document; a bitmap belongs to a doc_id and a text (``text_id``), and equal
    rows share one. A null doc_id counts as the smallest. Other columns are ignored,
    and an empty table gives an empty result.
    """
    dropped = repeated_lines(documents, min_chars).groupBy("doc_id", "text_id").agg(F.collect_set("line").alias("lines"))
    text = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    texts = documents.select("doc_id", text_id(F.col("text")).alias("text_id"), n_lines.alias("n_lines")).distinct()
    same = F.expr("t.doc_id <=> d.doc_id AND t.text_id = d.text_id")
    return (
        texts.alias("t")
        .join(dropped.alias("d"), same, "left")
        .select(
            "t.doc_id",
            "t.text_id",
            F.col("n_lines").cast("long"),
            F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_dropped"),
            _bitmap("n_lines", "lines").alias("keep"),
        )
    )


@F.pandas_udf(T.StringType())
def kept_text(text: pd.Series, keep: pd.Series) -> pd.Series:
    """The lines of ``text`` that its bitmap keeps, joined by line feeds; a null text is empty."""
    kept = []
    for whole, bits in zip(text, keep):
        lines = (whole or "").split("\n")
        stay = np.unpackbits(np.frombuffer(zlib.decompress(bits), np.uint8), count=len(lines))
        kept.append(whole or "" if stay.all() else "\n".join(line for line, bit in zip(lines, stay) if bit))
    return pd.Series(kept)


def without_repeated_lines(documents: DataFrame, min_chars: int = 10) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every row, the text without the lines that an earlier document holds."""
    bitmaps = line_bitmaps(documents, min_chars).alias("b")
    rows = documents.select("doc_id", "text").alias("t")
    same = F.expr("t.doc_id <=> b.doc_id") & (text_id(F.col("t.text")) == F.col("b.text_id"))
    return rows.join(bitmaps, same).select("t.doc_id", kept_text("t.text", "b.keep").alias("text"), "n_lines", "n_dropped")
