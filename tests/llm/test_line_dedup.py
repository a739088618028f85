"""Line deduplication against a brute-force version."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from cargolake.llm.line_dedup import line_bitmaps, without_repeated_lines

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COMMON = "The same line stands everywhere"
LINES = [COMMON, f" \t{COMMON.upper()}\r", "too short", "", "Été à la mer", "été à la mer", "x" * 12, " ten chars"]


def made_up_texts() -> list[tuple]:
    """Texts made up for the test: shared lines, null and empty texts, null and repeated ids, repeated rows."""
    random = np.random.default_rng(5)
    rows = []
    for i in range(300):
        picked = [LINES[n] if n < len(LINES) else f"a line of group {n}" for n in random.integers(0, 60, i % 9)]
        rows.append((None if i % 40 == 0 else i, None if i % 37 == 1 else "\n".join(picked), "clash"))
    return rows + rows[:20] + [(7, f"{COMMON}\nand another text under the same id", "clash"), (1000, f"{COMMON}\n" * 50, "clash")]


def by_brute_force(rows: list[tuple], min_chars: int) -> list[tuple]:
    def key(line: str) -> str:
        return line.strip(WHITE).translate(LOWER)

    def order(doc_id: int | None) -> int:
        return -1 if doc_id is None else doc_id

    first: dict[str, int] = {}
    for doc_id, text, _ in rows:
        for line in (text or "").split("\n"):
            first[key(line)] = min(first.get(key(line), 1 << 60), order(doc_id))
    found = []
    for doc_id, text, _ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or first[key(x)] == order(doc_id)]
        found.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(found, key=str)


@pytest.mark.parametrize("parts", [4, 60])
@pytest.mark.parametrize("n", [None, 2, 0])
def test_kept_lines_match_brute_force(spark, parts, n):
    """Sixty parts for a few hundred lines make one common line run on over many of them."""
    rows = made_up_texts()[:n]
    settings = {"spark.sql.shuffle.partitions": str(parts), "spark.sql.adaptive.coalescePartitions.enabled": str(parts == 4)}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        documents = spark.createDataFrame(rows, "doc_id long, text string, line string")
        got = sorted(map(tuple, without_repeated_lines(documents, 10).collect()), key=str)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert got == by_brute_force(rows, 10)


def test_bitmaps_tell_which_lines_stay(spark):
    documents = spark.createDataFrame([(1, f"{COMMON}\nfirst"), (2, f"one\n{COMMON}\ntwo")], "doc_id long, text string")
    rows = {r["doc_id"]: r for r in line_bitmaps(documents).collect()}
    bits = np.unpackbits(np.frombuffer(zlib.decompress(rows[2]["keep"]), np.uint8), count=rows[2]["n_lines"])
    assert bits.tolist() == [1, 0, 1] and rows[2]["n_dropped"] == 1 and rows[1]["n_dropped"] == 0
