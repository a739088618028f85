"""Byte-level BPE encoding with a queue of merge ranks, and decoding.

The parts of a pre-token form a linked list. For every pair of neighbours that
can merge, the position of its left part goes into the bucket of the pair's
rank. A two-level bitmap marks the buckets in use, so the lowest rank is two
find-first-set operations away. A position is stale if its part is gone or its
pair has changed, and is then skipped. Each merge adds at most two pairs, so a
pre-token of n bytes takes O(n log n) steps, also one of millions of bytes,
where repeated scans would take O(n^2).
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain
from pathlib import Path

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from cargolake.llm.remembered import Remembered, stretches
from cargolake.llm.staging import bound_batches

#: How texts are split into pre-tokens before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_LEAF = 256  # buckets per leaf of the bitmap


class RankQueue:
    """Positions by merge rank; the lowest rank first, and within it the leftmost position."""

    def __init__(self, ranks: int):
        self.top = 0
        self.leaves = [0] * (ranks // _LEAF + 1)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            leaf, bit = divmod(rank, _LEAF)
            self.leaves[leaf] |= 1 << bit
            self.top |= 1 << leaf
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """(rank, position); the queue must not be empty (``top`` is 0 then)."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        lowest = bits & -bits
        rank = leaf * _LEAF + lowest.bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.leaves[leaf] = bits = bits ^ lowest
            if not bits:
                self.top ^= 1 << leaf
        return rank, position


class RankBpe:
    """A vocabulary of byte strings whose ids are their merge ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        self.token_bytes = {rank: token for token, rank in ranks.items()}
        self.singles = [ranks.get(bytes([b]), -1) for b in range(256)]
        # A pair merges if its bytes together are a token, whichever way the token was built.
        self.merges = {
            (ranks[token[:i]], ranks[token[i:]]): rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        self.queue = RankQueue(max(ranks.values(), default=0) + 1)

    @classmethod
    def load(cls, path: str) -> RankBpe:
        """A file of lines with a base64 token and its rank."""
        lines = Path(path).read_bytes().splitlines()
        return cls({base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)})

    def encode(self, piece: bytes) -> tuple[int, ...]:
        """Ids of one pre-token."""
        parts = [self.singles[b] for b in piece]
        merges, queue = self.merges.get, self.queue
        for i, pair in enumerate(zip(parts, parts[1:])):
            if (rank := merges(pair)) is not None:
                queue.push(rank, i)
        if not queue.top:
            return tuple(parts)
        n = len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while queue.top:
            rank, i = queue.pop()
            j = after[i]
            # A part that was merged into its left neighbour is -1 and matches no pair.
            if j >= n or merges((parts[i], parts[j])) != rank:
                continue
            parts[i], parts[j] = rank, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (right := merges((rank, parts[k]))) is not None:
                    queue.push(right, i)
            h = before[i]
            if h >= 0 and (left := merges((parts[h], rank))) is not None:
                queue.push(left, h)
        return tuple(p for p in parts if p >= 0)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token_bytes.__getitem__, ids))


class TextCodec:
    """Encodes whole texts and decodes the ids, one stretch of text at a time."""

    def __init__(self, ranks_path: str):
        self.bpe = RankBpe.load(ranks_path)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._pre_tokens = Remembered(lambda s: self.bpe.encode(s.encode()))
        self._known = Remembered(self._round_trip)

    def _round_trip(self, stretch: str) -> tuple[int, str, bytes]:
        ids = list(chain.from_iterable(map(self._pre_tokens.__getitem__, self._split(stretch))))
        return len(ids), ",".join(map(str, ids)), self.bpe.decode(ids)

    def __call__(self, text: str) -> tuple[int, str, bytes]:
        """The number of ids of ``text``, the decimal ids joined by commas, and the bytes they decode to."""
        if not text:
            return 0, "", b""
        counts, ids, decoded = zip(*map(self._known.__getitem__, stretches(text)))
        return sum(counts), ",".join(ids), b"".join(decoded)


@lru_cache(maxsize=1)
def text_codec(ranks_path: str) -> TextCodec:
    """The codec of a file, shared by the tasks of a Python worker."""
    return TextCodec(ranks_path)


def encode_and_decode(documents: DataFrame, ranks_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) for every row of ``documents`` (doc_id, text).

    ``ids_sha256`` is taken over the decimal ids joined by commas,
    ``decoded_sha256`` over the bytes that the ids decode to. A null text counts
    as empty and has no ids. Repeated rows are returned as often as they occur.
    """
    bound_batches(documents.sparkSession)
    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = text_codec(ranks_path)
        for batch in batches:
            counts, id_sums, text_sums = [], [], []
            for text in batch.column(1):
                n, ids, decoded = codec(text.as_py() or "")
                counts.append(n)
                id_sums.append(hashlib.sha256(ids.encode()).hexdigest())
                text_sums.append(hashlib.sha256(decoded).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_sums, pa.string()), pa.array(text_sums, pa.string())],
                names,
            )

    return documents.select("doc_id", "text").mapInArrow(
        encoded, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
