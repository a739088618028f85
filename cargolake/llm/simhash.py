"""SimHash near-duplicate detection with a binary-trie self-join.

A fingerprint has 64 bits; bit b is 1 if it is set in more than half of the
XXH64 hashes (seed 42) of the text's word shingles. Texts whose fingerprints
differ in at most ``max_distance`` bits are linked, and the connected groups
of links are the groups of near-duplicates.

The self-join walks a binary trie of fingerprints against itself: it starts
with (root, root), replaces each pair of nodes by the pairs of their children,
adds a differing bit whenever the children lie on opposite sides, and drops a
pair as soon as its differing bits exceed the budget. To spread the trie over
the cluster, the 64 bits are cut into ``max_distance + 2`` blocks. Two
fingerprints within the distance agree on at least two whole blocks, so there
is one trie per pair of blocks with those two on top, where no bit may differ.
Each subtree below such a top is independent of all others and is a unit of
distribution.

Equal fingerprints are merged before the join, so a group of exact copies is
one leaf however many rows it has. Groups of many slightly different texts are
walked with a growing error budget (0 to 1 bits first, then 2, and so on), and
node pairs whose leaves are already known to be connected are skipped. This
loses no connection, and it keeps a dense group from being compared pair by
pair. The join hands on at most one link per fingerprint and trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.llm.components import connected_components
from cargolake.llm.staging import bound_batches, staged

BITS = 64
_SEED = 42
_HASHES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of one text as an unsigned integer; 0 for a text without words or null.

    Words are runs of anything but ASCII white space; A-Z are lower-cased. A
    text with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = max(1, len(words) - shingle_words + 1)
    starts = [0, *(ends[: last - 1] + 1).tolist()]
    stops = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for at in range(0, last, _HASHES_AT_ONCE):
        spans = zip(starts[at : at + _HASHES_AT_ONCE], stops[at : at + _HASHES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], _SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return sum(1 << b for b in np.flatnonzero(2 * ones > last).tolist())


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer (the same bits)."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        found = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(found.view(np.int64))

    return fingerprints(text)


def _blocks(max_distance: int) -> list[int]:
    """Bit masks of the blocks, which together cover all 64 bits."""
    edges = np.linspace(0, BITS, max_distance + 3).astype(int).tolist()
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """``labels`` (each the smallest row known to be connected) after linking left[i] with right[i]."""
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]


def _walk(codes: np.ndarray, nodes: list[np.ndarray], bit: int, labels: np.ndarray, budget: int) -> np.ndarray:
    """Link the leaves under each pair of nodes that differ in at most ``budget`` bits.

    ``codes`` are the leaves in trie order. ``nodes`` holds, per pair, the range
    of leaves of either node and the bits in which the two differ so far;
    ``bit`` is the next bit to branch on. A list of pairs that outgrows
    ``_PAIRS_AT_ONCE`` is finished half by half, so memory stays bounded and
    the second half can skip what the first has connected.
    """
    changes = np.concatenate([[0], np.cumsum(labels[1:] != labels[:-1])])
    for level in range(bit, -1, -1):
        a_from, a_to, b_from, b_to, _ = nodes
        leaf = (a_from == b_from) & (a_to - a_from == 1)
        connected = (
            (changes[a_from] == changes[a_to - 1])
            & (changes[b_from] == changes[b_to - 1])
            & (labels[a_from] == labels[b_from])
        )
        a_from, a_to, b_from, b_to, error = nodes = [x[~(leaf | connected)] for x in nodes]
        if len(a_from) > _PAIRS_AT_ONCE:
            half = len(a_from) // 2
            labels = _walk(codes, [x[:half] for x in nodes], level, labels, budget)
            return _walk(codes, [x[half:] for x in nodes], level, labels, budget)
        if not len(a_from):
            return labels
        ones = np.concatenate([[0], np.cumsum((codes >> np.uint64(level)) & np.uint64(1), dtype=np.int64)])
        a_mid = a_to - (ones[a_to] - ones[a_from])
        b_mid = b_to - (ones[b_to] - ones[b_from])
        children = []
        for af, at, bf, bt, bits in (
            (a_from, a_mid, b_from, b_mid, error),
            (a_mid, a_to, b_mid, b_to, error),
            (a_from, a_mid, b_mid, b_to, error + 1),
            # For a node paired with itself this is the pair before, mirrored.
            (a_mid, np.where(a_from == b_from, a_mid, a_to), b_from, b_mid, error + 1),
        ):
            live = (at > af) & (bt > bf) & (bits <= budget)
            children.append([x[live] for x in (af, at, bf, bt, bits)])
        nodes = [np.concatenate(x) for x in zip(*children)]
    return _merge(labels, nodes[0], nodes[2])


def trie_links(tops: np.ndarray, codes: np.ndarray, max_distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints under one top that lie within the distance.

    ``tops`` names the subtree of each fingerprint in ``codes``. Returns two
    arrays of fingerprints; at most one link per row.
    """
    order = np.lexsort((codes, tops))
    tops, codes = tops[order], codes[order]
    new = np.ones(len(codes), bool)
    new[1:] = tops[1:] != tops[:-1]
    starts = np.flatnonzero(new)
    shared = np.repeat(np.diff(np.append(starts, len(codes))) > 1, np.diff(np.append(starts, len(codes))))
    codes, new = codes[shared], new[shared]
    if not len(codes):
        return codes, codes
    roots = np.append(np.flatnonzero(new), len(codes))
    labels = np.arange(len(codes))
    whole = [roots[:-1], roots[1:], roots[:-1], roots[1:], np.zeros(len(roots) - 1, np.int64)]
    for budget in range(1, max_distance + 1):
        labels = _walk(codes, whole, BITS - 1, labels, budget)
    linked = labels != np.arange(len(codes))
    return codes[linked], codes[labels[linked]]


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): links between distinct fingerprints that connect all those within ``max_distance`` bits.

    ``fingerprints`` has one column of distinct signed 64-bit fingerprints.
    """
    (name,) = fingerprints.columns
    blocks = _blocks(max_distance)
    tops = [_signed(x | y) for x, y in combinations(blocks, 2)]
    keyed = fingerprints.select(
        F.col(name).alias("code"),
        F.posexplode(F.array(*[F.col(name).bitwiseAND(F.lit(t)) for t in tops])).alias("trie", "top"),
    ).select("code", F.xxhash64("trie", "top").alias("top"))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [b for b in batches if b.num_rows]
        if not tables:
            return
        table = pa.Table.from_batches(tables)
        code = table["code"].to_numpy().view(np.uint64)
        a, b = trie_links(table["top"].to_numpy(), code, max_distance)
        yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    return keyed.repartition("top").mapInArrow(links, "a long, b long").distinct()


def near_duplicate_groups(keyed: DataFrame, max_distance: int) -> DataFrame:
    """(fingerprint, root): each distinct fingerprint with one that stands for its connected group.

    ``keyed`` has a signed 64-bit column ``fingerprint``; its other columns are ignored.
    """
    distinct = keyed.select("fingerprint").distinct()
    roots = connected_components(near_links(distinct, max_distance))
    return distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root")
    )


def simhash_components(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``documents`` (doc_id, text).

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the
    smallest doc_id of the row's connected group, the row's own included. Null
    and empty texts have fingerprint 0 and are linked like any other. Repeated
    rows are returned as often as they occur. Rows with a null doc_id take part
    in links; their group's id comes from its other rows. An empty table gives
    an empty result.
    """
    bound_batches(documents.sparkSession)
    keyed = staged(
        documents.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")),
        "fingerprints",
    )
    groups = near_duplicate_groups(keyed, max_distance)
    smallest = keyed.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).join(groups, "fingerprint")
    ids = smallest.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    by_fingerprint = groups.join(ids, "root").select("fingerprint", "component_id")
    return keyed.join(by_fingerprint, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(documents: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``documents`` with one row of each near-duplicate group, all columns as they were.

    The row with the smallest doc_id stays (a null one only if the group has no
    other); equal ids are settled by a hash of the whole row.
    """
    bound_batches(documents.sparkSession)
    row = F.xxhash64(*[F.col(f"`{c}`") for c in documents.columns])
    keyed = staged(
        documents.select(
            "doc_id", row.alias("row"), fingerprint_column(F.col("text"), shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    groups = near_duplicate_groups(keyed, max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")).alias("first")
    per_print = keyed.groupBy("fingerprint").agg(first)
    kept = per_print.join(groups, "fingerprint").groupBy("root").agg(F.min("first").alias("first"))
    copies = keyed.groupBy("doc_id", "row").agg(F.count(F.lit(1)).alias("copies"))
    first_row = kept.select(F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))
    same_row = F.col("first_id").eqNullSafe(F.col("doc_id")) & (F.col("first_row") == F.col("row"))
    kept = staged(first_row.join(copies, same_row).select("doc_id", "row", "copies"), "kept")

    # Names longer than any column of the input cannot clash with one.
    free = "_" * max(map(len, documents.columns))

    def chosen(which: Column) -> DataFrame:
        k = kept.filter(which).select(F.col("row").alias(f"{free}row"), F.col("doc_id").alias(f"{free}id"))
        same = (row == k[f"{free}row"]) & documents["doc_id"].eqNullSafe(k[f"{free}id"])
        return documents.join(k, same, "left_semi")

    # Only rows that occur several times over, equal in every column, need merging.
    return chosen(F.col("copies") == 1).unionByName(chosen(F.col("copies") > 1).dropDuplicates())
