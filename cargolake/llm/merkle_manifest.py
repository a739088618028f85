"""A Merkle manifest of a table: one root for all rows, a proof per row, and checks of received copies.

Rows are leaves. The leaves of a group (such as a source) form a tree in which
every ``FAN_OUT`` consecutive nodes become their joint hash until one is left,
the group's root; the group roots form a tree of the same kind, whose root
stands for the table. All digests are SHA-256 in lower-case hex, and the hash of
several is taken over their texts one after another.

A parent is hashed child by child, and the state of its hash before each child
is kept. To see what a changed child would do to the parent, the state of that
slot is resumed with the new digest and the siblings to its right only.

Trees are built and folded in bundles of two levels (at most 256 nodes), one row
each, so a group of any size is spread over the cluster. Each pass over the
levels is a few Spark jobs, and each level pair is 256 times smaller than the
one below. On the way down a bundle learns the siblings on its path to the root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.llm.staging import bound_batches, staged
from cargolake.operators.ordering import POSITION, global_positions

FAN_OUT = 16
BUNDLE = FAN_OUT * FAN_OUT

_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
_PATH_SQL = "array<struct<left:string,right:string>>"
# The number of the tree that the group roots form; the groups' own trees count from 0.
_TOP = -1


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: its values one after another, each as byte count, colon and text, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


class Parent:
    """The hash of a run of child digests, with the state before each child."""

    def __init__(self, children: list[str]):
        state = hashlib.sha256()
        self.children = children
        self.before = []
        for child in children:
            self.before.append(state.copy())
            state.update(child.encode())
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> tuple[str, str]:
        """The digests to the left and to the right of a child."""
        return "".join(self.children[:slot]), "".join(self.children[slot + 1 :])


def resumed(before, replacement: str, right: str) -> str:
    """The digest of a kept hash state when it goes on with a child's digest and its right siblings."""
    state = before.copy()
    state.update(replacement.encode())
    state.update(right.encode())
    return state.hexdigest()


def levels(digests: list[str], size: int) -> list[list[Parent]]:
    """The parents over one bundle, lowest level first.

    ``size`` is the number of nodes in the bundle's level of the tree: a tree with
    one node is complete, and one with up to ``FAN_OUT`` nodes needs one level more.
    """
    grown: list[list[Parent]] = []
    while size > 1 and len(grown) < 2:
        grown.append([Parent(digests[at : at + FAN_OUT]) for at in range(0, len(digests), FAN_OUT)])
        digests = [parent.digest for parent in grown[-1]]
        size = -(-size // FAN_OUT)
    return grown


def steps(parents: list[list[Parent]], at: int) -> list[tuple[Parent, int]]:
    """The parent and slot at each level on the way up from node ``at`` of a bundle."""
    up = []
    for level in parents:
        up.append((level[at // FAN_OUT], at % FAN_OUT))
        at //= FAN_OUT
    return up


def _bundled(nodes: DataFrame, *columns: str) -> DataFrame:
    """(tree, bundle, size, nodes): up to 256 consecutive nodes of a tree in a row, sorted by their index."""
    bundle = F.expr(f"index div {BUNDLE}").alias("bundle")
    rows = F.array_sort(F.collect_list(F.struct("index", "digest", *columns)))
    return nodes.groupBy("tree", bundle, "size").agg(rows.alias("nodes"))


def _tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The node that each bundle grows into: two levels up, or the root of its tree."""
    for batch in batches:
        sizes = batch.column(2).to_pylist()
        tops = []
        for size, digests in zip(sizes, batch.column(3).to_pylist()):
            parents = levels(digests, size)
            tops.append(parents[-1][0].digest if parents else digests[0])
        above = pa.array([-(-size // BUNDLE) for size in sizes], pa.int64())
        columns = [batch.column(0), batch.column(1), above, pa.array(tops, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "index", "size", "digest"])


def _grow(nodes: DataFrame, largest: int, *columns: str) -> tuple[list[DataFrame], DataFrame]:
    """The bundles of every level pair, lowest first, and (tree, index, size, digest) of each tree's root.

    ``largest`` is the number of nodes of the largest tree. A tree that is
    complete earlier is carried along as a bundle of one node.
    """
    built = [staged(_bundled(nodes, *columns), "merkle-bundles")]
    while True:
        digests = built[-1].select("tree", "bundle", "size", F.col("nodes.digest"))
        tops = digests.mapInArrow(_tops, "tree long, index long, size long, digest string")
        largest = -(-largest // BUNDLE)
        if largest <= 1:
            return built, staged(tops, "merkle-roots")
        built.append(staged(_bundled(tops), "merkle-bundles"))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each node of a bundle with the siblings at every level from it up to the root of all."""
    for batch in batches:
        trees, indexes, digests, paths, subroots = [], [], [], [], []
        for row in batch.to_pylist():
            parents = levels(row["digests"], row["size"])
            for at, digest in enumerate(row["digests"]):
                own = [dict(zip(("left", "right"), parent.siblings(slot))) for parent, slot in steps(parents, at)]
                trees.append(row["tree"])
                indexes.append(row["bundle"] * BUNDLE + at)
                digests.append(digest)
                paths.append(own + row["above"])
                subroots.append(row["subroot"])
        columns = [pa.array(trees, pa.int64()), pa.array(indexes, pa.int64()), pa.array(digests, pa.string())]
        columns += [pa.array(paths, _PATH), pa.array(subroots, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["tree", "index", "digest", "above", "subroot"])


def _descend(built: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest bundles of ``built`` with ``above`` and ``subroot``, given those of each tree's root."""
    for level, bundles in reversed(list(enumerate(built))):
        found = bundles.join(above.select("tree", F.col("index").alias("bundle"), "above", "subroot"), ["tree", "bundle"])
        if level == 0:
            return found
        digests = F.col("nodes.digest").alias("digests")
        above = found.select("tree", "bundle", "size", digests, "above", "subroot").mapInArrow(
            _paths, f"tree long, index long, digest string, above {_PATH_SQL}, subroot string"
        )
    return above


def _checked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Proof and folded root of every leaf of a bundle."""
    names = ["doc_id", "leaf", "subroot", "proof_sha256", "folded_root"]
    for batch in batches:
        rows = []
        for bundle in batch.to_pylist():
            nodes, subroot = bundle["nodes"], bundle["subroot"]
            parents = levels([node["digest"] for node in nodes], bundle["size"])
            # The states of the parents above the bundle, before the slot that leads to it.
            above = [(hashlib.sha256(p["left"].encode()), p["left"], p["right"]) for p in bundle["above"]]
            for at, node in enumerate(nodes):
                proof, folded = hashlib.sha256(), node["received"]
                for parent, slot in steps(parents, at):
                    left, right = parent.siblings(slot)
                    proof.update(left.encode() + right.encode())
                    folded = resumed(parent.before[slot], folded, right)
                for before, left, right in above:
                    proof.update(left.encode() + right.encode())
                    folded = resumed(before, folded, right)
                rows.append((node["doc_id"], node["digest"], subroot, proof.hexdigest(), folded))
        columns = zip(*rows) if rows else [()] * len(names)
        types = [pa.int64(), *[pa.string()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def manifest(rows: DataFrame) -> DataFrame:
    """Check received copies of rows against the Merkle tree of the originals.

    ``rows`` has ``source`` (the group), ``doc_id``, ``leaf`` (the original's digest,
    see :func:`leaf_digest`) and ``received`` (that of the copy to check); other
    columns are ignored. Leaves ascend by doc_id within their source, null first,
    and by digest where doc_ids are equal; sources ascend bytewise, null first.

    Returns one row per row: doc_id, leaf, ``subroot`` (its source's root), ``root``
    (of all), ``proof_sha256`` (the digest of its siblings from the leaf's level to
    the root, left to right), ``folded_root`` (the root if its leaf were the
    received one) and ``verified`` (whether that is the root). An empty table gives
    an empty result.
    """
    spark = rows.sparkSession
    bound_batches(spark)
    leaves = staged(rows.select("source", "doc_id", F.col("leaf").alias("digest"), "received"), "merkle-leaves")
    placed = global_positions(leaves, [F.col("source"), F.col("doc_id"), F.col("digest"), F.col("received")])
    groups = placed.groupBy("source").agg(F.min(POSITION).alias("first"), F.count(F.lit(1)).alias("size"))
    groups = global_positions(groups, [F.col("first")]).withColumn("tree", F.col(POSITION) - 1).drop(POSITION)
    trees, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()

    in_group = placed.alias("p").join(groups.alias("g"), F.expr("p.source <=> g.source"))
    index = (F.col(POSITION) - F.col("first")).alias("index")
    nodes = in_group.select("tree", index, "size", "digest", "received", "doc_id")
    built, subroots = _grow(nodes, largest or 0, "received", "doc_id")
    top = subroots.select(F.lit(_TOP).cast("long").alias("tree"), F.col("tree").alias("index"), F.lit(trees).alias("size"), "digest")
    built_top, roots = _grow(top, trees)
    root = roots.first()
    nothing = F.array().cast(_PATH_SQL).alias("above")
    above = _descend(built_top, roots.select("tree", "index", nothing, F.lit(None).cast("string").alias("subroot")))
    digests = F.col("nodes.digest").alias("digests")
    above = above.select("tree", "bundle", "size", digests, "above", "subroot").mapInArrow(
        _paths, f"tree long, index long, digest string, above {_PATH_SQL}, subroot string"
    )
    # A node of the top tree is the root of a group's tree.
    above = above.select(F.col("index").alias("tree"), F.lit(0).cast("long").alias("index"), "above", F.col("digest").alias("subroot"))
    checked = _descend(built, above).select("size", "nodes", "above", "subroot").mapInArrow(
        _checked, "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"
    )
    whole = F.lit(root["digest"] if root else None).cast("string")
    return checked.select(
        "doc_id", "leaf", "subroot", whole.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == whole).alias("verified")
    )


def manifest_of_documents(documents: DataFrame, received_text: str) -> DataFrame:
    """:func:`manifest` of (doc_id, source, lang, n_chars, text), where the copy to check has another text column."""
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    original, copy = (leaf_digest(*fields, F.col(text)) for text in ("text", received_text))
    return manifest(documents.select("source", "doc_id", original.alias("leaf"), copy.alias("received")))
