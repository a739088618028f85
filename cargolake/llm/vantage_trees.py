"""Nearest neighbours by cosine, with a vantage-point tree per shard of vectors.

A node of the tree has a vantage point and a radius; vectors within it are on
one side, the rest on the other. By the triangle inequality the far side can
hold nothing better than the worst neighbour found so far if the query is
farther from the border than that neighbour is from the query. ``factor``
relaxes the test: the distance to the border is multiplied by it, so larger
factors skip more of the tree and may miss neighbours. Factor one is exact.

Vectors are sharded by the nearest of a few pivots. A query searches its own
shard first. The distance of its worst neighbour there bounds the search in all
others, and by the same test it passes over shards too far away from it.

Distances are those between vectors scaled to length one, which order pairs as
the cosine does and obey the triangle inequality. A whole block of queries
walks a tree together, so the work in a node is a few array operations.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.llm.staging import bound_batches, staged

_LEAF = 64
# Equal vectors must tie although array products round them differently. Such a
# difference between cosines is one of up to its root between distances.
_DIGITS = 12
_ALIKE = 10.0 ** (-_DIGITS / 2)


class VantageTree:
    """A tree over unit vectors; searches return positions in ``vectors``."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.root = self._build(np.arange(len(vectors)))

    def _build(self, rows: np.ndarray):
        if len(rows) <= _LEAF:
            return rows
        vantage = self.vectors[rows[0]]
        away = _distance(self.vectors[rows] @ vantage)
        radius = float(np.median(away))
        inside = away <= radius
        if inside.all():  # mostly equal vectors, which no radius can part
            return rows
        return vantage, radius, self._build(rows[inside]), self._build(rows[~inside])

    def search(self, queries: np.ndarray, own: np.ndarray, k: int, factor: float, least: np.ndarray) -> np.ndarray:
        """Positions of the k nearest of each query, ties to smaller ids; -1 where there are fewer.

        ``own`` holds the id of each query, which is no neighbour of itself, and
        ``least`` a cosine below which its neighbours need not be found.
        """
        cosines = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1)
        ids = np.append(self.ids, np.iinfo(np.int64).max)

        def visit(node, asking: np.ndarray) -> None:
            if not len(asking):
                return
            if isinstance(node, np.ndarray):
                new = np.round(queries[asking] @ self.vectors[node].T, _DIGITS)
                new[self.ids[node] == own[asking, None]] = -np.inf
                at = np.where(np.isneginf(new), -1, node)
                all_cosines = np.hstack([cosines[asking], new])
                all_found = np.hstack([found[asking], at])
                best = np.lexsort((ids[all_found], -all_cosines))[:, :k]
                cosines[asking] = np.take_along_axis(all_cosines, best, 1)
                found[asking] = np.take_along_axis(all_found, best, 1)
                return
            vantage, radius, inside, outside = node
            border = _distance(queries[asking] @ vantage) - radius
            within = border <= 0
            visit(inside, asking[within])
            visit(outside, asking[~within])
            worst = np.maximum(cosines[asking, -1], least[asking])
            near = factor * np.abs(border) <= _distance(worst) + _ALIKE
            visit(outside, asking[within & near])
            visit(inside, asking[~within & near])

        visit(self.root, np.arange(len(queries)))
        return found


def _distance(cosine: np.ndarray) -> np.ndarray:
    """Between unit vectors; infinite for a cosine of minus infinity (nothing found yet)."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of doubles."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    flat = np.concatenate([chunk.flatten().to_numpy(zero_copy_only=False) for chunk in chunks])
    return flat.reshape(len(vectors), -1).astype(np.float64)


def _unit(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null or zero, and all components finite."""
    v = vector.cast("array<double>")
    finite = F.forall(v, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) != float("inf")), F.lit(False)))
    return F.coalesce(finite & F.exists(v, lambda x: x != 0), F.lit(False))


def _by_length(vectors: pd.Series) -> list[tuple[int, np.ndarray]]:
    """Each length that occurs with the positions of its vectors."""
    lengths = vectors.str.len().to_numpy(np.int64)
    return [(int(n), np.flatnonzero(lengths == n)) for n in np.unique(lengths)]


class _Shards:
    """The pivots of one vector length, and the largest distance and number of vectors in each one's shard.

    A shard with more than ``shard_vectors`` vectors is dealt into parts. Vectors of a
    length without pivot form a single shard.
    """

    def __init__(self, pivots: np.ndarray, radii: dict[int, float] | None = None, parts: dict[int, int] | None = None):
        self.pivots = pivots
        self.radii = np.array([(radii or {}).get(i, -np.inf) for i in range(len(pivots))])
        self.parts = parts or {}

    def distances(self, units: np.ndarray) -> np.ndarray:
        return _distance(units @ self.pivots.T) if len(self.pivots) else np.zeros((len(units), 1))

    def others(self, units: np.ndarray, own: np.ndarray, least: np.ndarray, factor: float) -> list[list[int]]:
        """The shards beside its ``own`` that may hold something nearer to a query than the cosine ``least``."""
        if not len(self.pivots):
            return [[] for _ in units]
        near = factor * (self.distances(units) - self.radii) <= _distance(least)[:, None] + _ALIKE
        near[np.arange(len(own)), own] = False
        return [np.flatnonzero(row).tolist() for row in near]


def _with_shard(vectors: DataFrame, shards: dict[int, _Shards]) -> DataFrame:
    """Adds ``shard``, the number of the nearest pivot, and the distance ``away`` from it."""

    @F.pandas_udf("shard int, away double")
    def assigned(vector: pd.Series) -> pd.DataFrame:
        shard, nearest_away = np.zeros(len(vector), np.int32), np.zeros(len(vector))
        for length, rows in _by_length(vector):
            if length in shards:
                away = shards[length].distances(_unit(np.stack(vector.iloc[rows])))
                shard[rows], nearest_away[rows] = away.argmin(1), away.min(1)
        return pd.DataFrame({"shard": shard, "away": nearest_away})

    return vectors.withColumn("_s", assigned("embedding")).select(*vectors.columns, "_s.shard", "_s.away")


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int,
    factor: float = 1.0,
    shard_vectors: int = 2048,
    block_queries: int = 4096,
    most_pivots: int = 1024,
) -> DataFrame:
    """(query_id, rank, vec_id, score) with the k nearest of every query among all other vectors.

    ``vectors``: vec_id, embedding. ``score`` is the cosine in double precision;
    equal scores go to the smaller vec_id. Vectors that are null, zero or not
    finite take no part, nor do null ids. Of rows with the same vec_id one
    counts. Vectors of different lengths are never compared.

    A task holds one part of a shard and one block of the queries that search it,
    however large the table is. Only the pivots, ``most_pivots`` at most, are
    collected; they are a sample of the vectors and affect the work, not the result
    of an exact search.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    table = staged(
        vectors.filter(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks"))
        .dropDuplicates(["vec_id"])
        .withColumn("length", F.size("embedding")),
        "vectors",
    )
    n_pivots = max(1, min(most_pivots, table.count() // shard_vectors))
    chosen: dict[int, list] = {}
    for row in table.select("length", "embedding").orderBy(F.xxhash64("vec_id"), "vec_id").limit(n_pivots).collect():
        chosen.setdefault(row["length"], []).append(row["embedding"])
    shards = {length: _Shards(_unit(np.array(rows))) for length, rows in chosen.items()}
    placed = staged(_with_shard(table, shards), "sharded-vectors")
    # One row per pivot and, for vectors of rare lengths, one per length.
    sizes = placed.groupBy("length", "shard").agg(F.max("away").alias("radius"), F.count(F.lit(1)).alias("n")).collect()
    for length in {row["length"] for row in sizes}:
        own = [row for row in sizes if row["length"] == length]
        pivots = shards[length].pivots if length in shards else np.zeros((0, length))
        parts = {row["shard"]: -(-row["n"] // shard_vectors) for row in own}
        shards[length] = _Shards(pivots, {row["shard"]: row["radius"] for row in own}, parts)
    parts_of = spark.createDataFrame(
        [(length, shard, n) for length, s in shards.items() for shard, n in s.parts.items()], "length int, shard int, parts int"
    )
    keys = ["length", "shard", "part", "block"]
    part = F.pmod(F.xxhash64("vec_id"), "parts").cast("int").alias("part")
    dealt = placed.join(F.broadcast(parts_of), ["length", "shard"]).select("vec_id", "embedding", "length", "shard", part)

    def search(key: tuple, held: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not held.num_rows or not asked.num_rows:
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        ids, query_ids = held["vec_id"].to_numpy(), asked["vec_id"].to_numpy()
        points, queries = _matrix(held["embedding"]), _matrix(asked["embedding"])
        lengths, query_lengths = (np.sqrt(np.einsum("ij,ij->i", m, m)) for m in (points, queries))
        tree = VantageTree(points / lengths[:, None], ids)
        found = tree.search(queries / query_lengths[:, None], query_ids, k, factor, asked["least"].to_numpy())
        q, at = np.nonzero(found >= 0)[0], found[found >= 0]
        scores = np.einsum("ij,ij->i", queries[q], points[at]) / (query_lengths[q] * lengths[at])
        return pa.table([query_ids[q], ids[at], scores], names)

    def own(columns: list[str]) -> list[Column]:
        return [F.col(c).alias(c) for c in columns]

    def searched(asking: DataFrame) -> DataFrame:
        """What ``asking`` (vec_id, embedding, length, shard, least) finds in the shards it names."""
        in_parts = asking.join(F.broadcast(parts_of), ["length", "shard"]).withColumn(
            "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
        )
        blocks = -(-asking.select("vec_id").distinct().count() // block_queries) or 1
        in_blocks = in_parts.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        # A part goes only to the blocks that search it. Columns joined with the table they come from get an identity of their own.
        held = dealt.join(in_blocks.select(*own(keys)).distinct(), keys[:3])
        return (
            held.groupBy(*keys)
            .cogroup(in_blocks.select(*keys, "vec_id", "embedding", "least").groupBy(*keys))
            .applyInArrow(search, "query_id long, vec_id long, score double")
        )

    def best(found: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)

    @F.pandas_udf("array<int>")
    def others(vector: pd.Series, shard: pd.Series, least: pd.Series) -> pd.Series:
        found: list[list[int]] = [[]] * len(vector)
        for length, rows in _by_length(vector):
            units, own, bound = _unit(np.stack(vector.iloc[rows])), shard.to_numpy()[rows], least.to_numpy()[rows]
            for row, near in zip(rows, shards[length].others(units, own, bound, factor)):
                found[row] = near
        return pd.Series(found)

    queries = placed.filter("asks").select(*own(["vec_id", "embedding", "length", "shard"]))
    at_home = staged(best(searched(queries.withColumn("least", F.lit(float("-inf"))))), "nearest-in-shard")
    if len(sizes) <= 1:  # There is no other shard.
        return at_home.select("query_id", "rank", "vec_id", "score")
    bound = at_home.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("least"))
    bounded = queries.join(bound, "vec_id", "left").fillna(float("-inf"), ["least"])
    elsewhere = staged(
        bounded.select("vec_id", "embedding", "length", "least", F.explode(others("embedding", "shard", "least")).alias("shard")),
        "searches",
    )
    found = at_home.drop("rank").unionByName(searched(elsewhere))
    return best(found).select("query_id", "rank", "vec_id", "score")
