"""Connected components of a large set of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.llm.staging import staged


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every neighbour above a node under the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours under the smallest of them (links go from larger to smaller)."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.select("a", F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest node reachable.

    Each round is two aggregations and two joins on the links, which never
    grow in number; the rounds are logarithmic in the number of nodes, and
    they stop when the links no longer change. Each round's links are staged,
    so a lost executor does not repeat earlier rounds. A node linked only to
    itself is left out.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    current = staged(links.filter("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")
    state = None
    while True:
        mark = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if mark == state or mark[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select("b", F.col("b").alias("root")).distinct().withColumnRenamed("b", "node")
            )
        state = mark
        current = staged(_small_star(_large_star(current).distinct()).distinct(), "links")
