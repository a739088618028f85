"""Ports as a graph: connected networks and hop distances.

Both are iterative: each round is one join and one aggregation over the
distinct links, and the round's result is checkpointed to cut its lineage.
Rounds stop when nothing changes, so their number follows the graph's
diameter, not the data volume; the links are distinct port pairs, far fewer
than shipments.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def port_links(fact: DataFrame) -> DataFrame:
    """Distinct directed links (src, dst) of fact rows with both ports present."""
    return (
        fact.filter(F.col("origin_port").isNotNull() & F.col("destination_port").isNotNull())
        .select(F.col("origin_port").alias("src"), F.col("destination_port").alias("dst"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """(port, component, component_size): component is the smallest port name reachable, directions ignored."""
    both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.distinct().checkpoint()
    labels = both.select(F.col("src").alias("port")).distinct().withColumn("component", F.col("port"))
    labels = labels.checkpoint()
    while True:
        offered = both.join(labels, both["src"] == labels["port"]).select(
            F.col("dst").alias("port"), F.col("component")
        )
        relabelled = (
            labels.unionByName(offered).groupBy("port").agg(F.min("component").alias("component"))
        ).checkpoint()
        changed = (
            relabelled.join(labels.withColumnRenamed("component", "_old"), "port")
            .filter(F.col("component") != F.col("_old"))
            .limit(1)
            .count()
        )
        labels = relabelled
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("port", "component", "component_size")


def busiest_origin(fact: DataFrame) -> str | None:
    """The origin port with the most linked rows, ties to the smallest name."""
    top = (
        fact.filter(F.col("origin_port").isNotNull() & F.col("destination_port").isNotNull())
        .groupBy("origin_port")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("origin_port").asc())
        .limit(1)
        .collect()
    )
    return top[0]["origin_port"] if top else None


def hop_distances(links: DataFrame, hub: str) -> DataFrame:
    """(port, hub, hops): fewest links from ``hub`` following their direction; unreachable ports omitted."""
    spark = links.sparkSession
    links = links.checkpoint()
    reached = spark.createDataFrame([(hub, 0)], "port string, hops int")
    frontier = reached
    for hops in count(1):
        step = (
            links.join(frontier, links["src"] == frontier["port"])
            .select(F.col("dst").alias("port"))
            .distinct()
            .join(reached, "port", "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        if step.limit(1).count() == 0:
            break
        reached = reached.unionByName(step).checkpoint()
        frontier = step
    return reached.select("port", F.lit(hub).alias("hub"), F.col("hops").cast("int"))
