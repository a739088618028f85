"""Customers that are registered more than once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.operators.network import connected_components

_PLACE = ["country", "city"]
# Stands for any one character. Names are compared by letters and digits, so none holds it.
_ANY = "*"


def comparable_name(name: Column) -> Column:
    """A name's letters and digits in lower case."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]", "")


def _known(column: str) -> Column:
    return F.col(column).isNotNull() & ~F.upper(column).isin("", "UNKNOWN")


def _close_names(names: DataFrame) -> DataFrame:
    """Links (src, dst) that connect the ``names`` (node, country, city, name) one edit apart.

    Names that differ in one character are equal once it is masked, and one with a
    character more equals the other without it. So names meet on such spellings, and
    no pair needs to be compared. Only as many names as there are characters share a
    masked spelling; each is linked to the first of them.
    """
    name = F.col("name")

    def spelled(at: Column, instead: str) -> Column:
        return F.concat(F.substring(name, F.lit(1), at - 1), F.lit(instead), F.substring(name, at + 1, F.length(name)))

    places = F.sequence(F.lit(1), F.length(name))
    spellings = F.concat(
        F.array(F.struct(F.md5(name).alias("key"), F.lit(True).alias("centre"))),
        F.transform(places, lambda at: F.struct(F.md5(spelled(at, _ANY)).alias("key"), F.lit(None).cast("boolean").alias("centre"))),
        F.transform(places, lambda at: F.struct(F.md5(spelled(at, "")).alias("key"), F.lit(False).alias("centre"))),
    )
    met = (
        names.select("node", *_PLACE, F.explode(spellings).alias("s"))
        .groupBy(*_PLACE, "s.key")
        .agg(
            F.collect_set("node").alias("nodes"),
            # The name spelled like this, or the first of those that are masked like this.
            F.min(F.when(F.coalesce("s.centre", F.lit(True)), F.col("node"))).alias("src"),
        )
    )
    return met.filter(F.col("src").isNotNull() & (F.size("nodes") > 1)).select("src", F.explode("nodes").alias("dst")).filter("src <> dst")


def duplicate_customers(customers: DataFrame) -> DataFrame:
    """Customers of one city whose names differ by one character at most, also through others.

    ``customers``: customer_id, customer_name, country, city, one row per id. Those
    without a known id, name or place take no part. ``first_id`` names the group and
    ``members`` counts its customers.
    """
    known = customers.filter(
        F.col("customer_id").isNotNull() & (F.col("customer_id") != "") & _known("customer_name") & _known("country") & _known("city")
    )
    named = known.select("customer_id", "customer_name", *_PLACE, comparable_name(F.col("customer_name")).alias("name"))
    named = named.filter(F.col("name") != "").withColumn("node", F.sha2(F.to_json(F.struct(*_PLACE, "name")), 256))
    links = _close_names(named.select("node", *_PLACE, "name").distinct())
    linked = connected_components(links).select(F.col("port").alias("node"), "component")
    grouped = named.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    groups = grouped.groupBy("component").agg(F.min("customer_id").alias("first_id"), F.count(F.lit(1)).alias("members"))
    return grouped.join(groups.filter("members > 1"), "component").select(
        "customer_id", "first_id", "members", "customer_name", *_PLACE
    )
