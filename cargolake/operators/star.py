"""The star join that publishes the wide shipment table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.operators.cleanse import FACT_COLUMNS

UNMATCHED = "Unknown"

FACT_BASE_COLUMNS = FACT_COLUMNS[:10]
DIMENSION_ATTRIBUTES = [
    "customer_name",
    "customer_country",
    "city",
    "product_name",
    "category",
    "weight_kg",
    "carrier_name",
    "carrier_type",
    "carrier_country",
]
BASE_COLUMNS = FACT_BASE_COLUMNS + DIMENSION_ATTRIBUTES


def _label(c: str, trim: bool = True):
    value = F.trim(F.col(c)) if trim else F.col(c)
    return F.coalesce(value, F.lit(UNMATCHED)).alias(c)


def shipment_base(
    fact: DataFrame, customers: DataFrame, products: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Every fact row with its customer, product and carrier attributes.

    Three left equi-joins on the cleaned ids: one output row per fact row, and
    a fact id matches only an equal dimension id (NULL never matches). Missing
    attributes are labelled ``Unknown``; ``UNKNOWN`` from a dimension stays.
    Spark chooses broadcast or sort-merge per join, unless a dimension comes
    with a broadcast hint; adaptive execution splits a hot id (such as ``UNKNOWN``) across tasks.
    """
    c = customers.select(
        "customer_id", "customer_name", F.col("country").alias("customer_country"), "city"
    )
    p = products.select("product_id", "product_name", "category", "weight_kg")
    r = carriers.select(
        "carrier_id", "carrier_name", "carrier_type", F.col("country").alias("carrier_country")
    )
    joined = (
        fact.select(*FACT_BASE_COLUMNS)
        .join(c, "customer_id", "left")
        .join(p, "product_id", "left")
        .join(r, "carrier_id", "left")
    )
    return joined.select(
        *FACT_BASE_COLUMNS,
        _label("customer_name"),
        _label("customer_country", trim=False),
        _label("city"),
        _label("product_name"),
        _label("category"),
        F.col("weight_kg").cast("double").alias("weight_kg"),
        _label("carrier_name"),
        _label("carrier_type"),
        _label("carrier_country"),
    )
