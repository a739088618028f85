"""Row-level standardisation of the raw feeds.

Each cleaner is a single projection over the raw rows: no row is dropped,
merged or rejected for its content, so it pipelines into the scan and stays
inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.functions.amounts import parse_amount, positive_or_zero
from cargolake.functions.dates import parse_date
from cargolake.functions.text import (
    UNKNOWN,
    normalize_code,
    normalize_name,
    restrict_domain,
    trim_spaces,
)

# Arrival lineage carried by every raw row; a later arrival is a newer version.
LINEAGE = ["ingestion_time", "source_file", "file_modified", "line_no"]

SHIPMENT_SOURCE_COLUMNS = [
    "shipment_id",
    "customer_id",
    "product_id",
    "carrier_id",
    "origin_port",
    "destination_port",
    "shipment_mode",
    "shipment_status",
    "shipment_date",
    "freight_cost_usd",
]
CUSTOMER_SOURCE_COLUMNS = ["customer_id", "customer_name", "country", "city", "tier"]
PRODUCT_SOURCE_COLUMNS = ["product_id", "product_name", "category", "weight_kg"]
CARRIER_SOURCE_COLUMNS = ["carrier_id", "carrier_name", "carrier_type", "country"]

# The two closed domains of the fact.
SHIPMENT_MODES = ["SEA", "AIR"]
SHIPMENT_STATUSES = ["DELIVERED", "IN_TRANSIT"]

FACT_COLUMNS = SHIPMENT_SOURCE_COLUMNS + LINEAGE


def _lineage() -> list:
    return [F.col(c) for c in LINEAGE]


def clean_shipments(raw: DataFrame) -> DataFrame:
    """Standardise every raw shipment row.

    Ids, mode and status are trimmed and upper-cased; ports are trimmed; NULL
    foreign keys become ``UNKNOWN`` (an empty id stays empty); mode and status
    outside their domains become ``UNKNOWN``; the date is read by the first
    matching layout; a cost that is not a finite number above 0 becomes 0.
    """
    return raw.select(
        normalize_code("shipment_id").alias("shipment_id"),
        F.coalesce(normalize_code("customer_id"), F.lit(UNKNOWN)).alias("customer_id"),
        F.coalesce(normalize_code("product_id"), F.lit(UNKNOWN)).alias("product_id"),
        F.coalesce(normalize_code("carrier_id"), F.lit(UNKNOWN)).alias("carrier_id"),
        trim_spaces("origin_port").alias("origin_port"),
        trim_spaces("destination_port").alias("destination_port"),
        restrict_domain(normalize_code("shipment_mode"), SHIPMENT_MODES).alias("shipment_mode"),
        restrict_domain(normalize_code("shipment_status"), SHIPMENT_STATUSES).alias(
            "shipment_status"
        ),
        parse_date("shipment_date").alias("shipment_date"),
        positive_or_zero(parse_amount("freight_cost_usd")).alias("freight_cost_usd"),
        *_lineage(),
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """Customer rows: code-cased id and country, title-cased name and city, NULLs as ``UNKNOWN``."""
    tier = F.col("tier") if "tier" in raw.columns else F.lit(None).cast("string")
    return raw.select(
        normalize_code("customer_id").alias("customer_id"),
        F.coalesce(normalize_name("customer_name"), F.lit(UNKNOWN)).alias("customer_name"),
        F.coalesce(normalize_code("country"), F.lit(UNKNOWN)).alias("country"),
        F.coalesce(normalize_name("city"), F.lit(UNKNOWN)).alias("city"),
        tier.alias("tier"),
        *_lineage(),
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Product rows: code-cased id and category, title-cased name (NULL kept), weight above 0 or 0."""
    return raw.select(
        normalize_code("product_id").alias("product_id"),
        normalize_name("product_name").alias("product_name"),
        F.coalesce(normalize_code("category"), F.lit(UNKNOWN)).alias("category"),
        positive_or_zero(parse_amount("weight_kg")).alias("weight_kg"),
        *_lineage(),
    )


def clean_carriers(raw: DataFrame) -> DataFrame:
    """Carrier rows: code-cased id, type and country, title-cased name, NULLs as ``UNKNOWN``."""
    return raw.select(
        normalize_code("carrier_id").alias("carrier_id"),
        F.coalesce(normalize_name("carrier_name"), F.lit(UNKNOWN)).alias("carrier_name"),
        F.coalesce(normalize_code("carrier_type"), F.lit(UNKNOWN)).alias("carrier_type"),
        F.coalesce(normalize_code("country"), F.lit(UNKNOWN)).alias("country"),
        *_lineage(),
    )
