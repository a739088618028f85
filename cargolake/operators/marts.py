"""Gold summaries and headline KPIs over the wide shipment table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.functions.money import money_avg, money_sum, money_total, rounded_ratio

DELIVERED = "DELIVERED"
IN_TRANSIT = "IN_TRANSIT"


def status_count(status: str) -> Column:
    """Aggregate: rows with the given cleaned status (0 when none)."""
    return F.sum(F.when(F.col("shipment_status") == status, 1).otherwise(0)).cast("long")


def row_count() -> Column:
    return F.count(F.lit(1))


def revenue() -> Column:
    """Aggregate: unrounded revenue, summed exactly and returned as a double."""
    return money_total("freight_cost_usd")


def completion_rate() -> Column:
    """Aggregate: 100 x delivered / rows, half-up to 2 places; NULL when none is delivered."""
    delivered = F.sum(F.when(F.col("shipment_status") == DELIVERED, 1))
    return F.when(delivered > 0, rounded_ratio((delivered * 100).cast("decimal(38,6)"), row_count()))


def daily_shipments(base: DataFrame) -> DataFrame:
    """Per shipment date (NULL dates as one row): count, total and average cost, status counts."""
    return base.groupBy("shipment_date").agg(
        row_count().alias("total_shipments"),
        money_sum("freight_cost_usd").alias("total_cost"),
        money_avg("freight_cost_usd").alias("avg_cost"),
        status_count(DELIVERED).alias("delivered_cnt"),
        status_count(IN_TRANSIT).alias("in_transit_cnt"),
    )


def _totals(base: DataFrame, keys: list[str]) -> DataFrame:
    return base.groupBy(*keys).agg(
        row_count().alias("total_shipments"), money_sum("freight_cost_usd").alias("total_cost")
    )


def customer_summary(base: DataFrame) -> DataFrame:
    """Shipments and total cost per customer with its published name, country and city."""
    return _totals(base, ["customer_id", "customer_name", "customer_country", "city"])


def product_summary(base: DataFrame) -> DataFrame:
    """Shipments and total cost per product with its published name and category."""
    return _totals(base, ["product_id", "product_name", "category"])


def carrier_summary(base: DataFrame) -> DataFrame:
    """Shipments and total cost per carrier with its published name, country and type."""
    return _totals(base, ["carrier_id", "carrier_name", "carrier_country", "carrier_type"])


def kpi_overview(base: DataFrame) -> DataFrame:
    """One row: total shipments, revenue, distinct customers and delivery completion rate."""
    return base.agg(
        row_count().alias("total_shipments"),
        revenue().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        completion_rate().alias("deliverycompletionrate"),
    )


def revenue_by_country(base: DataFrame) -> DataFrame:
    """Unrounded revenue per published customer country (``UNKNOWN`` and ``Unknown`` apart)."""
    return base.groupBy("customer_country").agg(revenue().alias("revenue"))


def shipments_by_category(base: DataFrame) -> DataFrame:
    """Row count per published product category."""
    return base.groupBy("category").agg(row_count().alias("shipments"))


def revenue_by_category(base: DataFrame) -> DataFrame:
    """Unrounded revenue per published product category."""
    return base.groupBy("category").agg(revenue().alias("revenue"))
