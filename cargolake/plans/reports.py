"""Gold-layer jobs: each takes a session and a folder of raw feeds and returns a DataFrame.

Reports run over the wide shipment table published for that folder (see
:mod:`cargolake.plans.published`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.operators import analytics, marts, model, network, sketches
from cargolake.plans.dashboard_sql import DASHBOARD_KPIS
from cargolake.plans.published import published


def _base(spark: SparkSession, raw_dir: str) -> DataFrame:
    return published(spark, raw_dir).base()


def build_shipment_base(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The wide shipment table: every fact row with its dimension attributes."""
    return _base(spark, raw_dir)


def gold_daily_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published daily summary."""
    return published(spark, raw_dir).table("gold_daily_shipments")


def gold_customer_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published customer summary."""
    return published(spark, raw_dir).table("gold_customer_summary")


def gold_product_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published product summary."""
    return published(spark, raw_dir).table("gold_product_summary")


def gold_carrier_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """The published carrier summary."""
    return published(spark, raw_dir).table("gold_carrier_summary")


def publish_gold_tables(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Row counts, shipments and cost totals of the five published gold tables."""
    return published(spark, raw_dir).gold_report()


def kpi_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.kpi_overview(_base(spark, raw_dir))


def dashboard_kpis_sql(spark: SparkSession, raw_dir: str) -> DataFrame:
    """All dashboard figures, by SQL over the published tables, which are named ``freight_...`` in the session."""
    published(spark, raw_dir).register_views("freight_")
    return spark.sql(DASHBOARD_KPIS)


def revenue_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.revenue_by_country(_base(spark, raw_dir))


def shipments_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.shipments_by_category(_base(spark, raw_dir))


def revenue_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return marts.revenue_by_category(_base(spark, raw_dir))


def route_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.route_summary(_base(spark, raw_dir))


def top_routes_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_routes_by_revenue(_base(spark, raw_dir))


def top_customers_by_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.top_customers_by_revenue(_base(spark, raw_dir))


def customer_rank_in_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_rank_in_country(_base(spark, raw_dir))


def daily_revenue_running_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_revenue_running_total(_base(spark, raw_dir))


def daily_shipments_moving_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.daily_shipments_moving_average(_base(spark, raw_dir))


def monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_revenue_growth(_base(spark, raw_dir))


def mode_status_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.mode_status_matrix(published(spark, raw_dir).fact())


def revenue_rollup_country_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.revenue_rollup_country_category(_base(spark, raw_dir))


def kpi_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.kpi_by_month(_base(spark, raw_dir))


def customer_activity_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_activity_span(_base(spark, raw_dir))


def new_customers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.new_customers_by_month(_base(spark, raw_dir))


def monthly_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.monthly_active_customers(_base(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of customers by first shipment and their retention in later months."""
    return analytics.customer_cohort_retention(_base(spark, raw_dir))


def customer_churn_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Active customers per month and those who ship in none of the next three months."""
    return analytics.customer_churn_by_month(_base(spark, raw_dir))


def cost_per_kg_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.cost_per_kg_by_category(_base(spark, raw_dir))


def carrier_mode_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.carrier_mode_summary(_base(spark, raw_dir))


def country_revenue_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.country_revenue_share(_base(spark, raw_dir))


def freight_cost_histogram(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.freight_cost_histogram(published(spark, raw_dir).fact())


def customer_revenue_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.customer_revenue_concentration(_base(spark, raw_dir))


def carrier_share_by_route(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.carrier_share_by_route(_base(spark, raw_dir))


def product_category_mix_by_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.product_category_mix_by_country(_base(spark, raw_dir))


def unknown_reference_share_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.unknown_reference_share_by_day(_base(spark, raw_dir))


def missing_shipment_days(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.missing_shipment_days(published(spark, raw_dir).fact())


def freight_cost_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return analytics.freight_cost_outliers(published(spark, raw_dir).fact())


def product_weight_outliers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Products whose weight is far from the median weight of their category."""
    return analytics.product_weight_outliers(published(spark, raw_dir).dimension("dim_product"))


def orphan_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    wh = published(spark, raw_dir)
    return analytics.orphan_shipments(
        wh.fact(),
        wh.dimension("dim_customer"),
        wh.dimension("dim_product"),
        wh.dimension("dim_carrier"),
    )


def customer_tier_revenue(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers, shipments and revenue per customer tier."""
    wh = published(spark, raw_dir)
    return analytics.customer_tier_revenue(wh.fact(), wh.dimension("dim_customer"))


def stale_in_transit_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments still in transit long after their shipment date, as of the newest load."""
    return analytics.stale_in_transit_shipments(published(spark, raw_dir).fact())


def carrier_lane_changes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each carrier's monthly share of every route it serves, against the month before."""
    return analytics.carrier_lane_changes(_base(spark, raw_dir))


def port_pair_seasonality(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Shipments per route and calendar month of the year, averaged over observed years."""
    return analytics.port_pair_seasonality(_base(spark, raw_dir))


def carrier_route_concentration(spark: SparkSession, raw_dir: str) -> DataFrame:
    """How much each route depends on one carrier, per month."""
    return analytics.carrier_route_concentration(_base(spark, raw_dir))


def carrier_country_coverage(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Each carrier's shipments, revenue and share in every customer country it serves."""
    return analytics.carrier_country_coverage(_base(spark, raw_dir))


# -- ports as a graph --------------------------------------------------------------


def port_network_components(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Ports grouped into connected networks by the routes shipped between them."""
    return network.connected_components(network.port_links(published(spark, raw_dir).fact()))


def port_hop_distance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Fewest shipped legs from the busiest origin port to every port it reaches."""
    fact = published(spark, raw_dir).fact()
    hub = network.busiest_origin(fact)
    if hub is None:
        return spark.createDataFrame([], "port string, hub string, hops int")
    return network.hop_distances(network.port_links(fact), hub)


# -- sketches ----------------------------------------------------------------------


def approx_active_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_distinct_customers(_base(spark, raw_dir))


def approx_daily_distinct_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_daily_distinct_customers(_base(spark, raw_dir))


def approx_freight_cost_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_cost_quantiles(published(spark, raw_dir).fact())


def approx_top_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    return sketches.approx_top_customers(_base(spark, raw_dir))


# -- model -------------------------------------------------------------------------


def freight_cost_model(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Held-out error of a freight cost model trained on the wide shipment table."""
    return model.freight_cost_model(_base(spark, raw_dir))
