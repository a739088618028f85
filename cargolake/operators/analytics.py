"""Reports over the wide shipment table and the silver fact.

Aggregations run with map-side partial aggregation. Windows are used only
over already-aggregated rows whose count is bounded by the calendar (days,
months), by a small domain (carriers of a route, categories of a country), or
by the report itself; ranks over unbounded sets use the range-sorted
positions of :mod:`cargolake.operators.ordering`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.money import (
    exact_money,
    money_avg,
    money_sum,
    percentage,
    round_money,
    rounded_ratio,
)
from cargolake.operators.marts import (
    DELIVERED,
    IN_TRANSIT,
    completion_rate,
    revenue,
    row_count,
    status_count,
)
from cargolake.operators.ordering import counted_positions, global_positions, values_at_ranks
from cargolake.operators.upsert import sent_if_few

UNKNOWN_STATUS = "UNKNOWN"


def _month(c: str = "shipment_date") -> Column:
    """First day (UTC) of the calendar month of a timestamp, as a date."""
    return F.trunc(F.to_date(F.col(c)), "month")


def _dated(base: DataFrame) -> DataFrame:
    return base.filter(F.col("shipment_date").isNotNull())


def top_with_ties(df: DataFrame, value: str, k: int, rank_name: str) -> DataFrame:
    """Rows whose rank by ``value`` (descending, 1 + rows strictly higher) is at most ``k``.

    The k-th highest value is found with a distributed top-k (each task keeps
    its k best rows); only rows at or above it are ranked, and any row strictly
    higher than one of them is among them, so their ranks are exact.
    """
    cut_rows = df.select(value).orderBy(F.col(value).desc_nulls_last()).limit(k).collect()
    if not cut_rows:
        return df.withColumn(rank_name, F.lit(None).cast("int")).limit(0)
    cut = cut_rows[-1][0]
    if cut is None:
        # Fewer than k non-NULL values: every row is kept, NULLs ranked last.
        above, at_cut = df.filter(F.col(value).isNotNull()), df.filter(F.col(value).isNull())
    else:
        above, at_cut = df.filter(F.col(value) > F.lit(cut)), df.filter(F.col(value) == F.lit(cut))
    # Fewer than k rows lie strictly above the cut, so one ordered window over them is small.
    # Every row at the cut shares one rank, 1 + the rows above it, however many tie there.
    ranked_above = above.withColumn(
        rank_name, F.rank().over(Window.orderBy(F.col(value).desc())).cast("int")
    )
    # The rows above the cut are all among the k values already fetched.
    n_above = sum(1 for r in cut_rows if r[0] is not None and (cut is None or r[0] > cut))
    ranked_cut = at_cut.withColumn(rank_name, F.lit(n_above + 1).cast("int"))
    return ranked_above.unionByName(ranked_cut)


# -- routes, carriers, customers ------------------------------------------------


def route_summary(base: DataFrame) -> DataFrame:
    """Per directed port pair (NULL ports are values): shipments, cost totals, delivered share."""
    return base.groupBy("origin_port", "destination_port").agg(
        row_count().alias("shipments"),
        money_sum("freight_cost_usd").alias("total_cost"),
        money_avg("freight_cost_usd").alias("avg_cost"),
        (status_count(DELIVERED) / row_count()).alias("delivered_share"),
    )


def top_routes_by_revenue(base: DataFrame, k: int = 10) -> DataFrame:
    """The k routes with the highest rounded total cost, ties at the cut included."""
    routes = route_summary(base).select("origin_port", "destination_port", "total_cost", "shipments")
    return top_with_ties(routes, "total_cost", k, "revenue_rank")


def customer_totals(base: DataFrame) -> DataFrame:
    """Per customer id: its published name and country, shipments, exact and rounded revenue."""
    return base.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.max("customer_country").alias("customer_country"),
        row_count().alias("shipments"),
        F.sum(exact_money("freight_cost_usd")).alias("_exact"),
    ).withColumn("revenue", round_money(F.col("_exact")))


def top_customers_by_revenue(base: DataFrame, k: int = 20) -> DataFrame:
    """The k customers with the highest revenue, ties at the cut included."""
    totals = customer_totals(base).drop("_exact")
    return top_with_ties(totals, "revenue", k, "revenue_rank").select(
        "customer_id", "customer_name", "customer_country", "shipments", "revenue", "revenue_rank"
    )


def customer_rank_in_country(base: DataFrame) -> DataFrame:
    """Each customer's revenue rank within its country and its share of the country's revenue."""
    per_customer = base.groupBy("customer_id", "customer_country").agg(
        F.sum(exact_money("freight_cost_usd")).alias("_exact")
    ).withColumn("revenue", round_money(F.col("_exact")))
    per_country = per_customer.groupBy("customer_country").agg(F.sum("_exact").alias("_country"))
    with_share = per_customer.join(per_country, "customer_country").withColumn(
        "country_share",
        F.when(F.col("_country") != 0, F.col("_exact").cast("double") / F.col("_country").cast("double")),
    )
    # Revenues are ranked once each, as many customers may share one.
    ranks = counted_positions(with_share, ["customer_country"], "revenue", ascending=False)
    ranked = _null_safe_join(with_share, ranks, ["customer_country", "revenue"])
    return ranked.select(
        "customer_id",
        "customer_country",
        "revenue",
        F.col("first_rank").cast("int").alias("country_rank"),
        "country_share",
    )


def customer_revenue_concentration(base: DataFrame) -> DataFrame:
    """Revenue earned by each tenth of customers, ranked by revenue (highest first)."""
    per_customer = base.groupBy("customer_id").agg(
        F.sum(exact_money("freight_cost_usd")).alias("_exact")
    )
    positioned = global_positions(
        per_customer, [F.col("_exact").desc(), F.col("customer_id").asc()], "_i"
    )
    n = positioned.count()
    deciles = (
        positioned.withColumn("decile", F.ceil(F.col("_i") * 10 / F.lit(max(n, 1))).cast("int"))
        .groupBy("decile")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("_exact").alias("_exact"))
    )
    # At most ten rows: one window over them gives the grand total.
    total = F.sum("_exact").over(Window.partitionBy(F.lit(1)))
    return deciles.select(
        "decile",
        "customers",
        round_money(F.col("_exact")).alias("revenue"),
        F.when(total != 0, F.col("_exact").cast("double") / total.cast("double")).alias(
            "revenue_share"
        ),
    )


def carrier_mode_summary(base: DataFrame) -> DataFrame:
    """Per carrier and shipment mode: shipments, cost, delivered share and in-transit count."""
    return base.groupBy("carrier_id", "carrier_name", "shipment_mode").agg(
        row_count().alias("shipments"),
        money_sum("freight_cost_usd").alias("total_cost"),
        (status_count(DELIVERED) / row_count()).alias("delivered_share"),
        status_count(IN_TRANSIT).alias("in_transit"),
    )


def carrier_share_by_route(base: DataFrame) -> DataFrame:
    """Each carrier's share and rank of shipments on every route it serves."""
    per_carrier = base.groupBy("origin_port", "destination_port", "carrier_id").agg(
        row_count().alias("shipments")
    )
    # A route's window holds one row per carrier serving it.
    route = Window.partitionBy("origin_port", "destination_port")
    return per_carrier.select(
        "origin_port",
        "destination_port",
        "carrier_id",
        "shipments",
        (F.col("shipments") / F.sum("shipments").over(route)).alias("route_share"),
        F.rank().over(route.orderBy(F.col("shipments").desc())).cast("int").alias("route_rank"),
    )


def country_revenue_share(base: DataFrame) -> DataFrame:
    """Each customer country's rounded revenue and percentage of all revenue."""
    per_country = base.groupBy("customer_country").agg(
        F.sum(exact_money("freight_cost_usd")).alias("_exact"), row_count().alias("shipments")
    )
    # One row per country: a window over all of them gives the total.
    total = F.sum("_exact").over(Window.partitionBy(F.lit(1)))
    return per_country.select(
        "customer_country",
        round_money(F.col("_exact")).alias("revenue"),
        percentage(F.col("_exact"), total).alias("share_pct"),
        "shipments",
    )


def product_category_mix_by_country(base: DataFrame) -> DataFrame:
    """Per customer country, the share of its shipments in each product category."""
    mix = base.groupBy("customer_country", "category").agg(row_count().alias("shipments"))
    # A country's window holds one row per category.
    country = Window.partitionBy("customer_country")
    return mix.withColumn(
        "country_share", F.col("shipments") / F.sum("shipments").over(country)
    )


def revenue_rollup_country_category(base: DataFrame) -> DataFrame:
    """Revenue and shipments by country and category, with country subtotals and a grand total."""
    return (
        base.rollup("customer_country", "category")
        .agg(
            F.grouping_id().alias("_gid"),
            row_count().alias("shipments"),
            money_sum("freight_cost_usd").alias("revenue"),
        )
        .select(
            "customer_country",
            "category",
            F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int").alias(
                "grouping_level"
            ),
            "shipments",
            "revenue",
        )
    )


def cost_per_kg_by_category(base: DataFrame) -> DataFrame:
    """Freight cost per kilogram by category, over shipments of products with a weight."""
    weighted = base.filter(F.col("weight_kg") > 0)
    return weighted.groupBy("category").agg(
        row_count().alias("shipments"),
        money_sum("freight_cost_usd").alias("total_cost"),
        F.sum(exact_money("weight_kg")).cast("double").alias("total_weight"),
        (
            F.sum(exact_money("freight_cost_usd")).cast("double")
            / F.sum(exact_money("weight_kg")).cast("double")
        ).alias("cost_per_kg"),
    )


def _count_if(condition: Column) -> Column:
    """Aggregate: rows where ``condition`` holds (0 when none)."""
    return F.sum(F.when(condition, 1).otherwise(0)).cast("long")


def unknown_reference_share_by_day(base: DataFrame) -> DataFrame:
    """Per shipment date, rows whose customer, product or carrier is unmatched."""
    unk = {k: F.col(f"{k}_name") == "Unknown" for k in ("customer", "product", "carrier")}
    any_unknown = unk["customer"] | unk["product"] | unk["carrier"]
    return base.groupBy("shipment_date").agg(
        row_count().alias("shipments"),
        _count_if(unk["customer"]).alias("unknown_customer"),
        _count_if(unk["product"]).alias("unknown_product"),
        _count_if(unk["carrier"]).alias("unknown_carrier"),
        (_count_if(any_unknown) / row_count()).alias("unknown_share"),
    )


# -- time series -----------------------------------------------------------------


def daily_revenue_running_total(base: DataFrame) -> DataFrame:
    """Daily revenue with running revenue and shipments up to each day."""
    daily = _dated(base).groupBy("shipment_date").agg(
        F.sum(exact_money("freight_cost_usd")).alias("_exact"), row_count().alias("_n")
    )
    # One row per calendar day: a single ordered window over them is small.
    upto = Window.orderBy("shipment_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "shipment_date",
        round_money(F.col("_exact")).alias("daily_revenue"),
        round_money(F.sum("_exact").over(upto)).alias("running_revenue"),
        F.sum("_n").over(upto).cast("long").alias("running_shipments"),
    )


def daily_shipments_moving_average(base: DataFrame) -> DataFrame:
    """Daily shipments with a seven-calendar-day moving average and delivered count."""
    daily = _dated(base).groupBy("shipment_date").agg(
        row_count().alias("shipments"), status_count(DELIVERED).alias("_delivered")
    )
    day = F.unix_date(F.to_date("shipment_date"))
    last7 = Window.orderBy(day).rangeBetween(-6, 0)
    return daily.select(
        "shipment_date",
        "shipments",
        (F.sum("shipments").over(last7) / 7.0).alias("avg_7d"),
        F.sum("_delivered").over(last7).cast("long").alias("delivered_7d"),
    )


def _month_index(m: Column) -> Column:
    return F.year(m) * 12 + F.month(m)


def monthly_revenue_growth(base: DataFrame) -> DataFrame:
    """Monthly revenue and its change against the previous calendar month."""
    monthly = (
        _dated(base)
        .groupBy(_month().alias("month"))
        .agg(F.round(F.sum(exact_money("freight_cost_usd")), 2).alias("_rev"))
    )
    prev_month = Window.orderBy(_month_index(F.col("month"))).rangeBetween(-1, -1)
    prev = F.first("_rev").over(prev_month)
    return monthly.select(
        "month",
        F.col("_rev").cast("double").alias("revenue"),
        prev.cast("double").alias("prev_revenue"),
        percentage(F.col("_rev") - prev, prev).alias("growth_pct"),
    )


def kpi_by_month(base: DataFrame) -> DataFrame:
    """Headline KPIs per calendar month of shipment date (NULL dates as one row)."""
    return base.groupBy(_month().alias("month")).agg(
        row_count().alias("total_shipments"),
        revenue().alias("revenue"),
        F.count_distinct("customer_id").alias("customers"),
        completion_rate().alias("deliverycompletionrate"),
    )


def customer_activity_span(base: DataFrame) -> DataFrame:
    """Per customer: first and last shipment date, active days, shipments and span in days."""
    return (
        _dated(base)
        .groupBy("customer_id")
        .agg(
            F.min("shipment_date").alias("first_date"),
            F.max("shipment_date").alias("last_date"),
            F.count_distinct("shipment_date").alias("active_days"),
            row_count().alias("shipments"),
        )
        .withColumn(
            "span_days", F.datediff(F.to_date("last_date"), F.to_date("first_date")).cast("int")
        )
    )


def new_customers_by_month(base: DataFrame) -> DataFrame:
    """Customers counted by the calendar month of their first dated shipment."""
    first = _dated(base).groupBy("customer_id").agg(F.min("shipment_date").alias("_first"))
    return first.groupBy(_month("_first").alias("month")).agg(row_count().alias("new_customers"))


def monthly_active_customers(base: DataFrame) -> DataFrame:
    """Distinct customers per month and how many of them also shipped the month before."""
    active = _dated(base).select("customer_id", _month().alias("month")).distinct()
    before = active.select(
        "customer_id", F.add_months("month", 1).alias("month"), F.lit(1).alias("_was_active")
    )
    return (
        active.join(before, ["customer_id", "month"], "left")
        .groupBy("month")
        .agg(
            row_count().alias("active_customers"),
            F.coalesce(F.sum("_was_active"), F.lit(0)).cast("long").alias("retained_customers"),
        )
    )


CHURN_MONTHS = 3


def customer_churn_by_month(base: DataFrame, months: int = CHURN_MONTHS) -> DataFrame:
    """Per calendar month: active customers, and those of them with no dated shipment in the
    next ``months`` months (churned).

    ``complete`` is false for the last months of the data, whose following
    months are not all observed yet, so their churn is provisional. Work is on
    distinct (customer, month) pairs: each pair marks the ``months`` months
    before it as followed by activity, and a left join finds the pairs with no
    such mark; both sides are unique on the join key, so a busy customer
    cannot skew it.
    """
    active = _dated(base).select("customer_id", _month().alias("month")).distinct()
    followed = (
        active.select(
            "customer_id",
            F.explode(
                F.array(*[F.add_months("month", -k) for k in range(1, months + 1)])
            ).alias("month"),
        )
        .distinct()
        .withColumn("_followed", F.lit(True))
    )
    last_month = active.agg(F.max("month")).first()[0]
    flagged = active.join(followed, ["customer_id", "month"], "left")
    return flagged.groupBy("month").agg(
        row_count().alias("active_customers"),
        _count_if(F.col("_followed").isNull()).alias("churned_customers"),
        (_count_if(F.col("_followed").isNull()) / row_count()).alias("churn_rate"),
    ).withColumn(
        "complete",
        F.coalesce(F.add_months("month", months) <= F.lit(last_month).cast("date"), F.lit(False)),
    )


def carrier_lane_changes(base: DataFrame) -> DataFrame:
    """Per route, calendar month and carrier: the carrier's share of the route's dated
    shipments that month, its share the month before, and the change.

    A carrier that served the route the month before but not this month
    (while the route still had shipments) appears with 0 shipments and share
    0. ``prev_share`` is 0 for a carrier new on the route, and NULL (so is the
    change) when the route had no shipments the month before. NULL ports are
    route values.

    This month's and last month's rows are put in one frame, together with one
    marker row per active route-month, and grouped; the windows run over one
    route-month each, which holds one row per carrier serving it.
    """
    route = ["origin_port", "destination_port"]
    per = (
        _dated(base)
        .groupBy(*route, _month().alias("month"), "carrier_id")
        .agg(row_count().alias("shipments"))
    )
    route_month = Window.partitionBy(*route, "month")
    current = per.withColumn("share", F.col("shipments") / F.sum("shipments").over(route_month))
    none_long, none_double = F.lit(None).cast("long"), F.lit(None).cast("double")
    parts = [
        current.select(
            *route, "month", "carrier_id", "shipments", "share",
            none_double.alias("prev_share"), F.lit(0).alias("_active"), F.lit(0).alias("_was_active"),
        ),
        current.select(
            *route, F.add_months("month", 1).alias("month"), "carrier_id", none_long.alias("shipments"),
            none_double.alias("share"), F.col("share").alias("prev_share"),
            F.lit(0).alias("_active"), F.lit(0).alias("_was_active"),
        ),
    ]
    months = current.select(*route, "month").distinct()
    # Marker rows (no carrier): the route shipped this month, or the month before.
    parts.append(
        months.select(
            *route, "month", F.lit(None).cast("string").alias("carrier_id"), none_long.alias("shipments"),
            none_double.alias("share"), none_double.alias("prev_share"),
            F.lit(1).alias("_active"), F.lit(0).alias("_was_active"),
        )
    )
    parts.append(
        months.select(
            *route, F.add_months("month", 1).alias("month"), F.lit(None).cast("string").alias("carrier_id"),
            none_long.alias("shipments"), none_double.alias("share"), none_double.alias("prev_share"),
            F.lit(0).alias("_active"), F.lit(1).alias("_was_active"),
        )
    )
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    merged = rows.groupBy(*route, "month", "carrier_id").agg(
        F.max("shipments").alias("shipments"),
        F.max("share").alias("share"),
        F.max("prev_share").alias("prev_share"),
        F.max("_active").alias("_active"),
        F.max("_was_active").alias("_was_active"),
    )
    flagged = merged.select(
        "*",
        F.max("_active").over(route_month).alias("_route_active"),
        F.max("_was_active").over(route_month).alias("_route_was_active"),
    ).filter(F.col("carrier_id").isNotNull() & (F.col("_route_active") == 1))
    share = F.coalesce(F.col("share"), F.lit(0.0))
    prev_share = F.when(F.col("_route_was_active") == 1, F.coalesce(F.col("prev_share"), F.lit(0.0)))
    return flagged.select(
        *route,
        "month",
        "carrier_id",
        F.coalesce(F.col("shipments"), F.lit(0).cast("long")).alias("shipments"),
        share.alias("share"),
        prev_share.alias("prev_share"),
        (share - prev_share).alias("share_change"),
    )


def port_pair_seasonality(base: DataFrame) -> DataFrame:
    """Per route and calendar month of the year: dated shipments, the years observed for that
    month, the average per observed year, and the month's share of the route's shipments.

    A year counts as observed for a month when any route shipped in that month
    of that year, so a route's quiet months average in as zero. The observed
    years per month form a table of at most twelve rows; the route's total
    comes from a window over its (at most twelve) month rows.
    """
    route = ["origin_port", "destination_port"]
    dated = _dated(base).select(
        *route,
        F.year("shipment_date").alias("_year"),
        F.month("shipment_date").cast("int").alias("month_of_year"),
    )
    observed = (
        dated.select("_year", "month_of_year")
        .distinct()
        .groupBy("month_of_year")
        .agg(F.count(F.lit(1)).alias("years"))
    )
    per = dated.groupBy(*route, "month_of_year").agg(row_count().alias("shipments"))
    route_total = F.sum("shipments").over(Window.partitionBy(*route))
    return per.join(F.broadcast(observed), "month_of_year").select(
        *route,
        "month_of_year",
        "shipments",
        "years",
        (F.col("shipments") / F.col("years")).alias("avg_shipments"),
        (F.col("shipments") / route_total).alias("route_share"),
    )


def carrier_route_concentration(base: DataFrame) -> DataFrame:
    """Per route and calendar month: carriers, dated shipments, the top carrier's share and the
    concentration index (sum of squared carrier shares; 1 when one carrier has everything).

    Both steps are aggregations reduced map-side: per (route, month, carrier),
    then per (route, month) with the index as sum(n^2) / sum(n)^2.
    """
    route = ["origin_port", "destination_port"]
    per = (
        _dated(base)
        .groupBy(*route, _month().alias("month"), "carrier_id")
        .agg(row_count().alias("_n"))
    )
    total = F.sum("_n")
    return per.groupBy(*route, "month").agg(
        F.count(F.lit(1)).alias("carriers"),
        total.cast("long").alias("shipments"),
        (F.max("_n") / total).alias("top_share"),
        (F.sum(F.col("_n") * F.col("_n")) / (total * total)).alias("concentration"),
    )


def customer_cohort_retention(base: DataFrame) -> DataFrame:
    """Customers grouped by the calendar month of their first dated shipment (the cohort), and
    per later month how many of them shipped, with their share of the cohort.

    Work is on distinct (customer, month) pairs, at most one per customer and
    calendar month, so a customer with a large share of the shipments adds
    no more rows than any other. Month 0 is the cohort month itself.
    """
    active = _dated(base).select("customer_id", _month().alias("month")).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months_since = (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int")
    per = (
        active.join(first, "customer_id")
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    return per.join(sizes, "cohort_month").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def missing_shipment_days(fact: DataFrame) -> DataFrame:
    """Calendar days between the first and last shipment date with no shipment."""
    days = _dated(fact).select(F.to_date("shipment_date").alias("missing_date")).distinct()
    bounds = days.agg(F.min("missing_date").alias("lo"), F.max("missing_date").alias("hi"))
    # The calendar between two dates: one generated row per day.
    calendar = bounds.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi", F.expr("interval 1 day"))).alias("missing_date")
    )
    return calendar.join(days, "missing_date", "left_anti")


# -- fact reports ----------------------------------------------------------------


def mode_status_matrix(fact: DataFrame) -> DataFrame:
    """One row per shipment mode with a column per cleaned status."""
    return fact.groupBy("shipment_mode").agg(
        status_count(DELIVERED).alias("delivered"),
        status_count(IN_TRANSIT).alias("in_transit"),
        status_count(UNKNOWN_STATUS).alias("unknown"),
        row_count().alias("total"),
    )


def freight_cost_histogram(fact: DataFrame) -> DataFrame:
    """Fact costs in power-of-ten buckets (0 on its own), with counts and totals."""
    cost = F.col("freight_cost_usd")
    # The logarithm is rounded, so just below or at a power of ten its floor can be one off.
    exponent, ten = F.floor(F.log10(cost)), F.lit(10.0)
    low, above = F.pow(ten, exponent), F.pow(ten, exponent + 1)
    bucket = (
        F.when(cost == 0, F.lit(0.0))
        .when(low > cost, F.pow(ten, exponent - 1))
        .when(above <= cost, above)
        .otherwise(low)
    )
    return fact.groupBy(bucket.alias("bucket_low")).agg(
        row_count().alias("shipments"), money_sum("freight_cost_usd").alias("total_cost")
    )


def group_medians(df: DataFrame, groups: list[str], value: str, name: str) -> DataFrame:
    """Exact median of ``value`` per group (NULL group keys as values): the middle value, or
    the mean of the two middle values for an even count.
    """
    middle = values_at_ranks(
        df, groups, value, {"_low": lambda n: F.floor((n + 1) / 2), "_high": lambda n: F.floor(n / 2) + 1}
    )
    mean = F.when(F.col("_low") == F.col("_high"), F.col("_low")).otherwise((F.col("_low") + F.col("_high")) / 2)
    return middle.select(*groups, mean.cast("double").alias(name))


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    same = reduce(lambda a, b: a & b, [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys])
    extra = [c for c in right.columns if c not in keys]
    return left.alias("l").join(right.alias("r"), same).select("l.*", *[F.col(f"r.{c}") for c in extra])


# Scales the median absolute deviation to a standard deviation for normally distributed values.
MAD_SCALE = 1.4826
OUTLIER_Z = 3.5


def robust_outliers(
    df: DataFrame, groups: list[str], value: str, median_name: str, threshold: float = OUTLIER_Z
) -> DataFrame:
    """Rows of ``df`` whose ``value`` has an absolute robust z-score above ``threshold``.

    The score is ``(value - median) / (1.4826 * MAD)`` against the group's
    median and median absolute deviation (MAD), for groups whose MAD is above
    0; NULL group keys are values. Both medians are exact and come from
    :func:`group_medians`; the per-group results have one row per group, so
    joining them back cannot multiply rows. Adds ``median_name`` and
    ``robust_z``.
    """
    medians = sent_if_few(group_medians(df, groups, value, median_name).checkpoint())
    deviations = _null_safe_join(df, medians, groups).withColumn(
        "_dev", F.abs(F.col(value) - F.col(median_name))
    )
    mads = sent_if_few(group_medians(deviations, groups, "_dev", "_mad").checkpoint())
    scored = (
        _null_safe_join(deviations, mads, groups)
        .filter(F.col("_mad") > 0)
        .withColumn(
            "robust_z", (F.col(value) - F.col(median_name)) / (F.lit(MAD_SCALE) * F.col("_mad"))
        )
    )
    return scored.filter(F.abs("robust_z") > threshold).drop("_dev", "_mad")


def freight_cost_outliers(fact: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """Shipments with a cost above 0 far from the median cost of their route and mode."""
    group = ["origin_port", "destination_port", "shipment_mode"]
    priced = fact.filter(F.col("freight_cost_usd") > 0).select(
        "shipment_id", *group, "freight_cost_usd"
    )
    return robust_outliers(priced, group, "freight_cost_usd", "route_median", threshold).select(
        "shipment_id", *group, "freight_cost_usd", "route_median", "robust_z"
    )


def product_weight_outliers(products: DataFrame, threshold: float = OUTLIER_Z) -> DataFrame:
    """Dimension products with a weight above 0 far from the median weight of their category,
    such as a weight entered in grams instead of kilograms."""
    weighed = products.filter(F.col("weight_kg") > 0).select(
        "product_id", "product_name", "category", F.col("weight_kg").cast("double").alias("weight_kg")
    )
    return robust_outliers(weighed, ["category"], "weight_kg", "category_median", threshold).select(
        "product_id", "product_name", "category", "weight_kg", "category_median", "robust_z"
    )


def orphan_shipments(
    fact: DataFrame, customers: DataFrame, products: DataFrame, carriers: DataFrame
) -> DataFrame:
    """Fact rows whose customer, product or carrier id has no dimension row."""
    flagged = fact.select("shipment_id", "customer_id", "product_id", "carrier_id")
    for dim, key, flag in (
        (customers, "customer_id", "missing_customer"),
        (products, "product_id", "missing_product"),
        (carriers, "carrier_id", "missing_carrier"),
    ):
        ids = dim.select(F.col(key), F.lit(False).alias(flag)).filter(F.col(key).isNotNull()).distinct()
        flagged = flagged.join(ids, key, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(True)))
    return flagged.filter(
        F.col("missing_customer") | F.col("missing_product") | F.col("missing_carrier")
    ).select(
        "shipment_id",
        "customer_id",
        "product_id",
        "carrier_id",
        "missing_customer",
        "missing_product",
        "missing_carrier",
    )


# -- customer tiers --------------------------------------------------------------

NO_DIMENSION_ROW = "Unknown"
NO_TIER = "untiered"


def customer_tier_revenue(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customers, shipments and revenue per customer tier of the customer dimension.

    The tier is the dimension's ``tier`` trimmed and lower-cased; a customer
    whose row carries no tier (loaded before tiers existed) is ``untiered``,
    and a fact customer id with no dimension row is ``Unknown``. The fact is
    first reduced to one row per customer id, so the join to the dimension is
    one row per key on both sides and a customer holding a large share of the
    shipments cannot skew it.
    """
    per_customer = fact.groupBy("customer_id").agg(
        row_count().alias("_n"), F.sum(exact_money("freight_cost_usd")).alias("_exact")
    )
    tiers = customers.select("customer_id", F.lit(True).alias("_known"), F.lower(F.trim("tier")).alias("_tier"))
    tier = (
        F.when(F.col("_known").isNull(), F.lit(NO_DIMENSION_ROW))
        .when(F.col("_tier").isNull() | (F.col("_tier") == ""), F.lit(NO_TIER))
        .otherwise(F.col("_tier"))
    )
    return (
        per_customer.join(tiers, "customer_id", "left")
        .groupBy(tier.alias("tier"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum("_n").cast("long").alias("shipments"),
            round_money(F.sum("_exact")).alias("revenue"),
        )
    )


# -- operations --------------------------------------------------------------------

STALE_AFTER_DAYS = 60


def stale_in_transit_shipments(fact: DataFrame, days: int = STALE_AFTER_DAYS) -> DataFrame:
    """Fact shipments still in transit more than ``days`` after their shipment date.

    The reference moment is the newest load in the fact (its greatest
    ``ingestion_time``), so the report does not depend on when it runs. A
    shipment qualifies when its current (newest) version has status
    ``IN_TRANSIT``, a shipment date, and more than ``days`` calendar days
    between that date and the reference day. ``last_update`` is when its
    current version was loaded.
    """
    as_of = fact.agg(F.max("ingestion_time")).first()[0]
    open_rows = fact.filter(
        (F.col("shipment_status") == IN_TRANSIT) & F.col("shipment_date").isNotNull()
    ).withColumn("as_of", F.lit(as_of).cast("timestamp"))
    waited = F.datediff(F.to_date("as_of"), F.to_date("shipment_date"))
    return open_rows.filter(waited > days).select(
        "shipment_id",
        "customer_id",
        "carrier_id",
        "origin_port",
        "destination_port",
        "shipment_date",
        waited.cast("int").alias("days_in_transit"),
        F.col("ingestion_time").alias("last_update"),
        "as_of",
    )


def carrier_country_coverage(base: DataFrame) -> DataFrame:
    """Per carrier and customer country: shipments and the carrier's share of that country's shipments."""
    per_pair = base.groupBy("carrier_id", "carrier_name", "customer_country").agg(
        row_count().alias("shipments"), F.sum(exact_money("freight_cost_usd")).alias("_exact")
    )
    # A country's window holds one row per carrier serving it.
    country = Window.partitionBy("customer_country")
    return per_pair.select(
        "carrier_id",
        "carrier_name",
        "customer_country",
        "shipments",
        round_money(F.col("_exact")).alias("revenue"),
        (F.col("shipments") / F.sum("shipments").over(country)).alias("country_share"),
    )
