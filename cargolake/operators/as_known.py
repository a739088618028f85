"""Figures as they read at earlier times, and what later loads changed in them.

Versions are first cut down to one per record and month (or load), which Spark
does before the shuffle. What is left of one record is bounded by the calendar
(or by the number of loads), so the windows over it stay small even for an id
that holds a third of all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.functions.money import exact_and_rough, joined_money, merged_money, money_parts, rounded_ratio
from cargolake.operators.marts import DELIVERED
from cargolake.operators.ordering import previous_in_order
from cargolake.operators.star import UNMATCHED
from cargolake.operators.versions import ARRIVAL_ORDER

KEY = "shipment_id"
_COST = "freight_cost_usd"


def _load_month() -> Column:
    return F.trunc(F.to_date("ingestion_time"), "month")


def month_end_states(clean: DataFrame, *columns: str) -> DataFrame:
    """The latest version of every shipment at the end of each month that brought one (NULL ids as one shipment)."""
    latest = clean.groupBy(KEY, _load_month().alias("month")).agg(
        F.max(F.struct(*ARRIVAL_ORDER, *columns)).alias("_v")
    )
    return latest.select(KEY, "month", *[F.col(f"_v.{c}").alias(c) for c in columns])


def kpi_history(clean: DataFrame) -> DataFrame:
    """The headline KPIs at the end of every month from the first load to the last.

    A version adds to the figures in the month of its load and is taken off again
    in that of its successor, so each month is the sum of all changes up to it.
    A customer is active while more shipments naming it were added than taken off.
    """
    first, last = clean.agg(F.min(_load_month()), F.max(_load_month())).first()
    by_shipment = Window.partitionBy(KEY).orderBy("month")
    states = month_end_states(clean, "customer_id", "shipment_status", _COST).withColumn(
        "until", F.lead("month").over(by_shipment)
    )
    exact, rough = exact_and_rough(_COST)
    changes = states.select(
        "customer_id",
        (F.col("shipment_status") == DELIVERED).cast("int").alias("delivered"),
        exact.alias("exact"),
        F.explode(F.array(F.struct(F.lit(1).alias("sign"), "month"), F.struct(F.lit(-1).alias("sign"), F.col("until").alias("month")))).alias("_c"),
    ).filter(F.col("_c.month").isNotNull())
    sign = F.col("_c.sign")
    per_customer = changes.groupBy("customer_id", F.col("_c.month").alias("month")).agg(
        F.sum(sign).alias("shipments"),
        F.sum(sign * F.col("delivered")).alias("delivered"),
        F.sum(F.when(sign > 0, F.col("exact")).otherwise(-F.col("exact"))).alias("exact"),
    )
    held = F.sum("shipments").over(Window.partitionBy("customer_id").orderBy("month"))
    joined_or_left = (held > 0).cast("int") - (held > F.col("shipments")).cast("int")
    per_month = per_customer.withColumn("customers", joined_or_left).groupBy("month").agg(
        *[F.sum(c).alias(c) for c in ("shipments", "delivered", "exact", "customers")]
    )
    # A double cannot be taken off a sum again, so the few amounts kept as doubles are listed month by month.
    until = F.coalesce(F.add_months("until", -1), F.lit(last))
    rough_costs = (
        states.select("month", until.alias("until"), rough.alias("rough"))
        .filter(F.col("rough") > 0)
        .select("rough", F.explode(F.expr("sequence(month, until, interval 1 month)")).alias("month"))
        .groupBy("month")
        .agg(F.sum("rough").alias("rough"))
    )
    months = clean.sparkSession.range(1 if first else 0).select(
        F.explode(F.sequence(*[F.lit(m).cast("date") for m in (first, last)], F.expr("interval 1 month"))).alias("month")
    )
    # One row per month.
    so_far = Window.orderBy("month")
    total = {c: F.sum(F.coalesce(c, F.lit(0))).over(so_far) for c in ("shipments", "delivered", "exact", "customers")}
    figures = months.join(per_month, "month", "left").join(rough_costs, "month", "left").select(
        "month", *[value.alias(c) for c, value in total.items()], F.coalesce("rough", F.lit(0.0)).alias("rough")
    )
    rate = rounded_ratio((F.col("delivered") * 100).cast("decimal(38,6)"), F.col("shipments"))
    return figures.select(
        "month",
        F.col("shipments").alias("total_shipments"),
        joined_money(F.col("exact"), F.col("rough"), places=None).alias("revenue"),
        "customers",
        F.when(F.col("delivered") > 0, rate).alias("deliverycompletionrate"),
    )


def country_restatement(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Shipments and revenue by customer country when the shipment was loaded, and now.

    ``customers`` are the cleaned rows of all loads. Per customer they become one
    list with a country per load, in which the shipments of each of the customer's
    loads are looked up together.
    """
    per_load = customers.groupBy("customer_id", "ingestion_time").agg(
        F.max(F.struct(*ARRIVAL_ORDER, "country"))["country"].alias("country")
    )
    known = per_load.groupBy("customer_id").agg(
        F.array_sort(F.collect_list(F.struct("ingestion_time", "country"))).alias("_countries")
    )
    shipped = fact.groupBy("customer_id", "ingestion_time").agg(
        F.count(F.lit(1)).alias("_n"), money_parts(_COST).alias("_cost")
    )
    earlier = F.filter("_countries", lambda c: c["ingestion_time"] <= F.col("ingestion_time"))

    def last(countries: Column | str) -> Column:
        return F.coalesce(F.try_element_at(countries, F.lit(-1))["country"], F.lit(UNMATCHED))

    return (
        shipped.join(known, "customer_id", "left")
        .groupBy(last(earlier).alias("country_then"), last(F.col("_countries")).alias("country_now"))
        .agg(F.sum("_n").alias("shipments"), merged_money("_cost").alias("revenue"))
    )


def cost_corrections(clean: DataFrame) -> DataFrame:
    """Per load day, the shipments whose new version changed the freight cost, and by how much."""
    rows = clean.filter(F.col(KEY).isNotNull()).select(KEY, _COST, *ARRIVAL_ORDER)
    paired = previous_in_order(rows, [KEY], [F.col(c) for c in ARRIVAL_ORDER], [_COST])
    corrected = paired.filter(F.col(_COST) != F.col(f"prev_{_COST}"))
    (new, rough_new), (old, rough_old) = exact_and_rough(_COST), exact_and_rough(f"prev_{_COST}")
    raised = F.col(_COST) > F.col(f"prev_{_COST}")
    amounts = {"exact": new - old, "rough": rough_new - rough_old}
    # Shipments first, so that their number needs no list of ids.
    per_shipment = corrected.groupBy(F.to_date("ingestion_time").alias("load_date"), KEY).agg(
        F.count(F.lit(1)).alias("corrections"),
        *[F.sum(F.when(raised, amount).otherwise(0)).alias(f"{part}_up") for part, amount in amounts.items()],
        *[F.sum(F.when(raised, 0).otherwise(amount)).alias(f"{part}_down") for part, amount in amounts.items()],
    )
    up, down, rough_up, rough_down = (F.sum(c) for c in ("exact_up", "exact_down", "rough_up", "rough_down"))
    return per_shipment.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.sum("corrections").alias("corrections"),
        joined_money(up, rough_up).alias("increase"),
        joined_money(down, rough_down).alias("decrease"),
        joined_money(up + down, rough_up + rough_down).alias("total_correction"),
    )


def billing_statements(clean: DataFrame) -> DataFrame:
    """What each customer owes per month for new shipments, and for changes to shipments billed before.

    At each month's end a shipment is charged to the customer its latest version
    names. If that or its cost changed since the month before, the customers
    concerned are charged or credited with the difference.
    """
    by_shipment = Window.partitionBy(KEY).orderBy("month")
    states = month_end_states(clean, "customer_id", _COST)
    before = F.lag(F.struct("customer_id", _COST)).over(by_shipment)
    paired = states.withColumn("before", before)
    (new, rough_new), (old, rough_old) = exact_and_rough(_COST), exact_and_rough("before.freight_cost_usd")

    def entry(customer: str, is_new: bool, exact: Column, rough: Column) -> Column:
        return F.struct(
            F.col(customer).alias("customer_id"), F.lit(is_new).alias("is_new"), exact.alias("exact"), rough.alias("rough")
        )

    same = F.array(entry("customer_id", False, new - old, rough_new - rough_old))
    moved = F.array(entry("customer_id", False, new, rough_new), entry("before.customer_id", False, -old, -rough_old))
    entries = (
        F.when(F.col("before").isNull(), F.array(entry("customer_id", True, new, rough_new)))
        .when(F.col("customer_id") == F.col("before.customer_id"), same)
        .otherwise(moved)
    )
    booked = paired.select(F.col("month").alias("billing_month"), F.explode(entries).alias("_e")).select("billing_month", "_e.*")
    booked = booked.filter(F.col("is_new") | (F.col("exact") != 0) | (F.col("rough") != 0))

    def count(is_new: bool) -> Column:
        return F.count(F.when(F.col("is_new") == is_new, 1))

    def sums(is_new: bool) -> list[Column]:
        return [F.sum(F.when(F.col("is_new") == is_new, F.col(part)).otherwise(0)) for part in ("exact", "rough")]

    return booked.groupBy("billing_month", "customer_id").agg(
        count(True).alias("new_shipments"),
        joined_money(*sums(True)).alias("new_charges"),
        count(False).alias("corrected_shipments"),
        joined_money(*sums(False)).alias("corrections"),
        joined_money(F.sum("exact"), F.sum("rough")).alias("amount_due"),
    )


HISTORY_VALUES = ["customer_name", "country", "city", "tier"]


def customer_states(clean: DataFrame) -> DataFrame:
    """One row per customer (NULL ids as one) and load: the latest of the load's rows."""
    rest = [c for c in ARRIVAL_ORDER if c != "ingestion_time"]
    newest = F.max(F.struct(*rest, *HISTORY_VALUES)).alias("_v")
    return clean.groupBy("customer_id", "ingestion_time").agg(newest).select("customer_id", "ingestion_time", "_v.*")


def with_periods(states: DataFrame) -> DataFrame:
    """Marks the states that begin a period, in which a customer's values stay the same, with the time it ends."""
    by_customer = Window.partitionBy("customer_id").orderBy("ingestion_time")
    values = F.struct(*HISTORY_VALUES)
    before = F.lag(values).over(by_customer)
    later = by_customer.rowsBetween(1, Window.unboundedFollowing)
    marked = states.withColumn("begins_period", before.isNull() | ~before.eqNullSafe(values))
    next_begin = F.min(F.when(F.col("begins_period"), F.col("ingestion_time"))).over(later)
    return marked.withColumn("valid_to", next_begin)


def periods(states: DataFrame) -> DataFrame:
    """The periods of states marked by :func:`with_periods`."""
    return states.filter("begins_period").select(
        "customer_id",
        *HISTORY_VALUES,
        F.col("ingestion_time").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )
