"""Reports on how shipments are booked and carried: delivery times, double bookings, consolidation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargolake.functions.money import merged_money, money_parts
from cargolake.operators.marts import DELIVERED
from cargolake.operators.ordering import values_at_ranks
from cargolake.operators.upsert import sent_if_few
from cargolake.operators.versions import ARRIVAL_ORDER

KEY = "shipment_id"


def carrier_delivery_days(clean: DataFrame) -> DataFrame:
    """Per carrier and mode, exact median and 90th percentile of the days from shipment date to reported delivery.

    A delivery is reported by the first version that shows it. It is measured if an
    earlier version shows the shipment undelivered, since otherwise the feed began
    too late to tell.
    """
    delivered = F.col("shipment_status") == DELIVERED
    arrival = F.struct(*ARRIVAL_ORDER)
    shipments = (
        clean.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(
            F.max(F.struct(*ARRIVAL_ORDER, "shipment_status", "carrier_id", "shipment_mode", "shipment_date")).alias("_now"),
            F.min(arrival).alias("_first"),
            F.min(F.when(delivered, arrival)).alias("_reported"),
        )
        .filter(F.col("_now.shipment_status") == DELIVERED)
    )
    days = F.datediff(F.to_date("_reported.ingestion_time"), F.to_date("_now.shipment_date"))
    group = ["carrier_id", "shipment_mode"]
    rows = shipments.select(
        *[F.col(f"_now.{c}").alias(c) for c in group], F.when(F.col("_first") < F.col("_reported"), days).alias("days")
    )
    counts = rows.groupBy(*group).agg(F.count(F.lit(1)).alias("delivered"), F.count("days").alias("measured"))
    percentiles = values_at_ranks(
        rows.filter(F.col("days").isNotNull()),
        group,
        "days",
        {f"{name}_days": lambda n, tenths=tenths: F.floor((n * tenths + 9) / 10) for name, tenths in (("median", 5), ("p90", 9))},
    )
    # Neither column is ever NULL.
    return counts.join(percentiles, group, "left").select(*group, "delivered", "measured", "median_days", "p90_days")


_SAME_BOOKING = [
    "customer_id",
    "product_id",
    "carrier_id",
    "origin_port",
    "destination_port",
    "shipment_date",
    "freight_cost_usd",
]


def suspected_double_bookings(fact: DataFrame) -> DataFrame:
    """Dated shipments with a cost that another id repeats in customer, product, carrier, ports, date and cost.

    Most shipments share the hash of these values with no other. Only the rest are
    compared by the values themselves, so few whole rows are shuffled.
    """
    known = fact.filter(F.col(KEY).isNotNull() & F.col("shipment_date").isNotNull() & (F.col("freight_cost_usd") > 0))
    hashed = known.select(KEY, *_SAME_BOOKING, F.xxhash64(*_SAME_BOOKING).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1).select("_hash")
    shipments = hashed.join(sent_if_few(repeated.checkpoint()), "_hash", "left_semi").drop("_hash")
    groups = (
        shipments.groupBy(*_SAME_BOOKING)
        .agg(F.min(KEY).alias("first_id"), F.count(F.lit(1)).alias("bookings"))
        .filter(F.col("bookings") > 1)
    )
    same = reduce(lambda a, b: a & b, [F.col(f"s.{c}").eqNullSafe(F.col(f"g.{c}")) for c in _SAME_BOOKING])
    return (
        shipments.alias("s")
        .join(groups.alias("g"), same)
        .select(f"s.{KEY}", "first_id", "bookings", "s.customer_id", "s.shipment_date", "s.freight_cost_usd")
    )


_LANE = ["customer_id", "origin_port", "destination_port", "shipment_mode"]


def consolidated_shipments(fact: DataFrame, days: int = 3) -> DataFrame:
    """Shipments of one customer, route and mode that could have travelled as one consignment.

    A consignment opens on the first date that no other covers and takes the
    shipments of that day and the next ``days`` days. Shipments are totalled per
    lane and date first, so what is walked through in order is a lane's calendar.
    """
    known = [F.col(c).isNotNull() & ~F.col(c).isin("", "UNKNOWN") for c in _LANE]
    dated = fact.filter(reduce(lambda a, b: a & b, known, F.col("shipment_date").isNotNull()))
    daily = dated.groupBy(*_LANE, "shipment_date").agg(
        F.count(F.lit(1)).alias("n"),
        money_parts("freight_cost_usd").alias("cost"),
        F.collect_set("carrier_id").alias("carriers"),
    )
    opened = F.element_at(F.col("opened"), -1)
    # A lane's calendar stays together from here on, so its days are shuffled only once more.
    lanes = daily.groupBy(*_LANE).agg(F.collect_list(F.struct("shipment_date", "n", "cost", "carriers")).alias("days"))
    span = F.make_dt_interval(days=F.lit(days))

    def step(opens, date):
        is_new = (F.size(opens) == 0) | (date > F.try_element_at(opens, F.lit(-1)) + span)
        return F.when(is_new, F.concat(opens, F.array(date))).otherwise(opens)

    dates = F.array_sort(F.col("days.shipment_date"))
    opens = F.aggregate(dates, F.array().cast("array<timestamp>"), step).alias("opened")
    consignments = (
        lanes.select(*_LANE, opens, "days")
        .select(*_LANE, "opened", F.explode("days").alias("day"))
        .select(*_LANE, "opened", "day.*")
        .withColumn("opened", F.filter("opened", lambda first: first <= F.col("shipment_date")))
        .groupBy(*_LANE, opened.alias("first_date"))
        .agg(
            F.max("shipment_date").alias("last_date"),
            F.sum("n").alias("shipments"),
            F.size(F.array_distinct(F.flatten(F.collect_set("carriers")))).cast("long").alias("carriers"),
            merged_money("cost").alias("total_cost"),
        )
    )
    return consignments.filter(F.col("shipments") > 1)
