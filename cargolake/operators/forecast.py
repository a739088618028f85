"""Forecasts of monthly shipments per route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_ROUTE = ["origin_port", "destination_port"]


def _month_number(date: Column) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def route_demand(fact: DataFrame, past_months: int = 12, learned_months: int = 12) -> DataFrame:
    """Shipments expected per route in the month after the last, and in each of the ``past_months`` before it.

    A forecast is the route's monthly average over the ``learned_months`` before the
    month forecast, or over fewer if the feed began later. Most routes ship a few
    times a year, so the month before says little. ``actual`` is NULL for the month
    to come. Routes appear from the month after their first dated shipment on.
    """
    dated = fact.filter(F.col("shipment_date").isNotNull() & F.col("origin_port").isNotNull() & F.col("destination_port").isNotNull())
    monthly = dated.groupBy(*_ROUTE, _month_number(F.col("shipment_date")).alias("month")).agg(F.count(F.lit(1)).alias("n"))
    monthly = monthly.checkpoint()
    # One list per route, no longer than the calendar.
    routes = monthly.groupBy(*_ROUTE).agg(F.collect_list(F.struct("month", "n")).alias("months"), F.min("month").alias("first"))
    began, last = fact.agg(*[_month_number(f("shipment_date")) for f in (F.min, F.max)]).first()
    began, last = began or 0, last or 0

    def shipped(start: Column, end: Column) -> Column:
        """The route's shipments from month ``start`` up to, but not including, ``end``."""
        inside = F.filter("months", lambda m: (m["month"] >= start) & (m["month"] < end))
        return F.aggregate(inside, F.lit(0).cast("long"), lambda total, m: total + m["n"])

    month = F.col("number")
    forecast = routes.withColumn("number", F.explode(F.sequence(F.lit(last - past_months + 1), F.lit(last + 1)))).filter(month > F.col("first"))
    learned = F.least(F.lit(learned_months), month - F.lit(began))
    return forecast.select(
        *_ROUTE,
        F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        (shipped(month - learned, month) / learned).alias("forecast"),
        F.when(month <= last, shipped(month, month + 1)).alias("actual"),
    )
