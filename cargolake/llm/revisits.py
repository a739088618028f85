"""Resolving not-modified captures of a web archive to the response they stand for.

A revisit record says that a page had not changed; its content is that of the
latest earlier full response for the same canonical URL. The two must agree in
their validators: the entity tag if both have one, else the modification time,
else the payload digest. The resolved record has the stored response's
headers, except those that a not-modified answer may renew.

The search is an as-of join. One URL can hold a large share of all captures,
so the captures are sorted by (URL, time) over ranges that may split a URL, and
each range gets the last full response before it from the ranges ahead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.llm.staging import staged
from cargolake.llm.urls import canonical_url

#: Header fields that a not-modified answer may renew (RFC 9110, 15.4.5).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def _header(headers: Column, name: str) -> Column:
    """The first value of a header field; names are compared without case."""
    return F.get(F.filter(headers, lambda h: F.lower(h["name"]) == name), F.lit(0))["value"]


def merged_headers(stored: Column, renewing: Column) -> Column:
    """``stored`` with the permitted fields of ``renewing`` in place of its own."""
    new = F.filter(F.coalesce(renewing, F.array()), lambda h: F.lower(h["name"]).isin(*RENEWED))
    names = F.transform(new, lambda h: F.lower(h["name"]))
    old = F.filter(stored, lambda h: ~F.coalesce(F.array_contains(names, F.lower(h["name"])), F.lit(False)))
    return F.concat(F.coalesce(old, F.array()), new)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """One row per revisit among ``captures`` with the response it stands for.

    ``captures``: record_id (long), url, captured_at (timestamp), kind
    (``response`` or ``revisit``), status (int), headers (array of name and
    value), payload_digest. Full responses are those of kind ``response`` and
    status 200; other rows are neither searched nor returned.

    Returns record_id, canonical_url, captured_at, outcome, response_id, headers,
    payload_digest. ``outcome`` is ``resolved``; ``changed`` if the validators
    differ; ``unverified`` if there is none to compare; or ``missing`` without
    an earlier full response (also for a null URL or time). Only resolved rows
    have headers and a digest. Of responses of the same instant the one with
    the largest record_id counts; one of the revisit's own instant is not earlier.
    """
    headers = F.col("headers")
    events = captures.select(
        "record_id",
        F.coalesce(canonical_url(F.col("url")), F.col("url")).alias("page"),
        "captured_at",
        (F.col("kind") == "revisit").alias("revisit"),
        headers.cast("array<struct<name:string,value:string>>").alias("headers"),
        "payload_digest",
        F.regexp_replace(_header(headers, "etag"), "^W/", "").alias("etag"),
        _header(headers, "last-modified").alias("modified"),
        (F.coalesce((F.col("kind") == "response") & (F.col("status") == 200), F.lit(False))).alias("full"),
    ).filter("revisit or full")
    ranged = staged(
        events.repartitionByRange("page", "captured_at").withColumn("range", F.spark_partition_id()), "captures"
    )

    response = F.when(
        F.col("full") & F.col("page").isNotNull() & F.col("captured_at").isNotNull(),
        F.struct("page", "captured_at", "record_id", "headers", "payload_digest", "etag", "modified"),
    )
    place = F.when(response.isNotNull(), F.struct("page", "captured_at", "record_id"))
    # One row per range: its last response, and from that the last one before each range.
    last = ranged.groupBy("range").agg(F.max_by(response, place).alias("last"))
    ahead = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = last.select("range", F.last("last", ignorenulls=True).over(ahead).alias("carried"))

    earlier = (
        Window.partitionBy("range", "page")
        .orderBy(F.unix_micros("captured_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    found = (
        ranged.withColumn("near", F.max_by(response, place).over(earlier))
        .filter("revisit")
        .join(F.broadcast(carried), "range")
        .withColumn("found", F.coalesce("near", F.when(F.col("carried.page") == F.col("page"), F.col("carried"))))
    )
    same = F.coalesce(
        F.col("etag") == F.col("found.etag"),
        F.col("modified") == F.col("found.modified"),
        F.col("payload_digest") == F.col("found.payload_digest"),
    )
    outcome = (
        F.when(F.col("found").isNull() | F.col("captured_at").isNull(), "missing")
        .when(same, "resolved")
        .when(~same, "changed")
        .otherwise("unverified")
    )
    resolved = F.col("outcome") == "resolved"
    return found.withColumn("outcome", outcome).select(
        "record_id",
        F.col("page").alias("canonical_url"),
        "captured_at",
        "outcome",
        F.when(F.col("outcome") != "missing", F.col("found.record_id")).alias("response_id"),
        F.when(resolved, merged_headers(F.col("found.headers"), F.col("headers"))).alias("headers"),
        F.when(resolved, F.col("found.payload_digest")).alias("payload_digest"),
    )
