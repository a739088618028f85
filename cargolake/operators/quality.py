"""Data-quality reports over the raw feeds.

Profiles unpivot the source columns into (column, value) pairs and aggregate
them per distinct value first, so a value repeated across most rows is
reduced map-side before the shuffle; the per-column figures are then sums
over the distinct values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.functions.amounts import parse_amount, positive_or_zero
from cargolake.functions.dates import date_layout, parse_date
from cargolake.functions.text import normalize_code, normalize_name
from cargolake.operators.cleanse import (
    CARRIER_SOURCE_COLUMNS,
    CUSTOMER_SOURCE_COLUMNS,
    PRODUCT_SOURCE_COLUMNS,
    SHIPMENT_MODES,
    SHIPMENT_SOURCE_COLUMNS,
    SHIPMENT_STATUSES,
)
from cargolake.operators.versions import ARRIVAL_ORDER

VALUE = "_value"


def _usable_amount(text: Column) -> Column:
    """The text is a finite number above 0."""
    amount = parse_amount(text)
    return amount.isNotNull() & ~F.isnan(amount) & (amount > 0) & (amount < F.lit(float("inf")))


def _blank(text: Column) -> Column:
    return text.isNotNull() & (F.trim(text) == "")


def _stack(df: DataFrame, columns: list[str]) -> DataFrame:
    """One (column_name, _value) row per source cell."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column_name, {VALUE})"))


def _profile(
    df: DataFrame,
    columns: list[str],
    invalid: dict[str, Callable[[Column], Column]],
    cleaned: dict[str, Callable[[Column], Column]] | None = None,
) -> DataFrame:
    value = F.col(VALUE)
    per_value = _stack(df, columns).groupBy("column_name", VALUE).agg(F.count(F.lit(1)).alias("_n"))

    def by_column(rule: dict[str, Callable[[Column], Column]], default: Column) -> Column:
        expr = None
        for name, fn in rule.items():
            branch = F.col("column_name") == name
            expr = F.when(branch, fn(value)) if expr is None else expr.when(branch, fn(value))
        return default if expr is None else expr.otherwise(default)

    is_invalid = value.isNotNull() & ~_blank(value) & by_column(invalid, F.lit(False))
    n = F.col("_n")
    stats = per_value.withColumn("_invalid", is_invalid)
    if cleaned is not None:
        stats = stats.withColumn("_cleaned", by_column(cleaned, value))
    aggs = [
        F.sum(n).cast("long").alias("total_rows"),
        F.sum(F.when(value.isNull(), n).otherwise(0)).cast("long").alias("null_count"),
        F.sum(F.when(_blank(value), n).otherwise(0)).cast("long").alias("blank_count"),
        F.sum(F.when(F.col("_invalid"), n).otherwise(0)).cast("long").alias("invalid_count"),
    ]
    if cleaned is None:
        aggs.append(F.count(value).alias("distinct_values"))
    else:
        aggs.append(
            F.count_distinct(F.when(value.isNotNull(), F.col("_cleaned"))).alias("distinct_cleaned")
        )
    return stats.groupBy("column_name").agg(*aggs)


def shipment_quality_report(raw: DataFrame) -> DataFrame:
    """Per raw shipment column: rows, NULLs, blanks, values the cleaning cannot use, distinct values."""
    invalid = {
        "shipment_mode": lambda v: ~normalize_code(v).isin(SHIPMENT_MODES),
        "shipment_status": lambda v: ~normalize_code(v).isin(SHIPMENT_STATUSES),
        "shipment_date": lambda v: parse_date(v).isNull(),
        "freight_cost_usd": lambda v: ~_usable_amount(v),
    }
    return _profile(raw, SHIPMENT_SOURCE_COLUMNS, invalid).select(
        "column_name", "total_rows", "null_count", "blank_count", "invalid_count", "distinct_values"
    )


# Source columns of each raw dimension feed, with the cleaning of its dimension load.
DIMENSION_PROFILES: dict[str, dict[str, Callable[[Column], Column]]] = {
    "customer_rows": {
        "customer_id": normalize_code,
        "customer_name": normalize_name,
        "country": normalize_code,
        "city": normalize_name,
        "tier": lambda v: v,
    },
    "product_rows": {
        "product_id": normalize_code,
        "product_name": normalize_name,
        "category": normalize_code,
        "weight_kg": lambda v: positive_or_zero(parse_amount(v)).cast("string"),
    },
    "carrier_rows": {
        "carrier_id": normalize_code,
        "carrier_name": normalize_name,
        "carrier_type": normalize_code,
        "country": normalize_code,
    },
}


def dimension_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (raw dimension table, source column): rows, NULLs, blanks, unusable weights, distinct cleaned values."""
    out = None
    for table_name, cleaners in DIMENSION_PROFILES.items():
        raw = tables[table_name]
        columns = [c for c in cleaners if c in raw.columns]
        invalid = {"weight_kg": lambda v: ~_usable_amount(v)} if "weight_kg" in columns else {}
        prof = _profile(raw, columns, invalid, {c: cleaners[c] for c in columns}).select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            "total_rows",
            "null_count",
            "blank_count",
            "invalid_count",
            "distinct_cleaned",
        )
        out = prof if out is None else out.unionByName(prof)
    return out


def parse_shipment_dates(raw: DataFrame) -> DataFrame:
    """How each distinct raw date text is read: the date, the layout and its row count.

    The texts are counted first, so each distinct text is parsed once.
    """
    texts = raw.groupBy(F.col("shipment_date").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return texts.select(
        "raw_text",
        parse_date("raw_text").alias("parsed_date"),
        date_layout("raw_text").alias("layout"),
        "rows",
    )


def parse_freight_costs(raw: DataFrame) -> DataFrame:
    """How each distinct raw cost text is read and the cleaned cost it yields."""
    texts = raw.groupBy(F.col("freight_cost_usd").alias("raw_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    return texts.select(
        "raw_text",
        parse_amount("raw_text").alias("amount"),
        positive_or_zero(parse_amount("raw_text")).alias("cleaned_cost"),
        "rows",
    )


def ambiguous_shipment_dates(raw: DataFrame) -> DataFrame:
    """Day-month texts (``NN-NN-NNNN``) that read as two different valid dates."""
    text = F.trim(F.col("shipment_date"))
    texts = (
        raw.select(text.alias("raw_text"))
        .filter(F.col("raw_text").rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"))
        .groupBy("raw_text")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    first = F.substring("raw_text", 1, 2).cast("int")
    second = F.substring("raw_text", 4, 2).cast("int")
    return texts.filter(
        (first != second) & first.between(1, 12) & second.between(1, 12)
    ).select(
        "raw_text",
        F.try_to_timestamp(F.col("raw_text"), F.lit("MM-dd-yyyy")).alias("parsed_as"),
        F.try_to_timestamp(F.col("raw_text"), F.lit("dd-MM-yyyy")).alias("alternative"),
        "rows",
    )


def _failed_checks() -> dict[str, Column]:
    """What can make a raw shipment line invalid, in the order in which it is reported."""
    sid = F.col("shipment_id")
    return {
        "missing_id": sid.isNull() | (F.trim(sid) == ""),
        "bad_date": parse_date("shipment_date").isNull(),
        "bad_cost": ~F.coalesce(_usable_amount(F.col("freight_cost_usd")), F.lit(False)),
        "malformed_line": F.col("_rescued_data").isNotNull(),
    }


def quarantine_invalid_shipments(raw: DataFrame) -> DataFrame:
    """Raw shipment lines failing a check, once per (file, line), with the reasons in order."""
    reasons = F.filter(
        F.array(*[F.when(failed, F.lit(name)) for name, failed in _failed_checks().items()]), lambda x: x.isNotNull()
    )
    lines = raw.select(
        "source_file", "line_no", "ingestion_time", "shipment_id", reasons.alias("reasons")
    ).filter(F.size("reasons") > 0)
    once = lines.groupBy("source_file", "line_no").agg(
        F.max(F.struct("ingestion_time", "shipment_id", "reasons")).alias("_row")
    )
    return once.select("source_file", "line_no", "_row.shipment_id", "_row.reasons")


def quarantine_trend(raw: DataFrame) -> DataFrame:
    """Per source file and load day: its lines, those failing a check, and how many fail each check."""
    checks = _failed_checks()
    # Repeats of a line are equal in all columns, so any of them will do.
    lines = raw.groupBy("source_file", "ingestion_time", "line_no").agg(
        *[F.max(failed).cast("int").alias(name) for name, failed in checks.items()]
    )
    quarantined = F.sum(F.greatest(*checks))
    return lines.groupBy("source_file", F.to_date("ingestion_time").alias("load_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        quarantined.alias("quarantined"),
        *[F.sum(name).alias(name) for name in checks],
        (quarantined / F.count(F.lit(1))).alias("quarantined_share"),
    )


def customer_version_conflicts(raw: DataFrame) -> DataFrame:
    """Customers whose raw rows disagree in id spelling, name, country or city."""
    grouped = (
        raw.filter(F.col("customer_id").isNotNull())
        .withColumn("_raw_id", F.col("customer_id"))
        .groupBy(normalize_code("customer_id").alias("customer_id"))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.col("_raw_id")).alias("id_spellings"),
            F.count_distinct(normalize_name("customer_name")).alias("names"),
            F.count_distinct(normalize_code("country")).alias("countries"),
            F.count_distinct(normalize_name("city")).alias("cities"),
        )
    )
    return grouped.filter(
        (F.col("id_spellings") > 1) | (F.col("names") > 1) | (F.col("countries") > 1) | (F.col("cities") > 1)
    )


# Source columns of each raw feed; the first one is its key.
FEED_COLUMNS = {
    "shipment_rows": SHIPMENT_SOURCE_COLUMNS,
    "customer_rows": CUSTOMER_SOURCE_COLUMNS,
    "product_rows": PRODUCT_SOURCE_COLUMNS,
    "carrier_rows": CARRIER_SOURCE_COLUMNS,
}


def lost_values(raw: DataFrame, table_name: str) -> DataFrame:
    """Values of a raw feed that a newer version of the record left blank or unusable, with the last usable text.

    Versions replace whole rows, so such a value is gone from the cleaned tables.
    ``lost_at`` is the load time of the version after the last usable one.
    """
    key, *columns = [c for c in FEED_COLUMNS[table_name] if c in raw.columns]
    record = normalize_code(key)
    versions = raw.filter(record != "").select(
        record.alias("record_id"), F.struct(*ARRIVAL_ORDER).alias("arrival"), *columns
    )

    def usable(c: str) -> Column:
        filled = F.coalesce(F.trim(c) != "", F.lit(False))
        if c == "shipment_date":
            return filled & parse_date(F.col(c)).isNotNull()
        return filled & F.coalesce(_usable_amount(F.col(c)), F.lit(False)) if c in ("freight_cost_usd", "weight_kg") else filled

    # A version is shuffled once for all its columns.
    seen = [F.max(F.when(usable(c), F.struct("arrival", F.col(c).alias(VALUE)))).alias(f"_seen{i}") for i, c in enumerate(columns)]
    cells = [F.struct(F.lit(c).alias("column_name"), F.col(f"_seen{i}").alias("seen")) for i, c in enumerate(columns)]
    lost = (
        versions.groupBy("record_id")
        .agg(*seen, F.max("arrival").alias("newest"))
        .select("record_id", F.explode(F.filter(F.array(*cells), lambda c: c["seen"]["arrival"] < F.col("newest"))).alias("_cell"))
        .select("record_id", "_cell.*")
    )
    later = F.expr("l.record_id = v.record_id AND v.arrival > l.seen.arrival")
    return (
        lost.alias("l")
        .join(versions.select("record_id", "arrival").alias("v"), later)
        .groupBy("l.record_id", "column_name", "seen")
        .agg(F.min("v.arrival.ingestion_time").alias("lost_at"))
        .select(
            F.lit(table_name).alias("table_name"),
            "record_id",
            "column_name",
            F.col(f"seen.{VALUE}").alias("last_text"),
            F.col("seen.arrival.ingestion_time").alias("last_seen"),
            "lost_at",
        )
    )
