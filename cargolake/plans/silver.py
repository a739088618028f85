"""Silver-layer jobs and raw-feed reports.

Each job takes a session and a folder of raw feeds and returns a DataFrame.
Loads run into a fresh warehouse folder and return the stored table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions.money import exact_money
from cargolake.operators import history, quality
from cargolake.operators.cleanse import (
    CARRIER_SOURCE_COLUMNS,
    CUSTOMER_SOURCE_COLUMNS,
    PRODUCT_SOURCE_COLUMNS,
    clean_shipments,
)
from cargolake.operators.versions import ROW_IDENTITY
from cargolake.plans.published import fresh_warehouse, published, raw_feeds
from cargolake.plans.warehouse import DIMENSIONS
from cargolake.session import configure, work_root
from cargolake.sources.raw import (
    CARRIER_ROWS,
    CUSTOMER_ROWS,
    PRODUCT_ROWS,
    SHIPMENT_ROWS,
    read_table,
)
from cargolake.sources.store import TableStore


def _raw(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    configure(spark)
    return read_table(spark, raw_dir, name)


def _clean(spark: SparkSession, raw_dir: str) -> DataFrame:
    return clean_shipments(_raw(spark, raw_dir, SHIPMENT_ROWS))


# -- row-level views of the shipment feed -------------------------------------------


def clean_shipment_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every raw shipment row standardised, none dropped or merged."""
    return _clean(spark, raw_dir)


def parse_shipment_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.parse_shipment_dates(_raw(spark, raw_dir, SHIPMENT_ROWS))


def parse_freight_costs(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.parse_freight_costs(_raw(spark, raw_dir, SHIPMENT_ROWS))


def ambiguous_shipment_dates(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.ambiguous_shipment_dates(_raw(spark, raw_dir, SHIPMENT_ROWS))


def shipment_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.shipment_quality_report(_raw(spark, raw_dir, SHIPMENT_ROWS))


def dimension_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    tables = {
        name: _raw(spark, raw_dir, name) for name in (CUSTOMER_ROWS, PRODUCT_ROWS, CARRIER_ROWS)
    }
    return quality.dimension_quality_report(tables)


def customer_version_conflicts(spark: SparkSession, raw_dir: str) -> DataFrame:
    return quality.customer_version_conflicts(_raw(spark, raw_dir, CUSTOMER_ROWS))


def quarantine_invalid_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Failing raw lines with their reasons, written to their own table and read back."""
    store = TableStore(spark, work_root(spark, "quarantine"))
    store.overwrite(
        "shipments_quarantine",
        quality.quarantine_invalid_shipments(_raw(spark, raw_dir, SHIPMENT_ROWS)),
    )
    return store.read("shipments_quarantine")


def rank_shipment_versions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.rank_shipment_versions(_clean(spark, raw_dir))


def duplicate_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.duplicate_count(_clean(spark, raw_dir))


def shipment_version_history(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.shipment_version_history(_clean(spark, raw_dir))


def late_arriving_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.late_arriving_shipments(_clean(spark, raw_dir))


def status_transitions(spark: SparkSession, raw_dir: str) -> DataFrame:
    return history.status_transitions(_clean(spark, raw_dir))


def load_batch_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw load: files, rows, repeats, new and known shipments, rows kept and set aside."""
    wh = published(spark, raw_dir)
    return history.load_batch_summary(_clean(spark, raw_dir), wh.fact(), wh.audit())


# -- silver loads ---------------------------------------------------------------


def load_fact_shipments(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the shipment fact (and its duplicates audit) from scratch; return the fact."""
    wh = fresh_warehouse(spark, "fact")
    wh.load_fact(_raw(spark, raw_dir, SHIPMENT_ROWS))
    return wh.fact()


def shipment_duplicates_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the shipment fact from scratch; return the rows that lost deduplication."""
    wh = fresh_warehouse(spark, "audit")
    wh.load_fact(_raw(spark, raw_dir, SHIPMENT_ROWS))
    return wh.audit()


def reconcile_bronze_fact_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per raw file: raw rows against rows that reached the fact and the audit."""
    wh = published(spark, raw_dir)
    raw = _raw(spark, raw_dir, SHIPMENT_ROWS).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    fact = wh.fact().groupBy("source_file").agg(F.count(F.lit(1)).alias("fact_rows"))
    audit = wh.audit().groupBy("source_file").agg(F.count(F.lit(1)).alias("audit_rows"))
    return (
        raw.join(fact, "source_file", "left")
        .join(audit, "source_file", "left")
        .select(
            "source_file",
            "raw_rows",
            F.coalesce("fact_rows", F.lit(0)).alias("fact_rows"),
            F.coalesce("audit_rows", F.lit(0)).alias("audit_rows"),
        )
    )


def _latest_load_split(raw: DataFrame):
    """The raw rows before the newest load, and the newest load's time."""
    newest = raw.agg(F.max("ingestion_time")).first()[0]
    return raw.filter(F.col("ingestion_time") < F.lit(newest)), newest


def upsert_fact_increment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the fact from all but the newest load, then upsert the newest load into it.

    The second load reads only rows newer than what the fact holds, so the
    result must equal a full rebuild.
    """
    raw = _raw(spark, raw_dir, SHIPMENT_ROWS)
    earlier, _ = _latest_load_split(raw)
    wh = fresh_warehouse(spark, "fact-increment")
    wh.load_fact(earlier)
    wh.load_fact(raw)
    return wh.fact()


def _load_dimension(spark: SparkSession, raw_dir: str, name: str, table: str) -> DataFrame:
    wh = fresh_warehouse(spark, name)
    wh.load_dimension(name, _raw(spark, raw_dir, table))
    return wh.dimension(name)


def load_dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load_dimension(spark, raw_dir, "dim_customer", CUSTOMER_ROWS)


def load_dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load_dimension(spark, raw_dir, "dim_product", PRODUCT_ROWS)


def load_dim_carrier(spark: SparkSession, raw_dir: str) -> DataFrame:
    return _load_dimension(spark, raw_dir, "dim_carrier", CARRIER_ROWS)


def upsert_dim_customer_increment(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build the customer dimension from all but the newest load, then upsert the newest load."""
    raw = _raw(spark, raw_dir, CUSTOMER_ROWS)
    earlier, _ = _latest_load_split(raw)
    wh = fresh_warehouse(spark, "customer-increment")
    wh.load_dimension("dim_customer", earlier)
    wh.load_dimension("dim_customer", raw)
    return wh.dimension("dim_customer")


_DIMENSION_FEEDS = {
    "dim_customer": (CUSTOMER_ROWS, CUSTOMER_SOURCE_COLUMNS),
    "dim_product": (PRODUCT_ROWS, PRODUCT_SOURCE_COLUMNS),
    "dim_carrier": (CARRIER_ROWS, CARRIER_SOURCE_COLUMNS),
}


def load_all_dimensions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Load the three dimensions in one job and report raw rows, dimension rows and filled rows."""
    feeds = raw_feeds(spark, raw_dir)
    wh = fresh_warehouse(spark, "dimensions")
    wh.load_dimensions(feeds[CUSTOMER_ROWS], feeds[PRODUCT_ROWS], feeds[CARRIER_ROWS])
    out = None
    for name, (table, _) in _DIMENSION_FEEDS.items():
        spec = DIMENSIONS[name]
        raw = feeds[table]
        # A kept row was filled when one of its fillable attributes was NULL in the raw row.
        kept_raw = raw.select(
            *ROW_IDENTITY, *[F.col(c).alias(f"_raw_{c}") for c in spec.filled]
        ).dropDuplicates(ROW_IDENTITY)
        dim = wh.dimension(name)
        filled = dim.join(kept_raw, ROW_IDENTITY, "left").select(
            F.greatest(*[F.col(f"_raw_{c}").isNull() for c in spec.filled], F.lit(False)).alias("_f")
        )
        row = filled.agg(
            F.lit(name).alias("dimension"),
            F.lit(raw.count()).cast("long").alias("raw_rows"),
            F.count(F.lit(1)).alias("dim_rows"),
            F.count(F.when(F.col("_f"), 1)).alias("unknown_filled"),
        )
        out = row if out is None else out.unionByName(row)
    return out


def dimension_change_log(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Per dimension key, the attribute values each newer version overwrote."""
    tracked = {
        "dim_customer": (CUSTOMER_ROWS, ["customer_name", "country", "city", "tier"]),
        "dim_product": (PRODUCT_ROWS, ["product_name", "category", "weight_kg"]),
        "dim_carrier": (CARRIER_ROWS, ["carrier_name", "carrier_type", "country"]),
    }
    out = None
    for name, (table, columns) in tracked.items():
        spec = DIMENSIONS[name]
        # Weights are compared and shown as exact six-place decimals.
        values = {
            c: (exact_money(c) if c == "weight_kg" else F.col(c)).cast("string") for c in columns
        }
        log = history.attribute_changes(spec.clean(_raw(spark, raw_dir, table)), name, spec.key, values)
        out = log if out is None else out.unionByName(log)
    return out
