"""How shipments arrive over time: versions, first arrivals, status moves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargolake.operators.ordering import previous_in_order, rank_in_groups
from cargolake.operators.versions import ARRIVAL_ORDER

KEY = "shipment_id"
LINEAGE_OUT = ["ingestion_time", "source_file", "file_modified", "line_no"]


def _arrival_struct(*extra: str):
    return F.struct(*[F.col(c) for c in ARRIVAL_ORDER], *[F.col(c) for c in extra])


def rank_shipment_versions(clean: DataFrame) -> DataFrame:
    """Every cleaned row with its version rank (1 = newest by arrival) and its key's row count."""
    ranked = rank_in_groups(
        clean.select(KEY, *LINEAGE_OUT),
        [KEY],
        [F.col(c).desc() for c in ARRIVAL_ORDER],
        row_number="version_rank",
        group_size="versions",
    )
    return ranked.select(KEY, *LINEAGE_OUT, "version_rank", "versions")


def duplicate_count(clean: DataFrame) -> DataFrame:
    """Raw rows, rows kept in the fact, rows set aside, and ids with more than one row."""
    per_id = clean.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    return per_id.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("raw_rows"),
        F.count(F.lit(1)).alias("fact_rows"),
        (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("long").alias("audit_rows"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("ids_with_duplicates"),
    )


def shipment_version_history(clean: DataFrame) -> DataFrame:
    """Per shipment: versions, first and last arrival and status, whether status or cost changed."""
    return clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(_arrival_struct("shipment_status")).alias("_first"),
        F.max(_arrival_struct("shipment_status")).alias("_last"),
        (F.min("shipment_status") != F.max("shipment_status")).alias("status_changed"),
        (F.min("freight_cost_usd") != F.max("freight_cost_usd")).alias("cost_changed"),
    ).select(
        KEY,
        "versions",
        F.col("_first.ingestion_time").alias("first_arrival"),
        F.col("_last.ingestion_time").alias("last_arrival"),
        F.col("_first.shipment_status").alias("first_status"),
        F.col("_last.shipment_status").alias("last_status"),
        "status_changed",
        "cost_changed",
    )


def late_arriving_shipments(clean: DataFrame, late_days: int = 30) -> DataFrame:
    """Per load day: first arrivals, those more than ``late_days`` after their shipment date, worst gap."""
    first = (
        clean.filter(F.col(KEY).isNotNull())
        .groupBy(KEY)
        .agg(F.min(_arrival_struct("shipment_date")).alias("_first"))
        .select(
            F.to_date("_first.ingestion_time").alias("load_date"),
            F.col("_first.shipment_date").alias("shipment_date"),
        )
        .withColumn("_gap", F.datediff("load_date", F.to_date("shipment_date")))
    )
    return first.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("first_arrivals"),
        F.count(F.when(F.col("_gap") > late_days, 1)).alias("late_arrivals"),
        F.max("_gap").cast("int").alias("max_days_late"),
    )


def status_transitions(clean: DataFrame) -> DataFrame:
    """Counts of status moves between consecutive versions of the same shipment."""
    rows = clean.filter(F.col(KEY).isNotNull()).select(KEY, "shipment_status", *ARRIVAL_ORDER)
    paired = previous_in_order(
        rows, [KEY], [F.col(c).asc() for c in ARRIVAL_ORDER], ["shipment_status"]
    )
    return (
        paired.filter(F.col("prev_shipment_status").isNotNull())
        .groupBy(
            F.col("prev_shipment_status").alias("from_status"),
            F.col("shipment_status").alias("to_status"),
        )
        .agg(F.count(F.lit(1)).alias("transitions"))
    )


def load_batch_summary(clean: DataFrame, fact: DataFrame, audit: DataFrame) -> DataFrame:
    """Per raw load (``ingestion_time``): what it brought and where its rows went.

    ``files`` and ``raw_rows`` are the load's files and rows; ``repeated_lines``
    the rows beyond the first copy of each line; ``shipment_ids`` its distinct
    cleaned ids (NULL as one id), of which ``new_shipments`` first appear in
    this load and ``known_shipments`` were seen in an earlier one (new versions).
    ``fact_rows`` and ``audit_rows`` count the load's rows kept in the fact and
    set aside in the audit; they add up to ``raw_rows``.

    Every intermediate is grouped with map-side reduction before its shuffle:
    lines by their identity (nearly unique), ids by (load, id), so a hot or
    NULL id is one row per load and task, and the per-load results have one
    row per load.
    """
    load = "ingestion_time"
    lines = clean.groupBy(load, "source_file", "line_no").agg(F.count(F.lit(1)).alias("_n"))
    per_load = lines.groupBy(load).agg(
        F.count_distinct("source_file").alias("files"),
        F.sum("_n").cast("long").alias("raw_rows"),
        (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("repeated_lines"),
    )
    pairs = clean.groupBy(load, KEY).agg(F.count(F.lit(1)).alias("_n"))
    ids = pairs.groupBy(load).agg(F.count(F.lit(1)).alias("shipment_ids"))
    firsts = (
        pairs.groupBy(KEY)
        .agg(F.min(load).alias(load))
        .groupBy(load)
        .agg(F.count(F.lit(1)).alias("new_shipments"))
    )
    kept = fact.groupBy(load).agg(F.count(F.lit(1)).alias("fact_rows"))
    set_aside = audit.groupBy(load).agg(F.count(F.lit(1)).alias("audit_rows"))
    out = (
        per_load.join(ids, load, "left")
        .join(firsts, load, "left")
        .join(kept, load, "left")
        .join(set_aside, load, "left")
    )
    zero = F.lit(0).cast("long")
    return out.select(
        load,
        "files",
        "raw_rows",
        "repeated_lines",
        "shipment_ids",
        F.coalesce("new_shipments", zero).alias("new_shipments"),
        (F.col("shipment_ids") - F.coalesce("new_shipments", zero)).alias("known_shipments"),
        F.coalesce("fact_rows", zero).alias("fact_rows"),
        F.coalesce("audit_rows", zero).alias("audit_rows"),
    )


def attribute_changes(
    clean: DataFrame, label: str, key: str, attributes: dict[str, Column]
) -> DataFrame:
    """Values a newer version of a dimension row overwrote, one row per changed attribute.

    ``clean`` holds a dimension feed's cleaned rows with their lineage;
    ``attributes`` maps each tracked attribute to its value as text. Versions
    of a key (NULL keys excluded) are taken in arrival order, and each version
    is compared with the one before it; an attribute whose value differs,
    NULL included, yields (old, new) with the newer version's lineage. Exact
    repeats of a line compare equal and yield nothing. The predecessor comes
    from a join on global positions, so a key with very many versions is not
    funnelled into one task.
    """
    names = list(attributes)
    rows = clean.filter(F.col(key).isNotNull()).select(
        F.col(key).alias("entity_id"),
        *[value.alias(name) for name, value in attributes.items()],
        F.lit(1).alias("_version"),
        *ARRIVAL_ORDER,
    )
    paired = previous_in_order(
        rows, ["entity_id"], [F.col(c).asc() for c in ARRIVAL_ORDER], [*names, "_version"]
    ).filter(F.col("prev__version").isNotNull())
    changes = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"prev_{name}").alias("old_value"),
                F.col(name).alias("new_value"),
            )
            for name in names
        ]
    )
    changed = F.filter(changes, lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return paired.select(
        F.lit(label).alias("dimension"),
        "entity_id",
        F.explode(changed).alias("_c"),
        F.col("ingestion_time").alias("changed_at"),
        "source_file",
        "line_no",
    ).select("dimension", "entity_id", "_c.*", "changed_at", "source_file", "line_no")
