"""The silver and gold layers as stored tables.

``FreightWarehouse`` owns one folder of tables, which any later session finds
and extends:

* silver: ``shipment_versions`` (every raw row cleaned; the newest one of each
  shipment is the fact, the others are its duplicates audit), ``dim_customer``,
  ``dim_product`` and ``dim_carrier``;
* gold: ``base`` and the four summaries;
* small tables that tell which landed files each of them holds.

Shipment versions are partitioned by a hash of the shipment id. A load rewrites
the partitions of its own shipments and leaves the files of all others alone.
Progress is counted per landed file: a load takes the files that the tables do
not hold yet or that have grown, however early their load time. So a rerun on
unchanged input writes nothing, and a feed split into loads in any order gives
the same tables as one load.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.functions.money import money_sum
from cargolake.operators import marts
from cargolake.operators.as_known import customer_states, periods, with_periods
from cargolake.operators.cleanse import (
    FACT_COLUMNS,
    clean_carriers,
    clean_customers,
    clean_products,
    clean_shipments,
)
from cargolake.operators.star import shipment_base
from cargolake.operators.upsert import sent_if_few, touched, untouched
from cargolake.operators.versions import flag_newest, latest_per_key, row_hashes
from cargolake.session import configure
from cargolake.sources.store import TableStore

VERSIONS = "shipment_versions"
FACT = "shipments_silver"
AUDIT = "shipments_duplicates_audit"
FILES = "shipment_files"
PUBLISHES = "publishes"
CUSTOMER_HISTORY = "dim_customer_history"
#: Partitions of the shipment versions: at least so many, and more if the first load has more rows
#: than these hold. A table keeps the number that it was created with.
BUCKETS = 32
_ROWS_PER_BUCKET = 10_000_000
_MOST_BUCKETS = 8192
# A load that gives up to so many shipments another newest version leaves all others unsorted.
_FEW_SHIPMENTS = 4_000_000
# What names one landed file.
_FILE = ["ingestion_time", "source_file"]
# A file's rows are being written, are stored, or were taken back for good.
_STARTED, _STORED, _WITHDRAWN = range(3)


@dataclass(frozen=True)
class DimensionSpec:
    """How one Type-1 dimension is cleaned and keyed."""

    table: str
    key: str
    clean: Callable[[DataFrame], DataFrame]
    filled: tuple[str, ...]


# The three dimensions, and the attributes that fall back to UNKNOWN when NULL.
DIMENSIONS: dict[str, DimensionSpec] = {
    "dim_customer": DimensionSpec(
        "dim_customer", "customer_id", clean_customers, ("customer_name", "country", "city")
    ),
    "dim_product": DimensionSpec("dim_product", "product_id", clean_products, ("category",)),
    "dim_carrier": DimensionSpec(
        "dim_carrier", "carrier_id", clean_carriers, ("carrier_name", "carrier_type", "country")
    ),
}

GOLD_SUMMARIES: dict[str, tuple[Callable[[DataFrame], DataFrame], bool]] = {
    # table -> (builder, keep columns of the earlier schema on overwrite)
    "gold_daily_shipments": (marts.daily_shipments, False),
    "gold_customer_summary": (marts.customer_summary, True),
    "gold_product_summary": (marts.product_summary, False),
    "gold_carrier_summary": (marts.carrier_summary, True),
}
GOLD_TABLES = ["base", *GOLD_SUMMARIES]


@dataclass
class LoadReport:
    table: str
    written: bool


class FreightWarehouse:
    """Silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = configure(spark)
        self.store = TableStore(spark, root)
        self.new_buckets = buckets
        self._view_prefix: str | None = None

    # -- reading -------------------------------------------------------------

    def _versions(self, current: bool) -> DataFrame:
        return self.store.read(VERSIONS).filter(F.col("is_current") == current).select(*FACT_COLUMNS)

    def fact(self) -> DataFrame:
        """The newest version of every shipment."""
        return self._versions(True)

    def audit(self) -> DataFrame:
        """Every raw row that is not in the fact, repeats included."""
        return self._versions(False)

    def dimension(self, name: str) -> DataFrame:
        return self.store.read(name)

    def base(self) -> DataFrame:
        return self.table("base")

    def table(self, name: str, publish: int | None = None) -> DataFrame:
        """A gold table of the latest publish, or of the one before it."""
        return self.store.read(self._gold_path(name, self.publishes() if publish is None else publish))

    def register_views(self, prefix: str = "") -> list[str]:
        """Name the stored tables in the session's SQL; returns the names.

        This only reads the tables' schemas. The names follow later publishes of this
        warehouse object; call it again to see what another session has published.
        """
        self._view_prefix = prefix
        tables = {FACT: self.fact(), AUDIT: self.audit()}
        tables |= {name: self.dimension(name) for name in DIMENSIONS}
        tables |= {name: self.table(name) for name in GOLD_TABLES}
        for name, table in tables.items():
            table.createOrReplaceTempView(f"{prefix}{name}")
        return [f"{prefix}{name}" for name in tables]

    # -- which files are stored ------------------------------------------------

    def _known_files(self) -> DataFrame | None:
        """(ingestion_time, source_file, load, rows, state): the latest note on each landed file."""
        notes = self.store.find(FILES)
        if notes is None:
            return None
        latest = F.max(F.struct("load_number", "state", "load", "rows")).alias("n")
        return notes.groupBy(*_FILE).agg(latest).select(*_FILE, "n.*")

    def _note(self, files: DataFrame, number: int, load: str, state: int) -> None:
        """Note the state of ``files`` (with ``rows``), which are few and small."""
        noted = files.select(
            *_FILE, "rows", F.lit(number).cast("long").alias("load_number"), F.lit(load).alias("load"), F.lit(state).alias("state")
        )
        self.store.append(FILES, noted.coalesce(1))

    @staticmethod
    def _same_file(left: str, right: str) -> Column:
        return reduce(lambda a, b: a & b, [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in _FILE])

    def _files_to_load(self, raw: DataFrame, known: DataFrame | None) -> DataFrame:
        """(ingestion_time, source_file, rows, known): files of ``raw`` that are not stored whole; two columns are read."""
        found = raw.groupBy(*_FILE).agg(F.count(F.lit(1)).alias("rows"))
        if known is None:
            return found.withColumn("known", F.lit(False)).checkpoint()
        stored = (F.col("k.state") == _STORED) & (F.col("k.rows") >= F.col("f.rows"))
        complete = F.coalesce(stored | (F.col("k.state") == _WITHDRAWN), F.lit(False))
        return (
            found.alias("f")
            .join(known.alias("k"), self._same_file("f", "k"), "left")
            .filter(~complete)
            .select("f.*", F.col("k.rows").isNotNull().alias("known"))
            .checkpoint()
        )

    @staticmethod
    def _rows_of(raw: DataFrame, files: DataFrame) -> DataFrame | None:
        """The raw rows of ``files``, or None if there are none. The earliest load time reaches the scan."""
        first, times, n = files.agg(
            F.min("ingestion_time"), F.count("ingestion_time"), F.count(F.lit(1))
        ).first()
        if n == 0:
            return None
        rows = raw if times < n else raw.filter(F.col("ingestion_time") >= F.lit(first))
        return touched(rows, sent_if_few(files), _FILE)

    # -- silver --------------------------------------------------------------

    def load_fact(
        self, raw_shipments: DataFrame, incremental: bool = True, load_id: str | None = None
    ) -> LoadReport:
        """Clean the new raw shipments and merge them into the stored versions.

        With ``incremental`` the rows of new files are loaded, and files that have
        grown replace what is stored of them. Without it every row given is new, as
        in a stream's batch. A load named by ``load_id`` is done once; its replay
        changes nothing.

        A load is noted before and after it writes. One that failed in between is
        repeated whole: its files replace what it had stored, or, for a stream's
        batch, partitions that hold it already are passed over.
        """
        known = self._known_files()
        number = 0 if known is None else (known.agg(F.max("load_number")).first()[0] or 0) + 1
        load = load_id or f"load {number}"
        if incremental:
            files = self._files_to_load(raw_shipments, known)
            rows = self._rows_of(raw_shipments, files)
            if rows is None:
                if not self.store.exists(VERSIONS):
                    self._revise(clean_shipments(raw_shipments), load)
                return LoadReport(FACT, False)
            again = files.filter("known")
            replaced = None if again.isEmpty() else again
        else:
            noted = self.store.find(FILES)
            if noted is not None and not noted.filter((F.col("load") == load) & (F.col("state") == _STORED)).isEmpty():
                return LoadReport(FACT, False)
            rows, replaced = raw_shipments, None
            files = rows.groupBy(*_FILE).agg(F.count(F.lit(1)).alias("rows"))
            if known is not None:
                # Earlier batches may have brought other rows of the same files.
                total = F.when(F.col("k.load") == load, F.col("k.rows")).otherwise(F.col("f.rows") + F.coalesce("k.rows", F.lit(0)))
                files = files.alias("f").join(known.alias("k"), self._same_file("f", "k"), "left")
                files = files.select("f.ingestion_time", "f.source_file", total.alias("rows"))
            files = files.checkpoint()
        self._note(files, number, load, _STARTED)
        self._revise(clean_shipments(rows), load, replaced, skip_done=not incremental)
        self._note(files, number, load, _STORED)
        return LoadReport(FACT, True)

    def withdraw(self, start: dt.datetime, end: dt.datetime) -> LoadReport:
        """Take back every shipment row loaded from ``start`` up to, but not including, ``end``.

        Shipments fall back to their latest remaining version, and those known only
        from withdrawn rows disappear. The files are remembered, so that later loads
        do not bring them back.
        """
        span = (F.col("ingestion_time") >= F.lit(start)) & (F.col("ingestion_time") < F.lit(end))
        known = self._known_files()
        files = None if known is None else known.filter(span & (F.col("state") != _WITHDRAWN)).checkpoint()
        if files is None or files.isEmpty():
            return LoadReport(FACT, False)
        number = known.agg(F.max("load_number")).first()[0] + 1
        self._revise(None, f"withdrawal {number}", files)
        self._note(files, number, f"withdrawal {number}", _WITHDRAWN)
        return LoadReport(FACT, True)

    def _revise(
        self, incoming: DataFrame | None, load: str, replaced: DataFrame | None = None, skip_done: bool = False
    ) -> None:
        """Take the rows of the files ``replaced`` out of the stored versions and add ``incoming``.

        Only partitions that lose or gain rows are written. Each has one row without
        ``is_current`` that names the last load it took part in; it also keeps a
        partition in being that has lost its last shipment.
        """
        stored = self.store.find(VERSIONS)
        unchanged = []
        if stored is None:
            buckets = max(self.new_buckets, min(_MOST_BUCKETS, incoming.count() // _ROWS_PER_BUCKET))
            changed, rows = set(range(buckets)), self._bucketed(incoming, buckets)
        else:
            buckets = stored.filter("is_current IS NULL").agg(F.max("line_no")).first()[0]
            held = stored.filter("is_current IS NOT NULL").select(*FACT_COLUMNS, "bucket", "is_current")
            arriving = [] if incoming is None else [self._bucketed(incoming, buckets)]
            moving = [rows.withColumn("is_current", F.lit(True)) for rows in arriving]
            if replaced is not None:
                replaced = sent_if_few(replaced)
                moving.append(touched(held, replaced, _FILE))
            # Shipments by the hash of their id; only those that gain a version or lose the newest get another newest one.
            hashed = F.xxhash64("shipment_id").alias("_id")
            moved = reduce(DataFrame.unionByName, [rows.select("bucket", hashed, "is_current") for rows in moving])
            moved = moved.groupBy("bucket", "_id").agg(F.max("is_current").alias("ranked")).checkpoint()
            # At most one row per partition is collected.
            sizes = moved.groupBy("bucket").agg(F.count_if("ranked")).collect()
            changed = {r[0] for r in sizes}
            if skip_done:
                done = stored.filter(F.col("is_current").isNull() & (F.col("source_file") == load))
                changed -= {r[0] for r in done.select("bucket").collect()}
            if not changed:
                return
            affected = F.col("bucket").isin(sorted(changed))
            staying = (held if replaced is None else untouched(held, replaced, _FILE)).filter(affected)
            if sum(r[1] for r in sizes) <= _FEW_SHIPMENTS:
                # All other versions are copied as they are, without a shuffle.
                staying = staying.withColumn("_id", F.xxhash64("shipment_id"))
                few = F.broadcast(moved.filter("ranked").select("_id"))
                unchanged = [staying.join(few, "_id", "left_anti").drop("_id")]
                staying = staying.join(few, "_id", "left_semi")
            arriving = [rows.filter(affected) for rows in arriving]
            rows = reduce(DataFrame.unionByName, [*arriving, staying.select(*FACT_COLUMNS, "bucket")])
        last = self.spark.createDataFrame(
            [(bucket, load, buckets) for bucket in sorted(changed)], "bucket int, source_file string, line_no int"
        )
        versions = reduce(DataFrame.unionByName, unchanged, flag_newest(rows, "shipment_id", "bucket", buckets))
        self.store.replace_partitions(VERSIONS, versions.unionByName(last.coalesce(1), allowMissingColumns=True), "bucket")

    @staticmethod
    def _bucketed(rows: DataFrame, buckets: int) -> DataFrame:
        return rows.select(*FACT_COLUMNS, F.pmod(F.xxhash64("shipment_id"), F.lit(buckets)).cast("int").alias("bucket"))

    def load_dimension(self, name: str, raw: DataFrame) -> LoadReport:
        """Type-1 load: the newest version per cleaned key, stored or incoming, stays whole."""
        spec = DIMENSIONS[name]
        return self._extend(name, raw, spec.clean, lambda rows: latest_per_key(rows, spec.key))

    def load_customer_history(self, raw: DataFrame) -> LoadReport:
        """Add the states of customers that new files bring, and work out their periods of validity."""
        return self._extend(
            CUSTOMER_HISTORY, raw, clean_customers, lambda rows: with_periods(customer_states(rows))
        )

    def customer_history(self) -> DataFrame:
        """Every past and current state of each customer with its period of validity."""
        return periods(self.store.read(CUSTOMER_HISTORY))

    def _extend(
        self,
        name: str,
        raw: DataFrame,
        clean: Callable[[DataFrame], DataFrame],
        merged: Callable[[DataFrame], DataFrame],
    ) -> LoadReport:
        """Replace a table with what ``merged`` makes of its rows and those of new files.

        The files loaded so far are listed in a table of their own, written after
        this one. A load that fails in between is repeated without harm.
        """
        log = f"{name}_files"
        stored = self.store.find(name)
        done = self.store.find(log) if stored is not None else None
        if done is not None:
            done = done.groupBy(*_FILE).agg(F.max("rows").alias("rows")).withColumn("state", F.lit(_STORED))
        files = self._files_to_load(raw, done)
        rows = self._rows_of(raw, files)
        if rows is None:
            if stored is None:
                self.store.overwrite(name, merged(clean(raw)))
            return LoadReport(name, False)
        incoming = clean(rows)
        known = incoming if stored is None else stored.select(*incoming.columns).unionByName(incoming)
        self.store.overwrite(name, merged(known).checkpoint())
        self.store.append(log, files.select(*_FILE, "rows").coalesce(1))
        return LoadReport(name, True)

    def load_dimensions(self, customers: DataFrame, products: DataFrame, carriers: DataFrame):
        """Load the three dimensions one after another; each finishes before the next starts."""
        return [
            self.load_dimension("dim_customer", customers),
            self.load_dimension("dim_product", products),
            self.load_dimension("dim_carrier", carriers),
        ]

    # -- gold ----------------------------------------------------------------

    def publishes(self) -> int:
        """How often the gold tables were published."""
        done = self.store.find(PUBLISHES)
        return 0 if done is None else done.agg(F.max("publish")).first()[0]

    def _loads(self) -> int:
        """A number that grows with every load of the silver tables."""
        notes = [self.store.find(name) for name in (FILES, *[f"{name}_files" for name in DIMENSIONS])]
        return sum(found.count() for found in notes if found is not None)

    @staticmethod
    def _gold_path(name: str, publish: int) -> str:
        return f"gold/{publish % 2}/{name}"

    def publish_gold(self) -> None:
        """Rebuild the wide table from the current silver tables, then the four summaries.

        The wide table is written once and read back, so the joins run once
        rather than once per summary. Publishes take turns in two folders: readers
        keep the tables of the last one while the next is written, and the five new
        tables take their place together.
        """
        before, loads = self.publishes(), self._loads()
        publish = before + 1
        base = shipment_base(
            self.fact(), *[sent_if_few(self.dimension(name)) for name in ("dim_customer", "dim_product", "dim_carrier")]
        )
        self.store.overwrite(self._gold_path("base", publish), base)
        stored = self.table("base", publish)
        for table, (build, keep_columns) in GOLD_SUMMARIES.items():
            earlier = self.table(table, before) if keep_columns and before else None
            self.store.overwrite(self._gold_path(table, publish), build(stored), earlier)
        done = self.spark.createDataFrame([(publish, loads)], "publish long, loads long")
        self.store.append(PUBLISHES, done.coalesce(1))
        if self._view_prefix is not None:
            self.register_views(self._view_prefix)

    def gold_report(self) -> DataFrame:
        """Per published gold table: rows, shipments and total cost (they reconcile)."""
        parts = [
            self.base().agg(
                F.lit("base").alias("table_name"),
                F.count(F.lit(1)).alias("table_rows"),
                F.count(F.lit(1)).alias("shipments"),
                money_sum("freight_cost_usd").alias("total_cost"),
            )
        ]
        for table in GOLD_SUMMARIES:
            parts.append(
                self.table(table).agg(
                    F.lit(table.removeprefix("gold_")).alias("table_name"),
                    F.count(F.lit(1)).alias("table_rows"),
                    F.coalesce(F.sum("total_shipments"), F.lit(0)).cast("long").alias("shipments"),
                    money_sum("total_cost").alias("total_cost"),
                )
            )
        return reduce(DataFrame.unionByName, parts)

    def publish_changes(self, before: int) -> DataFrame:
        """Per gold table, its rows in publish ``before`` and in the latest, and those that are in both.

        ``before`` is the latest publish or the one before it, as older ones are gone.
        Rows are compared by 128 bits of hashes, so that whole rows need not be shuffled.
        """
        now = self.publishes()
        parts = []
        for name in GOLD_TABLES:
            old, new = self.table(name, before), self.table(name, now)
            columns = [c for c in new.columns if c in old.columns]
            sides = old.select(*row_hashes(columns), F.lit(1).alias("_old"), F.lit(0).alias("_new")).unionByName(
                new.select(*row_hashes(columns), F.lit(0).alias("_old"), F.lit(1).alias("_new"))
            )
            rows = sides.groupBy("_hash", "_hash2").agg(F.sum("_old").alias("_old"), F.sum("_new").alias("_new"))
            parts.append(
                rows.agg(
                    F.lit(name.removeprefix("gold_")).alias("table_name"),
                    *[
                        F.coalesce(F.sum(n), F.lit(0)).alias(label)
                        for n, label in (
                            (F.col("_old"), "rows_before"),
                            (F.col("_new"), "rows_after"),
                            (F.least("_old", "_new"), "rows_unchanged"),
                        )
                    ],
                )
            )
        return reduce(DataFrame.unionByName, parts)

    # -- whole chain ---------------------------------------------------------

    def refresh(
        self,
        shipments: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        carriers: DataFrame,
    ) -> bool:
        """Load what is new into the silver tables and publish gold if it is behind them; returns whether it was.

        A publish that an earlier run did not get to is made up for.
        """
        self.load_fact(shipments)
        self.load_dimensions(customers, products, carriers)
        done = self.store.find(PUBLISHES)
        if done is not None and done.agg(F.max("loads")).first()[0] == self._loads():
            return False
        self.publish_gold()
        return True
