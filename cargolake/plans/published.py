"""Silver and gold tables kept for a folder of raw feeds, found and extended by every session.

The tables of a raw folder lie under the shared checkpoint folder, in a place
that follows from the raw folder's name. Reports read the published wide table
instead of re-running cleaning, deduplication and the star join.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolake.plans.warehouse import FreightWarehouse
from cargolake.session import checkpoint_root, configure, work_root
from cargolake.sources.raw import (
    CARRIER_ROWS,
    CUSTOMER_ROWS,
    PRODUCT_ROWS,
    SHIPMENT_ROWS,
    balanced,
    read_table,
)
from cargolake.sources.store import TableStore

FEEDS = (SHIPMENT_ROWS, CUSTOMER_ROWS, PRODUCT_ROWS, CARRIER_ROWS)
# The raw part files that the tables hold, and how often these were begun anew.
_PARTS, _STARTS = "raw_parts", "starts"

_LOCK = threading.Lock()
# By application and raw folder: the warehouse, and the state of the raw files it was last compared with.
_COMPARED: dict[tuple[str, str], tuple[FreightWarehouse, tuple]] = {}


def raw_feeds(spark: SparkSession, raw_dir: str) -> dict[str, DataFrame]:
    """The four raw feed tables of a folder."""
    return {name: read_table(spark, raw_dir, name) for name in FEEDS}


def refresh_from_tables(wh: FreightWarehouse, feeds: dict[str, DataFrame]) -> bool:
    """Bring the tables up to date with the four feeds; returns whether anything changed."""
    return wh.refresh(*[feeds[name] for name in FEEDS])


def _listed(spark: SparkSession, raw_dir: str) -> DataFrame:
    """(path, modified, length) of the raw part files; their content is not read."""
    paths = [f"{raw_dir.rstrip('/')}/{name}.parquet" for name in FEEDS]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", F.col("modificationTime").alias("modified"), "length")


def _news(spark: SparkSession, raw_dir: str, unseen: DataFrame) -> dict[str, DataFrame]:
    """The feeds from the earliest load on that the part files ``unseen`` hold rows of."""
    paths = [r["path"] for r in unseen.select("path").collect()]
    feeds = {}
    for name in FEEDS:
        raw = spark.read.parquet(f"{raw_dir.rstrip('/')}/{name}.parquet")
        new = [path for path in paths if f"/{name}.parquet" in path]
        first = spark.read.schema(raw.schema).parquet(*new).agg(F.min("ingestion_time")).first()[0] if new else None
        feeds[name] = balanced(raw.filter(F.col("ingestion_time") >= F.lit(first))) if first else raw.limit(0)
    return feeds


def published(spark: SparkSession, raw_dir: str) -> FreightWarehouse:
    """The stored tables of ``raw_dir``, current with the raw files that lie there.

    The first session builds them. Later ones read only the loads that part files
    unknown so far belong to, and none if there are none. If a part file is gone
    or was replaced, rows may be gone too, and the tables are begun anew.
    """
    configure(spark)
    raw_dir = raw_dir.rstrip("/")
    key = (spark.sparkContext.applicationId, raw_dir)
    with _LOCK:
        listed = _listed(spark, raw_dir)
        state = tuple(listed.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(20,0)"))).first())
        if key in _COMPARED and _COMPARED[key][1] == state:
            return _COMPARED[key][0]
        root = f"{checkpoint_root(spark)}/cargolake/tables-{hashlib.sha256(raw_dir.encode()).hexdigest()[:16]}"
        whole = TableStore(spark, root)
        starts = whole.find(_STARTS)
        start = 0 if starts is None else starts.count()
        seen = whole.find(f"{start}/{_PARTS}")
        if seen is not None and not seen.join(listed, listed.columns, "left_anti").isEmpty():
            start, seen = start + 1, None
            whole.append(_STARTS, spark.range(1).coalesce(1))
        wh = FreightWarehouse(spark, f"{root}/{start}")
        unseen = listed if seen is None else listed.join(seen, listed.columns, "left_anti")
        unseen = unseen.checkpoint()
        if not unseen.isEmpty():
            refresh_from_tables(wh, raw_feeds(spark, raw_dir) if seen is None else _news(spark, raw_dir, unseen))
            wh.store.append(_PARTS, unseen.coalesce(1))
        _COMPARED[key] = wh, state
    return wh


def fresh_warehouse(spark: SparkSession, name: str) -> FreightWarehouse:
    """An empty warehouse in a new folder, for jobs that must load from scratch."""
    configure(spark)
    return FreightWarehouse(spark, work_root(spark, name))
