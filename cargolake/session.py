"""Session settings every job relies on, and the shared folder jobs write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Runtime SQL settings the cleaning rules depend on. Calendar days and months
# are UTC; the date layouts must be parsed by the strict (non-legacy) parser,
# which returns NULL for a text that does not fit instead of failing.
_RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Defaults applied only where the session sets nothing itself. Streaming state
# (one entry per shipment id for first-seen detection) outgrows executor memory
# at scale, so it is kept in RocksDB rather than in the in-memory provider.
_DEFAULT_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A task writes the partitions of a table side by side instead of sorting its rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "64",
    # Stored shipments take about a fifth less space than with Spark's own default.
    "spark.sql.parquet.compression.codec": "zstd",
}


# Spark's file streams skip files much older than the newest one. Landed files
# count however old they are, so the limit lies before any file's time.
ANY_AGE = "100000d"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs need to an existing session."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running cargolake jobs."
        )
    return root.rstrip("/")


def work_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/cargolake/{name}-{uuid.uuid4().hex[:12]}"
