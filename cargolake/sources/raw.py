"""Reading the raw feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Raw feeds, one Parquet dataset each, named ``<name>.parquet`` in a folder.
SHIPMENT_ROWS = "shipment_rows"
CUSTOMER_ROWS = "customer_rows"
PRODUCT_ROWS = "product_rows"
CARRIER_ROWS = "carrier_rows"
LANDING_FILES = "landing_files"


def balanced(df: DataFrame) -> DataFrame:
    """``df``, spread over as many partitions as the cluster has cores if its own would leave over half of them idle.

    A table stored as a few large row groups is scanned by as many tasks, which
    leaves most cores idle during cleaning and map-side aggregation. Such a
    scan is redistributed round-robin. A table with enough splits (any large
    table) is returned unchanged, as moving all its rows costs more than it gains.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table of a folder of Parquet datasets."""
    return balanced(spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet"))
