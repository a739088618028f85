"""A folder of named Parquet tables, written with Spark's own table writer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Removes the shuffle files of a query from all executors once the query has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Tables written in this context leave no shuffle files behind.

    Otherwise these stay on disk until the driver happens to collect its garbage,
    and those of all steps of a job pile up.
    """
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)


class TableStore:
    """Reads and writes the tables of one folder. One writer per table is assumed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def find(self, name: str) -> DataFrame | None:
        """The table, or None if it does not exist."""
        try:
            return self.spark.read.parquet(self.path(name))
        except AnalysisException:
            return None

    def exists(self, name: str) -> bool:
        return self.find(name) is not None

    def read(self, name: str) -> DataFrame:
        found = self.find(name)
        if found is None:
            raise KeyError(f"table {name!r} does not exist under {self.root}")
        return found

    def overwrite(self, name: str, df: DataFrame, columns_of: DataFrame | None = None) -> None:
        """Replace the table's rows. ``df`` must not read the table itself.

        Columns that only ``columns_of`` has stay in the table, filled with NULL.
        """
        if columns_of is not None:
            gone = [field for field in columns_of.schema if field.name not in df.columns]
            df = df.select("*", *[F.lit(None).cast(field.dataType).alias(field.name) for field in gone])
        with shuffles_removed(df.sparkSession):
            df.write.mode("overwrite").parquet(self.path(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows; the first append creates the table."""
        with shuffles_removed(df.sparkSession):
            df.write.mode("append").parquet(self.path(name))

    def replace_partitions(self, name: str, df: DataFrame, *partition: str) -> None:
        """Replace the partitions that ``df`` has rows of; the files of all others stay as they are.

        ``df`` may read the table, as Spark swaps partitions once all rows are written.
        """
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        with shuffles_removed(df.sparkSession):
            writer.partitionBy(*partition).parquet(self.path(name))
