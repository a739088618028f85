"""What the operators share: tables staged in the shared folder, and bounded Arrow batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargolake.session import work_root

# Texts differ in length by four orders of magnitude, so the batches handed to
# Python are bounded by bytes, not only by rows.
_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(spark: SparkSession) -> None:
    """Keep Arrow batches to 1,000 rows or 16 MiB, unless the session already asks for fewer rows."""
    if int(spark.conf.get(_BATCH_ROWS, "10000")) > 1000:
        spark.conf.set(_BATCH_ROWS, "1000")
    spark.conf.set(_BATCH_BYTES, str(16 << 20))


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh table in the shared checkpoint folder and read back.

    This cuts the lineage: a lost executor costs only its running tasks, and a
    table used twice is computed once.
    """
    path = work_root(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_columns(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Only the named columns of one table of a folder, so extra ones can clash with nothing."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)
