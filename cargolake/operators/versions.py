"""Record versions: latest-per-key selection, losers for the audit, version ranks.

A raw feed holds several versions of a record, and exact repeats of a line.
Arrival order (load time, file time, file path, line number) decides which
version is newest. ``flag_newest`` ranks the versions of ordinary keys in a window, after
one shuffle. All other selection is written as aggregations: Spark reduces each key map-side before the shuffle, so a key
holding a large share of all rows is cut down to one row per task instead of
being sent whole to a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.operators.upsert import touched, untouched

# Arrival order, most significant first; the highest tuple is the newest version.
ARRIVAL_ORDER = ["ingestion_time", "file_modified", "source_file", "line_no"]
# Rows equal in these columns are exact repeats of one raw line.
ROW_IDENTITY = ["ingestion_time", "source_file", "line_no"]

COPIES = "_copies"
# Repeats of one line above this count are expanded in parallel chunks.
EXPAND_CHUNK = 100_000
# Versions of one key above this count are not sorted in one task.
HEAVY_KEY = 1_000_000
# So many versions are sorted in one task at most, in about 350 MB.
_ROWS_PER_TASK = 500_000
_KEY_GROUPS = 4096


def row_hashes(columns: list[str]) -> list[Column]:
    """``_hash`` and ``_hash2``: 128 bits that are equal for rows with equal values in ``columns``, NULL equal to NULL."""
    # A hash passes over NULLs, so it also takes in which columns are NULL.
    missing = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    return [F.xxhash64(missing, *columns).alias("_hash"), F.xxhash64(*reversed(columns), missing).alias("_hash2")]


def latest_per_key(df: DataFrame, key: str, order: list[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per ``key`` value (NULL as one key): the row with the highest ``order`` tuple."""
    rest = [c for c in df.columns if c != key and c not in order]
    newest = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_newest")
    return (
        df.groupBy(key)
        .agg(newest)
        .select(F.col(key), *[F.col(f"_newest.{c}").alias(c) for c in order + rest])
        .select(*df.columns)
    )


def collapse_copies(df: DataFrame) -> DataFrame:
    """Exact repeats folded into one row with their count in ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def expand_copies(df: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Inverse of :func:`collapse_copies`: each row repeated ``_copies`` times.

    A row with a very large count is first split into chunks that are spread
    over the cluster, so one repeated line never lands whole in one task.
    """
    cols = [c for c in df.columns if c != COPIES]
    n = F.col(COPIES)
    small = df.filter(n <= chunk).select(
        *cols, F.explode(F.array_repeat(F.lit(0), n.cast("int"))).alias("_k")
    )
    big = (
        df.filter(n > chunk)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"({COPIES} - 1) div {chunk}"))))
        .repartition("_chunk", *cols)
        .select(
            *cols,
            F.explode(
                F.array_repeat(F.lit(0), F.least(F.lit(chunk), n - F.col("_chunk") * chunk).cast("int"))
            ).alias("_k"),
        )
    )
    return small.unionByName(big).drop("_k")


def split_versions(
    df: DataFrame,
    key: str,
    order: list[str] = ARRIVAL_ORDER,
    identity: list[str] = ROW_IDENTITY,
    cached: list[DataFrame] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Winners (one newest row per key) and losers (every other row, repeats included).

    Losers are found with an anti-join on the row identity, which is nearly
    unique, so the join does not skew on a hot key. Of several exact repeats of
    the winning line, one wins and the others lose. When ``cached`` is a list,
    the folded versions and the winners are persisted for reuse by both
    results and appended to it, for the caller to unpersist.
    """
    versions = collapse_copies(df)
    if cached is not None:
        versions = versions.persist()
        cached.append(versions)
    winners = latest_per_key(versions, key, order)
    if cached is not None:
        winners = winners.persist()
        cached.append(winners)
    superseded = versions.join(winners.select(*identity), identity, "left_anti")
    repeated_winner = winners.filter(F.col(COPIES) > 1).withColumn(COPIES, F.col(COPIES) - 1)
    losers = expand_copies(superseded.unionByName(repeated_winner))
    return winners.drop(COPIES), losers.select(*df.columns)


def flag_newest(df: DataFrame, key: str, partition: str, partitions: int, heavy: int = HEAVY_KEY) -> DataFrame:
    """Every row of ``df`` with ``is_current``: whether it is the newest version of its ``key`` (NULL as one key).

    The rows are shuffled once. A task gets one ``partition`` (of the numbers below
    ``partitions``, which follow from the key) or an even slice of its keys, so that it
    can sort its rows in memory and writes to one partition only. A key with more than
    ``heavy`` rows goes through ``split_versions``.
    """
    group = F.pmod(F.xxhash64(key), F.lit(_KEY_GROUPS))
    sizes = dict(df.groupBy(group.alias("_group")).agg(F.count(F.lit(1))).collect())
    large = [g for g, n in sizes.items() if n > heavy]
    flagged = []
    if large:
        counts = df.filter(group.isin(large)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
        keys = F.broadcast(counts.filter(F.col("_n") > heavy).select(key).checkpoint())
        winners, losers = split_versions(touched(df, keys, [key]), key)
        flagged = [winners.withColumn("is_current", F.lit(True)), losers.withColumn("is_current", F.lit(False))]
        df = untouched(df, keys, [key])
    cores = df.sparkSession.sparkContext.defaultParallelism
    slices = -(-max(cores, sum(sizes.values()) // _ROWS_PER_TASK) // partitions)
    task = F.col(partition) * slices + F.pmod(F.hash(key), F.lit(slices))
    rest = [c for c in df.columns if c not in (key, partition, *ARRIVAL_ORDER)]
    newest_first = Window.partitionBy("_task", key).orderBy(*[F.col(c).desc() for c in ARRIVAL_ORDER + rest])
    ranked = (
        df.withColumn("_task", task)
        .repartitionById(partitions * slices, F.col("_task"))
        .withColumn("is_current", F.row_number().over(newest_first) == 1)
        .drop("_task")
    )
    return reduce(DataFrame.unionByName, flagged, ranked)
