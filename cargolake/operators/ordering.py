"""Positions and ranks in a total order without funnelling a group into one task.

A window ``PARTITION BY k ORDER BY ...`` sends every row of a key to one task,
and a window without ``PARTITION BY`` sends the whole table to one task. Here
the rows are range-partitioned and sorted instead, which splits even a single
huge key across many tasks. Each sorted partition's row count (one number per
partition) is turned into an offset, so every row learns its global position.
Ranks within a group are then differences of positions, found through
aggregations that Spark reduces map-side.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargolake.operators.upsert import sent_if_few

POSITION = "_position"


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def global_positions(
    df: DataFrame, order: list[Column], name: str = POSITION, copies: str | None = None
) -> DataFrame:
    """``df`` with a 1-based position in the total order ``order``.

    With ``copies``, a column of counts, a row stands for that many rows and gets
    the position of the last. Equal rows can be counted first that way, as a sort
    cannot spread them over several tasks.

    The sorted rows are checkpointed to the shared checkpoint folder, so the
    partition layout the offsets refer to is fixed and the lineage is cut.
    """
    spark = df.sparkSession
    staged = (
        df.orderBy(*order)
        .select(
            "*",
            F.spark_partition_id().alias("_pid"),
            F.monotonically_increasing_id().alias("_mono"),
        )
        .checkpoint(eager=True)
    )
    size = F.count(F.lit(1)) if copies is None else F.sum(copies)
    counts = sorted((r["_pid"], r["n"]) for r in staged.groupBy("_pid").agg(size.alias("n")).collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    # One row per partition: the size of this table is bounded by the partition count.
    offset_table = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _offset long")
    if copies is None:
        local = F.col("_mono") - F.shiftleft(F.col("_pid").cast("long"), 33) + 1
    else:
        # One window per sorted partition, which one task has held before.
        local = F.sum(copies).over(Window.partitionBy("_pid").orderBy("_mono"))
    return (
        staged.withColumn(name, local)
        .join(F.broadcast(offset_table), "_pid")
        .withColumn(name, F.col("_offset") + F.col(name))
        .drop("_pid", "_mono", "_offset")
    )


def rank_in_groups(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    row_number: str | None = "row_number",
    group_size: str | None = None,
    rank: tuple[str, list[str]] | None = None,
) -> DataFrame:
    """Row numbers (and optionally ranks with ties) within groups, skew-safe.

    ``row_number``: 1 + rows of the group before this one in ``order``.
    ``group_size``: rows in the group.
    ``rank``: ``(name, tie_columns)``; 1 + rows of the group that sort strictly
    before this row's tie values.
    Groups compare null-safely, so NULL keys form one group.
    """
    pos = global_positions(df, [F.col(g).asc() for g in groups] + order)
    starts = pos.groupBy(*groups).agg(
        F.min(POSITION).alias("_start"), F.count(F.lit(1)).alias("_size")
    )
    out = pos.join(starts, _null_safe_on(pos, starts, groups), "inner").select(
        pos["*"], starts["_start"], starts["_size"]
    )
    if rank is not None:
        rank_name, ties = rank
        keys = groups + ties
        firsts = out.groupBy(*keys).agg(F.min(POSITION).alias("_tie_start"))
        out = out.join(firsts, _null_safe_on(out, firsts, keys), "inner").select(
            out["*"], firsts["_tie_start"]
        )
        out = out.withColumn(rank_name, (F.col("_tie_start") - F.col("_start") + 1).cast("int"))
        out = out.drop("_tie_start")
    if row_number:
        out = out.withColumn(row_number, (F.col(POSITION) - F.col("_start") + 1).cast("int"))
    if group_size:
        out = out.withColumn(group_size, F.col("_size"))
    return out.drop("_start", "_size")


def previous_in_order(
    df: DataFrame, groups: list[str], order: list[Column], carry: list[str]
) -> DataFrame:
    """Each row with the ``carry`` columns of the row before it in the same group.

    The predecessor is found by joining position ``p`` to ``p - 1``, a join on a
    unique key that cannot skew. The first row of a group gets NULLs.
    """
    pos = global_positions(df, [F.col(g).asc() for g in groups] + order)
    prev = pos.select(
        *[F.col(g).alias(f"_prev_{g}") for g in groups],
        *[F.col(c).alias(f"prev_{c}") for c in carry],
        (F.col(POSITION) + 1).alias("_next_position"),
    )
    joined = pos.join(prev, pos[POSITION] == prev["_next_position"], "left")
    same_group = reduce(
        lambda a, b: a & b, [F.col(g).eqNullSafe(F.col(f"_prev_{g}")) for g in groups]
    )
    return joined.select(
        *[pos[c] for c in df.columns],
        *[F.when(same_group, F.col(f"prev_{c}")).alias(f"prev_{c}") for c in carry],
    )


def counted_positions(df: DataFrame, groups: list[str], value: str, ascending: bool = True) -> DataFrame:
    """One row per group and distinct value: its first and last rank in the group, and the group's size.

    Adds ``first_rank``, ``last_rank`` and ``group_size``. NULL group keys are values.
    """
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_n"))
    by_value = F.col(value).asc() if ascending else F.col(value).desc()
    pos = global_positions(counts, [*[F.col(g).asc() for g in groups], by_value], copies="_n")
    spans = pos.groupBy(*groups).agg(
        F.min(F.col(POSITION) - F.col("_n")).alias("_before"), F.sum("_n").alias("group_size")
    )
    spans = sent_if_few(spans.checkpoint())
    last = F.col(POSITION) - F.col("_before")
    same_group = reduce(lambda a, b: a & b, [F.col(f"p.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups])
    return (
        pos.alias("p")
        .join(spans.alias("s"), same_group)
        .select(
            *[F.col(f"p.{c}").alias(c) for c in [*groups, value]],
            (last - F.col("_n") + 1).alias("first_rank"),
            last.alias("last_rank"),
            "group_size",
        )
    )


def values_at_ranks(
    df: DataFrame, groups: list[str], value: str, ranks: dict[str, Callable[[Column], Column]]
) -> DataFrame:
    """Per group, the values at some ranks (from 1, ascending), each worked out from the group's size.

    Equal values are counted first, so neither a large group nor a very common
    value gathers in one task.
    """
    counted = counted_positions(df, groups, value)

    def at(rank: Column) -> Column:
        return F.max(F.when(rank.between(F.col("first_rank"), F.col("last_rank")), F.col(value)))

    return counted.groupBy(*groups).agg(*[at(rank(F.col("group_size"))).alias(name) for name, rank in ranks.items()])
