"""Type-1 upserts expressed as joins and unions.

Plain Parquet has no row-level update, so an upsert produces the table's next
content: target rows whose key is not in the source, plus every source row.
Keys match null-safely, so a NULL key replaces the NULL key row instead of
being inserted again on every run. The source's key set is de-duplicated
(map-side) before the join, so a key repeated many times in the source is
one row on the join's build side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


# Up to so many rows a join sends a table to every task.
FEW_ROWS = 2_000_000


def sent_if_few(rows: DataFrame) -> DataFrame:
    """``rows`` for the small side of a join, sent to every task unless they are very many.

    They are counted, since Spark's estimate for computed or stored rows is often far too
    high, and the large side would be shuffled for nothing.
    """
    return F.broadcast(rows) if rows.count() <= FEW_ROWS else rows


def _key_match(keys: list[str]) -> Column:
    return reduce(
        lambda a, b: a & b, [F.col(f"_t.{k}").eqNullSafe(F.col(f"_s.{k}")) for k in keys]
    )


def untouched(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key does not occur in ``source``."""
    return (
        target.alias("_t")
        .join(source.select(*keys).distinct().alias("_s"), _key_match(keys), "left_anti")
        .select(*[F.col(f"_t.{c}").alias(c) for c in target.columns])
    )


def touched(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key occurs in ``source`` (the rows an upsert replaces)."""
    return (
        target.alias("_t")
        .join(source.select(*keys).distinct().alias("_s"), _key_match(keys), "left_semi")
        .select(*[F.col(f"_t.{c}").alias(c) for c in target.columns])
    )


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Source rows replace matching target rows whole; new keys are inserted; nothing is deleted.

    ``source`` must hold at most one row per key.
    """
    return untouched(target, source, keys).unionByName(source, allowMissingColumns=True)
