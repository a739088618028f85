"""Exact money aggregates.

Costs are stored as doubles but summed as ``decimal(38,6)``, so totals do not
depend on partitioning or summation order, and are rounded half-up to cents.
Averages are rounded with integer arithmetic on micro-dollars, which is exact
for any group size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,6)"
# Amounts from here on do not fit MONEY. They are feed errors, and must not stop a report.
TOO_LARGE = 1e32
# MONEY holds the total of 10^12 amounts below this one.
_ROUGH_FROM = 1e20


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_money(c: Column | str) -> Column:
    """A double amount as an exact decimal; NULL from 1E32 on, which no decimal of this type holds."""
    return _col(c).try_cast(MONEY)


def round_money(exact_total: Column) -> Column:
    """A decimal total rounded half-up to 2 places, as a double."""
    return F.round(exact_total, 2).cast("double")


def _unless_too_large(exact: Column, c: Column | str, plain: Column) -> Column:
    """``exact``, or the double ``plain`` for a group with an amount or a total that no decimal holds."""
    return F.when(F.max(_col(c)) < TOO_LARGE, F.coalesce(exact, F.round(plain, 2))).otherwise(F.round(plain, 2))


def money_total(c: Column | str) -> Column:
    """Aggregate: exact sum of a cost column, not rounded, as a double."""
    exact = F.try_sum(exact_money(c)).cast("double")
    return F.when(F.max(_col(c)) < TOO_LARGE, F.coalesce(exact, F.sum(_col(c)))).otherwise(F.sum(_col(c)))


def money_sum(c: Column | str) -> Column:
    """Aggregate: exact sum of a cost column, rounded half-up to 2 places."""
    return _unless_too_large(round_money(F.try_sum(exact_money(c))), c, F.sum(_col(c)))


def rounded_ratio(exact_total: Column, n: Column) -> Column:
    """``exact_total / n`` rounded half-up to 2 places, for a non-negative total and positive n."""
    micros = F.try_multiply(exact_total, F.lit(1_000_000)).cast("decimal(38,0)")
    n = n.cast("decimal(38,0)")
    cents = F.floor((micros + n * F.lit(5000)) / (n * F.lit(10000)))
    return F.when(n > 0, cents.cast("double") / F.lit(100.0))


def percentage(part: Column, whole: Column) -> Column:
    """``part`` in percent of ``whole`` (decimals), rounded half-up once to 2 places; NULL if ``whole`` is 0.

    Integral division keeps it exact, as a decimal quotient would be rounded
    before. Figures too large for it have no exact cents and are divided as doubles.
    """
    size, part_size = F.abs(whole), F.abs(part)
    hundredths = F.call_function("div", part_size * 20000 + size, size * 2)
    sign = F.when((part < 0) == (whole < 0), 1).otherwise(-1)
    rough, rough_whole = part.cast("double"), whole.cast("double")
    exact = (F.abs(rough) < 1e12 * F.abs(rough_whole)) & (F.abs(rough) < 1e26) & (F.abs(rough_whole) < 1e26)
    return F.when(
        whole != 0,
        F.when(exact, (sign * hundredths).cast("double") / 100.0).otherwise(F.round(100 * rough / rough_whole, 2)),
    )


def money_avg(c: Column | str) -> Column:
    """Aggregate: exact sum of a non-negative cost over the row count, rounded half-up to 2 places."""
    rows = F.count(F.lit(1))
    return _unless_too_large(rounded_ratio(F.try_sum(exact_money(c)), rows), c, F.sum(_col(c)) / rows)


def exact_and_rough(c: Column | str) -> tuple[Column, Column]:
    """An amount as a decimal and a double of which one is 0, so that sums and differences of either stay in range.

    Only amounts from 1E20 on, which are feed errors, are taken as doubles.
    """
    c = _col(c)
    rough = F.abs(c) >= _ROUGH_FROM
    return F.when(rough, F.lit(0)).otherwise(c).cast(MONEY), F.when(rough, c).otherwise(F.lit(0.0))


def joined_money(exact: Column, rough: Column, places: int | None = 2) -> Column:
    """A total of decimals and one of doubles as one double, rounded half away from zero unless ``places`` is None."""
    rounded = exact if places is None else F.round(exact, places)
    return F.when(rough == 0, rounded.cast("double")).otherwise(exact.cast("double") + rough)


def money_parts(c: Column | str) -> Column:
    """Aggregate: the sum of a cost column as a struct that :func:`merged_money` can add to others."""
    return F.struct(
        F.try_sum(exact_money(c)).alias("exact"), F.sum(_col(c)).alias("rough"), F.max(_col(c)).alias("largest")
    )


def merged_money(parts: str) -> Column:
    """Aggregate: the total of several :func:`money_parts`, rounded half-up to 2 places."""
    exact, rough = F.col(f"{parts}.exact"), F.round(F.sum(f"{parts}.rough"), 2)
    whole = (F.max(f"{parts}.largest") < TOO_LARGE) & (F.count(exact) == F.count(F.lit(1)))
    return F.when(whole, F.coalesce(round_money(F.try_sum(exact)), rough)).otherwise(rough)
