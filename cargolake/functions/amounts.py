"""Numeric text: freight costs and product weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with optional fraction, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NAN_TEXT = r"(?i)^[+-]?nan\z"
POS_INF_TEXT = r"(?i)^\+?infinity\z"
NEG_INF_TEXT = r"(?i)^-infinity\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount(c: Column | str) -> Column:
    """The value of a numeric text after trimming U+0020 spaces, else NULL.

    Decimal numbers with sign, fraction and exponent are read (``1.2E3`` is 1200);
    ``NaN`` and ``Infinity`` with an optional sign, in any case, give those values.
    Currency signs, thousands separators, decimal commas, words and empty text give NULL.
    """
    text = F.trim(_col(c))
    return (
        F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
        .when(text.rlike(NAN_TEXT), F.lit(float("nan")))
        .when(text.rlike(POS_INF_TEXT), F.lit(float("inf")))
        .when(text.rlike(NEG_INF_TEXT), F.lit(float("-inf")))
    )


def positive_or_zero(c: Column | str) -> Column:
    """A finite amount above 0, else 0 (NULL, NaN, infinities, zero and negatives).

    Spark orders NaN above every number, infinity included, so ``c < inf``
    excludes NaN and infinity, and a NULL comparison falls to the default.
    """
    c = _col(c)
    return F.when((c > 0) & (c < F.lit(float("inf"))), c).otherwise(F.lit(0.0))
