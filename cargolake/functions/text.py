"""Text standardisation: codes, names and closed value domains."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "UNKNOWN"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces; tabs and other blanks stay."""
    return F.trim(_col(c))


def normalize_code(c: Column | str) -> Column:
    """Ids, codes and countries: trimmed and upper-cased (full Unicode mapping)."""
    return F.upper(F.trim(_col(c)))


def normalize_name(c: Column | str) -> Column:
    """Names and cities: trimmed, lower-cased, first letter of each space-separated word upper-cased.

    ``o'NEIL smith-JONES`` becomes ``O'neil Smith-jones``: only spaces split words.
    """
    return F.initcap(F.trim(_col(c)))


def restrict_domain(c: Column | str, allowed: Sequence[str], default: str = UNKNOWN) -> Column:
    """Keep a value only when it is one of ``allowed``; anything else, NULL included, becomes ``default``."""
    c = _col(c)
    return F.when(c.isin(list(allowed)), c).otherwise(F.lit(default))
