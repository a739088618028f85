"""Multi-layout shipment dates.

The feed writes dates in seven layouts. A text is read by the first layout, in
the order below, that matches it whole and gives a valid calendar date. The
order settles ambiguous texts: ``03-04-2024`` is read as month-day (4 March)
because ``MM-dd-yyyy`` comes before ``dd-MM-yyyy``. Each layout is guarded by a
pattern so that unpadded months and days, two-digit years and time suffixes
match nothing, and the strict parser rejects impossible days such as 30 February.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts, in precedence order, each with the shape it must match whole.
DATE_LAYOUTS: list[tuple[str, str]] = [
    ("yyyy-MM-dd", r"[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    ("dd/MM/yyyy", r"[0-9]{2}/[0-9]{2}/[0-9]{4}"),
    ("d-MMM-yyyy", r"[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}"),
    ("MM-dd-yyyy", r"[0-9]{2}-[0-9]{2}-[0-9]{4}"),
    ("dd-MM-yyyy", r"[0-9]{2}-[0-9]{2}-[0-9]{4}"),
    ("yyyy/MM/dd", r"[0-9]{4}/[0-9]{2}/[0-9]{2}"),
    ("yyyyMMdd", r"[0-9]{8}"),
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _candidates(c: Column | str) -> list[tuple[str, Column]]:
    text = F.trim(_col(c))
    return [
        (layout, F.when(text.rlike(f"^{shape}$"), F.try_to_timestamp(text, F.lit(layout))))
        for layout, shape in DATE_LAYOUTS
    ]


def parse_date(c: Column | str) -> Column:
    """Midnight UTC of the date the first matching layout gives, else NULL."""
    return F.coalesce(*[parsed for _, parsed in _candidates(c)])


def date_layout(c: Column | str) -> Column:
    """The layout string that reads the text, else NULL."""
    return F.coalesce(
        *[F.when(parsed.isNotNull(), F.lit(layout)) for layout, parsed in _candidates(c)]
    )
