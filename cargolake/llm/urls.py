"""Parts and canonical form of web addresses, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What stands between the host and the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical_url(url: Column) -> Column:
    """One text for all addresses that name the same page.

    Scheme, ``www.``, fragment and a final slash are dropped, and so are the
    parameters that only track where a visitor came from. The other parameters
    are sorted. Null, or without a ``://``: null.
    """
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(r"^(utm_[^=]*|fbclid|gclid)(=|$)"))
    parameters = F.when(query == "", F.lit("")).otherwise(F.array_join(F.array_sort(kept), "&"))
    page = F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), "/+$", ""))
    full = F.when(parameters == "", page).otherwise(F.concat(page, F.lit("?"), parameters))
    return F.when(F.contains(url, F.lit("://")), full)
