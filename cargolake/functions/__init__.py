"""Column expressions used by the cleaning rules and the money aggregates."""

from cargolake.functions.amounts import parse_amount, positive_or_zero
from cargolake.functions.dates import DATE_LAYOUTS, date_layout, parse_date
from cargolake.functions.money import exact_money, money_avg, money_sum, round_money
from cargolake.functions.text import normalize_code, normalize_name, restrict_domain, trim_spaces

__all__ = [
    "DATE_LAYOUTS",
    "date_layout",
    "exact_money",
    "money_avg",
    "money_sum",
    "normalize_code",
    "normalize_name",
    "parse_amount",
    "parse_date",
    "positive_or_zero",
    "restrict_domain",
    "round_money",
    "trim_spaces",
]
