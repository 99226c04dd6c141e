"""Column expressions: locale numbers, periods, rounding and text folding."""

from serieslake.functions.numbers import (
    format_locale_number,
    parse_locale_number,
    round_half_even,
    safe_ratio,
)
from serieslake.functions.periods import (
    month_end,
    month_index,
    parse_period,
    period_month,
    period_year,
)
from serieslake.functions.text import fold_name, slug_name, strip_prefix

__all__ = [
    "format_locale_number",
    "parse_locale_number",
    "round_half_even",
    "safe_ratio",
    "month_end",
    "month_index",
    "parse_period",
    "period_month",
    "period_year",
    "fold_name",
    "slug_name",
    "strip_prefix",
]
