"""Locale-formatted numbers, safe division and exact two-decimal rounding.

All functions return Spark Column expressions, so they stay inside
whole-stage code generation and never throw under ANSI mode: junk turns
into NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal literal after separators are normalised: optional sign,
# digits with an optional fraction, or a bare fraction.
_PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_outer_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, CR, LF)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r"))


def parse_locale_number(
    c: Column | str, thousands: str = ".", decimal: str = ","
) -> Column:
    """Parse locale text such as ``1.234,56`` into a double.

    Outer white space is ignored, every thousands separator is deleted and
    the decimal separator becomes ``.``. Grouping is not validated, so with
    ``.`` as thousands separator ``12.50`` reads as 1250. Anything that is
    then not a plain decimal number (empty, ``-``, ``n/d``, currency text,
    exponents) gives NULL.
    """
    s = strip_outer_space(c)
    if thousands:
        s = F.replace(s, F.lit(thousands), F.lit(""))
    if decimal and decimal != ".":
        s = F.replace(s, F.lit(decimal), F.lit("."))
    return F.when(s.rlike(_PLAIN_DECIMAL), s.try_cast("double"))


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; NULL when either side is NULL or den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def round_half_even(c: Column | str, scale: int = 2) -> Column:
    """Round a double to ``scale`` decimals from its exact binary value.

    Ties (only possible for exactly representable values such as 0.125) go
    to even. ``format_number`` rounds this way; its grouping commas are
    removed before reading the text back, so large values stay numbers.
    Non-finite values give NULL.
    """
    x = _col(c).cast("double")
    text = F.replace(F.format_number(x, scale), F.lit(","), F.lit(""))
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), text.try_cast("double"))


def format_locale_number(
    c: Column | str, scale: int = 2, thousands: str = ".", decimal: str = ","
) -> Column:
    """Format a double in the export dialect, e.g. 1234.5 -> ``1.234,50``.

    Rounding is half-even on the exact binary value; NULL stays NULL.
    """
    text = F.format_number(_col(c).cast("double"), scale)
    # format_number writes ',' between groups and '.' before decimals.
    return F.translate(text, ",.", thousands + decimal) if thousands else F.translate(
        F.replace(text, F.lit(","), F.lit("")), ".", decimal
    )
