"""Monthly periods written as ``MM/yyyy``: parsing, month arithmetic, dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serieslake.functions.numbers import strip_outer_space

_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _token_as_int(tokens: Column, i: int) -> Column:
    tok = strip_outer_space(F.get(tokens, i))
    return F.when(tok.rlike(_INTEGER), tok.try_cast("int"))


def period_month(c: Column | str, sep: str = "/") -> Column:
    """First token of the period as an integer month; NULL if not an integer.

    No range check: ``13/2019`` gives 13.
    """
    return _token_as_int(F.split(_col(c), _quote(sep), -1), 0)


def period_year(c: Column | str, sep: str = "/") -> Column:
    """Second token of the period as an integer year; NULL if missing or junk."""
    return _token_as_int(F.split(_col(c), _quote(sep), -1), 1)


def parse_period(c: Column | str, month: str = "nu_mes", year: str = "nu_ano") -> dict[str, Column]:
    """Both parts of a period, ready for ``withColumns``."""
    return {month: period_month(c), year: period_year(c)}


def month_index(year: Column | str, month: Column | str) -> Column:
    """Months since year 0: consecutive calendar months differ by one. NULL for an invalid month."""
    return F.when(_col(month).between(1, 12), _col(year).cast("bigint") * 12 + _col(month).cast("int") - 1)


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last calendar day of (year, month); NULL for an invalid month."""
    y, m = _col(year), _col(month)
    valid = m.between(1, 12) & y.between(1, 9999)
    return F.when(valid, F.last_day(F.make_date(y, m, F.lit(1))))


def _quote(sep: str) -> str:
    import re

    return re.escape(sep)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def utc_month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
