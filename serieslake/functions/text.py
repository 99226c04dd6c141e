"""Text folding for names and headers.

Spark has no Unicode normalisation function, so the two foldings that need
it run as vectorised pandas UDFs. They only ever see small, distinct sets of
names (series headers, city names), never the quote stream.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def fold_name_text(s: str | None) -> str | None:
    """NFC, case-folded, outer white space removed, inner runs made one space."""
    if s is None:
        return None
    return " ".join(unicodedata.normalize("NFC", s).casefold().split())


def slug_text(s: str | None) -> str | None:
    """Accents removed (NFKD, marks dropped), lower case, runs of other
    characters turned into one ``_``, no ``_`` at either end."""
    if s is None:
        return None
    plain = "".join(
        ch for ch in unicodedata.normalize("NFKD", s) if not unicodedata.combining(ch)
    )
    return _NON_ALNUM.sub("_", plain.lower()).strip("_")


@F.pandas_udf(StringType())
def _fold_name_udf(s: pd.Series) -> pd.Series:
    return s.map(fold_name_text, na_action="ignore")


@F.pandas_udf(StringType())
def _slug_udf(s: pd.Series) -> pd.Series:
    return s.map(slug_text, na_action="ignore")


def fold_name(c: Column | str) -> Column:
    """Normal form for matching names across case, spacing and Unicode form."""
    return _fold_name_udf(F.col(c) if isinstance(c, str) else c)


def slug_name(c: Column | str) -> Column:
    """Lower-case ASCII snake-case identifier for a header text."""
    return _slug_udf(F.col(c) if isinstance(c, str) else c)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove a literal marker from the start of a label only."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, "^" + re.escape(prefix), "")
