"""Column-name operators for wide export tables read with a header.

Packed headers look like ``<code> - <measure> - <unit>`` (national series)
or ``<code> - <measure> - <city> - <unit>`` (city series). All renames are
done in one ``toDF`` projection; names are metadata, so no rows are read.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from serieslake.functions.text import slug_text
from serieslake.lake import quote_ident

HEADER_SEP = " - "
_CODED = re.compile(r"^\d+$")


def _segments(name: str) -> list[str]:
    return name.split(HEADER_SEP)


def _checked(df: DataFrame, names: Sequence[str]) -> DataFrame:
    if any(not n for n in names):
        raise ValueError(f"empty column name among {list(names)}")
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide: {list(names)}")
    return df.toDF(*names)


def measure_name(name: str) -> str:
    """The text between the first and last separator of a coded header."""
    segs = _segments(name)
    if len(segs) >= 3 and _CODED.match(segs[0]):
        return HEADER_SEP.join(segs[1:-1])
    return name


def header_measure(df: DataFrame) -> DataFrame:
    """Rename coded ``<code> - <measure> - <unit>`` columns to the measure."""
    return _checked(df, [measure_name(c) for c in df.columns])


def header_slugify(df: DataFrame) -> DataFrame:
    """Make every column name lower-case ASCII snake case (``Data`` -> ``data``)."""
    return _checked(df, [slug_text(c) or "" for c in df.columns])


def entity_name(name: str, marker: str = "UF_") -> str:
    """``<marker><city>`` for a coded city header; other names unchanged."""
    segs = _segments(name)
    if len(segs) >= 4 and _CODED.match(segs[0]):
        return marker + segs[-2]
    return name


def header_entity(df: DataFrame, marker: str = "UF_") -> DataFrame:
    """Rename coded city-series columns to ``<marker><city>``, keeping accents."""
    return _checked(df, [entity_name(c, marker) for c in df.columns])


def select_by_prefix(df: DataFrame, prefix: str, keep: Sequence[str] = ()) -> DataFrame:
    """The ``keep`` columns and every column whose name starts with ``prefix``."""
    picked = [c for c in df.columns if c.startswith(prefix) and c not in keep]
    return df.select(*[quote_ident(c) for c in (*keep, *picked)])


def value_columns(df: DataFrame, prefix: str) -> list[str]:
    """Names of the columns that start with ``prefix``, in schema order."""
    return [c for c in df.columns if c.startswith(prefix)]


def rename_drop_columns(
    df: DataFrame, rename: Mapping[str, str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Rename some columns and drop others, by their old names.

    Names match in any case; names that the table lacks are passed over.
    """
    return df.drop(*drop).withColumnsRenamed(dict(rename or {}))
