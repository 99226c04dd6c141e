"""Joins against lookup tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join a large fact side to a lookup side keyed by ``keys``.

    Adaptive execution broadcasts the lookup side if its measured bytes allow,
    and else splits the partitions of hot keys. The national wage, one row per
    calendar month, comes with a broadcast hint.
    """
    return big.join(small, list(keys), how)
