"""Landing text to raw, trusted and refined tables, checked against SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from serieslake.plans import landing_jobs as L
from serieslake.sources.tables import read_table
from tests.compare import assert_same_rows


def sql(name: str) -> str:
    return resources.files("serieslake.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def test_unfilled_panel_matches_sql(spark, sf_dir):
    raw = L.raw_basket(read_table(spark, sf_dir, "landing_lines"))
    assert_same_rows(L.basket_panel(raw), sql("basket_panel"), sf_dir)
