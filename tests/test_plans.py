"""Physical plans: the shapes the jobs rely on to scale."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from serieslake.lake import Lake
from serieslake.plans import city_reports, landing_jobs as L
from serieslake.plans.quotes import QuoteInputs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_trusted_basket_is_jvm_only_and_linear(spark, small_dir):
    text = plan(L.trusted_basket(L.raw_basket(L.landing_lines(spark, small_dir))))
    assert "EvalPython" not in text and "ArrowEvalPython" not in text
    assert "unboundedfollowing" not in text.replace(" ", "").lower()


def test_quote_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(QuoteInputs(spark, small_dir).cell_prices())
    schemas = [ln for ln in text.splitlines() if ln.startswith("ReadSchema") and "price" in ln]
    assert schemas and all("note" not in s and "collected_at" not in s for s in schemas)


def test_year_filter_prunes_partitions(spark, small_dir):
    lake = Lake.fresh(spark).create_zones()
    table = L.write_trusted_wage(lake, L.trusted_wage(L.raw_wage(L.landing_lines(spark, small_dir))))
    text = plan(table.where(F.col("nu_ano") == 2020))
    assert "PartitionFilters: [isnotnull(nu_ano" in text and "(nu_ano#" in text


def test_top_k_limits_before_the_shuffle(spark, small_dir):
    text = plan(city_reports.top_cities_power_month(QuoteInputs(spark, small_dir).power()))
    assert "WindowGroupLimit" in text and "Partial" in text
