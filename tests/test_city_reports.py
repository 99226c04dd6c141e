"""City rankings, seasonality and basket shares against SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from serieslake.plans import city_reports as C
from serieslake.plans import quotes_sql as S
from tests.compare import assert_same_rows


def wage_sql() -> str:
    return resources.files("serieslake.plans").joinpath("trusted_wage.sql").read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "run,sql",
    [
        (C.run_state_month_basket, S.STATE_MONTH_BASKET_SQL),
        (C.run_item_seasonality, S.ITEM_SEASONALITY_SQL),
        (C.run_basket_item_shares, S.BASKET_ITEM_SHARES_SQL),
        (C.run_basket_share_shift, S.BASKET_SHARE_SHIFT_SQL),
        (C.run_top_cities_power_month, S.top_cities_power_month_sql(wage_sql())),
        (C.run_power_rank_within_state, S.power_rank_within_state_sql(wage_sql())),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_city_report_matches_sql(spark, sf_dir, run, sql):
    assert assert_same_rows(run(spark, sf_dir), sql, sf_dir) > 0


def test_shares_sum_to_one(spark, sf_dir):
    from pyspark.sql import functions as F

    sums = C.run_basket_item_shares(spark, sf_dir).groupBy("city_id", "nu_ano", "nu_mes").agg(F.sum("share").alias("s"))
    assert sums.where(F.abs(F.col("s") - 1) > 1e-9).count() == 0
