"""Quote typing, cleaning, de-duplication and price panels against SQL."""

from __future__ import annotations

from importlib import resources

import pytest

from serieslake.plans import quotes as Q
from serieslake.plans import quotes_sql as S
from tests.compare import assert_same_rows


def wage_sql() -> str:
    return resources.files("serieslake.plans").joinpath("trusted_wage.sql").read_text(encoding="utf-8")


@pytest.mark.parametrize(
    "run,sql",
    [
        (Q.run_quote_price_parse, S.QUOTE_PRICE_PARSE_SQL),
        (Q.run_quote_period_parse, S.QUOTE_PERIOD_PARSE_SQL),
        (Q.run_quote_clean, S.QUOTE_CLEAN_SQL),
        (Q.run_quote_dedup_latest, S.QUOTE_DEDUP_LATEST_SQL),
        (Q.run_city_item_month_price, S.CITY_ITEM_MONTH_PRICE_SQL),
        (Q.run_city_item_month_median, S.CITY_ITEM_MONTH_MEDIAN_SQL),
        (Q.run_city_basket_cost, S.CITY_BASKET_COST_SQL),
        (Q.run_city_basket_fill, S.CITY_BASKET_FILL_SQL),
        (Q.run_city_month_item_wide, S.CITY_MONTH_ITEM_WIDE_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_quote_query_matches_sql(spark, sf_dir, run, sql):
    assert assert_same_rows(run(spark, sf_dir), sql, sf_dir) > 0


def test_city_power_matches_sql(spark, sf_dir):
    assert_same_rows(Q.run_city_power_from_quotes(spark, sf_dir), S.city_power_sql(wage_sql()), sf_dir)


def test_dedup_is_idempotent(spark, sf_dir):
    q = Q.QuoteInputs(spark, sf_dir)
    once = q.latest()
    twice = Q.latest_quotes(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_quarantine_takes_every_invalid_row(spark, sf_dir):
    q = Q.QuoteInputs(spark, sf_dir)
    assert q.clean().count() + Q.invalid_quotes(q.quotes, q.items).count() == q.quotes.count()


def test_basket_work_hours_matches_sql(spark, sf_dir):
    assert_same_rows(Q.run_basket_work_hours(spark, sf_dir), S.basket_work_hours_sql(wage_sql()), sf_dir)
