"""Basket nowcasts: withheld months, and odd series made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.plans import landing_jobs as L
from serieslake.plans.nowcast import basket_nowcast, run_basket_nowcast
from serieslake.plans.quotes import QuoteInputs

SERIES = "cd_serie long, nu_ano int, nu_mes int, vl_raw double"
QUOTES = "city_id long, item_code int, nu_ano int, nu_mes int, price_value double"
KEY = ["cd_serie", "nu_ano", "nu_mes"]


@pytest.mark.parametrize("folder", ["sf_dir", "small_dir"])
def test_better_than_the_last_value_on_withheld_months(spark, request, folder):
    root = request.getfixturevalue(folder)
    panel = L.basket_panel(L.raw_basket(L.landing_lines(spark, root))).where("vl_raw IS NOT NULL")
    ranked = panel.withColumn("age", F.row_number().over(Window.partitionBy("cd_serie").orderBy(F.desc(month_index("nu_ano", "nu_mes"))))).checkpoint()
    estimates = basket_nowcast(ranked.where("age > 12"), QuoteInputs(spark, root).latest_prices())
    # Months in which no shop reported a price have no estimate.
    withheld = ranked.where("age <= 12").join(estimates, KEY).join(ranked.where("age = 13").select("cd_serie", F.col("vl_raw").alias("last")), "cd_serie")
    errors = withheld.select(F.abs(F.col("vl_estimate") / F.col("vl_raw") - 1).alias("own"), F.abs(F.col("last") / F.col("vl_raw") - 1).alias("repeated")).toPandas()
    assert len(errors) >= 24
    assert errors.own.median() < errors.repeated.median()


def test_follows_collected_prices(spark):
    months = [(2020 + i // 12, i % 12 + 1) for i in range(30)]
    factor = [1.0] * 24 + [1.2] * 6
    quotes = [(city, item, year, month, city * item * factor[i]) for i, (year, month) in enumerate(months) for city in (1, 2) for item in (1, 2) if i != 27]
    series = [(7, year, month, 100.0 if i < 24 else None) for i, (year, month) in enumerate(months)]
    series += [(8, 1999, 5, 50.0), (9, 2020, 1, None), (10, 2022, 6, 5.0)]  # ended early; never published; up to date
    found = {tuple(row)[:3]: row.vl_estimate for row in basket_nowcast(spark.createDataFrame(series, SERIES), spark.createDataFrame(quotes, QUOTES)).collect()}
    assert {key for key in found if key[0] == 7} == {(7, *month) for i, month in enumerate(months) if i > 23 and i != 27}
    assert all(value == pytest.approx(120.0) for key, value in found.items() if key[0] == 7)
    assert (found[8, 2020, 1], found[8, 2022, 1]) == (pytest.approx(50.0), pytest.approx(60.0))
    assert {key[0] for key in found} == {7, 8}


def test_nothing_published_or_collected(spark):
    series, quotes = spark.createDataFrame([(1, 2020, 1, 1.0)], SERIES), spark.createDataFrame([(1, 1, 2020, 2, 1.0)], QUOTES)
    assert basket_nowcast(series.limit(0), quotes).count() == basket_nowcast(series, quotes.limit(0)).count() == 0


def test_whole_tables(spark, small_dir):
    found = run_basket_nowcast(spark, small_dir)
    assert found.columns == [*KEY, "vl_estimate"]
    assert found.where("vl_estimate IS NULL OR vl_estimate <= 0").isEmpty()
