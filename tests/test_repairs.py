"""Hand-written cases: weakly linked cities, long histories, table folders, odd headers."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.operators.twoway import fit_two_way
from serieslake.plans import models as M
from serieslake.plans.landing_checks import series_header_parse
from serieslake.plans.quote_reports import outlet_churn_report
from serieslake.plans.shop_prices import repaired_quotes
from serieslake.sources.tables import PRICE_QUOTES_SCHEMA, read_table
from serieslake.streaming.common import table_stream


def test_cities_linked_in_a_chain(spark):
    n, rng = 80, np.random.default_rng(3)
    rows = [(i + side, i, float(rng.normal())) for i in range(n - 1) for side in (0, 1)]
    design = np.zeros((len(rows), 2 * n - 1))
    for k, (unit, cell, _) in enumerate(rows):
        design[k, unit] = design[k, n + cell] = 1
    want = np.linalg.lstsq(design, np.array([row[2] for row in rows]), rcond=None)[0][:n]
    found = fit_two_way(spark.createDataFrame(rows, "unit int, cell int, y double").coalesce(1), "unit", ["cell"], "y")
    got = {row.unit: row.a for row in found.units.collect()}
    assert np.allclose([got[i] for i in range(n)], want - want.mean(), atol=1e-8)


def test_old_months_count_in_the_forecast(spark):
    def december(first: float) -> float:
        rows = [("s", 2000 + i // 12, i % 12 + 1, first if i < 12 else 100.0) for i in range(120)] + [("one", 2001, 5, 7.0)]
        found = M.forecast_series(spark.createDataFrame(rows, "cd_serie string, nu_ano int, nu_mes int, vl_cesta double")).collect()
        assert all(abs(row.vl_forecast - 7) < 1e-9 for row in found if row.cd_serie == "one")
        return next(row.vl_forecast for row in found if (row.cd_serie, row.nu_mes) == ("s", 12))

    assert abs(december(100.0) - 100) < 1e-6
    assert abs(december(50.0) - 100) > 0.1


def test_stream_reads_a_file_and_a_folder(spark, small_dir, tmp_path):
    quotes = read_table(spark, small_dir, "price_quotes")
    quotes.repartition(3).write.parquet(str(tmp_path / "price_quotes.parquet"))
    for i, root in enumerate([small_dir, str(tmp_path)]):
        stream = table_stream(spark, root, "price_quotes", PRICE_QUOTES_SCHEMA)
        name = f"table_stream_{i}"
        stream.writeStream.format("memory").queryName(name).trigger(availableNow=True).start().awaitTermination()
        assert spark.table(name).count() == quotes.count()


def test_headers_without_parts_and_invalid_months(spark):
    lines = spark.createDataFrame([("landing/x.csv", 1, "Data;obs;;1 - a - b", None)], "file_path string, line_no int, line string, landed_at timestamp")
    found = {row.series_header: (row.code, row.measure, row.unit) for row in series_header_parse(lines).collect()}
    assert found == {"obs": (None, None, None), "": (None, None, None), "1 - a - b": (1, "a", "b")}
    months = spark.createDataFrame([(2019, 13), (2019, 1), (999_999_999, 1)], "y int, m int").select(month_index("y", "m")).collect()
    assert [row[0] for row in months] == [None, 24228, 11_999_999_988]


def test_no_shop_leaves_after_the_last_month(spark):
    clean = spark.createDataFrame([(1, 1, 2020, 1), (1, 2, 2020, 1), (1, 1, 2020, 2)], "city_id int, outlet_id int, nu_ano int, nu_mes int")
    found = outlet_churn_report(clean).orderBy("nu_mes").select("nu_mes", "n_outlets", "n_joined", "n_left").collect()
    assert [tuple(row) for row in found] == [(1, 2, 2, 0), (2, 1, 0, 1)]
    assert clean.where(F.col("nu_mes") > 2).count() == 0


def test_only_quotes_in_the_usual_format_are_passed_over(spark):
    """Made-up periods and prices next to the usual format."""
    moment = dt.datetime(2021, 3, 5, tzinfo=dt.timezone.utc)
    texts = [("03/2021", "1.234,50"), ("3/2021", "12,50"), ("13/2021", "12,50"), ("00/2021", "12,50"), ("03/2021", "12.50"), ("03/2021", "R$ 12,50"), (" 03/2021", "12,50"), (None, "12,50")]
    rows = [(i, 1, 1, 1, period, price, moment, moment, None) for i, (period, price) in enumerate(texts)]
    repaired = repaired_quotes(spark.createDataFrame(rows, PRICE_QUOTES_SCHEMA), spark.createDataFrame([(1,)], "item_code int"))
    found = {r.quote_id: (r.nu_mes, r.nu_ano, r.price_value, r.period_fixed, r.price_fixed) for r in repaired.collect()}
    month_fixed, price_fixed = (3, 2021, 12.5, True, False), (3, 2021, 12.5, False, True)
    assert found == {2: month_fixed, 3: month_fixed, 4: price_fixed, 5: price_fixed, 7: month_fixed}
