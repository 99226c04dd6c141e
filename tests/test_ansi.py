"""Junk input gives NULL, not an error, whether ANSI mode is on or off."""

from __future__ import annotations

import pytest


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_junk_cells_read_as_null(spark, ansi):
    # Made-up cells covering the junk the parsers must absorb.
    from pyspark.sql import functions as F

    from serieslake.functions.numbers import parse_locale_number, round_half_even, safe_ratio
    from serieslake.functions.periods import month_end, period_month, period_year

    df = spark.createDataFrame(
        [("1.234,56 ", "07/2019"), ("-", "13/2019"), ("n/d", "2019-07"), ("R$ 12,50", " 7/2019"), ("12.50", None), ("", "1.5/2020")],
        "price string, period string",
    )
    rows = df.select(
        parse_locale_number("price").alias("v"),
        period_month("period").alias("m"),
        period_year("period").alias("y"),
        month_end(period_year("period"), period_month("period")).alias("d"),
        round_half_even(safe_ratio(F.lit(1.0), F.lit(0.0))).alias("r"),
    ).collect()
    assert [r.v for r in rows] == [1234.56, None, None, None, 1250.0, None]
    assert [r.m for r in rows] == [7, 13, None, 7, None, None]
    assert [r.y for r in rows] == [2019, 2019, None, 2019, None, 2020]
    assert rows[1].d is None and rows[0].d.day == 31
    assert all(r.r is None for r in rows)
