"""Wide export tables: header operators, the original unit-test cases and
the CSV folder reader."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.testing import assertDataFrameEqual

from serieslake.operators.headers import header_entity, header_measure, header_slugify, select_by_prefix
from serieslake.plans.landing_jobs import purchasing_power
from serieslake.plans.wide import panel_from_wide, series_from_wide


def test_wage_case(spark):
    df = spark.createDataFrame(
        [("10/2023", "1.320,00"), ("11/2023", "1.320,00"), ("12/2023", "1.320,00"), ("Fonte", "MTb")],
        ["Data", "1619 - Salário mínimo - u.m.c."],
    )
    want = spark.createDataFrame(
        [(1320.0, 10, 2023), (1320.0, 11, 2023), (1320.0, 12, 2023)], "vl_salario double, nu_mes int, nu_ano int"
    )
    assertDataFrameEqual(series_from_wide(df), want)


def test_basket_case_keeps_city_and_trailing_spaces(spark):
    df = spark.createDataFrame(
        [("01/1998", "95,17 "), ("02/1998", "94,52 "), ("03/1998", "94,79 "), ("Fonte", "Dieese")],
        ["Data", "7481 - Cesta básica - Belo Horizonte - u.m.c."],
    )
    want = spark.createDataFrame(
        [(1, 1998, "Belo Horizonte", 95.17), (2, 1998, "Belo Horizonte", 94.52), (3, 1998, "Belo Horizonte", 94.79)],
        "nu_mes int, nu_ano int, nm_cidade string, vl_cesta double",
    )
    assertDataFrameEqual(panel_from_wide(df), want)


def test_purchasing_power_case(spark):
    wage = spark.createDataFrame([(1320.0, m, 2023) for m in (10, 11, 12)], "vl_salario double, nu_mes int, nu_ano int")
    basket = spark.createDataFrame(
        [(10, 2023, 1, "Belo Horizonte", 721.17), (11, 2023, 1, "Belo Horizonte", 728.27), (12, 2023, 1, "Belo Horizonte", 738.61)],
        "nu_mes int, nu_ano int, cd_serie bigint, nm_cidade string, vl_cesta double",
    )
    got = purchasing_power(wage, basket).drop("cd_serie")
    want = spark.createDataFrame(
        [
            (2023, 10, 1320.0, "Belo Horizonte", 721.17, dt.date(2023, 10, 31), 1.83),
            (2023, 11, 1320.0, "Belo Horizonte", 728.27, dt.date(2023, 11, 30), 1.81),
            (2023, 12, 1320.0, "Belo Horizonte", 738.61, dt.date(2023, 12, 31), 1.79),
        ],
        "nu_ano int, nu_mes int, vl_salario double, nm_cidade string, vl_cesta double, dt_data date, vl_poder_compra double",
    )
    assertDataFrameEqual(got, want)


def test_gaps_and_second_city(spark):
    df = spark.createDataFrame(
        [("01/1998", "10,00", "1,00"), ("02/1998", "-", None), ("03/1998", "-", "3,00"), ("04/1998", "14,00", None)],
        ["Data", "1 - Cesta - Cidade Á - u", "2 - Cesta - Cidade B - u"],
    )
    got = {(r.nm_cidade, r.nu_mes): r.vl_cesta for r in panel_from_wide(df).collect()}
    assert got[("Cidade Á", 2)] == got[("Cidade Á", 3)] == 12.0
    assert got[("Cidade B", 2)] == 2.0 and got[("Cidade B", 4)] == 3.0


def test_header_operators(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["Data", "12 - Preço médio - R$", "7 - Cesta - São Paulo - u"])
    assert header_measure(df).columns == ["Data", "Preço médio", "Cesta - São Paulo"]
    assert header_slugify(header_measure(df)).columns[:2] == ["data", "preco_medio"]
    assert header_entity(df).columns == ["Data", "12 - Preço médio - R$", "UF_São Paulo"]
    assert select_by_prefix(header_entity(df), "UF_", ["Data"]).columns == ["Data", "UF_São Paulo"]
    with pytest.raises(ValueError):
        header_slugify(spark.createDataFrame([(1, 2)], ["a b", "a-b"]))
