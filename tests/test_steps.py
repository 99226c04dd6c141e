"""Single steps on a standing lake, and the dashboard table. All rows are made up."""

from __future__ import annotations

import subprocess
import sys

import pytest

from serieslake.lake import Lake
from serieslake.plans import dashboard as D
from serieslake.plans import landing_jobs as L
from serieslake.steps import run_step
from tests.test_lasting_lake import BASKET, RESPELLED, SCHEMA, WAGE, _file

LATER_WAGE = _file("landing/salario-base/b.csv", 5, "Data;1 - Wage - R$", "01/2019;9.000,00", "03/2019;9.000,00")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def test_steps_replace_their_target_only(spark):
    lake = Lake.fresh(spark)
    L.refresh(lake, spark.createDataFrame(WAGE + BASKET, SCHEMA))
    lines = spark.createDataFrame(WAGE + BASKET + RESPELLED + LATER_WAGE, SCHEMA)
    names = [L.RAW_WAGE, L.RAW_BASKET, L.TRUSTED_WAGE, L.TRUSTED_BASKET, L.REFINED_POWER]
    for step, target in (("raw_basket", L.RAW_BASKET), ("trusted_basket", L.TRUSTED_BASKET), ("purchasing_power", L.REFINED_POWER)):
        before = {name: rows(lake.table(*name)) for name in names}
        for _ in range(2):
            run_step(lake, step, lines if step == "raw_basket" else None)
            after = {name: rows(lake.table(*name)) for name in names}
            assert {name for name in names if after[name] != before[name]} == {target}
    wanted = L.purchasing_power(L.trusted_wage(L.raw_wage(spark.createDataFrame(WAGE, SCHEMA))), L.trusted_basket(L.raw_basket(lines)))
    assert rows(lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)) == rows(wanted)
    other = run_step(lake, "trusted_basket", target=("trusted", "tb_outra"))
    renamed = run_step(lake, "purchasing_power", sources=[L.TRUSTED_WAGE, ("trusted", "tb_outra")], target=("refined", "tb_outro"))
    assert rows(other) == rows(lake.table(*L.TRUSTED_BASKET).select(*L.BASKET_COLUMNS)) and rows(renamed) == rows(wanted)
    with pytest.raises(ValueError, match="reads 2 tables"):
        run_step(lake, "purchasing_power", sources=[L.TRUSTED_WAGE])
    with pytest.raises(ValueError, match="raw steps"):
        run_step(lake, "raw_basket")


def test_dashboard_columns(spark):
    lines = spark.createDataFrame(WAGE + BASKET, SCHEMA)
    power = L.purchasing_power(L.trusted_wage(L.raw_wage(lines)), L.trusted_basket(L.raw_basket(lines)))
    power = power.unionByName(power)  # equal rows stay apart
    names = {"VL_salario": "vl_salario_minimo", "nm_cidade": "nm_uf", "vl_cesta": "vl_cesta_basica", "missing": "x"}
    found = D.publish_dashboard(Lake.fresh(spark).create_zones(), power, names, ["CD_SERIE", "absent"])
    assert found.columns == ["nu_ano", "nu_mes", "vl_salario_minimo", "nm_uf", "vl_cesta_basica", "dt_data", "vl_poder_compra"]
    back = found.withColumnsRenamed({new: old.lower() for old, new in names.items()})
    assert rows(back) == rows(power.drop("cd_serie"))
