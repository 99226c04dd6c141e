"""Withdrawing landed files, and publishing series by series. All rows are made up."""

from __future__ import annotations

import pytest

from serieslake.lake import Lake
from serieslake.plans import incremental as I
from serieslake.plans import landing_jobs as L
from serieslake.plans import release_gate as R
from tests.test_lasting_lake import BASKET, COPY, RESPELLED, SCHEMA, WAGE, _file

ONLY_HERE = _file("landing/cesta-essencial/uf=02/z.csv", 4, "Data;99 - Basket - Quito - R$;7 - Basket - Lima - R$", "01/2019;10,00;999,00", "03/2019;20,00;-")
LATER_WAGE = _file("landing/salario-base/b.csv", 5, "Data;1 - Wage - R$", "01/2019;9.000,00", "03/2019;9.000,00")


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


def wanted(spark, lines: list[tuple]) -> list[tuple]:
    lines = spark.createDataFrame(lines, SCHEMA)
    return rows(L.purchasing_power(L.trusted_wage(L.raw_wage(lines)), L.trusted_basket(L.raw_basket(lines))))


def paths(spark, *files: list[tuple]):
    return spark.createDataFrame([(file[0][0],) for file in files], "file_path string")


def test_replaced_values_return_and_later_runs_leave_the_file_out(spark):
    everything = WAGE + BASKET + RESPELLED + ONLY_HERE + LATER_WAGE
    lake, lines = Lake.fresh(spark), spark.createDataFrame(everything, SCHEMA)
    I.refresh_increment(lake, lines)
    left = WAGE + BASKET + RESPELLED + LATER_WAGE
    for _ in range(2):
        assert rows(I.withdraw_files(lake, paths(spark, ONLY_HERE))) == wanted(spark, left)
    assert I.refresh_increment(lake, lines) == 0  # nothing new: the file stays out
    assert rows(I.withdraw_files(lake, paths(spark, LATER_WAGE))) == wanted(spark, WAGE + BASKET + RESPELLED)
    assert I.refresh_increment(lake, spark.createDataFrame(everything + COPY, SCHEMA)) == 1
    assert rows(lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)) == wanted(spark, WAGE + BASKET + RESPELLED + COPY)


@pytest.mark.parametrize("stop_at", [L.REFINED_POWER, I.BASKET_CELLS])
def test_a_stopped_withdrawal_is_completed_by_the_next_refresh(spark, monkeypatch, stop_at):
    lake, lines = Lake.fresh(spark), spark.createDataFrame(WAGE + BASKET + ONLY_HERE, SCHEMA)
    I.refresh_increment(lake, lines)
    replace = I.replace_groups

    def stopping(lake, rows, groups, table):
        if table == stop_at:
            raise RuntimeError("stopped")
        replace(lake, rows, groups, table)

    monkeypatch.setattr(I, "replace_groups", stopping)
    with pytest.raises(RuntimeError, match="stopped"):
        I.withdraw_files(lake, paths(spark, ONLY_HERE))
    monkeypatch.setattr(I, "replace_groups", replace)
    I.refresh_increment(lake, lines)
    assert rows(lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)) == wanted(spark, WAGE + BASKET)


def test_identical_files_have_the_same_lines_in_order(spark):
    turned = _file("landing/cesta-essencial/uf=01/d.csv", 3, *[BASKET[i][2] for i in (0, 2, 1)])
    longer = _file("landing/cesta-essencial/uf=01/e.csv", 3, *[row[2] for row in BASKET], "Fonte;x")
    lines = spark.createDataFrame(BASKET + COPY + turned + longer + BASKET[:1], SCHEMA)
    assert rows(I.identical_files(lines, BASKET[0][0])) == [(BASKET[0][0],), (COPY[0][0],)]
    assert I.identical_files(lines, "none").isEmpty()


def test_series_with_large_changes_are_held_whole(spark):
    def power(*figures: tuple):
        known = [(2020, month, 1000.0, series, "x", cost, None, None) for series, month, cost in figures]
        return spark.createDataFrame(known, "nu_ano int, nu_mes int, vl_salario double, cd_serie bigint, nm_cidade string, vl_cesta double, dt_data date, vl_poder_compra double")

    lake = Lake.fresh(spark).create_zones()
    first = R.publish(lake, power((1, 1, 100.0), (2, 1, 100.0), (3, 1, None), (4, 1, 100.0), (5, 1, None), (6, 1, 0.0)))
    assert first.count() == 6 and first.where("NOT released").isEmpty()
    # 1: just within 3 %; 2: beyond; 3: from NULL; 4: a month gone; 5 and 6: as before; 7: new
    candidate = power((1, 1, 103.0), (1, 2, 500.0), (2, 1, 96.9), (2, 2, 100.0), (3, 1, 5.0), (4, 2, 100.0), (5, 1, None), (6, 1, 0.0), (7, 1, 1.0))
    for _ in range(2):
        found = R.publish(lake, candidate).select("cd_serie", "nu_mes", "vl_cesta", "released")
        assert rows(found) == [
            (1, 1, 103.0, True), (1, 2, 500.0, True), (2, 1, 100.0, False), (3, 1, None, False),
            (4, 1, 100.0, False), (5, 1, None, True), (6, 1, 0.0, True), (7, 1, 1.0, True),
        ]
        assert [r[0] for r in rows(lake.table(*R.HELD))] == [2, 3, 4]
