"""Drivers of purchasing power, collection plans and table profiles."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import functions as F

from serieslake.plans import collection as C
from serieslake.plans import power_drivers as P
from serieslake.plans import series_sql as Q
from serieslake.plans import table_profile as T
from serieslake.plans.quotes import QuoteInputs
from serieslake.sources.tables import read_table
from tests.compare import assert_same_rows


def test_drivers_match_sql_and_add_up(spark, sf_dir):
    found = P.run_region_power_drivers(spark, sf_dir).checkpoint(eager=True)
    assert assert_same_rows(found, P.region_power_drivers_sql(Q.trusted_wage()), sf_dir, rel=1e-7) > 0
    sums = found.groupBy(*P.REGION_MONTH).agg(F.abs(F.sum("part") - F.first("power_change")).alias("off"), F.count("*").alias("n"))
    assert sums.where("off > 1e-9 OR n <> 14").isEmpty()


def fewest_shops(shops: dict[int, set]) -> int:
    """By trying all sets of shops."""
    wanted = set().union(*shops.values())
    return next(n for n in range(len(shops) + 1) for some in combinations(shops.values(), n) if set().union(*some) == wanted)


def check_plan(latest: list, plan: list) -> None:
    months, had = {}, {}
    for r in latest:
        months.setdefault((r.city_id, r.outlet_id), set()).add((r.nu_ano, r.nu_mes))
        had.setdefault((r.city_id, r.outlet_id), {}).setdefault(r.item_code, set()).add((r.nu_ano, r.nu_mes))
    cities = {}
    for (city, outlet), seen in months.items():
        cities.setdefault(city, {})[outlet] = {item for item, at in had[city, outlet].items() if at == seen}
    assert sorted(r.city_id for r in plan) == sorted(cities)
    for row in plan:
        shops = cities[row.city_id]
        wanted = set().union(*shops.values())
        assert (row.n_shops, row.n_items, row.n_visits) == (len(shops), len(wanted), len(row.outlet_ids))
        assert row.outlet_ids == sorted(set(row.outlet_ids))
        assert set().union(*(shops[o] for o in row.outlet_ids)) == wanted
        distinct = {frozenset(items): outlet for outlet, items in shops.items()}
        largest = {outlet: set(items) for items, outlet in distinct.items() if not any(items < other for other in distinct)}
        assert row.n_visits == (fewest_shops(largest) if wanted else 0)


def test_plans_are_smallest(spark, small_dir):
    # Made-up shops: taking the largest one first needs three visits in city 1, two do.
    stock = {(1, 1): [1, 2, 3, 4], (1, 2): [1, 2, 5], (1, 3): [3, 4, 6], (1, 4): [1, 2, 5], (2, 9): []}
    rows = [(city, outlet, item, 2025, month) for (city, outlet), items in stock.items() for item in items for month in (1, 12)]
    rows += [(2, 9, 1, 2025, 1), (2, 9, 2, 2025, 2), (1, 1, 7, 2025, 1), (3, 1, 1, 2024, 12), (3, 1, 1, 2026, 1)]
    latest = spark.createDataFrame(rows, "city_id bigint, outlet_id bigint, item_code int, nu_ano int, nu_mes int")
    plan = C.collection_plan(latest, 2026, 1).collect()
    check_plan(latest.where("nu_ano = 2025").collect(), plan)
    assert {r.city_id: r.outlet_ids for r in plan} == {1: [2, 3], 2: []}
    assert C.collection_plan(latest.limit(0), 2026, 1).isEmpty()
    given = QuoteInputs(spark, small_dir).latest_prices().where("nu_ano = 2025")
    check_plan(given.collect(), C.run_collection_plan(spark, small_dir).collect())


def test_profile_of_odd_values(spark):
    rows = [(0.0, "é"), (-0.0, "z"), (None, ""), (float("nan"), ""), (1.5, "z"), (2.0, None)]
    table = spark.createDataFrame(rows, "`a.b` double, t string")
    number, text = sorted(T.profile("x", table).collect())
    assert number[2:6] == (6, 1, 4, 0.0) and number.n_top == 2 and number.top_text is None
    assert text[2:] == (6, 1, 3, None, None, 2, "")
    assert [tuple(r[2:]) for r in T.profile("x", table.limit(0)).collect()] == [(0, 0, 0, None, None, 0, None)] * 2


def test_profile_counts_each_column_by_itself(spark, small_dir):
    quotes = read_table(spark, small_dir, "price_quotes").select("quote_id", "note")
    plan = T.profile("x", quotes)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<quote_id:bigint>" in plan and "ReadSchema: struct<note:string>" in plan
