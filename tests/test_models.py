"""Models: exact least squares, held-out accuracy, backtests."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from serieslake.plans import landing_jobs as L
from serieslake.plans import models as M
from serieslake.plans.quotes import CELL_KEY, QuoteInputs


def _exact_levels(pdf):
    """Least-squares city effects from the reduced normal equations, centred
    within each connected group of cities (brute force, small data only)."""
    cities = sorted(pdf.city_id.unique())
    ci = {c: i for i, c in enumerate(cities)}
    n = len(cities)
    m = np.zeros((n, n))
    r = np.zeros(n)
    parent = list(range(n))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    for _, g in pdf.groupby(["item_code", "nu_ano", "nu_mes"]):
        idx = [ci[c] for c in g.city_id]
        y = g.ln_price.to_numpy()
        for i, yi in zip(idx, y):
            m[i, i] += 1
            r[i] += yi - y.mean()
        for i in idx:
            m[i, idx] -= 1.0 / len(idx)
            parent[find(i)] = find(idx[0])
    a = np.linalg.lstsq(m, r, rcond=None)[0]
    groups = {}
    for i in range(n):
        groups.setdefault(find(i), []).append(i)
    for members in groups.values():
        a[members] -= a[members].mean()
    return {c: math.exp(a[ci[c]]) for c in cities}


def test_city_price_level_is_exact(spark, small_dir):
    cells = QuoteInputs(spark, small_dir).cell_prices()
    want = _exact_levels(M.log_prices(cells).toPandas())
    got = {r.city_id: r for r in M.city_price_level(cells).collect()}
    assert set(got) == set(want)
    for c, level in want.items():
        assert math.isclose(got[c].level, level, rel_tol=1e-6)
    n_rows = cells.where("avg_price > 0").groupBy("city_id").count().collect()
    assert all(got[r.city_id].n_rows == r["count"] for r in n_rows)


def test_imputation_beats_item_month_mean_on_held_out_cells(spark, sf_dir):
    q = QuoteInputs(spark, sf_dir)
    cells = q.cell_prices()
    held = F.pmod(F.xxhash64(*[F.col(c) for c in CELL_KEY]), F.lit(10)) == 0
    train, test = cells.where(~held), cells.where(held)
    pred = M.impute_missing_prices(train, q.items)
    scored = test.join(pred, CELL_KEY).select(
        F.abs(F.log("imputed_price") - F.log("avg_price")).alias("model_err"), *CELL_KEY, "avg_price"
    )
    base = train.groupBy("item_code", "nu_ano", "nu_mes").agg(F.avg("avg_price").alias("m"))
    scored = scored.join(base, ["item_code", "nu_ano", "nu_mes"]).withColumn(
        "base_err", F.abs(F.log("m") - F.log("avg_price"))
    )
    row = scored.agg(
        F.count("*").alias("n"), F.median("model_err").alias("model"), F.median("base_err").alias("base")
    ).first()
    assert row.n > 0.8 * test.count()
    assert row.model < row.base
    assert row.model < 0.1


def test_forecast_backtest(spark, sf_dir):
    basket = L.trusted_basket(L.raw_basket(L.landing_lines(spark, sf_dir)))
    t = F.col("nu_ano") * 12 + F.col("nu_mes")
    last = basket.groupBy("cd_serie").agg(F.max(t).alias("t_last"))
    cut = basket.join(last, "cd_serie")
    history = cut.where(t <= F.col("t_last") - 12).drop("t_last")
    actual = cut.where(t > F.col("t_last") - 12).drop("t_last")
    fc = M.forecast_series(history)
    assert fc.groupBy("cd_serie").count().where("count != 12").count() == 0
    err = fc.join(actual, ["cd_serie", "nu_ano", "nu_mes"]).select(
        F.abs(F.col("vl_forecast") / F.col("vl_cesta") - 1).alias("ape")
    )
    assert err.count() > 0
    assert err.agg(F.avg("ape")).first()[0] < 0.15


def test_planted_courses_are_found_despite_odd_cities_and_missing_years(spark):
    # Made-up costs: three courses of 12, 10 and 8 cities, and two cities like no other.
    random, rows, planted = np.random.default_rng(5), [], {}
    courses = [lambda t: 0.0, lambda t: 0.05 * t, lambda t: 0.3 if t >= 6 else 0.0]
    for group, size in enumerate((12, 10, 8)):
        for _ in range(size):
            city = len(planted) + 1
            planted[city] = group
            level, missing = random.uniform(4, 7), set(random.choice(12, 4, replace=False).tolist())
            rows += [(city, 2010 + t, 1, math.exp(level + 0.06 * t + courses[group](t) + random.normal(0, 0.01))) for t in range(12) if t not in missing]
    for city, jump in ((101, 5.0), (102, -7.0)):
        rows += [(city, 2010 + t, 1, math.exp(6 + (jump if t % 2 else 0))) for t in range(12)]
    rows.append((1, 9999, 1, None))
    filled = spark.createDataFrame(rows, "city_id bigint, nu_ano int, nu_mes int, basket_filled double")
    found = {r.city_id: r for r in M.cost_clusters(filled, k=3).collect()}
    assert {city: found[city].cluster for city in planted} == planted  # larger groups have smaller numbers
    assert found[101].odd and found[102].odd and found[1].n_years == 8
    assert M.cost_clusters(filled.limit(0), k=3).count() == 0
    alike = spark.createDataFrame([(c, 2010, 1, 5.0) for c in range(3)], filled.schema)
    assert {r.cluster for r in M.cost_clusters(alike, k=4).collect()} == {0}
