"""Quote reports against SQL, and the approximate and sampled ones by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from serieslake.plans import quote_reports as R
from serieslake.plans import quotes_sql as S
from serieslake.plans.quotes import QuoteInputs
from tests.compare import assert_same_rows, duck


@pytest.mark.parametrize(
    "run,sql",
    [
        (R.run_late_quote_report, S.LATE_QUOTE_REPORT_SQL),
        (R.run_correction_report, S.CORRECTION_REPORT_SQL),
        (R.run_duplicate_submission_report, S.DUPLICATE_SUBMISSION_REPORT_SQL),
        (R.run_outlet_coverage, S.OUTLET_COVERAGE_SQL),
        (R.run_item_price_dispersion, S.ITEM_PRICE_DISPERSION_SQL),
        (R.run_state_year_quote_counts, S.STATE_YEAR_QUOTE_COUNTS_SQL),
        (R.run_quote_outlier_flags, S.QUOTE_OUTLIER_FLAGS_SQL),
        (R.run_outlet_churn_report, S.OUTLET_CHURN_REPORT_SQL),
    ],
    ids=lambda v: getattr(v, "__name__", "sql"),
)
def test_report_matches_sql(spark, sf_dir, run, sql):
    assert assert_same_rows(run(spark, sf_dir), sql, sf_dir) > 0


def test_approx_distinct_outlets_within_bound(spark, sf_dir):
    got = {(r.state_id, r.nu_ano): r for r in R.run_approx_distinct_outlets(spark, sf_dir).collect()}
    want = duck(sf_dir).execute(S.STATE_YEAR_QUOTE_COUNTS_SQL).fetchall()
    assert len(got) == len(want)
    for state_id, _code, nu_ano, n_quotes, _cities, n_outlets in want:
        r = got[(state_id, nu_ano)]
        assert r.n_quotes == n_quotes
        if n_outlets <= 100:
            assert r.approx_outlets == n_outlets
        assert abs(r.approx_outlets - n_outlets) <= 0.05 * n_outlets


def test_approx_quantiles_within_rank_bound(spark, sf_dir):
    rows = duck(sf_dir).execute(
        f"SELECT item_code, nu_ano, nu_mes, list(price_value ORDER BY price_value) FROM ({S.QUOTE_DEDUP_LATEST_SQL}) GROUP BY ALL"
    ).fetchall()
    prices = {(i, y, m): v for i, y, m, v in rows}
    got = R.run_approx_item_price_quantiles(spark, sf_dir).collect()
    assert len(got) == len(prices)
    for r in got:
        vals = prices[(r.item_code, r.nu_ano, r.nu_mes)]
        n = len(vals)
        assert r.n_quotes == n and r.p10 <= r.p50 <= r.p90
        for q, v in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            slack = math.ceil(0.01 * n)
            assert lo - slack <= target <= hi + slack


def test_stratified_sample_sizes_and_determinism(spark, sf_dir):
    latest = QuoteInputs(spark, sf_dir).latest()
    a = R.stratified_sample(latest, ["city_id", "item_code"], 0.01, seed=7)
    b = R.stratified_sample(latest, ["city_id", "item_code"], 0.01, seed=7)
    assert sorted(r.quote_id for r in a.collect()) == sorted(r.quote_id for r in b.collect())
    sizes = {(r.city_id, r.item_code): r["count"] for r in latest.groupBy("city_id", "item_code").count().collect()}
    counts = {(r.city_id, r.item_code): (r["count"], r.n) for r in a.groupBy("city_id", "item_code").agg({"*": "count", "stratum_size": "max"}).withColumnRenamed("count(1)", "count").withColumnRenamed("max(stratum_size)", "n").collect()}
    assert set(counts) == set(sizes)
    for k, n in sizes.items():
        assert counts[k] == (max(1, round(0.01 * n)), n)
    assert a.select("quote_id").distinct().count() == a.count()
    assert a.drop("stratum_size").exceptAll(latest).count() == 0


def _trim_brute(values):
    kept = np.asarray(values, dtype=float)
    rounds = 0
    while True:
        m, s = kept.mean(), kept.std()
        out = np.abs(kept - m) > 2.5 * s
        if s == 0 or not out.any():
            return len(values), len(kept), rounds, kept.mean()
        kept = kept[~out]
        rounds += 1


def test_trimmed_price_matches_brute_force(spark, small_dir):
    rows = duck(small_dir).execute(
        f"SELECT city_id, item_code, nu_ano, nu_mes, list(price_value) FROM ({S.QUOTE_DEDUP_LATEST_SQL}) GROUP BY ALL"
    ).fetchall()
    got = {(r.city_id, r.item_code, r.nu_ano, r.nu_mes): r for r in R.run_trimmed_item_price(spark, small_dir).collect()}
    assert len(got) == len(rows)
    for c, i, y, m, vals in rows:
        n_start, n_kept, rounds, mean = _trim_brute(vals)
        r = got[(c, i, y, m)]
        assert (r.n_start, r.n_kept, r.rounds) == (n_start, n_kept, rounds)
        assert math.isclose(r.trimmed_mean, mean, rel_tol=1e-9)


def test_calendar_fields_ignore_session_time_zone(spark, sf_dir):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        assert_same_rows(R.run_late_quote_report(spark, sf_dir), S.LATE_QUOTE_REPORT_SQL, sf_dir)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_trimming_joins_cells_split_across_batches():
    import pandas as pd

    # Made-up cells; the second one is cut in two by the batch boundary.
    rows = [(1, 1, 2020, 1, p, 1) for p in (1.0, 1.1, 0.9)] + [(1, 2, 2020, 1, p, 1) for p in [1.0] * 20 + [50.0]]
    pdf = pd.DataFrame(rows, columns=["city_id", "item_code", "nu_ano", "nu_mes", "price_value", "_c"])
    batches = [pdf.iloc[:10], pdf.iloc[10:17], pdf.iloc[17:]]
    out = pd.concat(list(R._trim_partition(iter(batches), 2.5)), ignore_index=True)
    assert list(out.item_code) == [1, 2]
    whole = pd.concat(list(R._trim_partition(iter([pdf]), 2.5)), ignore_index=True)
    assert out.equals(whole)
    second = out.iloc[1]
    assert (second.n_start, second.n_kept, second.rounds, second.trimmed_mean) == (21, 20, 1, 1.0)


def test_repeated_quotes_count_once_however_many_tasks_share_them(spark):
    # Made-up quotes of 50 shops, two items each, all entered twice.
    rows = [(1, 2021, 1, shop, item, 10 * shop + item) for shop in range(50) for item in (1, 2)] * 2
    clean = spark.createDataFrame(rows, "city_id bigint, nu_ano int, nu_mes int, outlet_id bigint, item_code int, quote_id bigint")
    shares = R.distinct_quotes(clean, ["city_id", "outlet_id"], tasks=20).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in shares) == 100 and len(shares) > 10 and max(r["count"] for r in shares) < 20
    for tasks in (1, 20):
        assert [tuple(r) for r in R.outlet_coverage(clean, tasks).collect()] == [(1, 2021, 1, 50, 2, 100)]
