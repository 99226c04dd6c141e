"""Property tests: parsing, formatting, fills and reshaping laws."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serieslake.functions.numbers import format_locale_number, parse_locale_number, round_half_even
from serieslake.operators.gaps import fill_backward, fill_forward, fill_neighbour_mean
from serieslake.operators.reshape import unpivot_panel

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

amounts = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
series = st.lists(st.one_of(st.none(), st.floats(min_value=0, max_value=1e6, allow_nan=False)), min_size=1, max_size=30)


@SETTINGS
@given(st.lists(amounts, min_size=1, max_size=20))
def test_format_then_parse_is_rounding(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    out = df.select(
        parse_locale_number(format_locale_number("x", 2)).alias("back"), round_half_even("x", 2).alias("r")
    ).collect()
    assert all(r.back == r.r for r in out)


@SETTINGS
@given(series)
def test_fills_keep_rows_known_values_and_are_idempotent(spark, values):
    df = spark.createDataFrame([(1, i, v) for i, v in enumerate(values)], "k int, t int, v double")
    for fill in (fill_forward, fill_backward, fill_neighbour_mean):
        once = fill(df, ["k"], ["t"], "v", out="f")
        rows = sorted(once.collect(), key=lambda r: r.t)
        assert len(rows) == len(values)
        assert all(r.f == r.v for r in rows if r.v is not None)
        twice = fill(once.select("k", "t", F.col("f").alias("v")), ["k"], ["t"], "v", out="f")
        assert sorted((r.t, r.f) for r in twice.collect()) == [(r.t, r.f) for r in rows]


@SETTINGS
@given(st.integers(min_value=1, max_value=6), st.integers(min_value=1, max_value=5))
def test_unpivot_gives_rows_times_columns(spark, n_rows, n_cols):
    cols = [f"UF_cidade {i}.x" for i in range(n_cols)]
    df = spark.createDataFrame([(r, *[None] * n_cols) for r in range(n_rows)], ", ".join(["id int"] + [f"`{c}` string" for c in cols]))
    assert unpivot_panel(df, ["id"], cols).count() == n_rows * n_cols


@SETTINGS
@given(st.lists(st.integers(min_value=-1000, max_value=1000), min_size=0, max_size=40, unique=True), st.integers(1, 8))
def test_global_positions_follow_the_order(spark, keys, parts):
    from serieslake.operators.ordering import with_global_position

    df = spark.createDataFrame([(k,) for k in keys], "k int")
    rows = with_global_position(df, ["k"], partitions=parts).collect()
    assert sorted((r.pos, r.k) for r in rows) == list(enumerate(sorted(keys), start=1))
