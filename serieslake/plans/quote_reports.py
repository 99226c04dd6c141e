"""Reports over shop price quotes: lateness, corrections, coverage, spread.

Counting distinct ids is done in two steps wherever a coarse key is hot:
first group by a fine key that includes the id-bearing column (outlet,
quote), then sum or count the small result per coarse key. Each step is a
hash aggregate with map-side combining.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from serieslake.functions.periods import month_index, utc_date
from serieslake.operators.joins import lookup_join
from serieslake.plans.quotes import CELL_KEY, QUOTE_KEY, QuoteInputs, city_item_month_median

DAY_MICROS = 86_400_000_000
LATE_MICROS = 30 * DAY_MICROS


def _lag_micros() -> F.Column:
    return F.unix_micros("entered_at") - F.unix_micros("collected_at")


def late_quote_report(quotes: DataFrame) -> DataFrame:
    """Per city and collection month: quotes, quotes entered 30+ days late, worst lag."""
    distinct = quotes.select("quote_id", "city_id", "collected_at", "entered_at").dropDuplicates(["quote_id"])
    lag = _lag_micros()
    day = utc_date("collected_at")
    grouped = distinct.groupBy(
        "city_id",
        F.year(day).alias("nu_ano"),
        F.month(day).alias("nu_mes"),
    ).agg(
        F.count("*").alias("n_quotes"),
        F.count(F.when(lag >= LATE_MICROS, True)).alias("n_late"),
        F.max(lag).alias("_max_lag"),
    )
    return grouped.select(
        "city_id", "nu_ano", "nu_mes", "n_quotes", "n_late",
        F.floor(F.col("_max_lag") / F.lit(DAY_MICROS)).cast("bigint").alias("max_lag_days"),
    )


def correction_report(clean: DataFrame) -> DataFrame:
    """Outlet-item-months entered more than once, with the first and final price."""
    distinct = clean.dropDuplicates(["quote_id"])
    first = F.min(F.struct("entered_at", "quote_id", "price_value"))
    last = F.max(F.struct("entered_at", "quote_id", "price_value"))
    grouped = distinct.groupBy(*QUOTE_KEY).agg(
        F.count("*").alias("n_entries"), first.alias("_first"), last.alias("_last")
    )
    return grouped.where(F.col("n_entries") >= 2).select(
        *QUOTE_KEY,
        "n_entries",
        F.col("_first.price_value").alias("first_price"),
        F.col("_last.price_value").alias("last_price"),
        (~F.col("_first.price_value").eqNullSafe(F.col("_last.price_value"))).alias("changed"),
    )


def duplicate_submission_report(quotes: DataFrame) -> DataFrame:
    """Per city: rows, distinct quote ids and the exact resubmissions between them."""
    per_id = quotes.groupBy("city_id", "quote_id").agg(F.count("*").alias("_n"))
    grouped = per_id.groupBy("city_id").agg(F.sum("_n").alias("n_rows"), F.count("*").alias("n_ids"))
    return grouped.select("city_id", "n_rows", "n_ids", (F.col("n_rows") - F.col("n_ids")).alias("n_repeats"))


# Rows that a task holds at once when it drops repeated quotes.
QUOTES_PER_TASK = 500_000


def distinct_quotes(clean: DataFrame, shop: list[str], more: Sequence[str] = (), tasks: int = 1) -> DataFrame:
    """Each quote once, with the columns ``shop`` and ``more``.

    Nearly all quotes differ, so combining them before the shuffle would only
    fill memory. They are dealt out by ``shop`` to a given number of tasks, which
    has to grow with the table: a task's memory then stays the same.
    """
    return clean.select(*shop, *more, "quote_id").repartition(tasks, *shop).distinct()


def outlet_coverage(clean: DataFrame, tasks: int = 1) -> DataFrame:
    """Per city and month: distinct shops, items and entries.

    Quotes are counted per shop and per item side by side, so only these counts
    are shuffled again.
    """
    month = ["city_id", "nu_ano", "nu_mes"]
    quotes = distinct_quotes(clean, [*month, "outlet_id"], ["item_code"], tasks)
    by_shop, by_item = [[F.col(c) for c in (*month, own)] for own in ("outlet_id", "item_code")]
    counts = quotes.groupingSets([by_shop, by_item], *month, "outlet_id", "item_code").agg(
        F.grouping("outlet_id").alias("_items"), F.count("quote_id").alias("_q")
    )
    return counts.groupBy(*month).agg(
        F.count(F.when(F.col("_items") == 0, F.col("outlet_id"))).alias("n_outlets"),
        F.count(F.when(F.col("_items") == 1, F.col("item_code"))).alias("n_items"),
        F.sum(F.when(F.col("_items") == 1, F.col("_q"))).alias("n_quotes"),
    )


def item_price_dispersion(latest: DataFrame) -> DataFrame:
    """Per item and month: count, mean, sample standard deviation, variation."""
    grouped = latest.groupBy("item_code", "nu_ano", "nu_mes").agg(
        F.count("*").alias("n_quotes"),
        F.avg("price_value").alias("avg_price"),
        F.stddev_samp("price_value").alias("stddev_price"),
    )
    return grouped.withColumn("cv", F.try_divide("stddev_price", "avg_price"))


def _city_year_outlets(clean: DataFrame, tasks: int) -> DataFrame:
    """Distinct (city, year, outlet) with the distinct quotes each holds."""
    shop = ["city_id", "nu_ano", "outlet_id"]
    return distinct_quotes(clean, shop, tasks=tasks).groupBy(*shop).agg(F.count("quote_id").alias("_q"))


def state_year_quote_counts(clean: DataFrame, cities: DataFrame, states: DataFrame, tasks: int = 1) -> DataFrame:
    """Per state and year: distinct quotes, cities and shops.

    Quotes are first reduced to one row per (city, year, outlet); only that
    much smaller table is joined to cities, so the hot city never crosses
    the join as raw quotes.
    """
    fine = lookup_join(_city_year_outlets(clean, tasks), cities.select("city_id", "state_id"), ["city_id"])
    grouped = fine.groupBy("state_id", "nu_ano").agg(
        F.sum("_q").alias("n_quotes"),
        F.count_distinct("city_id").alias("n_cities"),
        F.count_distinct("outlet_id").alias("n_outlets"),
    )
    named = lookup_join(grouped, states.select("state_id", "state_code"), ["state_id"])
    return named.select("state_id", "state_code", "nu_ano", "n_quotes", "n_cities", "n_outlets")


# HLL sketch size: 2^14 registers give about 0.8% relative standard error,
# and small sets are held exactly as coupon lists.
HLL_LG_K = 14


def approx_distinct_outlets(clean: DataFrame, cities: DataFrame, lg_k: int = HLL_LG_K, tasks: int = 1) -> DataFrame:
    """Per state and year: exact distinct quotes, approximate distinct shops.

    Each shop's quotes are counted first. One HLL sketch per (city, year) is then
    built map-side, and sketches are unioned per state; sketches merge exactly, so
    the estimate does not depend on how rows were partitioned.
    """
    per_city = _city_year_outlets(clean, tasks).groupBy("city_id", "nu_ano").agg(
        F.sum("_q").alias("_q"), F.hll_sketch_agg("outlet_id", lg_k).alias("_sk")
    )
    joined = lookup_join(per_city, cities.select("city_id", "state_id"), ["city_id"])
    grouped = joined.groupBy("state_id", "nu_ano").agg(
        F.sum("_q").alias("n_quotes"), F.hll_union_agg("_sk").alias("_sk")
    )
    return grouped.select(
        "state_id", "nu_ano", "n_quotes", F.round(F.hll_sketch_estimate("_sk")).cast("bigint").alias("approx_outlets")
    )


# Rank error of percentile_approx is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_item_price_quantiles(latest: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per item and month: exact count and approximate 10th, 50th, 90th percentiles."""
    q = F.percentile_approx("price_value", [0.1, 0.5, 0.9], accuracy)
    grouped = latest.groupBy("item_code", "nu_ano", "nu_mes").agg(F.count("*").alias("n_quotes"), q.alias("_q"))
    return grouped.select(
        "item_code", "nu_ano", "nu_mes", "n_quotes",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
    )


def quote_outlier_flags(latest: DataFrame, factor: float = 3.0) -> DataFrame:
    """Quotes more than ``factor`` times, or under 1/``factor`` of, their cell median.

    The medians table has one row per cell; the join is left to adaptive
    execution, which broadcasts it when small and splits skewed partitions
    of the quote side otherwise.
    """
    medians = city_item_month_median(latest).select(*CELL_KEY, "median_price")
    joined = latest.select("quote_id", *CELL_KEY, "price_value").join(medians, CELL_KEY)
    p, m = F.col("price_value"), F.col("median_price")
    return joined.where((p > m * factor) | (p < m / factor)).select(
        "quote_id", "city_id", "item_code", "nu_ano", "nu_mes", "price_value", "median_price",
        F.try_divide(p, m).alias("ratio"),
    )


# ------------------------------------------------------------- sampling

# Rows a hash bucket of one stratum holds on average; only the one bucket
# that straddles the k-th key is ranked, so this bounds the ranking work.
SAMPLE_BUCKET_ROWS = 1024


def stratified_sample(
    latest: DataFrame,
    strata: list[str],
    fraction: float = 0.01,
    seed: int = 42,
    bucket_rows: int = SAMPLE_BUCKET_ROWS,
) -> DataFrame:
    """Exactly max(1, round(fraction * n)) rows per stratum, without replacement.

    Each row gets a seeded hash key, uniform on [0, 1); a stratum keeps its
    k smallest keys, so every row is equally likely and the same seed gives
    the same rows (halves round to even). A stratum of n rows is cut into
    about n / ``bucket_rows`` key ranges; ranges wholly below the k-th key
    are taken as they are, and only the range holding it is ranked, so a hot
    stratum is never sorted in one task.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in ("quote_id", *strata)])
    keyed = latest.withColumn("_u", (F.pmod(h, F.lit(1 << 53)) / F.lit(float(1 << 53))))
    sizes = keyed.groupBy(*strata).agg(F.count("*").alias("stratum_size"))
    sizes = sizes.withColumns(
        {
            "_k": F.greatest(F.lit(1), F.bround(F.col("stratum_size") * F.lit(fraction), 0).cast("bigint")),
            "_nb": F.greatest(F.lit(1), F.ceil(F.col("stratum_size") / F.lit(bucket_rows))).cast("bigint"),
        }
    )
    keyed = keyed.join(sizes, list(strata)).withColumn("_b", F.floor(F.col("_u") * F.col("_nb")).cast("bigint"))
    hist = keyed.groupBy(*strata, "_b").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*strata).orderBy("_b")
    hist = hist.withColumn(
        "_before", F.coalesce(F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    cand = keyed.join(hist, [*strata, "_b"]).where(F.col("_before") < F.col("_k"))
    full = cand.where(F.col("_before") + F.col("_c") <= F.col("_k"))
    edge = cand.where(F.col("_before") + F.col("_c") > F.col("_k"))
    rank = F.row_number().over(Window.partitionBy(*strata, "_b").orderBy("_u", "quote_id"))
    edge = edge.withColumn("_r", rank).where(F.col("_before") + F.col("_r") <= F.col("_k")).drop("_r")
    return full.unionByName(edge).select(*latest.columns, "stratum_size")


# ------------------------------------------------------------- trimming

TRIM_SIGMAS = 2.5

_TRIM_SCHEMA = StructType(
    [
        StructField("city_id", LongType()),
        StructField("item_code", IntegerType()),
        StructField("nu_ano", IntegerType()),
        StructField("nu_mes", IntegerType()),
        StructField("n_start", LongType()),
        StructField("n_kept", LongType()),
        StructField("rounds", IntegerType()),
        StructField("trimmed_mean", DoubleType()),
    ]
)


def trim_cell(x: np.ndarray, c: np.ndarray, sigmas: float) -> tuple[int, int, int, float]:
    """Sigma trimming of one cell's distinct prices ``x`` with counts ``c``.

    Each round takes the mean and population deviation of the kept values;
    it stops when the deviation is 0 or no kept value lies beyond
    ``sigmas`` deviations, else drops all such values and repeats.
    """
    kept = np.ones(len(x), dtype=bool)
    rounds = 0
    while True:
        w = np.where(kept, c, 0.0)
        n = w.sum()
        mean = (w * x).sum() / n
        dev = x - mean
        s = np.sqrt((w * dev * dev).sum() / n)
        out = kept & (np.abs(dev) > sigmas * s)
        if s == 0 or not out.any():
            return int(c.sum()), int(n), rounds, float(mean)
        kept &= ~out
        rounds += 1


def _trim_partition(batches, sigmas: float):
    """Trim cell after cell from a partition sorted by cell.

    Rows of one cell may span Arrow batches; they are held only until the
    next cell starts, so memory is bounded by one cell's distinct prices.
    """
    key = ["city_id", "item_code", "nu_ano", "nu_mes"]
    pending = None
    for pdf in batches:
        if pending is not None:
            pdf = pd.concat([pending, pdf], ignore_index=True)
        if pdf.empty:
            continue
        last = tuple(pdf.iloc[-1][key])
        tail = (pdf[key] == pd.Series(last, index=key)).all(axis=1)
        pending, ready = pdf[tail], pdf[~tail]
        if not ready.empty:
            yield _trim_frame(ready, sigmas)
    if pending is not None and not pending.empty:
        yield _trim_frame(pending, sigmas)


def _trim_frame(pdf: pd.DataFrame, sigmas: float) -> pd.DataFrame:
    """Trim every cell of a frame sorted by cell, vectorised across cells.

    Each round works on all still-active cells at once; a cell leaves the
    loop in the round that drops nothing, exactly as ``trim_cell`` would.
    """
    key = ["city_id", "item_code", "nu_ano", "nu_mes"]
    starts = np.r_[True, (pdf[key].to_numpy()[1:] != pdf[key].to_numpy()[:-1]).any(axis=1)]
    gid = np.cumsum(starts) - 1
    g = int(gid[-1]) + 1
    x = pdf["price_value"].to_numpy(dtype=float)
    c = pdf["_c"].to_numpy(dtype=float)
    kept = np.ones(len(x), dtype=bool)
    active = np.ones(g, dtype=bool)
    rounds = np.zeros(g, dtype=np.int32)
    while active.any():
        w = np.where(kept, c, 0.0)
        n = np.bincount(gid, weights=w, minlength=g)
        mean = np.bincount(gid, weights=w * x, minlength=g) / n
        dev = x - mean[gid]
        s = np.sqrt(np.bincount(gid, weights=w * dev * dev, minlength=g) / n)
        out = kept & active[gid] & (s[gid] > 0) & (np.abs(dev) > sigmas * s[gid])
        dropped = np.bincount(gid, weights=out, minlength=g) > 0
        rounds += dropped
        kept &= ~out
        active &= dropped
    w = np.where(kept, c, 0.0)
    n_kept = np.bincount(gid, weights=w, minlength=g)
    first = pdf.loc[starts, key].reset_index(drop=True)
    return first.assign(
        n_start=np.bincount(gid, weights=c, minlength=g).astype(np.int64),
        n_kept=n_kept.astype(np.int64),
        rounds=rounds,
        trimmed_mean=np.bincount(gid, weights=w * x, minlength=g) / n_kept,
    ).astype({"city_id": "int64", "item_code": "int32", "nu_ano": "int32", "nu_mes": "int32", "rounds": "int32"})


def trimmed_item_price(latest: DataFrame, sigmas: float = TRIM_SIGMAS) -> DataFrame:
    """Per cell: drop prices beyond ``sigmas`` population deviations until none remain.

    Prices are first counted per (cell, price), so a cell's size in the
    Python step is its number of distinct prices, not of quotes. Cells are
    hash-partitioned, sorted, and trimmed one after another as Arrow batches
    stream through, never holding more than one cell at a time.
    """
    counted = latest.groupBy(*CELL_KEY, "price_value").agg(F.count("*").alias("_c"))
    ordered = counted.repartition(*CELL_KEY).sortWithinPartitions(*CELL_KEY, "price_value")
    return ordered.mapInPandas(lambda it: _trim_partition(it, sigmas), schema=_TRIM_SCHEMA)


# ------------------------------------------------------------ entry points


def run_late_quote_report(spark: SparkSession, root: str) -> DataFrame:
    return late_quote_report(QuoteInputs(spark, root).quotes)


def run_correction_report(spark: SparkSession, root: str) -> DataFrame:
    return correction_report(QuoteInputs(spark, root).clean())


def run_duplicate_submission_report(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_submission_report(QuoteInputs(spark, root).quotes)


def _tasks(quotes: DataFrame) -> int:
    """Tasks that share the quotes; counting them reads only the files' footers."""
    return quotes.count() // QUOTES_PER_TASK + quotes.sparkSession.sparkContext.defaultParallelism


def run_outlet_coverage(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return outlet_coverage(q.clean(), _tasks(q.quotes))


def run_item_price_dispersion(spark: SparkSession, root: str) -> DataFrame:
    return item_price_dispersion(QuoteInputs(spark, root).latest_prices())


def run_state_year_quote_counts(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return state_year_quote_counts(q.clean(), q.table("cities"), q.table("states"), _tasks(q.quotes))


def run_approx_distinct_outlets(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return approx_distinct_outlets(q.clean(), q.table("cities"), tasks=_tasks(q.quotes))


def run_approx_item_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_item_price_quantiles(QuoteInputs(spark, root).latest_prices())


def run_quote_outlier_flags(spark: SparkSession, root: str) -> DataFrame:
    return quote_outlier_flags(QuoteInputs(spark, root).latest_prices())


def run_quote_stratified_sample(spark: SparkSession, root: str) -> DataFrame:
    return stratified_sample(QuoteInputs(spark, root).latest(), ["city_id", "item_code"])


def run_trimmed_item_price(spark: SparkSession, root: str) -> DataFrame:
    return trimmed_item_price(QuoteInputs(spark, root).latest_prices())




def outlet_churn_report(clean: DataFrame) -> DataFrame:
    """Per city and month: shops quoted, and shops that joined or left the
    panel since the previous calendar month.

    A shop-month set (one row per city, outlet and month) is matched with
    itself shifted by one month in a full outer join keyed by the outlet, so
    a hot city spreads over its shops.
    """
    seen = clean.select("city_id", "outlet_id", month_index("nu_ano", "nu_mes").alias("t")).distinct()
    before = seen.select("city_id", "outlet_id", (F.col("t") + 1).alias("t"), F.lit(True).alias("_was"))
    before = before.where(F.col("t") <= seen.select(F.max("t")).scalar())
    now = seen.withColumn("_is", F.lit(True))
    both = now.join(before, ["city_id", "outlet_id", "t"], "full")
    active = both.groupBy("city_id", "t").agg(
        F.count(F.when(F.col("_is").isNotNull(), True)).alias("n_outlets"),
        F.count(F.when(F.col("_is").isNotNull() & F.col("_was").isNull(), True)).alias("n_joined"),
        F.count(F.when(F.col("_is").isNull() & F.col("_was").isNotNull(), True)).alias("n_left"),
    )
    # Months after a city's last month exist only as "left" rows, up to the
    # last month that was collected anywhere.
    return active.select(
        "city_id",
        F.floor(F.col("t") / 12).cast("int").alias("nu_ano"),
        (F.col("t") % 12 + 1).cast("int").alias("nu_mes"),
        "n_outlets",
        "n_joined",
        "n_left",
    )


def run_outlet_churn_report(spark: SparkSession, root: str) -> DataFrame:
    return outlet_churn_report(QuoteInputs(spark, root).clean())
