"""Models over the price panels: relative city price levels, imputation of
unpriced items, basket-cost forecasts and clusters of cost trajectories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.periods import month_index
from serieslake.operators.curves import group_curves
from serieslake.operators.twoway import fit_two_way
from serieslake.plans import landing_jobs as L
from serieslake.plans.quotes import CELL_KEY, QuoteInputs

ITEM_MONTH = ["item_code", "nu_ano", "nu_mes"]


def log_prices(cell_prices: DataFrame) -> DataFrame:
    return cell_prices.where(F.col("avg_price") > 0).select(*CELL_KEY, F.log("avg_price").alias("ln_price"))


def city_price_level(cell_prices: DataFrame) -> DataFrame:
    """exp of each city's effect in ln(price) = city + item-month, centred per component."""
    fit = fit_two_way(log_prices(cell_prices), "city_id", ITEM_MONTH, "ln_price")
    return fit.units.select("city_id", "n_rows", F.exp("a").alias("level"))


def impute_missing_prices(cell_prices: DataFrame, items: DataFrame) -> DataFrame:
    """Predict the price of every basket item a city did not price in a month
    it priced something, as exp(city effect + item-month effect).

    Cells whose item-month was priced nowhere get no prediction.
    """
    fit = fit_two_way(log_prices(cell_prices), "city_id", ITEM_MONTH, "ln_price")
    months = cell_prices.select("city_id", "nu_ano", "nu_mes").distinct()
    # Every (city, month) with some price gets one row per basket item; the
    # item list arrives as a scalar subquery, so no join is needed.
    codes = items.select(F.array_sort(F.collect_set("item_code"))).scalar()
    wanted = months.select("city_id", "nu_ano", "nu_mes", F.explode(codes).alias("item_code"))
    missing = wanted.join(cell_prices.select(*CELL_KEY), CELL_KEY, "left_anti")
    predicted = missing.join(fit.units.select("city_id", "a"), "city_id").join(fit.cells, ITEM_MONTH)
    return predicted.select(*CELL_KEY, F.exp(F.col("a") + F.col("b")).alias("imputed_price"))


def forecast_series(basket: DataFrame, horizon: int = 12, half_life: float = 12.0) -> DataFrame:
    """Twelve months ahead per series: log-linear trend, level and calendar-month effect.

    Trend and seasonal effects (the mean residual per calendar month) come
    from the whole history. The level is the mean remaining residual, in which
    a month counts half as much as one ``half_life`` months later. A series of
    one month keeps its value. Series are independent: all grouped aggregation.
    """
    t = month_index("nu_ano", "nu_mes")
    known = basket.where(F.col("vl_cesta") > 0).select("cd_serie", t.alias("t"), "nu_mes", F.log("vl_cesta").alias("y"))
    trend = known.groupBy("cd_serie").agg(
        F.coalesce(F.regr_slope("y", "t"), F.lit(0.0)).alias("beta"), F.avg("y").alias("_y"), F.avg("t").alias("_t"), F.max("t").alias("t_last")
    )
    trend = trend.select("cd_serie", "beta", (F.col("_y") - F.col("beta") * F.col("_t")).alias("alpha"), "t_last")
    resid = known.join(trend, "cd_serie").withColumn("r", F.col("y") - (F.col("alpha") + F.col("beta") * F.col("t")))
    season = resid.groupBy("cd_serie", "nu_mes").agg(F.avg("r").alias("s"))
    weight = F.pow(F.lit(0.5), (F.col("t_last") - F.col("t")) / half_life)
    level = resid.join(season, ["cd_serie", "nu_mes"]).groupBy("cd_serie").agg(
        (F.sum(weight * (F.col("r") - F.col("s"))) / F.sum(weight)).alias("_level")
    )
    trend = trend.join(level, "cd_serie").withColumn("alpha", F.col("alpha") + F.col("_level")).drop("_level")
    ahead = trend.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("horizon"))
    ahead = ahead.withColumn("t", F.col("t_last") + F.col("horizon")).withColumns(
        {"nu_ano": F.floor(F.col("t") / 12).cast("int"), "nu_mes": (F.col("t") % 12 + 1).cast("int")}
    )
    out = ahead.join(season, ["cd_serie", "nu_mes"], "left").withColumn(
        "vl_forecast",
        F.exp(F.col("alpha") + F.col("beta") * F.col("t") + F.coalesce(F.col("s"), F.lit(0.0))),
    )
    return out.select("cd_serie", "nu_ano", "nu_mes", F.col("horizon").cast("int"), "vl_forecast")


def cost_clusters(filled: DataFrame, k: int = 4, seed: int = 42) -> DataFrame:
    """Cluster cities by the course of their basket cost over the years.

    A city's course is its yearly cost relative to the typical city of that year,
    on a log scale and less its own typical distance: neither inflation, nor how
    expensive a city is, nor the years it lacks matter. ``odd`` marks cities whose
    course is like no group's; they don't influence the groups.
    """
    yearly = filled.where(F.col("basket_filled") > 0).groupBy("city_id", "nu_ano").agg(
        F.log(F.avg("basket_filled")).alias("cost")
    )
    typical = yearly.groupBy("nu_ano").agg(F.median("cost").alias("typical"))
    relative = yearly.join(typical, "nu_ano").withColumn("relative", F.col("cost") - F.col("typical"))
    levels = relative.groupBy("city_id").agg(F.median("relative").alias("level"))
    course = relative.join(levels, "city_id").withColumn("course", F.col("relative") - F.col("level")).checkpoint(eager=True)
    groups = group_curves(course, "city_id", "nu_ano", "course", k, seed=seed)
    years = course.groupBy("city_id").agg(F.count("*").alias("n_years"))
    return groups.join(years, "city_id").select("city_id", "cluster", "n_years", "distance", "odd")


# ------------------------------------------------------------ entry points


def run_city_price_level(spark: SparkSession, root: str) -> DataFrame:
    return city_price_level(QuoteInputs(spark, root).cell_prices())


def run_missing_price_imputation(spark: SparkSession, root: str) -> DataFrame:
    q = QuoteInputs(spark, root)
    return impute_missing_prices(q.cell_prices(), q.items)


def run_basket_cost_forecast(spark: SparkSession, root: str) -> DataFrame:
    return forecast_series(L.trusted_basket(L.raw_basket(L.landing_lines(spark, root))))


def run_city_cost_clusters(spark: SparkSession, root: str) -> DataFrame:
    return cost_clusters(QuoteInputs(spark, root).basket_fill())
