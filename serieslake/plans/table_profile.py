"""Column profiles of lake tables: missing and distinct values, ranges, commonest text."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, NumericType, StringType, StructField

from serieslake.lake import Lake
from serieslake.plans import landing_jobs as L
from serieslake.sources.tables import PRICE_QUOTES_SCHEMA, read_table

TABLES = {
    "raw_wage_landing": (L.RAW_WAGE, L.RAW_WAGE_COLUMNS),
    "raw_basket_landing": (L.RAW_BASKET, L.RAW_BASKET_COLUMNS),
    "trusted_wage": (L.TRUSTED_WAGE, L.WAGE_COLUMNS),
    "trusted_basket": (L.TRUSTED_BASKET, L.BASKET_COLUMNS),
    "purchasing_power": (L.REFINED_POWER, L.POWER_COLUMNS),
}


def _count(column: Column) -> Column:
    return F.coalesce(column, F.lit(0).cast("bigint"))


def _profile_column(name: str, table: DataFrame, field: StructField) -> DataFrame:
    """One row about one column.

    Equal values are counted first, so a value that most rows hold, or a column
    of distinct ones, stays spread over the tasks.
    """
    kind, value = field.dataType, F.col(f"`{field.name}`")
    values = table.select((value if isinstance(kind, AtomicType) else value.cast("string")).alias("value")).groupBy("value").agg(F.count("*").alias("n"))
    known, missing = F.col("value").isNotNull(), F.lit(None)
    number = F.col("value").cast("double") if isinstance(kind, NumericType) else missing.cast("double")
    top = F.min(F.when(known, F.struct((-F.col("n")).alias("n"), "value"))).value if isinstance(kind, StringType) else missing.cast("string")
    return values.agg(
        F.lit(name).alias("table_name"), F.lit(field.name).alias("column_name"),
        _count(F.sum("n")).alias("n_rows"), _count(F.sum(F.when(~known, F.col("n")))).alias("n_null"), F.count("value").alias("n_distinct"),
        F.min(number).alias("min_value"), F.max(number).alias("max_value"),
        _count(F.max(F.when(known, F.col("n")))).alias("n_top"), top.alias("top_text"),
    )


def profile(name: str, table: DataFrame) -> DataFrame:
    """One row per column of a table, also of an empty one.

    Every column is read and counted by itself, in its own type: a task holds the
    distinct values of one column only.
    """
    return reduce(DataFrame.unionByName, [_profile_column(name, table, field) for field in table.schema])


def profile_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [profile(name, table) for name, table in tables.items()])


def run_lake_table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile the quotes and the five tables of a lake rebuilt from the landing lines.

    The lake's tables may lie in very many small files, so each is read once.
    """
    lake = Lake.fresh(spark)
    L.refresh(lake, L.landing_lines(spark, root))
    stored = {name: lake.table(*table).select(*columns).checkpoint() for name, (table, columns) in TABLES.items()}
    return profile_tables({"price_quotes": read_table(spark, root, "price_quotes"), **stored})


# Columns by kind, for the statement below; all others hold text.
NUMBERS = {"quote_id", "city_id", "outlet_id", "item_code", "line_no", "nu_ano", "nu_mes", "cd_serie", "vl_salario", "vl_cesta", "vl_poder_compra"}
TIMES = {"collected_at", "entered_at", "landed_at", "dt_data"}


def table_profile_sql(queries: dict[str, str]) -> str:
    """The same in DuckDB, given a query for every table but the quotes."""
    columns = {"price_quotes": PRICE_QUOTES_SCHEMA.names, **{name: columns for name, (_, columns) in TABLES.items()}}
    views = ", ".join(f"t_{name} AS MATERIALIZED ({sql})" for name, sql in {"price_quotes": "SELECT * FROM price_quotes", **queries}.items())
    rows = []
    for table, names in columns.items():
        for c in names:
            low, high = (f"min({c})::DOUBLE", f"max({c})::DOUBLE") if c in NUMBERS else ("NULL::DOUBLE", "NULL::DOUBLE")
            text = "NULL::VARCHAR" if c in NUMBERS | TIMES else f"(SELECT {c} FROM t_{table} WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)"
            rows.append(f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS n_rows, count(*) - count({c}) AS n_null,
  count(DISTINCT {c}) AS n_distinct, {low} AS min_value, {high} AS max_value,
  coalesce((SELECT max(n) FROM (SELECT count({c}) AS n FROM t_{table} GROUP BY {c})), 0) AS n_top, {text} AS top_text FROM t_{table}""")
    return f"WITH {views}\n" + "\nUNION ALL\n".join(rows)
