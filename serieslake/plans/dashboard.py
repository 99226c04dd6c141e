"""The purchasing-power table as dashboards want it."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from serieslake.lake import Lake
from serieslake.operators.headers import rename_drop_columns
from serieslake.plans import landing_jobs as L

DASHBOARD = ("refined", "tb_poder_compra_painel")
NAMES = {"vl_salario": "vl_salario_minimo", "nm_cidade": "nm_uf", "vl_cesta": "vl_cesta_basica"}
UNUSED = ["cd_serie"]
PARTITIONS = ["nm_uf", "nu_ano"]


def publish_dashboard(
    lake: Lake, power: DataFrame, rename: Mapping[str, str] = NAMES, drop: Sequence[str] = UNUSED,
    partition_by: Sequence[str] = PARTITIONS, target: tuple[str, str] = DASHBOARD,
) -> DataFrame:
    """Replace the dashboard table with ``power`` under other column names.

    Every row stays, equal ones too. Names match in any case, and names that
    the table lacks are passed over.
    """
    named = rename_drop_columns(power, rename, drop)
    return lake.overwrite(named, *target, partition_by=partition_by, small_folders=bool(partition_by)).select(named.columns)


def dashboard_sql(power_sql: str) -> str:
    """The same question for a SQL engine, over the query of the purchasing-power rows."""
    return f"""
SELECT nu_ano, nu_mes, vl_salario AS vl_salario_minimo, nm_cidade AS nm_uf,
       vl_cesta AS vl_cesta_basica, dt_data, vl_poder_compra
FROM ({power_sql})
"""


def run_power_dashboard_table(spark: SparkSession, root: str) -> DataFrame:
    lines = L.landing_lines(spark, root)
    power = L.purchasing_power(L.trusted_wage(L.raw_wage(lines)), L.trusted_basket(L.raw_basket(lines)))
    return publish_dashboard(Lake.fresh(spark).create_zones(), power)
