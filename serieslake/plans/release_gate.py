"""Publishing purchasing power series by series, after a check against what is published."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.lake import Lake
from serieslake.plans.landing_jobs import POWER_COLUMNS

PUBLISHED = ("refined", "tb_poder_publicado")
HELD = ("quarantine", "tb_serie_retida")
SERIES_MONTH = ["cd_serie", "nu_ano", "nu_mes"]


def offending_months(published: DataFrame, candidate: DataFrame, limit: float) -> DataFrame:
    """Published months that the candidate lacks, or whose basket cost it changes by over ``limit`` percent.

    A change from or to NULL is always too much.
    """
    old, new = F.col("vl_cesta"), F.col("vl_cesta_nova")
    fresh = candidate.select(*SERIES_MONTH, F.col("vl_cesta").alias("vl_cesta_nova"), F.lit(True).alias("found"))
    close = F.coalesce(100 * F.abs(new - old) <= limit * F.abs(old), old.isNull() & new.isNull())
    compared = published.select(*SERIES_MONTH, "vl_cesta").join(fresh, SERIES_MONTH, "left")
    return compared.where(F.col("found").isNull() | ~close).select(*SERIES_MONTH, "vl_cesta", "vl_cesta_nova")


def publish(lake: Lake, candidate: DataFrame, limit: float = 3.0) -> DataFrame:
    """Publish the candidate's series, but hold back those with offending months.

    Held series keep all their published rows, so no series mixes old and new ones;
    ``released`` tells them apart. The offending months go to a table of their own
    before anything is published. The first run publishes every series.
    """
    candidate = candidate.select(*POWER_COLUMNS)
    lake.create_empty(candidate.withColumn("released", F.lit(True)), *PUBLISHED, partition_by=["nu_ano"])
    published = lake.table(*PUBLISHED).select(*POWER_COLUMNS)
    held = lake.overwrite(offending_months(published, candidate, limit), *HELD).select("cd_serie").distinct()
    new = candidate.join(held, "cd_serie", "left_anti").withColumn("released", F.lit(True))
    old = published.join(held, "cd_serie", "left_semi").withColumn("released", F.lit(False))
    rows = new.unionByName(old).checkpoint(eager=True)  # the table can't be read while it is replaced
    return lake.overwrite(rows, *PUBLISHED, partition_by=["nu_ano"]).select(*POWER_COLUMNS, "released")
