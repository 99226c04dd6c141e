"""Runs one step of the lake as an application of its own.

    spark-submit serieslake/steps.py <lake folder> raw_basket --lines <folder of export files>
    spark-submit serieslake/steps.py <lake folder> trusted_basket --source raw.tb_cesta --target trusted.tb_cesta

A step reads export files or stored tables and replaces its target table whole.
All other tables stay as they are. Tables are named ``zone.table``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from serieslake.lake import Lake
from serieslake.plans import landing_jobs as L
from serieslake.sources.delimited import lines_from_files

# Default source and target tables of each step.
STEPS = {
    "raw_wage": ([], L.RAW_WAGE),
    "raw_basket": ([], L.RAW_BASKET),
    "trusted_wage": ([L.RAW_WAGE], L.TRUSTED_WAGE),
    "trusted_basket": ([L.RAW_BASKET], L.TRUSTED_BASKET),
    "purchasing_power": ([L.TRUSTED_WAGE, L.TRUSTED_BASKET], L.REFINED_POWER),
}


def run_step(lake: Lake, step: str, lines: DataFrame | None = None, sources: list[tuple[str, str]] | None = None, target: tuple[str, str] | None = None) -> DataFrame:
    """Run one step and read its target back. Raw steps take ``lines``, the others stored tables."""
    default_sources, default_target = STEPS[step]
    sources, target = sources or default_sources, target or default_target
    if len(sources) != len(default_sources):
        raise ValueError(f"{step} reads {len(default_sources)} tables, not {len(sources)}")
    if step.startswith("raw_") == (lines is None):
        raise ValueError("landing lines are what raw steps read, and no others")
    if step == "raw_wage":
        return L.write_raw_wage(lake, L.raw_wage(lines), target)
    if step == "raw_basket":
        return L.write_raw_basket(lake, L.raw_basket(lines), target)
    if step == "trusted_wage":
        return L.rebuild_trusted_wage(lake, *sources, target)
    if step == "trusted_basket":
        return L.rebuild_trusted_basket(lake, *sources, target)
    return L.rebuild_purchasing_power(lake, *sources, target)


def table_name(text: str) -> tuple[str, str]:
    zone, _, name = text.partition(".")
    if not name:
        raise argparse.ArgumentTypeError(f"{text} is not zone.table")
    return zone, name


def main(args: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Run one step of the lake.")
    parser.add_argument("lake", help="folder of the lake")
    parser.add_argument("step", choices=STEPS)
    parser.add_argument("--lines", help="folder of export files, for raw steps")
    parser.add_argument("--source", action="append", type=table_name, help="table to read, once for each (purchasing_power: wage, then basket)")
    parser.add_argument("--target", type=table_name, help="table to replace")
    parser.add_argument("--prefix", default="", help="what the lake's database names start with")
    given = parser.parse_args(args)
    spark = SparkSession.builder.appName(f"serieslake-{given.step}").getOrCreate()
    lines = lines_from_files(spark, given.lines, relative_to=given.lines) if given.lines else None
    run_step(Lake.open(spark, given.lake, given.prefix), given.step, lines, given.source, given.target)


if __name__ == "__main__":
    main()
