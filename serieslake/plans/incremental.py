"""Incremental landing refresh: merge newly landed lines into the lake.

The lake keeps the landed lines, and for every (series, month) the winning
value with the file it came from. A run:

1. finds the files with lines that are not stored yet, and takes these files
   whole, so that lines of one file may arrive at different times;
2. merges their wage cells by month and their basket cells by (series, month),
   the latest file winning;
3. refills the gaps of the basket series in every group of series it touched,
   and rewrites the trusted and refined rows of these groups (all refined rows
   if the wage of some month changed);
4. stores the new lines, which marks them as processed.

Faulty files can be withdrawn again (``withdraw_files``); later runs leave them out.

Basket tables are partitioned by a hash of the series into groups. No group
empties when a later file spells a city differently. When the lake has many more
series than groups, the tables are regrouped once into twice as many groups or
more, so a run that touches one series rewrites those of its own group only. Merging keeps the greatest (landed_at, file_path)
per key: any split into runs, and any rerun of a run that stopped half-way,
ends in the full-refresh state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from serieslake.functions.numbers import parse_locale_number
from serieslake.functions.periods import period_month, period_year
from serieslake.lake import Lake
from serieslake.operators.gaps import fill_neighbour_mean
from serieslake.operators.groups import group_number, stored_groups
from serieslake.operators.latest import latest_per_key
from serieslake.operators.periods import drop_null_keys, period_cutoff
from serieslake.plans import landing_jobs as L

LINES = ("raw", "tb_linha")
WAGE_CELLS = ("trusted", "tb_salario_celula")
BASKET_CELLS = ("trusted", "tb_cesta_celula")
# Withdrawn files; each gets a second row once the other tables are without it.
WITHDRAWN = ("raw", "tb_arquivo_retirado")
WITHDRAWN_COLUMNS = "file_path string, settled boolean"

LINE_KEY = ["file_path", "line_no"]
FILE_ORDER = ["landed_at", "file_path"]
GROUP = "nu_grupo"
# Groups of a new lake, and the mean number of series at which groups are split.
SERIES_GROUPS = 16
SERIES_PER_GROUP = 64


def series_group(groups: int) -> Column:
    return group_number("cd_serie", groups).alias(GROUP)


def _groups(lake: Lake, table: tuple[str, str] = BASKET_CELLS) -> int:
    return stored_groups(lake, *table, GROUP) or SERIES_GROUPS


def ensure_groups(lake: Lake) -> None:
    """Split the groups of the basket tables if they hold too many series.

    The cells are regrouped last: a run that stops before that starts over.
    """
    groups = _groups(lake)
    series = lake.table(*BASKET_CELLS).select("cd_serie").distinct().count()
    while series > groups * SERIES_PER_GROUP:
        groups *= 2
    for table in (L.TRUSTED_BASKET, L.REFINED_POWER, BASKET_CELLS):
        if _groups(lake, table) != groups and not lake.table(*table).isEmpty():
            regrouped = lake.table(*table).withColumn(GROUP, series_group(groups)).checkpoint(eager=True)
            lake.overwrite(regrouped, *table, partition_by=[GROUP])


def wage_cells(lines: DataFrame) -> DataFrame:
    """Typed wage cells with their file, from the cutoff on (not yet merged)."""
    typed = L.raw_wage(lines).select(
        parse_locale_number("value").alias("vl_salario"),
        period_month("data").alias("nu_mes"),
        period_year("data").alias("nu_ano"),
        *FILE_ORDER,
    )
    return period_cutoff(drop_null_keys(typed, ["nu_mes", "nu_ano"]), *L.WAGE_CUTOFF)


def basket_cells(lines: DataFrame, groups: int) -> DataFrame:
    """Typed basket cells with their file and series group (not yet merged)."""
    return L.typed_basket_cells(L.raw_basket(lines)).select("*", series_group(groups))


def _power(lake: Lake, basket: DataFrame, groups: int) -> DataFrame:
    return L.purchasing_power(lake.table(*L.TRUSTED_WAGE), basket).select("*", series_group(groups))


def ensure_tables(lake: Lake) -> None:
    """Start with empty tables unless an earlier run left its lines."""
    lake.create_zones()
    lake.create_empty(lake.spark.createDataFrame([], WITHDRAWN_COLUMNS), *WITHDRAWN)
    if lake.exists(*LINES):
        return
    lines = lake.spark.createDataFrame([], "file_path string, line_no int, line string, landed_at timestamp")
    wage, basket = wage_cells(lines), basket_cells(lines, SERIES_GROUPS)
    lake.overwrite(wage, *WAGE_CELLS)
    lake.overwrite(wage.select(*L.WAGE_COLUMNS), *L.TRUSTED_WAGE)
    lake.overwrite(basket, *BASKET_CELLS, partition_by=[GROUP])
    trusted = basket.withColumnRenamed("vl_raw", "vl_cesta").select(*L.BASKET_COLUMNS, GROUP)
    lake.overwrite(trusted, *L.TRUSTED_BASKET, partition_by=[GROUP])
    lake.overwrite(_power(lake, trusted, SERIES_GROUPS), *L.REFINED_POWER, partition_by=[GROUP])
    lake.overwrite(lines, *LINES)


def unseen_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Each line that is neither stored yet nor part of a withdrawn file, once."""
    fresh = lines.dropDuplicates(LINE_KEY).join(lake.table(*LINES).select(*LINE_KEY), LINE_KEY, "left_anti")
    return fresh.join(lake.table(*WITHDRAWN).select("file_path"), "file_path", "left_anti")


def whole_files(lake: Lake, fresh: DataFrame) -> DataFrame:
    """The fresh lines with the stored lines of the same files."""
    earlier = lake.table(*LINES).join(fresh.select("file_path").distinct(), "file_path", "left_semi")
    return earlier.unionByName(fresh.select(*earlier.columns))


def _merge_wage(lake: Lake, lines: DataFrame) -> tuple[DataFrame, bool]:
    """The wage cells merged with the lines' wages, and whether any month changed."""
    stored = lake.table(*WAGE_CELLS)
    merged = latest_per_key(
        stored.unionByName(wage_cells(lines)), ["nu_ano", "nu_mes"], FILE_ORDER
    ).checkpoint(eager=True)
    wages = merged.select(*L.WAGE_COLUMNS)
    changed = not wages.exceptAll(stored.select(*L.WAGE_COLUMNS)).isEmpty()
    if changed:
        lake.overwrite(wages, *L.TRUSTED_WAGE)
    return merged, changed


def _merge_basket(lake: Lake, lines: DataFrame) -> DataFrame:
    """Merge the lines' basket cells and refill their series; return the groups touched."""
    cells = latest_per_key(basket_cells(lines, _groups(lake)), ["cd_serie", "nu_ano", "nu_mes"], FILE_ORDER).checkpoint(eager=True)
    groups = cells.select(GROUP).distinct()
    stored = lake.table(*BASKET_CELLS).join(F.broadcast(groups), GROUP, "left_semi")
    merged = latest_per_key(
        stored.unionByName(cells.select(*stored.columns)), ["cd_serie", "nu_ano", "nu_mes"], FILE_ORDER
    ).checkpoint(eager=True)
    lake.overwrite_partitions(merged, *BASKET_CELLS)
    filled = fill_neighbour_mean(merged, ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_cesta")
    lake.overwrite_partitions(filled.select(*L.BASKET_COLUMNS, GROUP), *L.TRUSTED_BASKET)
    return groups


def refresh_increment(lake: Lake, lines: DataFrame) -> int:
    """Merge the files with unprocessed lines; return how many there were."""
    ensure_tables(lake)
    settle_withdrawals(lake)
    fresh = unseen_lines(lake, lines).checkpoint(eager=True)
    n_files = fresh.agg(F.count_distinct("file_path")).first()[0]
    if not n_files:
        return 0
    ensure_groups(lake)
    files = whole_files(lake, fresh).checkpoint(eager=True)
    wage, new_wage = _merge_wage(lake, files)
    groups = _merge_basket(lake, files)
    basket = lake.table(*L.TRUSTED_BASKET)
    if not new_wage:
        basket = basket.join(F.broadcast(groups), GROUP, "left_semi")
    lake.overwrite_partitions(_power(lake, basket, _groups(lake)), *L.REFINED_POWER)
    # These come last: a run that stops before them finds the same changes again.
    lake.overwrite(wage, *WAGE_CELLS)
    lake.append(fresh, *LINES)
    return n_files


def replace_groups(lake: Lake, rows: DataFrame, groups: DataFrame, table: tuple[str, str]) -> None:
    """Replace whole groups of a table partitioned by them by ``rows``, which may lack some."""
    rows = rows.checkpoint(eager=True)
    emptied = groups.join(rows.select(GROUP).distinct(), GROUP, "left_anti")
    if lake.table(*table).select(GROUP).join(emptied, GROUP, "left_semi").isEmpty():
        lake.overwrite_partitions(rows, *table)
        return
    # A write by partition leaves a group without rows as it was.
    others = lake.table(*table).join(groups, GROUP, "left_anti")
    lake.overwrite(others.unionByName(rows.select(*others.columns)).checkpoint(eager=True), *table, partition_by=[GROUP])


def identical_files(lines: DataFrame, file_path: str) -> DataFrame:
    """``file_path`` of the given file and of all files with the same lines in the same order."""
    place = F.row_number().over(Window.partitionBy("file_path").orderBy("line_no"))
    numbered = lines.dropDuplicates(LINE_KEY).select("file_path", "line", place.alias("place"))
    model = numbered.where(F.col("file_path") == file_path).select("place", F.col("line").alias("wanted")).checkpoint(eager=True)
    same = numbered.join(model, "place", "left").groupBy("file_path").agg(
        F.count("*").alias("n"), F.count_if(F.col("line") == F.col("wanted")).alias("n_same")
    )
    return same.where((F.col("n") == model.count()) & (F.col("n_same") == F.col("n"))).select("file_path")


def withdraw_files(lake: Lake, files: DataFrame) -> DataFrame:
    """Take landed files (``file_path``) out of the lake; return the refined rows.

    The values they had replaced return, months and series that only they held
    vanish, and gaps are filled anew. The files are noted first: if the run stops,
    the next withdrawal or refresh completes it. Withdrawing them again changes nothing.
    """
    ensure_tables(lake)
    noted = files.select("file_path").distinct().join(lake.table(*WITHDRAWN), "file_path", "left_anti").checkpoint(eager=True)
    if not noted.isEmpty():
        lake.append(noted.withColumn("settled", F.lit(False)), *WITHDRAWN)
    settle_withdrawals(lake)
    return lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)


def settle_withdrawals(lake: Lake) -> None:
    """Rebuild the series of withdrawn files from the lines of the remaining ones."""
    files = lake.table(*WITHDRAWN).groupBy("file_path").agg(F.bool_or("settled").alias("settled")).checkpoint(eager=True)
    pending = files.where("NOT settled")
    if pending.isEmpty():
        return
    groups, stored = _groups(lake), lake.table(*LINES)
    gone = stored.join(pending, "file_path", "left_semi").checkpoint(eager=True)
    kept = stored.join(files, "file_path", "left_anti")
    series = basket_cells(gone, groups).select("cd_serie", GROUP).distinct().checkpoint(eager=True)
    touched = series.select(GROUP).distinct()

    cells = lake.table(*BASKET_CELLS).join(touched, GROUP, "left_semi").join(series, "cd_serie", "left_anti")
    back = latest_per_key(basket_cells(kept, groups).join(series, "cd_serie", "left_semi"), ["cd_serie", "nu_ano", "nu_mes"], FILE_ORDER)
    cells = cells.unionByName(back.select(*cells.columns)).checkpoint(eager=True)
    filled = fill_neighbour_mean(cells, ["cd_serie"], ["nu_ano", "nu_mes"], "vl_raw", out="vl_cesta")
    filled = filled.select(*L.BASKET_COLUMNS, GROUP).checkpoint(eager=True)

    if not wage_cells(gone).isEmpty():
        wages = latest_per_key(wage_cells(kept), ["nu_ano", "nu_mes"], FILE_ORDER).checkpoint(eager=True)
        lake.overwrite(wages, *WAGE_CELLS)
        lake.overwrite(wages.select(*L.WAGE_COLUMNS), *L.TRUSTED_WAGE)
        # Any month may have another wage now, so all refined rows are due.
        others = lake.table(*L.TRUSTED_BASKET).join(touched, GROUP, "left_anti")
        lake.overwrite(_power(lake, others.unionByName(filled), groups).checkpoint(eager=True), *L.REFINED_POWER, partition_by=[GROUP])
    else:
        replace_groups(lake, _power(lake, filled, groups), touched, L.REFINED_POWER)
    replace_groups(lake, filled, touched, L.TRUSTED_BASKET)
    replace_groups(lake, cells, touched, BASKET_CELLS)
    # Comes last: a run that stops before it starts over.
    lake.append(pending.withColumn("settled", F.lit(True)), *WITHDRAWN)


def arrival_cutoffs(lines: DataFrame, runs: int) -> list:
    """The landing times that end each of ``runs`` arrival waves of about equal size."""
    shares = [(i + 1) / runs for i in range(runs)]
    times = lines.agg(F.percentile_approx("landed_at", shares)).first()[0] or []
    return sorted(set(times))


def replay(lake: Lake, lines: DataFrame, runs: int = 2) -> DataFrame:
    """Bring the lake up to date in ``runs`` arrival waves; return the refined rows.

    Each run sees the files landed up to its cutoff; the last one sees all.
    """
    for cut in arrival_cutoffs(lines, runs)[:-1]:
        refresh_increment(lake, lines.where(F.col("landed_at") <= F.lit(cut)))
    refresh_increment(lake, lines)
    return lake.table(*L.REFINED_POWER).select(*L.POWER_COLUMNS)


def run_landing_incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    return replay(Lake.fresh(spark), L.landing_lines(spark, root))
