"""Lakes that outlive an application, and landing files that arrive in pieces. All rows are made up."""

from __future__ import annotations

import datetime as dt
import subprocess
import sys
from pathlib import Path

from serieslake.lake import Lake
from serieslake.plans import landing_jobs as L
from serieslake.streaming import landing as SL

SCHEMA = "file_path string, line_no int, line string, landed_at timestamp"


def _file(path: str, day: int, *lines: str) -> list[tuple]:
    return [(path, i, line, dt.datetime(2020, 1, day)) for i, line in enumerate(lines, 1)]


WAGE = _file("landing/salario-base/a.csv", 1, "Data;1 - Wage - R$", "01/2019;1.000,00", "02/2019;1.100,00", "Fonte;x")
BASKET = _file("landing/cesta-essencial/uf=01/a.csv", 1, "Data;7 - Basket - Lima - R$;8 - Basket -  - R$", "01/2019;200,00;100,00", "02/2019;-;110,00")
RESPELLED = _file("landing/cesta-essencial/uf=01/b.csv", 2, "Data;7 - Basket - LIMA - R$", "01/2019;250,00", "02/2019;275,00")
COPY = _file("landing/cesta-essencial/uf=01/c.csv", 3, *[row[2] for row in BASKET])

SECOND_APPLICATION = """
import sys
from pyspark.sql import SparkSession
from serieslake.lake import Lake
from serieslake.plans import landing_jobs as L
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "2").getOrCreate())
lake = Lake.open(spark, sys.argv[1])
before = sorted(map(tuple, spark.sql("SELECT nm_cidade, nu_mes, vl_poder_compra FROM refined.tb_poder_compra").collect()), key=str)
L.refresh(lake, spark.read.parquet(sys.argv[2]))
print(before, spark.table("refined.tb_poder_compra").count())
"""


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.select(*L.POWER_COLUMNS).collect()), key=str)


def test_a_later_application_finds_the_tables_by_name(spark, tmp_path):
    lake = Lake.open(spark, str(tmp_path / "lake"), "later_")
    L.refresh(lake, spark.createDataFrame(WAGE + BASKET, SCHEMA))
    spark.createDataFrame(WAGE + RESPELLED, SCHEMA).write.parquet(str(tmp_path / "lines"))
    done = subprocess.run(
        [sys.executable, "-c", SECOND_APPLICATION, str(tmp_path / "lake"), str(tmp_path / "lines")],
        capture_output=True, text=True, cwd=Path(__file__).parents[1], check=False,
    )
    assert done.returncode == 0, done.stderr[-3000:]
    want = "[('', 1, 10.0), ('', 2, 10.0), ('Lima', 1, 5.0), ('Lima', 2, 5.5)] 2"
    assert done.stdout.strip() == want


def test_empty_city_labels_survive_write_and_rename(spark):
    lake = Lake.fresh(spark)
    L.refresh(lake, spark.createDataFrame(WAGE + BASKET, SCHEMA))
    labels = "SELECT DISTINCT nm_cidade FROM {refined}.%s"
    assert {row.nm_cidade for row in lake.sql(labels % "tb_poder_compra").collect()} == {"Lima", ""}
    renamed = lake.rename("refined", "tb_poder_compra", "tb_novo")
    assert set(renamed.columns) == set(L.POWER_COLUMNS)
    assert {row.nm_cidade for row in lake.sql(labels % "tb_novo").collect()} == {"Lima", ""}


def test_pieces_respelled_cities_and_late_copies(spark):
    lake, everything = Lake.fresh(spark), WAGE + BASKET + RESPELLED + COPY
    # The basket file arrives in two pieces, the one with its header last.
    for batch in (WAGE[:2] + BASKET[1:], BASKET[:1], WAGE[2:] + RESPELLED, RESPELLED, COPY):
        SL.landing_batch(lake, spark.createDataFrame(batch, SCHEMA))
    full = L.refresh(Lake.fresh(spark), spark.createDataFrame(everything, SCHEMA))
    assert _rows(lake.table(*L.REFINED_POWER)) == _rows(full)
    copies = {row.file_path[-5]: row.duplicate_of for row in lake.table(*SL.FILE_CHECKS).collect()
              if "uf=01" in row.file_path}
    assert copies == {"a": COPY[0][0], "b": None, "c": BASKET[0][0]}
    assert lake.table(*SL.BAD_LINES).isEmpty()


def test_refresh_reads_a_folder_of_files(spark, tmp_path):
    for path, *_ in {row[0]: row for row in WAGE + BASKET}.values():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        text = "".join(f"{row[2]}\n" for row in WAGE + BASKET if row[0] == path)
        (tmp_path / path).write_text(text, encoding="utf-8")
    found = L.refresh_from_folder(Lake.fresh(spark), str(tmp_path))
    assert _rows(found) == _rows(L.refresh(Lake.fresh(spark), spark.createDataFrame(WAGE + BASKET, SCHEMA)))
