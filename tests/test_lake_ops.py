"""Lake operations: rename and drop, SQL rollup, export, preview, order, files."""

from __future__ import annotations
from serieslake.lake import Lake
from serieslake.plans import landing_jobs as L


def test_tasks_share_the_folders_of_small_tables(spark):
    cells = [(month, 2020, series, f"City {series}", 1.0) for series in range(40) for month in (1, 2)]
    basket = spark.createDataFrame(cells, "nu_mes int, nu_ano int, cd_serie long, nm_cidade string, vl_cesta double")
    stored = L.write_trusted_basket(Lake.fresh(spark).create_zones(), basket)
    assert sorted(map(tuple, stored.collect())) == sorted(cells)
    files = [path.rsplit("/", 1)[1] for path in stored.inputFiles()]
    assert len(files) == 40
    assert len({name.split("-")[1] for name in files}) > 4  # the number of the task that wrote the file
