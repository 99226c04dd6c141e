"""Two-way additive least squares: y = a[unit] + b[cell] + error.

With the cell effects eliminated, the unit effects solve a linear system
whose product with a vector is two grouped sums over the rows. Conjugate
gradients solve it, so the rows are never gathered by unit or by cell. Units
that share no cell with the others form their own connected component; a is
centred to mean 0 within each component.

The per-unit and per-cell vectors are DataFrames; they are checkpointed
each iteration so the plan stays short however many iterations run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class TwoWayFit:
    units: DataFrame  # unit, a, component, n_rows
    cells: DataFrame  # cell..., b
    iterations: int


def components(rows: DataFrame, unit: str, cell: list[str]) -> DataFrame:
    """Connected component of every unit in the unit-cell graph (min unit id)."""
    label = rows.select(unit).distinct().withColumn("component", F.col(unit)).checkpoint(eager=True)
    while True:
        by_cell = rows.join(label, unit).groupBy(*cell).agg(F.min("component").alias("_c"))
        fresh = rows.join(by_cell, cell).groupBy(unit).agg(F.min("_c").alias("component")).checkpoint(eager=True)
        changed = fresh.join(label.withColumnRenamed("component", "_old"), unit).where(
            F.col("component") != F.col("_old")
        )
        label = fresh
        if changed.limit(1).count() == 0:
            return label


def fit_two_way(rows: DataFrame, unit: str, cell: list[str], y: str, tol: float = 1e-12) -> TwoWayFit:
    """Least-squares unit and cell effects of ``y`` (rows weighted equally).

    Stops when the residual is ``tol`` times the first one. The method ends
    after as many steps as there are units but for rounding; a fit that takes
    over twice as many raises an error.
    """
    rows = rows.select(unit, *cell, F.col(y).cast("double").alias("_y")).checkpoint(eager=True)

    def cell_means(values: DataFrame, value: str) -> DataFrame:
        """Per unit, the sum over its rows of the mean ``value`` of their cells."""
        means = values.groupBy(*cell).agg(F.avg(value).alias("_m"))
        return rows.select(unit, *cell).join(means, cell).groupBy(unit).agg(F.sum("_m").alias("_means"))

    sums = rows.groupBy(unit).agg(F.count("*").alias("n_rows"), F.sum("_y").alias("_sum"))
    state = sums.join(cell_means(rows, "_y"), unit).select(
        unit, "n_rows", F.lit(0.0).alias("a"), (F.col("_sum") - F.col("_means")).alias("r")
    )
    # r: residual; p: search direction. Both are scaled by the rows per unit.
    state = state.withColumn("p", F.col("r") / F.col("n_rows")).checkpoint(eager=True)
    norm = F.sum(F.col("r") * F.col("r") / F.col("n_rows"))
    n_units, first = state.agg(F.count("*"), norm).first()
    it, size = 0, first
    while size and size > tol**2 * first:
        it += 1
        if it > 2 * n_units + 10:
            raise RuntimeError(f"the two-way fit did not converge in {it} steps")
        spread = cell_means(rows.join(state.select(unit, "p"), unit), "p")
        state = state.join(spread, unit).withColumn("q", F.col("n_rows") * F.col("p") - F.col("_means")).drop("_means").checkpoint(eager=True)
        curve = state.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        if curve <= 0:  # nothing left but rounding
            break
        step = size / curve
        state = state.withColumns({"a": F.col("a") + step * F.col("p"), "r": F.col("r") - step * F.col("q")}).drop("q")
        before, size = size, state.agg(norm).first()[0]
        state = state.withColumn("p", F.col("r") / F.col("n_rows") + size / before * F.col("p"))
    a = state.select(unit, "a", "n_rows")
    b = rows.join(a.select(unit, "a"), unit).groupBy(*cell).agg(F.avg(F.col("_y") - F.col("a")).alias("b"))
    comp = components(rows, unit, cell)
    a = a.join(comp, unit)
    centre = a.groupBy("component").agg(F.avg("a").alias("_m"))
    a = a.join(centre, "component").withColumn("a", F.col("a") - F.col("_m")).drop("_m")
    # Moving a component's units by -m moves its cells by +m.
    cells = b.join(rows.select(unit, *cell).dropDuplicates(cell), cell).join(
        comp, unit
    ).join(centre, "component").withColumn("b", F.col("b") + F.col("_m")).select(*cell, "b")
    return TwoWayFit(a.select(unit, "a", "component", "n_rows"), cells, it)
