"""Groups of curves with a similar course, found by trimmed k-medians.

A group's centre is the median of its curves at each point in time, and the
curves that lie farthest from all centres don't count towards any centre. A few
odd curves can therefore neither move a group nor found one. Only the course
counts, not the level: the distance from a centre is the spread of the differences
around their mean. Points that a curve lacks are left out.

Several starts run side by side in the same jobs; the one with the smallest
distances wins. Curves are rows (curve, time, value) throughout, so neither the
number of curves nor that of points in time is bounded by a task's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _nearest(points: DataFrame, centres: DataFrame, key: str, time: str, k: int, slots: list[int]) -> DataFrame:
    """Each curve's nearest centre in every start: key, start, distance, slot, shift (the
    curve's mean height above the centre).

    Slot ``start * k + group`` is a group of one start. Where a group has no curve
    at some time, its centre is 0.
    """
    above = F.col("value") - F.coalesce(F.element_at("centres", F.col("slot")), F.lit(0.0))
    pairs = points.join(centres, time, "left").withColumn("slot", F.explode(F.lit(slots)))
    distances = pairs.groupBy(key, "slot").agg(F.stddev_pop(above).alias("distance"), F.avg(above).alias("shift"))
    best = distances.groupBy(key, F.floor(F.col("slot") / k).cast("int").alias("start")).agg(
        F.min(F.struct("distance", "slot", "shift")).alias("best")
    )
    return best.select(key, "start", "best.*")


def _centres(points: DataFrame, members: DataFrame, key: str, time: str) -> DataFrame:
    """Per time, the median height of every slot's members, moved to one level, as a map."""
    moved = points.join(members.select(key, "slot", "shift"), key).withColumn("value", F.col("value") - F.col("shift"))
    medians = moved.groupBy(time, "slot").agg(F.median("value").alias("value"))
    return medians.groupBy(time).agg(F.map_from_entries(F.collect_list(F.struct("slot", "value"))).alias("centres"))


def _draw(seed: int, *parts: str | Column) -> Column:
    """An even draw from (0, 1) that reruns repeat."""
    return (F.pmod(F.xxhash64(F.lit(seed), *parts), F.lit(1 << 30)) + 0.5) / (1 << 30)


def group_curves(
    points: DataFrame, key: str, time: str, value: str, k: int, trim: float = 0.1, starts: int = 12, rounds: int = 8, seed: int = 42
) -> DataFrame:
    """One row per curve: ``key``, ``cluster`` (0 to k - 1, largest first), ``distance``
    (from the group's centre) and ``odd`` (among the ``trim``
    share of curves that lie farthest off, which no centre counts).

    ``points`` has at most one row per curve and time; NULL values are left out. A
    curve is taken to run around 0 where a group has no other curves to compare.
    """
    points = points.where(F.col(value).isNotNull()).select(key, time, F.col(value).cast("double").alias("value")).checkpoint(eager=True)
    curves = points.select(key).distinct()
    seeds = curves.select(key, F.explode(F.lit(list(range(starts)))).alias("start"))

    def limits(near: DataFrame) -> DataFrame:
        """Per start, the distance that the trimmed curves exceed."""
        return near.groupBy("start").agg(F.percentile_approx("distance", 1 - trim, 10000).alias("limit"))

    # The first centres are single curves: one at random, then ones far from those
    # already chosen. Distances count up to the limit only, or odd curves would win.
    chosen = seeds.groupBy("start").agg(F.min_by(key, _draw(seed, key, "start")).alias(key)).withColumns({"slot": F.col("start") * k, "shift": F.lit(0.0)})
    chosen = chosen.checkpoint(eager=True)
    for group in range(1, k):
        slots = [start * k + i for start in range(starts) for i in range(group)]
        near = _nearest(points, _centres(points, chosen, key, time), key, time, k, slots).checkpoint(eager=True)
        wait = F.try_divide(-F.log(_draw(seed + group, key, "start")), F.least("distance", "limit"))
        far = near.join(limits(near), "start").groupBy("start").agg(F.min_by(key, F.coalesce(wait, F.lit(float("inf")))).alias(key))
        chosen = chosen.unionByName(far.withColumns({"slot": F.col("start") * k + group, "shift": F.lit(0.0)})).checkpoint(eager=True)

    slots, members, total = list(range(starts * k)), chosen, None
    for _ in range(rounds):
        near = _nearest(points, _centres(points, members, key, time), key, time, k, slots).checkpoint(eager=True)
        near = near.join(limits(near), "start")
        members = near.where(F.col("distance") <= F.col("limit"))
        sums = members.groupBy("start").agg(F.sum("distance").alias("total"))
        best = sums.agg(F.min(F.struct("total", "start")).alias("best")).first().best
        if best is None or (total is not None and best.total > 0.999 * total):
            break
        total = best.total
    if best is None:  # no curves at all
        return curves.select(key, F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"), F.lit(False).alias("odd"))
    final = near.where(F.col("start") == best.start)
    sizes = final.groupBy("slot").agg(F.count("*").alias("n"), F.min(key).alias("first")).collect()  # k rows
    number = {row.slot: i for i, row in enumerate(sorted(sizes, key=lambda row: (-row.n, row["first"])))}
    names = F.create_map(*[F.lit(x) for pair in number.items() for x in pair])
    return final.select(key, names[F.col("slot")].alias("cluster"), "distance", (F.col("distance") > F.col("limit")).alias("odd"))
