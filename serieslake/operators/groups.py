"""Hash groups whose number can grow with a table.

A group's number also tells how many groups there are: with n groups, a power
of two, the numbers run from n to 2n - 1. A partitioned table thus needs no
second place that says how its rows are grouped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from serieslake.lake import Lake


def group_number(key: str, groups: int) -> Column:
    """The group of a key among ``groups``, a power of two."""
    return (F.pmod(F.xxhash64(key), F.lit(groups)) + groups).cast("int")


def stored_groups(lake: Lake, zone: str, table: str, column: str) -> int | None:
    """How many groups a table partitioned by ``column`` has; None without rows."""
    first = lake.spark.sql(f"SHOW PARTITIONS {lake.name(zone, table)}").first()
    if first is None:
        return None
    number = int(first[0].split(f"{column}=")[1].split("/")[0])
    return 1 << number.bit_length() - 1
