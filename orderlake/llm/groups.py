"""Hand a group's values to its rows, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A group with more than one in so many rows is large. So there are fewer large groups than this.
LARGE_SHARE = 10_000


def stored(rows: DataFrame, path: str) -> DataFrame:
    """The rows as written to ``path``, so that a lost executor costs no earlier step."""
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def with_group_values(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows`` with the columns of their group, null where ``groups`` lacks it.

    ``groups`` has one row for each value of ``key``, with its number of rows in
    ``size``; ``total`` is the number of all rows. Large groups are few enough
    to broadcast, and their rows stay where they are. The others are shuffled.
    """
    is_large = F.col(size) * LARGE_SHARE > total
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    rest = rows.join(large.select(key), key, "left_anti")
    return rows.join(large, key).unionByName(rest.join(small, key, "left"))
