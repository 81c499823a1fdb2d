"""Joins of rows with one row for each of their groups, where one group may hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most this many groups can hold more than one row in so many each; only those are broadcast.
LARGE_GROUPS = 1000


def joined_by_group(rows: DataFrame, groups: DataFrame, keys: list[str], members: str, total: int) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which has one row for each value of ``keys``.

    ``members`` is the column with a group's number of rows, of ``total``.
    The few large groups are broadcast, so their rows stay where they are;
    all others are small enough for a shuffle by key.
    """
    large = F.col(members) * LARGE_GROUPS > total
    most = groups.where(large)
    rest = rows.join(F.broadcast(most.select(*keys)), keys, "left_anti")
    return rows.join(F.broadcast(most), keys).unionByName(rest.join(groups.where(~large).hint("merge"), keys))
