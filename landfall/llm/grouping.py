"""Joining rows with the values of their group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 50_000


def with_group_values(rows: DataFrame, values: DataFrame, key: str) -> DataFrame:
    """Inner join with `values`, a stored table of one row for each `key`.

    Up to 50,000 groups are sent to all tasks, so that the rows of a large
    group stay spread as they are. More are joined by shuffle, where Spark
    splits the partitions of large groups.
    """
    small = values.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS
    return rows.join(F.broadcast(values) if small else values, key)


def with_copied_values(rows: DataFrame, values: DataFrame, key: str, copies: str) -> DataFrame:
    """Inner join of stored `rows` with stored `values`, which has for each `key` one row and in `copies` the number of `rows` with it.

    Keys with over 1/50,000 of all rows, of which there can't be more than
    50,000, are sent to all tasks; the others are joined by shuffle, where none
    of them weighs. `copies` is dropped.
    """
    total = values.agg(F.sum(copies)).first()[0] or 0
    often = F.col(copies) * BROADCAST_ROWS > total
    common = F.broadcast(values.where(often).drop(copies))
    rest = rows.join(common.select(key), key, "left_anti").join(values.where(~often).drop(copies), key)
    return rows.join(common, key).unionByName(rest)
