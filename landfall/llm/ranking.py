"""Numbering the rows of large groups in order, in many tasks."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spread_fraction(*columns: Column, seed: int = 0) -> Column:
    """A fixed pseudo-random fraction in [0, 1) for the values of the columns."""
    return F.shiftrightunsigned(F.xxhash64(*columns, F.lit(seed)), 11) / float(1 << 53)


def with_rank(rows: DataFrame, group: str, fraction: str, ties: list[str], total: int) -> DataFrame:
    """Add `rank` (0, 1, ... in each group) and `group_rows` to rows ordered by `fraction`, then `ties`.

    `fraction` must spread each group's rows evenly over [0, 1); it is cut into
    about as many slices as the root of `total`, the number of all rows. Rows
    are sorted within a slice of a group, and start at the number of rows in
    the group's earlier slices, so neither the rows of a slice nor the slices
    of a group become many. `group` must not be null. Rows equal in all these
    columns get different ranks in any order.
    """
    slices = max(1, math.isqrt(total))
    cut = rows.withColumn("_slice", F.floor(F.col(fraction) * slices).cast("int"))
    whole = Window.partitionBy(group)
    earlier = whole.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(group, "_slice")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"), F.sum("_n").over(whole).alias("group_rows"))
    )
    within = Window.partitionBy(group, "_slice").orderBy(fraction, *ties)
    numbered = cut.withColumn("_place", F.row_number().over(within) - 1).join(starts, [group, "_slice"])
    return numbered.withColumn("rank", F.col("_start") + F.col("_place")).drop("_slice", "_place", "_start")
