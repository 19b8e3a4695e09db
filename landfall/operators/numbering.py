"""Numbering rows within groups in a fixed order, without sending a group to one task.

`row_number() over (partition by g order by ...)` sorts each whole group in a
single task, so one large group (one busy arrival day) becomes the slowest
task of the job, or fails it. Here the rows are range-partitioned on
(group, order...) instead: Spark samples the sort keys and cuts even ranges,
so a large group spreads over many partitions. Each partition is sorted
locally; a row's number is its position within its partition's run of the
group plus the rows of that group in earlier partitions. Those per-partition
counts form a table of at most (partitions + groups) rows, which is the only
thing broadcast.

The range-partitioned, sorted and tagged rows are written once, as Parquet
under the session's shared scratch root, and both the counts and the numbers
are read from that copy: positions are fixed by one execution, so the result is
consistent even when the input is not deterministic (rows after a shuffle),
and a lost executor cannot change them. Sorted columns take a fraction of the
room that a checkpoint of the same rows needs, and the counts read only a few of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.session import new_scratch_dir


def number_within_groups(
    df: DataFrame,
    group_col: str,
    order_cols: Sequence[str],
    out_col: str = "n",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add `out_col`: 1, 2, ... within each value of `group_col`, ascending by `order_cols`.

    Rows equal in the group and every order column get distinct consecutive
    numbers in an unspecified order among themselves. The group column must
    have few distinct values compared with the row count (days, not ids):
    their per-partition counts are broadcast.
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group_col, *order_cols]
    tagged = (
        df.repartitionByRange(num_partitions, *keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_pos": F.monotonically_increasing_id()})
    )
    stored = new_scratch_dir(spark, "numbered")
    tagged.write.parquet(stored)
    tagged = spark.read.schema(tagged.schema).parquet(stored)
    counts = tagged.groupBy("_part", group_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_pos").alias("_first")
    )
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", group_col, "_first", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = tagged.join(F.broadcast(offsets), ["_part", group_col])
    position = F.col("_pos") - F.col("_first") + F.col("_before") + F.lit(1)
    return numbered.withColumn(out_col, position).drop("_part", "_pos", "_first", "_before")
