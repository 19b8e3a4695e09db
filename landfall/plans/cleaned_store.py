"""The cleaned arrival dataset on storage: full rewrite and incremental merge.

The dataset is Parquet partitioned by year, month and date. A full write
range-partitions rows on those columns followed by record columns, so each
task holds a contiguous run of days and writes one file per day it holds,
while a very large day is cut into several tasks by the record columns;
adaptive execution merges small neighbouring ranges. Without this every task
would write a small file into every day. Copies of a record share a range, so
they are dropped there and the rows are shuffled once; only records with very
many copies are reduced before it. A merge appends only rows the dataset lacks, and
only into the days they belong to: other days' files are never touched, a
repeated merge finds nothing to add, and a merge interrupted part way is
completed by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.model import CLEAN_PARTITION_COLUMNS, CLEANED_COLUMNS
from landfall.operators.cleaning import check_schema, clean_arrivals, clean_rows
from landfall.sources.arrivals import read_cleaned


# Record columns that split one day's rows into ranges when a day is large.
SPLIT_COLUMNS = ("cicid", "depdate", "i94port")

# Rows of one record number in a sample of a hundredth from which its copies are dropped before the shuffle, too.
MANY_SAMPLED_ROWS = 100


def frequent_numbers(rows: DataFrame, many: int = MANY_SAMPLED_ROWS) -> list[int]:
    """Record numbers with very many rows, estimated from a sample of a hundredth of the rows.

    At most the 1,000 most frequent ones, so any other has under a thousandth
    of the rows. Only the column of record numbers is read.
    """
    sampled = rows.select("cicid").sample(0.01, seed=1).groupBy("cicid").count().where(F.col("count") >= many)
    return [r.cicid for r in sampled.orderBy(F.desc("count")).limit(1000).collect()]


def distinct_by_day(rows: DataFrame, frequent: Sequence[int] = (), partition_by: Sequence[str] = CLEAN_PARTITION_COLUMNS) -> DataFrame:
    """The distinct rows, in one shuffle that gives each task a contiguous run of days.

    Copies with one of the `frequent` record numbers are dropped within each
    task before the shuffle, too, so that they don't all meet in one task.
    """
    if frequent:
        often = F.col("cicid").isin(list(frequent))
        rows = rows.where(~often).unionByName(rows.where(often).dropDuplicates())
    keys = [*partition_by, *SPLIT_COLUMNS]
    record = Window.partitionBy(*keys, *[c for c in rows.columns if c not in keys]).orderBy(*partition_by)
    by_day = rows.repartitionByRange(*keys)
    return by_day.withColumn("_copy", F.row_number().over(record)).where(F.col("_copy") == 1).drop("_copy")


def write_cleaned(cleaned: DataFrame, root: str, partition_by: Sequence[str] = CLEAN_PARTITION_COLUMNS) -> None:
    """Replace the whole dataset at `root` by the cleaned rows, partitioned by year, month and date.

    Days without rows go too, whatever overwrite mode the session has.
    """
    _write_by_day(cleaned.select(*CLEANED_COLUMNS).repartitionByRange(*partition_by, *SPLIT_COLUMNS), root, partition_by)


def _write_by_day(rows: DataFrame, root: str, partition_by: Sequence[str]) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*partition_by).parquet(root)


def clean_to_storage(raw: DataFrame, root: str) -> None:
    """Clean every raw record and replace the dataset at `root` with the distinct results."""
    rows = clean_rows(check_schema(raw))
    _write_by_day(distinct_by_day(rows, frequent_numbers(rows)), root, CLEAN_PARTITION_COLUMNS)


def rows_to_add(spark: SparkSession, new_cleaned: DataFrame, root: str) -> DataFrame:
    """The distinct cleaned rows the dataset at `root` does not hold yet.

    Only the date partitions the new rows fall in are read; their dates are
    listed on the driver, which is at most one value per calendar day.
    """
    new_cleaned = new_cleaned.select(*CLEANED_COLUMNS).distinct()
    dates = [r[0] for r in new_cleaned.select("date").distinct().collect()]
    if not dates:
        return new_cleaned
    stored = read_cleaned(spark, root).where(F.col("date").isin(dates))
    return new_cleaned.join(stored, list(CLEANED_COLUMNS), "left_anti")


def merge_cleaned(spark: SparkSession, new_cleaned: DataFrame, root: str,
                  partition_by: Sequence[str] = CLEAN_PARTITION_COLUMNS) -> list[str]:
    """Append new cleaned rows into their date partitions; returns the dates that gained rows."""
    additions = rows_to_add(spark, new_cleaned, root).persist()
    try:
        gained = sorted(r[0] for r in additions.select("date").distinct().collect())
        if gained:
            additions.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(root)
    finally:
        additions.unpersist()
    return gained


def merge_new_filings(spark: SparkSession, new_raw: DataFrame, root: str) -> list[str]:
    """Clean newly filed raw records and merge them into the cleaned dataset at `root`."""
    return merge_cleaned(spark, clean_arrivals(new_raw), root)
