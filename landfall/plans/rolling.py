"""Distinct visitors of any period, from small summaries stored for each arrival day.

A summary (a HyperLogLog sketch) stands for the visitors of one port and day
in at most 16 KB. Summaries can be merged, so that a visitor of several days
counts once, and a day that is loaded again replaces only its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SKETCH_BITS = 14  # 2^14 registers: the standard error is below 1%
STORED = "port_code string, visitors binary, date string"


def store_day_summaries(visits: DataFrame, root: str, days: Sequence[str]) -> None:
    """Replace the summaries of the given arrival days (yyyyMMdd text) by those of their facts.

    A day whose facts are all gone keeps an empty row, which replaces what was
    stored; other days' files aren't touched.
    """
    wanted = visits.sparkSession.createDataFrame([(int(d),) for d in days], "arrdate_id int")
    sketch = F.hll_sketch_agg("visitor_id", F.lit(SKETCH_BITS)).alias("visitors")
    found = visits.where(F.col("arrdate_id").isin([int(d) for d in days])).groupBy("arrdate_id", "port_code").agg(sketch)
    rows = wanted.join(found, "arrdate_id", "left").select("port_code", "visitors", F.col("arrdate_id").cast("string").alias("date"))
    rows.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(root)


def read_summaries(spark: SparkSession, root: str, first_day: str, last_day: str) -> DataFrame:
    """The stored summaries of the days of a period."""
    stored = spark.read.schema(STORED).parquet(root)
    return stored.where(F.col("date").between(first_day, last_day) & F.col("visitors").isNotNull())


def period_visitors(summaries: DataFrame) -> DataFrame:
    """The estimated distinct visitors of each port over all days of the summaries."""
    merged = F.hll_sketch_estimate(F.hll_union_agg("visitors")).cast("double")
    return summaries.groupBy("port_code").agg(merged.alias("visitors_estimate"))


def rolling_visitors(spark: SparkSession, root: str, first_day: str, last_day: str, window_days: int = 28) -> DataFrame:
    """For each day and port with arrivals in the window that ends on the day, its estimated distinct visitors.

    Only summaries are read. A port has at most one row for each calendar day.
    """
    first, last = (datetime.strptime(d, "%Y%m%d").date() for d in (first_day, last_day))
    summaries = read_summaries(spark, root, (first - timedelta(window_days - 1)).strftime("%Y%m%d"), last_day)
    dated = summaries.select("port_code", F.to_date("date", "yyyyMMdd").alias("_day"), "visitors")
    covers = F.explode(F.sequence(F.col("_day"), F.date_add("_day", window_days - 1)))
    wanted = dated.select("port_code", covers.alias("_day")).where(F.col("_day").between(first, last)).distinct()
    number = F.unix_date("_day")
    window = Window.partitionBy("port_code").orderBy(number).rangeBetween(1 - window_days, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("visitors").over(window)).cast("double")
    # days before the range only feed the windows
    both = wanted.withColumn("_wanted", F.lit(True)).join(dated, ["port_code", "_day"], "full")
    return both.withColumn("visitors_estimate", estimate).where("_wanted").select(F.date_format("_day", "yyyyMMdd").alias("date"), "port_code", "visitors_estimate")
