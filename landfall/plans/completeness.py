"""Arrival days whose records seem not to have all landed yet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

COMPARED_WEEKS = (1, 2, 3, 4)
LEAST_DEVIATION = 4.0  # below what is expected, in units of the usual deviation
SPREAD_SCALE = 1.5  # makes the median distance comparable with a standard deviation


def _median(values):
    """The median of an array; of an even number the mean of the middle two, of none null."""
    ordered, n = F.sort_array(values), F.size(values)
    middle = lambda i: F.get(ordered, F.floor(i).cast("int"))
    return (middle((n - 1) / 2) + middle(n / 2)) / 2


def incomplete_arrival_days(cleaned: DataFrame, first_day: str, load_day: str) -> DataFrame:
    """For each port and day of the range (yyyyMMdd text) its arrivals, beside those of the same weekday before.

    `expected` is the median of up to four earlier weeks and `spread` the
    median distance from it. A day is `incomplete` when it lies further below
    than chance (the root of what is expected) or the port's usual ups and
    downs explain. Rows are counted per port and day first; a port then has
    one row for each calendar day.
    """
    counts = cleaned.where(F.col("date").between(first_day, load_day)).groupBy(F.col("i94port").alias("port_code"), "date").agg(F.count(F.lit(1)).alias("arrivals"))
    first, last = (F.lit(datetime.strptime(d, "%Y%m%d").date()) for d in (first_day, load_day))
    calendar = F.explode(F.sequence(first, last))
    days = counts.select("port_code").distinct().select("port_code", calendar.alias("_day")).select("port_code", F.date_format("_day", "yyyyMMdd").alias("date"))
    daily = days.join(counts, ["port_code", "date"], "left").withColumn("arrivals", F.coalesce("arrivals", F.lit(0)))
    in_order = Window.partitionBy("port_code").orderBy("date")
    earlier = F.array_compact(F.array(*[F.lag("arrivals", 7 * weeks).over(in_order) for weeks in COMPARED_WEEKS]))
    compared = daily.withColumn("_earlier", earlier).withColumn("expected", _median(F.col("_earlier")))
    compared = compared.withColumn("spread", _median(F.transform("_earlier", lambda n: F.abs(n - F.col("expected")))))
    usual = F.greatest(F.sqrt("expected"), SPREAD_SCALE * F.col("spread"))
    missing = F.coalesce(F.col("expected") - F.col("arrivals") > LEAST_DEVIATION * usual, F.lit(False))
    return compared.select("port_code", "date", "arrivals", "expected", "spread", missing.alias("incomplete"))
