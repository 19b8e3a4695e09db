"""Visitors over time: versions of their attributes, presence in the country, and overstays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.model import MISSING_DATE_TEXT
from landfall.operators.cleaning import check_schema, cleaned_columns

UNIX_EPOCH_ORDINAL = datetime(1970, 1, 1).toordinal()


def visitor_history(cleaned: DataFrame) -> DataFrame:
    """Every version of a visitor's age, gender and occupation, with the days it applied.

    An arrival day counts with its smallest row. Rows are reduced to one for
    each visitor and day before a visitor's days are put in order, so an id
    shared by very many records has at most one row per calendar day.
    """
    days = (
        cleaned.where(F.col("date") != MISSING_DATE_TEXT)
        .groupBy("cicid", "date")
        .agg(F.min(F.struct("i94bir", "gender", "occup")).alias("_now"))
    )
    in_order = Window.partitionBy("cicid").orderBy("date")
    changes = days.withColumn("_before", F.lag("_now").over(in_order)).where(~F.col("_now").eqNullSafe(F.col("_before")))
    return changes.select(
        F.col("cicid").alias("visitor_id"),
        F.row_number().over(in_order).alias("version"),
        F.col("_now.i94bir").alias("age"),
        F.col("_now.gender").alias("gender"),
        F.col("_now.occup").alias("occup"),
        F.col("date").alias("valid_from"),
        F.lead("date").over(in_order).alias("valid_to"),
    )


def visitors_present(cleaned: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Arrivals, departures and visitors in the country for each calendar day of the range (yyyyMMdd text).

    Each stay adds one visitor on its first day that no earlier stay of the
    visitor covers and takes one away after its last, so stays aren't expanded
    into days. Equal stays are counted together first; a visitor has at most
    one row for each pair of days. Stays without a known arrival and
    departure in order are left out.
    """
    spark = cleaned.sparkSession
    first, last = (datetime.strptime(d, "%Y%m%d").toordinal() - UNIX_EPOCH_ORDINAL for d in (first_day, last_day))
    known = (F.col("arrdate") != MISSING_DATE_TEXT) & (F.col("depdate") != MISSING_DATE_TEXT)
    day_number = lambda c: F.unix_date(F.to_date(c, "yyyyMMdd"))
    stays = (
        cleaned.where(known & (F.col("depdate") >= F.col("arrdate")))
        .groupBy("cicid", day_number("arrdate").alias("_from"), day_number("depdate").alias("_to"))
        .agg(F.count(F.lit(1)).alias("_rows"))
    )
    earlier = Window.partitionBy("cicid").orderBy("_from", "_to").rowsBetween(Window.unboundedPreceding, -1)
    stays = stays.withColumn("_new", F.greatest("_from", F.max("_to").over(earlier) + 1))
    adds = (F.col("_new") <= F.col("_to")).cast("long")
    none = F.lit(0).cast("long")

    def event(day, arrivals, departures, change):
        in_range = day >= first  # what was before the range only tells who is there when it begins
        return F.struct(F.greatest(day, F.lit(first)).alias("day"), F.when(in_range, arrivals).alias("arrivals"),
                        F.when(in_range, departures).alias("departures"), change.alias("change"))

    events = F.array(event(F.col("_from"), F.col("_rows"), none, none), event(F.col("_to"), none, F.col("_rows"), none),
                     event(F.col("_new"), none, none, adds), event(F.col("_to") + 1, none, none, -adds))
    by_day = stays.select(F.inline(events)).where(F.col("day") <= last).groupBy("day").agg(
        *[F.sum(c).alias(c) for c in ("arrivals", "departures", "change")])
    calendar = spark.range(first, last + 1, numPartitions=1).select(F.col("id").cast("int").alias("day"))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)  # one row for each calendar day
    return calendar.join(by_day, "day", "left").select(
        F.date_format(F.date_from_unix_date("day"), "yyyyMMdd").alias("date"),
        F.coalesce("arrivals", none).alias("arrivals"),
        F.coalesce("departures", none).alias("departures"),
        F.coalesce(F.sum("change").over(so_far), none).alias("visitors"),
    )


def overstay_report(raw: DataFrame, report_day: str) -> DataFrame:
    """Visits per class of admission, by whether they lasted past the date of admission.

    `dtaddto` holds that date as MMddyyyy, or 'D/S' for no limit. A visit is a
    distinct cleaned record with its `dtaddto`. Every visit counts in one of
    no_limit, unclear (no readable date), left_late, not_left (no departure
    recorded and the limit before `report_day`) and within_limit.
    """
    visits = check_schema(raw).select(*cleaned_columns(), "dtaddto").dropDuplicates()
    text = F.col("dtaddto")
    limit = F.when(text.rlike("^[0-9]{8}$"), F.date_format(F.try_to_date(text, "MMddyyyy"), "yyyyMMdd"))
    left = F.col("depdate") != MISSING_DATE_TEXT
    kind = (
        F.when(text == "D/S", "no_limit")
        .when(limit.isNull(), "unclear")
        .when(left & (F.col("depdate") > limit), "left_late")
        .when(~left & (limit < report_day), "not_left")
        .otherwise("within_limit")
    )
    kinds = ("no_limit", "unclear", "left_late", "not_left", "within_limit")
    return visits.select("visatype", kind.alias("_kind")).groupBy("visatype").agg(
        F.count(F.lit(1)).alias("visits"), *[F.count_if(F.col("_kind") == k).alias(k) for k in kinds])
