"""Visits in time: the visitor as of the arrival, stays that overlap, and how long visitors stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import date_text_to_key, stay_days
from landfall.model import MISSING_DATE_TEXT

MISSING_DATE_KEY = int(MISSING_DATE_TEXT)


def visits_as_of_arrival(facts: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact with the version of its visitor that applies on the arrival day; null where none does.

    `history` has the rows of `landfall.plans.stays.visitor_history`. The
    arrival days of a visitor are put in order with the versions, so each day
    takes the latest one before it. Facts are first reduced to distinct days
    and join these by visitor and day, so an id shared by very many facts has
    at most one row per calendar day in the ordering and is spread by day in
    the join.
    """
    version = F.struct("version", "age", "gender", "occup", date_text_to_key("valid_to").alias("until"))
    starts = history.select("visitor_id", date_text_to_key("valid_from").alias("day"), version.alias("_version"))
    asked = facts.select("visitor_id", F.col("arrdate_id").alias("day")).distinct()
    marks = starts.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    so_far = Window.partitionBy("visitor_id").orderBy("day", "_asked").rowsBetween(Window.unboundedPreceding, 0)
    known = marks.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_asked")
    applies = known.where(F.col("_version.until").isNull() | (F.col("day") < F.col("_version.until")))
    days = applies.select("visitor_id", F.col("day").alias("arrdate_id"), "_version.version", "_version.age", "_version.gender", "_version.occup")
    return facts.select("event_id", "visitor_id", "arrdate_id").join(days, ["visitor_id", "arrdate_id"], "left").select(
        "event_id", "visitor_id", "arrdate_id", "version", "age", "gender", "occup")


def overlapping_stays(facts: DataFrame, missing_visitor: int = -1) -> DataFrame:
    """Facts whose stay shares a night with another stay of the same visitor, with the number of these.

    Stays without a recorded departure, without a night or without a visitor
    id are left out. Of a visitor's stays those that begin before this one
    ends overlap it, less those that have ended by its arrival. Both numbers
    are running totals over the visitor's days, so no pairs of stays are made.
    These are about as many as the stays, so both joins sort and merge: the size
    that Spark expects of them can be far too small, and a broadcast copy too
    large for the driver.
    """
    nights = (F.col("depdate_id") != MISSING_DATE_KEY) & (F.col("depdate_id") > F.col("arrdate_id")) & (F.col("visitor_id") != missing_visitor)
    stays = facts.where(nights).select("event_id", "visitor_id", "arrdate_id", "depdate_id")
    mark = lambda day, begins, ends: F.struct(F.col(day).alias("day"), F.lit(begins).alias("begins"), F.lit(ends).alias("ends"))
    marks = stays.select("visitor_id", F.inline(F.array(mark("arrdate_id", 1, 0), mark("depdate_id", 0, 1))))
    days = marks.groupBy("visitor_id", "day").agg(F.sum("begins").alias("begins"), F.sum("ends").alias("ends"))
    in_order = Window.partitionBy("visitor_id").orderBy("day")
    before, so_far = (in_order.rowsBetween(Window.unboundedPreceding, last) for last in (-1, 0))
    totals = days.select("visitor_id", "day", F.coalesce(F.sum("begins").over(before), F.lit(0)).alias("_begun"), F.sum("ends").over(so_far).alias("_ended"))
    at = lambda day, kept: totals.select("visitor_id", F.col("day").alias(day), kept).hint("merge")
    counted = stays.join(at("depdate_id", "_begun"), ["visitor_id", "depdate_id"]).join(at("arrdate_id", "_ended"), ["visitor_id", "arrdate_id"])
    others = F.col("_begun") - F.col("_ended") - 1
    return counted.where(others > 0).select("event_id", "visitor_id", "arrdate_id", "depdate_id", others.alias("overlaps"))


def stay_survival(visits: DataFrame, report_day: str) -> DataFrame:
    """The estimated share of visitors who stay longer than each length of stay, per visa category.

    Stays that haven't ended by `report_day` (yyyyMMdd text) count as long as
    they have lasted by then (the Kaplan-Meier estimate). Facts are counted per
    category and length before these are put in order, at most one row for each
    number of days.
    """
    report = F.lit(int(report_day))
    left = F.col("depdate_id") != MISSING_DATE_KEY
    known = visits.where((F.col("arrdate_id") <= report) & (~left | (F.col("depdate_id") >= F.col("arrdate_id"))))
    has_ended = left & (F.col("depdate_id") <= report)
    until = F.when(has_ended, F.col("depdate_id")).otherwise(report)
    lengths = known.groupBy("visa_id", stay_days("arrdate_id", until).alias("days")).agg(
        F.count(F.lit(1)).alias("_stays"), F.count_if(has_ended).alias("ended"))
    longest_first = Window.partitionBy("visa_id").orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    ends = lengths.withColumn("at_risk", F.sum("_stays").over(longest_first)).where("ended > 0")
    shortest_first = Window.partitionBy("visa_id").orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    staying = F.product(1 - F.col("ended") / F.col("at_risk")).over(shortest_first)
    return ends.select("visa_id", "days", "at_risk", "ended", staying.alias("staying"))
