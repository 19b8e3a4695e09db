"""Profiles of a table's columns: missing, blank and distinct values, and their range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame) -> DataFrame:
    """One row for each column of numbers or text, also of an empty table.

    One scan counts how often each column holds each value, which combines
    frequent values before the shuffle; the profile is read from these counts.
    """
    def cell(field: T.StructField):
        value, is_text = F.col(f"`{field.name}`"), isinstance(field.dataType, T.StringType)
        return F.struct(
            F.lit(field.name).alias("column_name"),
            (F.lit(None) if is_text else value).cast("double").alias("number"),
            (value if is_text else F.lit(None)).cast("string").alias("text"),
        )

    values = df.select(F.inline(F.array(*map(cell, df.schema.fields)))).groupBy("column_name", "number", "text").agg(
        F.count(F.lit(1)).alias("n"))
    number, text = F.col("number"), F.col("text")
    rows_where = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    missing = number.isNull() & text.isNull()
    profile = values.groupBy("column_name").agg(
        rows_where(missing).alias("null_rows"),
        rows_where(F.isnan(number)).alias("nan_rows"),
        rows_where(F.trim(text) == "").alias("blank_rows"),
        F.count_if(~missing).alias("distinct_values"),
        F.min(F.when(~F.isnan(number), number)).alias("min_number"),
        F.max(F.when(~F.isnan(number), number)).alias("max_number"),
        F.max(F.length(text)).alias("longest_text"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column_name string")
    return names.join(profile, "column_name", "left").fillna(0, ["null_rows", "nan_rows", "blank_rows", "distinct_values"])
