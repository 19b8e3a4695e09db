"""Cleaning raw arrival records into typed, deduplicated, day-partitioned rows.

The whole transformation is one projection followed by one deduplication, so
Catalyst compiles it into a single code-generated stage before the shuffle.
Deduplication runs as a hash aggregate with a map-side partial step: copies of
one record, however many, collapse inside each map task before anything is
shuffled, so a group of copies holding a large share of the rows stays cheap.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import sas_days_to_text
from landfall.functions.values import int_or_sentinel
from landfall.model import (
    CLEANED_COLUMNS,
    DROPPED_COLUMNS,
    INT_SENTINELS,
    RAW_ARRIVAL_SCHEMA,
    STAGED_COLUMNS,
    TEXT_SENTINELS,
)


class SchemaMismatch(ValueError):
    """The input does not carry the expected columns and types."""


def check_schema(df: DataFrame, expected=RAW_ARRIVAL_SCHEMA) -> DataFrame:
    """Fail unless every expected column is present with its type; return the columns in order.

    Columns are matched by name, so files written with another column order
    are accepted; extra columns are ignored.
    """
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df.select(*[field.name for field in expected.fields])


def drop_columns(df: DataFrame, columns: Sequence[str] = DROPPED_COLUMNS) -> DataFrame:
    """Drop the raw columns the cleaned data does not keep."""
    return df.drop(*columns)


def fill_cast_int(df: DataFrame, sentinels: Mapping[str, int] = INT_SENTINELS) -> DataFrame:
    """Cast numeric columns to int, replacing null, NaN and overflow by each column's sentinel."""
    return df.withColumns({c: int_or_sentinel(c, v) for c, v in sentinels.items()})


def fill_strings(df: DataFrame, sentinels: Mapping[str, str] = TEXT_SENTINELS) -> DataFrame:
    """Replace null text by each column's sentinel; empty strings and other text stay."""
    return df.fillna(dict(sentinels))


def cleaned_columns() -> list[Column]:
    """The 20 cleaned columns as expressions over the raw columns."""
    exprs: dict[str, Column] = {}
    for c in STAGED_COLUMNS:
        if c in INT_SENTINELS:
            exprs[c] = int_or_sentinel(c, INT_SENTINELS[c])
        else:
            exprs[c] = F.coalesce(F.col(c), F.lit(TEXT_SENTINELS[c]))
    exprs["arrdate"] = sas_days_to_text(int_or_sentinel("arrdate", INT_SENTINELS["arrdate"]))
    exprs["depdate"] = sas_days_to_text(int_or_sentinel("depdate", INT_SENTINELS["depdate"]))
    exprs["year"] = exprs["i94yr"]
    exprs["month"] = exprs["i94mon"]
    exprs["date"] = exprs["arrdate"]
    return [exprs[c].alias(c) for c in CLEANED_COLUMNS]


def cleaned_date() -> Column:
    """The yyyyMMdd arrival date a raw record gets when cleaned ('19000101' when unknown)."""
    return sas_days_to_text(int_or_sentinel("arrdate", INT_SENTINELS["arrdate"]))


def clean_rows(raw: DataFrame) -> DataFrame:
    """Clean each raw record, without deduplicating (used per batch by the stream jobs)."""
    return raw.select(*cleaned_columns())


def clean_arrivals(raw: DataFrame) -> DataFrame:
    """Raw arrival records to the cleaned arrival rows, one per distinct cleaned record.

    Drops the unused columns first, so rows that differ only in a dropped
    column, or only as null versus its sentinel, become one row.
    """
    return clean_rows(check_schema(raw)).dropDuplicates()


def add_partition_columns(df: DataFrame) -> DataFrame:
    """Copy year, month and the arrival date text into the partition columns."""
    return df.withColumns({"year": F.col("i94yr"), "month": F.col("i94mon"), "date": F.col("arrdate")})
