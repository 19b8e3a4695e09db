"""The star schema as DataFrames: staged rows, facts, dimensions and lookups.

These functions say what each star table holds, as lazy DataFrames over the
cleaned arrivals and the lookup text. The loaders in `landfall.plans.warehouse`
write them into tables one day (or one range of days) at a time; analytics can
also run on `Star` directly, in which case Catalyst prunes everything a query
does not read: the facts are a plain projection of the cleaned rows, with no
join, so a question over facts costs one scan and its own aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.dates import date_text_parts, date_text_to_key
from landfall.model import (
    CODE_LISTS,
    EVENT_ID_DAY_FACTOR,
    EVENT_ORDER_COLUMNS,
    FACT_COLUMNS,
    FACT_SOURCE_COLUMNS,
    STAGED_COLUMNS,
    STAR_TABLES,
)
from landfall.operators.codelists import build_airline_lookup, build_code_lookup
from landfall.operators.numbering import number_within_groups


def staged_rows(cleaned: DataFrame, first_day: str | None = None, last_day: str | None = None,
                days: Sequence[str] | None = None) -> DataFrame:
    """Cleaned rows of an arrival-day range (or list of days), with the 17 staging columns.

    Rows are chosen by their arrival date alone, so a row whose year or month
    column disagrees with its date is still staged under its date. On the
    partitioned cleaned dataset the filter prunes date folders.
    """
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col("date") >= first_day)
    if last_day is not None:
        cond = cond & (F.col("date") <= last_day)
    if days is not None:
        cond = cond & F.col("date").isin(list(days))
    return cleaned.where(cond).select(*STAGED_COLUMNS)


def visits_from_staged(staged: DataFrame) -> DataFrame:
    """One fact row per staged row (repeats kept), without its surrogate id."""
    cols = []
    for fact_col, src in FACT_SOURCE_COLUMNS.items():
        expr = date_text_to_key(src) if fact_col in ("arrdate_id", "depdate_id") else F.col(src)
        cols.append(expr.alias(fact_col))
    return staged.select(*cols)


def assign_event_ids(visits: DataFrame, num_partitions: int | None = None,
                     day_factor: int = EVENT_ID_DAY_FACTOR) -> DataFrame:
    """Add event_id = arrdate_id * 10^8 + the fact's number within its day.

    Facts are numbered from 1 in ascending order of all their other columns
    (text in binary order), so reloading a day gives the same ids. A day with
    10^8 (`day_factor`) facts or more makes the job fail rather than overflow
    into the next day's ids. Numbering spreads a busy day over many tasks (see
    `number_within_groups`).
    """
    numbered = number_within_groups(visits, "arrdate_id", EVENT_ORDER_COLUMNS, "_n", num_partitions)
    event_id = F.col("arrdate_id").cast("long") * F.lit(day_factor) + F.col("_n")
    checked = F.when(
        F.col("_n") >= day_factor,
        F.raise_error(F.concat(F.lit("too many facts for one day: "), F.col("arrdate_id").cast("string"))),
    ).otherwise(event_id)
    return numbered.select(checked.cast("long").alias("event_id"), *FACT_COLUMNS[1:])


def first_visitor_rows(staged: DataFrame) -> DataFrame:
    """One candidate dimension row per visitor id among staged rows.

    Attributes come from the visitor's earliest arrival date and, within that
    day, the row smallest by (age, gender, occupation), text in binary order.
    This equals loading the days one by one in order, each adding only ids it
    has not seen. A hash aggregate with partial aggregation: a very frequent
    id reduces to one row per map task before the shuffle.
    """
    best = F.min(F.struct("arrdate", "i94bir", "gender", "occup")).alias("_best")
    return staged.groupBy("cicid").agg(best).select(
        F.col("cicid").cast("long").alias("visitor_id"),
        F.col("_best.i94bir").alias("age"),
        F.col("_best.gender").alias("gender"),
        F.col("_best.occup").alias("occup"),
    )


def new_visitors(staged: DataFrame, stored_visitors: DataFrame) -> DataFrame:
    """Visitor rows for ids of the staged rows that no stored row has yet."""
    stored_ids = stored_visitors.select("visitor_id")
    return first_visitor_rows(staged).join(stored_ids, "visitor_id", "left_anti")


def time_rows(staged: DataFrame) -> DataFrame:
    """One dim_time row per distinct arrival or departure date of the staged rows, '19000101' included."""
    dates = staged.select(F.explode(F.array("arrdate", "depdate")).alias("d")).distinct()
    year, month, day = date_text_parts("d")
    return dates.select(
        date_text_to_key("d").alias("time_id"),
        year.alias("time_year"),
        month.alias("time_month"),
        day.alias("time_day"),
    )


def build_lookups(code_lines: DataFrame, airline_lines: DataFrame) -> dict[str, DataFrame]:
    """The six lookup dimensions from code-list lines and airline CSV lines."""
    out = {table: build_code_lookup(code_lines, name) for name, (table, *_rest) in CODE_LISTS.items()}
    out["dim_airline"] = build_airline_lookup(airline_lines)
    return out


def conform_to_schema(df: DataFrame, table: str) -> DataFrame:
    """Select a table's columns in table order with the table's types."""
    schema = STAR_TABLES[table]["schema"]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class Star:
    """The star a load of the days `first_day`..`last_day` produces, as lazy DataFrames.

    `stored_visitors` is the visitor dimension before the load. Dimensions
    other than visitors and time are the lookups. `visits` is the fact table
    without event ids; `fact_visit_event` adds them, and needs `cleaned` to
    be a deterministic scan (the stored cleaned dataset) for stable numbers.

    `cleaned_with_copies`, when given, holds the same cleaned rows before
    deduplication. The visitor and time dimensions only take a minimum or the
    distinct dates per key, which copies cannot change, so they are built
    from it and skip the full-row deduplication shuffle.
    """

    cleaned: DataFrame
    code_lines: DataFrame
    airline_lines: DataFrame
    stored_visitors: DataFrame
    first_day: str = "20160101"
    last_day: str = "20161231"
    cleaned_with_copies: DataFrame | None = None

    @cached_property
    def staged(self) -> DataFrame:
        return staged_rows(self.cleaned, self.first_day, self.last_day)

    @cached_property
    def staged_with_copies(self) -> DataFrame:
        source = self.cleaned if self.cleaned_with_copies is None else self.cleaned_with_copies
        return staged_rows(source, self.first_day, self.last_day)

    @cached_property
    def visits(self) -> DataFrame:
        return visits_from_staged(self.staged)

    @cached_property
    def fact_visit_event(self) -> DataFrame:
        return assign_event_ids(self.visits)

    @cached_property
    def lookups(self) -> dict[str, DataFrame]:
        return build_lookups(self.code_lines, self.airline_lines)

    @cached_property
    def dim_visitor(self) -> DataFrame:
        stored = conform_to_schema(self.stored_visitors, "dim_visitor")
        return stored.unionByName(conform_to_schema(new_visitors(self.staged_with_copies, stored), "dim_visitor"))

    @cached_property
    def dim_time(self) -> DataFrame:
        return time_rows(self.staged_with_copies)

    def table(self, name: str) -> DataFrame:
        if name in self.lookups:
            return self.lookups[name]
        return getattr(self, name)

    @property
    def dim_mode(self) -> DataFrame:
        return self.lookups["dim_mode"]

    @property
    def dim_location(self) -> DataFrame:
        return self.lookups["dim_location"]

    @property
    def dim_port(self) -> DataFrame:
        return self.lookups["dim_port"]

    @property
    def dim_address(self) -> DataFrame:
        return self.lookups["dim_address"]

    @property
    def dim_visa(self) -> DataFrame:
        return self.lookups["dim_visa"]

    @property
    def dim_airline(self) -> DataFrame:
        return self.lookups["dim_airline"]
