"""Loading the star schema into Parquet tables, one arrival day (or many) at a time.

The tables are catalog tables stored as Parquet under one root folder, one
folder per table. Staging and facts are partitioned by arrival day and carry
the table option `partitionOverwriteMode=dynamic`, so an overwrite replaces
exactly the days present in the new rows. Dimensions only ever grow by
appending keys they do not hold yet. Every step is therefore idempotent:
running a day again leaves the same tables, and the steps can be recovered by
re-running without a transaction. A backfill that was stopped goes on with the
days that it hadn't finished.

A multi-day load (`load_days`) writes each table once for the whole range,
not once per day: one scan of the cleaned data filtered on the range, one
dimension append, one fact write. Its result equals loading the days one by
one in ascending order, because a new visitor takes the attributes of its
earliest day (see `landfall.plans.star.first_visitor_rows`).
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.model import FACT_COLUMNS, LOOKUP_TABLE_NAMES, STAGED_COLUMNS, STAR_TABLE_NAMES, STAR_TABLES
from landfall.operators import quality
from landfall.plans import analytics
from landfall.plans.star import (
    assign_event_ids,
    conform_to_schema,
    first_visitor_rows,
    new_visitors,
    staged_rows,
    time_rows,
    visits_from_staged,
)

log = logging.getLogger(__name__)

def _sql_literal(value) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(int(value))


class Warehouse:
    """The star's tables under `root`, registered in a database of the session catalog.

    The database name derives from the root, so a new session attaching the
    same root finds the same tables.
    """

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "star_" + hashlib.sha1(self.root.encode()).hexdigest()[:12]
        self._made: set[str] = set()  # tables that this object created without data

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def tables(self, names: Sequence[str] = STAR_TABLE_NAMES) -> dict[str, DataFrame | None]:
        return {n: (self.table(n) if self.exists(n) else None) for n in names}

    # --- Definition ------------------------------------------------------

    def create_table(self, table: str) -> None:
        """Create one table if absent, attaching any data already in its folder."""
        if self.exists(table):
            return
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        spec = STAR_TABLES[table]
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spec["schema"].fields)
        parts = spec["partition_by"]
        ddl = f"CREATE TABLE IF NOT EXISTS {self.name(table)} ({cols}) USING parquet"
        if parts:
            ddl += " OPTIONS ('partitionOverwriteMode' 'dynamic')"
            ddl += f" PARTITIONED BY ({', '.join(parts)})"
        ddl += f" LOCATION '{self.path(table)}'"
        self.spark.sql(ddl)
        if parts:
            try:
                self.spark.sql(f"ALTER TABLE {self.name(table)} RECOVER PARTITIONS")
            except Exception as err:  # a new table's folder does not exist yet: nothing to recover
                if "FileNotFoundException" not in str(err):
                    raise
        if self.table(table).isEmpty():
            self._made.add(table)

    def create_tables(self) -> None:
        """Create the staging table, the fact table and the eight dimensions when absent."""
        for table in STAR_TABLES:
            self.create_table(table)

    def drop_tables(self, detach: bool = False) -> None:
        """Drop the tables with their data; one that doesn't exist is no error.

        Only data written through this object is removed. A table that held
        rows when it was attached makes the call fail before anything is
        dropped. With `detach` such a table is dropped from the catalog too,
        and its files stay for their owner to keep or delete.
        """
        present = [t for t in STAR_TABLES if self.exists(t)]
        attached = [t for t in present if t not in self._made]
        if detach:
            for table in attached:
                self.spark.sql(f"DROP TABLE {self.name(table)}")
            present = [t for t in present if t in self._made]
        elif attached:
            raise ValueError(f"tables with data of an earlier run aren't dropped: {', '.join(attached)}")
        for table in present:
            # dropping a table at a given place leaves its files, so these are overwritten by no rows first
            spec = STAR_TABLES[table]
            rows = self.spark.createDataFrame([], spec["schema"])
            writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
            writer.partitionBy(*spec["partition_by"]).parquet(self.path(table))
            self.spark.sql(f"DROP TABLE {self.name(table)}")

    # --- Writing ---------------------------------------------------------

    def _insert(self, df: DataFrame, table: str, overwrite: bool) -> None:
        """Insert by the table's column order (partition columns last), with the table's types."""
        order = self.table(table).columns
        conform_to_schema(df, table).select(*order).write.insertInto(self.name(table), overwrite=overwrite)

    def partition_values(self, table: str) -> list[str]:
        """Values of the table's single partition column, as text."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def drop_partitions(self, table: str, values: Sequence) -> None:
        """Remove the data of the given partitions (used when a reloaded day has no rows left)."""
        (part_col,) = STAR_TABLES[table]["partition_by"]
        schema = STAR_TABLES[table]["schema"]
        empty = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name != part_col
        )
        for v in values:
            spec = f"{part_col} = {_sql_literal(v)}"
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name(table)} PARTITION ({spec}) SELECT {empty} WHERE 1 = 0")
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS PARTITION ({spec})")

    def replace_days(self, rows: DataFrame, table: str, day_col: str, requested, written: set[str]) -> None:
        """Replace the requested days of a day-partitioned table by `rows`.

        Days that get rows are replaced by one dynamic-overwrite write; requested
        days outside `written` (the days `rows` holds, as text) that still hold
        old rows are emptied. `requested` is a predicate on the day value (text).
        """
        self._insert(rows, table, overwrite=True)
        stale = [v for v in self.partition_values(table) if requested(v) and v not in written]
        if stale:
            typed = stale if day_col == "arrdate" else [int(v) for v in stale]
            self.drop_partitions(table, typed)


def _day_predicate(first_day: str | None, last_day: str | None, days: Sequence[str] | None):
    chosen = set(days) if days is not None else None

    def requested(v: str) -> bool:
        if chosen is not None and v not in chosen:
            return False
        if first_day is not None and v < first_day:
            return False
        return not (last_day is not None and v > last_day)

    return requested


def _day_filter(column: str, first_day, last_day, days: Sequence | None):
    """The same choice of days as a condition on a column with values like those given."""
    cond = F.lit(True)
    if first_day is not None:
        cond = cond & (F.col(column) >= first_day)
    if last_day is not None:
        cond = cond & (F.col(column) <= last_day)
    if days is not None:
        cond = cond & F.col(column).isin(list(days))
    return cond


# --- The load steps ----------------------------------------------------------


def stage_days(wh: Warehouse, cleaned: DataFrame, first_day: str | None = None, last_day: str | None = None,
               days: Sequence[str] | None = None) -> DataFrame:
    """Replace the staged rows of the chosen arrival days by the cleaned rows of those days.

    Rows are chosen by their date alone. On the partitioned cleaned dataset
    this reads only the chosen date folders. Returns the staged rows of the days.
    """
    wh.create_table("staging_i94immi")
    rows = staged_rows(cleaned, first_day, last_day, days)
    requested = _day_predicate(first_day, last_day, days)
    # `date` names the folders of the cleaned dataset, so listing the days reads no data columns
    written = {r[0] for r in cleaned.where(_day_filter("date", first_day, last_day, days)).select("date").distinct().collect()}
    wh.replace_days(rows, "staging_i94immi", "arrdate", requested, written)
    return wh.table("staging_i94immi").where(_day_filter("arrdate", first_day, last_day, days))


def row_counts(wh: Warehouse, tables: Sequence[str]) -> dict[str, int]:
    """Row counts of several tables, computed by one Spark job."""
    parts = [wh.table(t).agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("t"), "n") for t in tables]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return {r.t: r.n for r in union.collect()}


def replace_lookup(wh: Warehouse, rows: DataFrame, table: str) -> None:
    """Write a lookup's rows as its dimension table, in place of what the table held."""
    wh.create_table(table)
    wh._insert(rows, table, overwrite=True)


def load_lookups_if_empty(wh: Warehouse, lookups: Mapping[str, DataFrame]) -> DataFrame:
    """Load each lookup into its table only when that table has no rows.

    Returns one row per table: table_name, loaded (rows were added now) and
    row_count (rows after the run).
    """
    for table in LOOKUP_TABLE_NAMES:
        wh.create_table(table)
    before = row_counts(wh, LOOKUP_TABLE_NAMES)
    empty = [t for t in LOOKUP_TABLE_NAMES if before[t] == 0]
    for table in empty:
        wh._insert(lookups[table], table, overwrite=False)
    after = row_counts(wh, LOOKUP_TABLE_NAMES) if empty else before
    results = [(t, t in empty, after[t]) for t in LOOKUP_TABLE_NAMES]
    return wh.spark.createDataFrame(results, "table_name string, loaded boolean, row_count bigint")


def load_lookup_if_empty(wh: Warehouse, rows: DataFrame, table: str) -> DataFrame:
    """Load one lookup into its table only when that has no rows; returns the table."""
    wh.create_table(table)
    if wh.table(table).isEmpty():
        wh._insert(rows, table, overwrite=False)
    return wh.table(table)


def seed_visitors(wh: Warehouse, stored_visitors: DataFrame) -> None:
    """Start an empty visitor dimension from previously stored visitor rows."""
    wh.create_table("dim_visitor")
    if wh.table("dim_visitor").isEmpty():
        wh._insert(stored_visitors, "dim_visitor", overwrite=False)


def load_visitors(wh: Warehouse, staged: DataFrame) -> DataFrame:
    """Append visitors the staged rows bring and the dimension lacks; stored rows are never rewritten.

    Returns the ids of the staged rows whose rows disagree on age, gender or
    occupation (the kept row is the earliest day's smallest one).
    """
    wh.create_table("dim_visitor")
    wh._insert(new_visitors(staged, wh.table("dim_visitor")), "dim_visitor", overwrite=False)
    return analytics.visitor_conflicts(staged)


def load_dates(wh: Warehouse, staged: DataFrame) -> None:
    """Append the staged rows' arrival and departure dates that dim_time lacks, each once."""
    wh.create_table("dim_time")
    known = wh.table("dim_time").select("time_id")
    wh._insert(time_rows(staged).join(known, "time_id", "left_anti"), "dim_time", overwrite=False)


def loaded_facts(wh: Warehouse, first_day: str | None = None, last_day: str | None = None,
                 days: Sequence[str] | None = None) -> DataFrame:
    """The stored facts of the chosen arrival days."""
    number = lambda day: None if day is None else int(day)
    keys = None if days is None else [int(d) for d in days]
    return wh.table("fact_visit_event").where(_day_filter("arrdate_id", number(first_day), number(last_day), keys))


def load_facts(wh: Warehouse, staged: DataFrame, first_day: str | None = None, last_day: str | None = None,
               days: Sequence[str] | None = None) -> DataFrame:
    """Replace the facts of the chosen days by one fact per staged row, with stable event ids.

    `staged` must be read from the staging table (a deterministic scan), which
    the numbering of event ids relies on. Returns the facts of the days.
    """
    wh.create_table("fact_visit_event")
    facts = assign_event_ids(visits_from_staged(staged))
    requested = _day_predicate(first_day, last_day, days)
    written = {v for v in wh.partition_values("staging_i94immi") if requested(v)}
    wh.replace_days(facts, "fact_visit_event", "arrdate_id", requested, written)
    return loaded_facts(wh, first_day, last_day, days)


@dataclass
class LoadResult:
    """What a star load wrote and what its checks found."""

    facts: DataFrame
    lookups: DataFrame
    checks: list[tuple] = field(default_factory=list)
    orphans: list[tuple] = field(default_factory=list)
    visitor_conflicts: int = 0


def load_days(
    wh: Warehouse,
    cleaned: DataFrame,
    lookups: Mapping[str, DataFrame],
    stored_visitors: DataFrame | None = None,
    first_day: str | None = None,
    last_day: str | None = None,
    days: Sequence[str] | None = None,
    fail_on_check: bool = True,
    unfinished: Sequence[str] | None = None,
) -> LoadResult:
    """The star load for a day, a range of days or a set of days, as one Spark job per table.

    In order: create missing tables; stage the days; fill empty lookup
    tables; seed an empty visitor dimension from `stored_visitors`; append new
    visitors and dates; replace the days' facts; then check that the star
    tables are not empty and that each of the days' facts matches exactly one
    visitor (raising `CheckFailed` after the writes when `fail_on_check`), and
    report foreign-key orphans without failing. If `unfinished` is given, only
    these days are written, while the checks still cover all chosen days.
    """
    wh.create_tables()
    to_write = days if unfinished is None else unfinished
    staged = stage_days(wh, cleaned, first_day, last_day, to_write)
    lookup_report = load_lookups_if_empty(wh, lookups)
    if stored_visitors is not None:
        seed_visitors(wh, stored_visitors)
    conflicts = load_visitors(wh, staged)
    load_dates(wh, staged)
    load_facts(wh, staged, first_day, last_day, to_write)

    facts = loaded_facts(wh, first_day, last_day, days)
    tables = wh.tables()
    fatal = quality.check_not_empty(wh.spark, tables).unionByName(
        quality.check_visitor_match(facts, tables["dim_visitor"])
    )
    fk = quality.check_foreign_keys(wh.spark, facts, tables)
    checks = [tuple(r) for r in fatal.unionByName(fk).collect()]
    orphans = [r for r in checks if r[0] == "foreign_key" and not r[4]]
    for r in orphans:
        log.warning("foreign-key orphans in fact_visit_event.%s: %s facts", r[2], r[3])
    n_conflicts = conflicts.count()
    if n_conflicts:
        log.warning("%s visitor ids have conflicting attributes in the loaded days", n_conflicts)
    result = LoadResult(facts, lookup_report, checks, orphans, n_conflicts)
    failed = [r for r in checks if r[0] != "foreign_key" and not r[4]]
    if failed:
        error = quality.CheckFailed([r[:4] for r in failed])
        if fail_on_check:
            raise error
        log.warning("%s", error)
    return result


def load_star_day(wh: Warehouse, cleaned: DataFrame, lookups: Mapping[str, DataFrame], day: str,
                  stored_visitors: DataFrame | None = None, fail_on_check: bool = True) -> LoadResult:
    """The whole daily load for one arrival day (yyyyMMdd text)."""
    return load_days(wh, cleaned, lookups, stored_visitors, days=[day], fail_on_check=fail_on_check)


def unfinished_days(wh: Warehouse, cleaned: DataFrame, first_day: str, last_day: str) -> list[str] | None:
    """The days of a range whose staged rows or facts aren't those of their cleaned rows; None if no day has facts.

    A load replaces a day's facts in one step, after the day's visitors and
    dates are stored, so a day with the right facts was loaded whole. Rows are
    compared by the sum of their hashes per day: what should be there counts
    as positive and what is there as negative, so a day that is right adds up to 0.
    """
    wh.create_tables()
    if not any(map(_day_predicate(first_day, last_day, None), wh.partition_values("fact_visit_event"))):
        return None

    def hashed(rows: DataFrame, table: str, day: str, columns: Sequence[str], sign: int) -> DataFrame:
        row = F.xxhash64(*[F.col(c).cast("string") for c in columns]).cast("decimal(20,0)")
        return rows.select(F.lit(table).alias("table"), F.col(day).cast("string").alias("date"), (sign * row).alias("row"))

    wanted = staged_rows(cleaned, first_day, last_day)
    staged = wh.table("staging_i94immi").where(_day_filter("arrdate", first_day, last_day, None))
    both = [
        hashed(wanted, "staged", "arrdate", STAGED_COLUMNS, 1),
        hashed(staged, "staged", "arrdate", STAGED_COLUMNS, -1),
        hashed(visits_from_staged(wanted), "facts", "arrdate_id", FACT_COLUMNS[1:], 1),
        hashed(loaded_facts(wh, first_day, last_day), "facts", "arrdate_id", FACT_COLUMNS[1:], -1),
    ]
    sums = reduce(DataFrame.unionByName, both).groupBy("table", "date").agg(F.sum("row").alias("difference"))
    return sorted(r.date for r in sums.where("difference != 0").select("date").distinct().collect())  # one row for each calendar day


def backfill_star(wh: Warehouse, cleaned: DataFrame, lookups: Mapping[str, DataFrame], first_day: str,
                  last_day: str, stored_visitors: DataFrame | None = None,
                  fail_on_check: bool = False, reload: bool = False) -> LoadResult:
    """Load every arrival day of an inclusive range, equal to loading them one by one in order.

    One scan of the range and one write per table, instead of a loop over
    days. Days whose stored rows are already those of the cleaned dataset keep
    their files, unless `reload` is set.
    Checks run over the range's facts; by default failures are reported, not
    raised, so a range is always loaded whole.
    """
    unfinished = None if reload else unfinished_days(wh, cleaned, first_day, last_day)
    return load_days(wh, cleaned, lookups, stored_visitors, first_day=first_day, last_day=last_day,
                     fail_on_check=fail_on_check, unfinished=unfinished)


def rebuild_visitor_dimension(wh: Warehouse, cleaned: DataFrame) -> DataFrame:
    """Replace the visitor dimension by one row per visitor of all cleaned rows, in one write.

    Each visitor keeps the row of its earliest arrival date, then the smallest
    (age, gender, occupation). Returns the conflicting ids report.
    """
    wh.create_table("dim_visitor")
    rows = first_visitor_rows(cleaned.select(*STAR_TABLES["staging_i94immi"]["schema"].fieldNames()))
    wh._insert(rows, "dim_visitor", overwrite=True)
    return analytics.visitor_conflicts(cleaned)


def rebuild_time_dimension(wh: Warehouse, cleaned: DataFrame) -> None:
    """Replace the time dimension by every arrival and departure date of the cleaned rows, in one write."""
    wh.create_table("dim_time")
    wh._insert(time_rows(cleaned), "dim_time", overwrite=True)
