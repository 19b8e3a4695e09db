"""Ready-made jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the input tables
(`arrivals_raw`, `stored_visitors`, `code_list_lines`, `dictionary_lines`,
`airline_csv_lines`, each a Parquet dataset named `<table>.parquet`) and
returns a DataFrame. Jobs that write (cleaning, loading, exports) write under
a fresh folder in the session's shared scratch root (`spark.checkpoint.dir`)
and return what they read back.

Questions over "the full star" use the star that a backfill of 2016 builds
from the inputs, with `stored_visitors` as the visitor dimension before the
load. They run on `landfall.plans.star.Star`, which expresses those tables
lazily; `backfill_star` writes the same tables and `tests/` check both agree.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from datetime import datetime
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.dates import SAS_EPOCH
from landfall.model import CLEANED_COLUMNS, CODE_LISTS, FACT_COLUMNS, LOOKUP_TABLE_NAMES, STAGED_COLUMNS, STAR_TABLE_NAMES, STAR_TABLES
from landfall.operators import cleaning, codelists, dependencies, nearest, profiling, quality
from landfall.operators.codelists import build_code_lookup
from landfall.plans import analytics, completeness, rolling, stays, visits, warehouse
from landfall.plans.cleaned_store import clean_to_storage, merge_new_filings
from landfall.plans.star import Star, build_lookups
from landfall.plans.warehouse import Warehouse, load_dates, load_facts, load_visitors, seed_visitors, stage_days
from landfall.session import new_scratch_dir
from landfall.sources.arrivals import read_cleaned, read_raw_arrivals
from landfall.sources.json_lookups import (
    export_json_lines,
    read_json_by_name,
    read_json_mapped,
    read_json_paths,
)
from landfall.sources.landing import land_parquet
from landfall.sources.text import read_headed_lines

log = logging.getLogger(__name__)

FULL_YEAR = ("20160101", "20161231")
PLACEHOLDER_CODES = ("XXX", "888", "UNK", "99", "unknown")  # listed, but they name no port, state or airline


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def raw_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw_arrivals(spark, f"{tables_dir.rstrip('/')}/arrivals_raw.parquet")


def cleaned_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned arrivals, computed (not stored) from the raw table."""
    return cleaning.clean_arrivals(raw_arrivals(spark, tables_dir))


def full_star(spark: SparkSession, tables_dir: str, first_day: str = FULL_YEAR[0],
              last_day: str = FULL_YEAR[1]) -> Star:
    """The star a backfill of the day range builds from the folder's tables.

    Raw records are chosen by their arrival day number, which Parquet can
    compare with its row groups' ranges, before any date text is made.
    """
    first, last = ((datetime.strptime(d, "%Y%m%d").date() - SAS_EPOCH).days for d in (first_day, last_day))
    raw = raw_arrivals(spark, tables_dir).where((F.col("arrdate") >= first) & (F.col("arrdate") < last + 1))
    return Star(
        cleaned=cleaning.clean_arrivals(raw),
        cleaned_with_copies=cleaning.clean_rows(raw),
        code_lines=read_table(spark, tables_dir, "code_list_lines"),
        airline_lines=read_table(spark, tables_dir, "airline_csv_lines"),
        stored_visitors=read_table(spark, tables_dir, "stored_visitors"),
        first_day=first_day,
        last_day=last_day,
    )


def stored_star(spark: SparkSession, tables_dir: str) -> Star:
    """The same star over the cleaned dataset on storage, which stable event ids need."""
    return replace(full_star(spark, tables_dir), cleaned=_cleaned_on_storage(spark, tables_dir, new_scratch_dir(spark, "cleaned")), cleaned_with_copies=None)


# --- The four questions -----------------------------------------------------


def average_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean stay of April 2016 arrivals."""
    return analytics.average_stay(full_star(spark, tables_dir).visits, 2016, 4)


def business_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct Business-visa visitors arriving in 2016."""
    star = full_star(spark, tables_dir)
    return analytics.business_visitors(star.visits, star.dim_visa, 2016, "Business")


def top_airline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airline with most distinct visitors in April 2016."""
    star = full_star(spark, tables_dir)
    return analytics.top_airline(star.visits, star.dim_airline, 2016, 4)


def top_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three ports with most distinct visitors in 2016."""
    star = full_star(spark, tables_dir)
    return analytics.top_ports(star.visits, star.dim_port, 2016, 3)


# --- Reports over the full star ----------------------------------------------


def visitor_age_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per ten-year age band and gender in the visitor dimension."""
    return analytics.visitor_age_profile(full_star(spark, tables_dir).dim_visitor)


def repeat_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitors with more than one visit."""
    return analytics.repeat_visitors(full_star(spark, tables_dir).visits)


def port_state_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and visitors from each port to each state in 2016."""
    star = full_star(spark, tables_dir)
    return analytics.port_state_flows(star.visits, 2016)


def mode_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each travel mode's share of the month's arrivals."""
    star = full_star(spark, tables_dir)
    return analytics.mode_mix_by_month(star.visits, star.dim_mode)


def busiest_days_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three busiest arrival days of each port."""
    return analytics.busiest_days_per_port(full_star(spark, tables_dir).visits, 3)


def arrival_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals by month, mode and visa with subtotals, for 2016."""
    star = full_star(spark, tables_dir)
    return analytics.arrival_rollup(star.visits, 2016)


def stay_length_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid stays of 2016 arrivals per stay-length bucket."""
    star = full_star(spark, tables_dir)
    return analytics.stay_length_histogram(star.visits, 2016)


def stay_length_by_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stay statistics per visa and mode for 2016 arrivals."""
    star = full_star(spark, tables_dir)
    return analytics.stay_length_by_visa(star.visits, star.dim_visa, star.dim_mode, 2016)


def monthly_port_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and distinct visitors per port and month."""
    star = full_star(spark, tables_dir)
    return analytics.monthly_port_visitors(star.visits, star.dim_port)


def arrivals_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and visitors per citizenship country and month."""
    star = full_star(spark, tables_dir)
    return analytics.arrivals_by_country(star.visits, star.dim_location)


def airline_monthly_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each airline's distinct visitors and share per month."""
    star = full_star(spark, tables_dir)
    return analytics.airline_monthly_share(star.visits)


def visits_as_of_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fact of the 2016 star with its visitor's age, gender and occupation on the arrival day."""
    star = stored_star(spark, tables_dir)
    return visits.visits_as_of_arrival(star.fact_visit_event, stays.visitor_history(star.cleaned))


def overlapping_stays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts of the 2016 star that share a night with another stay of the same visitor number."""
    return visits.overlapping_stays(stored_star(spark, tables_dir).fact_visit_event.checkpoint())


def stay_survival(spark: SparkSession, tables_dir: str, report_day: str = "20161231") -> DataFrame:
    """The share of visitors who stay longer than each length of stay, per visa category."""
    return visits.stay_survival(full_star(spark, tables_dir).visits, report_day)


def suggest_listed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every unlisted port, state and airline code of the facts the listed code it was most likely meant to be."""
    star = full_star(spark, tables_dir)
    dims = {"port_code": ("dim_port", "port_code"), "address_code": ("dim_address", "address_code"), "airline_iata": ("dim_airline", "iata_designator")}
    carried = star.visits.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("code")) for c in dims])))
    carried = carried.groupBy("column_name", "code").agg(F.count(F.lit(1)).alias("facts")).checkpoint()
    known = reduce(DataFrame.unionByName, [star.table(dim).select(F.lit(c).alias("column_name"), F.col(key).alias("code")) for c, (dim, key) in dims.items()])
    known = known.where(F.col("code").isNotNull()).distinct()
    unlisted = carried.where(F.col("code").isNotNull()).join(known, ["column_name", "code"], "left_anti")
    listed = known.where(~F.col("code").isin(*PLACEHOLDER_CODES)).join(carried, ["column_name", "code"], "left").fillna(0, ["facts"])
    return nearest.nearest_listed_codes(unlisted, listed)


def rolling_port_visitors(spark: SparkSession, tables_dir: str, first_day: str = FULL_YEAR[0], last_day: str = FULL_YEAR[1], window_days: int = 28) -> DataFrame:
    """Each port's distinct visitors of the past 28 days, from summaries stored for each arrival day."""
    root = new_scratch_dir(spark, "visitor-summaries")
    days = [d.strftime("%Y%m%d") for d in pd.date_range(*FULL_YEAR)]
    rolling.store_day_summaries(full_star(spark, tables_dir).visits, root, days)
    return rolling.rolling_visitors(spark, root, first_day, last_day, window_days)


# --- Reports over the cleaned arrivals -----------------------------------------


def daily_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned records and distinct visitors per arrival day."""
    return analytics.daily_arrivals(cleaned_arrivals(spark, tables_dir))


def distinct_visitor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitor attribute combinations of the cleaned arrivals."""
    return analytics.distinct_visitor_rows(cleaned_arrivals(spark, tables_dir))


def visitor_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor ids whose cleaned rows disagree on age, gender or occupation."""
    return analytics.visitor_conflicts(cleaned_arrivals(spark, tables_dir))


def build_visitor_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each visitor's age, gender and occupation, with the days it applied."""
    return stays.visitor_history(cleaned_arrivals(spark, tables_dir))


def visitors_present(spark: SparkSession, tables_dir: str, first_day: str = FULL_YEAR[0],
                     last_day: str = FULL_YEAR[1]) -> DataFrame:
    """Visitors in the country on each calendar day, with the day's arrivals and departures."""
    return stays.visitors_present(cleaned_arrivals(spark, tables_dir), first_day, last_day)


def overstay_report(spark: SparkSession, tables_dir: str, report_day: str = "20161231") -> DataFrame:
    """Visits per class of admission that lasted past the date of admission."""
    return stays.overstay_report(raw_arrivals(spark, tables_dir), report_day)


def profile_raw_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every raw arrival column."""
    return profiling.profile_columns(raw_arrivals(spark, tables_dir))


def find_column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which raw arrival columns, alone or in pairs, determine others with one exception in 1,000 rows."""
    return dependencies.find_dependencies(raw_arrivals(spark, tables_dir), largest_set=2, one_in=1000)


def incomplete_arrival_days(spark: SparkSession, tables_dir: str, first_day: str = FULL_YEAR[0], load_date: str = "20160915") -> DataFrame:
    """Ports and arrival days that seem to lack records, among those filed by the load date."""
    filed = raw_arrivals(spark, tables_dir).where(F.col("dtadfile") <= load_date)
    return completeness.incomplete_arrival_days(cleaning.clean_arrivals(filed), first_day, load_date)


def conform_address_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned arrivals with unlisted state codes sent to '99'."""
    address = build_code_lookup(read_table(spark, tables_dir, "code_list_lines"), "address")
    return analytics.conform_codes(cleaned_arrivals(spark, tables_dir), "i94addr", address, "address_code", "99")


# --- Lookups -------------------------------------------------------------------------


def store_lookup(spark: SparkSession, rows: DataFrame, table: str, root: str) -> DataFrame:
    """Write a lookup as its dimension table, export it as JSON Lines unless that exists, and read the table."""
    wh = Warehouse(spark, f"{root}/warehouse")
    warehouse.replace_lookup(wh, rows, table)
    export_json_lines(wh.table(table), f"{root}/{table}.json", single_file=True)
    return wh.table(table)


def _code_lookup(spark: SparkSession, tables_dir: str, list_name: str) -> DataFrame:
    rows = build_code_lookup(read_table(spark, tables_dir, "code_list_lines"), list_name)
    return store_lookup(spark, rows, CODE_LISTS[list_name][0], new_scratch_dir(spark, "lookup"))


def build_mode_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travel-mode dimension from its code list, stored and exported."""
    return _code_lookup(spark, tables_dir, "mode")


def build_location_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Country dimension from its code list, stored and exported."""
    return _code_lookup(spark, tables_dir, "location")


def build_port_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port-of-entry dimension from its code list, stored and exported."""
    return _code_lookup(spark, tables_dir, "port")


def build_address_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State address dimension from its code list, stored and exported."""
    return _code_lookup(spark, tables_dir, "address")


def build_visa_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visa category dimension from its code list, stored and exported."""
    return _code_lookup(spark, tables_dir, "visa")


def build_airline_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airline dimension from the airline CSV text, stored and exported."""
    rows = codelists.build_airline_lookup(read_table(spark, tables_dir, "airline_csv_lines"))
    return store_lookup(spark, rows, "dim_airline", new_scratch_dir(spark, "lookup"))


def load_airline_file(spark: SparkSession, path: str) -> DataFrame:
    """The airline dimension of a new warehouse, filled from a comma-separated file with a header line."""
    columns, lines = read_headed_lines(spark, path)
    wh = Warehouse(spark, new_scratch_dir(spark, "airlines"))
    return warehouse.load_lookup_if_empty(wh, codelists.build_airline_lookup(lines, columns=columns), "dim_airline")


def extract_code_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code lists cut out of the label dictionary."""
    return codelists.extract_code_lists(read_table(spark, tables_dir, "dictionary_lines"))


def slice_code_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and labels cut at the fixed positions of the per-list scripts."""
    return codelists.slice_code_list(read_table(spark, tables_dir, "code_list_lines"))


def normalize_code_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Port and airline lookups keyed by normalized codes."""
    return codelists.normalize_code_keys(
        _code_lookup(spark, tables_dir, "port"), build_airline_lookup(spark, tables_dir)
    )


# --- Cleaning, landing and merging --------------------------------------------


def _cleaned_on_storage(spark: SparkSession, tables_dir: str, root: str) -> DataFrame:
    """Clean the raw table into a partitioned dataset at `root` and read it back."""
    clean_to_storage(raw_arrivals(spark, tables_dir), root)
    return read_cleaned(spark, root)


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean every raw record into the day-partitioned dataset and read it back."""
    root = new_scratch_dir(spark, "cleaned")
    return _cleaned_on_storage(spark, tables_dir, root).select(*CLEANED_COLUMNS)


def land_raw_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw records as a Parquet copy and read them back."""
    root = new_scratch_dir(spark, "landed")
    return land_parquet(spark, raw_arrivals(spark, tables_dir), root)


def clean_new_filings(spark: SparkSession, tables_dir: str, cutoff: str = "20160630") -> DataFrame:
    """Clean the records filed up to the cutoff, then merge every later (or undated) filing."""
    root = new_scratch_dir(spark, "cleaned")
    raw = raw_arrivals(spark, tables_dir)
    filed_by_cutoff = F.col("dtadfile").isNotNull() & (F.col("dtadfile") <= cutoff)
    clean_to_storage(raw.where(filed_by_cutoff), root)
    merge_new_filings(spark, raw.where(~filed_by_cutoff | F.col("dtadfile").isNull()), root)
    return read_cleaned(spark, root).select(*CLEANED_COLUMNS)


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw, cleaned and removed records per arrival day."""
    return analytics.duplicate_report(raw_arrivals(spark, tables_dir), cleaned_arrivals(spark, tables_dir))


def late_arrival_days(spark: SparkSession, tables_dir: str, load_date: str = "20160915") -> DataFrame:
    """Arrival days that received records filed after the load date."""
    return analytics.late_arrival_days(raw_arrivals(spark, tables_dir), load_date)


def sample_arrivals_by_day(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                           seed: int = 7) -> DataFrame:
    """A 1% uniform sample of the cleaned records, the same for the same seed."""
    return analytics.sample_rows(cleaned_arrivals(spark, tables_dir), fraction, seed)


# --- Loading the star -----------------------------------------------------------


def _lookups(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return build_lookups(read_table(spark, tables_dir, "code_list_lines"),
                         read_table(spark, tables_dir, "airline_csv_lines"))


def _fresh_warehouse(spark: SparkSession, tables_dir: str) -> tuple[Warehouse, DataFrame]:
    """A new warehouse and the cleaned dataset on storage, both under a fresh scratch folder."""
    root = new_scratch_dir(spark, "star")
    cleaned = _cleaned_on_storage(spark, tables_dir, f"{root}/cleaned")
    return Warehouse(spark, f"{root}/warehouse"), cleaned


def _fact_columns(df: DataFrame) -> DataFrame:
    return df.select(*FACT_COLUMNS)


def stage_day(spark: SparkSession, tables_dir: str, day: str = "20160401") -> DataFrame:
    """Stage one arrival day; returns the staging table's rows for the day."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    return stage_days(wh, cleaned, days=[day]).select(*STAGED_COLUMNS)


def load_fact_day(spark: SparkSession, tables_dir: str, day: str = "20160401") -> DataFrame:
    """Stage one day and load its facts with stable ids; returns the day's facts."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    staged = stage_days(wh, cleaned, days=[day])
    return _fact_columns(load_facts(wh, staged, days=[day]))


def _report_conflicts(conflicts: DataFrame, shown: int = 20) -> None:
    """Log how many visitor ids have rows that disagree, with the smallest of these ids."""
    number = conflicts.count()
    if number:
        ids = [r.visitor_id for r in conflicts.select("visitor_id").orderBy("visitor_id").limit(shown).collect()]
        log.warning("%d visitor ids have rows that disagree on age, gender or occupation, among them %s", number, ids)


def load_visitor_dimension(spark: SparkSession, tables_dir: str, day: str = "20160401") -> DataFrame:
    """Append the day's new visitors to the stored visitor dimension; returns the dimension."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    seed_visitors(wh, read_table(spark, tables_dir, "stored_visitors"))
    _report_conflicts(load_visitors(wh, stage_days(wh, cleaned, days=[day])))
    return wh.table("dim_visitor")


def load_time_dimension(spark: SparkSession, tables_dir: str, day: str = "20160401") -> DataFrame:
    """Add the day's arrival and departure dates to an empty time dimension; returns it."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    load_dates(wh, stage_days(wh, cleaned, days=[day]))
    return wh.table("dim_time")


def load_lookups_if_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the six lookup tables of a new warehouse; reports what was loaded."""
    wh = Warehouse(spark, new_scratch_dir(spark, "star"))
    return warehouse.load_lookups_if_empty(wh, _lookups(spark, tables_dir))


def load_star_day(spark: SparkSession, tables_dir: str, day: str = "20160401") -> DataFrame:
    """The whole daily star load for one day; returns the day's facts.

    A load whose checks fail has written everything before it ends with its
    error, which is logged here, so the day's facts are returned all the same.
    """
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    try:
        warehouse.load_star_day(wh, cleaned, _lookups(spark, tables_dir), day,
                                read_table(spark, tables_dir, "stored_visitors"))
    except quality.CheckFailed as failure:
        log.error("the load of %s ended with an error: %s", day, failure)
    return _fact_columns(warehouse.loaded_facts(wh, days=[day]))


def backfilled_warehouse(spark: SparkSession, tables_dir: str, first_day: str = FULL_YEAR[0],
                         last_day: str = FULL_YEAR[1]) -> Warehouse:
    """A new warehouse holding the star a backfill of the range builds."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    warehouse.backfill_star(wh, cleaned, _lookups(spark, tables_dir), first_day, last_day,
                            read_table(spark, tables_dir, "stored_visitors"))
    return wh


def backfill_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every day of 2016; returns the loaded facts."""
    wh = backfilled_warehouse(spark, tables_dir)
    return _fact_columns(wh.table("fact_visit_event"))


def reset_star_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drop the tables of the backfilled star with their data and create them empty; counts rows before and after."""
    wh = backfilled_warehouse(spark, tables_dir)
    before = warehouse.row_counts(wh, list(STAR_TABLES))
    wh.drop_tables()
    wh.create_tables()
    after = warehouse.row_counts(wh, list(STAR_TABLES))
    rows = [(t, before[t], after[t]) for t in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_after bigint")


def reload_late_days(spark: SparkSession, tables_dir: str, load_date: str = "20160915") -> DataFrame:
    """Backfill with the records filed by the load date, then reload the days that got late records."""
    root = new_scratch_dir(spark, "star")
    raw = raw_arrivals(spark, tables_dir)
    lookups = _lookups(spark, tables_dir)
    stored = read_table(spark, tables_dir, "stored_visitors")
    wh = Warehouse(spark, f"{root}/warehouse")

    clean_to_storage(raw.where(F.col("dtadfile").isNotNull() & (F.col("dtadfile") <= load_date)),
                     f"{root}/cleaned_on_time")
    warehouse.backfill_star(wh, read_cleaned(spark, f"{root}/cleaned_on_time"), lookups,
                            FULL_YEAR[0], load_date, stored)

    late_days = sorted(r[0] for r in analytics.late_arrival_days(raw, load_date).select("date").collect())
    clean_to_storage(raw, f"{root}/cleaned_all")
    result = warehouse.load_days(wh, read_cleaned(spark, f"{root}/cleaned_all"), lookups, days=late_days,
                                 fail_on_check=False)
    return _fact_columns(result.facts)


def rebuild_visitor_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the visitor dimension from all cleaned records; returns it."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    _report_conflicts(warehouse.rebuild_visitor_dimension(wh, cleaned))
    return wh.table("dim_visitor")


def rebuild_time_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the time dimension from all cleaned records; returns it."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    warehouse.rebuild_time_dimension(wh, cleaned)
    return wh.table("dim_time")


# --- Checks and reports on the loaded star ---------------------------------------------


def check_not_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the nine star tables after the 2016 backfill; raises when one is empty."""
    star = full_star(spark, tables_dir)
    tables = {n: star.table(n) for n in STAR_TABLE_NAMES if n != "fact_visit_event"}
    tables["fact_visit_event"] = star.visits
    counted = quality.check_not_empty(spark, tables)
    results = spark.createDataFrame(counted.collect(), counted.schema)  # nine rows, so that the star is computed once
    quality.raise_on_failures(results)
    return results


def check_visitor_match(spark: SparkSession, tables_dir: str, raise_on_failure: bool = False) -> DataFrame:
    """Facts of the 2016 star that match no visitor row or several; raises if there are any and it is asked to."""
    star = full_star(spark, tables_dir)
    result = quality.check_visitor_match(star.visits, star.dim_visitor)
    if raise_on_failure:
        quality.raise_on_failures(result)
    return result


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan facts per foreign key of the 2016 star."""
    star = full_star(spark, tables_dir)
    return quality.check_foreign_keys(spark, star.visits, {n: star.table(n) for n in STAR_TABLE_NAMES[:-1]})


def orphan_code_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact code of the 2016 star without a dimension row, with its fact count."""
    star = full_star(spark, tables_dir)
    return quality.foreign_key_orphans(star.visits, {n: star.table(n) for n in STAR_TABLE_NAMES[:-1]})


def check_column_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL and text-length violations per column of the backfilled star."""
    wh = backfilled_warehouse(spark, tables_dir)
    return quality.check_column_rules(wh.tables())


def check_primary_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary-key values per table of the backfilled star."""
    wh = backfilled_warehouse(spark, tables_dir)
    return quality.check_primary_keys(wh.tables())


def denormalize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact of the backfilled star with its foreign keys resolved."""
    t = backfilled_warehouse(spark, tables_dir).tables()
    return analytics.denormalize_visits(
        t["fact_visit_event"], t["dim_visitor"], t["dim_location"], t["dim_port"], t["dim_address"],
        t["dim_mode"], t["dim_visa"], t["dim_airline"], t["dim_time"],
    )


def reconcile_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows against loaded facts per day for the 2016 star."""
    wh, cleaned = _fresh_warehouse(spark, tables_dir)
    warehouse.backfill_star(wh, cleaned, _lookups(spark, tables_dir), *FULL_YEAR, read_table(spark, tables_dir, "stored_visitors"))
    return analytics.reconcile_row_counts(cleaned, wh.table("fact_visit_event"))


def load_window_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each step of the nightly loads ran and whether it ended by 7 o'clock."""
    return analytics.load_windows(read_table(spark, tables_dir, "load_step_log"))


# --- Lookup exports -------------------------------------------------------------


def export_lookups_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the six lookups as JSON Lines (skipping existing exports) and read them back by name."""
    root = new_scratch_dir(spark, "exports")
    lookups = _lookups(spark, tables_dir)
    parts = []
    for table in LOOKUP_TABLE_NAMES:
        path = f"{root}/{table}.json"
        export_json_lines(lookups[table], path, single_file=(table == "dim_airline"))
        back = read_json_by_name(spark, path, STAR_TABLES[table]["schema"])
        key, label = (("iata_designator", "airline_name") if table == "dim_airline"
                      else back.columns[:2])
        parts.append(back.select(F.lit(table).alias("lookup"), F.col(key).cast("string").alias("code"),
                                 F.col(label).alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_mapped_lookups(spark: SparkSession, folder: str, skip_lines: int = 1) -> DataFrame:
    """The codes and labels of the five code lists' exports in a folder, read through their mapping files.

    `<dim>.json` holds a lookup's rows after `skip_lines` leading lines, and
    `<dim>.jsonpaths` names the field for each of its columns.
    """
    parts = []
    for table in LOOKUP_TABLE_NAMES:
        if table != "dim_airline":
            paths = read_json_paths(spark, f"{folder}/{table}.jsonpaths")
            rows = read_json_mapped(spark, f"{folder}/{table}.json", STAR_TABLES[table]["schema"], paths, skip_lines)
            code, label = rows.columns[:2]
            parts.append(rows.select(F.lit(table).alias("lookup"), F.col(code).cast("string").alias("code"), F.col(label).alias("label")))
    return reduce(DataFrame.unionByName, parts)


# --- Approximate answers -----------------------------------------------------------


def approx_port_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct visitors per port for 2016."""
    star = full_star(spark, tables_dir)
    return analytics.approx_port_visitors(star.visits, 2016)


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate stay percentiles per visa code for 2016."""
    star = full_star(spark, tables_dir)
    return analytics.approx_stay_quantiles(star.visits, 2016)


def approx_top_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airlines with at least 1% of 2016's airline arrivals."""
    star = full_star(spark, tables_dir)
    return analytics.approx_top_airlines(star.visits, 2016)


# --- Single-purpose pieces of the load ----------------------------------------------


def distinct_arrival_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-dimension rows of every distinct arrival date of the cleaned records."""
    return analytics.arrival_dates(cleaning.clean_rows(raw_arrivals(spark, tables_dir)))


def distinct_departure_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-dimension rows of every distinct departure date of the cleaned records."""
    return analytics.departure_dates(cleaning.clean_rows(raw_arrivals(spark, tables_dir)))


def join_fact_visitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2016 facts joined with their visitor rows."""
    star = full_star(spark, tables_dir)
    return analytics.join_fact_visitor(star.visits, star.dim_visitor)
