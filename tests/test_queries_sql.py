"""Each job's result equals the plain SQL statement of it, run by DuckDB over the same tables."""

import pytest
from compare import assert_same_rows

from landfall import jobs
from landfall.plans import reference_sql

FAST = [
    "average_stay", "business_visitors", "top_airline", "top_ports", "visitor_age_profile", "repeat_visitors",
    "port_state_flows", "mode_mix_by_month", "busiest_days_per_port", "arrival_rollup", "stay_length_histogram",
    "stay_length_by_visa", "monthly_port_visitors", "arrivals_by_country", "airline_monthly_share",
    "daily_arrivals", "distinct_visitor_rows", "visitor_conflicts", "conform_address_codes", "duplicate_report",
    "late_arrival_days", "build_mode_lookup", "build_location_lookup", "build_port_lookup", "build_address_lookup",
    "build_visa_lookup", "build_airline_lookup", "slice_code_list", "normalize_code_keys", "check_not_empty",
    "check_visitor_match", "check_foreign_keys", "orphan_code_report", "reconcile_row_counts",
    "export_lookups_json", "land_raw_parquet", "clean_arrivals", "distinct_arrival_dates",
    "distinct_departure_dates", "join_fact_visitor", "load_window_report",
    "build_visitor_history", "visitors_present", "overstay_report", "profile_raw_arrivals",
    "visits_as_of_arrival", "overlapping_stays", "stay_survival", "incomplete_arrival_days", "suggest_listed_codes",
]

WRITING = [
    "stage_day", "load_fact_day", "load_visitor_dimension", "load_time_dimension", "load_star_day",
    "backfill_star", "rebuild_visitor_dimension", "rebuild_time_dimension", "check_primary_keys",
    "check_column_rules", "denormalize_visits", "clean_new_filings", "reload_late_days",
]


@pytest.mark.parametrize("name", FAST + WRITING)
def test_job_matches_its_sql(spark, small_tables, name):
    sql = getattr(reference_sql, name.upper() + "_SQL")
    assert_same_rows(getattr(jobs, name)(spark, small_tables), small_tables, sql)


ODD = ["clean_arrivals", "build_port_lookup", "build_airline_lookup", "top_ports", "check_foreign_keys",
       "duplicate_report", "late_arrival_days", "visitor_conflicts", "slice_code_list", "backfill_star",
       "build_visitor_history", "visitors_present", "overstay_report", "profile_raw_arrivals",
       "visits_as_of_arrival", "stay_survival", "incomplete_arrival_days"]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables_give_the_sql_result(spark, data_root, name):
    """The small table copy with nulls, repeated rows and repeated keys."""
    odd = f"{data_root}/odd"
    assert_same_rows(getattr(jobs, name)(spark, odd), odd, getattr(reference_sql, name.upper() + "_SQL"))
