"""Physical plans: pruned scans, broadcasts only of bounded tables, no Python evaluation."""

import re

import pytest
from pyspark.sql import functions as F

from landfall import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


def test_distinct_count_questions_read_only_their_columns_and_skip_the_dedupe(spark, small_tables):
    # A distinct count is not changed by copies, so Catalyst drops the full-row deduplication.
    for name, columns in (("top_ports", {"cicid", "i94port", "arrdate"}),
                          ("top_airline", {"cicid", "airline", "arrdate"})):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        raw = [s for s in _read_schemas(plan) if "cicid" in s]
        assert raw and all({c.split(":")[0] for c in s.split(",")} == columns for s in raw), name
        keys = re.findall(r"HashAggregate\(keys=\[([^\]]*)\]", plan)
        assert all(k.count(",") < 19 for k in keys), name


def test_questions_run_without_python(spark, small_tables):
    for name in ("top_ports", "business_visitors", "top_airline", "average_stay", "check_foreign_keys"):
        plan = _plan(getattr(jobs, name)(spark, small_tables))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_lookups_are_broadcast_and_visitors_are_not(spark, small_tables):
    # With Spark's own size-based broadcasting off, only the hinted bounded dimensions are broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.denormalize_visits(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert plan.count("BroadcastExchange") >= 8
    visitor_join = [line for line in plan.splitlines() if "Join" in line and "visitor_id" in line]
    assert visitor_join and all("BroadcastHashJoin" not in line for line in visitor_join)


def test_day_filter_reaches_the_cleaned_partitions(spark, small_tables, scratch):
    from landfall.plans.star import staged_rows
    from landfall.sources.arrivals import read_cleaned

    cleaned = jobs._cleaned_on_storage(spark, small_tables, f"{scratch}/cleaned")
    plan = _plan(staged_rows(read_cleaned(spark, f"{scratch}/cleaned"), days=["20160401"]))
    assert "PartitionFilters: [isnotnull(date" in plan and "20160401" in plan
    assert cleaned.count() > 0


REPORTS = [
    "average_stay", "business_visitors", "top_airline", "top_ports", "visitor_age_profile", "repeat_visitors",
    "port_state_flows", "mode_mix_by_month", "busiest_days_per_port", "arrival_rollup", "stay_length_histogram",
    "stay_length_by_visa", "monthly_port_visitors", "arrivals_by_country", "airline_monthly_share",
    "daily_arrivals", "visitor_conflicts", "duplicate_report", "late_arrival_days", "build_port_lookup",
    "build_airline_lookup", "slice_code_list", "normalize_code_keys", "check_foreign_keys", "orphan_code_report",
    "reconcile_row_counts", "approx_port_visitors", "approx_stay_quantiles", "approx_top_airlines",
]
# extract_code_lists is left out: it orders only the marker lines (block openers and closers) of each
# document, and a dictionary table without a document column is a single document.


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first argument is an ordering or the frame, i.e. with no partition key."""
    found = []
    for spec in re.findall(r"windowspecdefinition\(([^,]*)", plan):
        first = spec.strip()
        if first.startswith("specifiedwindowframe") or " ASC " in first + " " or " DESC " in first + " ":
            found.append(first)
    return found


def test_window_check_detects_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(5)
    assert _unpartitioned_windows(_plan(df.withColumn("r", F.row_number().over(Window.orderBy("id")))))
    keyed = df.withColumn("r", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert not _unpartitioned_windows(_plan(keyed))


def test_no_window_runs_without_a_partition_key(spark, small_tables):
    for name in REPORTS:
        assert not _unpartitioned_windows(_plan(getattr(jobs, name)(spark, small_tables))), name


ONE_SCAN = [
    "average_stay", "business_visitors", "top_airline", "top_ports", "port_state_flows", "arrival_rollup",
    "stay_length_histogram", "stay_length_by_visa", "monthly_port_visitors", "arrivals_by_country",
    "approx_port_visitors", "approx_stay_quantiles", "repeat_visitors", "busiest_days_per_port",
    "mode_mix_by_month", "airline_monthly_share",
]


@pytest.mark.parametrize("name", ONE_SCAN)
def test_questions_scan_the_raw_arrivals_once_with_a_day_filter(spark, small_tables, name):
    plan = getattr(jobs, name)(spark, small_tables)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "FileScan" in line and "arrivals_raw" in line]
    assert len(scans) == 1
    assert "GreaterThanOrEqual(arrdate" in scans[0]
