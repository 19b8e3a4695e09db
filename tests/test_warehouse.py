"""Load scenarios of the star warehouse on invented arrival rows."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from rows import raw_df, raw_row

from landfall import jobs
from landfall.model import FACT_COLUMNS
from landfall.operators.cleaning import clean_arrivals
from landfall.plans import warehouse as wh_mod
from landfall.plans.cleaned_store import write_cleaned
from landfall.plans.star import Star
from landfall.plans.warehouse import Warehouse
from landfall.sources.arrivals import read_cleaned

APR1, APR2, APR3 = 20545.0, 20546.0, 20547.0


def _code_lines(spark):
    lines = [
        ("mode", "\t1 = 'Air'"), ("mode", "\t9 = 'Not reported'"),
        ("location", "   101 =  'NORTHLAND '"), ("location", "   999 =  'UNKNOWN'"), ("location", "   239 = 'X'"),
        ("port", "   'PAA'\t=\t'PORT A, S1'"), ("port", "   'XXX'\t=\t'UNKNOWN'"),
        ("address", "\t'S1'='STATE ONE'"), ("address", "\t'99'='OTHER'"),
        ("visa", '   1 = "Business"'), ("visa", '   2 = "Pleasure"'),
    ]
    return spark.createDataFrame(
        [(n, i + 1, line) for i, (n, line) in enumerate(lines)], "list_name string, line_no long, line string"
    )


def _airline_lines(spark):
    lines = ["airline_name,iata_designator,digit_code,icao_designator,country_or_territory", "Air One,A1,001,AAA,X"]
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(lines)], "line_no long, line string")


def _stored(spark):
    return spark.createDataFrame([(900, 40, "M", "unknown")], "visitor_id long, age int, gender string, occup string")


def _setup(spark, scratch, rows):
    write_cleaned(clean_arrivals(raw_df(spark, rows)), f"{scratch}/cleaned")
    cleaned = read_cleaned(spark, f"{scratch}/cleaned")
    lookups = Star(cleaned, _code_lines(spark), _airline_lines(spark), _stored(spark)).lookups
    return Warehouse(spark, f"{scratch}/wh"), cleaned, lookups


def _facts(wh):
    return sorted(tuple(r) for r in wh.table("fact_visit_event").select(*FACT_COLUMNS).collect())


DAY_ROWS = [
    raw_row(cicid=1.0, arrdate=APR1, depdate=APR3),
    raw_row(cicid=2.0, arrdate=APR1, depdate=None, i94mon=3.0),  # month disagrees with the date
    raw_row(cicid=2.0, arrdate=APR1, i94bir=31.0, depdate=None),  # a second age for visitor 2
    raw_row(cicid=3.0, arrdate=APR2, depdate=APR3),
    raw_row(cicid=900.0, arrdate=APR2, i94visa=None, i94addr="QQ"),  # stored visitor, no visa, unlisted state
]


def test_one_day_load(spark, scratch):
    wh, cleaned, lookups = _setup(spark, scratch, DAY_ROWS)
    result = wh_mod.load_star_day(wh, cleaned, lookups, "20160401", _stored(spark))
    facts = result.facts.collect()
    assert len(facts) == 3 and all(r.arrdate_id == 20160401 for r in facts)
    assert sorted(r.event_id for r in facts) == [2016040100000001, 2016040100000002, 2016040100000003]
    times = sorted(r.time_id for r in wh.table("dim_time").collect())
    assert times == [19000101, 20160401, 20160403]  # arrival and departure dates, each once
    visitors = sorted(tuple(r) for r in wh.table("dim_visitor").collect())
    assert visitors == [(1, 30, "F", "unknown"), (2, 30, "F", "unknown"), (900, 40, "M", "unknown")]
    assert result.visitor_conflicts == 1
    staged = wh.table("staging_i94immi").collect()
    assert {r.i94mon for r in staged} == {3, 4}


def test_reloading_a_day_that_became_empty_removes_it(spark, scratch):
    wh, cleaned, lookups = _setup(spark, scratch, DAY_ROWS)
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160402", _stored(spark))
    write_cleaned(clean_arrivals(raw_df(spark, DAY_ROWS[3:])), f"{scratch}/cleaned2")
    shrunk = read_cleaned(spark, f"{scratch}/cleaned2")
    wh_mod.load_star_day(wh, shrunk, lookups, "20160401", _stored(spark))
    assert wh.table("staging_i94immi").where(F.col("arrdate") == "20160401").count() == 0
    assert wh.table("fact_visit_event").where(F.col("arrdate_id") == 20160401).count() == 0
    assert wh.table("fact_visit_event").where(F.col("arrdate_id") == 20160402).count() == 2


def test_backfill_equals_day_by_day_and_survives_a_rerun(spark, scratch):
    rows = DAY_ROWS + [raw_row(cicid=3.0, arrdate=APR3, i94bir=50.0), raw_row(cicid=4.0, arrdate=APR3)]
    wh, cleaned, lookups = _setup(spark, scratch, rows)
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160403", _stored(spark))
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160403", _stored(spark))
    daily = Warehouse(spark, f"{scratch}/daily")
    for day in ("20160401", "20160402", "20160403"):
        wh_mod.load_star_day(daily, cleaned, lookups, day, _stored(spark), fail_on_check=False)
    for table in ("fact_visit_event", "dim_visitor", "dim_time", "dim_port", "staging_i94immi"):
        a = sorted(tuple(r) for r in wh.table(table).collect())
        b = sorted(tuple(r) for r in daily.table(table).collect())
        assert a == b, table
    visitor3 = [r for r in wh.table("dim_visitor").collect() if r.visitor_id == 3]
    assert [r.age for r in visitor3] == [30]  # taken from its earliest day


def test_backfill_matches_the_lazy_star(spark, scratch):
    wh, cleaned, lookups = _setup(spark, scratch, DAY_ROWS)
    wh_mod.backfill_star(wh, cleaned, lookups, "20160101", "20161231", _stored(spark))
    star = Star(cleaned, _code_lines(spark), _airline_lines(spark), _stored(spark))
    lazy_facts = sorted(tuple(r) for r in star.fact_visit_event.collect())
    assert lazy_facts == _facts(wh)
    for table in ("dim_visitor", "dim_time", "dim_mode", "dim_airline"):
        assert sorted(map(tuple, star.table(table).collect())) == sorted(map(tuple, wh.table(table).collect()))


def test_lookups_load_only_into_empty_tables(spark, scratch):
    wh, _, lookups = _setup(spark, scratch, DAY_ROWS)
    first = {r.table_name: (r.loaded, r.row_count) for r in wh_mod.load_lookups_if_empty(wh, lookups).collect()}
    second = {r.table_name: (r.loaded, r.row_count) for r in wh_mod.load_lookups_if_empty(wh, lookups).collect()}
    assert all(loaded for loaded, _ in first.values())
    assert not any(loaded for loaded, _ in second.values())
    assert {k: n for k, (_, n) in first.items()} == {k: n for k, (_, n) in second.items()}
    assert first["dim_mode"][1] == 2


def test_the_day_load_job_returns_the_facts_and_names_the_failed_check(spark, scratch, caplog):
    tables = {
        "arrivals_raw": raw_df(spark, [raw_row(cicid=900.0, arrdate=APR1)]),
        "stored_visitors": _stored(spark).union(_stored(spark)),  # the visitor is stored twice
        "code_list_lines": _code_lines(spark),
        "airline_csv_lines": _airline_lines(spark),
    }
    for name, rows in tables.items():
        rows.write.parquet(f"{scratch}/{name}.parquet")
    facts = jobs.load_star_day(spark, scratch, "20160401").collect()
    assert [(r.event_id, r.visitor_id) for r in facts] == [(2016040100000001, 900)]
    assert "visitor_match on fact_visit_event" in caplog.text


def _fact_files(scratch):
    found = Path(f"{scratch}/wh/fact_visit_event").rglob("*.parquet")
    return {(p.parent.name, p.name) for p in found}


def test_a_stopped_backfill_goes_on_with_the_unfinished_days(spark, scratch):
    rows = DAY_ROWS + [raw_row(cicid=4.0, arrdate=APR3)]
    wh, cleaned, lookups = _setup(spark, scratch, rows)
    days = ("20160401", "20160403")
    wh_mod.load_star_day(wh, cleaned, lookups, "20160401", _stored(spark))
    wh_mod.stage_days(wh, cleaned, days=["20160402"])  # the stop came before the day's facts
    first = _fact_files(scratch)
    result = wh_mod.backfill_star(wh, cleaned, lookups, *days, _stored(spark))
    assert result.facts.count() == len(rows)
    assert first < _fact_files(scratch)
    whole, again = _facts(wh), _fact_files(scratch)
    wh_mod.backfill_star(wh, cleaned, lookups, *days, _stored(spark))
    assert _fact_files(scratch) == again
    wh_mod.backfill_star(wh, cleaned, lookups, *days, _stored(spark), reload=True)
    assert _fact_files(scratch).isdisjoint(again) and _facts(wh) == whole


def test_a_backfill_loads_changed_days_again(spark, scratch):
    rows = DAY_ROWS + [raw_row(cicid=4.0, arrdate=APR3)]
    wh, cleaned, lookups = _setup(spark, scratch, rows)
    days = ("20160401", "20160403")
    wh_mod.backfill_star(wh, cleaned, lookups, *days, _stored(spark))
    before = _fact_files(scratch)
    corrected = DAY_ROWS + [raw_row(cicid=4.0, arrdate=APR3, i94port="PBB")]
    changed = f"{scratch}/corrected"
    write_cleaned(clean_arrivals(raw_df(spark, corrected)), changed)
    assert wh_mod.unfinished_days(wh, read_cleaned(spark, changed), *days) == ["20160403"]
    wh_mod.backfill_star(wh, read_cleaned(spark, changed), lookups, *days, _stored(spark))
    assert wh.table("fact_visit_event").where("arrdate_id = 20160403 and port_code = 'PBB'").count() == 1
    assert len(before & _fact_files(scratch)) == len(before) - 1
    older = DAY_ROWS + [raw_row(cicid=4.0, arrdate=APR3, i94port="PBB", i94bir=77.0)]  # the facts stay the same
    write_cleaned(clean_arrivals(raw_df(spark, older)), f"{scratch}/older")
    assert wh_mod.unfinished_days(wh, read_cleaned(spark, f"{scratch}/older"), *days) == ["20160403"]


def test_attached_tables_can_be_detached(spark, scratch):
    wh, cleaned, lookups = _setup(spark, scratch, DAY_ROWS)
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160402", _stored(spark))
    attached = Warehouse(spark, wh.root, "detached_star")
    attached.create_tables()
    attached.drop_tables(detach=True)
    assert not any(attached.exists(t) for t in wh_mod.STAR_TABLES) and _facts(wh)


def test_dropped_tables_come_back_empty(spark, scratch):
    wh, cleaned, lookups = _setup(spark, scratch, DAY_ROWS)
    wh.drop_tables()
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160402", _stored(spark))
    facts = _facts(wh)
    with pytest.raises(ValueError, match="earlier run"):
        attached = Warehouse(spark, wh.root, "attached_star")
        attached.create_tables()
        attached.drop_tables()
    assert _facts(wh) == facts
    wh.drop_tables()
    wh.create_tables()
    assert set(wh_mod.row_counts(wh, list(wh_mod.STAR_TABLES)).values()) == {0}
    wh_mod.backfill_star(wh, cleaned, lookups, "20160401", "20160402", _stored(spark))
    assert _facts(wh) == facts


def test_day_load_reads_only_its_partition(spark, scratch):
    wh, cleaned, _ = _setup(spark, scratch, DAY_ROWS)
    plan = wh_mod.stage_days(wh, cleaned, days=["20160401"])._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(arrdate" in plan


def test_a_lost_day_of_facts_shows_in_the_reconciliation(spark, small_tables):
    from landfall import jobs
    from landfall.plans import analytics

    wh, cleaned = jobs._fresh_warehouse(spark, small_tables)
    stage = wh_mod.stage_days(wh, cleaned, days=["20160401", "20160402"])
    facts = wh_mod.load_facts(wh, stage, days=["20160401", "20160402"])
    days = cleaned.where("date in ('20160401', '20160402')")
    assert all(r[-1] for r in analytics.reconcile_row_counts(days, facts).collect())
    lost = analytics.reconcile_row_counts(days, facts.where("arrdate_id <> 20160402")).collect()
    assert [r[-1] for r in sorted(lost)] == [True, False]


def test_a_stored_lookup_keeps_its_first_export(spark, scratch):
    from landfall import jobs

    first = spark.createDataFrame([(1, "Air")], "mode_id int, mode_name string")
    second = spark.createDataFrame([(2, "Sea")], "mode_id int, mode_name string")
    assert jobs.store_lookup(spark, first, "dim_mode", scratch).collect() == [(1, "Air")]
    assert jobs.store_lookup(spark, second, "dim_mode", scratch).collect() == [(2, "Sea")]
    assert spark.read.json(f"{scratch}/dim_mode.json").select("mode_id").collect() == [(1,)]


def test_a_full_rewrite_removes_stale_days_in_any_overwrite_mode(spark, small_tables, scratch):
    from landfall import jobs

    cleaned = jobs.cleaned_arrivals(spark, small_tables)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for day in ("20160401", "20160402"):
            write_cleaned(cleaned.where(f"date = '{day}'"), f"{scratch}/days")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [str(r[0]) for r in spark.read.parquet(f"{scratch}/days").select("date").distinct().collect()] == ["20160402"]
