"""Sources and sinks: text lines, Parquet landing, JSON Lines exports and incremental cleaning."""

import math
import os

from pyspark.sql import functions as F
from rows import raw_df, raw_row

from landfall.model import STAR_TABLES
from landfall.operators.cleaning import clean_arrivals, clean_rows
from landfall.plans.cleaned_store import clean_to_storage, distinct_by_day, frequent_numbers, merge_new_filings, write_cleaned
from landfall.sources.arrivals import read_cleaned, read_raw_arrivals, scan_parquet_folder
from landfall.sources.landing import land_parquet
from landfall.sources.text import read_text_lines


def test_text_lines_keep_order_crlf_and_ignore_a_final_newline(spark, scratch):
    with open(f"{scratch}/a.txt", "w", newline="") as fh:
        fh.write("first\r\n\tsecond\r\n\r\nlast")
    with open(f"{scratch}/b.txt", "w") as fh:
        fh.write("one\ntwo\n")
    rows = read_text_lines(spark, [f"{scratch}/a.txt", f"{scratch}/b.txt"]).collect()
    a = [(r.line_no, r.line) for r in rows if r.file.endswith("a.txt")]
    b = [(r.line_no, r.line) for r in rows if r.file.endswith("b.txt")]
    assert sorted(a) == [(1, "first\r"), (2, "\tsecond\r"), (3, "\r"), (4, "last")]
    assert sorted(b) == [(1, "one"), (2, "two")]


def test_landing_keeps_values_types_and_copies(spark, scratch):
    rows = [raw_row(i94bir=math.nan), raw_row(i94bir=math.nan), raw_row(gender=None, occup="x" * 300)]
    df = raw_df(spark, rows)
    back = land_parquet(spark, df, f"{scratch}/landed")
    assert back.schema == df.schema
    assert sorted(map(str, back.collect())) == sorted(map(str, df.collect()))
    again = land_parquet(spark, df, f"{scratch}/landed")
    assert again.count() == 3


def test_raw_files_combine_by_name(spark, scratch):
    df = raw_df(spark, [raw_row(cicid=1.0), raw_row(cicid=2.0)])
    df.limit(1).write.parquet(f"{scratch}/raw/part1.parquet")
    df.where("cicid = 2").select(*reversed(df.columns)).write.parquet(f"{scratch}/raw/part2.parquet")
    combined = read_raw_arrivals(spark, [f"{scratch}/raw/part1.parquet", f"{scratch}/raw/part2.parquet"])
    assert sorted(r.cicid for r in combined.collect()) == [1.0, 2.0]
    assert combined.columns == df.columns


def test_folder_scan_takes_only_matching_entries(spark, scratch):
    df = spark.range(3)
    df.write.parquet(f"{scratch}/f/x.parquet")
    df.write.parquet(f"{scratch}/f/other")
    assert scan_parquet_folder(spark, f"{scratch}/f").count() == 3


def _files_by_partition(root):
    out = {}
    for folder, _, files in os.walk(root):
        if "date=" in folder:
            out[folder] = sorted((f, os.path.getmtime(os.path.join(folder, f))) for f in files)
    return out


def test_merging_new_filings_touches_only_days_that_gain_rows(spark, scratch):
    rows = [raw_row(cicid=1.0, arrdate=20545.0), raw_row(cicid=2.0, arrdate=20546.0)]
    root = f"{scratch}/cleaned"
    write_cleaned(clean_arrivals(raw_df(spark, rows)), root)
    before = _files_by_partition(root)
    late = [raw_row(cicid=3.0, arrdate=20546.0), raw_row(cicid=2.0, arrdate=20546.0, admnum=5.0)]
    gained = merge_new_filings(spark, raw_df(spark, late), root)
    assert gained == ["20160402"]
    after = _files_by_partition(root)
    day1 = [k for k in before if "date=20160401" in k][0]
    assert after[day1] == before[day1]
    assert merge_new_filings(spark, raw_df(spark, late), root) == []
    everything = clean_arrivals(raw_df(spark, rows + late))
    assert sorted(map(tuple, read_cleaned(spark, root).select(*everything.columns).collect())) == sorted(
        map(tuple, everything.collect())
    )
    assert read_cleaned(spark, root).where(F.col("date") == "20160402").count() == 2


def test_cleaned_rows_are_made_distinct_in_the_shuffle_that_orders_them_by_day(spark):
    rows = [raw_row(cicid=float(i % 5), arrdate=20545.0 + i % 3, admnum=float(i)) for i in range(60)]
    cleaned = clean_rows(raw_df(spark, rows))
    by_day = distinct_by_day(cleaned)
    assert by_day._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    expected = sorted(map(tuple, cleaned.distinct().collect()))
    assert len(expected) == 15 and sorted(map(tuple, by_day.collect())) == expected


def test_a_record_with_very_many_copies_is_found_and_stored_once(spark, scratch):
    copies = raw_df(spark, [raw_row(cicid=1.0)]).crossJoin(spark.range(40_000)).drop("id")
    raw = copies.unionByName(raw_df(spark, [raw_row(cicid=float(i)) for i in range(2, 9)]))
    cleaned = clean_rows(raw)
    assert frequent_numbers(cleaned) == [1]
    assert distinct_by_day(cleaned, [1]).count() == 8
    clean_to_storage(raw, f"{scratch}/cleaned")
    assert sorted(r.cicid for r in read_cleaned(spark, f"{scratch}/cleaned").collect()) == list(range(1, 9))
