from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from landfall.operators.numbering import number_within_groups
from landfall.plans.star import assign_event_ids
from landfall.session import scratch_root


def test_numbers_match_row_number_with_a_hot_group(spark):
    # One group holds most rows, so it spans many range partitions.
    rows = [(1, i % 97, f"k{i % 13}") for i in range(3000)] + [(g, i, "x") for g in (2, 3, 4) for i in range(50)]
    df = spark.createDataFrame(rows, "g int, a int, b string")
    got = number_within_groups(df, "g", ["a", "b"], "n", num_partitions=16)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy("a", "b")))
    # Rows equal in every column may swap numbers, so compare the multiset of (row, number) per key.
    def by_key(d):
        return sorted(tuple(r) for r in d.groupBy("g", "a", "b").agg(F.sort_array(F.collect_list("n"))).collect())
    assert by_key(got) == by_key(expected)


def test_numbers_do_not_depend_on_partition_count(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(500)], "g int, a int")
    one = {tuple(r) for r in number_within_groups(df, "g", ["a"], "n", num_partitions=1).collect()}
    many = {tuple(r) for r in number_within_groups(df, "g", ["a"], "n", num_partitions=23).collect()}
    assert one == many


def _visit(day, visitor, port="P1"):
    return (visitor, 100, 100, port, "S1", 1, 1, "B2", "00123", "A1", day, 20160410)


VISIT_SCHEMA = (
    "visitor_id int, cit_id int, res_id int, port_code string, address_code string, mode_id int, visa_id int, "
    "visatype string, fltno string, airline_iata string, arrdate_id int, depdate_id int"
)


def test_event_ids_number_each_day_from_one_in_column_order(spark):
    visits = spark.createDataFrame(
        [_visit(20160401, 9), _visit(20160401, 3), _visit(20160401, 3), _visit(20160402, 5, "P0")], VISIT_SCHEMA
    )
    got = sorted((r.event_id, r.visitor_id) for r in assign_event_ids(visits, num_partitions=3).collect())
    assert got == [(2016040100000001, 3), (2016040100000002, 3), (2016040100000003, 9), (2016040200000001, 5)]


def test_a_day_with_too_many_facts_fails(spark):
    visits = spark.createDataFrame([_visit(20160401, v) for v in range(5)], VISIT_SCHEMA)
    assert assign_event_ids(visits, day_factor=6).count() == 5
    with pytest.raises(Exception, match="too many facts for one day: 20160401"):
        assign_event_ids(visits, day_factor=5).collect()


def test_the_numbered_rows_are_stored_compactly(spark):
    def stored():
        return sum(f.stat().st_size for f in Path(scratch_root(spark).removeprefix("file:")).rglob("*") if f.is_file())

    before, n = stored(), 40_000
    texts = {c: F.concat(F.lit(f"{c} "), F.hash("id", F.lit(c)) % 50) for c in ("port", "flight", "state", "airline")}
    visits = spark.range(n).select((F.col("id") % 4).alias("day"), F.floor(F.col("id") / 8).alias("visitor"), *[t.alias(c) for c, t in texts.items()])
    assert number_within_groups(visits, "day", ["visitor", *texts], num_partitions=4).count() == n
    assert stored() - before < 20 * n
