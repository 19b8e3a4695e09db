import math

from pyspark.sql import functions as F
from rows import raw_df, raw_row

from landfall.functions.dates import date_text_parts, sas_days_to_text, stay_days
from landfall.model import CLEANED_COLUMNS
from landfall.operators.cleaning import SchemaMismatch, check_schema, clean_arrivals


def test_sas_day_numbers_become_date_text(spark):
    days = spark.createDataFrame([(20545,), (20574,), (0,), (20513,), (-1,), (None,)], "d int")
    out = [r[0] for r in days.select(sas_days_to_text("d")).collect()]
    assert out == ["20160401", "20160430", "19600101", "20160229", "19000101", "19000101"]


def test_day_numbers_outside_four_digit_years_have_no_text(spark):
    days = spark.createDataFrame([(2_000_000_000,), (-2_000_000_000,)], "d int")
    assert [r[0] for r in days.select(sas_days_to_text("d")).collect()] == ["19000101", "19000101"]


def test_date_parts_and_stays(spark):
    df = spark.createDataFrame([("20160401", 20160401, 20160411)], "t string, a int, d int")
    y, m, d = date_text_parts("t")
    assert tuple(df.select(y, m, d, stay_days("a", "d")).first()) == (2016, 4, 1, 10)


def _clean_one(spark, **changes):
    rows = clean_arrivals(raw_df(spark, [raw_row(**changes)])).collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_month_bounds_and_leap_day(spark):
    assert _clean_one(spark, arrdate=20545.0)["arrdate"] == "20160401"
    assert _clean_one(spark, arrdate=20574.0)["arrdate"] == "20160430"
    assert _clean_one(spark, arrdate=20513.0)["date"] == "20160229"


def test_missing_dates_become_sentinel_text(spark):
    row = _clean_one(spark, arrdate=None, depdate=-1.0)
    assert row["arrdate"] == "19000101" and row["date"] == "19000101" and row["depdate"] == "19000101"


def test_all_null_row_gets_every_sentinel(spark):
    nulls = {name: None for name in raw_row.__globals__["FIELDS"]}
    row = _clean_one(spark, **nulls)
    assert row == {
        "cicid": -1, "i94yr": -1, "i94mon": -1, "i94cit": 999, "i94res": 239, "i94port": "XXX",
        "arrdate": "19000101", "i94mode": 9, "i94addr": "99", "depdate": "19000101", "i94bir": -1,
        "i94visa": -1, "occup": "unknown", "gender": "U", "airline": "unknown", "fltno": "unknown",
        "visatype": "unknown", "year": -1, "month": -1, "date": "19000101",
    }


def test_fractions_truncate_and_bad_numbers_become_sentinels(spark):
    assert _clean_one(spark, i94bir=3.9)["i94bir"] == 3
    assert _clean_one(spark, i94bir=-3.9)["i94bir"] == -3
    assert _clean_one(spark, i94bir=math.nan)["i94bir"] == -1
    assert _clean_one(spark, i94bir=1e12)["i94bir"] == -1
    assert _clean_one(spark, i94cit=math.inf)["i94cit"] == 999


def test_text_is_kept_exactly(spark):
    row = _clean_one(spark, gender="", i94addr=" f", airline="ab*")
    assert (row["gender"], row["i94addr"], row["airline"]) == ("", " f", "ab*")


def test_hidden_and_sentinel_duplicates_collapse(spark):
    rows = [
        raw_row(admnum=1.0),
        raw_row(admnum=2.0),  # differs only in a dropped column
        raw_row(cicid=2.0, i94mode=None),
        raw_row(cicid=2.0, i94mode=9.0),  # null versus its sentinel
        raw_row(cicid=3.0),
        raw_row(cicid=3.0),  # exact copy
        raw_row(cicid=4.0, gender="F"),
        raw_row(cicid=4.0, gender=" f"),  # a real difference
    ]
    cleaned = clean_arrivals(raw_df(spark, rows))
    assert cleaned.count() == 5
    assert cleaned.columns == list(CLEANED_COLUMNS)


def test_partition_columns_copy_year_month_and_date(spark):
    row = _clean_one(spark, i94yr=2016.0, i94mon=3.0, arrdate=20545.0)
    assert (row["year"], row["month"], row["date"]) == (2016, 3, "20160401")


def test_schema_check_matches_by_name_and_rejects_bad_types(spark):
    df = raw_df(spark, [raw_row()])
    reordered = df.select(*reversed(df.columns))
    assert check_schema(reordered).columns == df.columns
    try:
        check_schema(df.withColumn("cicid", F.col("cicid").cast("string")))
    except SchemaMismatch as err:
        assert "cicid" in str(err)
    else:
        raise AssertionError("a string cicid was accepted")


def test_cleaning_runs_without_python_evaluation(spark):
    plan = clean_arrivals(raw_df(spark, [raw_row()]))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_step_by_step_operators_equal_the_single_projection(spark):
    from landfall.operators.cleaning import add_partition_columns, drop_columns, fill_cast_int, fill_strings

    rows = [raw_row(), raw_row(i94bir=math.nan, gender=None, arrdate=None), raw_row(cicid=None, i94port=None)]
    raw = raw_df(spark, rows)
    stepwise = add_partition_columns(
        fill_strings(fill_cast_int(drop_columns(raw))).withColumns(
            {c: sas_days_to_text(c) for c in ("arrdate", "depdate")}
        )
    ).select(*CLEANED_COLUMNS)
    single = clean_arrivals(raw)
    assert sorted(map(tuple, stepwise.distinct().collect())) == sorted(map(tuple, single.collect()))
    assert "count" not in drop_columns(raw).columns
