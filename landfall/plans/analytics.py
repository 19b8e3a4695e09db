"""Questions and reports over the star schema and the cleaned arrivals.

Every function takes DataFrames (star tables or cleaned rows) and parameters
and returns a DataFrame; none collects data to the driver. Conventions:

* Lookup dimensions and `dim_time` are broadcast. Their size is bounded by
  their source, not by the arrivals: a lookup has one row per listed code and
  `dim_time` at most one row per calendar day. `dim_visitor` grows with the
  data and is never broadcast.
* Distinct counts run as two-level aggregations (Spark first deduplicates
  (group, value) pairs with map-side partial aggregation), so a port or
  airline holding a large share of the rows does not land on one task.
* Ties are broken by the code in binary order, so results are stable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.dates import date_text_parts, date_text_to_key, sas_days_to_date, stay_days
from landfall.model import MISSING_DATE_TEXT, STAY_BUCKETS, UNKNOWN_PORT_CODES
from landfall.operators.cleaning import cleaned_date

MISSING_DATE_KEY = int(MISSING_DATE_TEXT)


def _small(dim: DataFrame) -> DataFrame:
    """Broadcast a dimension whose size is bounded by its code list or the calendar."""
    return F.broadcast(dim)


def with_arrival_period(visits: DataFrame) -> DataFrame:
    """Add the arrival year and month, which are digits of the arrival date's key."""
    day = F.col("arrdate_id")
    return visits.withColumns({"year": F.floor(day / 10000).cast("int"), "month": F.floor(day / 100 % 100).cast("int")})


def arrivals_in(visits: DataFrame, year: int, month: int | None = None) -> DataFrame:
    """Facts whose arrival date falls in the year, or the month of it."""
    first, last = (year * 10000, year * 10000 + 9999) if month is None else (year * 10000 + month * 100, year * 10000 + month * 100 + 99)
    return visits.where(F.col("arrdate_id").between(first, last))


def valid_stays(visits: DataFrame) -> DataFrame:
    """Facts with a known departure not before arrival, with their stay in days as `stay`."""
    stay = stay_days("arrdate_id", "depdate_id")
    return visits.where(F.col("depdate_id") != MISSING_DATE_KEY).withColumn("stay", stay).where(F.col("stay") >= 0)


def name_of(dim: DataFrame, key: str, name: str, as_key: str | None = None, as_name: str | None = None) -> DataFrame:
    """One row per key with its smallest name, to attach names without multiplying rows."""
    return dim.groupBy(F.col(key).alias(as_key or key)).agg(F.min(name).alias(as_name or name))


# --- The four questions -----------------------------------------------------


def average_stay(visits: DataFrame, year: int = 2016, month: int = 4) -> DataFrame:
    """Mean stay in days of facts arriving in the month: missing departures and negative stays skipped.

    Every visit counts, repeat visitors included; zero-day stays count.
    """
    lo, hi = year * 10000 + month * 100, year * 10000 + month * 100 + 99
    in_month = visits.where(F.col("arrdate_id").between(lo, hi))
    return valid_stays(in_month).agg(
        F.count(F.lit(1)).alias("stays"), F.avg(F.col("stay").cast("double")).alias("mean_days")
    )


def business_visitors(
    visits: DataFrame, dim_visa: DataFrame, year: int = 2016, category: str = "Business"
) -> DataFrame:
    """Distinct visitors arriving in the year on a visa of the category (exact text)."""
    visa_ids = dim_visa.where(F.col("visa_category") == category).select("visa_id").distinct()
    chosen = arrivals_in(visits, year).join(_small(visa_ids), "visa_id", "left_semi")
    return chosen.agg(F.count_distinct("visitor_id").alias("visitors"))


def top_airline(
    visits: DataFrame, dim_airline: DataFrame, year: int = 2016, month: int = 4
) -> DataFrame:
    """The airline with most distinct visitors in the month ('unknown' excluded), with its name.

    Codes compare exactly; ties go to the smallest code.
    """
    month_visits = arrivals_in(visits, year, month).where(F.col("airline_iata") != "unknown")
    counts = month_visits.groupBy("airline_iata").agg(F.count_distinct("visitor_id").alias("visitors"))
    best = counts.orderBy(F.col("visitors").desc(), F.col("airline_iata").asc()).limit(1)
    names = name_of(dim_airline, "iata_designator", "airline_name", "airline_iata")
    return best.join(_small(names), "airline_iata", "left").select("airline_iata", "airline_name", "visitors")


def top_ports(
    visits: DataFrame,
    dim_port: DataFrame,
    year: int = 2016,
    k: int = 3,
    unknown_codes: tuple[str, ...] = UNKNOWN_PORT_CODES,
) -> DataFrame:
    """The k ports with most distinct visitors in the year, unknown-port codes excluded, ranked 1..k."""
    year_visits = arrivals_in(visits, year).where(~F.col("port_code").isin(list(unknown_codes)))
    counts = year_visits.groupBy("port_code").agg(F.count_distinct("visitor_id").alias("visitors"))
    top = counts.orderBy(F.col("visitors").desc(), F.col("port_code").asc()).limit(k)
    # Rank the k rows by sorting them as one list (at most k entries), with no global window.
    ordered = top.agg(F.sort_array(F.collect_list(F.struct((-F.col("visitors")).alias("neg"), F.col("port_code")))).alias("_l"))
    ranked = ordered.select(F.posexplode("_l").alias("_pos", "_e")).select(
        (F.col("_pos") + 1).alias("rank"), F.col("_e.port_code").alias("port_code"),
        (-F.col("_e.neg")).alias("visitors"),
    )
    names = name_of(dim_port, "port_code", "port_name")
    return ranked.join(_small(names), "port_code", "left").select(
        F.col("rank").cast("int"), "port_code", "port_name", "visitors"
    )


# --- Reports over the star -------------------------------------------------


def visitor_age_profile(dim_visitor: DataFrame) -> DataFrame:
    """Distinct visitors per ten-year age band (ages 0-119; -1 for any other age) and gender."""
    age = F.col("age")
    band = F.when(age.between(0, 119), F.floor(age / 10).cast("int") * 10).otherwise(F.lit(-1))
    return dim_visitor.groupBy(band.alias("age_band"), "gender").agg(
        F.count_distinct("visitor_id").alias("visitors")
    )


def repeat_visitors(visits: DataFrame) -> DataFrame:
    """Visitors with more than one fact: visits, first and last arrival, distinct ports."""
    return (
        visits.groupBy("visitor_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("arrdate_id").alias("first_arrival"),
            F.max("arrdate_id").alias("last_arrival"),
            F.count_distinct("port_code").alias("ports"),
        )
        .where(F.col("visits") > 1)
    )


def port_state_flows(visits: DataFrame, year: int = 2016) -> DataFrame:
    """Arrivals and distinct visitors from each port of entry to each destination state in the year."""
    return (
        arrivals_in(visits, year)
        .groupBy("port_code", "address_code")
        .agg(F.count(F.lit(1)).alias("arrivals"), F.count_distinct("visitor_id").alias("visitors"))
    )


def mode_mix_by_month(visits: DataFrame, dim_mode: DataFrame) -> DataFrame:
    """Each travel mode's arrivals and share of the month's arrivals, per arrival month."""
    counts = with_arrival_period(visits).groupBy("year", "month", "mode_id").agg(
        F.count(F.lit(1)).alias("arrivals")
    )
    month_total = F.sum("arrivals").over(Window.partitionBy("year", "month"))
    names = name_of(dim_mode, "mode_id", "mode_name")
    return counts.withColumn("share", F.col("arrivals") / month_total).join(_small(names), "mode_id", "left").select(
        "year", "month", "mode_id", "mode_name", "arrivals", "share"
    )


def busiest_days_per_port(visits: DataFrame, k: int = 3) -> DataFrame:
    """For each port, its k arrival days with most facts; ties go to the earlier day.

    Ranking runs on the (port, day) counts, at most one row per port and day.
    """
    daily = visits.groupBy("port_code", "arrdate_id").agg(F.count(F.lit(1)).alias("arrivals"))
    order = Window.partitionBy("port_code").orderBy(F.col("arrivals").desc(), F.col("arrdate_id").asc())
    return (
        daily.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("port_code", F.col("rank").cast("int"), "arrdate_id", "arrivals")
    )


def arrival_rollup(visits: DataFrame, year: int = 2016) -> DataFrame:
    """Arrivals by month, mode and visa with subtotals per (month, mode), per month and overall.

    level 3 is the full grouping, 2 drops visa, 1 drops mode and visa, 0 is the total.
    """
    in_year = with_arrival_period(arrivals_in(visits, year))
    rolled = in_year.rollup("month", "mode_id", "visa_id").agg(
        F.count(F.lit(1)).alias("arrivals"), F.grouping_id().alias("_gid")
    )
    level = F.lit(3) - F.bit_count("_gid")
    return rolled.select(level.cast("int").alias("level"), "month", "mode_id", "visa_id", "arrivals")


def stay_bucket(stay: Column) -> Column:
    """The stay-length bucket label of a stay in days."""
    expr = None
    for label, lo, hi in STAY_BUCKETS:
        cond = stay >= lo if hi is None else stay.between(lo, hi)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr


def stay_length_histogram(visits: DataFrame, year: int = 2016) -> DataFrame:
    """Valid stays of the year's arrivals per stay-length bucket, every bucket present."""
    stays = valid_stays(arrivals_in(visits, year))
    counts = stays.agg(
        *[
            F.count_if(F.col("stay") >= lo if hi is None else F.col("stay").between(lo, hi)).alias(label)
            for label, lo, hi in STAY_BUCKETS
        ]
    )
    labels = [label for label, _, _ in STAY_BUCKETS]
    return counts.unpivot([], labels, "bucket", "facts")


def stay_length_by_visa(
    visits: DataFrame, dim_visa: DataFrame, dim_mode: DataFrame, year: int = 2016
) -> DataFrame:
    """Count, mean, shortest and longest valid stay per (visa, mode) for the year's arrivals."""
    stats = (
        valid_stays(arrivals_in(visits, year))
        .groupBy("visa_id", "mode_id")
        .agg(
            F.count(F.lit(1)).alias("stays"),
            F.avg(F.col("stay").cast("double")).alias("mean_days"),
            F.min("stay").cast("int").alias("min_days"),
            F.max("stay").cast("int").alias("max_days"),
        )
    )
    visas = name_of(dim_visa, "visa_id", "visa_category")
    modes = name_of(dim_mode, "mode_id", "mode_name")
    return (
        stats.join(_small(visas), "visa_id", "left")
        .join(_small(modes), "mode_id", "left")
        .select("visa_id", "mode_id", "visa_category", "mode_name", "stays", "mean_days", "min_days", "max_days")
    )


def monthly_port_visitors(visits: DataFrame, dim_port: DataFrame) -> DataFrame:
    """Arrivals and distinct visitors per port and arrival month, with the port's name."""
    counts = with_arrival_period(visits).groupBy("year", "month", "port_code").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("visitor_id").alias("visitors")
    )
    names = name_of(dim_port, "port_code", "port_name")
    return counts.join(_small(names), "port_code", "left").select(
        "year", "month", "port_code", "port_name", "arrivals", "visitors"
    )


def arrivals_by_country(visits: DataFrame, dim_location: DataFrame) -> DataFrame:
    """Arrivals, distinct visitors and residents of another country per citizenship and month."""
    counts = with_arrival_period(visits).groupBy("year", "month", "cit_id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("visitor_id").alias("visitors"),
        F.count_if(F.col("res_id") != F.col("cit_id")).alias("resident_elsewhere"),
    )
    names = name_of(dim_location, "location_id", "location_name", "cit_id", "country_name")
    return counts.join(_small(names), "cit_id", "left").select(
        "year", "month", "cit_id", "country_name", "arrivals", "visitors", "resident_elsewhere"
    )


def airline_monthly_share(visits: DataFrame) -> DataFrame:
    """Each airline's distinct visitors per month and its share of the month's airline visitors.

    The month's total counts a visitor once even when it flew several airlines.
    """
    flown = with_arrival_period(visits.where(F.col("airline_iata") != "unknown"))
    pairs = flown.groupBy("year", "month", "visitor_id", "airline_iata").agg(F.lit(1).alias("_one"))
    # of a visitor's airlines in a month, one counts towards the month's total
    first = F.row_number().over(Window.partitionBy("year", "month", "visitor_id").orderBy("airline_iata")) == 1
    counts = pairs.withColumn("_first", first).groupBy("year", "month", "airline_iata").agg(
        F.count("visitor_id").alias("visitors"), F.count_if(F.col("_first") & F.col("visitor_id").isNotNull()).alias("_first")
    )
    total = F.sum("_first").over(Window.partitionBy("year", "month"))
    return counts.select("year", "month", "airline_iata", "visitors", (F.col("visitors") / total).alias("share"))


def smallest_row_per_key(dim: DataFrame, key: str) -> DataFrame:
    """One row per key: the row smallest by its columns in table order (nulls first, text in binary order)."""
    cols = dim.columns
    best = F.min(F.struct(*[F.col(c) for c in cols])).alias("_row")
    return dim.groupBy(F.col(key).alias("_key")).agg(best).select(*[F.col(f"_row.{c}").alias(c) for c in cols])


def denormalize_visits(
    fact: DataFrame,
    dim_visitor: DataFrame,
    dim_location: DataFrame,
    dim_port: DataFrame,
    dim_address: DataFrame,
    dim_mode: DataFrame,
    dim_visa: DataFrame,
    dim_airline: DataFrame,
    dim_time: DataFrame,
) -> DataFrame:
    """One wide row per fact with every foreign key resolved; a missing key gives nulls.

    Each dimension is first reduced to one row per key, so the row count
    equals the fact count. The visitor join is a shuffle join (the visitor
    dimension grows with the data); adaptive skew handling splits a very
    frequent visitor id. All other dimensions are broadcast.
    """
    visitor = smallest_row_per_key(dim_visitor, "visitor_id").select(
        F.col("visitor_id").cast("int").alias("visitor_id"), "age", "gender", "occup"
    )
    loc = smallest_row_per_key(dim_location, "location_id")
    cit = loc.select(F.col("location_id").alias("cit_id"), F.col("location_name").alias("cit_name"))
    res = loc.select(F.col("location_id").alias("res_id"), F.col("location_name").alias("res_name"))
    port = smallest_row_per_key(dim_port, "port_code")
    address = smallest_row_per_key(dim_address, "address_code")
    mode = smallest_row_per_key(dim_mode, "mode_id")
    visa = smallest_row_per_key(dim_visa, "visa_id")
    airline = smallest_row_per_key(dim_airline, "iata_designator").select(
        F.col("iata_designator").alias("airline_iata"), "airline_name"
    )
    times = smallest_row_per_key(dim_time, "time_id")
    arr = times.select(
        F.col("time_id").alias("arrdate_id"),
        F.col("time_year").alias("arr_year"),
        F.col("time_month").alias("arr_month"),
        F.col("time_day").alias("arr_day"),
    )
    dep = times.select(
        F.col("time_id").alias("depdate_id"),
        F.col("time_year").alias("dep_year"),
        F.col("time_month").alias("dep_month"),
        F.col("time_day").alias("dep_day"),
    )
    wide = (
        fact.join(_small(cit), "cit_id", "left")
        .join(_small(res), "res_id", "left")
        .join(_small(port), "port_code", "left")
        .join(_small(address), "address_code", "left")
        .join(_small(mode), "mode_id", "left")
        .join(_small(visa), "visa_id", "left")
        .join(_small(airline), "airline_iata", "left")
        .join(_small(arr), "arrdate_id", "left")
        .join(_small(dep), "depdate_id", "left")
        .join(visitor, "visitor_id", "left")
    )
    return wide.select(
        "event_id",
        "age",
        "gender",
        "occup",
        "cit_name",
        "res_name",
        "port_name",
        "address_name",
        "mode_name",
        "visa_category",
        "airline_name",
        "arr_year",
        "arr_month",
        "arr_day",
        "dep_year",
        "dep_month",
        "dep_day",
    )


def reconcile_row_counts(cleaned: DataFrame, fact: DataFrame) -> DataFrame:
    """Cleaned rows against loaded facts per arrival day; a day missing on one side counts 0 there."""
    source = cleaned.groupBy("date").agg(F.count(F.lit(1)).alias("source_rows"))
    loaded = fact.groupBy(F.col("arrdate_id").cast("string").alias("date")).agg(
        F.count(F.lit(1)).alias("loaded_rows")
    )
    both = source.join(loaded, "date", "full_outer")
    src, ld = F.coalesce("source_rows", F.lit(0)), F.coalesce("loaded_rows", F.lit(0))
    return both.select("date", src.alias("source_rows"), ld.alias("loaded_rows"), (src == ld).alias("matched"))


# --- Reports over the cleaned arrivals ------------------------------------


def daily_arrivals(cleaned: DataFrame) -> DataFrame:
    """Cleaned records and distinct visitors for every arrival day ('19000101' = unknown day)."""
    return cleaned.groupBy("date").agg(
        F.count(F.lit(1)).alias("arrivals"), F.count_distinct("cicid").alias("visitors")
    )


def distinct_visitor_rows(cleaned: DataFrame) -> DataFrame:
    """Each distinct (visitor id, age, gender, occupation) of the cleaned rows."""
    return cleaned.select(
        F.col("cicid").alias("visitor_id"), F.col("i94bir").alias("age"), "gender", "occup"
    ).distinct()


def visitor_conflicts(cleaned: DataFrame) -> DataFrame:
    """Visitor ids whose cleaned rows disagree on age, gender or occupation."""
    return (
        cleaned.groupBy(F.col("cicid").alias("visitor_id"))
        .agg(
            F.count_distinct("i94bir", "gender", "occup").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.min("i94bir").alias("min_age"),
            F.max("i94bir").alias("max_age"),
        )
        .where(F.col("variants") > 1)
    )


def conform_codes(df: DataFrame, column: str, lookup: DataFrame, lookup_key: str, other: str) -> DataFrame:
    """Replace values of `column` that equal no lookup key exactly by the catch-all `other`.

    Row count and all other columns are unchanged. The lookup's distinct keys
    are broadcast (a code list).
    """
    keys = lookup.select(F.col(lookup_key).alias("_code")).distinct().withColumn("_known", F.lit(True))
    joined = df.join(_small(keys), F.col(column) == F.col("_code"), "left")
    conformed = F.when(F.col("_known"), F.col(column)).otherwise(F.lit(other))
    return joined.select(*[conformed.alias(c) if c == column else F.col(c) for c in df.columns])


# --- Reports over the raw records ------------------------------------------


def duplicate_report(raw: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Raw rows, cleaned rows and rows removed as duplicates, per cleaned arrival date."""
    raw_days = raw.groupBy(cleaned_date().alias("date")).agg(F.count(F.lit(1)).alias("raw_rows"))
    clean_days = cleaned.groupBy("date").agg(F.count(F.lit(1)).alias("clean_rows"))
    return clean_days.join(raw_days, "date").select(
        "date", "raw_rows", "clean_rows", (F.col("raw_rows") - F.col("clean_rows")).alias("removed_rows")
    )


def late_arrival_days(raw: DataFrame, load_date: str = "20160915") -> DataFrame:
    """Arrival days on or before the load date that received records filed after it.

    A record without arrival day or filing date is never late. Reports the
    late records per day (copies included) and their first and last filing.
    """
    day = F.date_format(sas_days_to_date("arrdate"), "yyyyMMdd")
    late = raw.select(day.alias("date"), "dtadfile").where(
        F.col("date").isNotNull() & F.col("dtadfile").isNotNull()
        & (F.col("dtadfile") > load_date) & (F.col("date") <= load_date)
    )
    return late.groupBy("date").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min("dtadfile").alias("first_filed"),
        F.max("dtadfile").alias("last_filed"),
    )


def load_windows(log: DataFrame, closes_at_hour: int = 7) -> DataFrame:
    """When each step of a nightly load ran, per loaded day and night, and whether it ended in time.

    `log` has one row per task with `start_ms` and `end_ms`, milliseconds of
    local time. A night is the calendar day of the start. Tasks without a
    start are left out; an end that is missing or before the start is no end.
    """
    day_ms = 86_400_000
    night = F.floor(F.col("start_ms") / day_ms).cast("int")
    ended = F.when(F.col("end_ms") >= F.col("start_ms"), F.col("end_ms"))
    steps = log.where(F.col("start_ms").isNotNull()).groupBy("load_date", night.alias("_night"), "step").agg(
        F.min("start_ms").alias("first_start_ms"), F.max(ended).alias("last_end_ms"), F.count_if(ended.isNull()).alias("open_tasks")
    )
    return steps.select(
        "load_date",
        F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), F.col("_night")), "yyyyMMdd").alias("night"),
        "step",
        "first_start_ms",
        "last_end_ms",
        (F.col("last_end_ms") - F.col("first_start_ms")).alias("wall_ms"),
        "open_tasks",
        (F.col("last_end_ms") <= F.col("_night").cast("long") * day_ms + closes_at_hour * 3_600_000).alias("in_window"),
    )


# --- Approximate answers and samples ------------------------------------------


def approx_port_visitors(visits: DataFrame, year: int = 2016, sketch_bits: int = 14) -> DataFrame:
    """Estimated distinct visitors per port for the year's arrivals, within 5% for every port.

    One HyperLogLog sketch per port: only sketches of a bounded size are
    shuffled. A sketch keeps a few hundred visitors exactly, and with 2^14
    registers the standard error of larger counts is below 1%.
    """
    sketches = arrivals_in(visits, year).groupBy("port_code").agg(F.hll_sketch_agg("visitor_id", sketch_bits).alias("_sketch"))
    return sketches.select("port_code", F.hll_sketch_estimate("_sketch").cast("double").alias("visitors_estimate"))


def approx_stay_quantiles(visits: DataFrame, year: int = 2016,
                          accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentile stay per visa code.

    Greenwald-Khanna summaries merged across tasks; the rank error is at most
    n / accuracy, far below the 1% allowed.
    """
    stays = valid_stays(arrivals_in(visits, year))
    q = F.percentile_approx("stay", [0.5, 0.9, 0.99], accuracy)
    return stays.groupBy("visa_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "visa_id",
        "n",
        F.col("_q")[0].cast("double").alias("p50"),
        F.col("_q")[1].cast("double").alias("p90"),
        F.col("_q")[2].cast("double").alias("p99"),
    )


def approx_top_airlines(visits: DataFrame, year: int = 2016,
                        min_share: float = 0.01) -> DataFrame:
    """Airlines carrying at least `min_share` of the year's airline arrivals, with their counts.

    Per-airline counts use partial aggregation, so they are exact and cheap;
    the total is one extra row joined to every airline's count.
    """
    flown = arrivals_in(visits, year).where(F.col("airline_iata") != "unknown")
    counts = flown.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("arrivals_estimate"))
    total = counts.agg(F.sum("arrivals_estimate").alias("_n")).withColumn("_k", F.lit(1))
    return (
        counts.withColumn("_k", F.lit(1))
        .join(F.broadcast(total), "_k")
        .where(F.col("arrivals_estimate") >= F.col("_n") * F.lit(min_share))
        .select("airline_iata", "arrivals_estimate")
    )


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability `fraction`, the same rows for the same seed.

    The choice hashes the row's values with the seed, so it does not depend
    on partitioning or row order and re-running a lost task keeps the same rows.
    """
    h = F.xxhash64(*[F.col(c) for c in df.columns], F.lit(seed))
    unit = (h.bitwiseAND(F.lit((1 << 53) - 1))).cast("double") / F.lit(float(1 << 53))
    return df.where(unit < F.lit(fraction))


# --- Single-purpose pieces of the load ---------------------------------------------


def arrival_dates(cleaned: DataFrame) -> DataFrame:
    """Distinct arrival dates of the cleaned rows as time-dimension rows, '19000101' included."""
    return _date_rows(cleaned.select(F.col("arrdate").alias("d")))


def departure_dates(cleaned: DataFrame) -> DataFrame:
    """Distinct departure dates of the cleaned rows as time-dimension rows, '19000101' included."""
    return _date_rows(cleaned.select(F.col("depdate").alias("d")))


def _date_rows(dates: DataFrame) -> DataFrame:
    year, month, day = date_text_parts("d")
    return dates.distinct().select(
        date_text_to_key("d").alias("time_id"), year.alias("time_year"), month.alias("time_month"),
        day.alias("time_day"),
    )


def join_fact_visitor(visits: DataFrame, dim_visitor: DataFrame) -> DataFrame:
    """Each fact joined with every visitor row of its id (inner join, so repeated ids repeat facts).

    A shuffle join on visitor_id: the visitor dimension grows with the data,
    and adaptive skew handling splits a visitor id carried by many facts.
    """
    visitors = dim_visitor.select(F.col("visitor_id").cast("int").alias("visitor_id"), "age", "gender", "occup")
    return visits.join(visitors, "visitor_id").select(
        "visitor_id", "arrdate_id", "port_code", "age", "gender", "occup"
    )
