"""Everything specific to the visitor-arrival records and their star schema.

The generic operators elsewhere in the package take column names and
DataFrames; this module holds the concrete schemas, sentinels and keys that
tie them to the arrival data, so that one place states the data model.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 28 columns of a raw arrival record, in delivery order, with their types.
RAW_ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("cicid", T.DoubleType()),
        T.StructField("i94yr", T.DoubleType()),
        T.StructField("i94mon", T.DoubleType()),
        T.StructField("i94cit", T.DoubleType()),
        T.StructField("i94res", T.DoubleType()),
        T.StructField("i94port", T.StringType()),
        T.StructField("arrdate", T.DoubleType()),
        T.StructField("i94mode", T.DoubleType()),
        T.StructField("i94addr", T.StringType()),
        T.StructField("depdate", T.DoubleType()),
        T.StructField("i94bir", T.DoubleType()),
        T.StructField("i94visa", T.DoubleType()),
        T.StructField("count", T.DoubleType()),
        T.StructField("dtadfile", T.StringType()),
        T.StructField("visapost", T.StringType()),
        T.StructField("occup", T.StringType()),
        T.StructField("entdepa", T.StringType()),
        T.StructField("entdepd", T.StringType()),
        T.StructField("entdepu", T.StringType()),
        T.StructField("matflag", T.StringType()),
        T.StructField("biryear", T.DoubleType()),
        T.StructField("dtaddto", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("insnum", T.StringType()),
        T.StructField("airline", T.StringType()),
        T.StructField("admnum", T.DoubleType()),
        T.StructField("fltno", T.StringType()),
        T.StructField("visatype", T.StringType()),
    ]
)

# Raw columns the cleaned dataset does not keep.
DROPPED_COLUMNS = (
    "count",
    "dtadfile",
    "visapost",
    "entdepa",
    "entdepd",
    "entdepu",
    "matflag",
    "biryear",
    "dtaddto",
    "insnum",
    "admnum",
)

# Numeric columns cast to int, with the sentinel that replaces null, NaN and
# values outside the 32-bit range.
INT_SENTINELS = {
    "cicid": -1,
    "i94yr": -1,
    "i94mon": -1,
    "i94cit": 999,
    "i94res": 239,
    "arrdate": -1,
    "i94mode": 9,
    "depdate": -1,
    "i94bir": -1,
    "i94visa": -1,
}

# Text columns and the sentinel that replaces null; other text is kept as is.
TEXT_SENTINELS = {
    "i94port": "XXX",
    "i94addr": "99",
    "occup": "unknown",
    "gender": "U",
    "airline": "unknown",
    "fltno": "unknown",
    "visatype": "unknown",
}

# Date text given to a missing arrival or departure date.
MISSING_DATE_TEXT = "19000101"

# The 17 columns of a cleaned record (the staging table's columns), in order.
STAGED_COLUMNS = (
    "cicid",
    "i94yr",
    "i94mon",
    "i94cit",
    "i94res",
    "i94port",
    "arrdate",
    "i94mode",
    "i94addr",
    "depdate",
    "i94bir",
    "i94visa",
    "occup",
    "gender",
    "airline",
    "fltno",
    "visatype",
)

# Partition columns of the cleaned dataset.
CLEAN_PARTITION_COLUMNS = ("year", "month", "date")

CLEANED_COLUMNS = STAGED_COLUMNS + CLEAN_PARTITION_COLUMNS

_STAGED_TYPES = {
    "i94port": T.StringType(),
    "arrdate": T.StringType(),
    "i94addr": T.StringType(),
    "depdate": T.StringType(),
    "occup": T.StringType(),
    "gender": T.StringType(),
    "airline": T.StringType(),
    "fltno": T.StringType(),
    "visatype": T.StringType(),
}

STAGED_SCHEMA = T.StructType(
    [T.StructField(c, _STAGED_TYPES.get(c, T.IntegerType())) for c in STAGED_COLUMNS]
)

CLEANED_SCHEMA = T.StructType(
    list(STAGED_SCHEMA.fields)
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("date", T.StringType()),
    ]
)

# Fact columns, in table order, and the staged column each one comes from.
FACT_SOURCE_COLUMNS = {
    "visitor_id": "cicid",
    "cit_id": "i94cit",
    "res_id": "i94res",
    "port_code": "i94port",
    "address_code": "i94addr",
    "mode_id": "i94mode",
    "visa_id": "i94visa",
    "visatype": "visatype",
    "fltno": "fltno",
    "airline_iata": "airline",
    "arrdate_id": "arrdate",
    "depdate_id": "depdate",
}

FACT_COLUMNS = ("event_id",) + tuple(FACT_SOURCE_COLUMNS)

# Order that numbers a day's facts for their surrogate ids.
EVENT_ORDER_COLUMNS = (
    "visitor_id",
    "cit_id",
    "res_id",
    "port_code",
    "address_code",
    "mode_id",
    "visa_id",
    "visatype",
    "fltno",
    "airline_iata",
    "depdate_id",
)

# Surrogate ids are arrdate_id * EVENT_ID_DAY_FACTOR + the fact's number that day.
EVENT_ID_DAY_FACTOR = 100_000_000


def _struct(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()

# Star-schema tables: schema, partition columns and primary key.
STAR_TABLES = {
    "staging_i94immi": {
        "schema": STAGED_SCHEMA,
        "partition_by": ("arrdate",),
        "key": None,
    },
    "dim_mode": {
        "schema": _struct(("mode_id", _I, False), ("mode_name", _S, False)),
        "partition_by": (),
        "key": "mode_id",
    },
    "dim_location": {
        "schema": _struct(("location_id", _I, False), ("location_name", _S, False)),
        "partition_by": (),
        "key": "location_id",
    },
    "dim_port": {
        "schema": _struct(("port_code", _S, False), ("port_name", _S, False)),
        "partition_by": (),
        "key": "port_code",
    },
    "dim_address": {
        "schema": _struct(("address_code", _S, False), ("address_name", _S, False)),
        "partition_by": (),
        "key": "address_code",
    },
    "dim_visa": {
        "schema": _struct(("visa_id", _I, False), ("visa_category", _S, False)),
        "partition_by": (),
        "key": "visa_id",
    },
    "dim_airline": {
        "schema": _struct(
            ("airline_name", _S, True),
            ("iata_designator", _S, False),
            ("digit_code", _S, True),
            ("icao_designator", _S, True),
            ("country_or_territory", _S, True),
        ),
        "partition_by": (),
        "key": "iata_designator",
    },
    "dim_visitor": {
        "schema": _struct(
            ("visitor_id", _L, False),
            ("age", _I, False),
            ("gender", _S, True),
            ("occup", _S, True),
        ),
        "partition_by": (),
        "key": "visitor_id",
    },
    "dim_time": {
        "schema": _struct(
            ("time_id", _I, False),
            ("time_year", _I, False),
            ("time_month", _I, False),
            ("time_day", _I, False),
        ),
        "partition_by": (),
        "key": "time_id",
    },
    "fact_visit_event": {
        "schema": _struct(
            ("event_id", _L, False),
            ("visitor_id", _I, False),
            ("cit_id", _I, False),
            ("res_id", _I, False),
            ("port_code", _S, False),
            ("address_code", _S, False),
            ("mode_id", _I, False),
            ("visa_id", _I, False),
            ("visatype", _S, True),
            ("fltno", _S, True),
            ("airline_iata", _S, True),
            ("arrdate_id", _I, False),
            ("depdate_id", _I, False),
        ),
        "partition_by": ("arrdate_id",),
        "key": "event_id",
    },
}

# The nine tables of the star itself (staging excluded).
STAR_TABLE_NAMES = tuple(t for t in STAR_TABLES if t != "staging_i94immi")

LOOKUP_TABLE_NAMES = (
    "dim_mode",
    "dim_location",
    "dim_port",
    "dim_address",
    "dim_visa",
    "dim_airline",
)

# Foreign keys of the fact: fact column -> (dimension table, dimension column).
FACT_FOREIGN_KEYS = {
    "visitor_id": ("dim_visitor", "visitor_id"),
    "cit_id": ("dim_location", "location_id"),
    "res_id": ("dim_location", "location_id"),
    "port_code": ("dim_port", "port_code"),
    "address_code": ("dim_address", "address_code"),
    "mode_id": ("dim_mode", "mode_id"),
    "visa_id": ("dim_visa", "visa_id"),
    "airline_iata": ("dim_airline", "iata_designator"),
    "arrdate_id": ("dim_time", "time_id"),
    "depdate_id": ("dim_time", "time_id"),
}

# Longest text the warehouse schema allows in a column, in UTF-8 bytes.
MAX_TEXT_BYTES = 256

# Airline CSV header fields, in file order.
AIRLINE_COLUMNS = (
    "airline_name",
    "iata_designator",
    "digit_code",
    "icao_designator",
    "country_or_territory",
)

# Code lists: lookup table, key column, key type ("int" or "text") and label column.
CODE_LISTS = {
    "mode": ("dim_mode", "mode_id", "int", "mode_name"),
    "location": ("dim_location", "location_id", "int", "location_name"),
    "port": ("dim_port", "port_code", "text", "port_name"),
    "address": ("dim_address", "address_code", "text", "address_name"),
    "visa": ("dim_visa", "visa_id", "int", "visa_category"),
}

# Fixed character positions the per-list extraction scripts cut keys and
# labels at: (key start, key end, label start, label end), zero-based and
# end-exclusive on the stripped line, a negative end counting from the end.
CODE_LIST_SLICES = {
    "mode": (0, 1, 5, -1),
    "location": (0, 3, 8, -1),
    "port": (1, 4, 9, -1),
    "address": (1, 3, 6, -1),
    "visa": (0, 1, 5, -1),
}

# Port codes that stand for an unknown port.
UNKNOWN_PORT_CODES = ("XXX", "888", "UNK")

# Stay-length buckets in days: label, lowest and highest day (None = open).
STAY_BUCKETS = (
    ("0", 0, 0),
    ("1-3", 1, 3),
    ("4-7", 4, 7),
    ("8-14", 8, 14),
    ("15-30", 15, 30),
    ("31-90", 31, 90),
    ("91-180", 91, 180),
    ("181-365", 181, 365),
    ("366+", 366, None),
)
