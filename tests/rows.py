"""Builders of invented raw arrival rows for tests."""

from __future__ import annotations

from landfall.model import RAW_ARRIVAL_SCHEMA

FIELDS = RAW_ARRIVAL_SCHEMA.fieldNames()

BASE = {
    "cicid": 1.0, "i94yr": 2016.0, "i94mon": 4.0, "i94cit": 101.0, "i94res": 101.0, "i94port": "PAA",
    "arrdate": 20545.0, "i94mode": 1.0, "i94addr": "S1", "depdate": 20550.0, "i94bir": 30.0, "i94visa": 1.0,
    "count": 1.0, "dtadfile": "20160401", "visapost": None, "occup": None, "entdepa": "G", "entdepd": "O",
    "entdepu": None, "matflag": "M", "biryear": 1986.0, "dtaddto": "09302016", "gender": "F", "insnum": None,
    "airline": "A1", "admnum": 12345678901.0, "fltno": "00123", "visatype": "B2",
}


def raw_row(**changes) -> tuple:
    values = dict(BASE)
    values.update(changes)
    return tuple(values[f] for f in FIELDS)


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_ARRIVAL_SCHEMA)
