"""Helpers comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

INPUT_TABLES = ("arrivals_raw", "stored_visitors", "code_list_lines", "dictionary_lines", "airline_csv_lines", "load_step_log")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the folder's input tables, registered as views under their names."""
    con = duckdb.connect()
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "__float__") and type(v).__name__ == "Decimal":
        return round(float(v), 9)
    return v


def normalize(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, tables_dir: str, sql: str) -> None:
    """The Spark DataFrame holds exactly the rows the SQL returns (any order, floats to 9 places)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    actual = [tuple(r) for r in spark_df.collect()]
    a, e = normalize(actual), normalize(expected)
    if a != e:
        missing = list((e - a).elements())[:5]
        extra = list((a - e).elements())[:5]
        raise AssertionError(
            f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
