"""Queries without an exact SQL statement, checked against brute force or their error bounds."""

import math
import re

import duckdb
from compare import duckdb_rows

from landfall import jobs
from landfall.operators.codelists import ENTRY_PATTERN
from landfall.plans import reference_sql

ENTRY = re.compile(ENTRY_PATTERN)
VALUE = re.compile(r"^\s*value\s+\$?([A-Za-z_][A-Za-z0-9_]*)")
COMMENT = re.compile(r"^\s*/\*\s*(I94VISA)\b")


def _entry(text):
    m = ENTRY.match(text)
    if not m:
        return None
    key, label = m.group(1), m.group(2)
    if key.startswith("'"):
        key = key[1:-1]
    if label.startswith("'"):
        label = label[1:-1].replace("''", "'")
    elif label.startswith('"'):
        label = label[1:-1]
    return key, label.strip(" \t\r\n\x0b\x0c")


def _blocks_in_python(lines):
    """Brute force: walk the lines in order, one block at a time."""
    out, block, kind = [], None, None
    for no, line in sorted(lines):
        text = line[:-1] if line.endswith("\r") else line
        if m := VALUE.match(text):
            block, kind = m.group(1), "value"
            continue
        if m := COMMENT.match(text):
            block, kind = m.group(1), "comment"
            continue
        if block is None:
            continue
        parsed = _entry(text)
        if parsed:
            out.append((block, no, *parsed))
        if kind == "value" and parsed and text.rstrip().endswith(";"):
            block = None
        elif kind == "comment" and "*/" in text:
            block = None
    return out


def test_dictionary_blocks_match_a_line_by_line_walk(spark, small_tables):
    lines = duckdb.sql(f"SELECT line_no, line FROM '{small_tables}/dictionary_lines.parquet'").fetchall()
    got = sorted(tuple(r) for r in jobs.extract_code_lists(spark, small_tables).collect())
    expected = sorted(_blocks_in_python(lines))
    assert got == expected
    assert {b for b, *_ in got} == {"ctryfmt", "portfmt", "modefmt", "addrfmt", "I94VISA"}


def test_day_sample_is_within_bounds_and_repeatable(spark, data_root):
    tables = f"{data_root}/sf0.01"
    sample = jobs.sample_arrivals_by_day(spark, tables, 0.01, 11)
    per_day = {r.date: r.n for r in sample.groupBy("date").count().withColumnRenamed("count", "n").collect()}
    cleaned = jobs.cleaned_arrivals(spark, tables)
    sizes = {r.date: r.n for r in cleaned.groupBy("date").count().withColumnRenamed("count", "n").collect()}
    for day, n in sizes.items():
        kept = per_day.get(day, 0)
        assert abs(kept - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99) + 1, day
    kept = [tuple(r) for r in sample.collect()]
    assert len(kept) == len(set(kept))
    assert set(kept) <= {tuple(r) for r in cleaned.collect()}
    again = jobs.sample_arrivals_by_day(spark, tables, 0.01, 11)
    assert sorted(map(tuple, again.collect())) == sorted(kept)


def test_approximate_port_visitors_within_five_percent(spark, small_tables):
    _, exact = duckdb_rows(small_tables, reference_sql._WITH_STAR + """
        SELECT port_code, count(DISTINCT visitor_id) FROM fact_times WHERE year = 2016 GROUP BY port_code""")
    exact = dict(exact)
    got = {r.port_code: r.visitors_estimate for r in jobs.approx_port_visitors(spark, small_tables).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_approximate_stay_quantiles_within_rank_bound(spark, small_tables):
    _, rows = duckdb_rows(small_tables, reference_sql._WITH_STAR + """
        SELECT visa_id, list(stay ORDER BY stay) FROM valid_stays WHERE year = 2016 GROUP BY visa_id""")
    stays = dict(rows)
    got = {r.visa_id: r for r in jobs.approx_stay_quantiles(spark, small_tables).collect()}
    assert set(got) == set(stays)
    for visa, values in stays.items():
        n = len(values)
        assert got[visa].n == n
        for q, est in ((0.5, got[visa].p50), (0.9, got[visa].p90), (0.99, got[visa].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1, (visa, q)


def test_approximate_top_airlines_respect_thresholds(spark, small_tables):
    _, rows = duckdb_rows(small_tables, reference_sql._WITH_STAR + """
        SELECT airline_iata, count(*) FROM fact_times WHERE year = 2016 AND airline_iata <> 'unknown'
        GROUP BY airline_iata""")
    exact = dict(rows)
    total = sum(exact.values())
    got = {r.airline_iata: r.arrivals_estimate for r in jobs.approx_top_airlines(spark, small_tables).collect()}
    assert {a for a, c in exact.items() if c >= 0.01 * total} <= set(got)
    assert all(exact[a] >= 0.009 * total and abs(got[a] - exact[a]) <= 0.001 * total for a in got)
