"""Reports on visits in time, on small made-up tables with expected rows or against a plain calculation."""

import random
from datetime import date, timedelta

import pytest

from landfall.operators import nearest
from landfall.plans import completeness, rolling, visits

FACT = "event_id long, visitor_id int, arrdate_id int, depdate_id int, visa_id int, port_code string"


def test_visits_take_the_version_of_their_day(spark):
    history = spark.createDataFrame(
        [(1, 1, 30, "F", "x", "20160101", "20160301"), (1, 2, 31, "F", "x", "20160301", None), (2, 1, -1, "U", "unknown", "20160201", "20160202")],
        "visitor_id int, version int, age int, gender string, occup string, valid_from string, valid_to string")
    facts = spark.createDataFrame(
        [(1, 1, 20160229, 0, 1, "A"), (2, 1, 20160301, 0, 1, "A"), (3, 1, 20151231, 0, 1, "A"), (4, 2, 20160205, 0, 1, "A"), (5, 2, 20160201, 0, 1, "A"), (6, 9, 20160201, 0, 1, "A")]
        + [(n, 1, 20160302, 0, 1, "A") for n in range(7, 300)], FACT)
    found = {r.event_id: (r.version, r.age) for r in visits.visits_as_of_arrival(facts, history).collect()}
    assert [found[n] for n in range(1, 7)] == [(1, 30), (2, 31), (None, None), (None, None), (1, -1), (None, None)]
    assert len(found) == 299 and set(found[n] for n in range(7, 300)) == {(2, 31)}


def test_overlaps_are_counted_by_night(spark):
    stays = [(1, 7, 20160101, 20160105), (2, 7, 20160105, 20160109), (3, 7, 20160104, 20160106), (4, 7, 20160102, 20160102), (5, 7, 20160101, 19000101),
             (6, -1, 20160101, 20160105), (7, -1, 20160101, 20160105), (8, 8, 20160101, 20160102), (9, 8, 20160101, 20160102), (10, 9, 20160101, 20160301)]
    found = visits.overlapping_stays(spark.createDataFrame([(*s, 1, "A") for s in stays], FACT)).collect()
    assert {r.event_id: r.overlaps for r in found} == {1: 1, 2: 1, 3: 2, 8: 1, 9: 1}


def test_overlaps_are_found_without_copying_a_side_to_every_machine(spark, scratch):
    spark.createDataFrame([(n, n % 5, 20160101 + n, 20160103 + n, 1, "A") for n in range(20)], FACT).write.parquet(f"{scratch}/stays")
    found = visits.overlapping_stays(spark.read.parquet(f"{scratch}/stays"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_open_stays_count_as_long_as_they_have_lasted(spark):
    stays = [(20160101, 20160103), (20160101, 20160103), (20160101, 20160106), (20160108, 19000101), (20160101, 20170101), (20160105, 20160104), (20160111, 20160112)]
    rows = [(n, n, a, d, 2, "A") for n, (a, d) in enumerate(stays)]
    found = visits.stay_survival(spark.createDataFrame(rows, FACT), "20160110").orderBy("days").collect()
    # five stays: 2, 2, 5 days, one open after 2 and one after 9
    assert [(r.days, r.at_risk, r.ended) for r in found] == [(2, 5, 2), (5, 2, 1)]
    assert [r.staying for r in found] == pytest.approx([0.6, 0.3])


def test_a_day_far_below_its_weekday_is_incomplete(spark):
    days = [(date(2016, 1, 1) + timedelta(n)).strftime("%Y%m%d") for n in range(36)]
    counts = {d: 30 + n % 3 for n, d in enumerate(days)}
    counts[days[35]], counts[days[34]] = 2, 26
    rows = [("AAA", d) for d, n in counts.items() for _ in range(n)] + [("BBB", days[0])]
    found = completeness.incomplete_arrival_days(spark.createDataFrame(rows, "i94port string, date string"), days[0], days[35]).collect()
    assert len(found) == 72 and [(r.port_code, r.date) for r in found if r.incomplete] == [("AAA", days[35])]
    first = next(r for r in found if r.port_code == "AAA" and r.date == days[6])
    assert first.expected is None and first.spread is None


def test_reloading_a_day_replaces_only_its_summaries(spark, scratch):
    fact = lambda day, visitor, port="A": (0, visitor, day, 0, 1, port)
    before = spark.createDataFrame([fact(20160101, v) for v in range(500)] + [fact(20160102, v) for v in range(250, 750)] + [fact(20160103, 1, "B")], FACT)
    days = ["20160101", "20160102", "20160103"]
    rolling.store_day_summaries(before, scratch, days)
    estimate = lambda window: {(r.date, r.port_code): r.visitors_estimate for r in rolling.rolling_visitors(spark, scratch, "20160101", "20160104", window).collect()}
    found = estimate(2)
    assert set(found) == {("20160101", "A"), ("20160102", "A"), ("20160103", "A"), ("20160103", "B"), ("20160104", "B")}
    assert [found[d, "A"] for d in days] == pytest.approx([500, 750, 500], rel=0.05)
    after = spark.createDataFrame([fact(20160102, v) for v in range(500)], FACT)
    rolling.store_day_summaries(after, scratch, ["20160102", "20160103"])
    found = estimate(2)
    assert [found[d, "A"] for d in days] == pytest.approx([500, 500, 500], rel=0.05) and ("20160103", "B") not in found
    period = rolling.period_visitors(rolling.read_summaries(spark, scratch, "20160101", "20160103")).collect()
    assert [(r.port_code, round(r.visitors_estimate, -2)) for r in period] == [("A", 500)]


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_nearest_codes_equal_comparing_every_pair(spark):
    rng = random.Random(2)
    code = lambda most: "".join(rng.choices("abAB1é", k=rng.randint(0, most)))
    listed = {code(4): rng.randint(0, 2) for _ in range(25)} | {" AB ": 1}
    unlisted = sorted({code(9) for _ in range(120)} - set(listed)) + ["zzzzzzzzzzzzzzzzzz", "b*"]
    schema = "column_name string, code string, facts long"
    found = nearest.nearest_listed_codes(spark.createDataFrame([("p", c, 1) for c in unlisted], schema), spark.createDataFrame([("p", c, n) for c, n in listed.items()], schema))
    form = lambda c: c.strip().rstrip("*").translate(str.maketrans("ab", "AB"))
    expected = {}
    for c in unlisted:
        ranked = sorted((plain_distance(form(c), form(x)), -n, x.encode()) for x, n in listed.items())
        expected[c] = (ranked[0][2].decode(), ranked[0][0], sum(r[0] == ranked[0][0] for r in ranked))
    assert {r.code: (r.suggested, r.distance, r.candidates) for r in found.collect()} == expected
