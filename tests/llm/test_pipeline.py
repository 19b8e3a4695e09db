"""Each stage of the corpus pipeline, on made-up documents with null and shared ids."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, key string, copies string"


def table(spark, rows):
    return spark.createDataFrame([(*r, 0, "x", "x", "x") for r in rows], SCHEMA)


def prose(rng, letters, n=80):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Two languages, with a null id, an id that two texts share, and a null text."""
    rng = random.Random(1)
    made = [(i, prose(rng, "abcdefg" if i % 2 else "mnopqrs"), "en" if i % 2 else "fr", "ab"[i % 3 == 0]) for i in range(200)]
    return [*made, (None, prose(rng, "abcdefg"), "en", "a"), (3, prose(rng, "abcdefg"), "en", None), (300, None, None, "a")]


def kept(result):
    return Counter((r.doc_id, r.text) for r in result.collect())


def test_quality_and_language_keep_every_row_they_should(spark, rows):
    rng = random.Random(2)
    junk = (7, " ".join(["$$$ *** <<<"] * 3 + prose(rng, "abcdefg", 40).split()).replace(" ", " # "), "en", "a")
    expected = Counter((i, t) for i, t, *_ in rows if t)
    assert kept(pipeline.keep_ordinary_texts(spark, table(spark, [*rows, junk]), "")) == expected
    unlearned = (8, prose(rng, "tuvwxyz"), None, "a")
    found = pipeline.keep_known_languages(spark, table(spark, [*rows, unlearned]), "")
    assert kept(found) == expected and found.columns[:4] == ["doc_id", "text", "lang", "source"]


def test_near_duplicates_keep_one_row_of_each_group(spark, rows):
    copies = [(3, rows[5][1], "en", "a"), (None, rows[5][1], "en", "a")]
    found = pipeline.keep_one_of_each_group(spark, table(spark, [*rows, *copies]), "")
    assert Counter(t for _, t in kept(found).elements()) == Counter(t for _, t, *_ in rows)


def test_mixing_takes_each_row_up_to_three_times(spark, rows):
    found = kept(pipeline.mix_by_weight(spark, table(spark, [r for r in rows if r[1]]), ""))
    assert max(found.values()) <= 3 and set(found) <= {(i, t) for i, t, *_ in rows}
    words = sum(n * len(t.split()) for (_, t), n in found.items())
    assert abs(words - sum(len(t.split()) for _, t, *_ in rows if t)) < 100


def test_packing_places_every_row(spark, rows):
    found = pipeline.pack_sequences(spark, table(spark, rows), "").collect()
    assert len(found) == len(rows) and sum(r.doc_id == 3 for r in found) == 2
    assert max(r.offset + r.length for r in found) <= pipeline.SEQUENCE_TOKENS


def test_every_stage_takes_an_empty_table(spark):
    for _, stage in pipeline.STAGES:
        assert stage(spark, table(spark, []), "").isEmpty()
