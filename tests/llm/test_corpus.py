"""Each corpus operator against a plain version of its rule, on small rows made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter
from datetime import datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from landfall.llm import components, language, mixing, neighbours, outliers, packing, records, revisits, sharding, simhash, wordpieces
from landfall.llm.measures import count_words, with_text_measures
from landfall.llm.tokens import text_encoder

# Other columns carry names that the operators use inside.
DOCS = "doc_id long, text string, lang string, source string, fingerprint string, size string, `rank` string, node string"


def words(rng, n, letters="abcdefgh"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Ordinary, repeated, null, empty, blank and long texts."""
    rng = random.Random(3)
    made = [words(rng, rng.randint(1, 80)) for _ in range(60)]
    line = words(rng, 12)
    return [*made, *made[:6], made[7] + " Xx", None, "", " \n\t", "été " * 30, f"{line}\n{line}\n\n{line}", "$5 <b> | a\n$5 <b> | a", words(rng, 5000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    langs, sources = ["en", "fr", None], ["a", "a", "a", "b", None]
    rows = [(i, t, langs[i % 3], sources[i % 5], "x", "x", "x", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="module")
def tokenizer(tmp_path_factory):
    """A byte-level tokenizer of single bytes and a few pairs."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    merges = [("a", "b"), ("Ġ", "a"), ("Ġa", "b"), ("c", "d")]
    vocab = {t: i for i, t in enumerate([*alphabet, *(a + b for a, b in merges if a + b != "Ġab"), "Ġab"])}
    made = Tokenizer(models.BPE(vocab=vocab, merges=merges))
    made.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    path = str(tmp_path_factory.mktemp("tokenizer") / "bytes.json")
    made.save(path)
    return path


def test_components_follow_long_chains_and_ignore_loops(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(7, 7), (100, 90), (90, 100), (None, 3)]
    found = dict(components.connected_components(spark.createDataFrame(links, "x long, y long")).collect())
    assert found == {**{i: 1 for i in range(2, 41)}, 100: 90}


def test_fingerprints_and_groups_match_all_pairs(docs, texts, no_docs):
    def plain(text):
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, min(len(found), 1)))]
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [plain(t) for t in texts]
    root = list(range(len(prints)))
    for _ in prints:
        root = [min(root[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 3) for p in prints]
    found = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert found == {i: (p, root[i]) for i, p in enumerate(prints)}
    assert simhash.near_duplicates(no_docs).count() == 0


def test_close_fingerprints_in_a_dense_group(spark):
    rng = random.Random(1)
    near = {sum(1 << b for b in rng.sample(range(64), k)) for k in (0, 1, 2, 3) for _ in range(200)}
    signed = [(x - 2**64 if x >= 2**63 else x,) for x in near]
    links = simhash.close_fingerprints(spark.createDataFrame(signed, "fp long"), 3, tile_rows=50)
    assert components.connected_components(links).agg(F.countDistinct("root"), F.count("node")).first() == (1, len(near) - 1)


def test_measures_match_a_plain_count(docs, texts):
    for row in with_text_measures(docs).collect():
        text = row.text or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(found[i : i + 8]) for i in range(len(found) - 7)]
        often = Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == expected


def test_quality_rejects_junk_and_keeps_ordinary_texts(spark, docs, no_docs):
    rng = random.Random(5)
    clean = [(i, words(rng, rng.randint(30, 200)), "en", "a") for i in range(300)]
    junk = [(1000 + i, re.sub(" ", "$$$ ", words(rng, 60)), "en", "a") for i in range(40)]
    judged = outliers.judge_texts(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {c[0] for c in clean}
    odd = outliers.judge_texts(docs)
    assert odd.count() == docs.count()
    assert odd.where("n_words < 20 and (kept or not base_failed)").count() == 0
    assert outliers.judge_texts(no_docs).count() == 0


def test_quality_rejects_junk_that_is_copied_often(spark):
    rng = random.Random(6)
    clean = [(i, words(rng, rng.randint(30, 200)), "en", "a") for i in range(300)]
    # a junk page made up for the test, a third of the source
    page = re.sub(" ", "$$$ ", words(rng, 60))
    junk = [(1000 + i, page, "en", "a") for i in range(150)]
    judged = outliers.judge_texts(spark.createDataFrame(clean + junk, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {c[0] for c in clean}


def test_one_more_text_hardly_changes_a_source(spark):
    rng = random.Random(9)
    common = [(i, words(rng, rng.randint(30, 200)), "en", "a") for i in range(200)]
    other = [(1000 + i, words(rng, rng.randint(30, 200), letters="abcdefghijklmnop") + " $", "en", "b") for i in range(52)]
    schema = "doc_id long, text string, lang string, source string"
    judge = lambda n: {r.doc_id: r.distance for r in outliers.judge_texts(spark.createDataFrame(common + other[:n], schema)).collect()}
    before, after = judge(49), judge(50)
    assert all(abs(math.sqrt(after[i]) - math.sqrt(before[i])) < 0.3 for i in before)


def test_chi_square_bounds_match_known_values():
    assert math.isclose(outliers.chi_square_bound(0.95, 4), 9.4877, abs_tol=1e-3)
    assert math.isclose(outliers.chi_square_bound(0.95, 3), 7.8147, abs_tol=1e-3)


def test_language_is_learned_and_scored_alike_in_any_batch(spark, docs, no_docs):
    rng = random.Random(2)
    letters = {"x": "aeioubcd", "y": "aeioustrn"}
    rows = [(k, words(rng, 20, letters[k])) for k in "xy" for _ in range(80)]
    model = language.fit_language_model(spark.createDataFrame(rows[::2], "lang string, text string"))
    held_out = [t for _, t in rows[1::2]]
    found, scores, fits = model.predict(held_out)
    foreign = model.predict([words(rng, 40, "jkqvwxyz")])[2]
    assert foreign[0] < fits.min() - 0.5
    assert np.mean([a == b for a, (b, _) in zip(found, rows[1::2])]) > 0.95
    assert all(np.isclose(model.predict([t])[1][0], s) for t, s in zip(held_out, scores))
    assert model.predict([None, "", "12 !", held_out[0]])[0] == ["und"] * 3 + [found[0]]
    predicted = docs.select("text", language.predicted_language(F.col("text"), model, spark).alias("p")).select("text", "p.*")
    assert predicted.where("score between 0 and 1").count() == docs.count()
    assert language.fit_language_model(no_docs).languages == ()


def test_encoder_equals_the_tokenizer(tokenizer, texts):
    encoder = text_encoder(tokenizer)
    odd = [" ab", "ab  ab cd", "ab \n ab", "cd ab ", "é\x85 ab\x1c ab"]
    for text, ids in zip(texts + odd, encoder.encode(pa.array(texts + odd))):
        assert ids.tolist() == [*encoder.tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def test_records_round_trip_in_order(spark, docs, texts, tokenizer, no_docs, scratch):
    folder = f"file://{scratch}/records"
    records.write_token_records(docs, folder, tokenizer)
    read = records.read_token_records(spark, folder).withColumn("n_tokens", F.length("ids") / 4)
    found = {r.id: r for r in records.with_token_starts(read).collect()}
    start = 0
    for i, ids in enumerate(text_encoder(tokenizer).encode(pa.array(texts))):
        assert (found[i].start, bytes(found[i].ids)) == (start, ids.tobytes())
        start += len(ids)
    assert records.write_token_records(no_docs, f"file://{scratch}/none", tokenizer).count() == 0


def test_checksums_are_masked_crc32c_and_reveal_damage():
    assert int(records.masked_checksums([b"123456789"])[0]) == ((0xE3069283 >> 15 | 0xE3069283 << 17) + 0xA282EAD8) % 2**32
    payloads = [random.Random(n).randbytes(n) for n in (4, 255, 256, 257, 1000)]
    framed = records.framed(payloads)
    assert records.unframed(framed) == payloads
    with pytest.raises(ValueError):
        records.unframed([framed[2][:20] + b"?" + framed[2][21:]])


def test_mix_meets_targets_and_reruns_agree(spark, docs, no_docs):
    rng = random.Random(4)
    rows = [(i, "abcd"[min(i % 9, 3)], rng.randint(0, 300)) for i in range(4000)] + [(5000, "e", 4), (5001, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, n long")
    mix = mixing.mix_sources(table, F.col("n")).join(table, "doc_id").collect()
    total = sum(n for *_, n in rows)
    by_source = {s: [r for r in mix if r.source == s] for s in ("a", "b", "c", "d", "e", None)}
    assert math.isclose(sum(r[0].target for r in by_source.values()), total)
    for source, own in by_source.items():
        assert own[0].target <= 3 * own[0].source_size
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(2, 0.002 * own[0].target)
        assert all(r.taken == r.copies * r.size <= 3 * r.size for r in own)
    again = mixing.mix_sources(table.repartition(7), F.col("n")).select("doc_id", "taken").collect()
    assert sorted(again) == sorted((r.doc_id, r.taken) for r in mix)
    assert mixing.mix_sources(docs, count_words(F.col("text"))).count() == docs.count()
    assert mixing.mix_sources(no_docs, count_words(F.col("text"))).count() == 0


def test_a_very_long_document_does_not_miss_the_target_beside_larger_sources(spark):
    rng = random.Random(7)
    counts = {"a": 300, "b": 1500, "c": 5000}
    rows = [(s, 20_000 if i == 0 else int(rng.lognormvariate(5.5, 1))) for s, n in counts.items() for i in range(n)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, n long")
    for seed in range(3):
        mix = mixing.mix_sources(table, F.col("n"), seed=seed).join(table, "doc_id").groupBy("source")
        for r in mix.agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
            assert abs(r.taken - r.target) <= 0.002 * r.target


def test_sources_of_a_few_documents_meet_their_targets():
    rng = np.random.default_rng(3)
    for n, chance in ((50, 0.04), (50, 0.08), (50, 0.28), (50, 0.97), (500, 0.01)):
        sizes = np.sort(rng.lognormal(5.5, 1, n).round())[::-1]
        for seed in range(5):
            taken = mixing.settle(sizes, np.full(n, chance), np.random.default_rng(seed), last=True)
            assert abs(taken @ sizes - chance * sizes.sum()) <= 0.005 * chance * sizes.sum()


def test_landing_finds_the_best_of_all_choices():
    rng = np.random.default_rng(5)
    for n in (0, 1, 2, 5, 11):
        sizes, chances = rng.integers(1, 2000, n).astype(float), rng.random(n)
        found = mixing.nearest_choice(sizes, chances)
        off = lambda choice: abs(choice @ sizes - chances @ sizes)
        choices = [np.array([i >> k & 1 for k in range(n)], float) for i in range(1 << n)]
        assert off(found) <= min(off(c) for c in choices if abs(c.sum() - chances.sum()) < 1)


def test_pieces_are_packed_once_without_gaps(docs, texts, tokenizer, no_docs):
    pieces = packing.token_pieces(docs, tokenizer, 100)
    packed = packing.pack_lengths(pieces, 100).collect()
    joined = {}
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(joined.get(r.doc_id, b"")) // 4
        joined[r.doc_id] = joined.get(r.doc_id, b"") + bytes(r.ids)
    assert joined == {i: ids.tobytes() for i, ids in enumerate(text_encoder(tokenizer).encode(pa.array(texts)))}
    filled = Counter()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled[r.sequence_id]
        filled[r.sequence_id] += r.length
    assert max(filled.values()) <= 100
    assert packing.pack_lengths(packing.token_pieces(no_docs, tokenizer, 100), 100).count() == 0


@pytest.mark.parametrize("histogram", [{1: 1000, 63: 2}, {40: 10, 24: 9, 8: 30}, {64: 5}, {}, {k: k % 7 for k in range(1, 65)}])
def test_plan_uses_each_document_and_few_sequences(histogram):
    plan, used = packing.plan_sequences(histogram, 64), Counter()
    for content, n in plan:
        assert sum(content) <= 64
        for length in content:
            used[length] += n
    assert used == Counter({k: n for k, n in histogram.items() if n})
    assert sum(n for _, n in plan) <= math.ceil(1.1 * sum(k * n for k, n in histogram.items()) / 64) + 1


def test_piece_counts_equal_greedy_cutting(spark):
    rng = random.Random(6)
    for _ in range(100):
        starts, rest = ({"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(6)} for _ in range(2))
        counter = wordpieces.PieceCounter(starts, rest)
        for word in {"".join(rng.choices("abc", k=rng.randint(1, 10))) for _ in range(20)}:
            at, pieces = 0, 0
            while 0 <= at < len(word):
                at = max((k for k in range(at + 1, len(word) + 1) if word[at:k] in (rest if at else starts)), default=-1)
                pieces += 1
            assert counter.count(word) == (pieces if at >= 0 else -1)


@pytest.mark.parametrize("rows", [0, 1, 500])
def test_shards_are_even_for_every_source(spark, rows):
    table = spark.createDataFrame([(i % 450, None if i % 7 == 0 else "ab"[i % 3 == 0]) for i in range(rows)], "doc_id long, source string")
    placed = sharding.interleave_sources(table, 8, "source", ["doc_id"]).collect()
    slots, mixture = {}, Counter((r.source, r.shard) for r in placed)
    for r in placed:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sum(map(len, slots.values())) == rows
    assert all(sorted(s) == list(range(len(s))) and abs(len(s) - rows / 8) < 1 for s in slots.values())
    if rows == 500:
        for source in ("a", "b", None):
            counts = [mixture[source, k] for k in range(8)]
            assert max(counts) - min(counts) <= 2


def test_vectors_of_every_length_are_linked(spark):
    rng = np.random.default_rng(4)
    groups = [(length, rng.normal(size=length), n) for length, n in ((16, 10), (8, 4), (3, 1))]
    made = [c + rng.normal(size=length) * 0.01 for length, c, n in groups for _ in range(n)]
    rows = [(i, v.tolist(), "x", 0) for i, v in enumerate(made)]
    found = neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, vector string, copies int"))
    assert [(r.n_links, r.component_id) for r in found.orderBy("vec_id").collect()] == [(9, 0)] * 10 + [(3, 10)] * 4 + [(0, 14)]
    assert neighbours.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>")).isEmpty()


def test_similar_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 32))
    made = [c + rng.normal(size=32) * 0.08 for c in centres for _ in range(rng.integers(1, 40))]
    odd = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0] * 5, [1.0] * 5]
    rows = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v]) for i, v in enumerate([*made, made[0], made[0], *odd])]
    found = {r.vec_id: r for r in neighbours.similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    vectors = np.array([v for _, v in rows[: len(made) + 2]])
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = vectors @ vectors.T >= 0.95
    root = np.arange(len(vectors))
    for _ in range(20):
        root = np.array([root[x].min() for x in linked])
    assert [(found[i].n_links, found[i].component_id) for i in range(len(vectors))] == list(zip(linked.sum(axis=1) - 1, root))
    assert [found[len(vectors) + k].n_links for k in range(7)] == [0, 0, 0, 0, 0, 1, 1]


@pytest.mark.parametrize("share", [0.1, 0.33, 1])
def test_similar_vectors_of_a_large_dense_group_meet_in_a_leaf(share):
    rng = np.random.default_rng(9)
    direction = lambda n: neighbours.unit_rows(rng.normal(size=(n, 64)))
    centre, group = direction(1), int(4000 * share)
    # a mean cosine of 0.95 within the group, and pairs of it with a cosine of about 0.95
    dense = lambda n: neighbours.unit_rows(centre + direction(n) * (0.05 / 0.95) ** 0.5)
    first, second = dense(3000), dense(3000)
    linked = (first * second).sum(axis=1) >= 0.95
    forest = neighbours.grow_forest(np.concatenate([dense(group), direction(4000 - group)]), 66_000, 0.95)
    pairs = zip(neighbours.leaves_of(first[linked], forest), neighbours.leaves_of(second[linked], forest))
    assert np.mean([len(np.intersect1d(a, b)) > 0 for a, b in pairs]) > 0.999


CAPTURES = "record_id string, url string, fetched_at timestamp, is_revisit boolean, status int, headers array<struct<name:string,value:string>>, payload string"


def test_revisits_take_the_latest_earlier_response(spark):
    at = lambda n: datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=n)
    tag = lambda v, *more: [("ETag", v), *more]
    rows = [
        ("r1", "http://www.Site.org/a/?b=2&a=1&utm_x=3#t", at(1), False, 200, tag('"1"', ("Content-Length", "9"), ("Date", "old")), "one"),
        ("r2", "https://site.org:443/a?a=1&b=2", at(3), False, 200, tag('"2"'), "two"),
        ("r3", "https://site.org/a?a=1&b=2", at(4), False, 404, tag('"1"'), "gone"),
        ("v0", "https://site.org/a?a=1&b=2", at(1), True, 304, tag('"1"'), None),
        ("v1", "https://site.org/a?a=1&b=2", at(2), True, 304, tag('W/"1"', ("date", "new"), ("Content-Length", "0")), None),
        ("v2", "https://site.org/a?a=1&b=2", at(5), True, 304, tag('"1"'), None),
        ("v3", "https://site.org/a?a=1&b=2", at(6), True, 304, None, None),
        ("v4", None, at(6), True, 304, None, None),
    ]
    # a page with most captures, spread over many tasks
    rows += [(f"h{n}", "http://hot.org/", at(n), n % 50 > 0, 304 if n % 50 else 200, [], None if n % 50 else f"p{n}") for n in range(400)]
    found = {r.record_id: r for r in revisits.resolve_revisits(spark.createDataFrame([*rows, rows[4]], CAPTURES)).collect()}
    outcome = {k: (r.outcome, r.payload) for k, r in found.items() if k[0] == "v"}
    assert outcome == {"v0": ("missing", None), "v1": ("resolved", "one"), "v2": ("changed", None), "v3": ("resolved", "two"), "v4": ("missing", None)}
    assert {tuple(h) for h in found["v1"].headers} == {("ETag", 'W/"1"'), ("date", "new"), ("Content-Length", "9")}
    assert all(found[f"h{n}"].payload == f"p{n - n % 50}" for n in range(400) if n % 50)
    assert revisits.resolve_revisits(spark.createDataFrame([], CAPTURES)).count() == 0


def test_shards_and_sequences_keep_columns_of_any_name(spark):
    names = ["rank", "_owner", "_length", "_drawn", "group_rows", "row"]
    table = spark.createDataFrame([(i, "a", 5 + i, *range(i, i + 6)) for i in range(20)], f"doc_id long, source string, length long, {', '.join(f'`{n}` int' for n in names)}")
    expected = sorted(tuple(r) for r in table.collect())
    for result in (sharding.interleave_sources(table, 3, "source", ["doc_id"]), packing.pack_lengths(table, 64)):
        assert sorted(tuple(r)[:-2] for r in result.collect()) == expected
