"""Encoding by ranks and aligning two tokenizers, against the libraries and a plain loop."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm import alignment, bytepairs

PARTS = [" ", " ", " ", "a", "the", "ing", "tion", "\n", "\t", "é", "　", "\xa0", "12", ".", "'s", "漢", "\x1c", "\x85", "<|endoftext|>", "</s>", "<0x41>", "𝕏", "▁", "Ā"]


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts of odd spaces, signs and marks, with null, empty, long and repeated ones."""
    rng = random.Random(5)
    made = ["".join(rng.choices(PARTS, k=rng.randint(1, 12))) for _ in range(400)]
    words = ["".join(rng.choices("aeinrst", k=rng.randint(1, 9))) for _ in range(300)]
    long = " ".join(rng.choices(words, k=20_000))
    return [*made, *made[:50], "the same text"] + ["the same text"] * 60 + [None, "", long, " ".join(words)]


@pytest.fixture(scope="module")
def odd_docs(spark, odd_texts):
    schema = "doc_id long, text string, ids string, copies long, text_key string"
    return spark.createDataFrame([(i, t, "x", 0, "x") for i, t in enumerate(odd_texts)], schema).repartition(4)


def test_ids_equal_those_of_tiktoken_and_decode_to_the_text(odd_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    plain = tiktoken.Encoding("plain", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})
    found = {r.doc_id: r for r in bytepairs.decode_texts(bytepairs.encode_texts(odd_docs, path), path).collect()}
    assert len(found) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        assert np.frombuffer(found[i].ids, "<u4").tolist() == plain.encode_ordinary(text or "")
        assert bytes(found[i].decoded) == (text or "").encode()
    assert bytepairs.encode_texts(odd_docs.limit(0), path).isEmpty()


def test_an_entry_that_merging_misses_is_found_whole():
    ranks = {bytes([b]): b for b in range(256)} | {b"ab": 300, b"abcd": 301}
    encoder = bytepairs.BytePairEncoder(ranks)
    plain = tiktoken.Encoding("plain", pat_str=bytepairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["abcd", "abcde", "abcd.abcd", "xab abcd"]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == [plain.encode_ordinary(t) for t in texts]


def plain_alignment(texts, byte_path, piece_path):
    """Each text's figures, from a loop over the tokens."""
    a_model, b_model = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
    a_model.encode_special_tokens = True
    byte_of = alignment.byte_characters()
    a_bytes = lambda i: bytes(byte_of[c] for c in a_model.id_to_token(i))
    b_bytes = lambda i: bytes([int(b_model.id_to_piece(i)[3:-1], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()
    rows, counts = [], Counter()
    for text in texts:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        if b"".join(map(b_bytes, b)) != (" " + (text or "")).encode():
            a, b = [], []
        groups, links, own_a, own_b, at_a, at_b, rest = [], [], [], [], 0, 0, list(b)
        for i in a:
            own_a.append(i)
            at_a += len(a_bytes(i))
            while rest and at_b + len(b_bytes(rest[0])) <= at_a:
                own_b.append(rest.pop(0))
                at_b += len(b_bytes(own_b[-1]))
            if at_a == at_b:
                groups.append(f"{','.join(map(str, own_a))}|{','.join(map(str, own_b))}")
                links.append((i, own_b[-1]))
                own_a, own_b = [], []
        counts.update(links)
        rows.append((len(a), len(b), ";".join(groups), links))
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
    return [(n_a, n_b, len(ls), len(ls), sum(counts[x] == best[x[1]] for x in ls), sum(counts[x] for x in ls), digest(g)) for n_a, n_b, g, ls in rows]


def test_alignment_equals_a_loop_over_tokens(odd_docs, odd_texts):
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    found = {r.doc_id: tuple(r)[1:] for r in alignment.align_documents(odd_docs, *paths).collect()}
    assert [found[i] for i in range(len(odd_texts))] == plain_alignment(odd_texts, *paths)
    assert alignment.align_documents(odd_docs.limit(0), *paths).isEmpty()
