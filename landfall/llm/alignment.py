"""How the tokens of two tokenizers fall together on the same texts.

A byte-level tokenizer and a sentencepiece model encode the same bytes. Where
a token of each ends at the same byte, the two tokens are linked, and the text
is cut into groups there. Of two linked tokens one ends with the other, so the
pairs that can ever be linked follow from the two vocabularies: a few hundred
thousand, which one array of counts holds however many texts there are.

Equal texts are brought together by a shuffle on the whole text and aligned
once; their links count as often as the text occurs.
"""

from __future__ import annotations

import hashlib
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from landfall.llm.grouping import with_copied_values
from landfall.llm.tokens import OncePerWord, encode_words, split_words, text_groups
from landfall.session import ensure_checkpoint_dir, new_scratch_dir

SPACE_MARK = "▁"  # sentencepiece's sign for a space
KEPT_WORDS = 200_000
ALIGNED = "text_key binary, copies long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary"


def byte_characters() -> dict[str, int]:
    """The byte of each character of a byte-level vocabulary: printable ones are themselves, the others follow from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def suffix_pairs(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """All pairs of an entry of `a` and one of `b` of which one ends with the other, as sorted numbers `i * len(b) + j`."""
    def ends(entries: list[bytes], others: list[bytes]) -> Iterator[tuple[int, int]]:
        """Each entry with the others that it ends with."""
        places = defaultdict(list)
        for j, other in enumerate(others):
            places[other].append(j)
        for i, entry in enumerate(entries):
            for at in range(len(entry)):
                for j in places.get(entry[at:], ()):
                    yield i, j

    longer = [i * len(b) + j for i, j in ends(a, b)]
    return np.unique(np.array([*longer, *(i * len(b) + j for j, i in ends(b, a))], np.int64))


class Aligner:
    """Aligns the tokens of a byte-level tokenizer (A) and a sentencepiece model that adds a space in front (B)."""

    def __init__(self, byte_path: str, piece_path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a, self.b = Tokenizer.from_file(byte_path), SentencePieceProcessor(model_file=piece_path)
        self.a.encode_special_tokens = True  # in texts they are plain text
        bytes_of = byte_characters()
        a_entries = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab().items():
            a_entries[i] = bytes(bytes_of.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        b_entries = [bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE_MARK, " ").encode() for i, p in enumerate(pieces)]
        self.entries = [pa.array(e, pa.binary()) for e in (a_entries, b_entries)]
        self.sizes = [np.array([len(x) for x in e]) for e in (a_entries, b_entries)]
        self.pairs = suffix_pairs(a_entries, b_entries)
        # the ids in writing, each with the sign that follows it inside a group and at its end
        self.written = pa.array([f"{i}{sign}" for e, signs in ((a_entries, ",|"), (b_entries, ",;")) for sign in signs for i in range(len(e))])
        self.word_values = OncePerWord(self._align_words, KEPT_WORDS)

    def _encode_a(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.a.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_b(self, texts: list[str]) -> list[list[int]]:
        return self.b.encode([t[1:] for t in texts], num_threads=1)  # it puts the first space back

    def _align_words(self, words: pa.Array) -> pa.Array:
        """For each word its numbers of tokens, the pairs it links and its groups in writing; no links if bytes got lost."""
        data = words.cast(pa.binary())
        found = [encode_words(words, encode, sizes) for encode, sizes in zip((self._encode_a, self._encode_b), self.sizes)]
        whole = np.ones(len(words), bool)
        for lists, entries in zip(found, self.entries):
            joined = pc.binary_join(pa.ListArray.from_arrays(lists.offsets, entries.take(lists.flatten())), b"")
            whole &= pc.equal(joined, data).to_numpy(zero_copy_only=False)
        counts = [np.where(whole, lists.value_lengths().to_numpy(), 0) for lists in found]
        a, b = (lists.filter(pa.array(whole)).flatten().to_numpy().astype(np.int64) for lists in found)
        a_ends, b_ends = np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b])
        common, a_last, b_last = np.intersect1d(a_ends, b_ends, assume_unique=True, return_indices=True)
        links = np.searchsorted(self.pairs, a[a_last] * len(self.entries[1]) + b[b_last]).astype(np.int32)
        word_ends = np.cumsum(np.where(whole, pc.binary_length(data).to_numpy(zero_copy_only=False), 0))
        link_ends = np.searchsorted(common, word_ends, "right")
        # a group's A tokens are written before its B tokens
        a_group, b_group = np.searchsorted(common, a_ends), np.searchsorted(common, b_ends)
        place_a = np.arange(len(a)) + np.append(0, b_last + 1)[a_group]
        place_b = np.arange(len(b)) + a_last[b_group] + 1
        signs = np.empty(len(a) + len(b), np.int64)
        n_a, n_b = len(self.entries[0]), len(self.entries[1])
        signs[place_a] = a + n_a * np.isin(a_ends, common, assume_unique=True)
        signs[place_b] = 2 * n_a + b + n_b * np.isin(b_ends, common, assume_unique=True)
        token_ends = np.cumsum(counts[0] + counts[1])
        lists = lambda ends, values: pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values)
        groups = pc.binary_join(lists(token_ends, self.written.take(pa.array(signs))), "")
        return pa.StructArray.from_arrays([pa.array(counts[0]), pa.array(counts[1]), pa.array(whole), groups, lists(link_ends, pa.array(links))],
                                          names=["n_a", "n_b", "whole", "groups", "links"])

    def align(self, texts: pa.Array) -> Iterator[tuple[int, int, int, str, bytes]]:
        """For each text its numbers of A tokens, B tokens and groups, the groups' digest, and the links as 32-bit pair numbers.

        Null and empty texts, and texts that one of the two can't write back, have none.
        """
        for group in text_groups(texts):
            words, ends = split_words(group, " ")
            values = self.word_values(words)
            n_a, n_b, whole = (np.add.reduceat(values.field(k).to_numpy(zero_copy_only=False).astype(np.int64), np.append(0, ends[:-1])) for k in range(3))
            usable = (whole == np.diff(ends, prepend=0)) & (pc.binary_length(group).to_numpy(zero_copy_only=False) > 0)
            written = pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), values.field(3)), "")
            links = values.field(4)
            after = np.append(0, np.cumsum(links.value_lengths().to_numpy()))[np.append(0, ends)]
            flat = links.flatten().to_numpy()
            for i, groups in enumerate(written):
                if usable[i]:
                    own = flat[after[i] : after[i + 1]]
                    digest = hashlib.sha256(memoryview(groups.as_buffer())[:-1]).hexdigest()
                    yield int(n_a[i]), int(n_b[i]), len(own), digest, own.tobytes()
                else:
                    yield 0, 0, 0, "", b""


@cache
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner for each pair of tokenizers and Python process."""
    return Aligner(byte_path, piece_path)


def align_distinct_texts(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text") -> DataFrame:
    """One stored row for each distinct text: `text_key` (its SHA-256), `copies`, and what `Aligner.align` gives."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        for batch in batches:
            aligned = both.align(batch.column(0))
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                rows = [next(aligned) for _ in range(part.num_rows)]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), [*[pa.int64()] * 3, pa.string(), pa.binary()])]
                yield pa.RecordBatch.from_arrays([part.column(1), part.column(2), *columns], names=["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    text = F.coalesce(F.col(f"`{text_col}`"), F.lit(""))
    distinct = docs.select(text.alias("text")).groupBy("text").agg(F.count(F.lit(1)).alias("copies"))
    folder = new_scratch_dir(docs.sparkSession, "aligned-texts")
    distinct.select("text", text_key(F.col("text")), "copies").mapInArrow(align, ALIGNED).write.option("compression", "zstd").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def text_key(text):
    return F.unhex(F.sha2(text, 256)).alias("text_key")


def count_pairs(aligned: DataFrame, byte_path: str, piece_path: str) -> DataFrame:
    """How often each pair of tokens is linked in all texts, copies included: `pair`, `a_id`, `b_id`, `n`."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(byte_path, piece_path)
        total = np.zeros(len(both.pairs), np.int64)
        for batch in batches:
            links = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.int32)
            copies = np.repeat(batch.column(0).to_numpy(), pc.binary_length(batch.column(1)).to_numpy() // 4)
            np.add.at(total, links, copies)
        used = np.flatnonzero(total)
        a_ids, b_ids = np.divmod(both.pairs[used], len(both.entries[1]))
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (used, a_ids, b_ids, total[used])], names=["pair", "a_id", "b_id", "n"])

    found = aligned.select("copies", "links").mapInArrow(count, "pair long, a_id long, b_id long, n long")
    return found.groupBy("pair", "a_id", "b_id").agg(F.sum("n").alias("n"))


def align_documents(docs: DataFrame, byte_path: str, piece_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document how its tokens of both tokenizers fall together.

    `n_a` and `n_b` tokens form `n_groups` groups with `n_links` linked pairs.
    A pair's count is the number of links it has in all documents: `n_best`
    links have the highest count of their B token, and `count_sum` adds up the
    counts of all links. `groups_sha256` is the digest of the groups, written
    as in `1,2|3;4|5,6`. Null and empty texts, and those that a tokenizer
    can't write back, have zeros and an empty digest. Repeated rows give
    repeated result rows; other columns are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    aligned = align_distinct_texts(docs, byte_path, piece_path, text_col)
    # at most one row for each pair that the vocabularies allow
    pairs = count_pairs(aligned, byte_path, piece_path).toPandas()
    counts = np.zeros(int(pairs["pair"].max()) + 1 if len(pairs) else 0, np.int64)
    counts[pairs["pair"]] = pairs["n"]
    best = np.zeros(len(counts), bool)
    best[pairs["pair"]] = pairs["n"] == pairs.groupby("b_id")["n"].transform("max")
    shared = docs.sparkSession.sparkContext.broadcast((counts, best))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = shared.value
        for batch in batches:
            links = [np.frombuffer(x, np.int32) for x in batch.column(0).to_pylist()]
            sums = [pa.array([int(values[own].sum()) for own in links], pa.int64()) for values in (best, counts)]
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *sums], names=[*batch.schema.names[1:], "n_best", "count_sum"])

    kept = ["text_key", "copies", "n_a", "n_b", "n_groups", "groups_sha256"]
    schema = ALIGNED.replace("links binary", "n_best long, count_sum long")
    measured = aligned.select("links", *kept).mapInArrow(measure, schema).checkpoint()
    keys = docs.select(F.col(f"`{id_col}`").alias("id"), text_key(F.coalesce(F.col(f"`{text_col}`"), F.lit("")))).checkpoint()
    found = with_copied_values(keys, measured, "text_key", "copies")
    return found.select(F.col("id").alias(id_col), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
