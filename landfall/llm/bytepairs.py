"""Encoding and decoding texts with a byte-level BPE vocabulary of ranks.

The vocabulary is written as a sentencepiece BPE model: every byte becomes one
character, so an entry is a piece, and its score is its negative rank, so that
pairs are merged in the order of their ranks. Text is cut by the vocabulary's
split pattern, and the model encodes each cut alone. Decoding looks up the
bytes of the ids.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from landfall.llm.tokens import OncePerWord, ids_by_text, split_words, text_groups

# How byte-level vocabularies of this kind cut text: endings after an apostrophe, then runs of letters,
# numbers or other signs with the space before them, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BYTE_CHARACTERS = {b: 0x100 + b for b in range(256)}  # the character for each byte; none is white space
BETWEEN = chr(0x200)  # stands between two cuts, in no piece
KEPT_WORDS = 300_000
CALL_CHARS = 100_000  # that the model encodes at once


def read_ranks(path: str) -> dict[bytes, int]:
    """The entries of a rank file: one for each line, in base64, with its rank."""
    with open(path, "rb") as lines:
        return {base64.b64decode(entry): int(rank) for entry, rank in map(bytes.split, lines)}


def as_characters(data: bytes) -> str:
    return data.decode("latin-1").translate(BYTE_CHARACTERS)


def serialized_model(entries: list[bytes]) -> bytes:
    """A sentencepiece BPE model of the entries in the order of their ranks, with the unknown piece last.

    A model holds pieces (field 1, each with text, score and kind), the
    training settings (2, of which the kind of model and the unknown piece's
    id matter) and the text normalization (3), which changes nothing here.
    """
    def field(number: int, value: bytes | int) -> bytes:
        if isinstance(value, int):
            return varint(number << 3) + varint(value)
        return varint(number << 3 | 2) + varint(len(value)) + value

    def varint(value: int) -> bytes:
        out = bytearray()
        while value > 127:
            out.append(value & 127 | 128)
            value >>= 7
        return bytes([*out, value])

    def piece(text: str, score: float, kind: int) -> bytes:
        return field(1, field(1, text.encode()) + varint(2 << 3 | 5) + struct.pack("<f", score) + field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece(as_characters(entry), -rank, normal) for rank, entry in enumerate(entries)]
    trainer = field(3, bpe) + field(40, len(entries))
    unchanged = field(1, b"identity") + field(3, 0) + field(4, 0) + field(5, 0)  # no space added, removed or replaced
    return b"".join([*pieces, piece("<unk>", 0.0, unknown), field(2, trainer), field(3, unchanged)])


class BytePairEncoder:
    """Encodes with the entries and ranks of a vocabulary, in which each single byte has an entry.

    `pattern` must begin a new cut at a space between two other characters.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        entries = sorted(ranks, key=ranks.__getitem__)
        self.ids = np.array([ranks[e] for e in entries], np.uint32)
        self.pattern = regex.compile(pattern)
        self.model = SentencePieceProcessor(model_proto=serialized_model(entries))
        # entries that merging doesn't lead to: a cut that equals one is that entry all the same
        self.unmerged = {}
        found = self._merge([as_characters(e) for e in entries])
        self.unmerged = {as_characters(e): i for i, (e, own) in enumerate(zip(entries, found)) if own.tolist() != [i]}
        self.word_ids = OncePerWord(self._encode_words, KEPT_WORDS)

    def _merge(self, cuts: list[str]) -> list[np.ndarray]:
        """The pieces of each cut, which is not empty."""
        merged, part, size = [], [], 0
        for i, cut in enumerate(cuts, 1):
            part.append(cut)
            size += len(cut)
            if size >= CALL_CHARS or i == len(cuts):
                pieces = np.array(self.model.encode(BETWEEN.join(part)), np.int64)
                merged += np.split(pieces, np.flatnonzero(pieces == len(self.ids)))
                part, size = [], 0
        merged = [m[1:] if len(m) and m[0] == len(self.ids) else m for m in merged]
        for i, cut in enumerate(cuts if self.unmerged else []):
            if cut in self.unmerged:
                merged[i] = np.array([self.unmerged[cut]])
        return merged

    def _encode_words(self, words: pa.Array) -> pa.Array:
        cuts = [[as_characters(c.encode()) for c in self.pattern.findall(w)] for w in words.to_pylist()]
        distinct = {c: i for i, c in enumerate(dict.fromkeys(c for word in cuts for c in word))}
        merged = self._merge(list(distinct))
        ends = np.cumsum([0, *map(len, merged)])
        lists = pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(self.ids[np.concatenate([np.empty(0, np.int64), *merged])]))
        taken = lists.take(pa.array([distinct[c] for word in cuts for c in word], pa.int64()))
        inside = np.concatenate([[0], np.cumsum(taken.value_lengths().to_numpy())])
        return pa.ListArray.from_arrays(inside[np.cumsum([0, *map(len, cuts)])].astype(np.int32), taken.flatten())

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit numbers; a null text is empty."""
        for group in text_groups(texts):
            words, ends = split_words(group)
            yield from ids_by_text(self.word_ids(words), ends)


def decode_ids(ids: pa.Array, entries: pa.Array) -> pa.Array:
    """The bytes that each row's ids, given as 32-bit little-endian numbers, stand for; `entries` has those of each id."""
    ends = np.cumsum([0, *pc.binary_length(ids).to_pylist()]) // 4
    numbers = np.frombuffer(b"".join(ids.to_pylist()), "<u4")
    return pc.binary_join(pa.ListArray.from_arrays(ends.astype(np.int32), entries.take(pa.array(numbers))), b"")


@cache
def entries_by_id(path: str) -> pa.Array:
    """The bytes of every id of a rank file."""
    ranks = read_ranks(path)
    entries = [b""] * (max(ranks.values()) + 1)
    for entry, rank in ranks.items():
        entries[rank] = entry
    return pa.array(entries, pa.binary())


@cache
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """One encoder for each rank file and Python process."""
    return BytePairEncoder(read_ranks(path))


def encode_texts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's id and `ids` (32-bit little-endian numbers).

    Null and empty texts have none. Repeated rows give repeated result rows;
    other columns are not read.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_pair_encoder(ranks_path)
        for batch in batches:
            encoded = encoder.encode(batch.column(1))
            for at in range(0, batch.num_rows, 1000):
                ids = batch.column(0).slice(at, 1000)
                yield pa.RecordBatch.from_arrays([ids, pa.array([next(encoded).tobytes() for _ in ids], pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(encode, "id long, ids binary").withColumnRenamed("id", id_col)


def decode_texts(encoded: DataFrame, ranks_path: str, id_col: str = "doc_id") -> DataFrame:
    """Add `decoded`, the UTF-8 bytes that each row's `ids` stand for. Null ids have none."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = entries_by_id(ranks_path)
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                decoded = decode_ids(pc.fill_null(batch.column(1), b""), entries)
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], names=["id", "ids", "decoded"])

    rows = encoded.select(F.col(f"`{id_col}`").cast("long").alias("id"), "ids")
    return rows.mapInArrow(decode, "id long, ids binary, decoded binary").withColumnRenamed("id", id_col)
