"""Token ids of whole texts, with the work for a word shared by its occurrences."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

END_ID = 0
KEPT_WORDS = 1_000_000  # by default; this bounds their memory, not the result
KEPT_BYTES = 40  # longer words are not kept
# Texts are encoded in groups of about so many bytes, which bounds a task's memory.
GROUP_BYTES = 8_000_000
JOINED_BYTES = 1000  # of words that are encoded as one text
SPACES = r"\s\v\x1c-\x1f\x{85}\p{Z}"
UNBREAKABLE = f"^ | $| [{SPACES}]|[{SPACES}] "
PLAIN_WORD = f"(?s)^ [^{SPACES}](.*[^{SPACES}])?$"


def text_groups(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in order, in slices of about `GROUP_BYTES` bytes; null texts are empty."""
    texts = pc.fill_null(texts, "")
    group = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)) // GROUP_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(texts)]
    return (texts.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)


def split_words(texts: pa.Array, first: str = "") -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each after its space (a text's first one after `first`), and where each text's words end.

    A text whose spaces stand beside other white space, or at its start or
    end, is one word, since tokenizers join white space.
    """
    lists = pc.split_pattern(texts, " ")
    whole = pc.match_substring_regex(texts, UNBREAKABLE).to_numpy(zero_copy_only=False)
    if whole.any():
        uncut = pa.ListArray.from_arrays(np.arange(whole.sum() + 1, dtype=np.int32), texts.filter(pa.array(whole)))
        order = np.where(whole, len(texts) + np.cumsum(whole) - 1, np.arange(len(texts)))
        lists = pa.concat_arrays([lists, uncut]).take(pa.array(order))
    ends = np.cumsum(lists.value_lengths().to_numpy(), dtype=np.int64)
    follows = np.ones(int(ends[-1]) if len(ends) else 0, np.int8)
    follows[[0, *ends[:-1]] if len(ends) else []] = 0
    return pc.binary_join_element_wise(pa.array([first, " "]).take(pa.array(follows)), lists.flatten(), ""), ends


class OncePerWord:
    """Applies `compute`, from an array of distinct words to an array of as many values, once to each word.

    The values of the first `kept` words are kept for later calls.
    """

    def __init__(self, compute: Callable[[pa.Array], pa.Array], kept: int = KEPT_WORDS):
        self.compute, self.kept, self.words = compute, kept, pa.array([], pa.string())
        self.values = compute(self.words)

    def __call__(self, words: pa.Array) -> pa.Array:
        found = words.dictionary_encode()
        at = pc.index_in(found.dictionary, value_set=self.words)
        new = at.is_null()
        fresh = found.dictionary.filter(new)
        computed = self.compute(fresh)
        values = pa.concat_arrays([self.values, computed])
        place = at.fill_null(0).to_numpy().astype(np.int64)
        place[new.to_numpy(zero_copy_only=False)] = len(self.words) + np.arange(len(fresh))
        if len(self.words) < self.kept:
            short = pc.less_equal(pc.binary_length(fresh), KEPT_BYTES)
            self.words = pa.concat_arrays([self.words, fresh.filter(short)])
            self.values = pa.concat_arrays([self.values, computed.filter(short)])
        return values.take(pa.array(place[found.indices.to_numpy()]))


def cut_by_bytes(ids: np.ndarray, sizes: np.ndarray, ends: np.ndarray) -> np.ndarray | None:
    """How many of the ids come before each of `ends`, the bytes at which words end; None if a token crosses an end."""
    after = np.cumsum(sizes[ids])
    cuts = np.searchsorted(after, ends, "left") + 1
    if len(ends) and (len(ids) != cuts[-1] or not np.array_equal(after[cuts - 1], ends)):
        return None
    return cuts


def encode_words(words: pa.Array, encode: Callable[[list[str]], list[list[int]]], sizes: np.ndarray) -> pa.Array:
    """The ids of each word, as lists. `sizes` has the number of bytes that each id stands for.

    Words that start with a space and have no white space at either end are
    encoded many at a time, as one text that is cut where their bytes end.
    """
    plain = pc.match_substring_regex(words, PLAIN_WORD).to_numpy(zero_copy_only=False)
    joinable, others = words.filter(pa.array(plain)), words.filter(pa.array(~plain))
    ends = np.cumsum(pc.binary_length(joinable).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = np.flatnonzero(np.diff(ends // JOINED_BYTES, prepend=-1))
    joined = pc.binary_join(pa.ListArray.from_arrays(np.append(starts, len(joinable)).astype(np.int32), joinable), "")
    ids, _ = _flat(encode(joined.to_pylist()))
    cuts = cut_by_bytes(ids, sizes, ends)
    if cuts is None:
        ids, cuts = _flat(encode(joinable.to_pylist()))
    other_ids, other_cuts = _flat(encode(others.to_pylist()))
    offsets = np.concatenate([[0], cuts, len(ids) + other_cuts]).astype(np.int32)
    lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([ids, other_ids])))
    order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
    return lists.take(pa.array(np.argsort(order)))


def _flat(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids, and where those of each list end."""
    ids = np.concatenate([np.empty(0, np.uint32), *[np.array(x, np.uint32) for x in lists]])
    return ids, np.cumsum([len(x) for x in lists], dtype=np.int64)


def ids_by_text(ids: pa.Array, ends: np.ndarray) -> list[np.ndarray]:
    """The ids of each text, from those of all words and where each text's words end."""
    after = np.concatenate([[0], np.cumsum(ids.value_lengths().to_numpy(), dtype=np.int64)])
    return np.split(ids.flatten().to_numpy(), after[ends])[:-1]


class TextEncoder:
    """Encodes texts like the tokenizer in `path`, a byte-level one that starts words with their space."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # each character of a byte-level token stands for one byte
        self.id_bytes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.id_bytes[i] = len(token)
        self.word_ids = OncePerWord(lambda words: encode_words(words, self._encode, self.id_bytes))

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text as 32-bit numbers, followed by id 0; a null text is empty."""
        for group in text_groups(texts):
            words, ends = split_words(group)
            for ids in ids_by_text(self.word_ids(words), ends):
                yield np.append(ids, np.uint32(END_ID))


@cache
def text_encoder(path: str) -> TextEncoder:
    """One encoder for each tokenizer file and Python process."""
    return TextEncoder(path)
