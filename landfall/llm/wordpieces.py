"""Counting a text's word pieces without building them.

A word is cut greedily: the longest vocabulary entry that starts it, then the
longest continuation entry that starts the rest, and so on. Instead of trying
shorter and shorter prefixes, an automaton reads each character once. Its
states are the nodes of a trie of the vocabulary. Where no child fits, a
failure link leads to the state that greedy cutting would be in after the
pieces that are settled by then, and the number of these is stored with the
link. Counting a word is then one step for each character plus the links
taken, which are no more than its characters.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words are runs of letters, digits and marks, and single other characters.
WORD = re.compile(r"\w+|[^\w\s]")
CACHED_WORDS = 200_000


class PieceCounter:
    """Counts greedy longest-match pieces; `starts` begin words, `continuations` go on.

    A word with a place where no entry fits counts as one unknown piece.
    """

    def __init__(self, starts: Iterable[str], continuations: Iterable[str]):
        # States 0 and 1 are the roots: a word's start, and after a piece.
        self.children: list[dict[str, int]] = [{}, {}]
        self.link, self.popped, ends = [-1, -1], [0, 0], [False, False]
        for root, entries in ((0, starts), (1, continuations)):
            for entry in entries:
                state = root
                for char in entry:
                    state = self.children[state].setdefault(char, len(self.children))
                    if state == len(self.children):
                        self.children.append({})
                        self.link.append(-1)
                        self.popped.append(0)
                        ends.append(False)
                ends[state] = state > 1
        waiting = deque([0, 1])
        while waiting:  # by depth, so that links of shorter strings are known
            parent = waiting.popleft()
            for char, state in self.children[parent].items():
                waiting.append(state)
                if ends[state]:
                    self.link[state], self.popped[state] = 1, 1
                    continue
                at, popped = self.link[parent], self.popped[parent]
                while at >= 0 and char not in self.children[at]:
                    at, popped = self.link[at], popped + self.popped[at]
                if at >= 0:
                    self.link[state], self.popped[state] = self.children[at][char], popped
        self.known: dict[str, int] = {}

    def count(self, word: str) -> int:
        """The number of pieces of a word, or -1 if it has a place where no entry fits."""
        state, pieces = 0, 0
        for char in word:
            while char not in self.children[state]:
                pieces += self.popped[state]
                state = self.link[state]
                if state < 0:
                    return -1
            state = self.children[state][char]
        while state != 1:
            pieces += self.popped[state]
            state = self.link[state]
            if state < 0:
                return -1
        return pieces

    def count_text(self, text: str) -> tuple[int, int, int]:
        """Words, pieces and unknown words of a text; an unknown word is one piece."""
        words, known, pieces, unknown = WORD.findall(text), self.known, 0, 0
        for word in words:
            n = known.get(word)
            if n is None:
                n = self.count(word)
                if len(known) < CACHED_WORDS:
                    known[word] = n
            if n < 0:
                unknown += 1
            else:
                pieces += n
        return len(words), pieces + unknown, unknown


@cache
def sentencepiece_counter(path: str) -> PieceCounter:
    """A counter with the entries of a sentencepiece model: those after a space begin words, the others go on."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    special = lambda i: model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
    entries = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not special(i)]
    starts = [e[1:] for e in entries if e[0] == "▁" and len(e) > 1]
    return PieceCounter(starts, [e for e in entries if "▁" not in e])


def count_pieces(docs: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For each document its id, `n_words`, `n_pieces` and `n_unknown` (long).

    Null and empty texts have none. Repeated rows give repeated result rows;
    other columns are not read.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = sentencepiece_counter(model_path)
        for batch in batches:
            counts = [counter.count_text(t.as_py() or "") for t in batch.column(1)]
            columns = zip(*counts) if counts else [[], [], []]
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, pa.int64()) for c in columns]], names=["id", "n_words", "n_pieces", "n_unknown"])

    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(count, "id long, n_words long, n_pieces long, n_unknown long").withColumnRenamed("id", id_col)
