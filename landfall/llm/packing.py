"""Packing token sequences into training sequences of a fixed capacity.

Documents are packed by patterns: combinations of a few lengths that fill a
sequence. How often each pattern is used is fitted to the histogram of lengths
by non-negative least squares, rounded down, and what remains is packed by best
fit, also into the space that the patterns left. All this happens on the
histogram, which has at most one entry for each length up to the capacity, so
the plan costs the same for any number of documents. Spark then numbers the
documents of each length and hands them the places the plan made for them.
"""

from __future__ import annotations

import bisect
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.ranking import spread_fraction, with_rank
from landfall.llm.tokens import text_encoder
from landfall.session import ensure_checkpoint_dir

PATTERN_UNITS = 64  # patterns are made of this many parts of the capacity
PATTERN_DOCUMENTS = 4  # in a pattern, at most
WASTE = 1 / 256  # of the capacity, at most, in a sequence filled by a pattern


def fill_patterns(units: int, most: int) -> list[tuple[int, ...]]:
    """All ways to write `units` as a sum of at most `most` positive numbers, each in falling order."""
    def parts(rest: int, largest: int, left: int) -> Iterator[tuple[int, ...]]:
        if not rest:
            yield ()
        elif left:
            for first in range(min(rest, largest), -(-rest // left) - 1, -1):
                for others in parts(rest - first, first, left - 1):
                    yield first, *others

    return list(parts(units, units, most))


def non_negative_least_squares(a: np.ndarray, b: np.ndarray, steps: int = 1000) -> np.ndarray:
    """The x >= 0 that brings a @ x nearest to b, by the active-set method of Lawson and Hanson."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(steps):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, float(b.max(initial=0))):
            break
        used[best] = True
        while True:
            wanted = np.zeros_like(x)
            wanted[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (wanted[used] > 0).all():
                break
            low = used & (wanted <= 0)
            x += (x[low] / (x[low] - wanted[low])).min() * (wanted - x)
            used &= x > 1e-12
            x[~used] = 0
        x = wanted
    return x


class _Lengths:
    """How many documents of each length are left, with the longest that fits a space."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {k: n for k, n in counts.items() if n}
        self.sorted = sorted(self.counts)

    def longest(self, space: int, taken: Counter) -> int | None:
        for i in range(bisect.bisect_right(self.sorted, space) - 1, -1, -1):
            if self.counts[self.sorted[i]] > taken[self.sorted[i]]:
                return self.sorted[i]
        return None

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.sorted.remove(length)


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Contents (lengths) of sequences, each with the number of sequences that have them.

    `histogram` has the number of documents of each length from 1 to `capacity`.
    """
    units = min(PATTERN_UNITS, capacity)
    unit = lambda length: -(-length * units // capacity)
    patterns = fill_patterns(units, PATTERN_DOCUMENTS)
    uses = np.zeros((units, len(patterns)))
    for j, pattern in enumerate(patterns):
        for part in pattern:
            uses[part - 1, j] += 1
    wanted = np.zeros(units)
    for length, n in histogram.items():
        wanted[unit(length) - 1] += n
    fitted = np.floor(non_negative_least_squares(uses, wanted) + 1e-6).astype(int)

    left, open_by_space = _Lengths(histogram), defaultdict(Counter)
    for j in sorted(np.flatnonzero(fitted), key=lambda j: patterns[j], reverse=True):
        repeats = int(fitted[j])
        while repeats:
            # the longest documents of each part; the last part takes whatever fills the space best
            content, taken, space = [], Counter(), capacity
            for k, part in enumerate(patterns[j]):
                last = k == len(patterns[j]) - 1
                length = left.longest(space if last else min(space, part * capacity // units), taken)
                if length is None or not last and unit(length) < part:
                    break
                content.append(length)
                taken[length] += 1
                space -= length
            if space > capacity * WASTE:
                break  # the fit used documents that aren't there; those that are go to the best fit
            n = min(repeats, *(left.counts[x] // k for x, k in taken.items()))
            for x, k in taken.items():
                left.take(x, n * k)
            open_by_space[space][tuple(content)] += n
            repeats -= n
    return _best_fit(left.counts, open_by_space, capacity)


def _best_fit(counts: dict[int, int], open_by_space: dict[int, Counter], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Put the rest into the fullest sequences that have room, the longest first; equal ones move together."""
    spaces = sorted(s for s, contents in open_by_space.items() if contents)
    for length in sorted(counts, reverse=True):
        n = counts[length]
        while n:
            at = bisect.bisect_left(spaces, length)
            if at == len(spaces):
                fits = capacity // length
                full, rest = divmod(n, fits)
                made = [((length,) * fits, full), ((length,) * rest, 1 if rest else 0)]
                n = 0
            else:
                space = spaces[at]
                content, there = next(iter(open_by_space[space].items()))
                fits = min(space // length, n)
                moved = min(there, n // fits)
                open_by_space[space][content] -= moved
                if not open_by_space[space][content]:
                    del open_by_space[space][content]
                    if not open_by_space[space]:
                        spaces.pop(at)
                made = [(content + (length,) * fits, moved)]
                n -= moved * fits
            for content, more in made:
                if more:
                    space = capacity - sum(content)
                    if not open_by_space[space]:
                        bisect.insort(spaces, space)
                    open_by_space[space][content] += more
    return [(content, n) for contents in open_by_space.values() for content, n in contents.items() if n]


def pack_lengths(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """Add `sequence_id` (0, 1, ...) and `offset` to pieces of 1 to `capacity` tokens.

    The pieces of a sequence lie one after another from offset 0 and hold at
    most `capacity` tokens. Each piece is placed once; repeated rows are pieces
    of their own. Lengths that are null or out of range raise ValueError.
    Columns named `sequence_id` and `offset` are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    spark = pieces.sparkSession
    whole = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")]).alias("row")
    length = F.coalesce(F.col(f"`{length_col}`"), F.lit(0)).cast("int").alias("_length")
    keyed = pieces.select(whole, length, spread_fraction(*[F.col(f"`{c}`") for c in pieces.columns]).alias("_drawn")).checkpoint()
    histogram = {r["_length"]: r["count"] for r in keyed.groupBy("_length").count().collect()}  # one row for each length
    if any(not 0 < x <= capacity for x in histogram):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    slots, used, sequence = [], Counter(), 0
    for content, n in plan_sequences(histogram, capacity):
        offset = 0
        for length in content:
            slots.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    by_length: dict[int, np.ndarray] = {}
    if slots:
        table = np.array(sorted(slots))
        for rows in np.split(table, np.flatnonzero(np.diff(table[:, 0])) + 1):
            by_length[int(rows[0, 0])] = rows
    # the plan has a row for each length of each distinct content, however many documents there are
    shared = spark.sparkContext.broadcast(by_length)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, ranks = (np.asarray(batch.column(c)) for c in ("_length", "rank"))
            placed = np.empty((2, len(lengths)), np.int64)
            for length in np.unique(lengths):
                rows, mine = shared.value[int(length)], lengths == length
                slot = rows[np.searchsorted(rows[:, 1], ranks[mine], "right") - 1]
                placed[0, mine] = slot[:, 2] + ranks[mine] - slot[:, 1]
                placed[1, mine] = slot[:, 3]
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(placed[0]), pa.array(placed[1])], names=["row", "sequence_id", "offset"])

    ranked = with_rank(keyed, "_length", "_drawn", [], sum(histogram.values()))
    schema = keyed.select("row", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema
    return ranked.select("row", "_length", "rank").mapInArrow(place, schema).select("row.*", "sequence_id", "offset")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of each text's token ids: id, `piece`, `start`, `length` and `ids` (32-bit little-endian numbers).

    A text's ids end with the end id; a null text is empty. Only texts of over
    `capacity` ids are cut: into full pieces, after a first one with the rest.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        for batch in batches:
            encoded = encoder.encode(batch.column(1))
            for at in range(0, batch.num_rows, 1000):
                rows = []
                for i, ids in zip(batch.column(0).slice(at, 1000).to_pylist(), encoded):
                    ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                    starts = [0, *ends[:-1]]
                    rows += [(i, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(starts, ends))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["id", "piece", "start", "length", "ids"])

    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()]
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(cut, "id long, piece int, start long, length long, ids binary").withColumnRenamed("id", id_col)
