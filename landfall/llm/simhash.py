"""Near-duplicate texts by SimHash fingerprints, compared exactly in tiles.

A fingerprint has 64 bits. Each run of `shingle_words` words is hashed, and a
bit of the fingerprint is 1 if it is set in over half of the hashes. Texts
whose fingerprints differ in at most `max_bits` bits are linked.

Every pair that can be that close is compared; no candidate is left to chance.
Distinct fingerprints are put into tiles by how many bits are set in each third
of the 64 bits. One differing bit changes one of these counts by one, so two
tiles whose counts differ by more than `max_bits` in sum hold no link and are
never brought together. The remaining pairs of tiles are compared with
exclusive-or and bit counts in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landfall.llm.components import connected_components, contract_links

HASH_SEED = 42
# The three parts of a fingerprint whose set bits are counted, as (first bit, bits).
PARTS = ((0, 21), (21, 21), (42, 22))
# Texts are hashed in groups of about so many bytes, which bounds a task's memory.
GROUP_BYTES = 4_000_000


def majority_bits(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """For consecutive runs of 64-bit hashes, the bits set in over half of each run (runs are not empty)."""
    blocks = -(-lengths // 255)  # a byte can count 255 rows
    first = np.cumsum(blocks) - blocks
    start = np.repeat(np.cumsum(lengths) - lengths, blocks) + 255 * (np.arange(blocks.sum()) - np.repeat(first, blocks))
    result = np.zeros(len(lengths), np.uint64)
    for bit in range(8):
        ones = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        counted = np.add.reduceat(ones, start).view(np.uint8).reshape(-1, 8)
        counted = np.add.reduceat(counted.astype(np.int64), first, axis=0)
        for byte in range(8):
            result |= (2 * counted[:, byte] > lengths).astype(np.uint64) << np.uint64(8 * byte + bit)
    return result


def text_fingerprints(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """A fingerprint for each UTF-8 text; 0 for a null text or one without words."""
    result, at, hashes, lengths, size = np.zeros(len(texts), np.uint64), [], [], [], 0

    def finish() -> None:
        if at:
            result[at] = majority_bits(np.concatenate(hashes), np.array(lengths))
        at.clear(), hashes.clear(), lengths.clear()

    for i, text in enumerate(texts):
        words = text.lower().split() if text else []  # on bytes, both touch ASCII only
        if not words:
            continue
        if len(words) < shingle_words:
            shingles, n = iter([b" ".join(words)]), 1
        else:
            shingles, n = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))), len(words) - shingle_words + 1
        at.append(i)
        lengths.append(n)
        hashes.append(np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, n))
        size += len(text)
        if size > GROUP_BYTES:
            finish()
            size = 0
    finish()
    return result


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash fingerprint of a text column, as a signed long."""

    @arrow_udf("long")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array(text_fingerprints(texts.cast(pa.binary()).to_pylist(), shingle_words).view(np.int64))

    return hashed(text)


def close_fingerprints(fingerprints: DataFrame, max_bits: int, tile_rows: int = 1024) -> DataFrame:
    """Links (`a`, `b`) that connect all distinct fingerprints within `max_bits` bits of each other.

    `fingerprints` has one long column without repeats. In a dense group the
    links form a spanning forest of what each comparison of two tiles found,
    so they grow with the fingerprints and not with their pairs.
    """
    (name,) = fingerprints.columns
    bits = [F.bit_count(F.shiftrightunsigned("fp", at).bitwiseAND(F.lit((1 << n) - 1))) for at, n in PARTS]
    cell = lambda counts: (counts[0] * 64 + counts[1]) * 64 + counts[2]
    placed = fingerprints.select(F.col(f"`{name}`").alias("fp")).withColumn("cell", cell(bits).cast("int"))
    # one row for each combination of set bits in the three parts: 11,132 at most
    cells = placed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / tile_rows).alias("tiles"))
    tiles = (
        placed.join(F.broadcast(cells), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fp"), "tiles").alias("tile"))
        .agg(F.collect_list("fp").alias("fps"))
    )
    steps = [d for d in product(range(-max_bits, max_bits + 1), repeat=3) if sum(map(abs, d)) <= max_bits]
    steps = sorted(cell(d) for d in steps if d >= (0, 0, 0))  # each pair of tiles once
    other = tiles.select(F.col("cell").alias("near"), F.col("tile").alias("near_tile"), F.col("fps").alias("near_fps"))
    pairs = (
        tiles.withColumn("near", F.explode(F.array(*[F.col("cell") + F.lit(s) for s in steps])))
        .join(other, "near")
        .where((F.col("near") != F.col("cell")) | (F.col("near_tile") >= F.col("tile")))
        .select("fps", "near_fps")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty((2, 0), np.int64)]
            for a, b in zip(batch.column(0), batch.column(1)):
                a, b = (x.values.to_numpy() for x in (a, b))
                close = np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= max_bits
                i, j = np.nonzero(close)
                if len(i):
                    found.append(np.stack(contract_links(a[i], b[j])))
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, axis=1)], names=["a", "b"])

    return pairs.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """The near-duplicate group of each document: `id_col`, `fingerprint` (long), `component_id`.

    `component_id` is the smallest id reachable over links. Null texts and
    texts without words share the fingerprint 0 and are linked like others.
    Texts with fewer than `shingle_words` words are hashed whole. Repeated rows
    give repeated result rows. Documents with a null id get a row, but lend
    their id to no group. Other columns of `docs` are not read.
    """
    marked = docs.select(
        F.col(f"`{id_col}`").alias("id"), fingerprint(F.col(f"`{text_col}`"), shingle_words).alias("fingerprint")
    ).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("id").alias("first_id")).checkpoint()
    roots = connected_components(close_fingerprints(distinct.select("fingerprint"), max_bits))
    grouped = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
