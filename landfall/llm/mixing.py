"""Mixing sources to target weights by balanced sampling.

Each source gets a target size. Its documents are all taken as often as fits
whole, and for the rest each is taken once more with the same probability.
Which ones are is settled by the cube method: the probabilities of three
documents are moved together, in the one direction that leaves both the
expected number of documents and the expected size unchanged, until one of
them is 0 or 1. So the taken size stays at the target while every document
keeps its probability. A very long document needs many others to make up for
it, so the largest are settled first, against all others at once.

Blocks of a source are settled side by side; each
holds back thirty documents of all sizes and leaves at most two others open.
They form the next, much smaller blocks. What the last block of a source leaves
is the landing problem, small enough to find, among all choices, the one whose
size is nearest to what is expected.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.grouping import with_group_values
from landfall.llm.ranking import spread_fraction
from landfall.session import ensure_checkpoint_dir

BLOCK_ROWS = 1024
MOST_REPEATS = 3
LARGEST = 12  # documents of a block that are settled first, against all others
HELD_BACK = 30  # documents of a block for the landing problem
LANDING_ERROR = 0.001  # of the expected size: with less, the number of documents counts more
MOST_OPEN = HELD_BACK + 2  # documents that a block leaves to the next level


def settle(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator, last: bool) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and the expected size stay; at most `MOST_OPEN` stay open, none if `last`."""
    result = settle_largest(sizes, chances, random)
    undecided = np.flatnonzero((result > 0) & (result < 1))
    held = undecided[np.unique(np.linspace(0, len(undecided) - 1, HELD_BACK).astype(int))] if len(undecided) else undecided
    others = np.setdiff1d(np.arange(len(sizes)), held)
    result[others] = balance(sizes[others], result[others], random)
    if last:
        landing = np.flatnonzero((result > 0) & (result < 1))
        result[landing] = nearest_choice(sizes[landing], result[landing])
    return result


def settle_largest(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move the chances of the `LARGEST` documents to 0 or 1, and all others a little so that both sums stay."""
    chance = chances.copy()
    for largest in np.argsort(-sizes, kind="stable")[:LARGEST]:
        while 0 < chance[largest] < 1:
            others = np.flatnonzero((chance > 0) & (chance < 1))
            others = others[others != largest]
            weight, size = chance[others] * (1 - chance[others]), sizes[others] / sizes[largest]
            if len(others) <= HELD_BACK or np.ptp(size) < 1e-9:
                break
            mean = np.average(size, weights=weight)
            slope = (1 - mean) / (weight @ (size - mean) ** 2)
            moved = np.append(others, largest)
            direction = np.append(-weight * (1 / weight.sum() + slope * (size - mean)), 1.0)
            rise, fall = np.where(direction > 0, 1 - chance[moved], chance[moved]), np.where(direction > 0, chance[moved], 1 - chance[moved])
            reach = np.maximum(np.abs(direction), 1e-12)
            up, down = (rise / reach).min(), (fall / reach).min()
            chance[moved] += direction * (up if random.random() * (up + down) < down else -down)
            chance[chance < 1e-9], chance[chance > 1 - 1e-9] = 0.0, 1.0
    return chance


def balance(sizes: np.ndarray, chances: np.ndarray, random: np.random.Generator) -> np.ndarray:
    """Move chances to 0 or 1 while their sum and the expected size stay; at most two stay open."""
    size, chance, draws = sizes.tolist(), chances.tolist(), random.random(len(sizes) + 3).tolist()
    active: list[int] = []

    def move(direction: tuple[float, ...]) -> None:
        """Go as far as the chances allow, one way or the other, so that no chance changes on average."""
        up = min((1 - chance[i]) / d if d > 0 else -chance[i] / d for i, d in zip(active, direction) if d)
        down = min(chance[i] / d if d > 0 else (chance[i] - 1) / d for i, d in zip(active, direction) if d)
        step = up if draws.pop() * (up + down) < down else -down
        for i, d in zip(active, direction):
            moved = chance[i] + step * d
            chance[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active[:] = [i for i in active if 0 < chance[i] < 1]

    for i in range(len(size)):
        if 0 < chance[i] < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (size[k] for k in active)
            direction = (c - b, a - c, b - a)
            scale = max(map(abs, direction))
            move(tuple(d / scale for d in direction) if scale else (1.0, -1.0, 0.0))
    return np.array(chance)


def nearest_choice(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The choice (1 or 0 for each document) whose size is nearest to what is expected and whose number is less than one off.

    Where only a few documents are to be taken, no such choice may come near
    the size. Then the number may be off by one more, and so on. All choices of one half of the documents are matched with those of the
    other half that fit best, found by bisection.
    """
    half, size, number = len(sizes) // 2, sizes @ chances, chances.sum()
    halves = []
    for own in (sizes[:half], sizes[half:]):
        choices = np.arange(1 << len(own))[:, None] >> np.arange(len(own)) & 1
        order = np.lexsort((choices @ own, choices.sum(axis=1)))
        choices = choices[order]
        halves.append((choices, choices.sum(axis=1), choices @ own))
    (first, first_number, first_size), (second, second_number, second_size) = halves
    best = np.inf, None
    totals = sorted(range(len(sizes) + 1), key=lambda total: abs(total - number))
    for total in totals:
        if abs(total - number) >= 1 and best[0] <= LANDING_ERROR * size:
            break
        for taken in range(max(0, total - len(sizes) + half), min(half, total) + 1):
            a, b = np.flatnonzero(first_number == taken), np.flatnonzero(second_number == total - taken)
            after = np.searchsorted(second_size[b], size - first_size[a])
            for place in (np.maximum(after - 1, 0), np.minimum(after, len(b) - 1)):
                off = np.abs(first_size[a] + second_size[b[place]] - size)
                i = int(off.argmin())
                if off[i] < best[0]:
                    best = off[i], np.concatenate([first[a[i]], second[b[place[i]]]])
    return best[1].astype(float)


def _flight(seed: int, level: int):
    """The function that settles one block of a source."""

    def settled(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        # the largest first, so that what stays open is small
        block = block.sort_values(["size", "_drawn", "id"], ascending=False, kind="stable")
        random = np.random.default_rng([seed, level, int(key[1]), *key[0].encode()])
        return block.assign(_part=settle(block["size"].to_numpy(float), block["_part"].to_numpy(), random, last=block["_blocks"].iloc[0] <= 1))

    return settled


def source_targets(sources: DataFrame) -> DataFrame:
    """Add `target` to rows of `source_size` and `weight`, one row for each source.

    All sizes together are shared out by weight. No source gets over three
    times its size; what it would get beyond is shared among the others by
    weight. So each gets its weight times one common level, or its limit. The
    level follows from the sources in the order in which they reach their limits.
    """
    reached = Window.orderBy(F.col("_limit") / F.col("weight"), "weight", "_owner")
    before, after = reached.rowsBetween(Window.unboundedPreceding, -1), reached.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    level = (total - F.coalesce(F.sum("_limit").over(before), F.lit(0))) / F.sum("weight").over(after)
    levels = sources.withColumn("_limit", MOST_REPEATS * F.col("source_size")).withColumns({"_level": level, "_at": F.row_number().over(reached)})
    below = F.when(F.col("_limit") > F.col("_level") * F.col("weight"), F.col("_at"))
    common = F.min_by("_level", below).over(Window.partitionBy())
    share = F.least(F.col("_limit").cast("double"), F.col("weight") * F.col("_common"))
    return levels.withColumn("_common", common).withColumn("target", F.coalesce(share, F.lit(0.0))).drop("_limit", "_level", "_at", "_common")


def cycle_weights(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """Add `weight`: the given weights in turn, for sources in code-point order with null last."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    return sources.withColumn("weight", F.array(*map(F.lit, weights))[(F.row_number().over(order) - 1) % len(weights)])


def mix_sources(docs: DataFrame, size: Column, weigh=cycle_weights, id_col: str = "doc_id", source_col: str = "source", seed: int = 0) -> DataFrame:
    """How often the mix takes each document: id, `size`, `source_size`, `target`, `taken`, `copies`.

    `size` is a whole number for each row; `weigh` adds a positive `weight` to
    a table with one row for each `source`. `taken` is `size` times `copies`,
    and `copies` is 3 at most. A null source is a source of its own. Documents
    of size 0 don't count towards any target. Repeated rows are documents of
    their own. Reruns agree, since chance depends on `seed` and ids alone.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    source = F.col(f"`{source_col}`").cast("string")
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), size.cast("long").alias("size"), source.alias("source"))
    rows = rows.withColumn("_owner", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))).checkpoint()
    sums = rows.groupBy("_owner", "source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_rows"))
    targets = source_targets(weigh(sums)).drop("source", "weight").checkpoint()
    times = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    open_rows = (
        with_group_values(rows.drop("source"), targets, "_owner")
        .withColumns({"_whole": F.floor(times), "_part": times - F.floor(times), "_drawn": spread_fraction(F.col("id"), seed=seed)})
        .withColumn("_blocks", F.ceil(F.col("_rows") / BLOCK_ROWS))
    )
    blocks, level, settled = -(-(targets.agg(F.max("_rows")).first()[0] or 0) // BLOCK_ROWS), 0, []
    while True:
        block = F.floor(F.col("_drawn") * F.col("_blocks"))
        moved = open_rows.groupBy("_owner", block.alias("_block")).applyInPandas(_flight(seed, level), open_rows.schema).checkpoint()
        is_open = (F.col("_part") > 0) & (F.col("_part") < 1)
        settled.append(moved.where(~is_open))
        if blocks <= 1:
            break
        fewer = lambda n: F.ceil(MOST_OPEN * n / BLOCK_ROWS)
        open_rows = moved.where(is_open).withColumn("_blocks", fewer(F.col("_blocks")))
        blocks, level = -(-MOST_OPEN * blocks // BLOCK_ROWS), level + 1
    done = settled[0]
    for more in settled[1:]:
        done = done.unionByName(more)
    copies = (F.col("_whole") + F.col("_part")).cast("int")
    return done.select(F.col("id").alias(id_col), "size", "source_size", "target", (F.col("size") * copies).alias("taken"), copies.alias("copies"))
