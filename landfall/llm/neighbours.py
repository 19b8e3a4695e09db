"""Near-duplicate vectors, found with a forest of random-projection trees.

Each tree splits the vectors again and again at the median of a projection on a
random direction. Vectors close to a split go to both sides, so two similar
vectors part only if they lie far apart on that direction, and they would have
to part in every tree to be missed: for a pair just at the threshold in 64
dimensions the chance is about 1 in 30,000, and much less for closer pairs.
All vectors of a leaf are compared by their exact cosine.

The splits are learned from a bounded sample; every vector is then sent through
the trees. The denser a group, the more of its similar pairs a split parts. So
the chance of that is added up on the way, and where it would grow too large the
vectors stay in one leaf, however many, and are compared in blocks. If the trees
would take more comparisons than all pairs do, all vectors share one leaf.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components, contract_links
from landfall.session import ensure_checkpoint_dir

TREES = 6
LEAF_ROWS = 400
SAMPLE_ROWS = 20_000
BLOCK_ROWS = 1500
LEAST_SAMPLE_LEAF = 24
CUTS = (0.3, 0.4, 0.5, 0.6, 0.7)  # the shares of a node's vectors at which a split is tried
WORTHWHILE = 0.9  # a split that leaves over this share of the comparisons isn't worth its copies
MOST_PARTED = 0.3  # the chance, in one tree, that a pair at the threshold is parted
# The chance that a normal variable lies further from 0 than each whole number of hundredths.
FURTHER = np.array([math.erfc(x / 100 / math.sqrt(2)) for x in range(801)])


@dataclass
class Tree:
    """Split `i` sends a vector to `left[i]` up to `high[i]` and to `right[i]` from `low[i]`; ~n is leaf n."""

    directions: np.ndarray
    low: np.ndarray
    high: np.ndarray
    left: np.ndarray
    right: np.ndarray


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """The vectors scaled to length 1, in double precision."""
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def grow_forest(sample: np.ndarray, rows: int, threshold: float, trees: int = TREES, seed: int = 0) -> list[Tree]:
    """Trees over unit vectors whose leaves will get about `LEAF_ROWS` of `rows` vectors. Leaves are numbered through."""
    random = np.random.default_rng(seed)
    size = max(LEAST_SAMPLE_LEAF, LEAF_ROWS * len(sample) / max(rows, 1))
    dimensions = sample.shape[1]
    # half the typical distance, on a random direction, of two vectors just at the threshold
    overlap = np.sqrt(2 * (1 - threshold) / dimensions) / 2
    forest, leaves, compared = [], 0, 0.0
    for _ in range(trees):
        splits: list[list] = []
        root: list = [None]
        # with each vector the chance that a pair around it has been parted on the way
        waiting = [(np.arange(len(sample)), np.zeros(len(sample)), root, 0)]
        while waiting:
            members, parted, parent, side = waiting.pop()
            best = None
            for _ in range(3 if len(members) > size else 0):
                direction = random.normal(size=dimensions)
                direction /= np.linalg.norm(direction)
                at = sample[members] @ direction
                ordered = np.sort(at)
                for middle in np.quantile(ordered, CUTS):
                    left = np.searchsorted(ordered, middle + overlap, "right") / len(at)
                    right = 1 - np.searchsorted(ordered, middle - overlap, "left") / len(at)
                    if best is None or left**2 + right**2 < best[0]:
                        best = left**2 + right**2, direction, middle, at
            if best is not None:
                _, direction, middle, at = best
                # a pair is parted if it reaches beyond the overlap on both sides
                reach = 1 + np.abs(at - middle) / overlap if overlap else np.full(len(at), 8.0)
                parted = 1 - (1 - parted) * (1 - FURTHER[np.minimum(100 * reach, 800).astype(int)])
            if best is None or best[0] > WORTHWHILE or parted.mean() > MOST_PARTED:
                parent[side] = ~leaves
                leaves += 1
                compared += (len(members) / len(sample)) ** 2
                if compared >= 1:
                    return [Tree(np.empty((0, dimensions)), np.empty(0), np.empty(0), np.array([~0]), np.array([~0]))]
                continue
            parent[side] = len(splits)
            splits.append([-1, -1, direction, middle])
            waiting += [(members[s], parted[s], splits[-1], k) for k, s in enumerate((at <= middle + overlap, at >= middle - overlap))]
        middles = np.array([s[3] for s in splits])
        # the first entry leads to the root, which may be a leaf
        forest.append(
            Tree(
                np.array([s[2] for s in splits]).reshape(-1, dimensions),
                middles - overlap,
                middles + overlap,
                np.array([root[0], *[s[0] for s in splits]]),
                np.array([root[0], *[s[1] for s in splits]]),
            )
        )
    return forest


def leaves_of(vectors: np.ndarray, forest: list[Tree]) -> list[np.ndarray]:
    """The leaves of each unit vector, in ascending order."""
    owners, found = [], []
    for tree in forest:
        waiting = [(int(tree.left[0]), np.arange(len(vectors)))]
        while waiting:
            node, members = waiting.pop()
            if node < 0:
                owners.append(members)
                found.append(np.full(len(members), ~node))
            elif len(members):
                at = vectors[members] @ tree.directions[node]
                waiting.append((int(tree.left[node + 1]), members[at <= tree.high[node]]))
                waiting.append((int(tree.right[node + 1]), members[at >= tree.low[node]]))
    owners, found = np.concatenate(owners), np.concatenate(found)
    order = np.lexsort((found, owners))
    return np.split(found[order], np.cumsum(np.bincount(owners, minlength=len(vectors)))[:-1])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _met_before(leaves: list[np.ndarray], a: np.ndarray, b: np.ndarray, leaf: int) -> np.ndarray:
    """Which pairs share a leaf numbered below this one, where they are counted."""
    width = max(map(len, leaves))
    table = np.array([np.pad(x, (0, width - len(x)), constant_values=-1) for x in leaves])
    table[table >= leaf] = -1
    result = np.zeros(len(a), bool)
    for at in range(0, len(a), 20_000):
        x, y = table[a[at : at + 20_000]], table[b[at : at + 20_000]]
        result[at : at + 20_000] = ((x[:, :, None] == y[:, None, :]) & (x[:, :, None] >= 0)).any(axis=(1, 2))
    return result


def _compare(threshold: float):
    """The function that compares two blocks of a leaf, or one with itself.

    Gives each vector's number of links that no earlier leaf has counted, as
    rows without `other`, and links that connect the same vectors as all found.
    """

    def compared(key: tuple, table: pa.Table) -> pa.Table:
        leaf, first, second = (k.as_py() for k in key)
        ids, copies, block = (table[c].to_numpy() for c in ("id", "copies", "block"))
        vectors, leaves = unit_rows(_matrix(table["vector"])), [np.array(x) for x in table["leaves"].to_pylist()]
        left, right = np.flatnonzero(block == first), np.flatnonzero(block == second)
        a, b = np.nonzero(vectors[left] @ vectors[right].T >= threshold)
        a, b = left[a], right[b]
        once = a < b if first == second else np.ones(len(a), bool)
        a, b = a[once], b[once]
        if not len(a):
            return pa.table({"id": pa.array([], pa.int64()), "other": pa.array([], pa.int64()), "links": pa.array([], pa.int64())})
        high, low = contract_links(ids[a], ids[b])
        new = ~_met_before(leaves, a, b, leaf)
        a, b = a[new], b[new]
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        linked = np.flatnonzero(links)
        return pa.table(
            {
                "id": np.concatenate([high, ids[linked]]),
                "other": pa.array([*low.tolist(), *[None] * len(linked)], pa.int64()),
                "links": np.concatenate([np.zeros(len(high), np.int64), links[linked].astype(np.int64)]),
            }
        )

    return compared


def similar_vectors(rows: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 0) -> DataFrame:
    """For each vector its id, `n_links`, `component_id` and `kept`.

    Vectors are linked when their cosine is `threshold` or more. `n_links`
    counts the other vectors linked directly, `component_id` is the smallest id
    reachable over links, and `kept` marks the vector that has that id. Null,
    empty and zero vectors, and those with null or non-finite components, are
    linked with nothing. Vectors of different lengths are never linked; each
    length has a forest of its own.
    Equal vectors count as many but are compared once. Other columns are not read.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    vector = F.col(f"`{vector_col}`")
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists(vector, unusable) & F.exists(vector, lambda x: x != 0), F.lit(False))
    named = rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.when(usable, vector).alias("vector"))
    distinct = named.where(F.col("vector").isNotNull()).groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint()
    forests, leaves = {}, 0
    for length, n in sorted(map(tuple, distinct.groupBy(F.size("vector")).count().collect())):
        sample = distinct.where(F.size("vector") == length).orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(SAMPLE_ROWS)
        # a split for every 12 sampled vectors at most, so a forest's size is bounded by its sample's
        forest = grow_forest(unit_rows(np.stack(sample.select("vector").toPandas()["vector"])), n, threshold, seed=seed)
        forests[length] = leaves, forest
        leaves += 1 + max(~min(tree.left.min(), tree.right.min()) for tree in forest)
    shared = spark.sparkContext.broadcast(forests)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch.column(0)).to_numpy()
            for length in np.unique(lengths):
                own = batch.filter(pa.array(lengths == length))
                first, forest = shared.value[length]
                found = [first + x for x in leaves_of(unit_rows(_matrix(own.column(0))), forest)]
                yield pa.RecordBatch.from_arrays([*own.columns, pa.array(found, pa.list_(pa.int64()))], names=["vector", "id", "copies", "leaves"])

    kind = distinct.schema["vector"].dataType.simpleString()
    placed = distinct.mapInArrow(place, f"vector {kind}, id long, copies long, leaves array<long>")
    in_leaves = placed.withColumn("leaf", F.explode("leaves"))
    blocks = in_leaves.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).alias("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    dealt = in_leaves.join(blocks, "leaf").withColumn("block", F.pmod(F.xxhash64("id"), "blocks")).withColumn("with", other)
    pairs = dealt.groupBy("leaf", F.least("block", "with").alias("first"), F.greatest("block", "with").alias("second"))
    found = pairs.applyInArrow(_compare(threshold), "id long, other long, links long").checkpoint()
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    roots = connected_components(found.where(F.col("other").isNotNull()).select("id", "other"))
    groups = (
        distinct.join(links, "id", "left")
        .join(roots, F.col("id") == F.col("node"), "left")
        .select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "id").alias("component_id"))
    )
    component = F.coalesce("component_id", "id")
    return named.join(groups, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )
