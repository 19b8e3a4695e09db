"""Connected components over links that no single machine can hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.session import ensure_checkpoint_dir


def contract_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same nodes as `left`-`right`, at most one for each node.

    Every node that is not the smallest of its group is linked to the smallest.
    Tasks call this on the links they found, so what they emit grows with the
    nodes of a dense group, not with its pairs.
    """
    nodes, at = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = at[: len(left)], at[len(left) :]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: columns `node`, `root`.

    `links` has two long columns, one link per row, in any direction; nulls and
    links of a node to itself are ignored. Nodes without a link are absent from
    the result, and so is each root itself.

    Alternates the large-star and small-star steps (every node's neighbours are
    re-linked to the smallest neighbour), which end in one star per component
    after a number of rounds that grows with the logarithm of the nodes. Minima
    are aggregated before they are joined back, so a node with very many links
    is never gathered in one task. Each round is checkpointed.
    """
    ensure_checkpoint_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`") for c in links.columns)
    edges = (
        links.where(a != b).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct().checkpoint()
    )
    before = None
    while True:
        ends = F.explode(
            F.array(
                F.struct(F.col("hi").alias("lo"), F.col("lo").alias("near")),
                F.struct(F.col("lo").alias("lo"), F.col("lo").alias("near")),
            )
        )
        lowest = edges.select(ends.alias("e")).groupBy("e.lo").agg(F.min("e.near").alias("low"))
        large = edges.join(lowest, "lo").select("hi", F.col("low").alias("lo")).distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        ends = F.explode(F.array(F.struct("hi"), F.struct(F.col("lo").alias("hi"))))
        edges = (
            large.join(lowest, "hi")
            .select(ends.alias("e"), F.col("low").alias("lo"))
            .select("e.hi", "lo")
            .where(F.col("hi") != F.col("lo"))
            .distinct()
            .checkpoint()
        )
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first()
        if now == before:
            return edges.select(F.col("hi").alias("node"), F.col("lo").alias("root"))
        before = now
