"""Shards that each hold the corpus's mixture of sources.

The rows of each source are put into a seeded random order, and each is placed
at the fraction of its source that comes before it. Sorting all rows by this
fraction interleaves the sources in proportion, so equal cuts of that order
hold every source's share to within one row. Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.ranking import spread_fraction, with_rank
from landfall.session import ensure_checkpoint_dir


def interleave_sources(rows: DataFrame, shards: int, source_col: str, id_cols: list[str], seed: int = 0) -> DataFrame:
    """Add `shard` (0 to `shards` - 1) and `slot` (0, 1, ... in its shard) to each row.

    Shard sizes differ by one row at most. The order within a source depends on
    `seed` and the values of `id_cols`; rows equal in them are interchangeable.
    Each source begins at a fraction of its own, so that small sources spread
    over the shards instead of meeting in one. A null source is one source.
    An empty table gives an empty result. Columns named `shard` and `slot` are
    replaced; all others are kept as they are.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    owner = F.coalesce(F.concat(F.lit("="), F.col(f"`{source_col}`").cast("string")), F.lit(""))
    ids = {f"_id{i}": F.col(f"`{c}`") for i, c in enumerate(id_cols)}
    whole = F.struct(*[F.col(f"`{c}`") for c in rows.columns if c not in ("shard", "slot")])
    drawn = spread_fraction(*ids.values(), seed=seed)
    drawn_rows = rows.select(whole.alias("row"), owner.alias("_owner"), drawn.alias("_drawn"), *[c.alias(k) for k, c in ids.items()]).checkpoint()
    total = drawn_rows.count()
    ranked = with_rank(drawn_rows, "_owner", "_drawn", list(ids), total)
    start = spread_fraction(F.col("_owner"), seed=seed)
    placed = ranked.withColumn("_at", (F.col("rank") + start) / F.col("group_rows")).drop("rank", "group_rows").withColumn("_all", F.lit(0))
    ordered = with_rank(placed, "_all", "_at", ["_owner", "_drawn", *ids], total)
    return (
        ordered.withColumn("shard", F.expr(f"(rank * {shards}L) div group_rows").cast("int"))
        .withColumn("slot", F.col("rank") - F.expr(f"(shard * group_rows + {shards - 1}L) div {shards}L"))
        .select("row.*", "shard", "slot")
    )
