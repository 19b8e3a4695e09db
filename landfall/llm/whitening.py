"""Whitening vectors: their leading principal components, each scaled to variance 1.

The covariance matrix is never built. Its eigenvectors are found by the
Jacobi-Davidson method from products with it, and each product is one pass
over the stored vectors: every task centres its own, multiplies them with the
columns and back, and returns a block of the size of the columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.eigen import largest_eigenpairs
from landfall.session import new_scratch_dir

STEPS, SHIFT = 1024, 100_000  # an entry c becomes the whole number floor(1024 c) + 100000
BLOCK_ROWS = 4000
LEAST_SHARE = 1e-12  # of the variance: a component with less is rounding
BLOCKS = "ids array<long>, numbers binary, sums array<long>, dimensions int"
RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _store_blocks(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """The usable vectors as stored blocks of whole numbers, with each block's sums by dimension."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                lengths = pc.list_value_length(batch.column(1)).to_numpy()
                if np.ptp(lengths):
                    raise ValueError("the vectors differ in length")
                entries = batch.column(1).flatten().to_numpy().astype(float).reshape(len(lengths), -1)
                numbers = np.floor(STEPS * entries).astype(np.int64) + SHIFT
                kind = "<i4" if np.abs(numbers).max() < 1 << 31 else "<i8"
                columns = [[batch.column(0).to_pylist()], [numbers.astype(kind).tobytes()], [numbers.sum(axis=0)], [numbers.shape[1]]]
                kinds = [pa.list_(pa.int64()), pa.binary(), pa.list_(pa.int64()), pa.int32()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["ids", "numbers", "sums", "dimensions"])

    vector = F.col(f"`{vector_col}`")
    unusable = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = F.coalesce(~F.exists(vector, unusable) & (F.size(vector) > 0), F.lit(False))
    named = rows.where(usable).select(F.col(f"`{id_col}`").cast("long").alias("id"), vector.alias("vector"))
    folder = new_scratch_dir(rows.sparkSession, "whole-vectors")
    named.mapInArrow(pack, BLOCKS).write.parquet(folder)
    return rows.sparkSession.read.schema(BLOCKS).parquet(folder)


def _rows_of(numbers: bytes, n: int, dimensions: int) -> np.ndarray:
    return np.frombuffer(numbers, f"<i{len(numbers) // (n * dimensions)}").reshape(n, dimensions)


def whiten(rows: DataFrame, components: int = 8, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each vector and leading component its `whitened` coordinate, with figures of the whole.

    Entries c count as the whole numbers x = floor(1024 c) + 100000, so that
    sums are exact. `n` is the number of vectors and `deviation` the sum of
    (n x - sum of x)^2 over the dimensions (null beyond 64 bits). `explained`
    is the component's share of all variance, and `identity_error` the largest
    entry by which the covariance of the result differs from the identity.

    Null and empty vectors and those with null or non-finite entries are left
    out. Repeated rows count as often as they occur. Components without
    variance are left out, so equal vectors give no rows, and so does an empty
    table. Vectors of different lengths raise ValueError. Other columns are
    not read.
    """
    spark = rows.sparkSession
    blocks = _store_blocks(rows, id_col, vector_col)
    size = F.size("ids").alias("rows")
    totals = blocks.select(F.size("ids").alias("n"), F.posexplode("sums"), "dimensions").groupBy("pos").agg(
        F.sum("n").alias("n"), F.sum("col").alias("total"), F.min("dimensions").alias("low"), F.max("dimensions").alias("high")).orderBy("pos").collect()
    if any(t.low != t.high for t in totals):
        raise ValueError("the vectors differ in length")
    empty = spark.createDataFrame([], RESULT).withColumnRenamed("vec_id", id_col)
    if not totals:
        return empty
    n, sums = totals[0].n, np.array([t.total for t in totals])
    numbers = blocks.select("numbers", size)

    def centred(numbers: bytes, rows: int) -> tuple[np.ndarray, np.ndarray]:
        """The vectors less their mean, times n and exact, and as such."""
        exact = n * _rows_of(numbers, rows, len(sums)).astype(np.int64) - sums
        return exact, exact / n

    def summed(part) -> np.ndarray:
        """The sum of `part(vectors less their mean)` over all blocks; each task returns one array."""
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                for data, rows in zip(*(c.to_pylist() for c in batch.columns)):
                    total = total + part(centred(data, rows)[1])
            if np.ndim(total):
                yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], names=["part"])

        return sum(np.frombuffer(r.part) for r in numbers.mapInArrow(add, "part binary").collect())

    variance = float(summed(lambda x: np.array([(x**2).sum()]))[0]) / n
    if not variance:
        return empty
    product = lambda columns: summed(lambda x: x.T @ (x @ columns)).reshape(columns.shape) / n
    values, vectors = largest_eigenpairs(product, len(sums), components)
    values, vectors = values[values > LEAST_SHARE * variance], vectors[:, values > LEAST_SHARE * variance]
    scaled = vectors / np.sqrt(values)
    covariance = summed(lambda x: (x @ scaled).T @ (x @ scaled)).reshape(len(values), -1) / n
    error = float(np.abs(covariance - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for batch in batches:
            for ids, data in zip(*(c.to_pylist() for c in batch.columns)):
                exact, x = centred(data, len(ids))
                fits = (exact.astype(float) ** 2).sum(axis=1) < 2.0**63
                deviation = pa.array((exact**2).sum(axis=1), mask=~fits)
                each = pa.array(np.repeat(np.arange(len(ids)), k))
                same = lambda value, kind: pa.array(np.full(len(each), value, kind))
                columns = [pa.array(ids, pa.int64()).take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(ids))), same(n, np.int64), deviation.take(each),
                           pa.array((x @ scaled).ravel()), pa.array(np.tile(values / variance, len(ids))), same(error, float)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.select("ids", "numbers").mapInArrow(project, RESULT).withColumnRenamed("vec_id", id_col)
