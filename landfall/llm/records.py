"""Token sequences in files of length-delimited binary records, with a separate index.

A record is its payload's length (8 bytes), a masked CRC-32C of the length (4
bytes), the payload and a masked CRC-32C of the payload (4 bytes), all
little-endian: the framing that common training libraries read as TFRecord.
The payload holds the token ids as 32-bit or, when the vocabulary allows it,
16-bit numbers.

The index is a Parquet table with each record's file, offset and length, so a
training run can read records in any order without scanning the files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.tokens import text_encoder

LENGTH_BYTES, CHECKSUM_BYTES = 8, 4
MASK_DELTA = 0xA282EAD8
CASTAGNOLI = 0x82F63B78  # the reversed polynomial of CRC-32C
LANE_BYTES = 256
INDEX_SCHEMA = "id long, file string, offset long, length long, id_bytes int, n_tokens long"


def _byte_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = np.where(table & 1, (table >> 1) ^ np.uint32(CASTAGNOLI), table >> 1).astype(np.uint32)
    return table


BYTE_TABLE = _byte_table()


def _after_lane(state: np.ndarray) -> np.ndarray:
    """The checksum state after `LANE_BYTES` zero bytes."""
    for _ in range(LANE_BYTES):
        state = BYTE_TABLE[state & 255] ^ (state >> 8)
    return state


SHIFT_TABLES = [_after_lane(np.arange(256, dtype=np.uint32) << np.uint32(8 * k)) for k in range(4)]


def masked_checksums(payloads: list[bytes]) -> np.ndarray:
    """The masked CRC-32C of each payload of 4 bytes or more.

    Payloads are cut into lanes of 256 bytes that advance together, byte by
    byte; the lanes of a payload are then chained. Zero bytes in front fill up
    the first lane: they don't change a checksum that starts from 0, and the
    usual start from all ones equals flipping the first four bytes.
    """
    if not payloads:
        return np.empty(0, np.uint32)
    sizes = np.array([len(p) for p in payloads])
    lanes = -(-sizes // LANE_BYTES)
    last = np.cumsum(lanes)
    data = np.zeros(last[-1] * LANE_BYTES, np.uint8)
    for payload, end in zip(payloads, (last * LANE_BYTES).tolist()):
        data[end - len(payload) : end] = np.frombuffer(payload, np.uint8)
    for k in range(4):
        data[last * LANE_BYTES - sizes + k] ^= 255
    columns = np.ascontiguousarray(data.reshape(-1, LANE_BYTES).T)
    state = np.zeros(columns.shape[1], np.uint32)
    for column in columns:
        state = BYTE_TABLE[(state ^ column) & 255] ^ (state >> 8)
    order = np.argsort(-lanes, kind="stable")
    first, result = (last - lanes)[order], np.zeros(len(payloads), np.uint32)
    for k in range(lanes.max()):
        more = np.searchsorted(-lanes[order], -k, "left")  # payloads with over k lanes come first
        now = result[:more]
        shifted = SHIFT_TABLES[0][now & 255] ^ SHIFT_TABLES[1][now >> 8 & 255] ^ SHIFT_TABLES[2][now >> 16 & 255] ^ SHIFT_TABLES[3][now >> 24]
        result[:more] = shifted ^ state[first[:more] + k]
    crc = np.empty_like(result)
    crc[order] = ~result
    return (crc >> 15 | crc << 17) + np.uint32(MASK_DELTA)


def framed(payloads: list[bytes]) -> list[bytes]:
    """The record of each payload."""
    lengths = [len(p).to_bytes(LENGTH_BYTES, "little") for p in payloads]
    sums = (masked_checksums(x).astype("<u4").tobytes() for x in (lengths, payloads))
    heads, tails = ([x[i : i + 4] for i in range(0, len(x), 4)] for x in sums)
    return [b"".join(parts) for parts in zip(lengths, heads, payloads, tails)]


def unframed(records: list[bytes]) -> list[bytes]:
    """The payload of each record. Raises ValueError when a length or checksum doesn't match."""
    start = LENGTH_BYTES + CHECKSUM_BYTES
    payloads = [r[start:-CHECKSUM_BYTES] for r in records]
    for record, again in zip(records, framed(payloads)):
        if record != again:
            raise ValueError("damaged record")
    return payloads


def write_token_records(docs: DataFrame, folder: str, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write each text's token ids and an end id as records under `folder`; return the index.

    `folder` is a new folder that all executors can write to, as a path or URI.
    Files are in ascending order of the integer `id_col` (null first), and so
    are the records in them. A null text is empty and gives the end id alone.
    Repeated rows give repeated records; other columns are not read. A task
    that runs again writes a file of its own, and the index names only the
    files of tasks that ended well.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = rows.repartitionByRange(parts, "id").sortWithinPartitions("id")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(tokenizer_path)
        kind = "<u2" if len(encoder.id_bytes) <= 1 << 16 else "<u4"
        store, root = fs.FileSystem.from_uri(folder)
        name = f"tokens-{TaskContext.get().partitionId():05d}-{uuid.uuid4().hex[:8]}.tfrecord"
        out, offset = None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}")
            payloads = [ids.astype(kind).tobytes() for ids in encoder.encode(batch.column(1))]
            records = framed(payloads)
            out.write(b"".join(records))
            lengths = np.array([len(r) for r in records])
            offsets = offset + np.cumsum(lengths) - lengths
            offset += int(lengths.sum())
            width = np.dtype(kind).itemsize
            tokens = np.array([len(p) // width for p in payloads])
            columns = [batch.column(0), [name] * len(records), offsets, lengths, np.full(len(records), width, np.int32), tokens]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["id", "file", "offset", "length", "id_bytes", "n_tokens"])
        if out is not None:
            out.close()

    index = f"{folder}/index.parquet"
    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(index)
    return spark.read.parquet(index)


def read_token_records(spark: SparkSession, folder: str, index: DataFrame | None = None) -> DataFrame:
    """The records named by the index, or by a part of it: `id`, `file`, `offset`, `ids` (32-bit little-endian numbers).

    Records of one file that follow each other are read together; checksums are verified.
    """
    wanted = spark.read.parquet(f"{folder}/index.parquet") if index is None else index

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        opened, file = None, None
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                names, offsets, lengths, widths = (batch.column(i).to_pylist() for i in range(1, 5))
                records = []
                for name, offset, length in zip(names, offsets, lengths):
                    if name != opened:
                        file, opened = store.open_input_file(f"{root}/{name}"), name
                    file.seek(offset)
                    records.append(file.read(length))
                ids = [np.frombuffer(p, f"<u{w}").astype("<u4").tobytes() for p, w in zip(unframed(records), widths)]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), batch.column(2), pa.array(ids, pa.binary())], names=["id", "file", "offset", "ids"])

    return wanted.select("id", "file", "offset", "length", "id_bytes").mapInArrow(read, "id long, file string, offset long, ids binary")


def with_token_starts(records: DataFrame) -> DataFrame:
    """Add `start`, the number of tokens before each record in the order of files and offsets.

    `records` has `file`, `offset` and `n_tokens`. A file's records are summed
    in one task, which has written them too; the files' totals are summed in order.
    """
    files = records.groupBy("file").agg(F.sum("n_tokens").alias("_file_tokens"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    bases = files.select("file", F.coalesce(F.sum("_file_tokens").over(earlier), F.lit(0)).alias("_base"))
    before = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    inside = records.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return inside.join(bases, "file").withColumn("start", F.col("_base") + F.col("_inside")).drop("_base", "_inside")
