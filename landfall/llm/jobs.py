"""Ready-made corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import alignment, bytepairs, language, mixing, neighbours, outliers, packing, records, sharding, simhash, whitening, wordpieces
from landfall.llm.measures import count_words
from landfall.session import new_scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint over 3-word shingles and its group at 3 or fewer differing bits."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def judge_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text measures of each document and whether it is kept by the robust outlier rule."""
    return outliers.judge_texts(_table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of equal row counts that each hold the mixture of sources."""
    text = F.col("text")
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
        "source",
    )
    placed = sharding.interleave_sources(rows, 16, "source", ["doc_id", "text_crc32"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of each document, learned from four fifths of the labelled ones."""
    docs = _table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predicted_language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def write_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records and return what the files hold of each."""
    folder = new_scratch_dir(spark, "token-records")
    records.write_token_records(_table(spark, tables_dir, "documents"), folder, _tokenizer_file("byte_bpe_50k.json"))
    read = records.read_token_records(spark, folder).select(
        "id", "file", "offset", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
    placed = records.with_token_starts(read.checkpoint())
    return placed.select(F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32", "file", "offset")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents' tokens packed into sequences of at most 2048."""
    pieces = packing.token_pieces(_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), 2048)
    return packing.pack_lengths(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), 2048)


def count_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words, word pieces and unknown words each document has."""
    return wordpieces.count_pieces(_table(spark, tables_dir, "documents"), _tokenizer_file("piece_bpe_32k.model"))


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document when sources weigh 1, 2, 3 in turn."""
    return mixing.mix_sources(_table(spark, tables_dir, "documents"), count_words(F.col("text")))


def group_similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links at a cosine of 0.95 or more, and its group."""
    return neighbours.similar_vectors(_table(spark, tables_dir, "embeddings"), 0.95)


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eight leading whitened components of every embedding."""
    return whitening.whiten(_table(spark, tables_dir, "embeddings"), components=8)


def align_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a sentencepiece tokenizer fall together on each document."""
    return alignment.align_documents(_table(spark, tables_dir, "documents"), _tokenizer_file("byte_bpe_50k.json"), _tokenizer_file("piece_bpe_32k.model"))


def round_trip_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's number of token ids, with digests of the ids and of the bytes they decode to."""
    ranks = _tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = bytepairs.decode_texts(bytepairs.encode_texts(_table(spark, tables_dir, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
