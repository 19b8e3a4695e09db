"""From raw documents to packed training sequences, in stages that are stored one after another.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame; all but the
last return rows of documents, with the columns they came with.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import language, mixing, outliers, packing, simhash
from landfall.llm.measures import count_words
from landfall.session import ensure_checkpoint_dir, new_scratch_dir

LEAST_LANGUAGE_FIT = -1.65  # texts of the learned languages reach -1.5 at worst, those of others mostly lie below -1.7
SEQUENCE_TOKENS = 2048


def _whole(docs: DataFrame) -> Column:
    """All columns of a row in one, which no other column's name can clash with."""
    return F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")


def _numbered(docs: DataFrame) -> DataFrame:
    """Each row as `row` with a number of its own, `key`, stored so that it lasts: ids may be null or shared."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select(_whole(docs), F.monotonically_increasing_id().alias("key")).checkpoint()


def keep_ordinary_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    judged = outliers.judge_texts(docs.select(_whole(docs), "text", "lang", "source"), id_col="row")
    return judged.where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose text reads like one of the labelled languages; all if none is labelled."""
    model = language.fit_language_model(docs)
    if not model.languages:
        return docs
    found = docs.select(_whole(docs), language.predicted_language(F.col("text"), model, spark).alias("found"))
    return found.where(F.col("found.fit") >= LEAST_LANGUAGE_FIT).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, the first stored, of each group of near-duplicates."""
    rows = _numbered(docs)
    groups = simhash.near_duplicates(rows.select("key", "row.text"), "key", shingle_words=3, max_bits=3)
    return rows.join(groups.where("key = component_id").select("key"), "key", "left_semi").select("row.*")


def mix_by_weight(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once, or up to three times."""
    rows = _numbered(docs)
    mix = mixing.mix_sources(rows.select("key", "row.text", "row.source"), count_words(F.col("text")), id_col="key")
    taken = rows.join(mix.where("copies > 0").select("key", "copies"), "key")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each piece of a document's tokens with its training sequence and its place there."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.token_pieces(docs, tokenizer, SEQUENCE_TOKENS)
    return packing.pack_lengths(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_ordinary_texts),
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_weight),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table `documents`; what each returns is stored and read by the next."""
    folder = new_scratch_dir(spark, "corpus")
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
