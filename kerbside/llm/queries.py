"""The corpus operators applied to whole tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm import (exact_dedup, licenses, line_dedup, mixing, quality, sharding, simhash, tokens, toxicity)
from kerbside.llm.common import prepare, word_count, written
from kerbside.session import state_folder

TOKENIZER_FILE = "piece_bpe_32k.model"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return prepare(spark).read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file() -> str:
    """The SentencePiece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train_toxicity(docs, labels.where(~held_out))
    return toxicity.toxicity_of(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted", "sentences")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, calibrated quality and verdict of every document."""
    docs = table(spark, data_dir, "documents")
    return quality.quality_of(docs, quality.train_quality(docs, table(spark, data_dir, "labels")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every document; shards have near equal bytes, and later runs move few documents."""
    docs = table(spark, data_dir, "documents")
    found = sharding.sharded(docs, map_dir=state_folder(spark, "slot-map", data_dir))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", "map_version")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.licenses_in(table(spark, data_dir, "documents"))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document when lines that many documents share are dropped."""
    return line_dedup.without_shared_lines(table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal documents and the one of each that stays."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of every document, decoded again and compared with the SentencePiece library."""
    return tokens.tokenized(table(spark, data_dir, "documents"), tokenizer_file())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    sizes = written(table(spark, data_dir, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return mixing.mixed_copies(sizes, sizes["size"]).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken"))
