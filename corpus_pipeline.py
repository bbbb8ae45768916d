"""From raw documents to token ids: filter, de-duplicate, mix, encode.

Each stage takes the session, the documents its predecessor kept and the folder of tables. Run
the whole with ``run``; every stage is written below ``spark.checkpoint.dir`` before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import exact_dedup, mixing, quality, simhash, tokens
from kerbside.llm.common import keep_survivors, prepare, written
from kerbside.llm.queries import table, tokenizer_file


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject; the classifier learns from the labelled documents."""
    model = quality.train_quality(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels"))
    return quality.good_documents(docs, model)


def without_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    prepare(spark)
    return keep_survivors(docs, exact_dedup.exact_duplicates(docs))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates: the one with the smallest id."""
    prepare(spark)
    return keep_survivors(docs, simhash.one_per_component(simhash.near_duplicates(docs)))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the target weights of their sources ask for."""
    prepare(spark)
    return mixing.mix_sources(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the corpus and check that it decodes to the same text."""
    prepare(spark)
    return tokens.tokenized(docs, tokenizer_file())


STAGES = [
    ("quality rules", good_quality),
    ("exact duplicates", without_exact_copies),
    ("near-duplicates", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
