"""Text expressions and table helpers shared by the corpus operators."""

from __future__ import annotations

import string
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.joins import bounded_broadcast
from kerbside.session import checkpoint_root, configure

# White space that separates words and pads lines: space, tab, LF, VT, FF, CR.
WHITE_SPACE = " \t\n\x0b\f\r"
WORD = r"[^\x20\x09-\x0D]+"

# Rows per Arrow batch handed to Python: texts can be very long, so batches stay short.
BATCH_ROWS = 250

DOCUMENT_KEY = ("_doc_id", "_text_hash")


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings of the corpus jobs; returns the session."""
    configure(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    return spark


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as BIGINT; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def document_key(doc_id: Column, text: Column) -> list[Column]:
    """Two columns that tell documents apart even where a ``doc_id`` is null or used twice."""
    return [doc_id.alias(DOCUMENT_KEY[0]), F.xxhash64(text).alias(DOCUMENT_KEY[1])]


def same_document(left: DataFrame, right: DataFrame) -> Column:
    """Join condition on the document key that also matches null ids."""
    a, b = DOCUMENT_KEY
    return left[a].eqNullSafe(right[a]) & (left[b] == right[b])


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder of ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage at a table that outlives lost executors. Each call writes a new folder.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/kerbside/llm/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def keep_survivors(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` keeps, with all their columns.

    ``decisions`` holds one row per document: the document key and ``kept``. Where whole rows
    repeat, and one of the repeats is kept, one row stays.
    """
    a, b = DOCUMENT_KEY
    per_document = written(
        decisions.groupBy(a, b).agg(F.count("*").alias("rows"), F.max("kept").alias("kept"))
        .where("rows > 1 or not kept"), "decisions")
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("_doc"),
                       *document_key(docs["doc_id"], docs["text"]))
    dropped = bounded_broadcast(per_document.where("not kept"))
    left = rows.join(dropped, same_document(rows, dropped), "left_anti")
    repeated = per_document.where("kept")
    if not repeated.isEmpty():
        repeated = bounded_broadcast(repeated)
        once = left.join(repeated, same_document(left, repeated), "left_semi").dropDuplicates(list(DOCUMENT_KEY))
        left = left.join(repeated, same_document(left, repeated), "left_anti").unionByName(once)
    return left.select("_doc.*")
