"""Dropping lines that many documents share: menus, notices, boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import DOCUMENT_KEY, WHITE_SPACE, document_key, lower_ascii, same_document, written
from kerbside.operators.joins import bounded_broadcast

MIN_DOCUMENTS = 10
MIN_CHARS = 1


def line_key(line: Column) -> Column:
    """A line as it is compared: white space stripped at both ends, A-Z lower-cased."""
    return lower_ascii(F.btrim(line, F.lit(WHITE_SPACE)))


def without_shared_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Drop every line whose key has ``min_chars`` characters and is in ``min_documents`` documents.

    Returns one row per row of ``docs``: ``doc_id``, ``n_lines`` (before), ``n_dropped`` and
    ``text`` (the other lines in order). A null or empty text is one empty line, which stays.
    Each row counts as one document however often it repeats a line; repeated rows count each.

    Lines are compared by a 128-bit digest. Digests are counted per document, so the shuffle
    carries counts and not lines; only dropped positions travel back to the texts.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lines = F.split("text", "\n")
    digest = lambda line: F.when(F.char_length(line_key(line)) >= min_chars, F.md5(line_key(line)))
    shared = written(
        docs.select(F.explode(F.array_distinct(F.transform(lines, digest))).alias("digest"))
        .where("digest is not null")
        .groupBy("digest").agg(F.count("*").alias("documents")).where(F.col("documents") >= min_documents)
        .select("digest"), "shared-lines")

    each = (docs.select(*document_key(docs["doc_id"], docs["text"]), F.posexplode(lines).alias("position", "line"))
            .select(*DOCUMENT_KEY, "position", digest(F.col("line")).alias("digest")))
    # Sets of positions: rows that repeat a document agree on what it loses.
    dropped = (each.join(bounded_broadcast(shared), "digest", "left_semi")
               .groupBy(*DOCUMENT_KEY).agg(F.collect_set("position").alias("dropped")))
    texts = docs.select("doc_id", *document_key(docs["doc_id"], docs["text"]), lines.alias("lines"))
    both = texts.join(dropped, same_document(texts, dropped), "left").select(
        "doc_id", "lines", F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped").alias("kept"))
    text = F.when(F.col("n_dropped") == 0, F.array_join("lines", "\n")).otherwise(
        F.array_join(F.transform("kept", lambda i: F.get(F.col("lines"), i)), "\n"))
    return both.select("doc_id", "n_lines", "n_dropped", text.alias("text"))
