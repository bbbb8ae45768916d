"""Exact duplicates found by naming blocks of text with integers.

Texts are cut into blocks of a fixed size. Distinct blocks are sorted and numbered; then pairs
of neighbouring names are sorted and numbered in the same way, again and again, until every
document has one name. Equal texts get equal names and different texts never do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.common import DOCUMENT_KEY, document_key, lower_ascii, written

BLOCK_CHARS = 4096


def integer_names(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Replace ``keys`` (integers, not null) by ``name``: their number in the sorted distinct keys.

    The numbering is written once, so every reader sees the same names.
    """
    ranked = (rows.select(*keys).distinct().repartitionByRange(*keys).sortWithinPartitions(*keys)
              .select(*keys, F.monotonically_increasing_id().alias(name)))
    return rows.join(written(ranked, "names"), keys).drop(*keys)


def _blocks(texts: DataFrame, block_chars: int, digest) -> DataFrame:
    """Blocks with their digest: the sort compares digests, and contents only where digests tie."""
    cut = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    return (texts.select(*DOCUMENT_KEY, F.posexplode_outer(cut).alias("position", "block"))
            .select(*DOCUMENT_KEY, F.coalesce("position", F.lit(0)).alias("position"),
                    F.coalesce("block", F.lit("")).alias("block"))
            .withColumn("digest", digest(F.col("block"))))


def document_names(texts: DataFrame, block_chars: int = BLOCK_CHARS, digest=F.xxhash64) -> DataFrame:
    """One identity per document: its key, ``blocks`` (their number) and ``name``.

    ``texts`` has the document key and ``text``, never null. Two documents are equal exactly if
    ``blocks`` and ``name`` are equal. ``digest`` gives the leading sort key of a block; a weak one
    costs time, never a wrong name.
    """
    blocks = _blocks(texts, block_chars, digest)
    tied = written(blocks.select("digest", "block").distinct().groupBy("digest").agg(F.count("*").alias("contents"))
                   .where("contents > 1").select("digest"), "tied-digests")
    thin = blocks.drop("block").withColumn("place", F.lit(0))
    if not tied.isEmpty():
        contents = blocks.join(tied, "digest", "left_semi")
        places = (contents.select("digest", "block").distinct()
                  .withColumn("place", F.row_number().over(Window.partitionBy("digest").orderBy("block"))))
        thin = (thin.join(tied, "digest", "left_anti")
                .unionByName(contents.join(places, ["digest", "block"]).drop("block")))
    # Rows that repeat a document give the same blocks: one of each is enough.
    thin = written(thin.distinct().withColumn("blocks", F.count("*").over(Window.partitionBy(*DOCUMENT_KEY))), "blocks")
    # ``left``: names that a document still has.
    level = written(integer_names(thin, ["digest", "place"], "name").withColumn("left", F.col("blocks")), "level")
    identity = [*DOCUMENT_KEY, "blocks", "name"]
    done = level.where("left = 1").select(*identity)
    level = level.where("left > 1")
    while not level.isEmpty():
        second = F.col("position") % 2 == 1
        pairs = (level.groupBy(*DOCUMENT_KEY, "blocks", F.expr("position div 2").cast("int").alias("position"),
                               F.expr("(left + 1) div 2").alias("left"))
                 .agg(F.max(F.when(~second, F.col("name"))).alias("first"),
                      F.coalesce(F.max(F.when(second, F.col("name"))), F.lit(-1)).alias("second")))
        level = written(integer_names(pairs, ["first", "second"], "name"), "level")
        done = done.unionByName(level.where("left = 1").select(*identity))
        level = level.where("left > 1")
    return done


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, digest=F.xxhash64) -> DataFrame:
    """Group equal texts (A-Z lower-cased, null as empty) and choose the row that stays.

    One row per row of ``docs``: the document key, ``doc_id``, ``keep_id`` (the group's largest
    ``doc_id``), ``group_size``, ``kept`` and ``text_sha256`` of the compared text. A row without
    ``doc_id`` stays only if its whole group has none; of rows that share the kept ``doc_id`` one stays.
    """
    texts = docs.select("doc_id", *document_key(docs["doc_id"], docs["text"]),
                        lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
    names = document_names(texts, block_chars, digest)
    a, b = DOCUMENT_KEY
    rows = texts.select("doc_id", a, b, F.sha2("text", 256).alias("text_sha256"))
    names = names.select(F.col(a).alias("_id"), F.col(b).alias("_hash"), "blocks", "name")
    members = written(rows.join(names, rows[a].eqNullSafe(names["_id"]) & (rows[b] == names["_hash"]))
                      .drop("_id", "_hash"), "members")
    groups = written(members.groupBy("blocks", "name").agg(F.max("doc_id").alias("keep_id"),
                                                           F.count("*").alias("group_size")), "groups")
    same_id = Window.partitionBy("blocks", "name", "doc_id").orderBy(b)
    numbered = members.withColumn("repeat", F.row_number().over(same_id))
    return numbered.join(groups, ["blocks", "name"]).select(
        a, b, "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"), "text_sha256")
