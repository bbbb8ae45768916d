"""Mixing sources to target weights by systematic sampling.

Every document of a source expects the same number of copies: the source's target over its
size. Documents are lined up by size, their expected copies are added up, one random offset per
source shifts the line, and a document is emitted once per whole number its stretch crosses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.common import word_count, written
from kerbside.llm.running_totals import with_total_before
from kerbside.operators.joins import bounded_broadcast

SOURCE_WEIGHTS = (3, 1, 2)   # by source name, repeating
TOTAL_SHARE = 1.5            # words of the mix over words of the corpus
MOST_COPIES = 2              # no source, and no document, is taken more often

# One copy in fixed point: integer sums make reruns agree to the last document.
COPY = 1 << 24
BANDS_PER_DOUBLING = 16      # sizes within a band differ by under 5 %
PARTS_PER_BAND = 64          # a band of a hot source is split by document


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, total_share: float = TOTAL_SHARE,
                   most_copies: float = MOST_COPIES) -> DataFrame:
    """Words to take from each source, from one row per source with ``source`` and ``source_size``.

    Sources ordered by name (null last) get ``weights`` in turn and share ``total_share`` of all
    words. A target stops at ``most_copies`` times its source's words; what exceeds that is
    shared again by weight. So each target is ``least(cap, level * weight)`` with one common
    level, found by filling sources in order of cap over weight.
    """
    everything = Window.partitionBy()
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    fill = Window.orderBy((F.col("cap") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before, onwards = (Window.unboundedPreceding, -1), (0, Window.unboundedFollowing)
    ranked = (sizes
              .withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]),
                                                 ((rank - 1) % len(weights) + 1).cast("int")).cast("double"))
              .withColumn("cap", F.col("source_size") * F.lit(float(most_copies)))
              .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(total_share))))
    levels = ranked.withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("cap").over(fill.rowsBetween(*before)), F.lit(0.0)))
        / F.sum("weight").over(fill.rowsBetween(*onwards)))
    open_level = F.max(F.when(F.col("level") * F.col("weight") < F.col("cap"), F.col("level"))).over(everything)
    return levels.withColumn("open_level", open_level).select(
        "source", "source_size",
        F.least("cap", F.coalesce(F.col("open_level") * F.col("weight"), F.col("cap"))).alias("target"))


def mixed_copies(docs: DataFrame, size: Column, seed: int = 7, **shares) -> DataFrame:
    """How often the mix takes each row of ``docs``: ``doc`` (the whole row), ``size``,
    ``source_size``, ``target`` and ``copies`` (0 to 2).

    A null source is a source of its own. Empty texts have size 0 and never miss a target; rows
    that repeat are taken on their own account. An empty table gives an empty table.
    """
    rows = docs.select(
        F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"), docs["source"].alias("source"),
        F.coalesce(size, F.lit(0)).cast("long").alias("size"), 
        F.xxhash64(F.lit(seed), *[docs[c] for c in ("doc_id", "text") if c in docs.columns]).alias("_lot"))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = bounded_broadcast(written(source_targets(sizes, **shares), "targets"))
    rows = rows.join(targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of")))
    rows = rows.select(
        "doc", "size", "source_size", "target", "_lot",
        F.coalesce("source", F.lit("")).alias("_source"), F.col("source").isNull().alias("_no_source"),
        F.floor(F.log2(F.col("size") + 1.0) * BANDS_PER_DOUBLING).cast("int").alias("_band"),
        F.pmod("_lot", F.lit(PARTS_PER_BAND)).alias("_part"),
        F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * COPY))
        .otherwise(0).cast("long").alias("_expected"))
    lined_up = with_total_before(rows, ["_source", "_no_source"], ["_band", "_part"], ["size", "_lot"],
                                 F.col("_expected"), "_before")
    offset = F.pmod(F.xxhash64("_source", "_no_source", F.lit(seed)), F.lit(COPY))
    crossed = (F.expr(f"(_before + _offset + _expected) div {COPY}") - F.expr(f"(_before + _offset) div {COPY}"))
    return lined_up.withColumn("_offset", offset).select(
        "doc", "size", "source_size", "target", crossed.cast("int").alias("copies"))


def mix_sources(docs: DataFrame, seed: int = 7, **shares) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it."""
    taken = mixed_copies(docs, word_count(docs["text"]), seed, **shares).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
