"""Bounded samples of labelled documents for training classifiers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Characters of all sampled texts together: what the submitting machine has to hold.
SAMPLED_CHARS = 60_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int, max_chars: int,
                    sampled_chars: int = SAMPLED_CHARS) -> tuple[list[str], list[int], dict[int, int]]:
    """Texts and labels of up to ``rows_per_class`` documents of each class, and the class sizes.

    ``labels`` has ``doc_id`` and ``label`` (0, 1; anything else is skipped). The sample is drawn from the
    texts of 1 to ``max_chars`` characters by a hash, so reruns choose the same, and ends where a class has
    half of ``sampled_chars``. Rows that repeat are sampled once.
    """
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    texts = docs.select("doc_id", F.xxhash64("text").alias("hash"), F.char_length("text").alias("chars"), "text").where(
        F.col("chars").between(1, max_chars))
    candidates = texts.drop("text").join(known, "doc_id").distinct()
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("hash")]
    chosen = reduce(DataFrame.unionByName, [
        candidates.where(F.col("label") == c).orderBy(*order).limit(rows_per_class)
        .withColumn("so_far", F.sum("chars").over(Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("so_far") <= sampled_chars // 2) for c in (0, 1)]).select("doc_id", "hash", "label")
    found = texts.join(F.broadcast(chosen), ["doc_id", "hash"]).groupBy("doc_id", "hash", "label").agg(F.first("text").alias("text")).collect()
    found.sort(key=lambda r: (r["doc_id"], r["label"], r["text"]))
    return [r["text"] for r in found], [r["label"] for r in found], sizes
