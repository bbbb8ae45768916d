"""Connected components of links that are spread over a cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.common import written


def _lowest_neighbour(links: DataFrame) -> DataFrame:
    """Per node of ``links`` (a, b) the smallest of itself and the ``b`` it links to."""
    return written(links.groupBy("a").agg(F.least("a", F.min("b")).alias("lowest")), "lowest")


def component_of(links: DataFrame) -> DataFrame:
    """Smallest reachable node for every node in ``links`` (``a``, ``b``: BIGINT).

    Returns ``node`` and ``component``; a node that is its own component's smallest is left out.
    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the lowest node it knows. Both keep components whole, and the links become
    stars around the smallest node in a number of rounds that grows with the logarithm of the
    input. Each round is written to the shared folder; no node's links are gathered in one task.
    """
    down = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a > b").distinct(), "links")
    state = None
    while True:
        now = down.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state or now[0] == 0:
            return down.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = down.unionByName(down.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest_neighbour(both), "a").where("b > a").select(
            F.col("b").alias("a"), F.col("lowest").alias("b")).where("a > b").distinct()
        larger = written(larger, "links")
        smaller = larger.join(_lowest_neighbour(larger), "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("lowest").alias("b")), F.struct("a", F.col("lowest").alias("b"))
        )).alias("link")).select("link.*").where("a > b").distinct()
        down = written(smaller, "links")
