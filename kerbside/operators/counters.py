"""Cumulative counters -> per-reading increments, reset-aware, in delivery order.

The state of a (location, zone) is the previous reading's counter in delivery order (START
date of the file, file, array position). A plain ``lag`` over one window per zone would put
all readings of a busy zone into one task, so positions are cut into chunks: ``lag`` runs
inside each chunk, and a chunk's first reading takes the last counter of the zone's previous
chunk from a small per-chunk table.

A landed copy of a reading sorts next to the original (same file and position) and gets
delta 0, so hourly sums are the same with or without copies; the per-chunk last counter is
unaffected by copies too, so it is aggregated straight from the input with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.presets import COUNTER_CHUNK_ROWS

ORDER = ("file_start", "source_file")
KEYS = ("locationName", "zoneId")


def with_seed(rows: DataFrame, seed: DataFrame | None, keys=KEYS) -> DataFrame:
    """Prepend carried state: one virtual reading per zone, ordered before every real one."""
    rows = rows.withColumn("_seed", F.lit(False))
    if seed is None:
        return rows
    virtual = seed.select(
        *keys, "counter",
        F.lit("0001-01-01").cast("date").alias("file_start"), F.lit("").alias("source_file"),
        F.lit(-1).cast("bigint").alias("pos"), F.lit(True).alias("_seed"))
    return rows.unionByName(virtual, allowMissingColumns=True)


def counter_deltas(rows: DataFrame, keys=KEYS, order=ORDER, seed: DataFrame | None = None,
                   chunk_rows: int = COUNTER_CHUNK_ROWS, carry=()) -> DataFrame:
    """Add ``prev_counter`` and ``delta`` to clean counter rows.

    delta is 0 for a zone's first reading, the counter itself after a drop (a reset), else
    the difference. ``seed`` (keys, counter) carries the last counters of earlier runs.
    ``carry`` names further columns whose previous value is wanted as ``prev_<name>``.
    """
    keys, order = list(keys), list(order)
    chunk_cols = keys + order + ["_chunk"]
    cols = ["counter", *carry]
    r = with_seed(rows, seed, keys).withColumn("_chunk", F.floor(F.col("pos") / F.lit(chunk_rows)))
    inner = Window.partitionBy(*chunk_cols).orderBy("pos")
    last = F.max_by(F.struct(*[F.col(c) for c in cols]), "pos")
    chunk_last = r.groupBy(*chunk_cols).agg(last.alias("_last"))
    for c in cols:
        r = r.withColumn(f"_prev_in_{c}", F.lag(c).over(inner))
    across = Window.partitionBy(*keys).orderBy(*order, "_chunk")
    chunk_prev = chunk_last.select(*chunk_cols, F.lag("_last").over(across).alias("_prev_chunk"))
    # The first reading of a chunk takes every carried value from the previous chunk's last row.
    first_in_chunk = F.col("_prev_in_counter").isNull()
    prev = F.when(first_in_chunk, F.col("_prev_chunk.counter")).otherwise(F.col("_prev_in_counter"))
    delta = (F.when(prev.isNull(), F.lit(0).cast("bigint"))
             .when(F.col("counter") < prev, F.col("counter"))
             .otherwise(F.col("counter") - prev))
    out = (r.join(chunk_prev, chunk_cols, "left").where(~F.col("_seed"))
           .withColumn("prev_counter", prev).withColumn("delta", delta))
    for c in carry:
        out = out.withColumn(f"prev_{c}", F.when(first_in_chunk, F.col(f"_prev_chunk.{c}"))
                             .otherwise(F.col(f"_prev_in_{c}")))
    return out.drop("_chunk", "_prev_chunk", "_seed", *[f"_prev_in_{c}" for c in cols])


def last_counters(rows: DataFrame, keys=KEYS, order=ORDER, seed: DataFrame | None = None) -> DataFrame:
    """State after ``rows``: last counter per zone in delivery order, seed zones kept."""
    keys, order = list(keys), list(order)
    r = with_seed(rows.select(*keys, "counter", *order, "pos"), seed, keys)
    ordkey = F.struct(*[F.col(c) for c in order], F.col("pos"))
    return r.groupBy(*keys).agg(F.max_by("counter", ordkey).alias("counter"))
