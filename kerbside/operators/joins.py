"""Join helpers: broadcast only behind a checked size bound."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# What a dimension may have and still be shipped to every task.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 << 20
FIXED_BYTES = 8  # a column of a fixed size


def row_bytes(df: DataFrame) -> Column:
    """About how many bytes a row's values take; texts count by their length, arrays by their number of entries."""
    def size(field: T.StructField) -> Column:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            return F.coalesce(F.octet_length(df[f"`{field.name}`"]), F.lit(0)) + FIXED_BYTES
        if isinstance(field.dataType, T.ArrayType):
            return F.greatest(F.size(df[f"`{field.name}`"]), F.lit(0)) * 4 * FIXED_BYTES + FIXED_BYTES
        return F.lit(FIXED_BYTES)

    return reduce(Column.__add__, map(size, df.schema.fields)).cast("long")


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows and ``max_bytes`` bytes, else leave it to a shuffle join.

    Meant for dimension tables (sites, manifests): measuring them is one cheap job over a small
    input. Above the bounds the join falls back to sort-merge, where AQE can split skew.
    """
    found = df.limit(max_rows + 1).select(row_bytes(df).alias("bytes")).agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    return F.broadcast(df) if found[0] <= max_rows and found[1] <= max_bytes else df
