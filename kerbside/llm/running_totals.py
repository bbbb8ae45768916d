"""Running totals over groups of any size, split into chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_total_before(rows: DataFrame, group: list[str], chunk: list[str], order: list[str],
                      value: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come before a row in its group.

    Rows of a group are ordered by ``chunk``, then ``order``. Each chunk is summed on its own and
    starts from the total of the chunks before it, so a group holding a third of all rows is
    spread over as many tasks as it has chunks. Group and chunk columns must not be null.
    ``value`` should be an integer: such totals do not depend on the order of additions.
    """
    keys = [*group, *chunk]
    earlier = Window.unboundedPreceding
    in_chunk = Window.partitionBy(*keys).orderBy(*order).rowsBetween(earlier, -1)
    of_group = Window.partitionBy(*group).orderBy(*chunk).rowsBetween(earlier, -1)
    totals = rows.groupBy(*keys).agg(F.sum(value).alias("_total"))
    starts = totals.select(*keys, F.coalesce(F.sum("_total").over(of_group), F.lit(0)).alias("_start"))
    inside = rows.withColumn(name, F.coalesce(F.sum(value).over(in_chunk), F.lit(0)))
    return inside.join(starts, keys).withColumn(name, F.col(name) + F.col("_start")).drop("_start")
