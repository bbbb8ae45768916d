"""Runs of consecutive hours (gaps and islands) over hourly series of bounded length."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.timestamps import ntz_seconds

_HOUR = 3600


def _hour_no(c):
    return F.floor(ntz_seconds(c) / _HOUR).cast("bigint")


def gaps_between(hours: DataFrame, keys, min_hours: int = 1) -> DataFrame:
    """Absent hours strictly between consecutive present ones, per key.

    ``hours`` holds distinct (keys, hour). Each run of at least ``min_hours`` absent hours gives
    (keys, gap_start, gap_end, hours). The window per key holds at most one row per hour.
    """
    w = Window.partitionBy(*keys).orderBy("hour")
    h = hours.withColumn("_prev", F.lag("hour").over(w))
    n = (_hour_no("hour") - _hour_no("_prev") - 1)
    return (
        h.where(F.col("_prev").isNotNull()).withColumn("hours", n).where(F.col("hours") >= min_hours)
        .select(*keys,
                (F.col("_prev") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
                (F.col("hour") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
                "hours")
    )


def islands(rows: DataFrame, keys, time_col: str = "datetime") -> DataFrame:
    """Maximal runs of consecutive hours present in ``rows``, per key: (keys, start, end, hours)."""
    w = Window.partitionBy(*keys).orderBy(time_col)
    grp = _hour_no(time_col) - F.row_number().over(w)
    return (
        rows.withColumn("_grp", grp).groupBy(*keys, "_grp")
        .agg(F.min(time_col).alias("start"), F.max(time_col).alias("end"), F.count(F.lit(1)).alias("hours"))
        .drop("_grp")
    )
