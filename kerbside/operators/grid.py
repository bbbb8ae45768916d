"""Complete hour grids and alignment of hourly tables to them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def ntz(value: dt.date | dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def window_bounds(first_day: dt.date, last_day: dt.date) -> tuple[dt.datetime, dt.datetime]:
    """First day 00:00 and last day 23:00: the inclusive hours of a window of days."""
    return (dt.datetime(first_day.year, first_day.month, first_day.day),
            dt.datetime(last_day.year, last_day.month, last_day.day, 23))


def hour_sequence(start: Column, end: Column) -> Column:
    """Array of every hour from start to end inclusive."""
    return F.sequence(start, end, F.expr("INTERVAL 1 HOUR"))


def hour_grid(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per hour of the window: ``datetime`` TIMESTAMP_NTZ."""
    start, end = window_bounds(first_day, last_day)
    return spark.range(1).select(F.explode(hour_sequence(ntz(start), ntz(end))).alias("datetime"))


def entity_grid(entities: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Every entity row times every hour of the window, generated per row (no join).

    The entity table is small but its hours are not (sites x hours of a year), so entities are
    spread over the shuffle partitions first and the hours are generated in parallel.
    """
    start, end = window_bounds(first_day, last_day)
    spread = entities.repartition(*entities.columns)
    return spread.select("*", F.explode(hour_sequence(ntz(start), ntz(end))).alias("datetime"))


def densify(frame: DataFrame, grid: DataFrame, keys=("datetime",), defaults: dict | None = None) -> DataFrame:
    """Left-join ``frame`` onto ``grid``: hours outside the grid drop, gaps stay null
    unless ``defaults`` names a value per column (0 cars, for example). No interpolation."""
    out = grid.join(frame, list(keys), "left")
    for name, value in (defaults or {}).items():
        out = out.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(frame.schema[name].dataType)))
    return out
