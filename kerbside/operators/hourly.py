"""Hourly aggregates: two-level environment means and delta-weighted traffic speeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import floor_hour, round_half_even
from kerbside.presets import MEASURES


def file_hour_means(clean: DataFrame, keys=("site_id",)) -> DataFrame:
    """First level: mean and count per (keys, source_file, hour, parameter); NaN spoils a mean."""
    return (
        clean.groupBy(*keys, "source_file", "hour", "parameter")
        .agg(F.avg("value").alias("mean"), F.count(F.lit(1)).alias("readings"))
    )


def _non_nan(c):
    return F.when(~F.isnan(c), c)


def merge_file_means(file_means: DataFrame, keys=("site_id",)) -> DataFrame:
    """Second level: per (keys, hour, parameter) the plain mean of the non-NaN file means.

    An hour split over two slice files is a mean of means, not a pooled mean. Null when every
    file mean is NaN.
    """
    return (
        file_means.groupBy(*keys, "hour", "parameter")
        .agg(F.avg(_non_nan(F.col("mean"))).alias("value"))
        .withColumnRenamed("hour", "datetime")
    )


def wide_from_file_means(file_means: DataFrame, keys=("site_id",), measures=MEASURES) -> DataFrame:
    """Second level and pivot in one aggregation: a row per (keys, hour), a column per measure.

    Equal to pivoting ``merge_file_means``; the parameter list is fixed, so no discovery job runs.
    """
    aggs = [F.avg(F.when(F.col("parameter") == F.lit(m), _non_nan(F.col("mean")))).alias(m)
            for m in measures]
    return file_means.groupBy(*keys, F.col("hour").alias("datetime")).agg(*aggs)


def pivot_long(long: DataFrame, keys=("site_id", "datetime"), measures=MEASURES) -> DataFrame:
    """Long (keys, parameter, value) -> wide, one column per measure; the column set is fixed."""
    aggs = [F.max(F.when(F.col("parameter") == F.lit(m), F.col("value"))).alias(m) for m in measures]
    return long.groupBy(*keys).agg(*aggs)


def hourly_traffic(deltas: DataFrame, keys=(), rounded: bool = True) -> DataFrame:
    """Per (keys, floor hour): cars (sum of positive deltas) and delta-weighted mean speed.

    Only readings with delta > 0 and a valid time count. The speed averages over readings that
    have a numeric speed; none gives null and a NaN speed blanks the hour.
    """
    moving = deltas.where((F.col("delta") > 0) & F.col("datetime").isNotNull())
    has_speed = F.col("speed").isNotNull()
    speed = F.try_divide(F.sum(F.when(has_speed, F.col("delta") * F.col("speed"))),
                         F.sum(F.when(has_speed, F.col("delta"))))
    out = (
        moving.groupBy(*keys, floor_hour("datetime").alias("datetime"))
        .agg(F.sum("delta").cast("bigint").alias("traffic_pkw_total"), speed.alias("_speed"))
    )
    speed_col = F.when(~F.isnan("_speed"), F.col("_speed"))
    if rounded:
        speed_col = round_half_even(speed_col, 6)
    return out.withColumn("traffic_pkw_avg_speed", speed_col).drop("_speed")
