"""Forecast of hourly values from the daily and weekly rhythm of the weeks before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.grid import entity_grid, ntz, window_bounds
from kerbside.operators.profiles import fit_profile
from kerbside.plans.common import Run
from kerbside.plans.environment import all_sites_hourly
from kerbside.presets import PARAMETER_SUFFIX, PERIOD_END

FORECAST_SCHEMA = "site_id bigint, datetime timestamp_ntz, forecast double, actual double"
# From the city's daily rhythm to each site's own.
LEVELS = [["hour"], ["weekday", "hour"], ["site_id"], ["site_id", "hour"]]


def _with_clock(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hour", F.hour("datetime")).withColumn("weekday", F.weekday("datetime"))


def no2_week_forecast(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_END - dt.timedelta(days=6),
                      last_day: dt.date = PERIOD_END, parameter: str = "NO2") -> DataFrame:
    """Every site's hourly values from ``first_day`` to ``last_day``, foretold from the hours before, beside the measured ones.

    The forecast is the city's mean for that hour of the day and week, moved towards the site's own habits as far
    as its readings support them. Sites without an earlier value get no forecast.
    """
    run = Run(spark, "no2_week_forecast", data_dir)
    start, end = (ntz(t) for t in window_bounds(first_day, last_day))
    values = all_sites_hourly(run.spark, data_dir, parameters=[parameter + PARAMETER_SUFFIX]).where(
        (F.abs("value") < float("inf")) & (F.col("datetime") <= end))
    values = run.materialise(values.select("site_id", "datetime", "value"), "values")
    known = _with_clock(values.where(F.col("datetime") < start))
    profile = fit_profile(known, "value", LEVELS)
    if profile is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    hours = _with_clock(entity_grid(known.select("site_id").distinct(), first_day, last_day))
    actual = values.where(F.col("datetime") >= start).withColumnRenamed("value", "actual")
    return profile.predict(hours, "forecast").join(actual, ["site_id", "datetime"], "left").select(
        "site_id", "datetime", F.greatest("forecast", F.lit(0.0)).alias("forecast"), "actual")
