"""Air quality over the city and over time: daily limits, a map between the sites, quantiles of long periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.cleaning import ENVIRONMENT_CLEAN_CTES_SQL
from kerbside.operators.joins import bounded_broadcast
from kerbside.plans.analytics import ROLLING_8H_MEAN_SQL, rolling_means
from kerbside.plans.common import Run
from kerbside.plans.environment import ENVIRONMENT_HOURLY_ALL_SITES_SQL, all_sites_hourly, clean_environment_readings
from kerbside.presets import PARAMETER_SUFFIX, PERIOD_END, PERIOD_START
from kerbside.session import configure
from kerbside.sources.tables import read_table

# European limit and target values in µg/m³ (CO in mg/m³), and the daily figure that each applies to.
DAILY_LIMITS = {"NO2": (200.0, "highest hour"), "PM10": (50.0, "mean"), "O3": (120.0, "highest 8 hours"), "CO": (10.0, "highest 8 hours")}
COMPLETE_HOURS = 18

# The map: cells per degree, kilometres per degree of latitude and of longitude, and how far a site's value reaches.
CELLS_PER_DEGREE = 200
KM_PER_DEGREE = (111.2, 71.0)
REACH_KM = 1.0


def daily_limit_check(spark: SparkSession, data_dir: str, limits: dict[str, tuple[float, str]] = DAILY_LIMITS) -> DataFrame:
    """Every site and day against the daily limits; ``complete`` tells days with at least 18 hours."""
    configure(spark)
    hourly = all_sites_hourly(spark, data_dir, parameters=[p + PARAMETER_SUFFIX for p in limits]).where("value is not null")
    hours = rolling_means(hourly)
    kind, limit = F.lit(None).cast("string"), F.lit(None).cast("double")
    for parameter, (value, figure) in limits.items():
        kind = F.when(F.col("parameter") == parameter, figure).otherwise(kind)
        limit = F.when(F.col("parameter") == parameter, value).otherwise(limit)
    figure = (F.when(kind == "mean", F.col("mean")).when(kind == "highest hour", F.col("highest")).otherwise(F.col("highest_8h")))
    return (hours.groupBy("site_id", F.to_date("datetime").alias("day"), "parameter")
            .agg(F.count("*").alias("hours"), F.avg("value").alias("mean"), F.max("value").alias("highest"),
                 F.max("rolling_mean").alias("highest_8h"))
            .withColumn("figure", figure).withColumn("limit", limit)
            .select("site_id", "day", "parameter", "hours", "figure", "limit", (F.col("figure") > F.col("limit") + 1e-9).alias("exceeded"),
                    (F.col("hours") >= COMPLETE_HOURS).alias("complete")))


def cells_in_reach(sites: DataFrame, reach_km: float = REACH_KM) -> DataFrame:
    """(site_id, lat_cell, lon_cell, weight): the map cells whose centres lie in a site's reach, found from its position."""
    def around(axis: str, km: float):
        reach = reach_km / km
        first, last = (F.floor((F.col(axis) + side * reach) * CELLS_PER_DEGREE) for side in (-1, 1))
        return F.explode(F.sequence(first - 1, last + 1)).alias(f"{axis}_cell")

    def distance(axis: str, km: float):
        return ((F.col(f"{axis}_cell") + 0.5) / CELLS_PER_DEGREE - F.col(axis)) * km

    near = sites.select("site_id", "lat", "lon", around("lat", KM_PER_DEGREE[0])).select("*", around("lon", KM_PER_DEGREE[1]))
    km = F.sqrt(F.pow(distance("lat", KM_PER_DEGREE[0]), 2) + F.pow(distance("lon", KM_PER_DEGREE[1]), 2))
    return near.withColumn("km", km).where(F.col("km") <= reach_km).select(
        "site_id", "lat_cell", "lon_cell", (1 / F.pow(F.greatest("km", F.lit(0.001)), 2)).alias("weight"))


def no2_city_map(spark: SparkSession, data_dir: str, parameter: str = "NO2") -> DataFrame:
    """Hourly values between the sites: per map cell the mean of the sites in reach, nearer ones weighing more."""
    configure(spark)
    cells = bounded_broadcast(cells_in_reach(read_table(spark, data_dir, "sites")))
    values = all_sites_hourly(spark, data_dir, parameters=[parameter + PARAMETER_SUFFIX]).where(F.abs("value") < float("inf"))
    mean = F.sum(F.col("value") * F.col("weight")) / F.sum("weight")
    return (values.join(cells, "site_id").groupBy("lat_cell", "lon_cell", "datetime")
            .agg(F.count("*").alias("sites"), F.greatest(F.min("value"), F.least(mean, F.max("value"))).alias("no2")))


def period_quantiles(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END,
                     k: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Median and 95th percentile of each site's readings per week and over all days, from daily sketches.

    Readings are summed up once per site, parameter and day (written to ``daily_values``: their number and a KLL
    sketch of size ``k``); every period is answered by merging its days. With the default size a quantile's rank is
    off by less than half a percent of the readings.
    """
    run = Run(spark, "period_quantiles", data_dir, out_dir)
    day = F.to_date("hour")
    values = clean_environment_readings(run.spark, data_dir).where(
        ~F.isnan("value") & day.between(F.lit(first_day), F.lit(last_day)))
    daily = run.materialise(values.groupBy("site_id", "parameter", day.alias("day")).agg(
        F.count("*").alias("readings"), F.kll_sketch_agg_double("value", k).alias("sketch")), "daily_values")
    week = F.date_add(F.lit(first_day), (F.floor(F.date_diff("day", F.lit(first_day)) / 7) * 7).cast("int"))
    periods = F.array(F.struct(week.alias("first_day"), F.least(F.date_add(week, 6), F.lit(last_day)).alias("last_day")),
                      F.struct(F.lit(first_day).alias("first_day"), F.lit(last_day).alias("last_day")))
    merged = (daily.select("site_id", "parameter", F.inline(F.array_distinct(periods)), "readings", "sketch")
              .groupBy("site_id", "parameter", "first_day", "last_day")
              .agg(F.sum("readings").alias("readings"), F.kll_merge_agg_double("sketch", k).alias("sketch")))
    return merged.select("site_id", "parameter", "first_day", "last_day", "readings",
                         *[F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for q, name in ((0.5, "p50"), (0.95, "p95"))])


# Reference SQL (DuckDB), used by the tests to check the Spark jobs.
DAILY_LIMIT_CHECK_SQL = f"""WITH r AS ({ROLLING_8H_MEAN_SQL}), h AS ({ENVIRONMENT_HOURLY_ALL_SITES_SQL}),
j AS (SELECT site_id, CAST(datetime AS DATE) AS day, parameter, count(*) AS hours, max(value) AS high, avg(value) AS mean,
             max(rolling_mean) AS high8 FROM h JOIN r USING (site_id, parameter, datetime)
      WHERE parameter IN ('NO2', 'PM10', 'O3', 'CO') GROUP BY ALL),
f AS (SELECT site_id, day, parameter, hours, CASE parameter WHEN 'NO2' THEN high WHEN 'PM10' THEN mean ELSE high8 END AS figure,
             CAST(CASE parameter WHEN 'NO2' THEN 200 WHEN 'PM10' THEN 50 WHEN 'O3' THEN 120 ELSE 10 END AS DOUBLE) AS "limit" FROM j)
SELECT *, figure > "limit" + 1e-9 AS exceeded, hours >= 18 AS complete FROM f"""

NO2_CITY_MAP_SQL = f"""WITH h AS ({ENVIRONMENT_HOURLY_ALL_SITES_SQL}),
c AS (SELECT DISTINCT CAST(floor(lat * 200) + dy AS BIGINT) AS lat_cell, CAST(floor(lon * 200) + dx AS BIGINT) AS lon_cell
      FROM sites, range(-3, 4) y(dy), range(-4, 5) x(dx)),
d AS (SELECT c.*, site_id, sqrt((((lat_cell + 0.5) / 200 - lat) * 111.2) ** 2 + (((lon_cell + 0.5) / 200 - lon) * 71.0) ** 2) AS km
      FROM c, sites)
SELECT lat_cell, lon_cell, datetime, count(*) AS sites, sum(value / greatest(km, 0.001) ** 2) / sum(1 / greatest(km, 0.001) ** 2) AS no2
FROM d JOIN h USING (site_id) WHERE km <= 1 AND parameter = 'NO2' AND value IS NOT NULL GROUP BY ALL"""

PERIOD_READINGS_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL},
p AS (SELECT DATE '{PERIOD_START}' + 7 * w AS first_day, DATE '{PERIOD_START}' + 7 * w + 6 AS last_day FROM (SELECT CAST(r AS INT) AS w FROM range(4) t(r))
      UNION ALL SELECT DATE '{PERIOD_START}', DATE '{PERIOD_END}')
SELECT site_id, parameter, first_day, last_day, list_sort(list(value)) AS "values"
FROM clean JOIN p ON CAST(hour AS DATE) BETWEEN first_day AND last_day WHERE NOT isnan(value) GROUP BY ALL"""
