"""Analyses over the hourly tables: daily and weekly summaries, rolling means, rankings,
rollups, outages, traffic profiles and how traffic relates to pollution at the watched site."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.errors import DataQualityError
from kerbside.functions import floor_hour, is_number, iso_timestamp, round_half_even
from kerbside.functions.numbers import number_sql
from kerbside.functions.timestamps import iso_timestamp_sql, ntz_seconds
from kerbside.operators.cleaning import (
    ENVIRONMENT_CLEAN_CTES_SQL, SLICE_FILE_SQL, TRAFFIC_DELTA_CTES_SQL, hourly_traffic_sql, sql_list, strip_suffix,
)
from kerbside.operators.grid import densify, entity_grid, hour_grid, ntz, window_bounds
from kerbside.operators.hourly import file_hour_means, wide_from_file_means
from kerbside.operators.joins import bounded_broadcast
from kerbside.operators.quality import check_hourly_frame, frame_summary, raise_on_failures
from kerbside.operators.runs import gaps_between, islands
from kerbside.plans import environment as env_jobs
from kerbside.plans import traffic as traffic_jobs
from kerbside.plans.common import Run
from kerbside.presets import (
    ALLOWED_PARAMETERS, BOX_TOLERANCE, MEASURES, PARAMETER_SUFFIX, PERIOD_END, PERIOD_START, REPORT_END, REPORT_START, WATCHED_LOCATIONS,
    WATCHED_SITE_ID,
)
from kerbside.session import configure
from kerbside.sources.csv_locale import write_csv_locale
from kerbside.sources.manifest import SLICE_FILE_PATTERN, missing_slices, slice_manifest
from kerbside.sources.tables import read_table

JOINED = ("datetime", *MEASURES, "traffic_pkw_total", "traffic_pkw_avg_speed")


def _hourly_values(spark: SparkSession, data_dir: str, parameters=ALLOWED_PARAMETERS) -> DataFrame:
    return env_jobs.all_sites_hourly(spark, data_dir, parameters=parameters).where(F.col("value").isNotNull())


def daily_site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean, minimum and maximum of the hourly values per site and parameter."""
    return _hourly_values(spark, data_dir).groupBy("site_id", F.to_date("datetime").alias("day"), "parameter").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("value").alias("mean"), F.min("value").alias("min"),
        F.max("value").alias("max"))


def rolling_means(hourly: DataFrame, hours: int = 8) -> DataFrame:
    """Adds ``rolling_mean`` of the last ``hours`` hours (a time range, not rows) and ``hours_used`` behind it."""
    t = ntz_seconds("datetime")
    w = Window.partitionBy("site_id", "parameter").orderBy(t).rangeBetween(-(hours - 1) * 3600, 0)
    return hourly.select("*", F.count(F.lit(1)).over(w).cast("int").alias("hours_used"), F.avg("value").over(w).alias("rolling_mean"))


def rolling_8h_mean(spark: SparkSession, data_dir: str, hours: int = 8) -> DataFrame:
    """Mean of each site's hourly values over the last ``hours`` hours."""
    return rolling_means(_hourly_values(spark, data_dir), hours).select(
        "site_id", "parameter", "datetime", "hours_used", "rolling_mean")


def top_no2_hours(spark: SparkSession, data_dir: str, k: int = 5, parameter: str = "NO2") -> DataFrame:
    """The ``k`` hours with the highest hourly mean of ``parameter`` per site (ties: earlier first)."""
    w = Window.partitionBy("site_id").orderBy(F.col("value").desc(), F.col("datetime").asc())
    return (_hourly_values(spark, data_dir, [parameter + PARAMETER_SUFFIX])
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("site_id", F.col("rank").cast("int"), "datetime", "value"))


def week_over_week_change(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                          last_day: dt.date = PERIOD_END) -> DataFrame:
    """Each site's weekly mean per parameter against the week before (weeks start on Monday)."""
    start, end = window_bounds(first_day, last_day)
    weekly = (_hourly_values(spark, data_dir).where(F.col("datetime").between(ntz(start), ntz(end)))
              .groupBy("site_id", "parameter", F.to_date(F.date_trunc("week", "datetime")).alias("week_start"))
              .agg(F.avg("value").alias("mean")))
    w = Window.partitionBy("site_id", "parameter").orderBy("week_start")
    return (weekly.withColumn("prev_week", F.lag("week_start").over(w))
            .withColumn("prev_mean", F.lag("mean").over(w))
            .where(F.col("prev_week") == F.date_sub("week_start", 7))
            .select("site_id", "parameter", "week_start", "mean", "prev_mean",
                    (F.col("mean") - F.col("prev_mean")).alias("change")))


def district_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean hourly values per (district, day), per district and overall, per parameter."""
    sites = bounded_broadcast(read_table(spark, data_dir, "sites").select("site_id", "district"))
    rows = _hourly_values(spark, data_dir).join(sites, "site_id").withColumn("day", F.to_date("datetime"))
    level = (F.when(F.col("gid") == 0, F.lit("district_day")).when(F.col("gid") == 1, F.lit("district"))
             .when(F.col("gid") == 3, F.lit("all")))
    return (rows.rollup("parameter", "district", "day")
            .agg(F.count(F.lit(1)).alias("hours"), F.avg("value").alias("mean"), F.grouping_id().alias("gid"))
            .where(F.col("gid") != 7)
            .select(level.alias("level"), "district", "day", "parameter", "hours", "mean"))


def approx_distinct_devices(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct devices per day (HyperLogLog++, relative error ``rsd``)."""
    env = read_table(spark, data_dir, "env_readings").where(F.col("device").isNotNull())
    t = iso_timestamp("timestamp")
    return (env.select("device", F.to_date(t).alias("day")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.approx_count_distinct("device", rsd).alias("devices")))


def _daily_values(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = env_jobs.clean_environment_readings(spark, data_dir)
    return clean.where(~F.isnan("value")).select("site_id", "parameter", F.to_date("hour").alias("day"), "value")


def approx_daily_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of raw values per site, parameter and day."""
    q = F.percentile_approx("value", [0.5, 0.95], accuracy)
    return (_daily_values(spark, data_dir).groupBy("site_id", "parameter", "day").agg(q.alias("q"))
            .select("site_id", "parameter", "day", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")))


def exact_medians(values: DataFrame, keys: list[str], ranges_per_unit: int = 256) -> DataFrame:
    """``keys``, ``readings`` and the exact ``median`` of ``value`` for each group; keys and values are never null.

    Values are counted first, then counted by range (narrow near zero, wider with the size of the value).
    These few counts tell which range, or which two, the middle ranks fall into. Only the values there are
    put in order, so neither a group's readings nor its different values are ever gathered in one task.
    """
    size = F.floor(F.log1p(F.abs("value")) * ranges_per_unit)
    counts = values.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("c")).withColumn("range", F.signum("value") * size)
    groups = Window.partitionBy(*keys)
    ranges = (counts.groupBy(*keys, "range").agg(F.sum("c").alias("inside"))
              .withColumn("through", F.sum("inside").over(groups.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("readings", F.sum("inside").over(groups)).withColumn("before", F.col("through") - F.col("inside")))
    lo, hi = F.floor((F.col("readings") + 1) / 2), F.floor(F.col("readings") / 2) + 1
    middle = ranges.where((F.col("through") >= lo) & (F.col("before") < hi)).select(*keys, "range", "before", "readings")
    order = Window.partitionBy(*keys, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.join(middle, [*keys, "range"]).withColumn("rank", F.col("before") + F.sum("c").over(order))

    def at(rank):
        return F.max(F.when((F.col("rank") >= rank) & (F.col("rank") - F.col("c") < rank), F.col("value")))

    return (ranked.groupBy(*keys, "readings").agg(at(lo).alias("lo"), at(hi).alias("hi"))
            .select(*keys, F.col("readings").cast("bigint"), ((F.col("lo") + F.col("hi")) / 2).alias("median")))


def exact_daily_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median of raw values per site, parameter and day."""
    return exact_medians(_daily_values(spark, data_dir), ["site_id", "parameter", "day"])


def sensor_outage_intervals(spark: SparkSession, data_dir: str, min_hours: int = 6,
                            parameters=ALLOWED_PARAMETERS) -> DataFrame:
    """Runs of at least ``min_hours`` hours without a usable reading, per device and parameter."""
    env = (read_table(spark, data_dir, "env_readings")
           .where(F.col("device").isNotNull() & F.col("parameter").isin(list(parameters)))
           .select("device", "parameter", "timestamp", "value"))
    t = iso_timestamp("timestamp")
    hours = (env.where(t.isNotNull() & is_number("value"))
             .select("device", strip_suffix(F.col("parameter")).alias("parameter"), floor_hour(t).alias("hour"))
             .distinct())
    return gaps_between(hours, ["device", "parameter"], min_hours)


def densify_traffic(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                    last_day: dt.date = PERIOD_END) -> DataFrame:
    """Every counting location on the period's hour grid, 0 cars where it has no hour."""
    run = Run(spark, "densify_traffic", data_dir)
    # Written once: the locations and the hours both come from it.
    hourly = run.materialise(traffic_jobs.all_locations_hourly(run.spark, data_dir), "hourly")
    grid = entity_grid(hourly.select("locationName").distinct(), first_day, last_day)
    return densify(hourly, grid, keys=("locationName", "datetime"), defaults={"traffic_pkw_total": 0}).select(
        "locationName", "datetime", "traffic_pkw_total", "traffic_pkw_avg_speed")


def zero_traffic_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive grid hours without a counted car, per location."""
    zero = densify_traffic(spark, data_dir).where(F.col("traffic_pkw_total") == 0)
    return islands(zero, ["locationName"]).select("locationName", "start", "end", F.col("hours").cast("bigint"))


def running_daily_car_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars so far each day at each location, hour by hour."""
    w = (Window.partitionBy("locationName", F.to_date("datetime")).orderBy("datetime")
         .rowsBetween(Window.unboundedPreceding, 0))
    return traffic_jobs.all_locations_hourly(spark, data_dir).select(
        "locationName", "datetime", F.sum("traffic_pkw_total").over(w).cast("bigint").alias("running_total"))


def watched_site_hourly(spark: SparkSession, data_dir: str, site_id: int = WATCHED_SITE_ID) -> DataFrame:
    """Wide hourly table of one site over all slice files (sparse; invalid rows left out)."""
    lat, lon = env_jobs.site_centre(spark, data_dir, site_id)
    env = read_table(spark, data_dir, "env_readings").where(F.col("source_file").rlike(SLICE_FILE_PATTERN))
    clean = env_jobs.typed_site_readings(env_jobs.site_readings(env, lat, lon))
    return wide_from_file_means(file_hour_means(clean, keys=()), keys=())


def join_hourly(spark: SparkSession, data_dir: str, site_id: int = WATCHED_SITE_ID,
                first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END) -> DataFrame:
    """The watched site's air quality beside the watched junctions' traffic, every grid hour."""
    grid = hour_grid(spark, first_day, last_day)
    env = densify(watched_site_hourly(spark, data_dir, site_id), grid)
    traffic = densify(traffic_jobs.watched_hourly_traffic(spark, data_dir), grid,
                      defaults={"traffic_pkw_total": 0})
    return env.join(traffic, "datetime").select(
        "datetime", *MEASURES, "traffic_pkw_total",
        round_half_even(F.col("traffic_pkw_avg_speed"), 6).alias("traffic_pkw_avg_speed"))


def traffic_weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars per (weekday, hour of day) over the period: weeks, mean, minimum and maximum."""
    j = join_hourly(spark, data_dir)
    return j.groupBy((F.weekday("datetime") + 1).cast("int").alias("weekday"),
                     F.hour("datetime").cast("int").alias("hour_of_day")).agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("traffic_pkw_total").alias("mean_cars"),
        F.min("traffic_pkw_total").alias("min_cars"), F.max("traffic_pkw_total").alias("max_cars"))


def traffic_pollution_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of hourly cars with each measure at the watched site."""
    long = join_hourly(spark, data_dir).unpivot(["datetime", "traffic_pkw_total"], list(MEASURES),
                                                "parameter", "value").where(F.col("value").isNotNull())
    x, y = F.col("traffic_pkw_total").cast("double"), F.col("value")
    return long.groupBy("parameter").agg(
        F.count(F.lit(1)).alias("hours"),
        F.when((F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)).alias("correlation"))


def no2_traffic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line NO2 = intercept + slope x cars over the watched site's hours."""
    j = join_hourly(spark, data_dir).where(F.col("NO2").isNotNull())
    x, y = F.col("traffic_pkw_total").cast("double"), F.col("NO2")
    ok = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0)
    return j.agg(F.count(F.lit(1)).alias("hours"),
                 F.when(ok, F.regr_intercept(y, x)).alias("intercept"),
                 F.when(ok, F.regr_slope(y, x)).alias("slope"),
                 F.when(ok, F.regr_r2(y, x)).alias("r2"))


def combined_watched_week(spark: SparkSession, data_dir: str, week_start: dt.date = REPORT_START,
                          week_end: dt.date = REPORT_END, out_dir: str | None = None) -> DataFrame:
    """Environment and dense traffic tables of one week built from raw readings, joined.

    Fails whenever either stage fails and when the join is not the week's complete grid.
    """
    run = Run(spark, "combined_watched_week", data_dir, out_dir)
    env = env_jobs.environment_hourly(spark, data_dir, week_start=week_start, week_end=week_end,
                                      out_dir=run.path("environment"))
    traffic = traffic_jobs.traffic_hourly_dense(spark, data_dir, week_start=week_start, week_end=week_end,
                                                out_dir=run.path("traffic"))
    joined = run.materialise(env.join(traffic, "datetime").select(*JOINED), "joined")
    start, end = window_bounds(week_start, week_end)
    report = check_hourly_frame(joined, start, end, rows=((week_end - week_start).days + 1) * 24)
    raise_on_failures(report, "combined_watched_week")
    write_csv_locale(joined, run.path("csv"), sort_by=["datetime"], single_file=True)
    run.report(frame_summary(joined), "frame_summary")
    run.publish()
    return joined


def latest_complete_week(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                         last_day: dt.date = PERIOD_END) -> tuple[dt.date, dt.date]:
    """First and last day of the latest whole week, counted from ``first_day``, that misses no slice file."""
    files = read_table(spark, data_dir, "env_files")
    week = F.floor(F.date_diff("slice_date", F.lit(first_day)) / 7)
    gaps = {r["week"] for r in missing_slices(slice_manifest(files, first_day, last_day), files)
            .select(week.alias("week")).distinct().collect()}
    whole = [w for w in range(((last_day - first_day).days + 1) // 7) if w not in gaps]
    if not whole:
        raise DataQualityError(f"every week from {first_day} to {last_day} misses slice files")
    start = first_day + dt.timedelta(days=7 * whole[-1])
    return start, start + dt.timedelta(days=6)


def environment_latest_complete_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly means at the watched site for the latest week whose slice files all arrived."""
    start, end = latest_complete_week(configure(spark), data_dir)
    return env_jobs.environment_hourly(spark, data_dir, week_start=start, week_end=end)


def combined_latest_complete_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined environment and traffic table for the latest week whose slice files all arrived."""
    start, end = latest_complete_week(configure(spark), data_dir)
    return combined_watched_week(spark, data_dir, week_start=start, week_end=end)


# Reference SQL (DuckDB) of the analyses, used by the tests to check the Spark jobs.
_ALL_SITES = f"a AS ({env_jobs.ENVIRONMENT_HOURLY_ALL_SITES_SQL})"
_GRID_SQL = (f"grid AS (SELECT unnest(generate_series(TIMESTAMP '{PERIOD_START.isoformat()} 00:00:00', "
             f"TIMESTAMP '{PERIOD_END.isoformat()} 23:00:00', INTERVAL 1 HOUR)) AS datetime)")

DAILY_SITE_SUMMARY_SQL = f"""WITH {_ALL_SITES}
SELECT site_id, CAST(datetime AS DATE) AS day, parameter, count(*) AS hours, avg(value) AS mean, min(value) AS min,
       max(value) AS max FROM a WHERE value IS NOT NULL GROUP BY ALL"""

TOP_NO2_HOURS_SQL = f"""WITH {_ALL_SITES},
r AS (SELECT site_id, CAST(row_number() OVER (PARTITION BY site_id ORDER BY value DESC, datetime) AS INT) AS rank,
             datetime, value FROM a WHERE parameter = 'NO2' AND value IS NOT NULL)
SELECT * FROM r WHERE rank <= 5"""

ROLLING_8H_MEAN_SQL = f"""WITH {_ALL_SITES}
SELECT site_id, parameter, datetime, CAST(count(*) OVER w AS INT) AS hours_used, avg(value) OVER w AS rolling_mean
FROM a WHERE value IS NOT NULL
WINDOW w AS (PARTITION BY site_id, parameter ORDER BY datetime RANGE BETWEEN INTERVAL 7 HOURS PRECEDING AND CURRENT ROW)"""

WEEK_OVER_WEEK_CHANGE_SQL = f"""WITH {_ALL_SITES},
w AS (SELECT site_id, parameter, CAST(date_trunc('week', datetime) AS DATE) AS week_start, avg(value) AS mean FROM a
      WHERE value IS NOT NULL AND datetime BETWEEN TIMESTAMP '{PERIOD_START.isoformat()} 00:00:00'
                                            AND TIMESTAMP '{PERIOD_END.isoformat()} 23:00:00' GROUP BY ALL)
SELECT c.site_id, c.parameter, c.week_start, c.mean, p.mean AS prev_mean, c.mean - p.mean AS change
FROM w c JOIN w p ON c.site_id = p.site_id AND c.parameter = p.parameter AND p.week_start = c.week_start - 7"""

DISTRICT_DAILY_ROLLUP_SQL = f"""WITH {_ALL_SITES},
j AS (SELECT a.parameter, a.value, s.district, CAST(a.datetime AS DATE) AS day FROM a JOIN sites s USING (site_id)
      WHERE a.value IS NOT NULL)
SELECT CASE grouping(district, day) WHEN 0 THEN 'district_day' WHEN 1 THEN 'district' ELSE 'all' END AS level,
       district, day, parameter, count(*) AS hours, avg(value) AS mean
FROM j GROUP BY GROUPING SETS ((parameter, district, day), (parameter, district), (parameter))"""

EXACT_DAILY_MEDIAN_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL}
SELECT site_id, parameter, CAST(hour AS DATE) AS day, count(*) AS readings, median(value) AS median
FROM clean WHERE NOT isnan(value) GROUP BY ALL"""

SENSOR_OUTAGE_INTERVALS_SQL = f"""WITH e AS (SELECT DISTINCT source_file, pos, device, parameter, timestamp, value FROM env_readings
           WHERE device IS NOT NULL AND parameter IN ({sql_list(ALLOWED_PARAMETERS)})),
h AS (SELECT DISTINCT device, replace(parameter, '_PT10S', '') AS parameter,
             date_trunc('hour', {iso_timestamp_sql('timestamp')}) AS hour FROM e
      WHERE {iso_timestamp_sql('timestamp')} IS NOT NULL AND {number_sql('value')} IS NOT NULL),
g AS (SELECT *, lag(hour) OVER (PARTITION BY device, parameter ORDER BY hour) AS prev FROM h)
SELECT device, parameter, prev + INTERVAL 1 HOUR AS gap_start, hour - INTERVAL 1 HOUR AS gap_end,
       CAST(date_diff('hour', prev, hour) - 1 AS BIGINT) AS hours
FROM g WHERE prev IS NOT NULL AND date_diff('hour', prev, hour) - 1 >= 6"""

_LOCATIONS_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL},
th AS ({hourly_traffic_sql("deltas", keys="locationName")})"""

RUNNING_DAILY_CAR_TOTAL_SQL = f"""{_LOCATIONS_SQL}
SELECT locationName, datetime, CAST(sum(traffic_pkw_total) OVER (PARTITION BY locationName, CAST(datetime AS DATE)
       ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total FROM th"""

DENSIFY_TRAFFIC_SQL = f"""{_LOCATIONS_SQL}, {_GRID_SQL},
lg AS (SELECT l.locationName, grid.datetime FROM (SELECT DISTINCT locationName FROM th) l, grid)
SELECT lg.locationName, lg.datetime, coalesce(th.traffic_pkw_total, 0) AS traffic_pkw_total, th.traffic_pkw_avg_speed
FROM lg LEFT JOIN th USING (locationName, datetime)"""

ZERO_TRAFFIC_STREAKS_SQL = f"""WITH d AS ({DENSIFY_TRAFFIC_SQL}),
z AS (SELECT locationName, datetime,
             epoch(datetime) / 3600 - row_number() OVER (PARTITION BY locationName ORDER BY datetime) AS grp
      FROM d WHERE traffic_pkw_total = 0)
SELECT locationName, min(datetime) AS start, max(datetime) AS "end", count(*) AS hours FROM z GROUP BY locationName, grp"""

JOIN_HOURLY_SQL = f"""WITH site AS (SELECT lat, lon FROM sites WHERE site_id = {WATCHED_SITE_ID}),
env AS (SELECT DISTINCT e.source_file, e.pos, e.parameter, e.timestamp, e.value FROM env_readings e, site s
        WHERE {SLICE_FILE_SQL.replace("source_file", "e.source_file")} AND e.parameter IN ({sql_list(ALLOWED_PARAMETERS)})
          AND e.timestamp IS NOT NULL AND e.value IS NOT NULL
          AND abs(e.lat - s.lat) <= {BOX_TOLERANCE} AND abs(e.lon - s.lon) <= {BOX_TOLERANCE}),
typed AS (SELECT source_file, replace(parameter, '_PT10S', '') AS parameter, {iso_timestamp_sql('timestamp')} AS t,
                 {number_sql('value')} AS value FROM env),
fm AS (SELECT source_file, date_trunc('hour', t) AS hour, parameter, avg(value) AS mean FROM typed
       WHERE t IS NOT NULL AND value IS NOT NULL GROUP BY ALL),
wide AS (SELECT hour AS datetime, {", ".join(f"avg(CASE WHEN parameter = '{m}' AND NOT isnan(mean) THEN mean END) AS {m}" for m in MEASURES)}
         FROM fm GROUP BY hour),
{TRAFFIC_DELTA_CTES_SQL},
watched AS (SELECT * FROM deltas WHERE locationName IN ({sql_list(WATCHED_LOCATIONS)})),
th AS ({hourly_traffic_sql("watched", rounded=False)}),
{_GRID_SQL}
SELECT grid.datetime, {", ".join(f"wide.{m}" for m in MEASURES)}, coalesce(th.traffic_pkw_total, 0) AS traffic_pkw_total,
       round_even(th.traffic_pkw_avg_speed, 6) AS traffic_pkw_avg_speed
FROM grid LEFT JOIN wide USING (datetime) LEFT JOIN th USING (datetime)"""

TRAFFIC_WEEKDAY_PROFILE_SQL = f"""WITH j AS ({JOIN_HOURLY_SQL})
SELECT CAST(isodow(datetime) AS INT) AS weekday, CAST(hour(datetime) AS INT) AS hour_of_day, count(*) AS weeks,
       avg(traffic_pkw_total) AS mean_cars, min(traffic_pkw_total) AS min_cars, max(traffic_pkw_total) AS max_cars
FROM j GROUP BY ALL"""

_MEASURES_LONG_SQL = " UNION ALL ".join(
    f"SELECT '{m}' AS parameter, CAST(traffic_pkw_total AS DOUBLE) AS x, {m} AS y FROM j WHERE {m} IS NOT NULL"
    for m in MEASURES)

TRAFFIC_POLLUTION_CORRELATION_SQL = f"""WITH j AS ({JOIN_HOURLY_SQL}), l AS ({_MEASURES_LONG_SQL})
SELECT parameter, count(*) AS hours,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS correlation
FROM l GROUP BY parameter"""

NO2_TRAFFIC_REGRESSION_SQL = f"""WITH j AS ({JOIN_HOURLY_SQL}),
l AS (SELECT CAST(traffic_pkw_total AS DOUBLE) AS x, NO2 AS y FROM j WHERE NO2 IS NOT NULL)
SELECT count(*) AS hours,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_intercept(y, x) END AS intercept,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_slope(y, x) END AS slope,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 THEN regr_r2(y, x) END AS r2
FROM l"""
