"""Environment jobs: hourly air-quality means per site from slice files of readings.

An hour's value is a mean of means: first per slice file, then a plain mean over the files
that saw the hour (a NaN file mean is skipped). A plain average over all readings would
weigh a late slice differently, so both levels are kept.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.errors import DataQualityError
from kerbside.functions.numbers import number_sql
from kerbside.functions.timestamps import iso_timestamp_sql
from kerbside.functions import floor_hour, is_number, iso_timestamp, number_value
from kerbside.operators.cleaning import (
    ENVIRONMENT_CLEAN_CTES_SQL, SLICE_FILE_SQL, clean_environment, drop_copies, sql_list, environment_candidates, quarantine_environment,
    strip_suffix,
)
from kerbside.operators.geo import assign_sites, in_box, site_box_bounds, with_site_ids
from kerbside.operators.grid import densify, entity_grid, hour_grid, window_bounds
from kerbside.operators.joins import bounded_broadcast
from kerbside.operators.hourly import file_hour_means, merge_file_means, wide_from_file_means
from kerbside.operators.columns import conform_columns
from kerbside.operators.quality import check_hourly_frame, check_loaded, frame_summary, null_profile, raise_on_failures
from kerbside.plans.common import Run, fail_if_any
from kerbside.presets import (
    ALLOWED_PARAMETERS, BOX_TOLERANCE, MEASURES, PERIOD_END, PERIOD_START, REPORT_END, REPORT_START, SLICES, WATCHED_SITE_ID,
)
from kerbside.sources.csv_locale import write_csv_locale
from kerbside.sources.manifest import SLICE_FILE_PATTERN, missing_slices, slice_manifest
from kerbside.sources.tables import read_table

HOURLY_COLUMNS = ("datetime", *MEASURES)
HOURLY_TYPES = {"datetime": "timestamp_ntz", **{m: "double" for m in MEASURES}}


def _candidates(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE,
                slice_files_only: bool = False, parameters=ALLOWED_PARAMETERS) -> DataFrame:
    env = read_table(spark, data_dir, "env_readings")
    if slice_files_only:
        env = env.where(F.col("source_file").rlike(SLICE_FILE_PATTERN))
    return environment_candidates(env, read_table(spark, data_dir, "sites"), parameters, tolerance)


def filter_geo_box(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """(source_file, pos, site_id) for every reading inside a site's square box."""
    env = read_table(spark, data_dir, "env_readings").select("source_file", "pos", "lat", "lon")
    hits = assign_sites(env, read_table(spark, data_dir, "sites"), tolerance)
    return hits.select("source_file", "pos", "site_id").distinct()


def clean_environment_readings(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Typed, site-assigned readings every hourly job uses."""
    return clean_environment(_candidates(spark, data_dir, tolerance))


def reading_quarantine(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Candidate readings rejected for an invalid timestamp or a value that is not a number."""
    return quarantine_environment(_candidates(spark, data_dir, tolerance))


def hourly_mean_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and count per (site, slice file, hour, parameter): the first averaging level."""
    fm = file_hour_means(clean_environment_readings(spark, data_dir))
    return fm.select("site_id", "source_file", "hour", "parameter", "mean", "readings")


def all_sites_hourly(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE,
                     parameters=ALLOWED_PARAMETERS) -> DataFrame:
    """Long hourly table of every site from all slice files: (site_id, datetime, parameter, value)."""
    return merge_file_means(all_sites_file_means(spark, data_dir, tolerance, parameters)).select(
        "site_id", "datetime", "parameter", "value")


def environment_hourly_all_sites(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END,
                                 tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Hourly means of every site over all delivered slice files, bad rows set aside.

    Writes ``quarantine`` (kept readings with invalid timestamps), ``reports/missing_slices``
    (expected files of the period never delivered, per gateway) and the hourly table
    partitioned by day.
    """
    run = Run(spark, "environment_hourly_all_sites", data_dir, out_dir)
    # Row filters commute with the site join and the copy removal, so the set-aside readings are
    # found by filtering invalid timestamps first: a scan and a small join, not a second pass
    # over every candidate.
    env = run.table("env_readings").where(F.col("source_file").rlike(SLICE_FILE_PATTERN))
    invalid = env.where(F.col("timestamp").isNotNull() & iso_timestamp("timestamp").isNull())
    quarantine = environment_candidates(invalid, run.table("sites"), tolerance=tolerance)
    run.materialise(quarantine.select("source_file", "pos", "timestamp").distinct(), "quarantine")
    files = run.table("env_files")
    run.report(missing_slices(slice_manifest(files, first_day, last_day), files), "missing_slices")
    hourly = merge_file_means(all_sites_file_means(run.spark, data_dir, tolerance))
    out = run.materialise(hourly.withColumn("day", F.to_date("datetime")), "hourly", partition_by=["day"])
    run.publish()
    return out.select("site_id", "datetime", "parameter", "value")


def all_sites_file_means(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE,
                          parameters=ALLOWED_PARAMETERS) -> DataFrame:
    return file_hour_means(clean_environment(_candidates(spark, data_dir, tolerance, True, parameters)))


def pivot_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide hourly table: one row per (site, hour), one column per measure.

    Equal to pivoting the long all-site table; the cross-file mean and the pivot run as one
    aggregation over the per-file means.
    """
    return wide_from_file_means(all_sites_file_means(spark, data_dir)).select("site_id", *HOURLY_COLUMNS)


def densify_environment(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                        last_day: dt.date = PERIOD_END) -> DataFrame:
    """Every site of ``sites`` on the complete hour grid of the period, gaps null."""
    grid = entity_grid(read_table(spark, data_dir, "sites").select("site_id"), first_day, last_day)
    wide = wide_from_file_means(all_sites_file_means(spark, data_dir))
    return densify(wide, grid, keys=("site_id", "datetime")).select("site_id", *HOURLY_COLUMNS)


def split_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours fed by several slice files: mean of file means beside the pooled mean."""
    fm = file_hour_means(clean_environment_readings(spark, data_dir))
    ok = ~F.isnan("mean")
    return (
        fm.groupBy("site_id", "hour", "parameter").agg(
            F.count(F.lit(1)).alias("files"),
            F.avg(F.when(ok, F.col("mean"))).alias("value"),
            F.try_divide(F.sum(F.when(ok, F.col("mean") * F.col("readings"))),
                         F.sum(F.when(ok, F.col("readings")))).alias("pooled_mean"))
        .where(F.col("files") >= 2)
    )


def site_centre(spark: SparkSession, data_dir: str, site_id: int) -> tuple[float, float]:
    row = read_table(spark, data_dir, "sites").where(F.col("site_id") == site_id).select("lat", "lon").first()
    if row is None:
        raise DataQualityError(f"site {site_id} is not in sites")
    return row["lat"], row["lon"]


def site_readings(env_readings: DataFrame, lat: float, lon: float, tolerance: float = BOX_TOLERANCE,
                  parameters=ALLOWED_PARAMETERS) -> DataFrame:
    """Readings one site keeps before typing: allow-listed, in its box, timestamp and value present;
    one per (source_file, pos), with ``datetime`` and ``number`` parsed."""
    return (
        env_readings
        .where(site_box_bounds(lat, lon, tolerance)
               & in_box(F.col("lat"), F.col("lon"), F.lit(lat), F.lit(lon), tolerance)
               & F.col("parameter").isin(list(parameters))
               & F.col("timestamp").isNotNull() & F.col("value").isNotNull())
        .select("source_file", "pos", "parameter", "timestamp", "value")
        .transform(drop_copies)
        .withColumn("datetime", iso_timestamp("timestamp"))
        .withColumn("number", number_value("value"))
        .withColumn("is_number", is_number("value"))
    )


def typed_site_readings(kept: DataFrame) -> DataFrame:
    return kept.where(F.col("datetime").isNotNull() & F.col("is_number")).select(
        "source_file", "pos", strip_suffix(F.col("parameter")).alias("parameter"),
        floor_hour("datetime").alias("hour"), F.col("number").alias("value"))


def slice_coverage(spark: SparkSession, data_dir: str, site_id: int = WATCHED_SITE_ID,
                   first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END) -> DataFrame:
    """Hours each delivered slice file of the period contributes to one site's table (0 included)."""
    files = read_table(spark, data_dir, "env_files")
    delivered = slice_manifest(files, first_day, last_day).join(files.select("file_name"), "file_name", "left_semi")
    lat, lon = site_centre(spark, data_dir, site_id)
    clean = typed_site_readings(site_readings(read_table(spark, data_dir, "env_readings"), lat, lon))
    hours = clean.groupBy(F.col("source_file").alias("file_name")).agg(F.count_distinct("hour").alias("hours"))
    return (delivered.select("file_name").join(hours, "file_name", "left")
            .select("file_name", F.coalesce(F.col("hours"), F.lit(0)).cast("bigint").alias("hours")))


def environment_hourly(spark: SparkSession, data_dir: str, site_id: int = WATCHED_SITE_ID,
                       week_start: dt.date = REPORT_START, week_end: dt.date = REPORT_END, slices=SLICES,
                       tolerance: float = BOX_TOLERANCE, parameters=ALLOWED_PARAMETERS,
                       out_dir: str | None = None) -> DataFrame:
    """One week of hourly means at one site from that week's slice files (168 rows).

    Fails naming every expected slice file that is missing, on an invalid timestamp of a kept
    reading, when no reading is kept and on a broken hour grid. Writes the semicolon CSV and
    reports null counts, a summary and the hours each slice file contributed; these outputs
    replace those of an earlier run.
    """
    run = Run(spark, "environment_hourly", data_dir, out_dir)
    files = run.table("env_files")
    manifest = slice_manifest(files, week_start, week_end, slices)
    missing = [r["file_name"] for r in missing_slices(manifest, files).orderBy("file_name").collect()]
    if missing:
        raise DataQualityError(f"{len(missing)} expected slice files are missing: {', '.join(missing)}", missing)
    lat, lon = site_centre(run.spark, data_dir, site_id)
    of_week = bounded_broadcast(manifest.select(F.col("file_name").alias("source_file")))
    env = run.table("env_readings").join(of_week, "source_file", "left_semi")
    kept = run.materialise(site_readings(env, lat, lon, tolerance, parameters), "kept")
    fail_if_any(kept.where(F.col("datetime").isNull()), "invalid timestamp on kept readings", "timestamp")
    clean = typed_site_readings(kept)
    loaded = check_loaded(clean, ["source_file", "parameter", "hour", "value"])
    if not all(r["ok"] for r in loaded.collect()):
        raise DataQualityError(f"no reading kept for site {site_id} in {week_start}..{week_end}")
    wide = wide_from_file_means(file_hour_means(clean, keys=()), keys=())
    dense = densify(wide, hour_grid(run.spark, week_start, week_end))
    dense = run.materialise(conform_columns(dense, HOURLY_TYPES), "hourly")
    start, end = window_bounds(week_start, week_end)
    raise_on_failures(check_hourly_frame(dense, start, end, rows=((week_end - week_start).days + 1) * 24),
                      "environment_hourly")
    write_csv_locale(dense, run.path("csv"), sort_by=["datetime"], single_file=True)
    run.report(null_profile(dense, MEASURES), "null_profile")
    run.report(frame_summary(dense), "frame_summary")
    hours = clean.groupBy(F.col("source_file").alias("file_name")).agg(F.count_distinct("hour").alias("hours"))
    run.report(manifest.select("file_name").join(hours, "file_name", "left").fillna(0, ["hours"]), "slice_coverage")
    run.publish()
    return dense


def device_site_assignment(spark: SparkSession, data_dir: str, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Per device: readings, located readings, readings in any site box, and the sites hit."""
    landed = read_table(spark, data_dir, "env_readings")
    readings = (landed.where(F.col("device").isNotNull())
                .select("source_file", "pos", "device", "lat", "lon").transform(drop_copies, landed=landed))
    return with_site_ids(readings, read_table(spark, data_dir, "sites"), tolerance).groupBy("device").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("located"),
        F.count_if(F.size("site_ids") > 0).alias("in_box"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("site_ids")))).alias("sites"))


# Reference SQL (DuckDB) of the environment queries, used by the tests to check the Spark jobs.
_FILE_MEANS_SQL = """fm AS (SELECT site_id, source_file, hour, parameter, avg(value) AS mean, count(*) AS readings
        FROM clean GROUP BY site_id, source_file, hour, parameter)"""
_SITE_BOX = f"abs(e.lat - s.lat) <= {BOX_TOLERANCE} AND abs(e.lon - s.lon) <= {BOX_TOLERANCE}"

FILTER_GEO_BOX_SQL = f"""SELECT DISTINCT e.source_file, e.pos, s.site_id FROM env_readings e JOIN sites s ON {_SITE_BOX}"""

CLEAN_ENVIRONMENT_READINGS_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL}
SELECT source_file, pos, site_id, device, parameter, datetime, hour, value FROM clean"""

READING_QUARANTINE_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL}
SELECT source_file, pos, site_id, timestamp, value,
       CASE WHEN datetime IS NULL THEN 'invalid_timestamp' ELSE 'not_a_number' END AS reason
FROM cand WHERE datetime IS NULL OR number IS NULL"""

HOURLY_MEAN_PER_FILE_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL}, {_FILE_MEANS_SQL}
SELECT site_id, source_file, hour, parameter, mean, readings FROM fm"""

ENVIRONMENT_HOURLY_ALL_SITES_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL.replace(
    "FROM env_readings", f"FROM (SELECT * FROM env_readings WHERE {SLICE_FILE_SQL})", 1)}, {_FILE_MEANS_SQL}
SELECT site_id, hour AS datetime, parameter, avg(CASE WHEN NOT isnan(mean) THEN mean END) AS value
FROM fm GROUP BY site_id, hour, parameter"""

PIVOT_PARAMETERS_SQL = f"""WITH a AS ({ENVIRONMENT_HOURLY_ALL_SITES_SQL})
SELECT site_id, datetime, {", ".join(f"max(CASE WHEN parameter = '{m}' THEN value END) AS {m}" for m in MEASURES)}
FROM a GROUP BY site_id, datetime"""

DENSIFY_ENVIRONMENT_SQL = f"""WITH p AS ({PIVOT_PARAMETERS_SQL}),
grid AS (SELECT unnest(generate_series(TIMESTAMP '{PERIOD_START.isoformat()} 00:00:00',
                                       TIMESTAMP '{PERIOD_END.isoformat()} 23:00:00', INTERVAL 1 HOUR)) AS datetime),
sg AS (SELECT s.site_id, grid.datetime FROM sites s, grid)
SELECT sg.site_id, sg.datetime, {", ".join(f"p.{m}" for m in MEASURES)} FROM sg LEFT JOIN p USING (site_id, datetime)"""

SPLIT_HOURS_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL}, {_FILE_MEANS_SQL}
SELECT site_id, hour, parameter, count(*) AS files, avg(CASE WHEN NOT isnan(mean) THEN mean END) AS value,
       sum(CASE WHEN NOT isnan(mean) THEN mean * readings END) / sum(CASE WHEN NOT isnan(mean) THEN readings END)
         AS pooled_mean
FROM fm GROUP BY site_id, hour, parameter HAVING count(*) >= 2"""

DEVICE_SITE_ASSIGNMENT_SQL = f"""WITH r AS (SELECT DISTINCT source_file, pos, device, lat, lon FROM env_readings WHERE device IS NOT NULL),
hits AS (SELECT e.source_file, e.pos, e.device, s.site_id FROM r e JOIN sites s ON {_SITE_BOX}),
c AS (SELECT device, count(*) AS readings, count_if(lat IS NOT NULL AND lon IS NOT NULL) AS located FROM r GROUP BY device),
b AS (SELECT device, count(DISTINCT (source_file, pos)) AS in_box, list_sort(list(DISTINCT site_id)) AS sites
      FROM hits GROUP BY device)
SELECT c.device, readings, located, coalesce(in_box, 0) AS in_box, coalesce(sites, []::BIGINT[]) AS sites
FROM c LEFT JOIN b USING (device)"""


def hourly_reading_completeness(spark: SparkSession, data_dir: str, expected_per_hour: int = 360) -> DataFrame:
    """Share of the expected ten-second readings behind each site's hourly value.

    Per (site, hour, parameter) of the clean readings from all slice files: readings counts the
    distinct kept readings (NaN included), files the slice files they came from, and devices the
    devices that reported the parameter at the site on that day. Each of these owes
    ``expected_per_hour`` readings (360 for a 10-second interval), so completeness = readings /
    (devices * expected_per_hour) shows an hour in which one of several devices was silent.
    """
    clean = clean_environment(_candidates(spark, data_dir, slice_files_only=True))
    same_day = Window.partitionBy("site_id", "parameter", F.to_date("datetime"))
    return (clean.groupBy("site_id", F.col("hour").alias("datetime"), "parameter")
            .agg(F.count(F.lit(1)).alias("readings"), F.size(F.collect_set("source_file")).cast("bigint").alias("files"),
                 F.collect_set("device").alias("_devices"))
            .withColumn("devices", F.greatest(F.lit(1), F.size(F.array_distinct(F.flatten(
                F.collect_list("_devices").over(same_day))))).cast("bigint"))
            .withColumn("completeness", F.col("readings") / (F.col("devices") * F.lit(float(expected_per_hour))))
            .drop("_devices"))


HOURLY_READING_COMPLETENESS_SQL = f"""WITH {ENVIRONMENT_CLEAN_CTES_SQL.replace(
    "FROM env_readings", f"FROM (SELECT * FROM env_readings WHERE {SLICE_FILE_SQL})", 1)}
, d AS (SELECT site_id, parameter, CAST(hour AS DATE) AS day, greatest(1, count(DISTINCT device)) AS devices
      FROM clean GROUP BY ALL),
h AS (SELECT site_id, hour AS datetime, parameter, count(*) AS readings, count(DISTINCT source_file) AS files
      FROM clean GROUP BY site_id, hour, parameter)
SELECT h.*, d.devices, h.readings / (360.0 * d.devices) AS completeness
FROM h JOIN d ON h.site_id = d.site_id AND h.parameter = d.parameter AND CAST(h.datetime AS DATE) = d.day"""

SLICE_COVERAGE_SQL = f"""WITH site AS (SELECT lat, lon FROM sites WHERE site_id = {WATCHED_SITE_ID}),
m AS (SELECT g.gateway || '/sensordata_environment_' || strftime(t.d, '%Y-%m-%d') || '_' || s.slice || '.json' AS file_name
      FROM (SELECT DISTINCT gateway FROM env_files) g,
           generate_series(DATE '{PERIOD_START.isoformat()}', DATE '{PERIOD_END.isoformat()}', INTERVAL 1 DAY) t(d),
           (VALUES ('00-08'), ('08-16'), ('16-00')) s(slice)),
delivered AS (SELECT file_name FROM m WHERE file_name IN (SELECT file_name FROM env_files)),
k AS (SELECT DISTINCT e.source_file, e.pos, e.timestamp, e.value FROM env_readings e, site s
      WHERE e.parameter IN ({sql_list(ALLOWED_PARAMETERS)}) AND e.timestamp IS NOT NULL AND e.value IS NOT NULL
        AND abs(e.lat - s.lat) <= {BOX_TOLERANCE} AND abs(e.lon - s.lon) <= {BOX_TOLERANCE}),
h AS (SELECT source_file, count(DISTINCT date_trunc('hour', {iso_timestamp_sql('timestamp')})) AS hours FROM k
      WHERE {iso_timestamp_sql('timestamp')} IS NOT NULL AND {number_sql('value')} IS NOT NULL GROUP BY source_file)
SELECT d.file_name, CAST(coalesce(h.hours, 0) AS BIGINT) AS hours FROM delivered d LEFT JOIN h ON h.source_file = d.file_name"""
