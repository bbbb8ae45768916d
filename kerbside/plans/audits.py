"""Delivery and data audits: expected files, raw text parsing, catalogs and look-alike names."""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions import counter_value, floor_hour, is_counter, is_number, iso_timestamp, number_value
from kerbside.functions.numbers import counter_sql, number_sql
from kerbside.functions.timestamps import iso_timestamp_sql
from kerbside.operators.cleaning import deal_out, drop_copies, sql_list
from kerbside.presets import ALLOWED_PARAMETERS, PERIOD_END, PERIOD_START, WATCHED_LOCATIONS
from kerbside.sources import manifest as mf
from kerbside.sources.tables import read_table


def slice_manifest(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                   last_day: dt.date = PERIOD_END) -> DataFrame:
    """Every environment slice file that should exist: gateway x day x slice."""
    return mf.slice_manifest(read_table(spark, data_dir, "env_files"), first_day, last_day).select(
        "gateway", "slice_date", "slice", "file_name")


def missing_slices(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                   last_day: dt.date = PERIOD_END) -> DataFrame:
    """Expected slice files of the period that never arrived, all of them."""
    files = read_table(spark, data_dir, "env_files")
    return mf.missing_slices(mf.slice_manifest(files, first_day, last_day), files)


def unexpected_files(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                     last_day: dt.date = PERIOD_END) -> DataFrame:
    """Delivered files no job reads (retries, temporary files, other slices or dates)."""
    files = read_table(spark, data_dir, "env_files")
    return mf.unexpected_files(mf.slice_manifest(files, first_day, last_day), files)


def delivery_latency(spark: SparkSession, data_dir: str, first_day: dt.date = PERIOD_START,
                     last_day: dt.date = PERIOD_END) -> DataFrame:
    """Minutes between each expected file's slice end and its receipt."""
    files = read_table(spark, data_dir, "env_files")
    return mf.delivery_latency(mf.slice_manifest(files, first_day, last_day), files)


def late_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per slice file: readings before its slice and at or after its end."""
    landed = read_table(spark, data_dir, "env_readings")
    env = (landed.where(F.col("source_file").rlike(mf.SLICE_FILE_PATTERN))
           .select("source_file", "pos", "timestamp").transform(drop_copies, landed=landed))
    named = env.select("source_file", iso_timestamp("timestamp").alias("t"), *mf.parse_slice_name("source_file"))
    start, end = mf.slice_bounds(F.col("name_date"), F.col("name_slice"))
    return (
        named.where(F.col("t").isNotNull())
        .groupBy(F.col("source_file").alias("file_name"))
        .agg(F.count(F.lit(1)).alias("readings"),
             F.count_if(F.col("t") < start).alias("before_slice"),
             F.count_if(F.col("t") >= end).alias("after_slice"))
    )


def parse_iso_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct timestamp text of both reading tables, parsed, with its hour."""
    env = read_table(spark, data_dir, "env_readings").select(F.col("timestamp").alias("raw"))
    traffic = read_table(spark, data_dir, "traffic_readings").select(F.col("timestamp").alias("raw"))
    raw = env.union(traffic).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", iso_timestamp("raw").alias("parsed")).withColumn("hour", floor_hour("parsed"))


def coerce_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct value and speed text as a number (NaN kept apart from non-numbers)."""
    env = read_table(spark, data_dir, "env_readings").select(F.col("value").alias("raw"))
    traffic = read_table(spark, data_dir, "traffic_readings").select(F.col("avgSpeed").alias("raw"))
    raw = env.union(traffic).where(F.col("raw").isNotNull()).distinct()
    return raw.select("raw", number_value("raw").alias("number"), is_number("raw").alias("is_number"))


def coerce_counter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct counter text as a truncated integer, or null when invalid."""
    raw = (read_table(spark, data_dir, "traffic_readings").select(F.col("counter").alias("raw"))
           .where(F.col("raw").isNotNull()).distinct())
    return raw.select("raw", counter_value("raw").alias("counter")).withColumn(
        "valid", is_counter("raw") & F.col("counter").isNotNull())


def parameter_catalog(spark: SparkSession, data_dir: str, allowed=ALLOWED_PARAMETERS) -> DataFrame:
    """Every parameter text (null included) with its reading count and whether it is allowed."""
    env = read_table(spark, data_dir, "env_readings").select("source_file", "pos", "parameter")
    return (
        env.transform(drop_copies, landed=env).groupBy("parameter").agg(F.count(F.lit(1)).alias("readings"))
        .withColumn("allowed", F.coalesce(F.col("parameter").isin(list(allowed)), F.lit(False)))
    )


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same device, parameter and timestamp text at two or more file positions.

    Readings are shuffled once, by these three. Most occur once and go before anything is counted;
    landed copies of a reading are equal in all columns, so they meet in the same task.
    """
    reading = ["device", "parameter", "timestamp"]
    landed = read_table(spark, data_dir, "env_readings")
    env = (landed.where(F.col("device").isNotNull() & F.col("parameter").isNotNull() & F.col("timestamp").isNotNull())
           .select("source_file", "pos", *reading, "value").transform(deal_out, reading, landed))
    repeated = (env.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*reading)))
                .where(F.col("_rows") >= 2).drop("_rows").distinct())
    return (
        repeated.groupBy(*reading).agg(
            F.count(F.lit(1)).alias("copies"), F.count_distinct("source_file").alias("files"),
            F.count_distinct("value").alias("values"))
        .where(F.col("copies") >= 2)
    )


def fold_text(text: str | None) -> str | None:
    """NFC, trimmed, case-folded form under which look-alike names compare equal."""
    if text is None:
        return None
    return unicodedata.normalize("NFC", text).strip().casefold()


def _fold_udf():
    # Built inside a function so the worker receives it by value, not as a package import.
    @F.pandas_udf("string")
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        return names.map(lambda t: None if t is None else ud.normalize("NFC", t).strip().casefold())

    return fold


def location_name_variants(spark: SparkSession, data_dir: str, watched=WATCHED_LOCATIONS) -> DataFrame:
    """Location names equal to a watched junction only after normalising, with row counts.

    Rows are counted per name first, so the Python fold runs once per distinct name.
    """
    landed = read_table(spark, data_dir, "traffic_readings")
    names = (landed.where(F.col("locationName").isNotNull())
             .select("source_file", "pos", "locationName").transform(drop_copies, landed=landed)
             .groupBy("locationName").agg(F.count(F.lit(1)).alias("rows")))
    targets = [fold_text(w) for w in watched]
    return (names.where(_fold_udf()(F.col("locationName")).isin(targets))
            .withColumn("exact", F.col("locationName").isin(list(watched))))


# Reference SQL (DuckDB) of the audit queries, used by the tests to check the Spark jobs.
SLICE_PATTERN_SQL = mf.SLICE_FILE_PATTERN.removeprefix("^").removesuffix(r"\z")
_MANIFEST_SQL = f"""SELECT g.gateway, CAST(t.d AS DATE) AS slice_date, s.slice,
       g.gateway || '/sensordata_environment_' || strftime(t.d, '%Y-%m-%d') || '_' || s.slice || '.json' AS file_name
FROM (SELECT DISTINCT gateway FROM env_files) g,
     generate_series(DATE '{PERIOD_START.isoformat()}', DATE '{PERIOD_END.isoformat()}', INTERVAL 1 DAY) t(d),
     (VALUES ('00-08'), ('08-16'), ('16-00')) s(slice)"""

PARSE_ISO_TIMESTAMP_SQL = f"""WITH r AS (SELECT timestamp AS raw FROM env_readings WHERE timestamp IS NOT NULL
           UNION SELECT timestamp FROM traffic_readings WHERE timestamp IS NOT NULL),
p AS (SELECT raw, {iso_timestamp_sql('raw')} AS parsed FROM r)
SELECT raw, parsed, date_trunc('hour', parsed) AS hour FROM p"""

COERCE_VALUE_SQL = f"""WITH r AS (SELECT value AS raw FROM env_readings WHERE value IS NOT NULL
           UNION SELECT avgSpeed FROM traffic_readings WHERE avgSpeed IS NOT NULL),
p AS (SELECT raw, {number_sql('raw')} AS number FROM r)
SELECT raw, number, number IS NOT NULL AS is_number FROM p"""

COERCE_COUNTER_SQL = f"""WITH r AS (SELECT DISTINCT counter AS raw FROM traffic_readings WHERE counter IS NOT NULL),
p AS (SELECT raw, {counter_sql('raw')} AS counter FROM r)
SELECT raw, counter, counter IS NOT NULL AS valid FROM p"""

PARAMETER_CATALOG_SQL = f"""SELECT parameter, count(*) AS readings,
       coalesce(parameter IN ({sql_list(ALLOWED_PARAMETERS)}), false) AS allowed
FROM (SELECT DISTINCT source_file, pos, parameter FROM env_readings) GROUP BY parameter"""

SLICE_MANIFEST_SQL = _MANIFEST_SQL

MISSING_SLICES_SQL = f"""SELECT * FROM ({_MANIFEST_SQL}) m WHERE file_name NOT IN (SELECT file_name FROM env_files)"""

UNEXPECTED_FILES_SQL = f"""SELECT file_name, gateway, size_bytes, received_at FROM env_files
WHERE file_name NOT IN (SELECT file_name FROM ({_MANIFEST_SQL}))"""

DELIVERY_LATENCY_SQL = f"""WITH m AS ({_MANIFEST_SQL}),
d AS (SELECT m.file_name, m.gateway, CAST(m.slice_date AS TIMESTAMP) + to_hours(CASE m.slice WHEN '00-08' THEN 8
             WHEN '08-16' THEN 16 ELSE 24 END) AS slice_end, f.received_at
      FROM m JOIN env_files f USING (file_name))
SELECT file_name, gateway, slice_end, received_at,
       CAST(floor(date_diff('microsecond', slice_end, received_at) / 60000000.0) AS BIGINT) AS delay_minutes FROM d"""

LATE_DELIVERIES_SQL = f"""WITH r AS (SELECT DISTINCT source_file, pos, timestamp FROM env_readings
           WHERE regexp_full_match(source_file, '{SLICE_PATTERN_SQL}')),
p AS (SELECT source_file, {iso_timestamp_sql('timestamp')} AS t,
             CAST(regexp_extract(source_file, '{SLICE_PATTERN_SQL}', 2) AS TIMESTAMP) AS d,
             regexp_extract(source_file, '{SLICE_PATTERN_SQL}', 3) AS s FROM r)
SELECT source_file AS file_name, count(*) AS readings,
       count_if(t < d + to_hours(CASE s WHEN '00-08' THEN 0 WHEN '08-16' THEN 8 ELSE 16 END)) AS before_slice,
       count_if(t >= d + to_hours(CASE s WHEN '00-08' THEN 8 WHEN '08-16' THEN 16 ELSE 24 END)) AS after_slice
FROM p WHERE t IS NOT NULL GROUP BY source_file"""

DUPLICATE_READINGS_SQL = """SELECT device, parameter, timestamp, count(*) AS copies, count(DISTINCT source_file) AS files,
       count(DISTINCT value) AS "values"
FROM (SELECT DISTINCT source_file, pos, device, parameter, timestamp, value FROM env_readings
      WHERE device IS NOT NULL AND parameter IS NOT NULL AND timestamp IS NOT NULL)
GROUP BY device, parameter, timestamp HAVING count(*) >= 2"""
