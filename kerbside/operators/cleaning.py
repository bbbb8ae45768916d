"""Typed, de-duplicated readings: the common input of every hourly job.

Landed rows that repeat a (source_file, pos) are copies of one reading (the landing replays
whole rows). ``drop_copies`` keeps one row per key. Row filters and the projection run before
it, so only kept columns of kept rows are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions import counter_value, floor_hour, is_counter, iso_timestamp, number_value
from kerbside.functions.numbers import is_number
from kerbside.operators.geo import assign_sites
from kerbside.presets import ALLOWED_PARAMETERS, BOX_TOLERANCE, PARAMETER_SUFFIX, VEHICLE_TYPE

# START and END dates in a weekly traffic file name.
TRAFFIC_FILE_PATTERN = r"sensordata_traffic_([0-9]{4}-[0-9]{2}-[0-9]{2})_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"
# Files that carry no parsable START date sort before all others.
NO_DATE = "0001-01-01"
# Landed rows per task where a task has to hold them, about.
TASK_ROWS = 500_000


def deal_out(df: DataFrame, keys, landed: DataFrame | None = None) -> DataFrame:
    """Hash-partition on ``keys``, a large table (``landed``) by its number of rows.

    A task holds its rows in memory, and shuffled readings compress so well that partitions sized by
    bytes hold millions. Parquet knows the number of rows without reading them.
    """
    tasks = 0 if landed is None else math.ceil(landed.count() / TASK_ROWS)
    large = tasks > df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(tasks, *keys) if large else df.repartition(*keys)


def drop_copies(df: DataFrame, keys=("source_file", "pos"), landed: DataFrame | None = None) -> DataFrame:
    """One row per ``keys``: hash-partition on the keys, then de-duplicate inside partitions.

    Copies are rare, so combining them before the shuffle saves little and would run in the
    scan tasks; partitioning first moves all de-duplication work behind one exchange, and the
    array position spreads even a very large file evenly over the partitions. ``landed`` is the
    table that the rows come from, for ``deal_out``.
    """
    keys = list(keys)
    return deal_out(df, keys, landed).dropDuplicates(keys)


def strip_suffix(parameter, suffix: str = PARAMETER_SUFFIX):
    """'NO2_PT10S' -> 'NO2'."""
    return F.replace(parameter, F.lit(suffix), F.lit(""))


def environment_candidates(env_readings: DataFrame, sites: DataFrame,
                           parameters=ALLOWED_PARAMETERS, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Readings with an allow-listed parameter, inside a site box and with timestamp and value.

    One row per (source_file, pos, site_id), with the parsed time (``datetime``, null when the
    text is invalid) and the number (``number``, null when the value is not one).
    """
    kept = (
        env_readings
        .where(F.col("parameter").isin(list(parameters))
               & F.col("timestamp").isNotNull() & F.col("value").isNotNull())
        .select("source_file", "pos", "device", "lat", "lon", "parameter", "timestamp", "value")
    )
    return (
        assign_sites(kept, sites, tolerance)
        .select("source_file", "pos", "site_id", "device", "parameter", "timestamp", "value")
        .transform(lambda df: drop_copies(df, ("source_file", "pos", "site_id"), env_readings))
        .withColumn("datetime", iso_timestamp("timestamp"))
        .withColumn("number", number_value("value"))
        .withColumn("is_number", is_number("value"))
    )


def clean_environment(candidates: DataFrame) -> DataFrame:
    """Kept readings: valid time and a numeric value (NaN kept), parameter without its suffix."""
    return (
        candidates.where(F.col("datetime").isNotNull() & F.col("is_number"))
        .select("source_file", "pos", "site_id", "device",
                strip_suffix(F.col("parameter")).alias("parameter"),
                "datetime", floor_hour("datetime").alias("hour"),
                F.col("number").alias("value"))
    )


def quarantine_environment(candidates: DataFrame) -> DataFrame:
    """Candidates rejected for an invalid timestamp, else for a value that is not a number."""
    reason = (F.when(F.col("datetime").isNull(), F.lit("invalid_timestamp"))
              .when(~F.col("is_number"), F.lit("not_a_number")))
    return (
        candidates.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .select("source_file", "pos", "site_id", "timestamp", "value", "reason")
    )


def traffic_file_start(source_file):
    """START date of a weekly traffic file name; files without one sort first."""
    start = F.regexp_extract(source_file, TRAFFIC_FILE_PATTERN, 1)
    return F.coalesce(F.try_to_date(F.when(start != "", start), "yyyy-MM-dd"),
                      F.lit(NO_DATE).cast("date"))


def counted_traffic(traffic_readings: DataFrame, vehicle_type: str = VEHICLE_TYPE,
                    locations=None, drop_landed_copies: bool = True) -> DataFrame:
    """Rows that may touch a counter state before the counter is checked: vehicle class and
    complete key fields (and, when given, one of ``locations``), one per (source_file, pos).

    Hourly sums do not need the copies removed (see ``kerbside.operators.counters``), so
    ``drop_landed_copies=False`` saves that shuffle where only hourly totals are wanted.
    """
    cond = (
        (F.col("type") == F.lit(vehicle_type)) & F.col("locationName").isNotNull()
        & F.col("zoneId").isNotNull() & F.col("timestamp").isNotNull() & F.col("counter").isNotNull()
    )
    if locations is not None:
        cond = cond & F.col("locationName").isin(list(locations))
    return (
        traffic_readings.where(cond)
        .select("source_file", "pos", "locationName", "zoneId", "timestamp", "counter", "avgSpeed")
        .transform(lambda df: drop_copies(df, landed=traffic_readings) if drop_landed_copies else df)
    )


def clean_traffic(counted: DataFrame) -> DataFrame:
    """Counted rows with a valid counter, typed: counter truncated, time (null if invalid), speed.

    ``file_start`` (START date of the file name) leads the delivery order used for counter state.
    """
    return (
        counted.where(is_counter("counter"))
        .select("source_file", "pos", "locationName", "zoneId",
                counter_value("counter").alias("counter"),
                iso_timestamp("timestamp").alias("datetime"),
                number_value("avgSpeed").alias("speed"),
                "timestamp", "avgSpeed",
                traffic_file_start(F.col("source_file")).alias("file_start"))
        .where(F.col("counter").isNotNull())
    )


def sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def _sql_fragments():
    from kerbside.functions.numbers import counter_sql, number_sql
    from kerbside.functions.timestamps import iso_timestamp_sql
    return iso_timestamp_sql, number_sql, counter_sql


_iso, _num, _cnt = _sql_fragments()
SLICE_FILE_SQL = r"regexp_full_match(source_file, '[^/]+/sensordata_environment_[0-9]{4}-[0-9]{2}-[0-9]{2}_(00-08|08-16|16-00)\.json')"

# Reference SQL (DuckDB) for the typed candidate and clean environment readings: CTEs ``cand``
# (one row per reading and site box, with parsed time and number) and ``clean``.
ENVIRONMENT_CLEAN_CTES_SQL = f"""
env AS (SELECT DISTINCT source_file, pos, device, lat, lon, parameter, timestamp, value FROM env_readings
        WHERE parameter IN ({sql_list(ALLOWED_PARAMETERS)}) AND timestamp IS NOT NULL AND value IS NOT NULL),
cand AS (SELECT e.source_file, e.pos, s.site_id, e.device, e.parameter, e.timestamp, e.value,
                {_iso('e.timestamp')} AS datetime, {_num('e.value')} AS number
         FROM env e JOIN sites s ON abs(e.lat - s.lat) <= {BOX_TOLERANCE} AND abs(e.lon - s.lon) <= {BOX_TOLERANCE}),
clean AS (SELECT source_file, pos, site_id, device, replace(parameter, '{PARAMETER_SUFFIX}', '') AS parameter,
                 datetime, date_trunc('hour', datetime) AS hour, number AS value
          FROM cand WHERE datetime IS NOT NULL AND number IS NOT NULL)"""

# Reference SQL (DuckDB): ``clean_traffic`` (typed car rows with their file START date) and
# ``deltas`` (previous counter and increment per location and zone in delivery order).
TRAFFIC_DELTA_CTES_SQL = f"""
trows AS (SELECT DISTINCT source_file, pos, locationName, zoneId, timestamp, counter, avgSpeed FROM traffic_readings
          WHERE type = '{VEHICLE_TYPE}' AND locationName IS NOT NULL AND zoneId IS NOT NULL
            AND timestamp IS NOT NULL AND counter IS NOT NULL),
clean_traffic AS (SELECT source_file, pos, locationName, zoneId, {_cnt('counter')} AS counter,
                         {_iso('timestamp')} AS datetime, {_num('avgSpeed')} AS speed,
                         coalesce(try_strptime(regexp_extract(source_file, '{TRAFFIC_FILE_PATTERN}', 1), '%Y-%m-%d'),
                                  TIMESTAMP '{NO_DATE}') AS file_start
                  FROM trows WHERE {_cnt('counter')} IS NOT NULL),
lagged AS (SELECT *, lag(counter) OVER (PARTITION BY locationName, zoneId ORDER BY file_start, source_file, pos)
                 AS prev_counter FROM clean_traffic),
deltas AS (SELECT *, CASE WHEN prev_counter IS NULL THEN 0 WHEN counter < prev_counter THEN counter
                          ELSE counter - prev_counter END AS delta FROM lagged)"""


def hourly_traffic_sql(source: str, keys: str = "", rounded: bool = True) -> str:
    """Reference SQL (DuckDB) of ``hourly_traffic`` over the CTE ``source`` (deltas)."""
    ks = f"{keys}, " if keys else ""
    speed = ("sum(CASE WHEN speed IS NOT NULL THEN delta * speed END) / "
             "sum(CASE WHEN speed IS NOT NULL THEN delta END)")
    out = f"CASE WHEN NOT isnan({speed}) THEN {speed} END"
    if rounded:
        out = f"round_even({out}, 6)"
    return (f"SELECT {ks}date_trunc('hour', datetime) AS datetime, CAST(sum(delta) AS BIGINT) AS traffic_pkw_total, "
            f"{out} AS traffic_pkw_avg_speed FROM {source} WHERE delta > 0 AND datetime IS NOT NULL "
            f"GROUP BY {ks}date_trunc('hour', datetime)")
