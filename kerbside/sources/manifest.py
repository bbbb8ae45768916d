"""Expected environment slice files of a period and how they compare with what arrived."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.presets import PERIOD_END, PERIOD_START, SLICE_END_HOURS, SLICE_START_HOURS, SLICES

# GATEWAY/sensordata_environment_YYYY-MM-DD_SLICE.json with one of the daily slices.
SLICE_FILE_PATTERN = r"^([^/]+)/sensordata_environment_([0-9]{4}-[0-9]{2}-[0-9]{2})_(00-08|08-16|16-00)\.json\z"


def _date(d: dt.date):
    return F.lit(d.isoformat()).cast("date")


def slice_file_name(gateway, day, slice_):
    return F.concat(gateway, F.lit("/sensordata_environment_"), F.date_format(day, "yyyy-MM-dd"),
                    F.lit("_"), slice_, F.lit(".json"))


def slice_manifest(env_files: DataFrame, first_day: dt.date = PERIOD_START, last_day: dt.date = PERIOD_END,
                   slices=SLICES, gateways: DataFrame | None = None) -> DataFrame:
    """One row per (gateway, day, slice) that should exist, generated per gateway row.

    Gateways are the distinct gateways of ``env_files`` unless given.
    """
    gw = gateways if gateways is not None else env_files.select("gateway").distinct()
    return (
        gw.select("gateway", F.explode(F.sequence(_date(first_day), _date(last_day))).alias("slice_date"))
        .select("gateway", "slice_date", F.explode(F.array(*[F.lit(s) for s in slices])).alias("slice"))
        .withColumn("file_name", slice_file_name(F.col("gateway"), F.col("slice_date"), F.col("slice")))
    )


def missing_slices(manifest: DataFrame, env_files: DataFrame) -> DataFrame:
    """Expected files never delivered (exact, case-sensitive name match)."""
    return manifest.join(env_files.select("file_name"), "file_name", "left_anti").select(
        "gateway", "slice_date", "slice", "file_name")


def unexpected_files(manifest: DataFrame, env_files: DataFrame) -> DataFrame:
    """Delivered files outside the manifest: retries, temporary files, other dates."""
    return env_files.join(manifest.select("file_name"), "file_name", "left_anti").select(
        "file_name", "gateway", "size_bytes", "received_at")


def slice_bounds(day, slice_):
    """(start, end) of a slice on the zone-less clock; the end is exclusive."""
    base = day.cast("timestamp_ntz")

    def at(hours: dict):
        h = F.lit(None).cast("int")
        for s, v in hours.items():
            h = F.when(slice_ == s, F.lit(v)).otherwise(h)
        return base + F.make_dt_interval(F.lit(0), h, F.lit(0), F.lit(0))

    return at(SLICE_START_HOURS), at(SLICE_END_HOURS)


def parse_slice_name(name_col: str = "file_name") -> list:
    """Columns gateway, slice_date and slice parsed from a slice file name (empty when no match)."""
    n = F.col(name_col)
    return [
        F.when(n.rlike(SLICE_FILE_PATTERN), F.regexp_extract(n, SLICE_FILE_PATTERN, 1)).alias("name_gateway"),
        F.try_to_date(F.when(n.rlike(SLICE_FILE_PATTERN), F.regexp_extract(n, SLICE_FILE_PATTERN, 2)), "yyyy-MM-dd").alias("name_date"),
        F.when(n.rlike(SLICE_FILE_PATTERN), F.regexp_extract(n, SLICE_FILE_PATTERN, 3)).alias("name_slice"),
    ]


def delivery_latency(manifest: DataFrame, env_files: DataFrame) -> DataFrame:
    """Delivered manifest files: slice end, receipt time and whole minutes late (floored)."""
    _, end = slice_bounds(F.col("slice_date"), F.col("slice"))
    micros = F.timestamp_diff("MICROSECOND", F.col("slice_end"), F.col("received_at"))
    return (
        manifest.join(env_files.select("file_name", "received_at"), "file_name")
        .withColumn("slice_end", end)
        .select("file_name", "gateway", "slice_end", "received_at",
                F.floor(micros / F.lit(60_000_000)).cast("bigint").alias("delay_minutes"))
    )
