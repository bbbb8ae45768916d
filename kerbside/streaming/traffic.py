"""Traffic counts kept current while records arrive, with counter state across runs.

The stream keeps clean rows by delivered file and chains files by their first and last
counters. The weekly runs hand each zone's last counter to the next week. In both, hourly
partial sums (cars, delta x speed, delta with a speed) are additive, so hours that later
records add to are finished anew from their sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions import floor_hour, round_half_even
from kerbside.operators.cleaning import NO_DATE, clean_traffic, counted_traffic
from kerbside.operators.counters import counter_deltas, last_counters
from kerbside.presets import COUNTER_CHUNK_ROWS
from kerbside.session import configure, state_folder
from kerbside.sources.tables import read_table
from kerbside.streaming.state import (
    SNAPSHOT_EVERY, latest_days, read_versions, snapshot_when_due, state_before, stream_source, write_version,
)

KEYS = ("locationName", "zoneId")
RESULT_SCHEMA = "locationName string, datetime timestamp_ntz, traffic_pkw_total bigint, traffic_pkw_avg_speed double"


def hourly_partials(deltas: DataFrame, *keys: str) -> DataFrame:
    """Additive hourly sums per location (and ``keys``): cars, sum(delta x speed), sum(delta) where a speed exists."""
    moving = deltas.where((F.col("delta") > 0) & F.col("datetime").isNotNull())
    has = F.col("speed").isNotNull()
    return (moving.groupBy(*keys, "locationName", floor_hour("datetime").alias("datetime"))
            .agg(F.sum("delta").alias("cars"), F.sum(F.when(has, F.col("delta") * F.col("speed"))).alias("ds"),
                 F.sum(F.when(has, F.col("delta"))).alias("dw"))
            .withColumn("day", F.to_date("datetime")))


def finish_hourly(partials: DataFrame) -> DataFrame:
    """Sum partials per (location, hour) and finish the weighted speed (6 places, NaN -> null)."""
    s = (partials.groupBy("locationName", "datetime", "day")
         .agg(F.sum("cars").alias("cars"), F.sum("ds").alias("ds"), F.sum("dw").alias("dw")))
    speed = F.try_divide(F.col("ds"), F.col("dw"))
    return s.select("locationName", "datetime", F.col("cars").cast("bigint").alias("traffic_pkw_total"),
                    round_half_even(F.when(~F.isnan(speed), speed), 6).alias("traffic_pkw_avg_speed"), "day")


def _refresh_days(spark: SparkSession, folder: str, version: int) -> None:
    """Rewrite, as version ``version``, every day the partials of that version touch."""
    partials = read_versions(spark, f"{folder}/partials")
    if partials is None:
        return  # no car counted so far
    days = [r["day"] for r in partials.where(F.col("v") == version).select("day").distinct().collect()]
    if days:
        hours = finish_hourly(partials.where(F.col("day").isin(days)).drop("v"))
        write_version(hours, f"{folder}/hourly", version, partition_by=("day",))


def _result(spark: SparkSession, folder: str) -> DataFrame:
    cols = ["locationName", "datetime", "traffic_pkw_total", "traffic_pkw_avg_speed"]
    table = latest_days(spark, f"{folder}/hourly")
    if table is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return table.select(*cols)


def process_traffic_batch(batch: DataFrame, batch_id: int, folder: str, chunk_rows: int = COUNTER_CHUNK_ROWS,
                          snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """One micro-batch: keep its clean rows and work out anew every delivered file that it touches.

    Per file this leaves the hourly sums of the increments within the file, and each zone's first
    reading and last counter, by which files are chained. So it does not matter in which order a
    file's rows arrive, in how many batches, or how often.
    """
    spark = batch.sparkSession
    for table in ("partials", "ends"):
        snapshot_when_due(spark, f"{folder}/{table}", batch_id, "source_file", every=snapshot_every)
    write_version(clean_traffic(counted_traffic(batch)), f"{folder}/rows", batch_id, partition_by=("file_start",))
    rows = read_versions(spark, f"{folder}/rows")
    if rows is None:
        return  # no countable row so far
    touched = rows.where(F.col("v") == batch_id).select("file_start", "source_file").distinct()
    # Rows are kept by the first day of their file: only the touched weeks are read again.
    weeks = [r["file_start"] for r in touched.select("file_start").distinct().collect()]
    if not weeks:
        return
    rows = rows.drop("v").where(F.col("file_start").isin(weeks)).join(touched, ["file_start", "source_file"], "left_semi")
    within = counter_deltas(rows, keys=(*KEYS, "source_file"), order=("file_start",), chunk_rows=chunk_rows)
    write_version(hourly_partials(within, "source_file"), f"{folder}/partials", batch_id)
    ends = rows.groupBy("source_file", "file_start", *KEYS).agg(
        F.min_by(F.struct("counter", "datetime", "speed"), "pos").alias("first"), F.max_by("counter", "pos").alias("last"))
    write_version(ends, f"{folder}/ends", batch_id)


def traffic_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """The hourly table from every file's latest sums and the increments between files."""
    ends, partials = read_versions(spark, f"{folder}/ends"), read_versions(spark, f"{folder}/partials")
    if ends is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    latest = ends.groupBy("source_file").agg(F.max("v").alias("v"))
    ends = ends.join(latest, ["source_file", "v"], "left_semi")
    before = F.lag("last").over(Window.partitionBy(*KEYS).orderBy("file_start", "source_file"))
    between = (ends.select(*KEYS, "first.*", before.alias("before")).where("before is not null")
               .withColumn("delta", F.when(F.col("counter") < F.col("before"), F.col("counter"))
                           .otherwise(F.col("counter") - F.col("before"))))
    sums = hourly_partials(between)
    if partials is not None:
        sums = sums.unionByName(partials.join(latest, ["source_file", "v"], "left_semi").drop("v", "source_file"))
    return finish_hourly(sums).drop("day")


def streaming_traffic_hourly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                             files_per_batch: int | None = None, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Hourly cars and speeds per location, kept current from traffic records read as a stream.

    Progress lives in ``checkpoint``; a restart continues from the last committed micro-batch.
    Returns the hourly table once all input is consumed.
    """
    configure(spark)
    folder = state_dir or state_folder(spark, "streaming_traffic_hourly", data_dir)
    source = stream_source(spark, data_dir, "traffic_readings", files_per_batch)
    query = (source.writeStream
             .foreachBatch(lambda batch, batch_id: process_traffic_batch(batch, batch_id, folder, chunk_rows))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return traffic_from_files(spark, folder)


def traffic_weeks(traffic_readings: DataFrame) -> list[dt.date]:
    """START dates of the weekly files, ascending (one entry per week)."""
    from kerbside.operators.cleaning import traffic_file_start

    rows = traffic_readings.select(traffic_file_start(F.col("source_file")).alias("w")).distinct().collect()
    return sorted(r["w"] for r in rows)


def traffic_counter_state_carryover(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                    weeks: list[dt.date] | None = None,
                                    chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Weekly runs that start from the counters the previous week left.

    Week ``w`` reads the state written after the latest earlier week, and writes its own state,
    partial sums and a done marker under its key; a finished week is skipped on resume and
    gives the same state and output when re-run.
    """
    from kerbside.operators.cleaning import traffic_file_start

    configure(spark)
    folder = state_dir or state_folder(spark, "traffic_counter_state_carryover", data_dir)
    traffic = read_table(spark, data_dir, "traffic_readings")
    all_weeks = traffic_weeks(traffic)
    done = read_versions(spark, f"{folder}/done")
    finished = set() if done is None else {r["v"] for r in done.select("v").distinct().collect()}
    for week in weeks or all_weeks:
        key = int(week.strftime("%Y%m%d"))
        if key in finished and weeks is None:
            continue
        # The plain text filter reaches the scan; the exact one decides.
        named = F.col("source_file").contains(week.isoformat()) if week.isoformat() != NO_DATE else F.lit(True)
        rows = traffic.where(named).where(traffic_file_start(F.col("source_file")) == F.lit(week.isoformat()).cast("date"))
        clean = clean_traffic(counted_traffic(rows))
        zones = state_before(spark, f"{folder}/state", key)
        write_version(hourly_partials(counter_deltas(clean, seed=zones, chunk_rows=chunk_rows)),
                      f"{folder}/partials", key, partition_by=("day",))
        write_version(last_counters(clean, seed=zones), f"{folder}/state", key)
        _refresh_days(spark, folder, key)
        write_version(spark.range(1).select(F.lit(week.isoformat()).alias("week")), f"{folder}/done", key)
    return _result(spark, folder)
