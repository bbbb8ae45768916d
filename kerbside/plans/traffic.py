"""Traffic jobs: car counts and delta-weighted speeds per hour from cumulative counters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.errors import DataQualityError
from kerbside.functions import is_counter, is_number, iso_timestamp
from kerbside.operators.cleaning import (
    TRAFFIC_DELTA_CTES_SQL, clean_traffic, counted_traffic, drop_copies, hourly_traffic_sql, sql_list,
)
from kerbside.operators.counters import counter_deltas
from kerbside.operators.grid import densify, hour_grid, window_bounds
from kerbside.operators.hourly import hourly_traffic
from kerbside.operators.quality import check_hourly_frame, frame_summary, raise_on_failures
from kerbside.plans.common import Run, current_outputs, fail_if_any
from kerbside.presets import COUNTER_CHUNK_ROWS, WATCHED_LOCATIONS, WEEK_END, WEEK_START
from kerbside.sources.csv_locale import write_csv_locale
from kerbside.sources.tables import read_table

TRAFFIC_COLUMNS = ("datetime", "traffic_pkw_total", "traffic_pkw_avg_speed")


def week_files(traffic_readings: DataFrame, week_start: dt.date, week_end: dt.date) -> DataFrame:
    """Rows of the weekly files GATEWAY/sensordata_traffic_START_END.json of one week."""
    name = f"/sensordata_traffic_{week_start.isoformat()}_{week_end.isoformat()}.json"
    pattern = r"^[^/]+" + name.replace(".", r"\.") + r"\z"
    return traffic_readings.where(F.col("source_file").endswith(name) & F.col("source_file").rlike(pattern))


def clean_traffic_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Car rows that may advance a counter state, typed (one per source_file, pos)."""
    clean = clean_traffic(counted_traffic(read_table(spark, data_dir, "traffic_readings")))
    return clean.select("source_file", "pos", "locationName", "zoneId", "counter", "datetime", "speed")


def counter_delta(spark: SparkSession, data_dir: str, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Per-reading increments of every zone's counter over all files, in delivery order."""
    clean = clean_traffic(counted_traffic(read_table(spark, data_dir, "traffic_readings")))
    return counter_deltas(clean, chunk_rows=chunk_rows).select(
        "source_file", "pos", "locationName", "zoneId", "counter", "prev_counter", "delta")


def counter_resets(spark: SparkSession, data_dir: str, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Every reading whose counter fell below the previous one of its zone (reset or swap)."""
    clean = clean_traffic(counted_traffic(read_table(spark, data_dir, "traffic_readings")))
    return (
        counter_deltas(clean, chunk_rows=chunk_rows)
        .where(F.col("prev_counter").isNotNull() & (F.col("counter") < F.col("prev_counter")))
        .select("source_file", "pos", "locationName", "zoneId", "prev_counter", "counter", "datetime")
    )


def counter_gap_deltas(spark: SparkSession, data_dir: str, min_gap_hours: float = 1.0,
                       chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Increments credited after a gap: the previous reading of the zone is more than
    ``min_gap_hours`` earlier, so the whole delta lands in the later reading's hour.

    Shows how many cars an outage piles into one hour. Both readings need a valid time.
    """
    clean = clean_traffic(counted_traffic(read_table(spark, data_dir, "traffic_readings")))
    d = counter_deltas(clean, chunk_rows=chunk_rows, carry=("datetime",))
    gap = F.timestamp_diff("MICROSECOND", F.col("prev_datetime"), F.col("datetime")) / F.lit(3.6e9)
    return (d.where((F.col("delta") > 0) & F.col("datetime").isNotNull() & F.col("prev_datetime").isNotNull())
            .withColumn("gap_hours", gap).where(F.col("gap_hours") > min_gap_hours)
            .select("source_file", "pos", "locationName", "zoneId", "prev_datetime", "datetime", "gap_hours", "delta"))


def watched_hourly_traffic(spark: SparkSession, data_dir: str, locations=WATCHED_LOCATIONS,
                           chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Cars and weighted speed per hour summed over the watched junctions, all files, unrounded."""
    traffic = read_table(spark, data_dir, "traffic_readings")
    clean = clean_traffic(counted_traffic(traffic, locations=locations, drop_landed_copies=False))
    return hourly_traffic(counter_deltas(clean, chunk_rows=chunk_rows), rounded=False).select(*TRAFFIC_COLUMNS)


def all_locations_hourly(spark: SparkSession, data_dir: str, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Hourly cars and weighted speed (6 places) per location over all files, state across files."""
    clean = clean_traffic(counted_traffic(read_table(spark, data_dir, "traffic_readings"), drop_landed_copies=False))
    return hourly_traffic(counter_deltas(clean, chunk_rows=chunk_rows), keys=("locationName",)).select(
        "locationName", *TRAFFIC_COLUMNS)


def traffic_hourly_all_locations(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                 chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Hourly cars and weighted speed (6 places) for every location over all files.

    Counted rows with an invalid timestamp advance the state but are set aside in
    ``quarantine``; the hourly table is written partitioned by day.
    """
    run = Run(spark, "traffic_hourly_all_locations", data_dir, out_dir)
    clean = clean_traffic(counted_traffic(run.table("traffic_readings"), drop_landed_copies=False))
    run.materialise(drop_copies(clean.where(F.col("datetime").isNull()).select("source_file", "pos", "timestamp")),
                    "quarantine")
    hourly = hourly_traffic(counter_deltas(clean, chunk_rows=chunk_rows), keys=("locationName",))
    out = run.materialise(hourly.withColumn("day", F.to_date("datetime")), "hourly", partition_by=["day"])
    run.publish()
    return out.select("locationName", *TRAFFIC_COLUMNS)


def traffic_hourly_dense(spark: SparkSession, data_dir: str, week_start: dt.date = WEEK_START,
                         week_end: dt.date = WEEK_END, locations=WATCHED_LOCATIONS,
                         out_dir: str | None = None, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """One week at the watched junctions, every hour present (0 cars when none).

    Fails on an invalid timestamp of a counted row and on a broken hour grid; writes the
    semicolon CSV and a summary report.
    """
    run = Run(spark, "traffic_hourly_dense", data_dir, out_dir)
    clean = clean_traffic(counted_traffic(week_files(run.table("traffic_readings"), week_start, week_end),
                                          locations=locations, drop_landed_copies=False))
    fail_if_any(drop_copies(clean.where(F.col("datetime").isNull())), "invalid timestamp on counted rows",
                "timestamp")
    hourly = hourly_traffic(counter_deltas(clean, chunk_rows=chunk_rows))
    dense = densify(hourly, hour_grid(run.spark, week_start, week_end), defaults={"traffic_pkw_total": 0})
    dense = run.materialise(dense.select(*TRAFFIC_COLUMNS), "hourly")
    start, end = window_bounds(week_start, week_end)
    raise_on_failures(check_hourly_frame(dense, start, end, rows=(week_end - week_start).days * 24 + 24),
                      "traffic_hourly_dense")
    write_csv_locale(dense, run.path("csv"), sort_by=["datetime"], single_file=True)
    run.report(frame_summary(dense), "frame_summary")
    run.publish()
    return dense


def traffic_hourly_sparse(spark: SparkSession, data_dir: str, week_start: dt.date = WEEK_START,
                          week_end: dt.date = WEEK_END, locations=WATCHED_LOCATIONS,
                          out_dir: str | None = None, chunk_rows: int = COUNTER_CHUNK_ROWS) -> DataFrame:
    """Only hours with cars, not clipped to the week, unrounded; strict about numbers.

    A counted row whose counter or non-null speed is not a number fails the job, as does an
    invalid timestamp; nothing is written then.
    """
    run = Run(spark, "traffic_hourly_sparse", data_dir, out_dir)
    counted = counted_traffic(week_files(run.table("traffic_readings"), week_start, week_end),
                              locations=locations)
    bad = counted.agg(
        F.count_if(~is_counter("counter")).alias("counter"),
        F.count_if(F.col("avgSpeed").isNotNull() & ~is_number("avgSpeed")).alias("speed"),
        F.count_if(iso_timestamp("timestamp").isNull()).alias("timestamp"),
    ).first()
    for field, raw, cond in (
        ("counter", "counter", ~is_counter("counter")),
        ("speed", "avgSpeed", F.col("avgSpeed").isNotNull() & ~is_number("avgSpeed")),
        ("timestamp", "timestamp", iso_timestamp("timestamp").isNull()),
    ):
        if bad[field]:
            examples = [r[0] for r in counted.where(cond).select(raw).limit(5).collect()]
            raise DataQualityError(f"non-numeric or invalid {field} on {bad[field]} counted rows, "
                                   f"for example {examples}", examples)
    hourly = hourly_traffic(counter_deltas(clean_traffic(counted), chunk_rows=chunk_rows), rounded=False)
    out = run.materialise(hourly.select(*TRAFFIC_COLUMNS), "hourly")
    write_csv_locale(out, run.path("csv"), sort_by=["datetime"], single_file=True)
    run.report(frame_summary(out), "frame_summary")
    run.publish()
    return out.orderBy("datetime")


def sink_csv_locale(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the dense weekly traffic table in the export dialect; return the written lines.

    Writing again replaces the output: the lines are read from the place where readers find the current one.
    """
    from kerbside.sources.csv_locale import read_text_lines

    run = Run(spark, "sink_csv_locale", data_dir, out_dir)
    dense = traffic_hourly_dense(run.spark, data_dir, out_dir=run.path("dense"))
    write_csv_locale(dense, run.path("csv"), sort_by=["datetime"], single_file=True)
    run.publish()
    return read_text_lines(run.spark, f"{current_outputs(run.spark, run.home)}/csv").select("line_no", "line")


# Reference SQL (DuckDB) of the traffic queries, used by the tests to check the Spark jobs.

CLEAN_TRAFFIC_READINGS_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL}
SELECT source_file, pos, locationName, zoneId, counter, datetime, speed FROM clean_traffic"""

COUNTER_DELTA_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL}
SELECT source_file, pos, locationName, zoneId, counter, prev_counter, delta FROM deltas"""

COUNTER_RESETS_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL}
SELECT source_file, pos, locationName, zoneId, prev_counter, counter, datetime FROM deltas
WHERE prev_counter IS NOT NULL AND counter < prev_counter"""

WATCHED_HOURLY_TRAFFIC_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL},
watched AS (SELECT * FROM deltas WHERE locationName IN ({sql_list(WATCHED_LOCATIONS)}))
{hourly_traffic_sql("watched", rounded=False)}"""

TRAFFIC_HOURLY_ALL_LOCATIONS_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL}
{hourly_traffic_sql("deltas", keys="locationName")}"""


def _week_cte(week_start: dt.date, week_end: dt.date) -> str:
    """The delta CTEs restricted to one week's files and the watched junctions."""
    name = rf"/sensordata_traffic_{week_start.isoformat()}_{week_end.isoformat()}\.json"
    week = f"regexp_full_match(source_file, '[^/]+{name}') AND locationName IN ({sql_list(WATCHED_LOCATIONS)}) AND "
    return TRAFFIC_DELTA_CTES_SQL.replace("WHERE type =", f"WHERE {week}type =", 1)


TRAFFIC_HOURLY_DENSE_SQL = f"""WITH {_week_cte(WEEK_START, WEEK_END)},
th AS ({hourly_traffic_sql("deltas")}),
grid AS (SELECT unnest(generate_series(TIMESTAMP '{WEEK_START.isoformat()} 00:00:00',
                                       TIMESTAMP '{WEEK_END.isoformat()} 23:00:00', INTERVAL 1 HOUR)) AS datetime)
SELECT grid.datetime, coalesce(th.traffic_pkw_total, 0) AS traffic_pkw_total, th.traffic_pkw_avg_speed
FROM grid LEFT JOIN th USING (datetime)"""

TRAFFIC_HOURLY_SPARSE_SQL = f"""WITH {_week_cte(WEEK_START, WEEK_END)}
{hourly_traffic_sql("deltas", rounded=False)}"""

COUNTER_GAP_DELTAS_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL},
g AS (SELECT *, lag(datetime) OVER (PARTITION BY locationName, zoneId ORDER BY file_start, source_file, pos)
              AS prev_datetime FROM deltas)
SELECT source_file, pos, locationName, zoneId, prev_datetime, datetime,
       date_diff('microsecond', prev_datetime, datetime) / 3600000000.0 AS gap_hours, delta
FROM g WHERE delta > 0 AND datetime IS NOT NULL AND prev_datetime IS NOT NULL
  AND date_diff('microsecond', prev_datetime, datetime) / 3600000000.0 > 1.0"""
