"""The weekly environment job on a hand-worked fixture written as landed tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from kerbside.plans.common import current_outputs
from kerbside.plans.environment import environment_hourly

SITE = (1, "Watched Street", 50.365545, 8.7426, "Mitte")
DAYS = [dt.date(2025, 12, 6) + dt.timedelta(days=i) for i in range(7)]
SLICES = ["00-08", "08-16", "16-00"]


def name(day, s):
    return f"gw/sensordata_environment_{day.isoformat()}_{s}.json"


# Made-up readings: plain, numeric text, incomplete, non-numeric, outside the box, no position,
# not allow-listed, negative, a box corner, NaN, and an hour split over two files.
READINGS = [
    ("00-08", 50.365545, 8.7426, "NO2_PT10S", "00:00:10", "10"),
    ("00-08", 50.365545, 8.7426, "NO2_PT10S", "00:59:59", "20"),
    ("00-08", 50.365545, 8.7426, "NO2_PT10S", "00:30:00", None),
    ("00-08", 50.365545, 8.7426, "NO2_PT10S", "00:31:00", "n/a"),
    ("00-08", 50.366, 8.7426, "NO2_PT10S", "00:10:00", "999"),
    ("00-08", None, 8.7426, "NO2_PT10S", "00:11:00", "999"),
    ("00-08", 50.365545, 8.7426, "NO2_PT1H", "00:12:00", "999"),
    ("00-08", 50.365545, 8.7426, "TA_PT10S", "00:05:00", "-1.5"),
    ("00-08", 50.3658, 8.74285, "CO_PT10S", "02:00:00", "0.25"),
    ("00-08", 50.365545, 8.7426, "O3_PT10S", "02:10:00", "nan"),
    ("00-08", 50.365545, 8.7426, "O3_PT10S", "02:20:00", "8"),
    ("08-16", 50.365545, 8.7426, "O3_PT10S", "02:30:00", "4"),
    ("08-16", 50.365545, 8.7426, "NO2_PT10S", "00:45:00", "60"),
]


def write_tables(spark, folder, readings=READINGS, drop_file=None, slices=SLICES):
    spark.createDataFrame([SITE], "site_id bigint, site_name string, lat double, lon double, district string") \
        .write.mode("overwrite").parquet(f"{folder}/sites.parquet")
    files = [(name(d, s), "gw", d, s, 100, dt.datetime.combine(d, dt.time(23))) for d in DAYS for s in slices
             if name(d, s) != drop_file]
    spark.createDataFrame(files, "file_name string, gateway string, slice_date date, slice string, "
                                 "size_bytes bigint, received_at timestamp_ntz") \
        .write.mode("overwrite").parquet(f"{folder}/env_files.parquet")
    rows = [(name(DAYS[0], s), i, "aq-1", lat, lon, p, f"2025-12-06T{t}Z", v)
            for i, (s, lat, lon, p, t, v) in enumerate(readings)]
    spark.createDataFrame(rows, "source_file string, pos bigint, device string, lat double, lon double, "
                                "parameter string, timestamp string, value string") \
        .write.mode("overwrite").parquet(f"{folder}/env_readings.parquet")


def run(spark, folder):
    return environment_hourly(spark, folder, site_id=1, week_start=DAYS[0], week_end=DAYS[-1],
                              out_dir=f"{folder}/out")


def test_fixture_week(spark, scratch):
    write_tables(spark, scratch)
    rows = {r.datetime: r for r in run(spark, scratch).collect()}
    assert len(rows) == 168
    h0, h2 = rows[dt.datetime(2025, 12, 6, 0)], rows[dt.datetime(2025, 12, 6, 2)]
    assert h0.NO2 == 37.5 and h0.TA == -1.5 and h0.CO is None
    assert h2.CO == 0.25 and h2.O3 == 4.0
    others = [v for t, r in rows.items() if t not in (h0.datetime, h2.datetime) for v in r[1:]]
    assert all(v is None for v in others)
    out = current_outputs(spark, f"{scratch}/out")
    nulls = {r.column: r.nulls for r in spark.read.parquet(f"{out}/reports/null_profile").collect()}
    assert nulls == {"CO": 167, "NO": 168, "NO2": 167, "O3": 167, "PM10": 168, "PM100": 168, "PM25": 168,
                     "TA": 167, "RH": 168, "PA": 168}
    csv = spark.read.text(f"{out}/csv").collect()
    assert csv[0].value == "datetime;CO;NO;NO2;O3;PM10;PM100;PM25;TA;RH;PA"
    assert csv[1].value == "2025-12-06 00:00:00;;;37,5;;;;;-1,5;;"


def test_bad_timestamp_outside_the_box_is_ignored(spark, scratch):
    write_tables(spark, scratch, READINGS + [("00-08", 50.4, 8.7426, "CO_PT10S", "25:00:00", "1")])
    assert run(spark, scratch).count() == 168


def test_all_sites_sets_aside_invalid_timestamps(spark, data_root, scratch):
    import os

    from kerbside.plans.environment import environment_hourly_all_sites, reading_quarantine
    from kerbside.sources.manifest import SLICE_FILE_PATTERN

    data = os.path.join(data_root, "sf0.01")
    environment_hourly_all_sites(spark, data, out_dir=f"{scratch}/out")
    got = {tuple(r) for r in spark.read.parquet(f"{current_outputs(spark, f'{scratch}/out')}/quarantine").collect()}
    want = {(r.source_file, r.pos, r.timestamp) for r in reading_quarantine(spark, data)
            .where((F.col("reason") == "invalid_timestamp") & F.col("source_file").rlike(SLICE_FILE_PATTERN)).collect()}
    assert got == want and len(got) > 0


def test_two_slices_per_day(spark, scratch):
    # Made-up delivery with two twelve-hour slices per day.
    two = ("00-12", "12-00")
    readings = [("00-12",) + r[1:] if r[0] == "00-08" else ("12-00",) + r[1:] for r in READINGS]
    write_tables(spark, scratch, readings, slices=two)
    rows = {r.datetime: r for r in environment_hourly(spark, scratch, site_id=1, week_start=DAYS[0], week_end=DAYS[-1],
                                                      slices=two, out_dir=f"{scratch}/out").collect()}
    assert len(rows) == 168 and rows[dt.datetime(2025, 12, 6, 0)].NO2 == 37.5
