"""Parsers of raw sensor text, on small made-up inputs including odd forms."""

import datetime as dt
import math

from pyspark.sql import functions as F

from kerbside.functions import counter_value, floor_hour, iso_timestamp, number_value, round_half_even
from kerbside.functions.numbers import is_counter, is_number


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "raw string")
    return [r[0] for r in df.select(fn(F.col("raw"))).collect()]


def test_iso_timestamp_reads_as_written(spark):
    got = _one_col(spark, [
        "2026-03-09T07:05:10Z", "2026-03-09T07:05:10", "2026-03-09 07:05", "2026-03-09T07:05:10.250Z",
        "2026-03-09T07:05:10+01:00", "2026-13-45T99:00:00Z", "--", "1773187200", "2026-03-09",
        "2026-02-30T00:00:00Z", "2026-03-09T24:00:00Z", " 2026-03-09T07:05:10Z", None,
    ], iso_timestamp)
    assert got[:4] == [dt.datetime(2026, 3, 9, 7, 5, 10), dt.datetime(2026, 3, 9, 7, 5, 10),
                       dt.datetime(2026, 3, 9, 7, 5), dt.datetime(2026, 3, 9, 7, 5, 10, 250000)]
    assert got[4:] == [None] * 9


def test_numbers_keep_nan_apart(spark):
    raw = ["12.2", " 12.5 ", "-1.5", "1e3", ".5", "+7", "nan", "NaN", "-inf", "Infinity",
           "1,5", "n/a", "-", "", "true", "1_000", "12.", None]
    nums = _one_col(spark, raw, number_value)
    flags = _one_col(spark, raw, is_number)
    assert nums[:6] == [12.2, 12.5, -1.5, 1000.0, 0.5, 7.0]
    assert math.isnan(nums[6]) and math.isnan(nums[7])
    assert nums[8] == float("-inf") and nums[9] == float("inf")
    assert nums[10:] == [None] * 8
    assert flags[:10] == [True] * 10 and flags[10:17] == [False] * 7 and flags[17] is None


def test_counters_truncate_and_reject(spark):
    raw = ["100", "12.7", " 42 ", "-1", "-0.5", "x", "", "1e3", "12.", None]
    assert _one_col(spark, raw, counter_value) == [100, 12, 42, -1, 0, None, None, None, None, None]
    assert _one_col(spark, raw, is_counter)[:9] == [True, True, True, True, True, False, False, False, False]


def test_round_half_even_scales_like_a_spreadsheet(spark):
    df = spark.createDataFrame([(35.0078125,), (1.0000005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 6)).collect()] == [35.007812, 1.000001, None]


def test_delivery_delay_floors_toward_negative_infinity(spark):
    from kerbside.sources.manifest import delivery_latency, slice_manifest

    # Made-up listing: one gateway, receipts 30 s early, on time, and 59.9 s late.
    files = spark.createDataFrame([
        ("g/sensordata_environment_2026-03-02_00-08.json", "g", dt.date(2026, 3, 2), "00-08", 1,
         dt.datetime(2026, 3, 2, 7, 59, 30)),
        ("g/sensordata_environment_2026-03-02_08-16.json", "g", dt.date(2026, 3, 2), "08-16", 1,
         dt.datetime(2026, 3, 2, 16, 0, 0)),
        ("g/sensordata_environment_2026-03-02_16-00.json", "g", dt.date(2026, 3, 2), "16-00", 1,
         dt.datetime(2026, 3, 3, 0, 0, 59, 900000)),
    ], "file_name string, gateway string, slice_date date, slice string, size_bytes bigint, received_at timestamp_ntz")
    manifest = slice_manifest(files, dt.date(2026, 3, 2), dt.date(2026, 3, 2))
    got = {r.file_name[-10:]: (r.slice_end, r.delay_minutes) for r in delivery_latency(manifest, files).collect()}
    assert got["00-08.json"] == (dt.datetime(2026, 3, 2, 8), -1)
    assert got["08-16.json"] == (dt.datetime(2026, 3, 2, 16), 0)
    assert got["16-00.json"] == (dt.datetime(2026, 3, 3, 0), 0)


def test_site_boxes_at_their_edges(spark):
    from kerbside.operators.geo import assign_sites

    centre = (50.365545, 8.7426)
    sites = spark.createDataFrame([(1, centre[0], centre[1])], "site_id bigint, lat double, lon double")
    # Made-up positions on and just beyond the nominal edges of the 0.0003-degree box.
    points = [50.365245, 50.365845, 50.3652449, 50.3658451, 50.365545, None]
    rows = [(str(i), i, lat, centre[1]) for i, lat in enumerate(points)] + \
           [(f"lon{i}", 100 + i, centre[0], lon) for i, lon in enumerate([8.7423, 8.7429, 8.74229, 8.74291])]
    readings = spark.createDataFrame(rows, "source_file string, pos bigint, lat double, lon double")
    got = {r.pos for r in assign_sites(readings, sites).collect()}
    want = {pos for _, pos, lat, lon in rows
            if lat is not None and abs(lat - centre[0]) <= 0.0003 and abs(lon - centre[1]) <= 0.0003}
    assert got == want and 0 in got and 4 in got


def test_hours_do_not_depend_on_the_session_zone(spark):
    from kerbside.operators.runs import islands

    # Made-up hours across the night a European zone skips 02:00.
    hours = [dt.datetime(2026, 3, 29, h) for h in (0, 1, 2, 3, 4, 6)]
    df = spark.createDataFrame([("x", h) for h in hours], "k string, datetime timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        out = {}
        for tz in ("UTC", "Europe/Berlin"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            floored = [r[0] for r in spark.createDataFrame([(dt.datetime(2026, 3, 29, 2, 30),)], "t timestamp_ntz")
                       .select(floor_hour("t")).collect()]
            runs = sorted((r.start.hour, r.hours) for r in islands(df, ["k"]).collect())
            out[tz] = (floored, runs)
        assert out["UTC"] == out["Europe/Berlin"] == ([dt.datetime(2026, 3, 29, 2)], [(0, 5), (6, 1)])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
