"""History, forecast, device comparison and quantiles: laws and plain calculations, on made-up rows where small ones do."""

import bisect
import datetime as dt
import math
import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.plans import air_quality, environment, forecast, history
from kerbside.sources.tables import read_table

START = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def copy_tables(spark, source, target, readings):
    for name in ("sites", "env_files"):
        read_table(spark, source, name).write.parquet(f"{target}/{name}.parquet")
    readings.write.parquet(f"{target}/env_readings.parquet")
    return target


def test_past_reports_can_be_made_again(spark, sf, scratch):
    moment = dt.datetime(2026, 3, 12, 17)
    then = read_table(spark, sf, "env_files").where(F.col("received_at") <= F.lit(moment).cast("timestamp_ntz"))
    early = read_table(spark, sf, "env_readings").join(then.select(F.col("file_name").alias("source_file")), "source_file", "left_semi")
    copy_tables(spark, sf, scratch, early)
    want = {(r.site_id, r.datetime, r.parameter): r.value for r in environment.all_sites_hourly(spark, scratch).collect()}
    got = {(r.site_id, r.datetime, r.parameter): r.value for r in history.values_as_of(history.hourly_value_history(spark, sf), moment).collect()}
    assert got.keys() == want.keys() and len(got) > 1000
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_simultaneous_late_and_useless_files_make_the_right_versions(spark):
    nan, hour = float("nan"), START
    means = spark.createDataFrame([(1, f, hour, "NO2", m) for f, m in (("a", 10.0), ("b", 20.0), ("c", nan), ("d", 60.0), ("e", 5.0))],
                                  "site_id long, source_file string, hour timestamp_ntz, parameter string, mean double")
    at = [hour + dt.timedelta(hours=h) for h in range(4)]
    received = spark.createDataFrame([("c", at[0]), ("a", at[2]), ("b", at[2]), ("d", at[1])], "file_name string, received_at timestamp_ntz")
    rows = history.value_versions(means, received).orderBy("valid_from").collect()
    assert [(r.valid_from, r.valid_to, r.files, r.value) for r in rows] == [
        (at[0], at[1], 1, None), (at[1], at[2], 2, 60.0), (at[2], None, 4, 30.0)]


def test_forecast_beats_a_constant_and_never_looks_ahead(spark, sf, scratch):
    rows = forecast.no2_week_forecast(spark, sf).collect()
    sites = {r.site_id for r in rows}
    assert len(rows) == 168 * len(sites) and all(r.forecast >= 0 for r in rows)
    known = environment.all_sites_hourly(spark, sf).where("parameter = 'NO2' and datetime < timestamp_ntz'2026-03-23'").agg(F.avg("value")).first()[0]
    measured = [r for r in rows if r.actual is not None]
    assert sum(abs(r.forecast - r.actual) for r in measured) <= 0.95 * sum(abs(known - r.actual) for r in measured)
    late = F.col("timestamp") >= "2026-03-23"
    changed = read_table(spark, sf, "env_readings").where(~late | (F.col("pos") % 3 != 0) | F.col("timestamp").isNull()).withColumn(
        "value", F.when(late, "77").otherwise(F.col("value")))
    again = forecast.no2_week_forecast(spark, copy_tables(spark, sf, scratch, changed)).collect()
    assert {(r.site_id, r.datetime): pytest.approx(r.forecast) for r in rows} == {(r.site_id, r.datetime): r.forecast for r in again}


def hourly(spark, values):
    return spark.createDataFrame([(1, d, "NO2", START + dt.timedelta(hours=h), float(v)) for d, h, v in values],
                                 "site_id long, device string, parameter string, hour timestamp_ntz, mean double")


def test_period_quantiles_are_close_in_rank(spark, sf):
    con = duckdb.connect()
    for name in ("sites", "env_readings"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf}/{name}.parquet'")
    want = {r[:4]: r[4] for r in con.execute(air_quality.PERIOD_READINGS_SQL).fetchall()}
    got = air_quality.period_quantiles(spark, sf).collect()
    assert {(r.site_id, r.parameter, r.first_day, r.last_day) for r in got} == want.keys()
    for r in got:
        values = want[(r.site_id, r.parameter, r.first_day, r.last_day)]
        assert r.readings == len(values)
        for q, value in ((0.5, r.p50), (0.95, r.p95)):
            first, last, rank = bisect.bisect_left(values, value) + 1, bisect.bisect_right(values, value), math.ceil(q * len(values))
            assert first <= last and max(first - rank, rank - last) <= max(1, 0.01 * len(values))


def test_weekly_report_runs_by_default_and_replaces_the_one_before(spark, sf, scratch):
    from kerbside.plans.common import current_outputs

    folders = set()
    for _ in range(2):
        assert environment.environment_hourly(spark, sf, out_dir=scratch).count() == 168
        folders.add(current_outputs(spark, scratch))
        assert spark.read.text(f"{current_outputs(spark, scratch)}/csv").count() == 169
    assert len(folders) == 2
