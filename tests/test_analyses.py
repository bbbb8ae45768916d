"""Analyses of hourly air quality on a few literal readings with results worked out by hand."""

import datetime as dt

import pytest

from kerbside.plans import analytics, environment

# Made-up sites and readings for these tests.
SITES = [(1, "North", 50.1, 8.1, "A"), (2, "South", 50.2, 8.2, "B")]
PLACES = {1: (50.1, 8.1), 2: (50.2, 8.2), None: (51.0, 9.0)}


def at(day, hour):
    return dt.datetime(2026, 3, day, hour)


@pytest.fixture()
def tables(spark, scratch):
    """Write readings given as (site, device, day, hour, value[, slice]); returns their folder."""
    def write(*readings):
        spark.createDataFrame(SITES, "site_id bigint, site_name string, lat double, lon double, district string") \
            .write.parquet(f"{scratch}/sites.parquet")
        rows = []
        for i, (site, device, day, hour, value, *other) in enumerate(readings):
            name = f"gw/sensordata_environment_2026-03-{day:02}_{other[0] if other else '00-08'}.json"
            rows.append((name, i, device, *PLACES[site], "NO2_PT10S", f"2026-03-{day:02}T{hour:02}:00:{i % 60:02}Z", value))
        spark.createDataFrame(rows + rows[:1], "source_file string, pos bigint, device string, lat double, lon double, "
                                               "parameter string, timestamp string, value string") \
            .write.parquet(f"{scratch}/env_readings.parquet")
        return scratch
    return write


def found(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_rolling_mean_covers_hours_not_rows(spark, tables):
    data = tables((1, "a", 3, 0, "10"), (1, "a", 3, 1, "20"), (1, "a", 3, 8, "60"))
    assert found(analytics.rolling_8h_mean(spark, data), "datetime", "hours_used", "rolling_mean") == [
        (at(3, 0), 1, 10.0), (at(3, 1), 2, 15.0), (at(3, 8), 2, 40.0)]


def test_top_hours_prefer_the_earlier_of_equals(spark, tables):
    data = tables((1, "a", 3, 0, "20"), (1, "a", 3, 2, "30"), (1, "a", 3, 1, "30"))
    assert found(analytics.top_no2_hours(spark, data, k=2), "rank", "datetime", "value") == [
        (1, at(3, 1), 30.0), (2, at(3, 2), 30.0)]


def test_week_change_needs_the_week_before(spark, tables):
    data = tables((1, "a", 3, 0, "10"), (1, "a", 10, 0, "16"), (1, "a", 24, 0, "99"))
    assert found(analytics.week_over_week_change(spark, data), "week_start", "mean", "prev_mean", "change") == [
        (dt.date(2026, 3, 9), 16.0, 10.0, 6.0)]


def test_district_rollup(spark, tables):
    data = tables((1, "a", 3, 0, "10"), (1, "a", 4, 0, "20"), (2, "b", 3, 0, "60"))
    got = {tuple(r) for r in analytics.district_daily_rollup(spark, data).select("level", "district", "day", "mean").collect()}
    third, fourth = dt.date(2026, 3, 3), dt.date(2026, 3, 4)
    assert got == {("district_day", "A", third, 10.0), ("district_day", "A", fourth, 20.0), ("district_day", "B", third, 60.0),
                   ("district", "A", None, 15.0), ("district", "B", None, 60.0), ("all", None, None, 30.0)}


def test_outages_of_six_hours_or_more(spark, tables):
    data = tables((1, "a", 3, 0, "1"), (1, "a", 3, 7, "1"), (1, "a", 3, 13, "1"), (1, "a", 3, 10, "n/a"))
    assert found(analytics.sensor_outage_intervals(spark, data), "device", "gap_start", "gap_end", "hours") == [
        ("a", at(3, 1), at(3, 6), 6)]


def test_median_of_an_even_number_of_readings(spark, tables):
    data = tables(*((1, "a", 3, h, v) for h, v in enumerate(("20", "1", "10", "2"))))
    assert found(analytics.exact_daily_median(spark, data), "day", "readings", "median") == [(dt.date(2026, 3, 3), 4, 6.0)]


def test_hour_split_over_two_files(spark, tables):
    data = tables((1, "a", 3, 7, "10"), (1, "a", 3, 7, "20"), (1, "a", 3, 7, "60", "08-16"))
    assert found(environment.split_hours(spark, data), "hour", "files", "value", "pooled_mean") == [(at(3, 7), 2, 37.5, 30.0)]


def test_devices_and_the_sites_they_report_from(spark, tables):
    data = tables((2, "a", 3, 0, "1"), (1, "a", 3, 1, "1"), (None, "a", 3, 2, "1"), (None, "b", 3, 0, "1"))
    assert found(environment.device_site_assignment(spark, data), "device", "readings", "located", "in_box", "sites") == [
        ("a", 3, 3, 2, [1, 2]), ("b", 1, 1, 0, [])]


def test_a_silent_device_lowers_completeness(spark, tables):
    data = tables((1, "a", 3, 0, "1"), (1, "b", 3, 0, "1"), (1, "a", 3, 1, "1"))
    assert found(environment.hourly_reading_completeness(spark, data, expected_per_hour=1),
                 "datetime", "devices", "completeness") == [(at(3, 0), 2, 1.0), (at(3, 1), 2, 0.5)]


def test_only_small_tables_are_broadcast(spark):
    from kerbside.operators.joins import bounded_broadcast

    rows = spark.range(1000).selectExpr("id", "repeat('x', 100) as text", "array(id, id) as pair")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(bounded_broadcast(rows)) and hinted(bounded_broadcast(rows.limit(0)))
    assert not hinted(bounded_broadcast(rows, max_rows=999)) and not hinted(bounded_broadcast(rows, max_bytes=100_000))
