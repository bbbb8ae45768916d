"""Shape of the physical plans: built-in expressions only, partitioned windows, pushed filters."""

import contextlib
import io
import os

import pytest

from kerbside.plans import analytics, environment, traffic


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_environment_filters_reach_the_scan(spark, small):
    p = plan(environment.clean_environment_readings(spark, small))
    assert "In(parameter" in p
    assert "BroadcastHashJoin" in p


def test_one_site_box_reaches_the_scan(spark, small):
    p = plan(analytics.join_hourly(spark, small))
    assert "GreaterThanOrEqual(lat," in p and "LessThanOrEqual(lon," in p


def test_top_k_is_limited_before_the_shuffle(spark, small):
    p = plan(analytics.top_no2_hours(spark, small))
    assert "WindowGroupLimit" in p


def test_counter_windows_are_partitioned_by_chunk(spark, small):
    p = plan(traffic.counter_delta(spark, small))
    assert "_chunk" in p and "hashpartitioning(locationName" in p
