"""Queries without exact reference SQL, checked against brute-force readings of the same tables."""

import math
import os
import unicodedata

import duckdb
import pytest
from pyspark.sql import functions as F
from kerbside.plans import analytics, audits, environment
from kerbside.presets import WATCHED_LOCATIONS


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_approx_distinct_devices_within_bounds(spark, sf):
    env = spark.read.parquet(f"{sf}/env_readings.parquet")
    from kerbside.functions import iso_timestamp
    rows = (env.where(F.col("device").isNotNull()).select("device", F.to_date(iso_timestamp("timestamp")).alias("day"))
            .where(F.col("day").isNotNull()).groupBy("day").agg(F.count_distinct("device").alias("n")).collect())
    exact = {r.day: r.n for r in rows}
    got = {r.day: r.devices for r in analytics.approx_distinct_devices(spark, sf).collect()}
    assert got.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(got[day] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_within_rank_bounds(spark, sf):
    values = {}
    for r in environment.clean_environment_readings(spark, sf).where(~F.isnan("value")).select(
            "site_id", "parameter", F.to_date("hour").alias("day"), "value").collect():
        values.setdefault((r.site_id, r.parameter, r.day), []).append(r.value)
    got = {(r.site_id, r.parameter, r.day): (r.p50, r.p95) for r in analytics.approx_daily_quantiles(spark, sf).collect()}
    assert got.keys() == values.keys()
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        for q, v in zip((0.5, 0.95), got[key]):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * n)


def test_exact_medians_of_close_far_and_negative_values(spark):
    import random
    import statistics

    # Made-up values: repeats, both signs, infinity, wide gaps, and many values within one range.
    rng = random.Random(3)
    groups = {"one": [7.5], "zero": [0.0, -0.0, 0.0], "pair": [-3.0, 1e12], "close": [5 + i * 1e-9 for i in range(501)],
              "mixed": [rng.gauss(0, 50) for _ in range(400)] + [1.0] * 99, "endless": [1.0, math.inf, 2.0]}
    values = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, value double")
    got = {r.k: (r.readings, r.median) for r in analytics.exact_medians(values, ["k"]).collect()}
    assert got == {k: (len(vs), statistics.median(vs)) for k, vs in groups.items()}


def test_location_variants_match_python_folding(spark, sf):
    con = duckdb.connect()
    rows = con.execute(f"SELECT locationName, count(*) FROM (SELECT DISTINCT source_file, pos, locationName FROM "
                       f"'{sf}/traffic_readings.parquet' WHERE locationName IS NOT NULL) GROUP BY 1").fetchall()

    def fold(t):
        return unicodedata.normalize("NFC", t).strip().casefold()

    targets = {fold(w) for w in WATCHED_LOCATIONS}
    want = {n: (c, n in WATCHED_LOCATIONS) for n, c in rows if fold(n) in targets}
    got = {r.locationName: (r.rows, r.exact) for r in audits.location_name_variants(spark, sf).collect()}
    assert got == want and any(not e for _, e in got.values())
