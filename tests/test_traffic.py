"""Counter deltas and hourly traffic on a hand-worked fixture, plus laws of the deltas."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F
from kerbside.operators.cleaning import clean_traffic, counted_traffic
from kerbside.operators.counters import counter_deltas
from kerbside.operators.hourly import hourly_traffic
from kerbside.presets import WATCHED_LOCATIONS

A, B = WATCHED_LOCATIONS
X = "Somewhere Else 1"
FILE = "tgw/sensordata_traffic_2025-12-06_2025-12-12.json"
SCHEMA = "source_file string, pos bigint, locationName string, zoneId string, type string, " \
         "timestamp string, counter string, avgSpeed string"

# Made-up counter readings covering first reading, reset, gaps, out-of-order rows.
FIXTURE = [
    (0, A, "1", "Car", "00:05", "100", "30"), (1, A, "1", "Car", "00:20", "110", "30"),
    (2, A, "2", "Car", "00:25", "7", "50"), (3, A, "1", "Truck", "00:30", "500", "20"),
    (4, A, "2", "Car", "00:40", "12", "45"), (5, A, "1", "Car", "00:50", "110", "99"),
    (6, A, "1", "Car", "01:10", "4", None), (7, A, "1", "Car", "01:20", None, "40"),
    (8, A, "1", "Car", "01:30", "10", "20"), (9, X, "1", "Car", "01:40", "900", "20"),
    (10, A, "2", "Car", "03:10", "0", "10"), (11, A, "2", "Car", "03:20", "3", None),
    (12, A, "1", "Car", "04:30", "20", "40"), (13, A, "1", "Car", "04:10", "15", "10"),
    (14, B, "1", "Car", "05:00", "70", "30"),
]


def fixture_rows(spark, rows=FIXTURE, day="2025-12-06"):
    data = [(FILE, p, loc, z, t, f"{day}T{hh}:00Z", c, s) for p, loc, z, t, hh, c, s in rows]
    return spark.createDataFrame(data, SCHEMA)


def hourly(spark, rows, chunk_rows=1 << 20, drop_landed_copies=True):
    clean = clean_traffic(counted_traffic(rows, locations=WATCHED_LOCATIONS, drop_landed_copies=drop_landed_copies))
    out = hourly_traffic(counter_deltas(clean, chunk_rows=chunk_rows)).orderBy("datetime").collect()
    return [(r.datetime.hour, r.traffic_pkw_total, r.traffic_pkw_avg_speed) for r in out]


@pytest.mark.parametrize("chunk_rows", [1 << 20, 2, 3])
def test_fixture_hours(spark, chunk_rows):
    assert hourly(spark, fixture_rows(spark), chunk_rows) == [(0, 15, 35.0), (1, 10, 20.0), (3, 3, None), (4, 25, 22.0)]


def test_reading_before_the_week_advances_the_state(spark):
    rows = fixture_rows(spark).unionByName(spark.createDataFrame(
        [("tgw/sensordata_traffic_2025-11-29_2025-12-05.json", 0, A, "1", "Car", "2025-12-05T23:55:00Z", "90", "30")],
        SCHEMA))
    assert hourly(spark, rows)[0] == (0, 25, 33.0)


def test_non_numeric_speed_is_ignored_but_cars_count(spark):
    rows = [r if r[0] != 4 else (4, A, "2", "Car", "00:40", "12", "n/a") for r in FIXTURE]
    assert hourly(spark, fixture_rows(spark, rows))[0] == (0, 15, 30.0)


def test_duplicate_rows_count_once(spark):
    rows = fixture_rows(spark)
    assert hourly(spark, rows.unionByName(rows)) == hourly(spark, rows)


@pytest.mark.parametrize("chunk_rows", [1 << 20, 2])
def test_copies_need_no_removal_for_hourly_sums(spark, chunk_rows):
    rows = fixture_rows(spark)
    doubled = rows.unionByName(rows).unionByName(rows.where(F.col("pos") % 3 == 0))
    assert hourly(spark, doubled, chunk_rows, drop_landed_copies=False) == hourly(spark, rows)


def test_chunked_state_matches_one_window(spark):
    rng = random.Random(7)
    data = []
    for f in range(3):
        name = f"g/sensordata_traffic_2026-03-{2 + 7 * f:02d}_2026-03-{8 + 7 * f:02d}.json"
        for p in range(300):
            data.append((name, p, rng.choice([A, B]), rng.choice(["1", "2"]), "Car",
                         "2026-03-09T10:00:00Z", str(rng.choice([rng.randint(0, 50), rng.randint(0, 500)])), "30"))
    rows = spark.createDataFrame(data, SCHEMA)
    clean = clean_traffic(counted_traffic(rows))
    one = {(r.source_file, r.pos): (r.prev_counter, r.delta) for r in counter_deltas(clean).collect()}
    for chunk in (1, 7, 64):
        got = {(r.source_file, r.pos): (r.prev_counter, r.delta) for r in counter_deltas(clean, chunk_rows=chunk).collect()}
        assert got == one


def test_rising_counters_sum_to_last_minus_first(spark):
    rng = random.Random(3)
    counters, c = [], 1000
    for _ in range(200):
        c += rng.randint(0, 9)
        counters.append(c)
    data = [(FILE, p, A, "1", "Car", "2025-12-06T10:00:00Z", str(v), "30") for p, v in enumerate(counters)]
    clean = clean_traffic(counted_traffic(spark.createDataFrame(data, SCHEMA)))
    total = counter_deltas(clean, chunk_rows=16).agg(F.sum("delta")).first()[0]
    assert total == counters[-1] - counters[0]


def _write_tables(spark, folder, rows):
    rows.write.mode("overwrite").parquet(f"{folder}/traffic_readings.parquet")


def test_dense_and_sparse_jobs(spark, scratch):
    from kerbside.plans.traffic import traffic_hourly_dense, traffic_hourly_sparse

    _write_tables(spark, scratch, fixture_rows(spark))
    week = dict(week_start=dt.date(2025, 12, 6), week_end=dt.date(2025, 12, 12))
    dense = traffic_hourly_dense(spark, scratch, out_dir=f"{scratch}/dense", **week).orderBy("datetime").collect()
    assert len(dense) == 168
    assert (dense[0].traffic_pkw_total, dense[0].traffic_pkw_avg_speed) == (15, 35.0)
    assert (dense[2].traffic_pkw_total, dense[2].traffic_pkw_avg_speed) == (0, None)
    sparse = traffic_hourly_sparse(spark, scratch, out_dir=f"{scratch}/sparse", **week).collect()
    assert [r.traffic_pkw_total for r in sparse] == [15, 10, 3, 25]


def test_carried_values_cross_chunk_boundaries(spark):
    data = [(FILE, p, A, str(p % 2), "Car", f"2025-12-06T{p // 6:02d}:{(p * 7) % 60:02d}:00Z", str(10 * p), "30")
            for p in range(40)]
    clean = clean_traffic(counted_traffic(spark.createDataFrame(data, SCHEMA)))
    one = {(r.pos): (r.prev_counter, r.prev_datetime) for r in counter_deltas(clean, carry=("datetime",)).collect()}
    small = {(r.pos): (r.prev_counter, r.prev_datetime)
             for r in counter_deltas(clean, chunk_rows=3, carry=("datetime",)).collect()}
    assert small == one and one[5][0] == 30 and one[0] == (None, None)


def test_hot_zone_split_into_chunks_matches_brute_force(spark):
    rng = random.Random(11)
    files = ["g/sensordata_traffic_2026-03-02_2026-03-08.json", "g/sensordata_traffic_2026-03-09_2026-03-15.json"]
    data, counters, c = [], [], 0
    for f in files:
        for p in range(15000):
            c = 0 if rng.random() < 0.001 else c + rng.randint(0, 3)
            data.append((f, p, A, "1", "Car", "2026-03-09T10:00:00Z", str(c), "30"))
            counters.append(c)
    expected, prev = [], None
    for v in counters:
        expected.append(0 if prev is None else (v if v < prev else v - prev))
        prev = v
    clean = clean_traffic(counted_traffic(spark.createDataFrame(data, SCHEMA), drop_landed_copies=False))
    got = counter_deltas(clean, chunk_rows=1000).select("source_file", "pos", "delta").collect()
    order = {(f, p): i for i, (f, p, *_rest) in enumerate(data)}
    deltas = [0] * len(data)
    for r in got:
        deltas[order[(r.source_file, r.pos)]] = r.delta
    assert deltas == expected
