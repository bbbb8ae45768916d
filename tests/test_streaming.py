"""Continuous jobs end equal to the batch jobs, however the input is split or restarted."""

import os

import pytest
from pyspark.sql import functions as F

from kerbside.plans.environment import all_sites_hourly
from kerbside.plans.traffic import all_locations_hourly
from kerbside.streaming.environment import environment_hourly_incremental, streaming_environment_hourly
from kerbside.streaming.traffic import streaming_traffic_hourly, traffic_counter_state_carryover


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def rows(df, keys):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[tuple(d[k] for k in keys)] = tuple(v for k, v in d.items() if k not in keys)
    return out


def assert_same(a, b):
    assert a.keys() == b.keys()
    for k in a:
        for x, y in zip(a[k], b[k]):
            assert x == y or (x is not None and y is not None and abs(x - y) <= 1e-9 * max(1.0, abs(x)))


TRAFFIC_KEYS = ("locationName", "datetime")
ENV_KEYS = ("site_id", "datetime", "parameter")


def test_traffic_stream_equals_batch_and_survives_rerun(spark, small, scratch):
    batch = rows(all_locations_hourly(spark, small), TRAFFIC_KEYS)
    first = rows(streaming_traffic_hourly(spark, small, state_dir=scratch), TRAFFIC_KEYS)
    again = rows(streaming_traffic_hourly(spark, small, state_dir=scratch), TRAFFIC_KEYS)
    assert_same(first, batch)
    assert_same(again, batch)


def test_weekly_carryover_equals_one_run(spark, small, scratch):
    batch = rows(all_locations_hourly(spark, small), TRAFFIC_KEYS)
    weeks = sorted({r[0] for r in spark.read.parquet(f"{small}/traffic_readings.parquet")
                    .select(F.regexp_extract("source_file", r"traffic_([0-9-]{10})_", 1)).distinct().collect()})
    import datetime as dt

    first_two = [dt.date.fromisoformat(w) for w in weeks[:2]]
    traffic_counter_state_carryover(spark, small, state_dir=scratch, weeks=first_two)
    done = rows(traffic_counter_state_carryover(spark, small, state_dir=scratch), TRAFFIC_KEYS)
    assert_same(done, batch)
    rerun = rows(traffic_counter_state_carryover(spark, small, state_dir=scratch, weeks=first_two[1:]), TRAFFIC_KEYS)
    assert_same(rerun, batch)


def test_environment_stream_equals_batch(spark, small, scratch):
    batch = rows(all_sites_hourly(spark, small), ENV_KEYS)
    assert_same(rows(streaming_environment_hourly(spark, small, state_dir=scratch), ENV_KEYS), batch)


def test_incremental_files_equal_batch_after_a_stop(spark, small, scratch):
    batch = rows(all_sites_hourly(spark, small), ENV_KEYS)
    environment_hourly_incremental(spark, small, state_dir=scratch, batch_bytes=1, max_batches=2)
    recorded = spark.read.parquet(f"{scratch}/processed").select("file_name").count()
    assert 0 < recorded < spark.read.parquet(f"{small}/env_files.parquet").count() / 2
    done = rows(environment_hourly_incremental(spark, small, state_dir=scratch), ENV_KEYS)
    assert_same(done, batch)
    assert_same(rows(environment_hourly_incremental(spark, small, state_dir=scratch), ENV_KEYS), batch)


def test_incremental_files_go_on_from_snapshots(spark, small, scratch):
    environment_hourly_incremental(spark, small, state_dir=scratch, batch_bytes=1, max_batches=5, snapshot_every=2)
    # Batches 2 and 4 took one each; the newest holds all before batch 4, and only that batch lies beside it.
    assert spark.read.parquet(f"{scratch}/partials/_snapshots").count() == 2
    newest = spark.read.parquet(f"{scratch}/partials/_snapshots").agg(F.max("name")).first()[0]
    tail = spark.read.parquet(f"{scratch}/partials/_from-{newest}/versions/_commits")
    assert [r.v for r in tail.collect()] == [4]
    done = rows(environment_hourly_incremental(spark, small, state_dir=scratch, snapshot_every=2), ENV_KEYS)
    assert_same(done, rows(all_sites_hourly(spark, small), ENV_KEYS))


def test_snapshots_keep_what_counts_and_survive_a_stop(spark, scratch, monkeypatch):
    from kerbside.streaming import state

    def write(version, *pairs):
        state.write_version(spark.createDataFrame(list(pairs), "day string, x int"), scratch, version, partition_by=("day",))

    def found(read=state.latest_days):
        return sorted((r.day, r.x) for r in read(spark, scratch).select(F.col("day").cast("string"), "x").collect())

    state.take_snapshot(spark, scratch, 5, "day")  # nothing there yet
    write(0, ("a", 1), ("b", 2))
    write(1, ("a", 3))
    state.take_snapshot(spark, scratch, 2, "day", partition_by=("day",))
    assert found() == found(state.read_versions) == [("a", 3), ("b", 2)]
    write(2, ("b", 4), ("c", 5))
    write(1, ("a", 6))  # run again after the snapshot
    assert found() == [("a", 6), ("b", 4), ("c", 5)]
    with monkeypatch.context() as m:  # the snapshot's data are written, but the run stops before it is listed
        m.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            state.take_snapshot(spark, scratch, 3, "day", partition_by=("day",))
    assert found() == [("a", 6), ("b", 4), ("c", 5)]
    state.take_snapshot(spark, scratch, 3, "day", partition_by=("day",))
    assert found() == found(state.read_versions) == [("a", 6), ("b", 4), ("c", 5)]


def test_environment_jobs_on_tables_with_nulls_and_repeated_rows(spark, data_root, scratch):
    odd = os.path.join(data_root, "odd")
    batch = rows(all_sites_hourly(spark, odd), ENV_KEYS)
    assert_same(rows(environment_hourly_incremental(spark, odd, state_dir=f"{scratch}/files"), ENV_KEYS), batch)
    assert_same(rows(streaming_environment_hourly(spark, odd, state_dir=f"{scratch}/stream"), ENV_KEYS), batch)


def test_watermarked_stream_emits_final_hours_only(spark, small, scratch):
    from kerbside.streaming.environment import streaming_environment_watermarked

    batch = rows(all_sites_hourly(spark, small), ENV_KEYS)
    emitted = rows(streaming_environment_watermarked(spark, small, state_dir=scratch), ENV_KEYS)
    assert emitted and set(emitted) <= set(batch)
    assert_same(emitted, {k: batch[k] for k in emitted})
    last = max(k[1] for k in batch)
    held_back = [k for k in batch if k not in emitted]
    assert all((last - k[1]).total_seconds() < 25 * 3600 for k in held_back)


def test_watermarked_stream_keeps_a_slice_that_gateways_deliver_in_turn(spark, small, scratch):
    import time

    from kerbside.streaming.environment import streaming_environment_watermarked

    # Made up from one gateway's files: three gateways deliver each slice of a day in successive files,
    # a file of a later day closes these hours, and a reading of the first day comes after that.
    source, data = spark.read.parquet(f"{small}/env_readings.parquet"), f"{scratch}/data"
    spark.read.parquet(f"{small}/sites.parquet").write.parquet(f"{data}/sites.parquet")
    day = source.where(F.col("source_file").rlike("2026-03-10_(00-08|08-16)") & F.col("timestamp").startswith("2026-03-10T"))
    renamed = lambda df, g: df.withColumn("source_file", F.regexp_replace("source_file", "^[^/]+", g))
    parts = [renamed(day.where(F.col("source_file").contains(s)), g) for s in ("_00-08", "_08-16") for g in ("g1", "g2", "g3")]
    later = source.where(F.col("source_file").contains("2026-03-13_00-08") & F.col("timestamp").startswith("2026-03-13T"))
    late = renamed(day.where(F.col("timestamp").startswith("2026-03-10T01")), "g4")
    punctual = f"{scratch}/punctual"
    spark.read.parquet(f"{small}/sites.parquet").write.parquet(f"{punctual}/sites.parquet")
    for part in (*parts, later, later.withColumn("pos", F.col("pos") + 10**6), late):
        part.coalesce(1).write.mode("append").parquet(f"{data}/env_readings.parquet")
        if part is not late:
            part.coalesce(1).write.mode("append").parquet(f"{punctual}/env_readings.parquet")
        time.sleep(1.1)
    first_day = lambda found: {k: v for k, v in found.items() if k[1].day == 10}
    emitted = rows(streaming_environment_watermarked(spark, data, state_dir=f"{scratch}/state"), ENV_KEYS)
    want = first_day(rows(all_sites_hourly(spark, punctual), ENV_KEYS))
    assert len(want) > 10
    assert_same(first_day(emitted), want)


def test_traffic_state_carries_across_micro_batches(spark, small, scratch):
    import time

    from kerbside.operators.cleaning import traffic_file_start

    source = spark.read.parquet(f"{small}/traffic_readings.parquet")
    weeks = sorted(r[0] for r in source.select(traffic_file_start(F.col("source_file"))).distinct().collect())
    data = f"{scratch}/data"
    for week in weeks:
        (source.where(traffic_file_start(F.col("source_file")) == F.lit(week)).coalesce(1)
         .write.mode("append").parquet(f"{data}/traffic_readings.parquet"))
        time.sleep(1.1)
    batch = rows(all_locations_hourly(spark, data), TRAFFIC_KEYS)
    streamed = rows(streaming_traffic_hourly(spark, data, state_dir=f"{scratch}/state", files_per_batch=1),
                    TRAFFIC_KEYS)
    assert len(weeks) > 1
    assert_same(streamed, batch)
    versions = spark.read.parquet(f"{scratch}/state/partials/_commits").select("v").distinct().count()
    assert versions == len(weeks)


def test_traffic_stream_of_interleaved_parts_in_reversed_order(spark, small, scratch):
    import time

    source, data = spark.read.parquet(f"{small}/traffic_readings.parquet"), f"{scratch}/data"
    state = f"{scratch}/state"
    parts = [source.where(F.col("pos") % 3 == i).orderBy(F.desc("source_file"), F.desc("pos")) for i in (2, 0, 1)]
    parts.append(source.where(F.col("pos") % 5 == 0))  # copies that arrive again
    for i, part in enumerate(parts):
        part.coalesce(1).write.mode("append").parquet(f"{data}/traffic_readings.parquet")
        time.sleep(1.1)
        if i == 1:  # stop after two parts, go on when all are there
            streaming_traffic_hourly(spark, data, state_dir=state)
    batch = rows(all_locations_hourly(spark, data), TRAFFIC_KEYS)
    assert_same(rows(streaming_traffic_hourly(spark, data, state_dir=state), TRAFFIC_KEYS), batch)
    assert_same(batch, rows(all_locations_hourly(spark, small), TRAFFIC_KEYS))


def test_environment_stream_out_of_order_with_replayed_copies(spark, small, scratch):
    import time

    source = spark.read.parquet(f"{small}/env_readings.parquet")
    data = f"{scratch}/data"
    spark.read.parquet(f"{small}/sites.parquet").write.parquet(f"{data}/sites.parquet")
    parts = [source.where(F.abs(F.hash("source_file")) % 3 == i) for i in (2, 0, 1)]
    parts.append(source.where(F.col("pos") % 5 == 0))  # a replayed landing: copies arrive in a later batch
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{data}/env_readings.parquet")
        time.sleep(1.1)
    batch = rows(all_sites_hourly(spark, data), ENV_KEYS)
    streamed = rows(streaming_environment_hourly(spark, data, state_dir=f"{scratch}/state", files_per_batch=1),
                    ENV_KEYS)
    assert_same(streamed, batch)


TRAFFIC_SCHEMA = ("source_file string, pos bigint, locationName string, zoneId string, type string, timestamp string, "
                  "counter string, avgSpeed string")


@pytest.mark.parametrize("rows", [
    [],
    # Made up: a first week without any car, then one reading per zone, then an increment.
    [("g/sensordata_traffic_2026-03-02_2026-03-08.json", 0, "a", "1", "Bus", "2026-03-02T10:00:00Z", "5", "20")],
    [("g/sensordata_traffic_2026-03-02_2026-03-08.json", 0, "a", "1", "Bus", "2026-03-02T10:00:00Z", "5", "20"),
     ("g/sensordata_traffic_2026-03-09_2026-03-15.json", 0, "a", "1", "Car", "2026-03-09T10:00:00Z", "5", "20"),
     ("g/sensordata_traffic_2026-03-16_2026-03-22.json", 0, "a", "1", "Car", "2026-03-16T10:00:00Z", "8", "30")],
])
def test_traffic_state_starts_without_cars(spark, scratch, rows):
    from kerbside.plans.traffic import all_locations_hourly
    from kerbside.streaming.traffic import streaming_traffic_hourly, traffic_counter_state_carryover

    table = f"{scratch}/traffic_readings.parquet"
    for part in ([r] for r in rows) if rows else [[]]:  # one file, so one micro-batch, each
        spark.createDataFrame(part, TRAFFIC_SCHEMA).coalesce(1).write.mode("append").parquet(table)
    want = sorted(map(tuple, all_locations_hourly(spark, scratch).collect()))
    assert len(want) == (len(rows) == 3)
    assert sorted(map(tuple, streaming_traffic_hourly(spark, scratch, state_dir=f"{scratch}/stream").collect())) == want
    assert sorted(map(tuple, traffic_counter_state_carryover(spark, scratch, state_dir=f"{scratch}/weeks").collect())) == want
