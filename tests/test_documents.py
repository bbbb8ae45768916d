"""Pushed documents: strict JSON, number text as written, and outputs without rows."""

import pytest

from kerbside.functions import iso_timestamp
from kerbside.plans.environment import environment_hourly_all_sites
from kerbside.session import dataset_key

# Made up for the test; the last six are deliberately not valid JSON.
BODIES = {
    "numbers": r'{"sensordata": [{"value": 1.50, "lat": 1e3, "lon": -0.12345678901234567890, "zoneId": 7, "type": "a \"5\" -6 b"}]}',
    "again": '{"sensordata": [{"value": "7"}], "sensordata": [{"value": "8"}]}',
    "cut": '{"sensordata": [{"value": 1',
    "trailing": '{"sensordata": []} x',
    "two": '{"sensordata": []}, {"sensordata": []}',
    "quotes": "{'sensordata': []}",
    "control": '{"sensordata": [{"value": "a\nb"}]}',
    "empty": "",
}


@pytest.fixture()
def documents(spark):
    return spark.createDataFrame(list(BODIES.items()), "source_file string, body string")


def test_hourly_table_without_a_kept_reading_is_empty(spark, data_root, scratch):
    for name in ("sites", "env_readings", "env_files"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.limit(0 if name == "env_readings" else 10**6).write.parquet(f"{scratch}/{name}.parquet")
    assert environment_hourly_all_sites(spark, scratch).count() == 0


def test_timestamp_text_must_end_with_the_time(spark):
    rows = spark.createDataFrame([("2026-03-09T07:05:10\n",), ("2026-03-09T07:05:10",)], "t string")
    assert [r[0] is None for r in rows.select(iso_timestamp("t")).collect()] == [True, False]


def test_state_key_of_an_address_does_not_depend_on_the_working_folder(monkeypatch, scratch):
    before = dataset_key("store://bucket/tables"), dataset_key("tables")
    monkeypatch.chdir(scratch)
    assert dataset_key("store://bucket/tables/") == before[0] and dataset_key("tables") != before[1]
