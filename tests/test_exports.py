"""Exported CSV files: datetime votes, per-file checks, merging hours and the CSV round trip."""

import datetime as dt

FOLDER = "exports/site_1/2025-09-08_bis_2025-09-14"
HOURS = [dt.datetime(2025, 9, 8) + dt.timedelta(hours=h) for h in range(168)]


def lines_of(spark, files):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_densify_is_idempotent(spark):
    from kerbside.operators.grid import densify, hour_grid

    grid = hour_grid(spark, dt.date(2025, 9, 8), dt.date(2025, 9, 8))
    frame = spark.createDataFrame([(HOURS[3], 1.0), (HOURS[30], 2.0)], "datetime timestamp_ntz, v double")
    once = densify(frame, grid)
    twice = densify(once, grid)
    assert sorted(once.collect()) == sorted(twice.collect()) and once.count() == 24
