"""Hourly values as they stood after each delivery.

An hour's value changes when a further slice file with readings of that hour arrives. The history keeps
every state with the time it held, so a report can be made again as of any moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators.grid import ntz
from kerbside.operators.joins import bounded_broadcast
from kerbside.plans.environment import ENVIRONMENT_HOURLY_ALL_SITES_SQL, all_sites_file_means
from kerbside.session import configure
from kerbside.sources.tables import read_table

VALUE = ["site_id", "datetime", "parameter"]


def value_versions(file_means: DataFrame, received: DataFrame) -> DataFrame:
    """Versions of each value from per-file means and the files' arrival times (``file_name``, ``received_at``).

    One row per value and arrival time: files that arrived together make one version, and files without an
    arrival time count for none. ``value`` is the mean of the file means so far that are numbers.
    """
    number = F.when(~F.isnan("mean"), F.col("mean"))
    arrivals = (
        file_means.join(bounded_broadcast(received.select(F.col("file_name").alias("source_file"), "received_at")), "source_file")
        .groupBy("site_id", F.col("hour").alias("datetime"), "parameter", "received_at")
        .agg(F.count("*").alias("files"), F.sum(number).alias("total"), F.count(number).alias("numbers")))
    in_order = Window.partitionBy(*VALUE).orderBy("received_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    return arrivals.select(
        *VALUE, F.col("received_at").alias("valid_from"), F.lead("received_at").over(in_order).alias("valid_to"),
        F.sum("files").over(so_far).alias("files"),
        F.try_divide(F.sum("total").over(so_far), F.sum("numbers").over(so_far)).alias("value"))


def hourly_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every hourly value of every site with the time from which and until which it held."""
    configure(spark)
    return value_versions(all_sites_file_means(spark, data_dir), read_table(spark, data_dir, "env_files"))


def values_as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The hourly table as it stood at ``moment``: (site_id, datetime, parameter, value)."""
    at = ntz(moment)
    return history.where((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at))).select(*VALUE, "value")


# Reference SQL (DuckDB), used by the tests to check the Spark job: each version from all files up to it.
HOURLY_VALUE_HISTORY_SQL = f"""{ENVIRONMENT_HOURLY_ALL_SITES_SQL[:ENVIRONMENT_HOURLY_ALL_SITES_SQL.rindex("SELECT site_id")]},
r AS (SELECT fm.*, f.received_at FROM fm JOIN env_files f ON f.file_name = fm.source_file),
v AS (SELECT DISTINCT site_id, hour, parameter, received_at FROM r)
SELECT v.site_id, v.hour AS datetime, v.parameter, v.received_at AS valid_from,
       (SELECT min(n.received_at) FROM v n WHERE n.site_id = v.site_id AND n.hour = v.hour AND n.parameter = v.parameter
                                             AND n.received_at > v.received_at) AS valid_to,
       count(*) AS files, avg(CASE WHEN NOT isnan(r.mean) THEN r.mean END) AS value
FROM v JOIN r ON r.site_id = v.site_id AND r.hour = v.hour AND r.parameter = v.parameter AND r.received_at <= v.received_at
GROUP BY ALL"""
