"""Traffic on the road: congestion, and how long pollution trails behind the cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions import floor_hour
from kerbside.operators.cleaning import TRAFFIC_DELTA_CTES_SQL
from kerbside.plans.analytics import JOIN_HOURLY_SQL, join_hourly
from kerbside.plans.common import Run
from kerbside.plans.traffic import clean_traffic_readings
from kerbside.session import configure

SLOW_KMH = 20.0


def congestion_episodes(spark: SparkSession, data_dir: str, slow_kmh: float = SLOW_KMH) -> DataFrame:
    """Stretches of slow car readings at each location without an hour's pause: start, end, readings and mean speed.

    Slow readings of one clock hour always belong together. So they are summed up by hour first, and only these sums
    are put in order; a busy location's readings are never gathered.
    """
    configure(spark)
    hours = (clean_traffic_readings(spark, data_dir)
             .where(F.col("datetime").isNotNull() & F.col("speed").between(0.0, slow_kmh))
             .groupBy("locationName", floor_hour("datetime").alias("hour"))
             .agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"), F.count("*").alias("n"), F.sum("speed").alias("total")))
    in_order = Window.partitionBy("locationName").orderBy("hour")
    pause = F.timestamp_diff("MICROSECOND", F.lag("last").over(in_order), F.col("first"))
    starts = F.when(pause < 3_600_000_000, 0).otherwise(1)
    return (hours.withColumn("starts", starts).withColumn("episode", F.sum("starts").over(in_order))
            .groupBy("locationName", "episode")
            .agg(F.min("first").alias("started"), F.max("last").alias("ended"), F.sum("n").alias("readings"),
                 (F.sum("total") / F.sum("n")).alias("avg_speed")).drop("episode"))


def traffic_no2_lag(spark: SparkSession, data_dir: str, max_hours: int = 24) -> DataFrame:
    """Correlation of hourly cars with the NO2 measured 0 to ``max_hours`` hours later, for every delay at once."""
    run = Run(spark, "traffic_no2_lag", data_dir)
    table = run.materialise(join_hourly(run.spark, data_dir).select("datetime", F.col("traffic_pkw_total").cast("double").alias("cars"), "NO2"), "hourly")
    delays = F.explode(F.sequence(F.lit(0), F.lit(max_hours))).alias("lag_hours")
    later = table.select("cars", "datetime", delays).select(
        "cars", "lag_hours", (F.col("datetime") + F.make_dt_interval(hours=F.col("lag_hours"))).alias("datetime"))
    pairs = later.join(table.where(F.abs("NO2") < float("inf")).select("datetime", "NO2"), "datetime")
    varied = (F.min("cars") < F.max("cars")) & (F.min("NO2") < F.max("NO2"))
    found = pairs.groupBy("lag_hours").agg(F.count("*").alias("pairs"), F.when(varied, F.corr("cars", "NO2")).alias("correlation"))
    return run.spark.range(max_hours + 1).withColumnRenamed("id", "lag_hours").join(found, "lag_hours", "left").select(
        "lag_hours", F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation")


# Reference SQL (DuckDB), used by the tests to check the Spark jobs.
CONGESTION_EPISODES_SQL = f"""WITH {TRAFFIC_DELTA_CTES_SQL},
s AS (SELECT locationName, datetime, speed,
             coalesce(datetime - lag(datetime) OVER (PARTITION BY locationName ORDER BY datetime) >= INTERVAL 60 MINUTES, true) AS starts
      FROM clean_traffic WHERE datetime IS NOT NULL AND speed BETWEEN 0 AND {SLOW_KMH}),
e AS (SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY locationName ORDER BY datetime, starts DESC ROWS UNBOUNDED PRECEDING) AS episode FROM s)
SELECT locationName, min(datetime) AS started, max(datetime) AS ended, count(*) AS readings, avg(speed) AS avg_speed
FROM e GROUP BY locationName, episode"""

TRAFFIC_NO2_LAG_SQL = f"""WITH j AS ({JOIN_HOURLY_SQL}), l AS (SELECT CAST(r AS BIGINT) AS lag_hours FROM range(25) t(r)),
p AS (SELECT l.lag_hours, CAST(a.traffic_pkw_total AS DOUBLE) AS cars, b.NO2 FROM l, j a JOIN j b ON b.datetime = a.datetime + to_hours(CAST(l.lag_hours AS INT))
      WHERE b.NO2 IS NOT NULL AND NOT isnan(b.NO2))
SELECT l.lag_hours, count(p.cars) AS pairs,
       CASE WHEN min(cars) < max(cars) AND min(NO2) < max(NO2) THEN corr(cars, NO2) END AS correlation
FROM l LEFT JOIN p USING (lag_hours) GROUP BY l.lag_hours"""
