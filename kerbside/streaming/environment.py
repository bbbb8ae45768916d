"""Environment hourly means kept current as readings or slice files arrive.

Per (site, file, hour, parameter) the jobs keep additive partial sums (sum of values, count;
a NaN value makes the sum NaN). An hour's value is then recomputed from every partial of its
day, as the plain mean of the non-NaN per-file means, and its day partition rewritten.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.cleaning import NO_DATE, clean_environment, drop_copies
from kerbside.operators.geo import assign_sites
from kerbside.operators.joins import bounded_broadcast
from kerbside.presets import ALLOWED_PARAMETERS, BOX_TOLERANCE
from kerbside.functions import is_number, iso_timestamp, number_value
from kerbside.session import configure, state_folder
from kerbside.sources.manifest import SLICE_FILE_PATTERN
from kerbside.sources.tables import read_table
from kerbside.streaming.state import (
    SNAPSHOT_EVERY, latest_days, read_optional, read_versions, snapshot_when_due, stream_source, write_version,
)

# Keep state in RocksDB; a micro-batch then stores only what it changed, and counts no rows for metrics.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
STATE_PARTITIONS = 32  # at most, unless the cluster has more than half as many cores: each one is stored in every micro-batch
WATERMARKED_BATCHES = 10  # more than elsewhere: the watermark moves between micro-batches only
BATCH_BYTES = 1 << 40  # slice files worked on at once by the incremental job
RESULT_SCHEMA = "site_id bigint, datetime timestamp_ntz, parameter string, value double"


def _prefilter(env: DataFrame, parameters=ALLOWED_PARAMETERS) -> DataFrame:
    return (env.where(F.col("parameter").isin(list(parameters)) & F.col("timestamp").isNotNull()
                      & F.col("value").isNotNull())
            .select("source_file", "pos", "device", "lat", "lon", "parameter", "timestamp", "value"))


def _typed(rows: DataFrame, sites: DataFrame, tolerance: float) -> DataFrame:
    return (assign_sites(rows, sites, tolerance)
            .withColumn("datetime", iso_timestamp("timestamp"))
            .withColumn("number", number_value("value"))
            .withColumn("is_number", is_number("value")))


def file_partials(clean: DataFrame) -> DataFrame:
    """(site, file, hour, parameter) -> sum and count of values, with the day of the hour."""
    return (clean.groupBy("site_id", "source_file", "hour", "parameter")
            .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"))
            .withColumn("day", F.to_date("hour")))


def finish_hours(partials: DataFrame) -> DataFrame:
    """Per-file means from their sums (one row per file, hour and parameter), then the plain mean of the non-NaN ones."""
    per_file = partials.withColumn("mean", F.col("total") / F.col("readings"))
    return (per_file.groupBy("site_id", F.col("hour").alias("datetime"), "parameter", "day")
            .agg(F.avg(F.when(~F.isnan("mean"), F.col("mean"))).alias("value")))


def _refresh(spark: SparkSession, folder: str, version: int) -> None:
    """Rewrite, as version ``version``, every day the partials of that version touch.

    A file that was worked out anew counts with its latest partials only.
    """
    partials = read_versions(spark, f"{folder}/partials")
    if partials is None:
        return
    days = [r["day"] for r in partials.where(F.col("v") == version).select("day").distinct().collect()]
    if days:
        touched = partials.where(F.col("day").isin(days))
        newest = touched.groupBy("source_file").agg(F.max("v").alias("v"))
        hours = finish_hours(touched.join(newest, ["source_file", "v"], "left_semi").drop("v"))
        write_version(hours, f"{folder}/hourly", version, partition_by=("day",))


def _add_files(rows: DataFrame, sites: DataFrame, tolerance: float, folder: str, version: int, snapshot_every: int) -> None:
    """Bring the hourly table up to date with whole slice files, given all their readings."""
    for table, newest_per in (("partials", "source_file"), ("hourly", "day")):
        snapshot_when_due(rows.sparkSession, f"{folder}/{table}", version, newest_per, ("day",), snapshot_every)
    # Two outputs read the candidates; what is lost with an executor is computed again.
    cand = _typed(drop_copies(rows, landed=rows), sites, tolerance).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_version(cand.where(F.col("datetime").isNull()).select("source_file", "pos", "timestamp").distinct(),
                      f"{folder}/quarantine", version)
        write_version(file_partials(clean_environment(cand)), f"{folder}/partials", version, partition_by=("day",))
    finally:
        cand.unpersist()
    _refresh(rows.sparkSession, folder, version)


def _result(spark: SparkSession, folder: str) -> DataFrame:
    table = latest_days(spark, f"{folder}/hourly")
    if table is None:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return table.select("site_id", "datetime", "parameter", "value")


def process_environment_batch(batch: DataFrame, batch_id: int, folder: str, sites: DataFrame,
                              tolerance: float = BOX_TOLERANCE, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """One micro-batch: keep its readings and work out anew every slice file that it touches.

    Readings are stored by the day in their file's name, so only the touched days are read again.
    Copies are dropped within a file, whichever batch they came in.
    """
    spark = batch.sparkSession
    slice_day = F.coalesce(F.try_to_date(F.regexp_extract("source_file", SLICE_FILE_PATTERN, 2)), F.lit(NO_DATE).cast("date"))
    write_version(_prefilter(batch).withColumn("slice_day", slice_day), f"{folder}/rows", batch_id,
                  partition_by=("slice_day",))
    rows = read_versions(spark, f"{folder}/rows")
    if rows is None:
        return
    new = rows.where(F.col("v") == batch_id)
    days = [r["slice_day"] for r in new.select("slice_day").distinct().collect()]
    if days:
        whole = rows.where(F.col("slice_day").isin(days)).join(new.select("source_file").distinct(), "source_file", "left_semi")
        _add_files(whole.drop("v", "slice_day"), sites, tolerance, folder, batch_id, snapshot_every)


def streaming_environment_hourly(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                 files_per_batch: int | None = None, tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Hourly site means from environment readings read as a stream, late readings included.

    Readings may arrive in any order and repeatedly. Kept readings with invalid timestamps go to
    ``quarantine`` (a file's latest version counts). Returns the hourly table once all input is consumed.
    """
    configure(spark)
    folder = state_dir or state_folder(spark, "streaming_environment_hourly", data_dir)
    sites = read_table(spark, data_dir, "sites")
    source = stream_source(spark, data_dir, "env_readings", files_per_batch)
    query = (source.where(F.col("source_file").rlike(SLICE_FILE_PATTERN)).writeStream
             .foreachBatch(lambda batch, batch_id: process_environment_batch(batch, batch_id, folder, sites, tolerance))
             .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return _result(spark, folder)


def streaming_environment_watermarked(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                      lateness: str = "24 hours", files_per_batch: int | None = None,
                                      tolerance: float = BOX_TOLERANCE) -> DataFrame:
    """Hourly site means emitted once per hour, after ``lateness`` has passed in event time.

    The bound must exceed a slice (8 hours) and its usual delivery delay, since gateways deliver the
    same slice one after another. Readings arriving later are dropped by the watermark. As in the other hourly
    tables an hour's value is the plain mean of its non-NaN per-file means; both aggregation
    levels are stateful and emit in append mode once the watermark passes the hour. Returns the
    emitted rows once all input is consumed.
    """
    configure(spark)
    for key, value in STATE_STORE.items():
        spark.conf.set(key, value)
    folder = state_dir or state_folder(spark, "streaming_environment_watermarked", data_dir)
    sites = read_table(spark, data_dir, "sites")
    source = stream_source(spark, data_dir, "env_readings", files_per_batch, WATERMARKED_BATCHES)
    typed = (_prefilter(source)
             .withColumn("datetime", iso_timestamp("timestamp").cast("timestamp"))
             .withColumn("number", number_value("value"))
             .where(F.col("datetime").isNotNull() & F.col("number").isNotNull())
             .withWatermark("datetime", lateness)
             .dropDuplicatesWithinWatermark(["source_file", "pos"]))
    per_file = (assign_sites(typed, sites, tolerance)
                .withColumn("parameter", F.replace(F.col("parameter"), F.lit("_PT10S"), F.lit("")))
                .groupBy("site_id", "source_file", F.window("datetime", "1 hour").alias("hour"), "parameter")
                .agg(F.avg("number").alias("mean")))
    hourly = (per_file.groupBy("site_id", F.col("hour"), "parameter")
              .agg(F.avg(F.when(~F.isnan("mean"), F.col("mean"))).alias("value"))
              .select("site_id", F.col("hour.start").cast("timestamp_ntz").alias("datetime"), "parameter", "value"))
    # A stream keeps the settings that it starts with, and its number of state partitions for good.
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    most = max(STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    spark.conf.set("spark.sql.shuffle.partitions", min(int(partitions), most))
    try:
        query = (hourly.writeStream.outputMode("append").format("parquet")
                 .option("path", f"{folder}/hourly").option("checkpointLocation", f"{folder}/checkpoint")
                 .trigger(availableNow=True).start())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    query.awaitTermination()
    table = read_optional(spark, f"{folder}/hourly")
    return table.select("site_id", "datetime", "parameter", "value") if table is not None \
        else spark.createDataFrame([], RESULT_SCHEMA)


def next_files(pending: DataFrame, batch_bytes: int) -> DataFrame | None:
    """The files of the earliest days of arrival that together stay within ``batch_bytes``.

    At least one day's files, so that every run gets on; None when nothing is pending. Only the
    bytes per day reach the driver. Files without a time of arrival come first.
    """
    arrived = F.to_date("received_at")
    days = pending.groupBy(arrived.alias("day")).agg(F.sum("size_bytes").alias("size")).orderBy("day").collect()
    if not days:
        return None
    last, total = days[0]["day"], days[0]["size"] or 0
    for day in days[1:]:
        total += day["size"] or 0
        if total > batch_bytes:
            break
        last = day["day"]
    due = arrived.isNull() if last is None else arrived.isNull() | (arrived <= F.lit(last))
    return pending.where(due).select("file_name").distinct()


def environment_hourly_incremental(spark: SparkSession, data_dir: str, state_dir: str | None = None,
                                   batch_bytes: int = BATCH_BYTES, max_batches: int | None = None,
                                   tolerance: float = BOX_TOLERANCE, snapshot_every: int = SNAPSHOT_EVERY) -> DataFrame:
    """Keep the all-site hourly table current as slice files arrive (received_at order).

    Each batch takes the next unprocessed files, as many days of arrival as ``batch_bytes`` holds,
    writes their per-file partial sums, rewrites the days they touch, and records the files as
    processed last. After a stop the next run redoes the unrecorded batch under the same id, so
    nothing is counted twice. ``max_batches`` bounds one run (None: until every file is processed).
    Sums, hours and processed names are gathered into a snapshot every ``snapshot_every`` batches or more.
    """
    configure(spark)
    folder = state_dir or state_folder(spark, "environment_hourly_incremental", data_dir)
    files = (read_table(spark, data_dir, "env_files").where(F.col("file_name").rlike(SLICE_FILE_PATTERN))
             .select("file_name", "received_at", "size_bytes"))
    env = read_table(spark, data_dir, "env_readings")
    sites = read_table(spark, data_dir, "sites")
    done = 0
    while max_batches is None or done < max_batches:
        processed = read_versions(spark, f"{folder}/processed")
        pending = files if processed is None else files.join(processed.select("file_name"), "file_name", "left_anti")
        chosen = next_files(pending, batch_bytes)
        if chosen is None:
            break
        batch_id = 0 if processed is None else (processed.agg(F.max("v")).first()[0] + 1)
        # Written first: files listed while the batch runs wait for the next one.
        write_version(chosen, f"{folder}/chosen", batch_id)
        names = read_versions(spark, f"{folder}/chosen").where(F.col("v") == batch_id).select("file_name")
        rows = _prefilter(env).join(bounded_broadcast(names.withColumnRenamed("file_name", "source_file")), "source_file", "left_semi")
        _add_files(rows, sites, tolerance, folder, batch_id, snapshot_every)
        snapshot_when_due(spark, f"{folder}/processed", batch_id, "file_name", every=snapshot_every)
        write_version(names, f"{folder}/processed", batch_id)
        done += 1
    return _result(spark, folder)
