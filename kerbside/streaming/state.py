"""Append-only versioned tables below a job folder, for state and upserted results.

Nothing is ever deleted. A write appends one attempt of a version (``v``) in its own folder,
then appends a commit row naming it; readers use the last committed attempt of each version.
An attempt that failed half-way has no commit row and is ignored, and a replayed batch simply
commits a newer attempt. Hourly results are upserted by day: a batch writes the days it
touched as a new version, and readers take each day from its latest version.

So that a long-lived job need not read ever more small versions, a snapshot gathers what still counts
of all versions before a given one. Later versions go to a folder of their own beside it, and readers
open only these two. Folders that a newer snapshot has replaced are read no more and may be removed.
"""

from __future__ import annotations

import math
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.sources.tables import read_table

COMMITS = "_commits"
SNAPSHOTS = "_snapshots"
SNAPSHOT_EVERY = 64  # versions, at least
BACKLOG_BATCHES = 4  # micro-batches in which all files of a table are taken, at most


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing was written there yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def _current(spark: SparkSession, path: str) -> tuple[str, str | None, int]:
    """The folder that takes new versions, the snapshot that they build on, and the first version not in it."""
    snapshots = read_optional(spark, f"{path}/{SNAPSHOTS}")
    if snapshots is None:
        return path, None, 0
    last = snapshots.agg(F.max_by(F.struct("name", "below"), "name").alias("s")).first()["s"]
    folder = f"{path}/_from-{last['name']}"
    return f"{folder}/versions", f"{folder}/snapshot", last["below"]


def _attempt() -> str:
    """A name that sorts behind all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, version: int, column: str = "v", partition_by=()) -> None:
    """Append one attempt of ``version`` and commit it once its data is complete."""
    spark = df.sparkSession
    path, attempt = _current(spark, path)[0], _attempt()
    out = df.withColumn(column, F.lit(version)).withColumn("attempt", F.lit(attempt))
    if partition_by:
        out = out.hint("rebalance", *[F.col(c) for c in partition_by])
    out.write.mode("append").partitionBy(column, "attempt", *partition_by).parquet(path)
    (spark.createDataFrame([(version, attempt)], f"{column} bigint, attempt string")
     .write.mode("append").parquet(f"{path}/{COMMITS}"))


def read_versions(spark: SparkSession, path: str, column: str = "v") -> DataFrame | None:
    """Rows of every version's last committed attempt (None when nothing is committed).

    Of the versions in a snapshot only the rows that it kept are left.
    """
    folder, snapshot, _ = _current(spark, path)
    before = read_optional(spark, snapshot) if snapshot else None
    commits = read_optional(spark, f"{folder}/{COMMITS}")
    if commits is None:
        return before
    latest = commits.groupBy(column).agg(F.max("attempt").alias("attempt"))
    if before is not None:  # a version written again since then replaces its rows
        before = before.join(latest, column, "left_anti")
    data = read_optional(spark, folder)
    if data is None:
        return before
    since = data.join(latest, [column, "attempt"], "left_semi").drop("attempt")
    return since if before is None else before.unionByName(since)


def take_snapshot(spark: SparkSession, path: str, below: int, newest_per: str, column: str = "v", partition_by=()) -> None:
    """Gather, for each value of ``newest_per``, the rows of its newest version among those below ``below``.

    Versions from ``below`` on have to be written again. The snapshot counts once its data is complete;
    after a stop half-way readers go on with the one before.
    """
    table = read_versions(spark, path, column)
    if table is None:
        return
    table = table.where(F.col(column) < below)
    newest = table.groupBy(newest_per).agg(F.max(column).alias(column))
    rows = table.join(newest, [newest_per, column], "left_semi")
    if partition_by:
        rows = rows.hint("rebalance", *[F.col(c) for c in partition_by])
    name = _attempt()
    rows.write.partitionBy(*partition_by).parquet(f"{path}/_from-{name}/snapshot")
    (spark.createDataFrame([(name, below)], "name string, below bigint").coalesce(1)
     .write.mode("append").parquet(f"{path}/{SNAPSHOTS}"))


def snapshot_when_due(spark: SparkSession, path: str, version: int, newest_per: str, partition_by=(),
                      every: int = SNAPSHOT_EVERY) -> None:
    """Take a snapshot before ``version`` is written, if enough versions have come since the last one.

    These are ``every`` and a quarter of all before, so all snapshots together stay within a few times the last one's size.
    """
    below = _current(spark, path)[2]
    if version - below >= max(every, below // 4):
        take_snapshot(spark, path, version, newest_per, partition_by=partition_by)


def state_before(spark: SparkSession, path: str, version: int, column: str = "v") -> DataFrame | None:
    """The latest committed state version strictly below ``version`` (None when there is none)."""
    table = read_versions(spark, path, column)
    if table is None:
        return None
    earlier = table.where(F.col(column) < version)
    latest = earlier.agg(F.max(column)).first()[0]
    if latest is None:
        return None
    return earlier.where(F.col(column) == latest).drop(column)


def latest_days(spark: SparkSession, path: str, column: str = "v") -> DataFrame | None:
    """An upserted table: each ``day`` from the latest committed version that wrote it."""
    table = read_versions(spark, path, column)
    if table is None:
        return None
    newest = table.groupBy("day").agg(F.max(column).alias(column))
    return table.join(newest, ["day", column], "left_semi").drop(column)


def stream_source(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None,
                  backlog_batches: int = BACKLOG_BATCHES) -> DataFrame:
    """A landed table read as a stream of its files (``max_files`` files per micro-batch).

    Every micro-batch has fixed costs and may read kept rows again. So by default it takes as many files
    as it needs to be through with the whole table in ``backlog_batches``, however many files there are.

    A table stored as one file (not a folder of parts) cannot be a stream path itself; it is
    streamed from its folder, filtered to that file name. Spark's own file listing tells the
    two apart on any storage.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    batch = read_table(spark, data_dir, name)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema).option(
        "maxFilesPerTrigger", max_files or max(1, math.ceil(len(files) / backlog_batches)))
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)
