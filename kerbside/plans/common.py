"""Helpers shared by the jobs: table loading, run folders, materialised results and reports."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.errors import DataQualityError
from kerbside.session import configure, job_home, new_run
from kerbside.sources.tables import read_table

log = logging.getLogger("kerbside")

CURRENT = "_current"


def current_outputs(spark: SparkSession, home: str) -> str:
    """The folder with the outputs of the last run published below ``home`` (the ``out_dir`` of a job)."""
    home = home.rstrip("/")
    return f"{home}/{spark.read.parquet(f'{home}/{CURRENT}').agg(F.max_by('run', 'at')).first()[0]}"


class Run:
    """One run of a job: its session, input folder and output folder.

    Every run writes to a folder of its own below the job's (``out_dir``, or one below the checkpoint root).
    ``publish`` then puts its outputs in the place of an earlier run's: ``current_outputs`` leads to them.
    So a reader never meets half an output, and a run that fails leaves the earlier one in place.
    """

    def __init__(self, spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None):
        self.spark = configure(spark)
        self.job = job
        self.data_dir = data_dir
        self.home = job_home(spark, job, data_dir, out_dir)
        self.folder = new_run(self.home)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def publish(self) -> None:
        """Make this run's outputs the current ones, replacing those of the run before."""
        entry = [(time.time_ns(), self.folder.rsplit("/", 1)[1])]
        self.spark.createDataFrame(entry, "at bigint, run string").coalesce(1).write.mode("append").parquet(f"{self.home}/{CURRENT}")

    def materialise(self, df: DataFrame, name: str, partition_by=None) -> DataFrame:
        """Write ``df`` as Parquet below the run folder and read it back (cuts the lineage).

        Run folders are new for every run; an existing path is an error, never overwritten.

        With ``partition_by`` the rows of a partition value are brought together first, in as many
        tasks as their size asks for.
        """
        if partition_by:
            df = df.hint("rebalance", *[F.col(c) for c in partition_by])
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name)).select(*df.columns)

    def report(self, df: DataFrame, name: str) -> DataFrame:
        """Keep a report table with the run's outputs and log a short line about it."""
        out = self.materialise(df, f"reports/{name}")
        log.info("%s: report %s written to %s", self.job, name, self.path(f"reports/{name}"))
        return out


def fail_if_any(df: DataFrame, label: str, sample_col: str, limit: int = 5) -> None:
    """Raise when ``df`` has rows: the message gives their count and up to ``limit`` values."""
    stats = df.agg(F.count(F.lit(1)).alias("n")).first()
    if stats["n"]:
        examples = [r[0] for r in df.select(sample_col).limit(limit).collect()]
        raise DataQualityError(f"{label}: {stats['n']} rows, for example {examples}", examples)
