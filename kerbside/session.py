"""Session helpers: settings the jobs rely on and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Layout version of stable state folders; a new layout never resumes state of an older one.
STATE_LAYOUT = "v7"

# Settings every job assumes. A zone-less clock needs a fixed session zone: hour
# truncation and date parts of TIMESTAMP_NTZ values must not move with daylight saving.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object that names a key twice is valid; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the session settings the jobs depend on; returns the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set on the cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs write their outputs and state below it"
        )
    return root.rstrip("/")


def dataset_key(data_dir: str) -> str:
    """A short stable key for a data folder, so state of different inputs never mixes.

    A local path counts by its absolute form; an address with a scheme is already absolute.
    """
    place = data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def new_run(folder: str) -> str:
    """A path for one more run's outputs below ``folder``."""
    return f"{folder.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def job_home(spark: SparkSession, job: str, data_dir: str, out_dir: str | None = None) -> str:
    """Folder that all runs of a job over one input share: ``out_dir`` if given, else below the checkpoint root."""
    return out_dir.rstrip("/") if out_dir else f"{checkpoint_root(spark)}/kerbside/{job}/{dataset_key(data_dir)}"


def state_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable folder of a job and input, for state that later runs resume from."""
    return f"{job_home(spark, job, data_dir)}/state-{STATE_LAYOUT}"
