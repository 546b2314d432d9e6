"""Session settings and the shared working folder.

Jobs write their outputs (quarantine, alert topic, archive, checkpoints) under
a working folder that every executor can reach. On a cluster that folder is
the one named by ``spark.checkpoint.dir``; jobs read it from the session and
never fall back to a machine-local temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC session (labels and wall times), AQE for
# runtime coalescing and skew splitting, and Snappy Parquet.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.compression.codec": "snappy",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the jobs depend on to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent on a local master (a single machine, as in
    tests) a fresh scratch folder is named and recorded in the session; on a
    cluster a missing setting is an error, never a machine-local guess.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="vitalstream-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{checkpoint_root(spark)}/vitalstream/{job}/{uuid.uuid4().hex}"


def table_path(folder: str, name: str) -> str:
    """Path of a named table file (or folder) inside a data folder."""
    return os.path.join(folder, f"{name}.parquet")


def ship_python_code() -> None:
    """Send this package's code to Python workers with each task.

    The few steps that run Python on executors (publishing objects, the
    window extension point) pickle their functions by value, so executors do
    not need the package installed or on their path.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__package__ or "vitalstream"])
