"""Shared storage for runs: where jobs stage, publish and checkpoint.

Everything a job writes goes under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), read from the session.  Only a local session
without that setting gets a private temporary folder, as tests do; on a
cluster a missing setting is an error rather than a silent write to one
machine's disk.
"""

import datetime
import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, shared by all executors."""
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder is None:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
            folder = sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="hexagone-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def run_id() -> str:
    """A sortable, unique name for one run."""
    now = datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/{purpose}/{run_id()}"
