"""Session settings and the shared folder that jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: instants are shown in UTC, AQE re-plans joins and
# shuffle sizes at run time and splits skewed join partitions.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "cadence", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the defaults above plus any overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime-settable defaults to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings cannot change on a live session
            pass


_local_folders: dict[int, str] = {}


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, shared by every executor.

    The setting is read from the session. When it is absent and the session runs in local
    mode, one fresh folder per context is made and used as the checkpoint folder; on a
    cluster the setting must be provided.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        key = id(sc)
        if key not in _local_folders:
            _local_folders[key] = tempfile.mkdtemp(prefix="cadence-")
        folder = _local_folders[key]
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of a job, below the shared folder."""
    root = shared_folder(spark).rstrip("/")
    return f"{root}/{job}/{uuid.uuid4().hex}"


def run_namespace(root: str) -> str:
    """A database name that only the run with the folder ``root`` (see :func:`run_folder`) uses."""
    job, run = root.rstrip("/").split("/")[-2:]
    return f"{job}_{run}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local path can be used with ``os`` functions."""
    return path[5:] if path.startswith("file:") else path


def exists(path: str) -> bool:
    return os.path.exists(local_path(path))
