"""Session settings and shared storage locations.

Jobs never invent machine-local folders: checkpoints, stores and published
tables live under the folder the cluster names in ``spark.checkpoint.dir``
(or the session's warehouse when that setting is absent).
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job needs for correct and scalable plans. Time zone UTC makes
# day boundaries of zoned values agree with the event-time definitions; AQE
# coalesces small shuffle partitions and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "lakeline", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stores of this session.

    Reads ``spark.checkpoint.dir`` (or the checkpoint folder already set on the
    context). Only when neither is set does it choose a folder under the
    session's warehouse and register it as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return _strip_slash(configured)
    current = sc.getCheckpointDir()
    if current:
        return _strip_slash(current)
    root = _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/lakeline_checkpoints"
    sc.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job under the shared root."""
    return f"{shared_root(spark)}/lakeline_jobs/{job}/{uuid.uuid4().hex}"
