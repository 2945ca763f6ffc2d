"""Session settings and the shared folders jobs write to.

The caller owns the SparkSession. Jobs only read two locations from it:

* the warehouse folder (`spark.sql.warehouse.dir`), where published tables go;
* the checkpoint folder (`spark.checkpoint.dir`), shared by the cluster, where
  streaming progress and staged intermediate tables go.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

# Settings every job in this library expects; `build_session` applies them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "loanlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings (for command-line use and tests)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder of published tables."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Shared folder for checkpoints and staged tables, as the cluster names it.

    When the session names none (a local run), a folder inside the
    warehouse is registered as the session's checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.sparkContext.getCheckpointDir()
        except Exception:  # no direct cluster context (Spark Connect): fall back to the warehouse
            configured = None
    if not configured:
        configured = f"{warehouse_dir(spark)}/_checkpoints"
        try:
            spark.sparkContext.setCheckpointDir(configured)
        except Exception:
            pass
    return configured.rstrip("/")


def job_folder(root: str, job: str, source: str) -> str:
    """A per-job, per-input subfolder, so jobs over different inputs never overwrite each other."""
    name = re.sub(r"[^A-Za-z0-9._-]+", "_", source.rstrip("/").split("/")[-1]) or "input"
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:8]
    return f"{root}/loanlake/{job}/{name}-{digest}"
