"""Session helpers: building a session and locating shared folders.

Jobs never invent machine-local scratch space.  Streaming checkpoints and
lineage cuts go under ``spark.checkpoint.dir`` when the cluster sets it;
otherwise they go under the session's warehouse directory, which on a cluster
is shared storage as well.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "climetric", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _strip_slash(path: str) -> str:
    return path[:-1] if path.endswith("/") else path


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for streaming checkpoints and lineage cuts."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = _context_checkpoint_dir(spark)
    if configured:
        return _strip_slash(configured)
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir")) + "/_checkpoints"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The SparkContext's checkpoint folder; None when unset or without a local context (Spark Connect)."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of the warehouse (external tables, exports, quarantine)."""
    return _strip_slash(spark.conf.get("spark.sql.warehouse.dir"))


def new_run_folder(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh, unique folder for one run of a job (never reused, never shared)."""
    base = root or checkpoint_root(spark)
    return f"{base}/{purpose}/{uuid.uuid4().hex}"
