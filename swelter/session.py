"""Spark session defaults and the shared output folder.

Jobs write their tables under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster), in a
``swelter`` subfolder. The setting is read from the running session; only a
single-machine (``local``) session without it gets a scratch folder.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for.
DEFAULT_CONF = {
    # Times in the data are wall-clock UTC; keep every conversion zone-free.
    "spark.sql.session.timeZone": "UTC",
    # Adaptive execution: coalesce small shuffle partitions, split skewed
    # join partitions, and re-plan joins from measured sizes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Text parsing relies on ANSI semantics staying on (errors are never
    # silently turned into NULL except where try_cast says so).
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "swelter", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the defaults above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the session's checkpoint setting.

    Only a single-machine session (``local`` master) without the setting
    gets a fresh scratch folder of its own; any other session must name a
    shared folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="run-", dir=os.environ.get("TMPDIR", "/tmp"))
        sc.setCheckpointDir(root)
    if not root:
        raise RuntimeError(
            "No shared output folder: start the session with spark.checkpoint.dir set "
            "to a folder every executor can reach."
        )
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Folder under which this library's jobs write their tables."""
    return f"{checkpoint_root(spark)}/swelter"
