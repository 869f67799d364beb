"""Session construction and the shared working folder.

Jobs that write intermediate or durable results put them under the folder
the cluster names in ``spark.checkpoint.dir``; that folder is shared by all
executors, so lineage cut there survives the loss of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job in this library expects; all are plain Spark options.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "quill", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the library's expected settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set with ``setCheckpointDir``). A local-mode session without one gets a
    fresh temporary folder; on a cluster a missing setting is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No checkpoint directory: set spark.checkpoint.dir to a folder shared by all executors"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/quill/{purpose}/{uuid.uuid4().hex}"
