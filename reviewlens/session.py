"""Session helpers: building a local session and finding the shared work folder.

Everything the library writes for itself (checkpoints, stream state, artifact
sets written by the end-to-end jobs) lives under the folder the cluster names
in ``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, S3, ...), so the library never falls back to a machine-local folder
there; only a ``local[...]`` session may get a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit a laptop or a test run; a cluster brings its own.
LOCAL_DEFAULTS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "8g",
}


def local_session(cores: int | str = "*", app_name: str = "reviewlens", **conf: str) -> SparkSession:
    """A local session with the settings the library is tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    for key, value in {**LOCAL_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting a private one only for local runs.

    The setting is read from the session first.  A cluster without it is an
    error: a machine-local folder would not survive the loss of an executor.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="reviewlens-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir`` (not the per-application subfolder)."""
    ensure_checkpoint_dir(spark)
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    return os.path.dirname(spark.sparkContext.getCheckpointDir().rstrip("/"))


def work_folder(spark: SparkSession, name: str, fresh: bool = True) -> str:
    """A folder under the shared root for one job's outputs.

    With ``fresh`` each call gets its own subfolder, so nothing written by an
    earlier run is touched; without it the same path is returned every time
    (for outputs that later runs replace by writing a newer version).
    """
    base = f"{shared_root(spark)}/reviewlens/{name}"
    if fresh:
        return f"{base}/run-{uuid.uuid4().hex[:12]}"
    return base
