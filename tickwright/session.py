"""Session settings and shared scratch storage.

Jobs that must cut lineage or write intermediate tables use the folder named by the session's
checkpoint directory (``spark.checkpoint.dir``), which on a cluster must be shared storage.  Only a
local session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Runtime settings the jobs rely on: UTC wall clock for timestamp text, adaptive execution for
# partition coalescing and skew splitting, and last-wins duplicate keys when parsing JSON objects.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str = "local[*]", app_name: str = "tickwright", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect and the web UI off."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Set the runtime SQL settings the jobs depend on in an existing session."""
    for key, value in JOB_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    A local session with no setting gets a private temporary folder; any other session must name
    shared storage, because executors on other machines read what is written there.
    """
    sc = spark.sparkContext
    current = sc._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickwright-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    return sc._jsc.sc().getCheckpointDir().get()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint folder for one job's output."""
    return f"{checkpoint_root(spark).rstrip('/')}/tickwright/{name}-{uuid.uuid4().hex}"
