"""Spark session settings and the shared work folder used by jobs that write.

The jobs in this package are plain DataFrame plans, so they run on any session.
`build_session` only collects the settings they are tuned for: adaptive query
execution (runtime join selection, partition coalescing and skew-join
splitting), UTC timestamps and Arrow transfer for the decoder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mapaudit",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs that cut lineage, keep streaming state or write run outputs put them
    under this folder, which must be visible to every executor. It is read
    from the session (`spark.checkpoint.dir` or the context's checkpoint
    folder); only a local-mode session without one gets a temp folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "no checkpoint folder is set: configure spark.checkpoint.dir "
                "or call SparkContext.setCheckpointDir with a shared path")
        # A single-machine session has no shared storage; its own temp folder serves.
        root = tempfile.mkdtemp(prefix="mapaudit-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/mapaudit-{purpose}-{uuid.uuid4().hex[:12]}"
