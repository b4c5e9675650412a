"""Session set-up and the shared work folder.

Jobs that write tables need a folder every executor can reach. They take it
from the cluster's ``spark.checkpoint.dir`` setting; only a local session
without that setting gets a fresh temporary folder, as in tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC times, adaptive execution with skew
# splitting, and partition discovery that keeps partition values as declared.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "shelflake", **conf: str) -> SparkSession:
    """A session configured for the jobs; extra settings override the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**JOB_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def sizing_conf(input_bytes: int, target_partition_bytes: int = 256 << 20, cores: int | None = None) -> dict[str, str]:
    """Shuffle and scan settings sized for an input of ``input_bytes``.

    Scans split files into ``target_partition_bytes`` pieces; shuffles start
    with enough partitions that each holds about that much (at least two per
    core), and adaptive execution coalesces small ones and splits skewed
    ones at run time. With 100 TB of input and 256 MB pieces that is about
    400,000 shuffle partitions before coalescing.
    """
    partitions = max(1, -(-input_bytes // target_partition_bytes))
    if cores:
        partitions = max(partitions, 2 * cores)
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target_partition_bytes),
    }


def apply_job_conf(spark: SparkSession) -> None:
    """Apply the job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Reads ``spark.checkpoint.dir``. A local session without it gets a new
    temporary folder, registered as its checkpoint folder; a cluster session
    without it is an error, since a machine-local folder would lose data when
    an executor goes away.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return os.path.dirname(current.rstrip("/"))
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shelflake-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder for one job run under the shared folder."""
    return f"{shared_dir(spark)}/shelflake-runs/{label}-{uuid.uuid4().hex[:12]}"
