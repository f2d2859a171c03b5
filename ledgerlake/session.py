"""Session helpers: a local session for development and the shared scratch folder.

Jobs that persist intermediate results (checkpoints, stored reports, streaming
state) put them under the folder the cluster names in ``spark.checkpoint.dir``.
Only when no such folder is configured (a developer laptop, a test) does this
module pick a fresh local one and register it as the checkpoint directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the pipelines are designed around: adaptive execution re-plans joins
# and coalesces partitions at runtime, and splits skewed join partitions (one
# item or account can hold a large share of all lines).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(app_name: str = "ledgerlake", cores: int | str = "*",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the recommended settings and no web UI."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.legacy.javaCharsets", "true")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def scratch_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint directory).  If
    neither is set and the session runs in local mode, a new local folder is
    created and registered; on a cluster that is an error, because executors
    on other machines could not read a folder local to the driver.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return configured
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster "
                           "(checkpoints and job state are written there)")
    local = tempfile.mkdtemp(prefix="ledgerlake-")
    spark.sparkContext.setCheckpointDir(local)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    return current.get() if current.isDefined() else local


def computed_once(df: DataFrame) -> DataFrame:
    """The frame's rows stored in the shared scratch folder, for results that are read more than once."""
    scratch_dir(df.sparkSession)
    return df.checkpoint()


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the scratch folder for one run of a job."""
    return os.path.join(scratch_dir(spark).rstrip("/"), "runs",
                        f"{name}-{uuid.uuid4().hex[:12]}")
