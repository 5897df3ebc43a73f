"""Session helpers: building a local session, and where durable scratch data goes.

On a cluster the session is built by the platform and ``spark.checkpoint.dir``
names a shared, fault-tolerant folder.  Jobs read it from the session and keep
their lineage cuts and intermediate tables there.  Only a local session with the
setting unset gets a private temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
OUTPUT_CONF = "fieldfare.output.dir"


def local_session(app_name: str = "fieldfare", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small inputs (tests, examples, timing runs)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    A local session without one gets a fresh private folder; a cluster session
    without one is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at a shared fault-tolerant folder"
            )
        configured = tempfile.mkdtemp(prefix="fieldfare-checkpoints-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables when the caller names no folder.

    ``fieldfare.output.dir`` if set, else a folder under the checkpoint root.
    """
    configured = spark.conf.get(OUTPUT_CONF, None)
    if configured:
        return configured
    return os.path.join(checkpoint_root(spark), "fieldfare-output")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the output root for one run of a job."""
    return os.path.join(output_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A reliable checkpoint, so a lost executor re-reads the saved blocks instead
    of recomputing the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
