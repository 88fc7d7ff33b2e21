"""Session helpers: a tuned SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "veilkit",
                  shuffle_partitions: int | None = None,
                  target_partition_bytes: str = "128m",
                  initial_shuffle_partitions: int = 4096) -> SparkSession:
    """Create (or reuse) a session configured for governance jobs.

    Adaptive execution stays on so joins against small policy tables become
    broadcast joins only after their runtime size is measured, and skewed
    partitions (a hot user or a root rule) are split. Shuffles start wide
    (``initial_shuffle_partitions``) and adaptive execution coalesces them
    toward ``target_partition_bytes``, so a stage over the access log keeps
    enough partitions to fit executor memory while a stage over a small
    catalog table collapses to a few; scans split files at the same size.
    An already active session is returned unchanged.
    """
    active = SparkSession.getActiveSession()
    if active is not None:
        return active
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", target_partition_bytes)
               .config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                       str(initial_shuffle_partitions))
               .config("spark.sql.files.maxPartitionBytes", target_partition_bytes))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints, stream state and snapshots.

    The folder comes from ``spark.checkpoint.dir`` (or a checkpoint folder
    already set on the context). Only a local-mode session without one gets
    a fresh private folder; a cluster session without one is an error,
    because a machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_SETTING} must name a shared folder on a cluster")
        folder = tempfile.mkdtemp(prefix="veilkit-checkpoints-")
        spark.conf.set(CHECKPOINT_SETTING, folder)
    sc.setCheckpointDir(folder)
    return (sc.getCheckpointDir() or folder).rstrip("/")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    What follows depends on those files alone, so a lost executor never
    repeats (or changes) the work before them.
    """
    path = f"{checkpoint_root(df.sparkSession)}/written/{name}-{uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
