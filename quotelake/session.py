"""Session settings the jobs rely on, and the shared work folder for state."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Quote times are UTC; text without a zone and calendar days are read in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written state.

    Streaming checkpoints, sink tables of the stream jobs and lineage cuts all
    live under it, so that any executor (and a restarted job) sees them.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach "
            "(a distributed file system path on a cluster)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/quotelake/{job}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of the shared work folder and read back.

    Cuts the lineage: what follows reads files that every executor can reach,
    so a lost executor costs no recomputation of what came before. ``df`` is
    computed once, where a checkpoint computes it twice. The folder stays,
    because the result is read lazily.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
