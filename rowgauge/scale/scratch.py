"""Store intermediate results on the cluster's shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="rowgauge-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to a reliable checkpoint. Suited to narrow results that are read in full."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def spill(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back, enabling column pruning and accurate size statistics."""
    path = new_scratch_dir(df.sparkSession, "spill")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
