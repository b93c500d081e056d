"""Where jobs keep the tables they write.

Every table a job stores (persisted splits, merged report tables, stream
checkpoints) goes below the folder named by ``spark.checkpoint.dir``, which a
cluster points at shared storage.  Jobs never fall back to a machine-local
temporary folder: if the setting is missing they fail and say so.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} is not set; point it at a folder on shared storage "
            "so that stored tables and checkpoints survive the loss of an executor"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path below the checkpoint root for one stored table."""
    return f"{checkpoint_root(spark)}/tablewright/{name}-{uuid.uuid4().hex[:12]}"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job wrote itself earlier in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the checkpoint folder and read it back.

    Later steps then restart from stored rows when an executor is lost, and
    rows whose ids depend on the partitioning keep them.
    """
    return stored_at(df, work_path(df.sparkSession, name))


def stored_at(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet into the new folder ``path`` and read it back."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
