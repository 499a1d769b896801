"""Intermediate results on shared storage, where all executors can read them and they survive executor loss."""

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pawledger.storage.files import PARQUET_CODEC, escape_glob

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pawledger-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory, which the library never cleans up."""
    return f"{_get_checkpoint_dir(spark)}/{prefix}_{uuid.uuid4().hex}"


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write a DataFrame to the shared checkpoint directory and read it back.

    This truncates the lineage of results reused across branches or iterations. It also gives the
    optimizer accurate size statistics, so it only broadcasts results that are small.
    """
    path = scratch_folder(df.sparkSession, "stage")
    df.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=PARQUET_CODEC
    )
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
