"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from macadam.sources.parquet import store
from macadam.sources.storage import Location


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = (
            Location(spark, tempfile.gettempdir()).temporary_folder("macadam").path
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty directory on shared storage that is deleted when the application exits."""
    return (
        Location(spark, _get_checkpoint_dir(spark))
        .temporary_folder(f"macadam-{label}")
        .path
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a moderately sized DataFrame so that all consumers see the same rows."""
    _get_checkpoint_dir(df.sparkSession)
    # toDF assigns new attribute IDs, so the result can be joined to its source without ambiguity.
    return df.toDF(*df.columns).checkpoint()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize a large DataFrame as Parquet so that later scans read only what they need."""
    return store(df, f"{create_scratch_dir(df.sparkSession, label)}/rows")
