"""Materialize intermediate results in the cluster's shared checkpoint folder so that they survive executor loss."""

import re
import tempfile
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from tremorlake.sources.files import SharedPath


def checkpoint_folder(spark: SparkSession) -> str:
    """Return the application's checkpoint folder under ``spark.checkpoint.dir``.

    The setting is required except in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not re.fullmatch(r"local(\[.*\])?", sc.master):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = SharedPath(
                spark, Path(tempfile.gettempdir()).as_uri()
            ).make_temporary_subfolder("tremorlake")
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty shared folder that is deleted when the application exits."""
    return SharedPath(spark, checkpoint_folder(spark)).make_temporary_subfolder(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to reliable storage and truncate its lineage."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize_with_metric(
    df: DataFrame, metric_sql: str = "count(1)"
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return the value of a SQL aggregate computed in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, expr(f"{metric_sql} AS measure"))
    )
    return materialized_df, observation.get["measure"]


def materialize_iteration(
    df: DataFrame, metric_sql: str = "count(1)"
) -> tuple[DataFrame, Any]:
    """Like :func:`materialize_with_metric`, but backed by Parquet, for the state of an iterative algorithm.

    A checkpoint inherits its plan's partition count and size estimate, and both would compound across
    iterations. Writing to Parquet and reading it back resets them.
    """
    observation = Observation()
    folder = create_scratch_folder(df.sparkSession, "iteration")
    df.observe(observation, expr(f"{metric_sql} AS measure")).write.mode(
        "append"
    ).parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema).parquet(folder),
        observation.get["measure"],
    )
