"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Mapping
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from castlake.sources import files

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by spark.checkpoint.dir. Only a local session gets a temporary one instead."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="castlake-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def create_temp_folder(spark: SparkSession, prefix: str) -> str:
    """Create a folder under the scratch root that is deleted on application exit."""
    path = f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, hadoop_path = files.resolve_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def materialize(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Write `rows` to scratch storage with the given Parquet writer `options` and read them back.

    This truncates lineage, lets several consumers share one computation, and gives the planner
    accurate size statistics for choosing join strategies.
    """
    spark = rows.sparkSession
    path = create_temp_folder(spark, "table")
    rows.write.mode("append").options(**(options or {})).parquet(path)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _MATERIALIZED_FOLDERS[materialized_df] = path
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing `materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_FOLDERS.pop(df, None):
            fs, hadoop_path = files.resolve_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and observe metrics during the write, so a loop's termination check needs no extra scan."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get


def empty(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from downstream plans."""
    return spark.createDataFrame([], schema).filter("false")
