"""Intermediate results, written to the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives the optimiser a true
size to choose joins by.
"""

import atexit
import shutil
import tempfile
from typing import Any
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from factloom.files import Folder

_LOCATIONS: WeakKeyDictionary[DataFrame, tuple[Folder, str]] = WeakKeyDictionary()


def _scratch_root(spark: SparkSession) -> str:
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="factloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def _application_path(spark: SparkSession) -> str:
    return f"{_scratch_root(spark)}/factloom-{spark.sparkContext.applicationId}"


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under this Spark application's scratch directory."""
    return f"{_application_path(spark)}/{label}-{uuid4().hex}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the scratch directory and return a DataFrame backed by the written files."""
    spark = df.sparkSession
    folder = Folder(spark, _application_path(spark))
    name = folder.new_name(f"{label}-")
    df.write.parquet(folder.path_of(name))
    materialized_df = spark.read.schema(df.schema).parquet(folder.path_of(name))
    _LOCATIONS[materialized_df] = folder, name
    return materialized_df


def release(*stored: DataFrame) -> None:
    """Delete the files backing DataFrames returned by ``materialize``. They must not be read afterwards."""
    for df in stored:
        folder, name = _LOCATIONS.pop(df)
        folder.discard(name)


def materialize_with_metrics(
    df: DataFrame, label: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(metric.alias(name) for name, metric in metrics.items())
    )
    return materialize(observed_df, label), observation.get


def materialize_with_count(df: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized_df, metrics = materialize_with_metrics(df, label, num_rows=count("*"))
    return materialized_df, metrics["num_rows"]
