"""Materialize intermediate DataFrames in the cluster's shared scratch directory.

Lineage is truncated by writing Parquet under ``spark.checkpoint.dir``. A materialized table
survives executor loss, supports column pruning and has accurate size statistics. These statistics
make broadcast hints unnecessary: Spark broadcasts a join side only when its size is below the
broadcast threshold, and shuffles otherwise.
"""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context, ContextVar
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured, except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory under the scratch root that is deleted on application exit."""
    scratch_dir = (
        f"{get_scratch_root(spark).rstrip('/')}/tillhouse-{purpose}-{uuid4().hex}"
    )
    file_system, path = files.resolve_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the block on exit.

    Use this for jobs that write their results elsewhere, so that a long-lived session does not
    accumulate intermediate tables.
    """
    scratch_dir = create_scratch_dir(spark, "scratch")
    token = _scope.set(scratch_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        file_system, path = files.resolve_path(spark, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to scratch storage and return a DataFrame that reads it back."""
    return materialize_with_metrics(df)[0]


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so that it outlives the enclosing ``scratch_scope``."""
    return Context().run(materialize, df)


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count."""
    materialized, metrics = materialize_with_metrics(df, rows=F.count("*"))
    return materialized, metrics["rows"]


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and collect ``aggregates`` during the write, with no extra Spark job."""
    spark = df.sparkSession
    output_dir = f"{_scope.get() or create_scratch_dir(spark, 'scratch')}/{uuid4().hex}"
    metrics = files.write_parquet(df, output_dir, **aggregates)
    return spark.read.schema(df.schema).parquet(output_dir), metrics
