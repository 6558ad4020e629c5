"""File operations on any file system that Spark supports (local, HDFS, object stores)."""

from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession


def resolve_path(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and fully qualified path for ``location``."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    file_system = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return file_system, file_system.makeQualified(path)


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = resolve_path(spark, location)
    return file_system.exists(path)


def require_exists(spark: SparkSession, location: str) -> None:
    """Raise ``FileNotFoundError`` if ``location`` does not exist."""
    if not exists(spark, location):
        raise FileNotFoundError(f"Input location does not exist: {location}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names directly under ``folder``, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(status.getPath().getName() for status in file_system.listStatus(path))


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, path = resolve_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. Raises ``FileExistsError`` if it already exists."""
    file_system, path = resolve_path(spark, location)
    temp_path = path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(path) or not file_system.rename(temp_path, path):
        raise FileExistsError(location)


def write_parquet(
    df: DataFrame, folder: str, partition_by: Sequence[str] = (), **aggregates: Column
) -> dict[str, Any]:
    """Write ``df`` to a new directory and return the ``aggregates`` observed during the write."""
    observation = Observation()
    if aggregates:
        df = df.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    df.write.partitionBy(*partition_by).parquet(folder)
    return observation.get if aggregates else {}
