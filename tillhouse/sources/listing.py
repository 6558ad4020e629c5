"""List the files in a delivery and read the first line of each.

Spark skips files that are empty or whose name or directory starts with ``_`` or ``.``. These files
are listed separately so that they can be reported.

A delivery may include a *manifest*: a Parquet table ``_manifest`` that maps ``stored_name`` to a
logical ``file_path``, which is free of file system naming restrictions. A stored name may also be a
directory of part files split on line boundaries, which form one logical file in name order.
"""

from collections.abc import Iterable, Iterator
from io import BufferedReader
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources import files

MANIFEST = "_manifest"

# Metadata written alongside the data files: the manifest, success markers and checksums.
_MARKER_FILE_PATTERN = rf"^{MANIFEST}/|(^|/)(_SUCCESS|\.[^/]*\.crc)$"


def list_readable_parts(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_uri``, ``size_bytes`` and logical ``file_path`` of each physical file."""
    parts_df = _list_visible_files(spark, folder)
    if not files.exists(spark, f"{folder}/{MANIFEST}"):
        return parts_df
    reader = spark.read.schema("stored_name string, file_path string")
    manifest_df = reader.parquet(f"{folder}/{MANIFEST}/*.parquet").toDF(
        "stored_name", "name"
    )
    join_condition = F.substring_index("file_path", "/", 1) == F.col("stored_name")
    df = parts_df.join(manifest_df, join_condition, "left")
    return df.withColumn("file_path", F.coalesce("name", "file_path")).select(
        *parts_df.columns
    )


def list_skipped_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the files that Spark skips, with ``file_path``, ``size_bytes`` and ``reason``."""
    paths, sizes = [], []
    file_system, root = files.resolve_path(spark, folder)
    stack = [(status, "") for status in file_system.listStatus(root)]
    while stack:
        status, prefix = stack.pop()
        path = prefix + status.getPath().getName()
        if status.isDirectory():
            stack += [
                (child, f"{path}/")
                for child in file_system.listStatus(status.getPath())
            ]
        else:
            paths.append(path)
            sizes.append(status.getLen())
    columns = {
        "file_path": pa.array(paths, pa.string()),
        "size_bytes": pa.array(sizes, pa.int64()),
    }
    files_df = spark.createDataFrame(pa.table(columns)).filter(
        ~F.col("file_path").rlike(_MARKER_FILE_PATTERN)
    )
    reason = F.when(F.col("size_bytes") == 0, "the file is empty").otherwise(
        "its name is hidden"
    )
    skipped_df = files_df.join(
        _list_visible_files(spark, folder), "file_path", "left_anti"
    )
    return skipped_df.withColumn("reason", reason)


def needs_hadoop_codec() -> Column:
    """Flag each ``file_uri`` whose compression codec ``first_lines`` does not support."""
    return F.col("file_uri").rlike(r"\.(deflate|snappy|lz4)$")


def can_read_first_lines(spark: SparkSession, folder: str) -> bool:
    """Return whether ``first_lines`` can access the file system of ``folder`` through PyArrow."""
    try:
        FileSystem.from_uri(
            files.resolve_path(spark, folder)[1].toUri().toASCIIString()
        )
    except (ValueError, OSError):
        return False
    return True


def first_lines(parts_df: DataFrame) -> DataFrame:
    """Return the first non-empty line of each ``file_uri`` as ``text``, without reading further."""

    def read_headers(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_uri"].to_pylist()):
            file_system, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
            with BufferedReader(file_system.open_input_stream(path)) as stream:
                lines = (
                    line.removesuffix(b"\n").removesuffix(b"\r") for line in stream
                )
                decoded_lines = (line.decode("utf-8-sig", "replace") for line in lines)
                text = next(filter(None, decoded_lines), "")
            yield pa.record_batch({"file_uri": [uri], "text": [text]})

    return parts_df.select("file_uri").mapInArrow(
        read_headers, "file_uri string, text string"
    )


def _list_visible_files(spark: SparkSession, folder: str) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(str(folder))
    )
    uri = F.col("_metadata.file_path")
    return files_df.select(
        uri.alias("file_uri"),
        _relative_path(spark, folder, uri).alias("file_path"),
        F.col("_metadata.file_size").alias("size_bytes"),
    )


def _relative_path(spark: SparkSession, folder: str, file_uri: Column) -> Column:
    file_system, root = files.resolve_path(spark, folder)
    if file_system.getFileStatus(root).isFile():
        root = root.getParent()
    # A plus sign is literal in a path, so escape it or url_decode would turn it into a space.
    decoded = F.url_decode(F.replace(file_uri, F.lit("+"), F.lit("%2B")))
    return F.substr(decoded, F.lit(len(root.toString().rstrip("/")) + 2))
