"""Rebalance a sharded Parquet corpus to new shard sizes with minimal data movement.

A minimum-cost flow determines how many bytes each source shard retains or transfers to each target
shard. These amounts split each source shard into contiguous blocks of rows. Only files that lose
rows are rewritten, by the tasks that read them, so no text is shuffled. Existing files are never
modified or deleted: the result is a new file manifest that reuses the unaffected ones.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.llm.corpus import text_or_empty, temp_column_name, workspace
from tillhouse.llm.flow import Transfer, plan_transfers
from tillhouse.llm.intervals import lookup_interval
from tillhouse.operators.numbering import with_running_totals
from tillhouse.scratch import materialize

# Bytes counted per row in addition to the UTF-8 length of its text.
ROW_OVERHEAD = 16


class ShardFile(NamedTuple):
    shard: int
    uri: str
    rows: int


@dataclass(frozen=True)
class Layout:
    """File manifest of a sharded table. File order defines the row order within each shard."""

    schema: StructType
    files: tuple[ShardFile, ...]

    @classmethod
    def of_table(cls, spark: SparkSession, path: str) -> "Layout":
        """Build a layout with one shard per non-empty Parquet file, numbered in path order."""
        df = spark.read.parquet(path)
        row_counts = enumerate(_count_rows_per_file(df))
        return cls(
            df.schema, tuple(ShardFile(shard, *file) for shard, file in row_counts)
        )

    def read(
        self, spark: SparkSession, file_indices: Sequence[int] | None = None
    ) -> DataFrame:
        """Read each ``row`` as a struct, with its ``size``, ``shard`` and ``slot``.

        ``slot`` is the gapless row index within the shard, ``file`` the index into ``files``, and
        ``position`` the row index across all files. ``file_indices`` limits which files are read.
        """
        manifest, shard_offsets, position = [], Counter(), 0
        for file_index, (shard, uri, row_count) in enumerate(self.files):
            manifest.append((uri, file_index, shard, shard_offsets[shard], position))
            shard_offsets[shard] += row_count
            position += row_count
        manifest = (
            manifest
            if file_indices is None
            else [manifest[file_index] for file_index in file_indices]
        )
        manifest_df = spark.createDataFrame(
            manifest,
            "uri string, file int, shard int, first_slot bigint, first_position bigint",
        )
        paths = [
            re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(entry[0])) for entry in manifest
        ]
        df = spark.read.schema(self.schema).parquet(*paths)
        file_metadata = df.metadataColumn("_metadata")
        rows_df = df.select(
            F.struct("*").alias("row"),
            file_metadata["file_path"].alias("uri"),
            file_metadata["row_index"].alias("index"),
        )
        # Safe to broadcast: one row per file, no more than Spark already holds to plan the scan.
        return rows_df.join(F.broadcast(manifest_df), "uri").select(
            "row",
            _row_size_bytes().alias("size"),
            "shard",
            (F.col("first_slot") + F.col("index")).alias("slot"),
            "file",
            (F.col("first_position") + F.col("index")).alias("position"),
        )


def reshard(
    spark: SparkSession,
    layout: Layout,
    shares: Sequence[int],
    folder: str,
    zones: Mapping[int, str] | None = None,
) -> tuple[Layout, list[Transfer]]:
    """Rebalance so shard ``i`` holds ``shares[i] / sum(shares)`` of all bytes, writing to ``folder``.

    Returns the new layout and the planned transfers. Rows are never split, regardless of size. Each
    is assigned to the block containing its midpoint, so a block boundary is off by at most half a
    row. Null text is treated as empty. Rows are identified by file position, so null ids, duplicate
    rows and all other columns are preserved. An empty table produces no files.
    """
    if not any(shares) or min(shares) < 0:
        raise ValueError("Shares must not be negative, and one must be positive")
    if not layout.files:
        return layout, []
    layout = Layout(
        layout.schema, tuple(sorted(layout.files, key=lambda file: file.shard))
    )
    with workspace(spark):
        row_sizes = materialize(layout.read(spark).drop("row", "slot"))
        shard_sizes = dict(sorted(row_sizes.groupBy("shard").sum("size").collect()))
        total_bytes = sum(shard_sizes.values())
        total_shares = sum(shares)
        capacities = {
            shard: -(-total_bytes * share // total_shares)
            for shard, share in enumerate(shares)
        }
        transfers = plan_transfers(shard_sizes, capacities, zones)
        # Order retained bytes first so that a shard's leading files need no rewrite.
        transfers.sort(key=lambda t: (t.source, t.source != t.target, t.target))
        blocks = _locate_transfer_blocks(row_sizes, transfers)

    affected_indices = {
        block.file for block in blocks if block.target != layout.files[block.file].shard
    }
    files = [
        file
        for file_index, file in enumerate(layout.files)
        if file_index not in affected_indices
    ]
    if affected_indices:
        targets = {"target": [block.target for block in blocks]}
        target_shard = lookup_interval(
            F.col("position"), [block.position for block in blocks], targets
        )["target"]
        files += _write(
            layout.read(spark, sorted(affected_indices)), target_shard, folder
        )
    return (
        Layout(layout.schema, tuple(sorted(files, key=lambda file: file.shard))),
        transfers,
    )


def _row_size_bytes() -> Column:
    return F.octet_length(text_or_empty("row.text")).cast("long") + ROW_OVERHEAD


def _count_rows_per_file(df: DataFrame) -> list[tuple[str, int]]:
    uris = df.select(df.metadataColumn("_metadata")["file_path"].alias("uri"))
    return sorted(uris.groupBy("uri").count().collect())


def _locate_transfer_blocks(
    row_sizes: DataFrame, transfers: Sequence[Transfer]
) -> list[Row]:
    """Return the first ``position`` and ``target`` shard of each transfer within each ``file``."""
    offsets_df, _ = with_running_totals(row_sizes, ["position"], {"end": F.col("size")})
    starts = list(accumulate((transfer.size for transfer in transfers), initial=0))[:-1]
    plan = {"start": starts, "target": [transfer.target for transfer in transfers]}
    block = lookup_interval(F.col("end") - F.ceil(F.col("size") / 2), starts, plan)
    rows_by_block = offsets_df.withColumn("block", block).groupBy(
        "file", "block.start", "block.target"
    )
    return sorted(
        rows_by_block.agg(F.min("position").alias("position")).collect(),
        key=lambda b: b[-1],
    )


def _write(df: DataFrame, target_shard: Column, folder: str) -> list[ShardFile]:
    """Write the rows with only their original columns, partitioned by target shard."""
    schema = df.schema["row"].dataType
    partition_col = (
        temp_column_name()[1:] if "shard" in map(str.lower, schema.names) else "shard"
    )
    sorted_df = df.withColumn("target", target_shard).sortWithinPartitions(
        "target", "position"
    )
    sorted_df.select("row.*", F.col("target").alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(folder)
    row_counts = _count_rows_per_file(
        df.sparkSession.read.schema(schema).parquet(folder)
    )
    return [
        ShardFile(int(uri.split("/")[-2].split("=")[1]), uri, count)
        for uri, count in row_counts
    ]
