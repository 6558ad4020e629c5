"""Ingestion of a delivery into the staging table, overwriting its contents."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import audit_time, utc_now
from tillhouse.operators.coercion import (
    DEFAULT_RULES,
    TextRules,
    bad_columns,
    coerce,
    corrupt_records,
    parse_valid_lines,
)
from tillhouse.operators.numbering import with_running_totals
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.csv_files import (
    SPLIT_KEY,
    CsvSource,
    index_splits,
    number_records,
)
from tillhouse.sources.listing import list_skipped_files
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

_MAX_LOGGED_FILES = 100
_IS_VALID = "bad_columns = ''"


@dataclass(frozen=True)
class IngestReport:
    """Ingestion counts. See ``corrupt_records`` and ``rejected_files`` for rejection reasons."""

    staged_rows: int
    dropped_rows: int
    rejected_files: int


def ingest(
    warehouse: Warehouse,
    folder: str,
    *,
    rules: TextRules = DEFAULT_RULES,
    multi_line: bool = False,
    load_time: datetime | None = None,
) -> IngestReport:
    """Load the CSV files in ``folder`` into staging and publish it. See ``stage_files``."""
    txn = warehouse.begin()
    report = stage_files(txn, load_time or utc_now(), folder, rules, multi_line)
    txn.publish()
    return report


def stage_files(
    change: Transaction,
    load_time: datetime,
    folder: str,
    rules: TextRules = DEFAULT_RULES,
    multi_line: bool = False,
) -> IngestReport:
    """Overwrite staging with the valid records in ``folder``, numbered by file name and line.

    An entire file is rejected if it lacks an order column or has a record with more fields than its
    header, since its columns may be misaligned. Empty and hidden files are also rejected. Corrupt
    records in the remaining files are dropped. A missing folder raises ``FileNotFoundError`` before
    anything is written.

    Records are parsed once and numbered within their partitions, without a shuffle.
    """
    spark = change.spark
    with scratch_scope(spark):
        source = CsvSource(spark, folder, multi_line)
        headers = materialize(source.headers())
        lines = materialize(
            _parse_lines(source.fields(headers.filter("schema_ok")), rules)
        )
        splits = _index_staged(lines)
        accepted_lines = lines.join(
            splits.filter(F.isnull("over_long_record")), list(SPLIT_KEY)
        )
        valid_lines = accepted_lines.filter(_IS_VALID).withColumn(
            "row_id", F.col("place") + F.col("row_shift")
        )
        corrupt_lines = number_records(accepted_lines.filter(f"NOT {_IS_VALID}"))
        skipped_files = list_skipped_files(spark, folder).drop("size_bytes")
        rejected_files = _find_rejected_files(headers, splits).union(skipped_files)
        write_tasks = [
            partial(stage_lines, change, load_time, valid_lines),
            partial(change.replace, "corrupt_records", corrupt_lines),
            partial(change.replace, "rejected_files", rejected_files),
        ]
        report = IngestReport(*run_in_parallel(spark, write_tasks))
    if report.rejected_files:
        for file in (
            change["rejected_files"].orderBy("file_path").take(_MAX_LOGGED_FILES)
        ):
            log.warning("Rejected %s: %s", file.file_path, file.reason)
    log.info("Ingested %s: %s", folder, report)
    return report


def stage_records(
    change: Transaction,
    load_time: datetime,
    records: DataFrame,
    rules: TextRules = DEFAULT_RULES,
) -> int:
    """Parse raw ``records`` and overwrite staging with the valid ones, keyed by ``record_id``."""
    lines = parse_valid_lines(records, rules).withColumnRenamed("record_id", "row_id")
    return stage_lines(change, load_time, lines)


def quarantine_records(
    change: Transaction, records: DataFrame, rules: TextRules = DEFAULT_RULES
) -> int:
    """Overwrite ``quarantine`` with the records that ``stage_records`` drops and the reasons."""
    return change.replace("quarantine", corrupt_records(records, rules))


def stage_lines(change: Transaction, load_time: datetime, lines: DataFrame) -> int:
    """Overwrite staging with typed ``lines``, adding ``ingested_at``, and return the row count."""
    return change.replace(
        "stg_sales", lines.withColumn("ingested_at", audit_time(load_time))
    )


def _parse_lines(fields: DataFrame, rules: TextRules) -> DataFrame:
    """Coerce column types and assign consecutive ``place`` values to each split's valid lines.

    Header rows are never valid, because a column name does not parse as a date.
    """
    typed_lines = coerce(fields, rules=rules).withColumn("bad_columns", bad_columns())
    is_corrupt = ~F.expr(_IS_VALID)
    return (
        typed_lines.withColumn("text", F.when(is_corrupt, F.col("text")))
        .sortWithinPartitions(*SPLIT_KEY, is_corrupt, "position")
        .withColumn("place", F.monotonically_increasing_id())
    )


def _index_staged(lines: DataFrame) -> DataFrame:
    """Return each split's ``place``-to-row-id offset and its file's first ``over_long_record``."""
    splits = index_splits(
        lines,
        F.count_if(F.expr(_IS_VALID)).alias("sound"),
        F.min("place").alias("first_place"),
        F.min(F.when(F.col("over_long"), F.col("position"))).alias("first_long"),
    )
    first_malformed_record = F.min(F.col("first_long") + F.col("record_shift"))
    splits = splits.withColumn(
        "over_long_record", first_malformed_record.over(Window.partitionBy("file_path"))
    )
    staged_count = F.when(F.isnull("over_long_record"), F.col("sound")).otherwise(0)
    splits, _ = with_running_totals(splits, SPLIT_KEY, {"through": staged_count})
    return splits.withColumn(
        "row_shift", F.col("through") - staged_count - F.col("first_place") + 1
    )


def _find_rejected_files(headers: DataFrame, splits: DataFrame) -> DataFrame:
    missing_column_files = headers.filter(~F.col("schema_ok")).select(
        "file_path",
        F.format_string("missing columns %s", "missing_columns").alias("reason"),
    )
    extra_field_files = splits.filter(F.isnotnull("over_long_record")).select(
        "file_path",
        F.format_string("record %d is longer than the header", "over_long_record"),
    )
    return missing_column_files.union(extra_field_files.distinct())
