"""Streaming jobs that parse order lines, deduplicate them and look up their dimension keys."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators import cleaning
from tillhouse.operators.coercion import (
    DEFAULT_RULES,
    TextRules,
    corrupt_records,
    parse_valid_lines,
)
from tillhouse.operators.dimensions import with_dimension_keys
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS, Table
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse
from tillhouse.streaming.runner import append_to_folder, publish_batches, upsert_rows

STAGED_FEED_COLUMNS = {"record_id": "bigint", "delivery_date": "date", **ORDER_COLUMNS}

DEDUPLICATED_LINES = Table(
    {"row_id": "bigint", **ORDER_COLUMNS, "copies": "bigint"}, newest_by=LINE_KEY
)


def start_ingest(
    feed: DataFrame,
    staging_folder: str,
    quarantine_folder: str,
    rules: TextRules = DEFAULT_RULES,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Parse the feed, appending valid records to staging and corrupt records to quarantine."""
    staged = parse_valid_lines(feed, rules).select(*STAGED_FEED_COLUMNS)
    return [
        append_to_folder(staged, staging_folder, interval),
        append_to_folder(corrupt_records(feed, rules), quarantine_folder, interval),
    ]


def start_dedup(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``first_lines`` with each order line's first valid row and its ``copies`` count.

    ``dropDuplicates`` would keep the first row to arrive. Using an aggregation lets a row with a
    lower ``row_id`` replace it, no matter how late that row arrives.
    """

    def upsert_batch(txn: Transaction, batch: DataFrame) -> None:
        upsert_rows(txn, "first_lines", batch, DEDUPLICATED_LINES)

    valid_lines = cleaning.drop_null_measures(staged.select("row_id", *ORDER_COLUMNS))
    deduplicated = cleaning.keep_first(
        cleaning.default_discount(valid_lines), count_as="copies"
    )
    return publish_batches(
        deduplicated, warehouse, "first_lines", upsert_batch, "update", interval
    )


def start_key_lookup(
    staged: DataFrame, dimensions: Snapshot, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Append every line to ``folder`` with its four dimension keys, null where unmatched."""
    return append_to_folder(with_dimension_keys(staged, dimensions), folder, interval)
