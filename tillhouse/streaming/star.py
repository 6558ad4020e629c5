"""Streaming jobs that incrementally update the star schema and its summary."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.errors import OutOfOrderError
from tillhouse.functions.dates import utc_now
from tillhouse.operators import cleaning
from tillhouse.operators.dimensions import CUSTOMER, PRODUCT
from tillhouse.operators.numbering import get_max_key
from tillhouse.plans import load
from tillhouse.schemas import LINE_KEY
from tillhouse.scratch import materialize
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming import running_summary
from tillhouse.streaming.runner import publish_batches


def start_customer_dimension(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append new customers to ``dim_customer``. Published surrogate keys never change."""

    def add_customers(change: Transaction, batch: DataFrame) -> None:
        load.extend_dimension(change, CUSTOMER, batch, utc_now())

    customers = staged.select("row_id", "customer_id")
    return publish_batches(
        customers, warehouse, CUSTOMER.table, add_customers, "append", interval
    )


def start_summary(
    fact_stream: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``agg_sales_summary`` over the stored fact table and all streamed fact rows."""

    def aggregate_batch(change: Transaction, batch: DataFrame) -> None:
        if not running_summary.has_current_totals(change):
            running_summary.reset_totals(change)
            batch = batch.unionByName(change["fact_sales"])
        running_summary.update_summary(change, batch, utc_now())

    return publish_batches(
        fact_stream, warehouse, "agg_sales_summary", aggregate_batch, "append", interval
    )


def start_warehouse_load(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load staged rows into the dimension, fact and summary tables as they arrive.

    Each order line is loaded or rejected once, and later duplicates are dropped. Batches must
    arrive in ascending ``row_id`` order for the result to match a single load of all rows. An
    out-of-order batch could contain the true first occurrence of an already loaded line, so it
    fails the job with ``OutOfOrderError`` and is not published.
    """
    return publish_batches(
        staged, warehouse, "fact_sales", _load_batch, "append", interval
    )


def _load_batch(change: Transaction, batch: DataFrame) -> None:
    load_time = utc_now()
    if "rejected_lines" not in change:
        change.clear("rejected_lines")
    # This metadata is missing on the first batch and after a daily load replaces the fact table.
    last_sale_sk = change.notes("fact_sales").get("last_sale_sk")
    last_row_id = _next_high_water_mark(
        batch, change.notes("fact_sales").get("last_row_id")
    )
    needs_rebuild = last_sale_sk is None or not running_summary.has_current_totals(
        change
    )
    if needs_rebuild:
        last_sale_sk = get_max_key(change["fact_sales"], "sale_sk")
        running_summary.reset_totals(change)

    lines = load.assign_sale_keys(_find_unprocessed_lines(change, batch), last_sale_sk)
    loadable = lines.filter(cleaning.is_loadable())
    run_in_parallel(
        change.spark,
        [
            partial(change.append, "rejected_lines", cleaning.rejected_lines(lines)),
            partial(load.extend_dimensions, change, loadable, load_time),
        ],
    )
    inserted_count = change.append(
        "fact_sales",
        load.repartition_by_date(load.keyed_lines(change, loadable, load_time)),
    )
    change.note(
        "fact_sales",
        last_sale_sk=last_sale_sk + inserted_count,
        last_row_id=last_row_id,
    )
    facts_to_aggregate = (
        change["fact_sales"] if needs_rebuild else change.added("fact_sales")
    )
    running_summary.update_summary(change, facts_to_aggregate, load_time)


def _next_high_water_mark(batch: DataFrame, high_water_mark: int | None) -> int | None:
    """Return the highest ``row_id`` seen so far. The batch must start above ``high_water_mark``."""
    min_row_id, max_row_id = batch.agg(F.min("row_id"), F.max("row_id")).first()
    if min_row_id is None:
        return high_water_mark
    if high_water_mark is not None and min_row_id <= high_water_mark:
        raise OutOfOrderError(
            f"Row {min_row_id} arrived after row {high_water_mark} had been loaded"
        )
    return max_row_id


def _find_unprocessed_lines(change: Transaction, lines: DataFrame) -> DataFrame:
    """Return the lines that were not loaded or rejected by an earlier batch.

    Only the two join key columns of the fact table are scanned. The fact table is not shuffled as
    long as the batch is small enough to broadcast.
    """
    join_keys = ["order_id", "product_sk"]
    keyed_lines = materialize(PRODUCT.with_key(lines, change["dim_product"]))
    loaded = change["fact_sales"].join(keyed_lines, join_keys, "left_semi")
    rejected = change["rejected_lines"].select(*LINE_KEY).toDF("order", "product")
    join_condition = [
        F.equal_null("order_id", "order"),
        F.equal_null("product_id", "product"),
    ]
    unprocessed = keyed_lines.join(loaded, join_keys, "left_anti").join(
        rejected, join_condition, "left_anti"
    )
    return materialize(unprocessed.drop("product_sk"))
