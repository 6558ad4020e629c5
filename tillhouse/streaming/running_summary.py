"""Incremental updates to the sales summary without rescanning earlier fact rows.

Rounded measures and distinct counts are not additive, so two state tables back the summary:
``summary_totals`` stores each cell's exact sums, and ``summary_orders`` tracks its counted orders.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index
from tillhouse.functions.money import MONEY, money_sum
from tillhouse.operators import summary
from tillhouse.schemas import SUMMARY_KEY, TABLES, Table
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Transaction

_KEY_COLUMNS = {name: TABLES["agg_sales_summary"].columns[name] for name in SUMMARY_KEY}
_MEASURE_COLUMNS = {
    **dict.fromkeys(summary.AMOUNTS, MONEY),
    "lines": "bigint",
    "orders": "bigint",
}

SUMMARY_TOTALS = Table({**_KEY_COLUMNS, **_MEASURE_COLUMNS, "version": "bigint"})
SUMMARY_ORDERS = Table(
    {**_KEY_COLUMNS, "order_id": "string", "month": "int"}, partition_by=("month",)
)


def has_current_totals(txn: Transaction) -> bool:
    """Return whether the totals are in sync with the summary.

    Any write to the summary by another job invalidates them.
    """
    return txn.notes("agg_sales_summary").get("made_from") == "summary_totals"


def reset_totals(txn: Transaction) -> None:
    """Clear the summary and both of its state tables."""
    txn.clear("summary_totals", SUMMARY_TOTALS)
    txn.clear("summary_orders", SUMMARY_ORDERS)
    txn.clear("agg_sales_summary")


def update_summary(txn: Transaction, new_facts: DataFrame, load_time: datetime) -> None:
    """Add ``new_facts`` to the running totals and upsert the affected summary cells."""
    lines = summary.get_summary_lines(new_facts, txn["dim_region"], txn["dim_product"])
    amount_sums = (money_sum(name).alias(name) for name in summary.AMOUNTS)
    orders = materialize(
        lines.withColumn("month", month_index("agg_date"))
        .groupBy(*SUMMARY_ORDERS.columns)
        .agg(*amount_sums, F.count("*").alias("lines"))
    )
    txn.append(
        "summary_orders",
        _find_uncounted_orders(orders, txn["summary_orders"]),
        SUMMARY_ORDERS,
    )

    new_orders = txn.added("summary_orders").withColumn("orders", F.lit(1))
    increments = orders.unionByName(new_orders, allowMissingColumns=True)
    totals = (
        increments.select(
            *SUMMARY_KEY, *_MEASURE_COLUMNS, F.lit(txn.version).alias("version")
        )
        .unionByName(txn["summary_totals"])
        .groupBy(*SUMMARY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _MEASURE_COLUMNS),
            F.max("version").alias("version")
        )
    )
    txn.replace("summary_totals", totals, SUMMARY_TOTALS)

    updated_totals = txn["summary_totals"].filter(F.col("version") == txn.version)
    cells = summary.compute_measures(updated_totals)
    txn.replace(
        "agg_sales_summary",
        summary.upsert_cells(txn["agg_sales_summary"], cells, load_time),
    )
    txn.note("agg_sales_summary", made_from="summary_totals")


def _find_uncounted_orders(orders: DataFrame, counted_orders: DataFrame) -> DataFrame:
    """Return the rows of ``orders`` that are not in ``counted_orders``.

    Only the batch's month partitions are read. The semi join lets Spark broadcast a small batch
    instead of shuffling those partitions.
    """
    months = [row.month for row in orders.select("month").distinct().collect()]
    duplicates = counted_orders.filter(F.col("month").isin(months)).join(
        orders, counted_orders.columns, "left_semi"
    )
    return orders.join(duplicates, counted_orders.columns, "left_anti").hint(
        "rebalance", "month"
    )
