"""The summary table for dashboards, with one row per order date, region and category."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import audit_time
from tillhouse.functions.money import money_sum, rounded_ratio, to_cents
from tillhouse.operators.merge import upsert
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.star import filter_dated_lines, star_join
from tillhouse.schemas import SUMMARY_KEY

AMOUNTS = ("sales", "profit", "discount")
MEASURES = (
    "total_sales",
    "total_profit",
    "total_orders",
    "avg_discount",
    "profit_margin",
)


def get_summary_lines(
    fact: DataFrame, regions: DataFrame, products: DataFrame
) -> DataFrame:
    """Return the fact rows to summarize. The category comes from the dimension, not the sale."""
    lines = star_join(filter_dated_lines(fact), regions, products).filter(
        F.isnotnull("category")
    )
    return lines.withColumnRenamed("order_date", "agg_date").select(
        *SUMMARY_KEY, "order_id", *AMOUNTS
    )


def aggregate_totals(lines: DataFrame) -> DataFrame:
    """Compute exact sums, the line count and the distinct order count per summary key."""
    return lines.groupBy(*SUMMARY_KEY).agg(
        *(money_sum(name).alias(name) for name in AMOUNTS),
        F.count("*").alias("lines"),
        F.count_distinct("order_id").alias("orders"),
    )


def compute_measures(totals: DataFrame) -> DataFrame:
    """Compute the five published measures from ``aggregate_totals``, rounding half away from zero.

    ``total_orders`` is non-additive because an order can span several groups. The discount is an
    unweighted average over lines, and the margin is computed from the unrounded sums.
    """
    return totals.select(
        *SUMMARY_KEY,
        to_cents("sales").cast("double").alias("total_sales"),
        to_cents("profit").cast("double").alias("total_profit"),
        F.col("orders").alias("total_orders"),
        rounded_ratio("discount", "lines").alias("avg_discount"),
        rounded_ratio("profit", "sales").alias("profit_margin"),
    )


def summarize(fact: DataFrame, regions: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate the fact table by summary key and compute the measures."""
    return compute_measures(
        aggregate_totals(get_summary_lines(fact, regions, products))
    )


def summary_rows(aggregates: DataFrame, load_time: datetime) -> DataFrame:
    """Build the full summary table by adding ``agg_sk`` (starting at 1) and ``refreshed_at``."""
    return number_rows(aggregates, SUMMARY_KEY, "agg_sk").withColumn(
        "refreshed_at", audit_time(load_time)
    )


def upsert_cells(
    existing: DataFrame, aggregates: DataFrame, load_time: datetime
) -> DataFrame:
    """Upsert ``aggregates`` into the summary and return it with an ``action`` column.

    Existing rows keep their surrogate key, and unmatched ones also keep their ``refreshed_at``.
    """
    updates = aggregates.withColumn("refreshed_at", audit_time(load_time))
    return upsert(
        existing,
        updates,
        match_on=SUMMARY_KEY,
        surrogate_key="agg_sk",
        order=SUMMARY_KEY,
    )
