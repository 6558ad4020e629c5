"""Streaming aggregations that keep monitoring metrics up to date."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.dates import week_start
from tillhouse.functions.money import MONEY, money_sum, money_total
from tillhouse.operators.coercion import DEFAULT_RULES, TextRules, bad_columns, coerce
from tillhouse.quality import gate
from tillhouse.quality.staging import LATE_AFTER_DAYS, arrival_delay_days
from tillhouse.schemas import Table
from tillhouse.scratch import materialize
from tillhouse.sources.warehouse import Transaction, Warehouse
from tillhouse.streaming.runner import publish_batches, upsert_rows

CUSTOMER_SESSIONS = Table(
    {
        "customer_id": "string",
        "first_date": "date",
        "last_date": "date",
        "row_count": "bigint",
        "revenue": MONEY,
    },
    newest_by=("customer_id",),
)


def start_delivery_verdicts(
    feed: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gate_rules: gate.GateRules = gate.DEFAULT_GATE,
    text_rules: TextRules = DEFAULT_RULES,
) -> StreamingQuery:
    """Maintain ``delivery_verdicts``: the current quality gate result for each delivery.

    A delivery that fails the gate is recorded and does not stop the stream.
    """
    counts = {
        "raw_rows": F.count("*"),
        **gate.build_count_aggregates(gate_rules, among=bad_columns() == ""),
    }
    by_delivery = coerce(feed, rules=text_rules).groupBy("delivery_date")
    counts_df = by_delivery.agg(*(count.alias(name) for name, count in counts.items()))
    results_df = gate.with_verdict(counts_df, gate_rules)
    return _publish_complete_output(
        results_df, warehouse, "delivery_verdicts", interval
    )


def start_weekly_revenue(
    staged: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``weekly_revenue``: on-time and late row counts and sales per week and region."""
    is_late = arrival_delay_days() > LATE_AFTER_DAYS
    sales = F.col("sales")
    weekly_df = (
        staged.filter(F.isnotnull("order_date") & F.isnotnull(sales))
        .groupBy(week_start("order_date").alias("week_start"), "region")
        .agg(
            F.count_if(~is_late).alias("on_time_rows"),
            F.count_if(is_late).alias("late_rows"),
            money_total(F.when(~is_late, sales)).alias("on_time_revenue"),
            money_total(F.when(is_late, sales)).alias("late_revenue"),
        )
    )
    return _publish_complete_output(weekly_df, warehouse, "weekly_revenue", interval)


def start_buying_spells(
    staged: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
    gap_days: int = 30,
) -> StreamingQuery:
    """Maintain ``buying_spells``: customer sessions of purchases at most ``gap_days`` apart.

    Each micro-batch is aggregated to one session per customer and day, then merged with those
    customers' existing sessions, so a late row can extend a session or merge two. Built-in session
    windows would need a watermark, and would cause skew by sending all of the walk-in customer's
    rows to one task.
    """

    def upsert_sessions(txn: Transaction, batch_df: DataFrame) -> None:
        df = batch_df.groupBy(
            "customer_id", F.col("order_date").alias("first_date")
        ).agg(
            F.max("order_date").alias("last_date"),
            F.count("*").alias("row_count"),
            money_sum("sales").alias("revenue"),
        )
        df = materialize(df)
        if "buying_spells" in txn:
            df = df.unionByName(
                txn["buying_spells"].join(df, "customer_id", "left_semi")
            )
        upsert_rows(
            txn, "buying_spells", merge_sessions(df, gap_days), CUSTOMER_SESSIONS
        )

    sales_df = staged.select("customer_id", "order_date", "sales").dropna()
    return publish_batches(
        sales_df, warehouse, "buying_spells", upsert_sessions, "append", interval
    )


def merge_sessions(sessions_df: DataFrame, gap_days: int) -> DataFrame:
    """Merge each customer's sessions that overlap or are at most ``gap_days`` apart."""
    window = Window.partitionBy("customer_id").orderBy("first_date", "last_date")
    max_prior_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.withColumn(
            "opens", F.datediff("first_date", max_prior_end) > gap_days
        )
        .withColumn("spell", F.count_if("opens").over(window))
        .groupBy("customer_id", "spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("row_count").alias("row_count"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def _publish_complete_output(
    aggregated_df: DataFrame, warehouse: Warehouse, table: str, interval: str | None
) -> StreamingQuery:
    """Overwrite ``table`` on each micro-batch. Use for aggregates bounded in size by date range."""

    def overwrite_table(txn: Transaction, batch_df: DataFrame) -> None:
        txn.replace(table, batch_df)

    return publish_batches(
        aggregated_df, warehouse, table, overwrite_table, "complete", interval
    )
