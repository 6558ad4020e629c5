"""Trial runs of the streaming jobs.

Each function streams a full table from a location into a scratch warehouse or directory, waits for
the job to process all available data, and returns its output.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.coercion import NUMBER_COLUMNS
from tillhouse.operators.dimensions import DIMENSION_TABLES, FOREIGN_KEYS
from tillhouse.operators.numbering import get_max_key
from tillhouse.operators.summary import MEASURES
from tillhouse.plans.admin import create_trial_warehouse
from tillhouse.schemas import SUMMARY_KEY, LINE_KEY, ddl
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.warehouse import Snapshot, Warehouse, open_snapshot, read_table
from tillhouse.streaming import monitors, staging, star
from tillhouse.streaming.runner import (
    BATCH_BYTES,
    await_all,
    read_ordered_stream,
    read_table_stream,
)


def stream_ingest(spark: SparkSession, location: str) -> DataFrame:
    """Ingest the order feed and return the typed rows written to the staging directory."""
    feed_df = read_table_stream(open_snapshot(spark, location), "order_feed")
    folder = create_scratch_dir(spark, "feed")
    await_all(
        staging.start_ingest(feed_df, f"{folder}/staging", f"{folder}/quarantine")
    )
    return spark.read.schema(ddl(staging.STAGED_FEED_COLUMNS)).parquet(
        f"{folder}/staging"
    )


def stream_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Return the four dimension keys looked up for each staged row on arrival."""
    tables = open_snapshot(spark, location)
    folder = create_scratch_dir(spark, "keyed")
    staging.start_key_lookup(
        read_table_stream(tables, "stg_sales"), tables, folder
    ).awaitTermination()
    key_columns = dict.fromkeys(("row_id", *FOREIGN_KEYS), "bigint")
    return spark.read.schema(ddl(key_columns)).parquet(folder)


def stream_dedup(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate staged order lines, keeping the first valid version of each."""
    df = _run_stream_to_completion(spark, location, staging.start_dedup, "stg_sales")[
        "first_lines"
    ]
    return df.select(
        *LINE_KEY, "row_id", "order_date", "customer_id", *NUMBER_COLUMNS, "copies"
    )


def stream_quality_gate(spark: SparkSession, location: str) -> DataFrame:
    """Return the final quality gate result for each delivery in the feed."""
    tables = _run_stream_to_completion(
        spark, location, monitors.start_delivery_verdicts, "order_feed"
    )
    metrics = (
        "raw_rows",
        "total_rows",
        "null_pct_customer_id",
        "negative_sales",
        "overall_pass",
    )
    return tables["delivery_verdicts"].select("delivery_date", *metrics)


def stream_weekly_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return staged revenue per week and region, breaking out rows more than a week late."""
    return _run_stream_to_completion(
        spark, location, monitors.start_weekly_revenue, "stg_sales"
    )["weekly_revenue"]


def stream_buying_spells(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize each customer's staged purchases with a 30-day inactivity gap."""
    tables = _run_stream_to_completion(
        spark, location, monitors.start_buying_spells, "stg_sales"
    )
    return tables["buying_spells"].withColumn(
        "revenue", F.col("revenue").cast("double")
    )


def stream_customer_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer dimension after streaming all staged rows; ``is_new`` flags inserts."""
    tables = _run_stream_to_completion(
        spark, location, star.start_customer_dimension, "stg_sales", "dim_customer"
    )
    max_existing_key = get_max_key(
        read_table(spark, location, "dim_customer"), "customer_sk"
    )
    is_new = (F.col("customer_sk") > max_existing_key).alias("is_new")
    return tables["dim_customer"].select("customer_id", "customer_sk", is_new)


def stream_summary_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Return the sales summary after streaming all fact rows."""
    dimensions = ("dim_region", "dim_product")
    tables = _run_stream_to_completion(
        spark, location, star.start_summary, "fact_sales", *dimensions
    )
    return tables["agg_sales_summary"].select(*SUMMARY_KEY, *MEASURES)


def stream_warehouse_load(
    spark: SparkSession, location: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Load all staged rows in order, starting from existing dimensions, and return the summary."""
    warehouse = create_trial_warehouse(spark, location, *DIMENSION_TABLES)
    df = read_ordered_stream(
        open_snapshot(spark, location), "stg_sales", "row_id", batch_bytes
    )
    star.start_warehouse_load(df, warehouse).awaitTermination()
    return warehouse.snapshot()["agg_sales_summary"].select(*SUMMARY_KEY, *MEASURES)


def _run_stream_to_completion(
    spark: SparkSession,
    location: str,
    start_query: Callable[[DataFrame, Warehouse], StreamingQuery],
    source_table: str,
    *seed_tables: str,
) -> Snapshot:
    """Stream all of ``source_table`` through a job and return the resulting snapshot.

    The job writes to a scratch warehouse initialized with ``seed_tables``.
    """
    warehouse = create_trial_warehouse(spark, location, *seed_tables)
    start_query(
        read_table_stream(open_snapshot(spark, location), source_table), warehouse
    ).awaitTermination()
    return warehouse.snapshot()
