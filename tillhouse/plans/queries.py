"""Trial runs of the jobs.

Each function creates a trial warehouse from the tables at a location, runs a job on it, and returns
the published output, read back from storage. The source tables are never modified.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import audit_time, utc_now
from tillhouse.operators import coercion, dimensions
from tillhouse.operators.cleaning import get_loadable_lines
from tillhouse.operators.dimensions import DIMENSION_TABLES, DateDimension, Dimension
from tillhouse.operators.merge import upsert
from tillhouse.operators.numbering import get_max_key
from tillhouse.operators.star import with_product
from tillhouse.plans import admin, exports, history, ingest, load
from tillhouse.plans.admin import create_trial_warehouse
from tillhouse.plans.consolidate import NAMED_DIMENSIONS, consolidate
from tillhouse.plans.refresh import RefreshOptions
from tillhouse.reports.orders import roll_up_sketches
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS
from tillhouse.scratch import create_scratch_dir
from tillhouse.sources.warehouse import open_snapshot, read_table

# Trial runs are interactive, so retry failed stages without a delay.
TRIAL_OPTIONS = RefreshOptions(retry_delay_seconds=0)

_SUMMARY_INPUTS = ("fact_sales", "dim_region", "dim_product")

# Typical dashboard queries, which reference tables by name only.
_DASHBOARD_SQL = """
SELECT 'daily' AS statement, agg_date, region AS label, total_sales AS revenue,
    total_profit AS profit, CAST(NULL AS bigint) AS orders
FROM agg_sales_summary
UNION ALL
SELECT 'categories', NULL, category, CAST(sum(CAST(total_sales AS decimal(24, 4))) AS double),
    NULL, NULL
FROM agg_sales_summary GROUP BY category
UNION ALL (
    SELECT 'customers', NULL, customer_id,
        CAST(sum(CAST(sales AS decimal(24, 4))) AS double) AS revenue, NULL, count(*)
    FROM fact_sales JOIN dim_customer USING (customer_sk)
    GROUP BY customer_id ORDER BY revenue DESC, customer_id LIMIT 20
)"""


def staging_load(spark: SparkSession, location: str) -> DataFrame:
    """Overwrite the staging table with the feed's valid records and return it."""
    txn = create_trial_warehouse(spark, location, "stg_sales", "order_feed").begin()
    ingest.stage_records(txn, utc_now(), txn["order_feed"])
    return txn.publish()["stg_sales"].drop("ingested_at")


def corrupt_row_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the feed's corrupt records in full and report their invalid columns."""
    txn = create_trial_warehouse(spark, location, "order_feed").begin()
    ingest.quarantine_records(txn, txn["order_feed"])
    return txn.publish()["quarantine"].select(
        "record_id",
        "delivery_date",
        "bad_columns",
        "order_id",
        *coercion.ESSENTIAL_COLUMNS,
    )


def warehouse_job(spark: SparkSession, location: str) -> DataFrame:
    """Load staging on top of the existing dimensions and return the fact table."""
    warehouse = create_trial_warehouse(spark, location, "stg_sales", *DIMENSION_TABLES)
    load.load_warehouse(warehouse)
    return warehouse.snapshot()["fact_sales"].drop("loaded_at")


def first_load(spark: SparkSession, location: str) -> DataFrame:
    """Load staging into an empty warehouse and return the fact table."""
    warehouse = create_trial_warehouse(spark, location, "stg_sales")
    load.load_warehouse(warehouse)
    return warehouse.snapshot()["fact_sales"].drop("loaded_at")


def warehouse_merge_job(spark: SparkSession, location: str) -> DataFrame:
    """Merge staging into the existing star schema, retaining history, and return the fact table."""
    warehouse = create_trial_warehouse(
        spark, location, "stg_sales", "fact_sales", *DIMENSION_TABLES
    )
    load.load_warehouse(warehouse, merge=True)
    return warehouse.snapshot()["fact_sales"].drop("loaded_at")


def daily_refresh_history(spark: SparkSession, location: str) -> DataFrame:
    """Return the quality gate result and warehouse row counts after each delivery in the feed."""
    warehouse = create_trial_warehouse(spark, location)
    feed_df = read_table(spark, location, "order_feed")
    return history.load_deliveries(warehouse, feed_df, TRIAL_OPTIONS).orderBy(
        "delivery_date"
    )


def dim_customer_load(spark: SparkSession, location: str) -> DataFrame:
    """Add new customers from staging and return the customer dimension."""
    return _load_dimension(spark, location, dimensions.CUSTOMER)


def dim_product_load(spark: SparkSession, location: str) -> DataFrame:
    """Add new products from staging and return the product dimension."""
    return _load_dimension(spark, location, dimensions.PRODUCT)


def dim_region_load(spark: SparkSession, location: str) -> DataFrame:
    """Add new (region, state) pairs from staging and return the region dimension."""
    return _load_dimension(spark, location, dimensions.REGION)


def dim_date_load(spark: SparkSession, location: str) -> DataFrame:
    """Load the date dimension from staging and return only the new rows."""
    return (
        _load_dimension(spark, location, dimensions.DATE)
        .filter("is_new")
        .drop("is_new")
    )


def sales_summary(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the summary table from the existing fact table and return it."""
    txn = create_trial_warehouse(spark, location, *_SUMMARY_INPUTS).begin()
    load.rebuild_summary(txn, utc_now())
    return txn.publish()["agg_sales_summary"].drop("refreshed_at")


def summary_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Upsert fact aggregates into a prior summary and return it with each row's ``action``."""
    txn = create_trial_warehouse(
        spark, location, "prior_summary", *_SUMMARY_INPUTS
    ).begin()
    txn.adopt("agg_sales_summary", *txn.paths("prior_summary"))
    load_time = utc_now()
    load.upsert_summary(txn, load_time)
    action = (
        F.when(F.col("refreshed_at") != audit_time(load_time), "kept")
        .when(F.col("agg_sk") > get_max_key(txn["prior_summary"], "agg_sk"), "inserted")
        .otherwise("updated")
    )
    return (
        txn.publish()["agg_sales_summary"]
        .withColumn("action", action)
        .drop("refreshed_at")
    )


def fact_merge(spark: SparkSession, location: str) -> DataFrame:
    """Upsert staging into the existing order lines and return them with each line's ``action``."""
    txn = create_trial_warehouse(
        spark, location, "stg_sales", "fact_sales", "dim_product"
    ).begin()
    line_columns = (*LINE_KEY, "order_date", "sales", "quantity", "discount", "profit")
    existing_df = with_product(txn["fact_sales"], txn["dim_product"], "left")
    merged_df = upsert(
        existing_df.select("sale_sk", *line_columns),
        get_loadable_lines(txn["stg_sales"]).select("row_id", *line_columns),
        match_on=LINE_KEY,
        surrogate_key="sale_sk",
        order=["row_id"],
    )
    txn.replace("merged_lines", merged_df)
    return txn.publish()["merged_lines"]


def star_extract(spark: SparkSession, location: str) -> DataFrame:
    """Publish and return the denormalized extract for dashboard tools."""
    warehouse = create_trial_warehouse(spark, location, "fact_sales", *DIMENSION_TABLES)
    exports.publish_extract(warehouse)
    return warehouse.snapshot()["star_extract"]


def report_datasets(spark: SparkSession, location: str) -> DataFrame:
    """Publish and return the chart data for the sales report."""
    warehouse = create_trial_warehouse(spark, location, *_SUMMARY_INPUTS)
    exports.publish_report(warehouse)
    return warehouse.snapshot()["report_datasets"]


def approx_distinct_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct orders and customers per period from the published daily sketches."""
    warehouse = create_trial_warehouse(spark, location, "fact_sales", "dim_region")
    exports.publish_sketches(warehouse)
    return roll_up_sketches(warehouse.snapshot()["daily_sketches"])


def dimension_consolidation_job(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate dimensions and return the fact rows; ``rekeyed`` flags changed foreign keys."""
    keys = [dimension.surrogate_key for dimension in NAMED_DIMENSIONS]
    tables = [dimension.table for dimension in NAMED_DIMENSIONS]
    warehouse = create_trial_warehouse(spark, location, "fact_sales", *tables)
    original_keys_df = warehouse.snapshot()["fact_sales"].select(
        "sale_sk", F.struct(*keys).alias("before")
    )
    consolidate(warehouse)
    fact_df = warehouse.snapshot()["fact_sales"].join(original_keys_df, "sale_sk")
    rekeyed = (F.struct(*keys) != F.col("before")).alias("rekeyed")
    return fact_df.select(
        "sale_sk", "order_id", *keys, "order_date", "sales", "profit", rekeyed
    )


def sql_serving_job(spark: SparkSession, location: str) -> DataFrame:
    """Return dashboard query results from a separate session, before and after loading staging."""
    warehouse = create_trial_warehouse(spark, location)
    database = admin.generate_trial_database_name()
    source_tables = ("stg_sales", "fact_sales", *DIMENSION_TABLES)
    admin.register_external_tables(
        warehouse, open_snapshot(spark, location), source_tables
    )
    admin.serve_tables(warehouse, database)
    reader_session = spark.newSession()
    results_dir = create_scratch_dir(spark, "answers")
    reader_session.catalog.setCurrentDatabase(database)
    reader_session.sql(_DASHBOARD_SQL).write.parquet(f"{results_dir}/phase=stored")
    load.load_warehouse(warehouse)
    reader_session.sql(_DASHBOARD_SQL).write.parquet(f"{results_dir}/phase=loaded")
    spark.sql(f"DROP DATABASE {database} CASCADE")
    results_df = spark.read.parquet(results_dir)
    return results_df.select("phase", *results_df.drop("phase").columns)


def _load_dimension(
    spark: SparkSession, location: str, dimension: Dimension | DateDimension
) -> DataFrame:
    """Load a dimension and return it, with ``is_new`` flagging the inserted rows."""
    txn = create_trial_warehouse(spark, location, "stg_sales", dimension.table).begin()
    load.extend_dimension(
        txn, dimension, get_loadable_lines(txn["stg_sales"]), utc_now()
    )
    txn.publish()
    existing_df = txn.kept(dimension.table).withColumn("is_new", F.lit(False))
    inserted_df = txn.added(dimension.table).withColumn("is_new", F.lit(True))
    return existing_df.union(inserted_df).select(*dimension.columns, "is_new")
