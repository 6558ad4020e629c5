"""Entry points that run data quality checks and audits against a warehouse location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.coercion import bad_columns, coerce
from tillhouse.operators.dimensions import DIMENSIONS
from tillhouse.quality import constraints, deliveries, gate, integrity, staging
from tillhouse.schemas import TABLES, WAREHOUSE_TABLES
from tillhouse.sources.warehouse import open_snapshot, read_table, read_tables


def quality_gate_job(spark: SparkSession, location: str) -> DataFrame:
    """Return all gate metrics and pass/fail flags for staging, even if it fails the gate."""
    return gate.measure(read_table(spark, location, "stg_sales"))


def gate_by_delivery(spark: SparkSession, location: str) -> DataFrame:
    """Evaluate the quality gate for each feed delivery as if it had been staged."""
    typed_feed = coerce(read_table(spark, location, "order_feed"))
    return gate.measure(typed_feed, by=["delivery_date"], among=bad_columns() == "")


def dq_row_count(spark: SparkSession, location: str) -> DataFrame:
    """Check that staging meets the minimum row count for a complete delivery."""
    metrics = gate.measure_without_duplicate_check(
        read_table(spark, location, "stg_sales")
    )
    return metrics.select("total_rows", "row_count_ok")


def dq_null_ratio(spark: SparkSession, location: str) -> DataFrame:
    """Return the null fraction of each critical staging column."""
    metrics = gate.measure_without_duplicate_check(
        read_table(spark, location, "stg_sales")
    )
    return metrics.select(
        *(f"null_pct_{name}" for name in gate.DEFAULT_GATE.critical_columns)
    )


def dq_negative_sales(spark: SparkSession, location: str) -> DataFrame:
    """Count staged rows with negative sales."""
    metrics = gate.measure_without_duplicate_check(
        read_table(spark, location, "stg_sales")
    )
    return metrics.select("negative_sales", "sales_ok")


def dq_duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """How many order lines are staged more than once."""
    return quality_gate_job(spark, location).select("duplicate_groups", "duplicates_ok")


def dq_results_table(spark: SparkSession, location: str) -> DataFrame:
    """Return the rule, result and status of each staging check."""
    tables = open_snapshot(spark, location)
    staged = tables["stg_sales"]
    paths = tables.paths("stg_sales")
    # Read the schema from the files, as the declared schema would fill missing columns with nulls.
    file_columns = (
        spark.read.parquet(path, mergeSchema=True).columns for path in paths
    )
    return gate.build_results_table(
        gate.measure(staged), set(staged.columns).intersection(*file_columns)
    )


def key_constraints(spark: SparkSession, location: str) -> DataFrame:
    """Return not-null and unique constraint violations in staging and the region dimension."""
    staged, regions = read_tables(spark, location, "stg_sales", "dim_region")
    return constraints.find_violations(
        staged, "stg_sales", staging.LOAD_CONSTRAINTS, "row_id"
    ).union(
        constraints.find_violations(
            regions, "dim_region", TABLES["dim_region"].constraints, "region_sk"
        )
    )


def foreign_key_check(spark: SparkSession, location: str) -> DataFrame:
    """Return fact rows whose foreign keys have no matching dimension row."""
    tables = open_snapshot(spark, location)
    parents = {
        dimension.surrogate_key: tables[dimension.table] for dimension in DIMENSIONS
    }
    return constraints.find_orphan_rows(tables["fact_sales"], parents, "sale_sk")


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows in staging and in each warehouse table present at the location."""
    tables = open_snapshot(spark, location)
    names = [name for name in (*WAREHOUSE_TABLES, "prior_summary") if name in tables]
    return integrity.count_rows({name: tables[name] for name in names})


def unused_dimension_members(spark: SparkSession, location: str) -> DataFrame:
    """Return dimension members that no fact row references."""
    tables = open_snapshot(spark, location)
    return integrity.find_unused_members(tables["fact_sales"], tables)


def summary_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Compare monthly fact and summary totals, and count the lines the summary omits."""
    star_tables = read_tables(
        spark, location, "fact_sales", "dim_region", "dim_product"
    )
    return integrity.reconcile_summary(*star_tables)


def coercion_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile type coercion failures in each delivery's date and numeric columns."""
    return deliveries.profile_coercion(read_table(spark, location, "order_feed"))


def row_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Count corrupt, duplicate, rejected and loaded records per delivery."""
    return deliveries.reconcile_rows(read_table(spark, location, "order_feed"))


def delivery_changes(spark: SparkSession, location: str) -> DataFrame:
    """Derive a change log from the feed's full daily extracts."""
    return deliveries.diff_deliveries(read_table(spark, location, "order_feed"))


def late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Summarize rows that arrived more than a week after their order date, per load date."""
    return staging.summarize_late_arrivals(read_table(spark, location, "stg_sales"))


def duplicate_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return the order lines that trigger the duplicate warning."""
    return staging.repeated_lines(read_table(spark, location, "stg_sales"))


def order_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return staged orders that would be counted under multiple customers, dates or regions."""
    return staging.find_conflicting_orders(read_table(spark, location, "stg_sales"))


def product_attribute_drift(spark: SparkSession, location: str) -> DataFrame:
    """Return staged sales that the summary would attribute to an outdated category."""
    return staging.find_attribute_drift(
        *read_tables(spark, location, "stg_sales", "dim_product")
    )


def product_category_history(spark: SparkSession, location: str) -> DataFrame:
    """When each staged product moved from one category or sub-category to another."""
    return staging.build_category_history(read_table(spark, location, "stg_sales"))


def staging_profile(spark: SparkSession, location: str) -> DataFrame:
    """Profile the null count, cardinality, skew and length of each staged order column."""
    return staging.profile_columns(read_table(spark, location, "stg_sales"))


def approx_heavy_keys(spark: SparkSession, location: str) -> DataFrame:
    """Find customers, products and states in about 1% or more of staging, which skew a load."""
    return staging.find_skewed_keys(read_table(spark, location, "stg_sales"))
