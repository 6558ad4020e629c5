"""Individual load steps, run in isolation against the tables at a location.

Nothing is published. Use them to preview a step's effect on the current feed or staging table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import dates
from tillhouse.functions.money import money_sum, rounded_ratio
from tillhouse.operators import cleaning, coercion, dimensions, star
from tillhouse.operators.numbering import number_rows
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS, TABLES
from tillhouse.sources.warehouse import (
    empty_table,
    open_snapshot,
    read_table,
    read_tables,
)


def coerce_dates(spark: SparkSession, location: str) -> DataFrame:
    """Parse each feed record's order and ship dates. Unparseable values become null."""
    feed = read_table(spark, location, "order_feed").select(
        "record_id", *coercion.DATE_COLUMNS
    )
    return coercion.coerce(feed, coercion.DATE_COLUMNS)


def coerce_numerics(spark: SparkSession, location: str) -> DataFrame:
    """Parse each feed record's amounts and quantity. Unparseable values become null."""
    feed = read_table(spark, location, "order_feed").select(
        "record_id", *coercion.NUMBER_COLUMNS
    )
    return coercion.coerce(feed, coercion.NUMBER_COLUMNS)


def drop_corrupt_rows(spark: SparkSession, location: str) -> DataFrame:
    """Return the five required columns of the feed records that pass type coercion."""
    required_columns = coercion.ESSENTIAL_COLUMNS
    feed = read_table(spark, location, "order_feed").select(
        "record_id", *required_columns
    )
    return coercion.drop_corrupt(coercion.coerce(feed, required_columns))


def staging_projection(spark: SparkSession, location: str) -> DataFrame:
    """Project valid feed records onto staging's ``row_id`` and 13 typed order columns."""
    lines = coercion.parse_valid_lines(read_table(spark, location, "order_feed"))
    return lines.select(F.col("record_id").alias("row_id"), *ORDER_COLUMNS)


def staging_scan(spark: SparkSession, location: str) -> DataFrame:
    """Read the staging table with its declared schema."""
    return read_table(spark, location, "stg_sales")


def drop_null_measures(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged rows that have both sales and profit."""
    lines = cleaning.drop_null_measures(staging_scan(spark, location))
    return lines.select("row_id", *LINE_KEY, "sales", "profit")


def default_discount(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged row's discount, with the default applied where it is missing."""
    return cleaning.default_discount(staging_scan(spark, location)).select(
        "row_id", "discount"
    )


def dedup_keep_first(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate staging by order and product, keeping the first row and counting ``copies``."""
    staged = staging_scan(spark, location).select("row_id", *ORDER_COLUMNS)
    return cleaning.keep_first(staged, count_as="copies")


def order_period(spark: SparkSession, location: str) -> DataFrame:
    """Return the order month and year of each staged row."""
    return cleaning.with_order_period(
        staging_scan(spark, location).select("row_id", "order_date")
    )


def row_profit_margin(spark: SparkSession, location: str) -> DataFrame:
    """Compute the profit margin of each staged row that has both sales and profit."""
    return cleaning.with_profit_margin(
        drop_null_measures(spark, location).drop(*LINE_KEY)
    )


def clean_sales(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged rows after all cleaning steps."""
    return cleaning.clean(staging_scan(spark, location))


def rejected_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return the cleaned lines that a load would reject, with the reason."""
    return cleaning.rejected_lines(clean_sales(spark, location))


def audit_stamp(spark: SparkSession, location: str) -> DataFrame:
    """Add ``loaded_at`` to staged rows, using the latest ingestion time for repeatable results."""
    staged = staging_scan(spark, location)
    load_time = staged.agg(F.max("ingested_at")).first()[0] or dates.utc_now()
    return staged.select(
        "row_id", "ingested_at", dates.audit_time(load_time).alias("loaded_at")
    )


def surrogate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Number the staged rows consecutively from 1, in ingestion order."""
    staged = staging_scan(spark, location).select("row_id", "ingested_at")
    return number_rows(staged, ["ingested_at", "row_id"], "arrival_no").drop(
        "ingested_at"
    )


def surrogate_key_lookup(spark: SparkSession, location: str) -> DataFrame:
    """Look up the dimension keys of the loadable lines. Keys of new members are null."""
    tables = open_snapshot(spark, location)
    keyed_lines = dimensions.with_dimension_keys(
        cleaning.get_loadable_lines(tables["stg_sales"]), tables
    )
    return keyed_lines.select("row_id", *dimensions.FOREIGN_KEYS)


def staged_customers(spark: SparkSession, location: str) -> DataFrame:
    """Build the customer dimension from staging only."""
    return _build_staged_dimension(spark, location, dimensions.CUSTOMER)


def staged_products(spark: SparkSession, location: str) -> DataFrame:
    """Build the product dimension from staging only."""
    return _build_staged_dimension(spark, location, dimensions.PRODUCT)


def staged_regions(spark: SparkSession, location: str) -> DataFrame:
    """Build the region dimension from staging only."""
    return _build_staged_dimension(spark, location, dimensions.REGION)


def staged_dates(spark: SparkSession, location: str) -> DataFrame:
    """Build the date dimension from staging only."""
    return _build_staged_dimension(spark, location, dimensions.DATE)


def unseen_feed_products(spark: SparkSession, location: str) -> DataFrame:
    """Return feed products missing from the dimension, with the keys they would be assigned."""
    existing_products = read_table(spark, location, "dim_product")
    return dimensions.PRODUCT.new_members(
        staging_projection(spark, location), existing_products
    )


def observed_dates(spark: SparkSession, location: str) -> DataFrame:
    """Return the distinct order and ship dates in staging."""
    return dimensions.get_observed_dates(staging_scan(spark, location))


def date_key(spark: SparkSession, location: str) -> DataFrame:
    """Return the order and ship dates of each staged row as yyyyMMdd integers."""
    return staging_scan(spark, location).select(
        "row_id",
        dates.date_key("order_date").alias("order_date_sk"),
        dates.date_key("ship_date").alias("ship_date_sk"),
    )


def weekday_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Return the weekday attributes of each date in staging."""
    return observed_dates(spark, location).withColumns(
        dates.weekday_attributes("full_date")
    )


def calendar_attributes(spark: SparkSession, location: str) -> DataFrame:
    """Return the week, month, quarter and year of each date in staging."""
    return observed_dates(spark, location).withColumns(
        dates.calendar_attributes("full_date")
    )


def star_join(spark: SparkSession, location: str) -> DataFrame:
    """Inner join the fact table to the region and product dimensions."""
    lines = star.star_join(
        *read_tables(spark, location, "fact_sales", "dim_region", "dim_product")
    )
    return lines.select(
        "sale_sk", "order_date", "region", "category", "product_id", "sales"
    )


def customer_join(spark: SparkSession, location: str) -> DataFrame:
    """Inner join the fact table to the customer dimension to add ``customer_id``."""
    lines = star.with_customer(
        *read_tables(spark, location, "fact_sales", "dim_customer")
    )
    return lines.select("sale_sk", "order_id", "customer_id", "sales")


def order_margins(spark: SparkSession, location: str) -> DataFrame:
    """Compute the profit margin and average discount per order, rounded as in the summary."""
    orders = read_table(spark, location, "fact_sales").groupBy("order_id")
    return orders.agg(
        rounded_ratio(money_sum("profit"), money_sum("sales")).alias("profit_margin"),
        rounded_ratio(money_sum("discount"), F.count("*")).alias("avg_discount"),
    )


def _build_staged_dimension(
    spark: SparkSession,
    location: str,
    dimension: dimensions.Dimension | dimensions.DateDimension,
) -> DataFrame:
    lines = cleaning.get_loadable_lines(staging_scan(spark, location))
    return dimension.new_members(
        lines, empty_table(spark, TABLES[dimension.table].columns)
    )
