"""Entry points that run each report against the tables at a warehouse location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.summary import summarize
from tillhouse.reports import customers, orders, products, regions, trends
from tillhouse.sources.warehouse import open_snapshot, read_table, read_tables

_CUSTOMER_TABLES = ("fact_sales", "dim_customer")
_PRODUCT_TABLES = ("fact_sales", "dim_product")
_REGION_TABLES = ("fact_sales", "dim_region")
_REGION_AND_PRODUCT_TABLES = ("fact_sales", "dim_region", "dim_product")


def revenue_growth(spark: SparkSession, location: str) -> DataFrame:
    """Return month-over-month and year-over-year revenue growth per region."""
    return trends.compute_monthly_growth(*read_tables(spark, location, *_REGION_TABLES))


def rolling_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return gap-filled daily revenue and moving averages per region."""
    return trends.compute_moving_averages(
        *read_tables(spark, location, *_REGION_TABLES)
    )


def revenue_anomalies(spark: SparkSession, location: str) -> DataFrame:
    """Return days on which a region's revenue is an outlier against the previous four weeks."""
    return trends.detect_revenue_anomalies(
        *read_tables(spark, location, *_REGION_TABLES)
    )


def weekday_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each quarter's revenue by day of the week."""
    return trends.compute_revenue_by_weekday(
        *read_tables(spark, location, "fact_sales", "dim_date")
    )


def state_performance(spark: SparkSession, location: str) -> DataFrame:
    """Return sales metrics per state, ranked by revenue within each region."""
    return regions.rank_states(*read_tables(spark, location, *_REGION_TABLES))


def shipping_delay(spark: SparkSession, location: str) -> DataFrame:
    """Return statistics on days from order to shipment per region and month."""
    return regions.compute_shipping_delay(
        *read_tables(spark, location, *_REGION_TABLES)
    )


def shipping_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return the daily backlog of unshipped lines and revenue per region."""
    return regions.compute_shipping_backlog(
        *read_tables(spark, location, *_REGION_TABLES)
    )


def sales_cube(spark: SparkSession, location: str) -> DataFrame:
    """Return subtotals for every combination of year, region and category."""
    return regions.build_sales_cube(
        *read_tables(spark, location, *_REGION_AND_PRODUCT_TABLES)
    )


def discount_profitability(spark: SparkSession, location: str) -> DataFrame:
    """Return profitability per category and discount band."""
    return products.compute_margin_by_discount(
        *read_tables(spark, location, *_PRODUCT_TABLES)
    )


def top_products_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return the top five products by revenue per region and month."""
    tables = read_tables(spark, location, *_REGION_AND_PRODUCT_TABLES)
    return products.rank_top_products_by_region(*tables)


def price_volume_bridge(spark: SparkSession, location: str) -> DataFrame:
    """Return each category's year-over-year revenue change by volume, price and assortment."""
    return products.compute_revenue_bridge(
        *read_tables(spark, location, *_PRODUCT_TABLES)
    )


def product_abc(spark: SparkSession, location: str) -> DataFrame:
    """Return products with their ABC class, covering 80%, 15% and 5% of revenue respectively."""
    return products.assign_abc_classes(*read_tables(spark, location, *_PRODUCT_TABLES))


def customer_rfm(spark: SparkSession, location: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores per customer."""
    return customers.compute_rfm_scores(
        *read_tables(spark, location, *_CUSTOMER_TABLES)
    )


def cohort_retention(spark: SparkSession, location: str) -> DataFrame:
    """Return customer retention by monthly acquisition cohort."""
    return customers.compute_cohort_retention(
        *read_tables(spark, location, *_CUSTOMER_TABLES)
    )


def new_and_returning_revenue(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly revenue split into first purchases, repeat purchases and unknown customers."""
    return customers.compute_revenue_by_purchase_type(
        *read_tables(spark, location, *_CUSTOMER_TABLES)
    )


def purchase_intervals(spark: SparkSession, location: str) -> DataFrame:
    """Return statistics on days between purchases per customer."""
    return customers.compute_purchase_intervals(
        *read_tables(spark, location, *_CUSTOMER_TABLES)
    )


def rolling_active_customers(spark: SparkSession, location: str) -> DataFrame:
    """Return daily, weekly and monthly active customer counts for each day."""
    return customers.active_customers(*read_tables(spark, location, *_CUSTOMER_TABLES))


def customer_running_spend(spark: SparkSession, location: str) -> DataFrame:
    """Return the customer's lifetime and trailing 90-day spend as of each order line."""
    return customers.compute_running_spend(read_table(spark, location, "fact_sales"))


def order_baskets(spark: SparkSession, location: str) -> DataFrame:
    """Return order lines aggregated to one row per order."""
    return orders.compute_order_totals(read_table(spark, location, "fact_sales"))


def order_sample(spark: SparkSession, location: str) -> DataFrame:
    """Return a deterministic 5% sample of whole orders, for audits and dashboard development."""
    key_columns = ("sale_sk", "order_id", "customer_sk", "product_sk", "region_sk")
    sample = orders.sample_orders(read_table(spark, location, "fact_sales"))
    return sample.select(*key_columns, "order_date", "sales", "profit")


def approx_order_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Return approximate order value percentiles per region and year."""
    return orders.estimate_order_value_percentiles(
        *read_tables(spark, location, *_REGION_TABLES)
    )


def _read_or_compute_summary(spark: SparkSession, location: str) -> DataFrame:
    """Read the summary table, or compute it from the fact table if it does not exist."""
    tables = open_snapshot(spark, location)
    if "agg_sales_summary" in tables:
        return tables["agg_sales_summary"]
    return summarize(*(tables[name] for name in _REGION_AND_PRODUCT_TABLES))
