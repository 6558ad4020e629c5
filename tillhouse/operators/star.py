"""Joins between the fact table and its dimensions.

Inner joins drop rows whose foreign key is null or has no matching dimension row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import ORDER_COLUMNS


def filter_dated_lines(fact: DataFrame) -> DataFrame:
    """Return the fact rows with a non-null order date."""
    return fact.filter(F.isnotnull("order_date"))


def with_customer(df: DataFrame, customers: DataFrame, how: str = "inner") -> DataFrame:
    """Join the customer dimension to add ``customer_id``."""
    return df.join(customers.select("customer_sk", "customer_id"), "customer_sk", how)


def with_product(df: DataFrame, products: DataFrame, how: str = "inner") -> DataFrame:
    """Join the product dimension to add ``product_id``, ``category`` and ``sub_category``."""
    attributes = products.select("product_sk", "product_id", "category", "sub_category")
    return df.join(attributes, "product_sk", how)


def with_region(df: DataFrame, regions: DataFrame, how: str = "inner") -> DataFrame:
    """Join the region dimension to add ``region`` and ``state``."""
    return df.join(regions.select("region_sk", "region", "state"), "region_sk", how)


def star_join(
    fact: DataFrame, regions: DataFrame, products: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the fact table to the region and product dimensions."""
    return with_product(with_region(fact, regions, how), products, how)


def denormalize_star(
    fact: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    dates: DataFrame,
) -> DataFrame:
    """Denormalize the star schema. As in the summary, rows must match a region and a product."""
    calendar_columns = ("year", "quarter", "is_weekend")
    lines = with_customer(star_join(fact, regions, products), customers, "left")
    lines = lines.join(dates.select("date_sk", *calendar_columns), "date_sk", "left")
    return lines.select("sale_sk", *ORDER_COLUMNS, *calendar_columns)
