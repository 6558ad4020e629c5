"""Entry points that fit each model on the warehouse tables at a given location."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import customers, forecast, pricing, recommend
from tillhouse.sources.warehouse import read_tables


def price_outliers(spark: SparkSession, location: str) -> DataFrame:
    """Find per-product price outliers, such as mistyped amounts that pass validation."""
    return pricing.find_price_outliers(
        *read_tables(spark, location, "fact_sales", "dim_product")
    )


def discount_margin_model(spark: SparkSession, location: str) -> DataFrame:
    """How each sub-category's margin falls with discount, and where it breaks even."""
    return pricing.fit_margin_regressions(
        *read_tables(spark, location, "fact_sales", "dim_product")
    )


def loss_classifier(spark: SparkSession, location: str) -> DataFrame:
    """Return the loss probability and actual outcome for each line in the last 90 days."""
    return pricing.predict_loss_probabilities(
        *read_tables(spark, location, "fact_sales", "dim_product")
    )


def revenue_forecast(spark: SparkSession, location: str) -> DataFrame:
    """Return each region's forecast and actual revenue for the last four weeks."""
    return forecast.backtest_forecast(
        *read_tables(spark, location, "fact_sales", "dim_region")
    )


def customer_segments(spark: SparkSession, location: str) -> DataFrame:
    """Group customers into five segments by recency, frequency and monetary value (RFM)."""
    return customers.segments(
        *read_tables(spark, location, "fact_sales", "dim_customer")
    )


def repurchase_model(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer's repurchase probability and actual outcome for the last 180 days."""
    return customers.predict_repurchase_probabilities(
        *read_tables(spark, location, "fact_sales", "dim_customer")
    )


def product_recommendations(spark: SparkSession, location: str) -> DataFrame:
    """Recommend ten unpurchased products per customer, holding out the last 90 days."""
    tables = read_tables(spark, location, "fact_sales", "dim_customer", "dim_product")
    return recommend.backtest_recommendations(*tables)
