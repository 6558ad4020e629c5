"""Product revenue and discount profitability reports."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import money_sum, money_total, ratio
from tillhouse.operators.numbering import with_running_totals
from tillhouse.operators.star import filter_dated_lines, with_product, with_region
from tillhouse.scratch import materialize_with_metrics

# Inclusive upper bound of each discount band. Anything above the last is "high".
DISCOUNT_BANDS = {"none": 0.0, "low": 0.1, "medium": 0.3}

# Cumulative revenue share cutoff for each ABC class. Remaining products are class "C".
ABC_THRESHOLDS = {"A": Decimal("0.80"), "B": Decimal("0.95")}


def compute_margin_by_discount(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute revenue, profit, margin and loss-making line share per category and discount band."""
    band_cases = [
        F.when(F.col("discount") <= limit, name)
        for name, limit in DISCOUNT_BANDS.items()
    ]
    discount_band = F.coalesce(*band_cases, F.lit("high")).alias("discount_band")
    revenue = money_total("sales")
    profit = money_total("profit")
    return (
        with_product(fact, products)
        .groupBy("category", discount_band)
        .agg(
            F.count("*").alias("line_count"),
            revenue.alias("revenue"),
            profit.alias("profit"),
            F.zeroifnull(ratio(profit, revenue)).alias("profit_margin"),
            ratio(F.count_if(F.col("profit") < 0), F.count("*")).alias("loss_share"),
        )
    )


def rank_top_products_by_region(
    fact: DataFrame, regions: DataFrame, products: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` products by revenue for each region and month.

    Spark applies the limit within each task before the shuffle, so no task sorts all of a
    region's products.
    """
    totals = (
        with_region(filter_dated_lines(fact), regions)
        .groupBy("region", month_index("order_date").alias("month"), "product_sk")
        .agg(money_sum("sales").alias("revenue"))
    )
    rank_window = Window.partitionBy("region", "month").orderBy(
        F.desc("revenue"), "product_id"
    )
    ranked = with_product(totals, products).withColumn(
        "product_rank", F.row_number().over(rank_window)
    )
    return ranked.filter(F.col("product_rank") <= top_n).select(
        "region",
        month_label("month").alias("order_month"),
        "product_rank",
        "product_id",
        F.col("revenue").cast("double"),
    )


def assign_abc_classes(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Rank products with positive revenue and assign each an ABC class.

    The class is based on the cumulative revenue share of all higher-ranked products.
    """
    totals = fact.groupBy("product_sk").agg(money_sum("sales").alias("revenue"))
    product_revenue = (
        with_product(totals, products)
        .filter("revenue > 0")
        .select("product_id", "revenue")
    )
    ranked, grand_totals = with_running_totals(
        product_revenue,
        [F.desc("revenue"), "product_id"],
        {"product_rank": F.lit(1), "through": F.col("revenue")},
    )
    total = grand_totals["through"]
    preceding_revenue = F.col("through") - F.col("revenue")
    class_cases = [
        F.when(preceding_revenue < share * total, name)
        for name, share in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        F.col("revenue").cast("double"),
        "product_rank",
        ratio("through", F.lit(total)).alias("cumulative_share"),
        F.coalesce(*class_cases, F.lit("C")).alias("abc_class"),
    )


def compute_revenue_bridge(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in each category's monthly revenue.

    A product sold in both periods has a ``volume_effect`` (the change in units at the prior-year
    price) and a ``price_effect``, which includes discounts. Other products count as gained or lost.
    The four effects sum to the total change. Only lines with a positive quantity are included.
    """
    lines = (
        filter_dated_lines(fact)
        .filter("quantity > 0")
        .withColumn("month", month_index("order_date"))
    )
    monthly = lines.groupBy("product_sk", "month").agg(
        money_sum("sales").alias("r"), F.sum("quantity").alias("q")
    )
    monthly, month_bounds = materialize_with_metrics(
        with_product(monthly, products), first=F.min("month") + 12, last=F.max("month")
    )
    current_year = monthly.withColumnsRenamed({"r": "r1", "q": "q1"})
    prior_year = monthly.withColumnsRenamed({"r": "r0", "q": "q0"}).withColumn(
        "month", monthly.month + 12
    )
    comparison = (
        current_year.unionByName(prior_year, allowMissingColumns=True)
        .filter(F.col("month").between(month_bounds["first"], month_bounds["last"]))
        .groupBy("month", "category", "product_sk")
        .agg(*(F.max(name).alias(name) for name in ("r0", "q0", "r1", "q1")))
    )
    # Cast to decimal so the sums do not depend on row order.
    volume_effect, price_effect = (
        (F.expr(numerator).cast("double") / F.col("q0")).cast("decimal(38, 18)")
        for numerator in ("(q1 - q0) * r0", "r1 * q0 - q1 * r0")
    )
    return comparison.groupBy(
        month_label("month").alias("order_month"), "category"
    ).agg(
        money_total("r0").alias("previous_revenue"),
        money_total("r1").alias("revenue"),
        F.zeroifnull(F.sum(volume_effect).cast("double")).alias("volume_effect"),
        F.zeroifnull(F.sum(price_effect).cast("double")).alias("price_effect"),
        money_total(F.when(F.isnull("q0"), F.col("r1"))).alias("gained_effect"),
        money_total(F.when(F.isnull("q1"), -F.col("r0"))).alias("lost_effect"),
    )
