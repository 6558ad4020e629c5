"""Order-level reports: basket sizes, order values, approximate counts and sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import money_total
from tillhouse.operators.star import filter_dated_lines, with_region

# A HyperLogLog sketch has up to 2^14 registers (8 kB), giving a standard error of 0.8%.
SKETCH_BITS = 14

# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def compute_order_totals(fact: DataFrame) -> DataFrame:
    """Return one row per order with its size, value and latest ship date."""
    return fact.groupBy("order_id").agg(
        F.min("order_date").alias("order_date"),
        F.max("ship_date").alias("last_ship_date"),
        F.count("*").alias("line_count"),
        F.count_distinct("product_sk").alias("products"),
        F.zeroifnull(F.sum("quantity")).alias("units"),
        money_total("sales").alias("revenue"),
        money_total("profit").alias("profit"),
    )


def sample_orders(lines: DataFrame, fraction: float = 0.05, seed: int = 0) -> DataFrame:
    """Sample about ``fraction`` of the orders, keeping all lines of each sampled order.

    Sampling uses a seeded hash of the order ID, so it needs no shuffle and is stable when rows
    are reordered or more orders arrive.
    """
    order_hash = F.shiftrightunsigned(F.xxhash64("order_id", F.lit(seed)), 32)
    return lines.filter(order_hash < int(fraction * 2**32))


def estimate_order_value_percentiles(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of order value per region and year."""
    orders = (
        with_region(filter_dated_lines(fact), regions)
        .groupBy("region", F.year("order_date").alias("order_year"), "order_id")
        .agg(money_total("sales").alias("value"))
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "value", list(quantiles.values()), PERCENTILE_ACCURACY
    )
    return orders.groupBy("region", "order_year").agg(
        F.count("*").alias("orders"),
        *(estimates[index].alias(name) for index, name in enumerate(quantiles)),
    )


def daily_sketches(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute line counts and HyperLogLog sketches of orders and customers per day and region.

    Unlike distinct counts, sketches can be merged across any set of days.
    """
    # Hash the order ID first, because sketches skip empty strings, which are valid order IDs.
    return (
        with_region(filter_dated_lines(fact), regions)
        .groupBy("order_date", "region")
        .agg(
            F.count("*").alias("line_count"),
            F.hll_sketch_agg(F.xxhash64("order_id"), SKETCH_BITS).alias("orders"),
            F.hll_sketch_agg("customer_sk", SKETCH_BITS).alias("customers"),
        )
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate distinct orders and customers per region by month, by year and for ``all`` time."""

    def estimate_distinct(column: str) -> Column:
        return F.hll_sketch_estimate(F.hll_union_agg(column)).alias(f"approx_{column}")

    month = month_label(month_index("order_date"))
    periods = F.array(month, F.substring_index(month, "-", 1), F.lit("all"))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("region", "period")
        .agg(
            F.sum("line_count").alias("line_count"),
            estimate_distinct("orders"),
            estimate_distinct("customers"),
        )
    )
