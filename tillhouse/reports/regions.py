"""Sales and shipping reports by region and state."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import money_sum, money_total, ratio
from tillhouse.operators.star import star_join, with_region


def rank_states(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each state's revenue, margin and orders, with its regional revenue share and rank."""
    state_totals = (
        with_region(fact, regions)
        .groupBy("region", "state")
        .agg(
            money_sum("sales").alias("revenue"),
            money_sum("profit").alias("profit"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    region_window = Window.partitionBy("region")
    return state_totals.select(
        "region",
        "state",
        F.col("revenue").cast("double"),
        F.col("profit").cast("double"),
        F.zeroifnull(ratio("profit", "revenue")).alias("profit_margin"),
        "orders",
        ratio("revenue", F.sum("revenue").over(region_window)).alias("region_share"),
        F.rank().over(region_window.orderBy(F.desc("revenue"))).alias("region_rank"),
    )


def compute_shipping_delay(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute days from order to shipment per region and month, with exact percentiles.

    Delays are whole days, so the percentiles can be computed from a small histogram. Lines that
    shipped before their order date are included with a negative delay.
    """
    lines = with_region(fact, regions).withColumns(
        {
            "month": month_index("order_date"),
            "delay": F.datediff("ship_date", "order_date"),
        }
    )
    histogram = (
        lines.filter(F.isnotnull("delay")).groupBy("region", "month", "delay").count()
    )
    window = Window.partitionBy("region", "month")
    cumulative = histogram.withColumns(
        {
            "within": F.sum("count").over(window.orderBy("delay")),
            "of": F.sum("count").over(window),
        }
    )
    delay, count = F.col("delay"), F.col("count")

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("within") >= percent * F.col("of"), delay))

    monthly_stats = cumulative.groupBy("region", "month").agg(
        F.sum(count).alias("line_count"),
        F.sum(F.when(delay < 0, count).otherwise(0)).alias("early_lines"),
        ratio(F.sum(delay * count), F.sum(count)).alias("mean_days"),
        percentile(50).alias("median_days"),
        percentile(95).alias("p95_days"),
        F.max(delay).alias("max_days"),
    )
    labelled = monthly_stats.withColumn("month", month_label("month"))
    return labelled.withColumnRenamed("month", "order_month")


def compute_shipping_backlog(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute each region's end-of-day backlog for every day with an order or shipment.

    The backlog is a running sum of order and shipment events, so the cost does not grow with how
    long a line stays open. Lines without a ship date remain open. Lines that have no order date or
    ship before it are excluded.
    """
    lines = with_region(
        fact.filter("coalesce(ship_date, order_date) >= order_date"), regions
    )
    events = lines.unpivot(
        ["region", "sales"], ["order_date", "ship_date"], "event", "backlog_date"
    )
    events = events.dropna(subset="backlog_date")
    is_order = F.col("event") == "order_date"
    daily_changes = events.groupBy("region", "backlog_date").agg(
        F.count_if(is_order).alias("ordered_lines"),
        F.count_if(~is_order).alias("shipped_lines"),
        money_sum(F.when(is_order, F.col("sales")).otherwise(-F.col("sales"))).alias(
            "change"
        ),
    )
    running_window = Window.partitionBy("region").orderBy("backlog_date")
    backlog_columns = {
        "open_lines": F.sum(F.col("ordered_lines") - F.col("shipped_lines")).over(
            running_window
        ),
        "open_revenue": F.sum("change").over(running_window).cast("double"),
    }
    return daily_changes.withColumns(backlog_columns).drop("change")


def build_sales_cube(
    fact: DataFrame, regions: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a cube over year, region and category, with exact order and customer counts.

    ``rollup_level`` is a bitmask of the rolled-up dimensions (4 for year, 2 for region, 1 for
    category), which distinguishes a subtotal from a null in the data.

    Two distinct counts in one cube would expand every line 24 times. Instead, orders and customers
    are each pre-aggregated to one row per finest-grain cell, and those rows are expanded 8 times.
    """
    dimensions = ("order_year", "region", "category")
    lines = star_join(fact, regions, products, "left")
    lines = lines.withColumn("order_year", F.year("order_date"))
    pre_aggregated = lines.groupingSets(
        [[*dimensions, "order_id"], [*dimensions, "customer_sk"]],
        *dimensions,
        "order_id",
        "customer_sk"
    ).agg(
        (F.grouping("order_id") == 0).alias("is_order"),
        money_total("sales").alias("sales"),
        money_total("profit").alias("profit"),
    )
    rollup_level = F.col("rollup_level")
    expanded = pre_aggregated.withColumn(
        "rollup_level", F.explode(F.sequence(F.lit(0), F.lit(7)))
    )
    rolled_up = expanded.withColumns(
        {
            dimension: F.when(rollup_level.bitwiseAND(bit) == 0, F.col(dimension))
            for dimension, bit in zip(dimensions, (4, 2, 1), strict=True)
        }
    )
    is_order = F.col("is_order")
    entity_key = F.coalesce("order_id", F.col("customer_sk").cast("string"))
    totals_by_entity_type = rolled_up.groupBy(rollup_level, *dimensions, is_order).agg(
        money_total("sales").alias("revenue"),
        money_total("profit").alias("profit"),
        F.count_distinct(entity_key).alias("members"),
    )
    return totals_by_entity_type.groupBy(rollup_level, *dimensions).agg(
        F.max(F.when(is_order, F.col("revenue"))).alias("revenue"),
        F.max(F.when(is_order, F.col("profit"))).alias("profit"),
        F.max(F.when(is_order, F.col("members"))).alias("orders"),
        F.max(F.when(~is_order, F.col("members"))).alias("customers"),
    )
