"""Revenue time series reports by region.

Window functions run over each region's daily or monthly aggregates, so partition size is bounded
by the date range. Regional reports include only lines with an order date and a known region.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import money_sum, money_total, ratio
from tillhouse.operators.star import filter_dated_lines, with_region
from tillhouse.scratch import materialize


def build_daily_series(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute exact ``revenue`` and ``lines`` per region and ``sales_date``, zero-filling gaps.

    All regions share one date spine, from the earliest to the latest order date across regions.
    """
    lines = with_region(filter_dated_lines(fact), regions).withColumnRenamed(
        "order_date", "sales_date"
    )
    daily_totals = materialize(
        lines.groupBy("region", "sales_date").agg(
            money_sum("sales").alias("revenue"), F.count("*").alias("lines")
        )
    )
    date_range = daily_totals.agg(
        F.sequence(F.min("sales_date"), F.max("sales_date"))
    ).scalar()
    region_ranges = (
        daily_totals.select("region").distinct().withColumn("span", date_range)
    )
    date_spine = region_ranges.select("region", F.explode("span").alias("sales_date"))
    return date_spine.join(daily_totals, date_spine.columns, "left").withColumns(
        {name: F.zeroifnull(name) for name in ("revenue", "lines")}
    )


def compute_moving_averages(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute daily revenue per region with 7- and 28-day moving averages and a YTD total."""
    daily_window = Window.partitionBy("region").orderBy("sales_date")
    ytd_window = Window.partitionBy("region", F.year("sales_date")).orderBy(
        "sales_date"
    )

    def moving_average(days: int) -> Column:
        window = daily_window.rowsBetween(1 - days, 0)
        return ratio(F.sum("revenue").over(window), F.count("*").over(window)).alias(
            f"avg_{days}d"
        )

    return build_daily_series(fact, regions).select(
        "region",
        "sales_date",
        F.col("revenue").cast("double"),
        moving_average(7),
        moving_average(28),
        F.sum("revenue").over(ytd_window).cast("double").alias("year_to_date"),
    )


def detect_revenue_anomalies(
    fact: DataFrame, regions: DataFrame, baseline_days: int = 28, z_threshold: float = 3
) -> DataFrame:
    """Return days on which the absolute z-score of a region's revenue exceeds ``z_threshold``.

    The baseline is the preceding ``baseline_days`` days. Days with an incomplete or zero-variance
    baseline are skipped.
    """
    baseline = (
        Window.partitionBy("region")
        .orderBy("sales_date")
        .rowsBetween(-baseline_days, -1)
    )
    daily_stats = build_daily_series(fact, regions).select(
        "region",
        "sales_date",
        F.col("revenue").cast("double"),
        (F.sum("revenue").over(baseline).cast("double") / baseline_days).alias(
            "baseline_mean"
        ),
        F.stddev_samp("revenue").over(baseline).alias("spread"),
        (F.count("*").over(baseline) == baseline_days).alias("whole"),
        (F.min("revenue").over(baseline) < F.max("revenue").over(baseline)).alias(
            "varies"
        ),
    )
    z_score = ratio(F.col("revenue") - F.col("baseline_mean"), "spread")
    return daily_stats.filter(
        F.col("whole") & F.col("varies") & (F.abs(z_score) > z_threshold)
    ).select(
        "region", "sales_date", "revenue", "baseline_mean", z_score.alias("z_score")
    )


def compute_monthly_growth(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Compute monthly revenue growth per region versus exactly 1 and 12 calendar months earlier."""
    monthly_revenue = (
        with_region(filter_dated_lines(fact), regions)
        .groupBy("region", month_index("order_date").alias("month"))
        .agg(money_total("sales").alias("revenue"))
    )
    monthly_window = Window.partitionBy("region").orderBy("month")
    prior_month_revenue, prior_year_revenue = (
        F.first("revenue").over(monthly_window.rangeBetween(-offset, -offset))
        for offset in (1, 12)
    )
    return monthly_revenue.select(
        "region",
        month_label("month").alias("order_month"),
        "revenue",
        prior_month_revenue.alias("previous_month_revenue"),
        prior_year_revenue.alias("previous_year_revenue"),
        (ratio("revenue", prior_month_revenue) - 1).alias("month_growth"),
        (ratio("revenue", prior_year_revenue) - 1).alias("year_growth"),
    )


def compute_revenue_by_weekday(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute revenue, orders and trading days by the date dimension's quarter and weekday."""
    group_keys = ("year", "quarter", "day_name", "is_weekend")
    dates = dates.select("date_sk", *group_keys)
    daily = (
        fact.groupBy("date_sk")
        .agg(money_sum("sales").alias("sales"))
        .join(dates, "date_sk")
    )
    lines = fact.join(dates, "date_sk")
    order_counts = lines.groupBy(*group_keys).agg(
        F.count_distinct("order_id").alias("orders")
    )
    totals = (
        daily.unionByName(order_counts, allowMissingColumns=True)
        .groupBy(*group_keys)
        .agg(
            money_total("sales").alias("revenue"),
            F.sum("orders").alias("orders"),
            F.count("date_sk").alias("trading_days"),
        )
    )
    return totals.withColumn("revenue_per_day", ratio("revenue", "trading_days"))
