"""Reports on customer purchasing behavior.

The walk-in customer can account for a third of all lines. To avoid skew, per-customer windows run
over daily or monthly aggregates instead of lines, so the date range bounds their size.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import MONEY, money_sum, money_total, ratio
from tillhouse.operators.numbering import (
    PARTITION_ID,
    with_running_totals,
    range_partition,
)
from tillhouse.operators.star import filter_dated_lines, with_customer
from tillhouse.scratch import materialize

NUM_SCORE_BUCKETS = 5
ACTIVITY_WINDOW_DAYS = (1, 7, 30)


def build_customer_profiles(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each known customer's ``recency_days``, distinct ``orders`` and exact ``spend``.

    Undated lines are excluded. Recency is measured from the latest order of any known customer.
    """
    totals = (
        filter_dated_lines(fact)
        .groupBy("customer_sk")
        .agg(
            F.max("order_date").alias("last_date"),
            F.count_distinct("order_id").alias("orders"),
            money_sum("sales").alias("spend"),
        )
    )
    known_customers = materialize(with_customer(totals, customers))
    recency = F.datediff(known_customers.agg(F.max("last_date")).scalar(), "last_date")
    return known_customers.select(
        "customer_id", recency.alias("recency_days"), "orders", "spend"
    )


def compute_rfm_scores(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and spend; ties get the same score.

    With w of n customers strictly worse, the score is 1 + floor(5w / n). This equals one plus the
    number of quintile boundaries the value exceeds, so computing the twelve exact boundaries
    avoids ranking individual customers.
    """
    profiles = build_customer_profiles(fact, customers)
    measures = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("orders"),
        "spend_score": F.col("spend"),
    }
    boundaries = _compute_quantile_boundaries(profiles, list(measures.values()))
    scores = {
        name: sum(
            ((measure > cutoff).cast("int") for cutoff in cutoffs), start=F.lit(1)
        )
        for (name, measure), cutoffs in zip(measures.items(), boundaries, strict=True)
    }
    return profiles.withColumns(scores).withColumn(
        "spend", F.col("spend").cast("double")
    )


def _compute_quantile_boundaries(df: DataFrame, measures: list[Column]) -> list[list]:
    """Return, per measure, the smallest values whose cumulative share reaches 20%, 40%, etc."""
    values = F.posexplode(F.array(*(measure.cast(MONEY) for measure in measures)))
    value_counts = (
        df.select(values.alias("measure", "value")).groupBy("measure", "value").count()
    )
    running_counts, totals = with_running_totals(
        value_counts, ["measure", "value"], {"through": F.col("count")}
    )
    row_count = totals["through"] // len(measures)
    scaled_rank = (
        F.col("through") - F.col("measure").cast("bigint") * row_count
    ) * NUM_SCORE_BUCKETS
    cutoffs = [
        F.min(F.when(scaled_rank >= bucket * row_count, F.col("value")))
        for bucket in range(1, NUM_SCORE_BUCKETS)
    ]
    boundaries = dict(
        running_counts.groupBy("measure").agg(F.array(*cutoffs)).collect()
    )
    return [boundaries.get(index, []) for index in range(len(measures))]


def compute_cohort_retention(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    monthly_revenue = (
        filter_dated_lines(fact)
        .groupBy("customer_sk", month_index("order_date").alias("month"))
        .agg(money_sum("sales").alias("revenue"))
    )
    cohort_month = F.min("month").over(Window.partitionBy("customer_sk"))
    cohort_activity = (
        with_customer(monthly_revenue, customers)
        .withColumn("cohort", cohort_month)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # The whole cohort is active in its first month, so the maximum equals the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort"))
    return cohort_activity.select(
        month_label("cohort").alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "active_customers",
        cohort_size.alias("cohort_size"),
        ratio("active_customers", cohort_size).alias("retention"),
        F.col("revenue").cast("double"),
    )


def compute_revenue_by_purchase_type(
    fact: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compute monthly revenue from new (first purchase day), returning and unknown customers."""
    lines = filter_dated_lines(fact)
    first_purchases = lines.groupBy("customer_sk").agg(
        F.min("order_date").alias("first_date")
    )
    known_customers = materialize(
        first_purchases.join(customers, "customer_sk", "left_semi")
    )
    is_unknown = F.isnull("first_date")
    purchase_type = (
        F.when(is_unknown, "unknown")
        .when(F.col("order_date") == F.col("first_date"), "new")
        .otherwise("returning")
    )
    totals = (
        lines.join(known_customers, "customer_sk", "left")
        .withColumns(
            {"order_month": month_index("order_date"), "purchase_type": purchase_type}
        )
        .groupBy("order_month", "purchase_type")
        .agg(
            money_total("sales").alias("revenue"),
            F.count_distinct("order_id").alias("orders"),
            F.count_distinct(F.when(~is_unknown, F.col("customer_sk"))).alias(
                "customers"
            ),
        )
    )
    return totals.withColumn("order_month", month_label("order_month"))


def compute_purchase_intervals(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each customer's mean, median and maximum interval between purchase dates."""
    purchase_days = with_customer(_get_purchase_days(fact), customers)
    window = Window.partitionBy("customer_sk").orderBy("order_date")
    gaps = purchase_days.withColumn(
        "gap", F.datediff("order_date", F.lag("order_date").over(window))
    )
    gap_stats = gaps.groupBy("customer_sk", "customer_id").agg(
        F.count("*").alias("purchase_days"),
        F.min("order_date").alias("first_date"),
        F.max("order_date").alias("last_date"),
        F.avg("gap").alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )
    return gap_stats.drop("customer_sk")


def active_customers(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute exact rolling 1-, 7- and 30-day active customer counts for every date.

    Each purchase starts an activity interval that lasts until the window expires or the customer
    buys again. A customer's intervals never overlap, so counting them avoids a distinct count.
    """
    purchase_days = _get_purchase_days(fact).join(customers, "customer_sk", "left_semi")
    next_date = F.lead("order_date").over(
        Window.partitionBy("customer_sk").orderBy("order_date")
    )
    interval_days = F.least(
        F.datediff(next_date, "order_date"), F.lit(max(ACTIVITY_WINDOW_DAYS))
    )
    intervals = materialize(
        purchase_days.withColumn("length", interval_days)
        .groupBy("order_date", "length")
        .count()
    )
    active_days = intervals.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("length") - 1))
    )
    counts = active_days.groupBy(
        F.date_add("order_date", "age").alias("sales_date")
    ).agg(
        *(
            F.sum(F.when(F.col("age") < period, F.col("count"))).alias(
                f"active_{period}d"
            )
            for period in ACTIVITY_WINDOW_DAYS
        )
    )
    date_range = F.sequence(F.min("order_date"), F.max("order_date"))
    date_spine = intervals.agg(F.explode(date_range).alias("sales_date"))
    return date_spine.join(counts, "sales_date", "left").fillna(0)


def compute_running_spend(fact: DataFrame, lookback_days: int = 90) -> DataFrame:
    """Compute the per-customer sequence number, cumulative spend and rolling spend for each line.

    Lines are range-partitioned evenly, so even a single customer's day can span many tasks.
    Subtotals per customer, date and partition are accumulated into per-customer offsets. Each
    line then adds only the running total within its own group to that offset.
    """
    lines = range_partition(
        fact.select("sale_sk", "customer_sk", "order_date", "sales").filter(
            F.isnotnull("customer_sk") & F.isnotnull("order_date")
        ),
        ["customer_sk", "order_date", "sale_sk"],
    )
    group_keys = ["customer_sk", "order_date", PARTITION_ID]
    subtotals = lines.groupBy(*group_keys).agg(
        F.count("*").alias("lines"), money_sum("sales").alias("spend")
    )

    customer_window = Window.partitionBy("customer_sk")
    preceding_window = customer_window.orderBy("order_date", PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rolling_window = customer_window.orderBy(F.unix_date("order_date")).rangeBetween(
        1 - lookback_days, 0
    )
    offsets = subtotals.select(
        *group_keys,
        F.zeroifnull(F.sum("lines").over(preceding_window)).alias("lines_before"),
        F.zeroifnull(F.sum("spend").over(preceding_window)).alias("spend_before"),
        F.sum("spend").over(rolling_window).alias("recent_spend"),
    )

    running_window = (
        Window.partitionBy(*group_keys)
        .orderBy("sale_sk")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return lines.join(offsets, group_keys).select(
        "sale_sk",
        "customer_sk",
        "order_date",
        (F.col("lines_before") + F.row_number().over(running_window)).alias("line_seq"),
        (F.col("spend_before") + money_sum("sales", running_window))
        .cast("double")
        .alias("spend_to_date"),
        F.col("recent_spend").cast("double").alias(f"spend_{lookback_days}d"),
    )


def _get_purchase_days(fact: DataFrame) -> DataFrame:
    return filter_dated_lines(fact).select("customer_sk", "order_date").distinct()
