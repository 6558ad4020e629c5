"""Audits of the staging table. All run on the data before cleaning and deduplication."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import MONEY, money_sum, money_total
from tillhouse.schemas import LINE_KEY, ORDER_COLUMNS, Constraints, Unique
from tillhouse.scratch import materialize

LATE_AFTER_DAYS = 7

# Constraints that staged rows must satisfy to reach the fact and summary tables unchanged.
LOAD_CONSTRAINTS = Constraints(
    not_null=("order_id", "product_id", "region", "category", "order_date"),
    unique=(Unique("order_product_unique", LINE_KEY),),
)


def arrival_delay_days() -> Column:
    """Return the number of days from a staged row's order date to its ingestion date."""
    return F.datediff(F.to_date("ingested_at"), "order_date")


def summarize_late_arrivals(
    staged: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Summarize late-arriving rows per load date: row count, sales and order dates affected."""
    load_date = F.to_date("ingested_at").alias("load_date")
    delays = staged.groupBy(load_date, arrival_delay_days().alias("delay")).agg(
        F.count("*").alias("rows"), money_sum("sales").alias("sales")
    )
    is_late = F.col("delay") > late_after_days
    return delays.groupBy("load_date").agg(
        F.sum("rows").alias("row_count"),
        F.zeroifnull(F.sum(F.when(is_late, F.col("rows")))).alias("late_rows"),
        F.zeroifnull(F.sum(F.when(is_late, F.col("sales"))))
        .cast("double")
        .alias("late_sales"),
        F.count_if(is_late).alias("days_reopened"),
        F.max("delay").alias("max_delay_days"),
    )


def repeated_lines(staged: DataFrame) -> DataFrame:
    """The order lines staged more than once, with the row that a load keeps and the sales it drops.

    ``versions`` is 1 if all copies agree in sales, quantity and profit.
    """
    eligible_row_id = F.when(
        F.isnotnull("sales") & F.isnotnull("profit"), F.col("row_id")
    )
    kept_sales = F.min_by("sales", eligible_row_id).cast(MONEY)
    discarded_sales = F.zeroifnull(money_sum("sales")) - F.zeroifnull(kept_sales)
    groups = staged.groupBy(*LINE_KEY).agg(
        F.count("*").alias("row_count"),
        F.count_distinct(F.struct("sales", "quantity", "profit")).alias("versions"),
        F.min(eligible_row_id).alias("kept_row_id"),
        discarded_sales.cast("double").alias("discarded_sales"),
    )
    return groups.filter("row_count > 1")


def find_conflicting_orders(staged: DataFrame) -> DataFrame:
    """Return orders whose lines have multiple customers, dates or regions, ignoring nulls.

    A min/max comparison per order finds the few conflicts first, so the three distinct counts
    run only on those orders' lines.
    """
    columns_by_alias = {
        "customers": "customer_id",
        "order_dates": "order_date",
        "regions": "region",
    }
    has_conflict = F.expr(
        " OR ".join(f"min({name}) < max({name})" for name in columns_by_alias.values())
    )
    order_flags = staged.groupBy("order_id").agg(has_conflict.alias("conflicts"))
    lines = staged.join(
        materialize(order_flags.filter("conflicts")), "order_id", "left_semi"
    )
    return lines.groupBy("order_id").agg(
        F.count("*").alias("row_count"),
        *(
            F.count_distinct(column).alias(name)
            for name, column in columns_by_alias.items()
        ),
    )


def find_attribute_drift(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Sales staged under another category or sub-category than their product's stored one."""
    group_keys = ["product_id", "category", "sub_category"]
    staged_totals = (
        staged.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("row_id").alias("first_row_id"),
            money_total("sales").alias("revenue"),
        )
    )
    stored_categories = products.select(
        "product_id",
        F.col("category").alias("stored_category"),
        F.col("sub_category").alias("stored_sub_category"),
    )
    mismatches = staged_totals.join(stored_categories, "product_id").filter(
        "NOT (category <=> stored_category AND sub_category <=> stored_sub_category)"
    )
    return mismatches.select(
        *group_keys,
        "stored_category",
        "stored_sub_category",
        "row_count",
        "first_row_id",
        "revenue",
    )


def build_category_history(staged: DataFrame) -> DataFrame:
    """The periods in which each product was sold under one category and sub-category.

    This is the history that the product dimension does not keep. A day counts for the filing that
    most of its rows name, the earlier row breaking ties, so a stray row on a busy day opens no
    period. A period ends before ``valid_until``, which is null for the current one.
    """
    category_columns = ["category", "sub_category"]
    day_keys = ["product_id", "order_date"]
    candidates = (
        staged.dropna(subset=day_keys + category_columns)
        .groupBy(*day_keys, *category_columns)
        .agg(F.struct(-F.count("*"), F.min("row_id")).alias("precedence"))
    )
    daily_modes = candidates.groupBy(*day_keys).agg(
        F.min_by(F.struct(*category_columns), "precedence").alias("filing")
    )
    window = Window.partitionBy("product_id").orderBy("order_date")
    changes = daily_modes.withColumn("before", F.lag("filing").over(window)).filter(
        "NOT filing <=> before"
    )
    return changes.select(
        "product_id",
        "filing.*",
        F.col("order_date").alias("valid_from"),
        F.lead("order_date").over(window).alias("valid_until"),
    )


def profile_columns(staged: DataFrame) -> DataFrame:
    """Profile each order column: null count, exact cardinality, top value count and max length."""

    def build_value_struct(name: str, data_type: str) -> Column:
        text, number = F.lit(None), F.lit(None)
        if data_type == "string":
            text = F.col(name)
        else:
            number = (
                F.unix_date(name) if data_type == "date" else F.nanvl(name, F.lit(None))
            )
        return F.struct(
            F.lit(name).alias("column_name"),
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        )

    unpivoted = staged.select(
        F.inline(
            F.array(*(build_value_struct(*column) for column in ORDER_COLUMNS.items()))
        )
    )
    value_counts = unpivoted.groupBy("column_name", "text", "number").count()
    is_null = F.isnull("text") & F.isnull("number")
    profiles = value_counts.groupBy("column_name").agg(
        F.sum(F.when(is_null, F.col("count"))).alias("null_rows"),
        F.count_if(~is_null).alias("distinct_values"),
        F.max(F.when(~is_null, F.col("count"))).alias("top_value_rows"),
        F.max(F.length("text")).alias("max_length"),
    )
    all_columns = staged.sparkSession.tvf.explode(F.lit(list(ORDER_COLUMNS))).toDF(
        "column_name"
    )
    return all_columns.join(profiles, "column_name", "left").fillna(
        0, ["null_rows", "distinct_values", "top_value_rows"]
    )


def find_skewed_keys(
    staged: DataFrame,
    columns: Sequence[str] = ("customer_id", "product_id", "state"),
    share: float = 0.01,
) -> DataFrame:
    """Find all values of the string ``columns`` that occur in at least ``share`` of the rows.

    The result is approximate, but never includes values below half of ``share``.

    One scan builds a frequent-items sketch per column, and only sketches are shuffled. A sketch of
    m counters has a maximum error of 3.5 N / m rows, here under 5% of ``share``, so a threshold of
    75% of ``share`` satisfies both bounds.
    """
    num_counters = int(80 / share)
    top_k = int(2 / share)
    top_items = staged.agg(
        F.count("*").alias("total"),
        *(
            F.call_function(
                "approx_top_k", F.col(name), F.lit(top_k), F.lit(num_counters)
            ).alias(name)
            for name in columns
        ),
    )
    key_counts = top_items.unpivot("total", list(columns), "column_name", "top").select(
        "total", "column_name", F.inline("top").alias("key_value", "approx_rows")
    )
    is_heavy_hitter = F.col("approx_rows") >= 0.75 * share * F.col("total")
    return key_counts.filter(is_heavy_hitter & F.isnotnull("key_value")).drop("total")
