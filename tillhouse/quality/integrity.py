"""Integrity checks on the loaded warehouse."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import month_index, month_label
from tillhouse.functions.money import money_sum, to_cents
from tillhouse.operators.dimensions import CUSTOMER, DATE, PRODUCT, REGION
from tillhouse.operators.star import star_join


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``row_count`` per table. Parquet counts come from file footers."""
    counts = (
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def find_unused_members(fact: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return dimension rows that no fact row references. Both order and ship dates count."""

    def build_reference(table: str, value: Column) -> Column:
        return F.struct(
            F.lit(table).alias("table_name"), value.cast("bigint").alias("value")
        )

    key_columns = {dim: F.col(dim.surrogate_key) for dim in (CUSTOMER, PRODUCT, REGION)}
    references = [
        build_reference(dim.table, value) for dim, value in key_columns.items()
    ]
    references += [
        build_reference(DATE.table, F.unix_date(name))
        for name in ("order_date", "ship_date")
    ]
    used_keys = fact.select(F.inline(F.array(*references))).distinct()

    members = (
        tables[dim.table]
        .select(
            build_reference(dim.table, value).alias("use"),
            F.col(dim.surrogate_key).alias("member_sk"),
        )
        .select("use.*", "member_sk")
        for dim, value in (key_columns | {DATE: F.unix_date("full_date")}).items()
    )
    unused = reduce(DataFrame.union, members).join(
        used_keys, used_keys.columns, "left_anti"
    )
    return unused.select("table_name", "member_sk")


def reconcile_summary(
    fact: DataFrame, regions: DataFrame, products: DataFrame
) -> DataFrame:
    """Reconcile monthly totals between the summary and the fact table.

    The summary omits lines without a date, region or category, rounds each group to cents, and
    counts an order once per group it appears in. Undated lines are reported under a null month.
    """
    summary_grain = ["order_date", "region", "category"]
    lines = star_join(fact, regions, products, "left")
    groups = (
        lines.withColumn("month", month_index("order_date"))
        .groupingSets([["month"], ["month", *summary_grain]], "month", *summary_grain)
        .agg(
            (F.grouping("order_date") == 1).alias("whole_month"),
            F.count("*").alias("lines"),
            money_sum("sales").alias("sales"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    is_month_total = F.col("whole_month")
    is_in_summary = (
        F.isnotnull("order_date") & F.isnotnull("region") & F.isnotnull("category")
    )
    is_omitted = ~is_month_total & ~is_in_summary

    def sum_if(condition: Column, value: Column) -> Column:
        return F.zeroifnull(F.sum(F.when(condition, value)))

    return groups.groupBy(month_label("month").alias("order_month")).agg(
        sum_if(is_month_total, F.col("sales")).cast("double").alias("fact_revenue"),
        sum_if(is_month_total, F.col("orders")).alias("fact_orders"),
        sum_if(is_omitted, F.col("lines")).alias("omitted_lines"),
        sum_if(is_omitted, F.col("sales")).cast("double").alias("omitted_revenue"),
        sum_if(is_in_summary, to_cents("sales"))
        .cast("double")
        .alias("summary_revenue"),
        sum_if(is_in_summary, F.col("orders")).alias("summary_orders"),
    )
