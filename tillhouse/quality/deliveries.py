"""Audits of daily deliveries: type coercion profiling, row reconciliation and change detection.

A feed has ``record_id``, ``delivery_date`` and the order columns as strings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, money_total
from tillhouse.functions.parsing import without_missing
from tillhouse.operators.cleaning import is_loadable
from tillhouse.operators.coercion import (
    DATE_COLUMNS,
    DEFAULT_RULES,
    NUMBER_COLUMNS,
    TextRules,
    bad_columns,
    coerce,
    parse_valid_lines,
    parse_column,
)
from tillhouse.schemas import LINE_KEY


def profile_coercion(feed_df: DataFrame, rules: TextRules = DEFAULT_RULES) -> DataFrame:
    """Count missing, parseable and unparseable values per delivery and date or numeric column.

    A spike in unparseable values indicates a source format change. The most frequent such value
    is included to help diagnose it.
    """

    def build_parse_result(name: str) -> Column:
        return F.struct(
            F.lit(name).alias("column_name"),
            without_missing(F.col(name), rules.missing_tokens).alias("text"),
            F.isnotnull(parse_column(name, rules)).alias("readable"),
        )

    def count_records_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    parse_results = F.inline(
        F.array(*map(build_parse_result, DATE_COLUMNS + NUMBER_COLUMNS))
    )
    is_parseable = F.col("readable")
    is_unparseable = F.isnotnull("junk")
    unparseable_value = F.when(~is_parseable, F.col("text")).alias("junk")
    values_df = feed_df.select("delivery_date", parse_results)
    counts_df = values_df.groupBy(
        "delivery_date", "column_name", "readable", unparseable_value
    ).count()
    frequency_sort_key = F.when(is_unparseable, F.struct(-F.col("count"), "junk"))
    return counts_df.groupBy("delivery_date", "column_name").agg(
        count_records_where(~is_parseable & ~is_unparseable).alias("missing_values"),
        count_records_where(is_parseable).alias("readable_values"),
        count_records_where(is_unparseable).alias("unreadable_values"),
        F.min_by("junk", frequency_sort_key).alias("commonest_unreadable"),
    )


def reconcile_rows(feed_df: DataFrame, rules: TextRules = DEFAULT_RULES) -> DataFrame:
    """Count each delivery's records by expected load outcome, ignoring the quality gate.

    Invariant: ``raw_rows = corrupt_rows + duplicate_rows + rejected_rows + fact_rows``.
    """
    typed_df = coerce(feed_df, rules=rules).withColumn("staged", bad_columns() == "")
    is_staged = F.col("staged")
    staged_record_id = F.when(is_staged, F.col("record_id"))
    lines_df = typed_df.groupBy("delivery_date", *LINE_KEY).agg(
        F.count("*").alias("records"),
        F.count_if(is_staged).alias("copies"),
        money_sum(F.when(is_staged, F.col("sales"))).alias("staged_sales"),
        F.min_by(F.when(is_loadable(), F.col("sales")), staged_record_id).alias(
            "loaded_sales"
        ),
    )
    deduplicated_count = F.count_if(F.col("copies") > 0)
    return lines_df.groupBy("delivery_date").agg(
        F.sum("records").alias("raw_rows"),
        (F.sum("records") - F.sum("copies")).alias("corrupt_rows"),
        F.sum("copies").alias("staged_rows"),
        (F.sum("copies") - deduplicated_count).alias("duplicate_rows"),
        (deduplicated_count - F.count("loaded_sales")).alias("rejected_rows"),
        F.count("loaded_sales").alias("fact_rows"),
        F.zeroifnull(F.sum("staged_sales")).cast("double").alias("staged_revenue"),
        money_total("loaded_sales").alias("fact_revenue"),
    )


def diff_deliveries(feed_df: DataFrame, rules: TextRules = DEFAULT_RULES) -> DataFrame:
    """Return the order lines ``added``, ``removed`` or ``changed`` between consecutive deliveries.

    Each record is emitted twice: as new for its own delivery and as old for the next. A single
    aggregation then deduplicates (keeping the first record) and pairs the old and new values.
    """
    lines_df = parse_valid_lines(feed_df, rules).dropna(subset=list(LINE_KEY))
    comparison_df = lines_df.join(
        _pair_consecutive_deliveries(feed_df), "delivery_date"
    )
    is_new = F.col("compared_on") == F.col("delivery_date")
    sort_keys = {
        "old": F.when(~is_new, F.col("record_id")),
        "new": F.when(is_new, F.col("record_id")),
    }
    measures = ("sales", "profit", "quantity")
    paired_df = comparison_df.groupBy("compared_on", *LINE_KEY).agg(
        *(
            F.min_by(name, sort_keys[side]).alias(f"{side}_{name}")
            for side in sort_keys
            for name in measures
        )
    )
    change_type = (
        F.when(F.isnull("old_sales"), "added")
        .when(F.isnull("new_sales"), "removed")
        .when(
            F.expr(" OR ".join(f"old_{name} <> new_{name}" for name in measures)),
            "changed",
        )
    )
    return paired_df.select(
        F.col("compared_on").alias("delivery_date"),
        *LINE_KEY,
        change_type.alias("change_type"),
        "old_sales",
        "new_sales",
    ).filter(F.isnotnull("change_type"))


def _pair_consecutive_deliveries(feed_df: DataFrame) -> DataFrame:
    """Map each delivery after the first (``compared_on``) to its own date and its predecessor's."""
    dates_df = feed_df.select("delivery_date").distinct()
    sorted_dates_df = dates_df.agg(
        F.array_sort(F.collect_list("delivery_date")).alias("dates")
    )
    indexed_dates_df = sorted_dates_df.select(
        "dates", F.posexplode("dates").alias("index", "compared_on")
    )
    date_pair = F.array(F.get("dates", F.col("index") - 1), "compared_on")
    return indexed_dates_df.filter("index > 0").select(
        "compared_on", F.explode(date_pair).alias("delivery_date")
    )
