"""Load the staging table into the star schema and its summary table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import audit_time, utc_now
from tillhouse.operators import cleaning, summary
from tillhouse.operators.dimensions import (
    DIMENSION_TABLES,
    DIMENSIONS,
    DateDimension,
    Dimension,
    with_dimension_keys,
)
from tillhouse.operators.merge import upsert
from tillhouse.operators.numbering import get_max_key, number_rows
from tillhouse.quality import constraints
from tillhouse.schemas import SUMMARY_KEY, LINE_KEY, TABLES
from tillhouse.scratch import materialize, scratch_scope
from tillhouse.session import run_in_parallel
from tillhouse.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Row counts for a load. ``new_members`` is keyed by dimension table."""

    fact_rows: int
    summary_rows: int
    rejected_rows: int
    new_members: dict[str, int]


def load_warehouse(
    warehouse: Warehouse, *, merge: bool = False, load_time: datetime | None = None
) -> LoadReport:
    """Load the published staging table and publish the result. See ``load_star``."""
    change = warehouse.begin()
    report = load_star(change, load_time or utc_now(), merge)
    change.publish()
    return report


def load_star(
    change: Transaction, load_time: datetime, merge: bool = False
) -> LoadReport:
    """Clean staging, extend the four dimensions, replace the fact table and rebuild the summary.

    With ``merge``, staged lines are upserted by order and product, and other existing fact rows
    are retained. Both modes are idempotent apart from load timestamps. Raises ``ConstraintError``
    if the new rows violate a key constraint. Does not run the quality gate.
    """
    spark = change.spark
    with scratch_scope(spark):
        staging_df = change["stg_sales"]
        lines = (
            materialize(cleaning.clean_low_shuffle(staging_df))
            if merge
            else assign_sale_keys(staging_df)
        )
        loadable_df = lines.filter(cleaning.is_loadable())
        rejected_rows, new_members = run_in_parallel(
            spark,
            [
                partial(
                    change.replace, "rejected_lines", cleaning.rejected_lines(lines)
                ),
                partial(extend_dimensions, change, loadable_df, load_time),
            ],
        )
        fact_df = keyed_lines(change, loadable_df, load_time)
        if merge:
            affected_dates = _merge_fact(change, fact_df)
            fact_rows = change["fact_sales"].count()
        else:
            affected_dates, fact_rows = None, change.replace(
                "fact_sales", repartition_by_date(fact_df)
            )
        summary_rows, _, _ = run_in_parallel(
            spark,
            [
                partial(rebuild_summary, change, load_time, affected_dates),
                partial(check_keys, change, ["fact_sales", *DIMENSION_TABLES]),
                partial(check_foreign_keys, change, load_time),
            ],
        )
        check_keys(change, ["agg_sales_summary"])
    report = LoadReport(fact_rows, summary_rows, rejected_rows, new_members)
    log.info("Loaded the star schema: %s", report)
    return report


def assign_sale_keys(staging_df: DataFrame, after: int = 0) -> DataFrame:
    """Materialize the cleaned lines, assigning ``sale_sk`` to loadable ones in staging order.

    Rejected lines sort last, so they leave no gaps in the keys. Duplicates are detected from key
    columns only, so full rows are shuffled just once. All downstream steps reuse this result.
    """
    sort_columns = ["rejected", "row_id"]
    lines = cleaning.filter_valid_rows(staging_df).withColumn(
        "rejected", ~cleaning.is_loadable()
    )
    duplicates_df = cleaning.find_duplicate_rows(
        lines.select(*LINE_KEY, *sort_columns)
    ).select(*sort_columns)
    return number_rows(
        cleaning.with_derived_columns(lines),
        sort_columns,
        "sale_sk",
        after,
        duplicates_df,
    ).drop("rejected")


def repartition_by_date(fact_df: DataFrame) -> DataFrame:
    """Range-partition by order date so that date filters can skip most files."""
    return fact_df.repartitionByRange("order_date", "sale_sk")


def extend_dimension(
    change: Transaction,
    dimension: Dimension | DateDimension,
    lines: DataFrame,
    load_time: datetime,
) -> int:
    """Append new members from ``lines`` to the dimension and return the number added."""
    members_df = dimension.new_members(lines, change[dimension.table])
    return change.append(
        dimension.table, members_df.withColumn("created_at", audit_time(load_time))
    )


def extend_dimensions(
    change: Transaction, lines: DataFrame, load_time: datetime
) -> dict[str, int]:
    """Append new members to all four dimensions in parallel."""
    steps = [
        partial(extend_dimension, change, dim, lines, load_time) for dim in DIMENSIONS
    ]
    return dict(
        zip(DIMENSION_TABLES, run_in_parallel(change.spark, steps), strict=True)
    )


def keyed_lines(
    change: Transaction, lines: DataFrame, load_time: datetime
) -> DataFrame:
    """Build fact rows by adding dimension keys and ``loaded_at`` to loadable lines."""
    return with_dimension_keys(lines, change).withColumn(
        "loaded_at", audit_time(load_time)
    )


def rebuild_summary(
    change: Transaction, load_time: datetime, days: DataFrame | None = None
) -> int:
    """Rebuild the summary from the current fact table and return its row count.

    If only the dates in ``days`` have changed since the last rebuild, only those are recomputed.
    """
    fact_df = change["fact_sales"]
    existing_df = change["agg_sales_summary"]
    existing_df = existing_df.select(*SUMMARY_KEY, *summary.MEASURES)
    if (
        days is not None
        and change.notes("agg_sales_summary").get("made_from") == "fact_sales"
    ):
        affected_dates = [row.order_date for row in days.dropna().distinct().collect()]
        partition_filter = F.col("order_year").isin(
            {day.year for day in affected_dates}
        )
        fact_df = fact_df.filter(
            partition_filter & F.col("order_date").isin(affected_dates)
        )
        unchanged_df = existing_df.filter(~F.col("agg_date").isin(affected_dates))
    else:
        unchanged_df = existing_df.limit(0)
    aggregates_df = summary.summarize(
        fact_df, change["dim_region"], change["dim_product"]
    ).union(unchanged_df)
    row_count = change.replace(
        "agg_sales_summary", summary.summary_rows(aggregates_df, load_time)
    )
    change.note("agg_sales_summary", made_from="fact_sales")
    log.info("The summary has %d rows", row_count)
    return row_count


def upsert_summary(change: Transaction, load_time: datetime) -> int:
    """Upsert aggregates of the current fact table into the summary and return its row count.

    Unlike a rebuild, this retains summary rows for dates that are no longer in the fact table.
    """
    aggregates_df = summary.summarize(
        change["fact_sales"], change["dim_region"], change["dim_product"]
    )
    merged_df = summary.upsert_cells(
        change["agg_sales_summary"], aggregates_df, load_time
    )
    return change.replace("agg_sales_summary", merged_df)


def check_keys(change: Transaction, tables: Sequence[str]) -> None:
    """Raise if rows written in this transaction violate a not-null or uniqueness constraint."""
    constraints.require_no_violations(
        constraints.count_violations(
            {name: change.added(name) for name in tables},
            {name: TABLES[name].constraints for name in tables},
            {name: change.kept(name) for name in tables},
        )
    )


def check_foreign_keys(change: Transaction, load_time: datetime) -> None:
    """Raise if a fact row from this load references a missing dimension row."""
    loaded_df = change.added("fact_sales").filter(
        F.col("loaded_at") == audit_time(load_time)
    )
    parents = {
        dimension.surrogate_key: change[dimension.table] for dimension in DIMENSIONS
    }
    constraints.require_no_violations(
        constraints.count_foreign_key_violations(loaded_df, "fact_sales", parents)
    )


def _merge_fact(change: Transaction, incoming_df: DataFrame) -> DataFrame:
    """Upsert lines into the fact table and return the affected order dates.

    Only year partitions containing an updated line are rewritten; new lines are appended. Dimension
    attributes are dropped before shuffling, and derived columns are added after the last shuffle.
    """
    merge_keys = ["order_id", "product_sk"]
    derived_columns = TABLES["fact_sales"].derived
    existing_df = change["fact_sales"].drop(*derived_columns)
    incoming_df = materialize(
        incoming_df.select("row_id", *existing_df.drop("sale_sk").columns)
    )
    matched_df = materialize(
        existing_df.join(incoming_df, merge_keys, "left_semi").select(
            *merge_keys, "order_date"
        )
    )
    years = [
        year for (year,) in matched_df.select(F.year("order_date")).distinct().collect()
    ]
    merged_df = upsert(
        change.take_partitions("fact_sales", years).drop(*derived_columns),
        incoming_df,
        match_on=merge_keys,
        surrogate_key="sale_sk",
        order=["row_id"],
        last_key=get_max_key(existing_df, "sale_sk"),
        matches=matched_df,
    )
    output_df = repartition_by_date(merged_df).withColumns(
        {name: F.expr(sql) for name, sql in derived_columns.items()}
    )
    change.append("fact_sales", output_df)
    change.note("fact_sales", last_sale_sk=None, last_row_id=None)
    return matched_df.select("order_date").union(incoming_df.select("order_date"))
