"""Incremental loading of daily deliveries, with warehouse metrics recorded after each one."""

import logging
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import QualityGateError
from tillhouse.functions.money import money_total
from tillhouse.plans.ingest import stage_records
from tillhouse.plans.refresh import DEFAULT_OPTIONS, RefreshOptions, refresh
from tillhouse.schemas import Table
from tillhouse.sources.warehouse import Snapshot, Warehouse

log = logging.getLogger(__name__)

_DIMENSION_SIZES = {
    "customers": "dim_customer",
    "products": "dim_product",
    "regions": "dim_region",
    "dates": "dim_date",
}

LOAD_HISTORY = Table(
    {
        "delivery_date": "date",
        "staged_rows": "bigint",
        "gate_passed": "boolean",
        "fact_rows": "bigint",
        "fact_revenue": "double",
        **dict.fromkeys(_DIMENSION_SIZES, "bigint"),
    }
)


def load_deliveries(
    warehouse: Warehouse, feed: DataFrame, options: RefreshOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Refresh the warehouse from each delivery in date order, and return ``load_history``.

    Quality gate failures are recorded and do not block later deliveries. Deliveries already in the
    history are skipped, so the job can be rerun as the feed grows. Late-arriving deliveries would
    overwrite newer amounts, so they are listed in ``late_deliveries`` instead of being loaded.
    """
    if "load_history" not in warehouse.snapshot():
        txn = warehouse.begin()
        txn.clear("load_history", LOAD_HISTORY)
        txn.publish()
    for delivery_date in _get_pending_dates(warehouse, feed):
        records = feed.filter(F.col("delivery_date") == delivery_date)
        stage = partial(stage_records, records=records, rules=options.text_rules)
        try:
            metrics = refresh(
                warehouse, stage, f"delivery-{delivery_date}", options
            ).metrics
        except QualityGateError as exc:
            log.warning("The delivery of %s is not loaded", delivery_date)
            metrics = exc.metrics
        txn = warehouse.begin()
        audit_columns = {
            "delivery_date": F.lit(delivery_date),
            "staged_rows": F.lit(metrics["total_rows"]),
            "gate_passed": F.lit(metrics["overall_pass"]),
        }
        txn.append(
            "load_history",
            _count_table_rows(txn).withColumns(audit_columns),
            LOAD_HISTORY,
        )
        txn.publish()
    return warehouse.snapshot()["load_history"]


def _get_pending_dates(warehouse: Warehouse, feed: DataFrame) -> list[date]:
    """Return unprocessed dates after the last processed date, and report earlier ones as late."""
    txn = warehouse.begin()
    history = txn["load_history"]
    high_watermark = history.agg(F.max("delivery_date")).first()[0] or date.min
    deliveries = feed.groupBy("delivery_date").agg(F.count("*").alias("records"))
    unprocessed = deliveries.join(history, "delivery_date", "left_anti")
    unprocessed_dates = sorted(row.delivery_date for row in unprocessed.collect())
    if late_dates := [day for day in unprocessed_dates if day < high_watermark]:
        log.warning(
            "Deliveries came too late to be loaded: %s", ", ".join(map(str, late_dates))
        )
        txn.replace(
            "late_deliveries",
            unprocessed.filter(F.col("delivery_date") < high_watermark),
        )
        txn.publish()
    return unprocessed_dates[len(late_dates) :]


def _count_table_rows(tables: Snapshot) -> DataFrame:
    """Return one row with total revenue and the stored fact and dimension tables' row counts."""
    table_by_metric = {"fact_rows": "fact_sales", **_DIMENSION_SIZES}
    tagged_dfs = (
        tables[table].withColumn("table", F.lit(table))
        for table in table_by_metric.values()
    )
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), tagged_dfs
    )
    return combined.agg(
        money_total("sales").alias("fact_revenue"),
        *(
            F.count_if(F.col("table") == table).alias(name)
            for name, table in table_by_metric.items()
        ),
    )
