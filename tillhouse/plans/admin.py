"""Warehouse setup and maintenance."""

from collections.abc import Collection
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import utc_now
from tillhouse.plans.load import rebuild_summary
from tillhouse.quality.integrity import count_rows
from tillhouse.schemas import WAREHOUSE_TABLES
from tillhouse.scratch import create_scratch_dir, scratch_scope
from tillhouse.sources.warehouse import Transaction, Snapshot, Warehouse, open_snapshot


def reset_tables(warehouse: Warehouse, database: str | None = None) -> Snapshot:
    """Reset the warehouse to just seven empty, typed tables, with views as in ``serve_tables``.

    ``database`` defaults to the one already configured, then to the session's current database.
    Streaming jobs restart from their first file.
    """
    txn = warehouse.begin()
    txn.tables.clear()
    txn.streams.clear()
    for name in WAREHOUSE_TABLES:
        txn.clear(name)
    txn.database = database or txn.database or warehouse.spark.catalog.currentDatabase()
    return txn.publish()


def serve_tables(warehouse: Warehouse, database: str) -> Snapshot:
    """Expose each table as a view in ``database`` that is updated on every publish."""
    txn = warehouse.begin()
    txn.database = database
    return txn.publish()


def register_external_tables(
    warehouse: Warehouse, source: Snapshot, table_names: Collection[str]
) -> Snapshot:
    """Register tables from ``source`` without copying or modifying their files.

    If the fact table is registered without its summary, the summary is rebuilt.
    """
    txn = _prepare_registration(warehouse, source, table_names)
    if "fact_sales" in table_names and "agg_sales_summary" not in table_names:
        with scratch_scope(txn.spark):
            rebuild_summary(txn, utc_now())
    return txn.publish()


def create_trial_warehouse(
    spark: SparkSession, location: str, *table_names: str
) -> Warehouse:
    """Create an application-scoped warehouse with only the given tables from ``location``.

    Use it to test jobs on the full dataset without modifying anything at ``location``.
    """
    warehouse = Warehouse(spark, create_scratch_dir(spark, "warehouse"))
    _prepare_registration(
        warehouse, open_snapshot(spark, location), table_names
    ).publish()
    return warehouse


def generate_trial_database_name() -> str:
    """Generate a unique database name so that a trial run does not overwrite existing views."""
    return f"trial_{uuid4().hex}"


def describe_tables(tables: Snapshot) -> DataFrame:
    """Return one row per table column, with its position, data type and the table's row count."""
    table_dfs = dict(tables)
    columns = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_no"),
            F.lit(data_type.removesuffix("_ntz")).alias("data_type"),
        )
        for name, df in table_dfs.items()
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    ]
    return tables.spark.tvf.inline(F.array(*columns)).join(
        count_rows(table_dfs), "table_name"
    )


def compact(warehouse: Warehouse, table_name: str) -> int:
    """Compact a table fragmented by appends into one directory of well-sized files."""
    txn = warehouse.begin()
    layout = txn.layout(table_name)
    metadata = txn.notes(table_name)
    row_count = txn.replace(
        table_name, txn[table_name].hint("rebalance", *layout.partition_by), layout
    )
    txn.note(table_name, **metadata)
    txn.publish()
    return row_count


def _prepare_registration(
    warehouse: Warehouse, source: Snapshot, table_names: Collection[str]
) -> Transaction:
    txn = warehouse.begin()
    for name in table_names:
        txn.adopt(name, *source.paths(name))
    return txn
