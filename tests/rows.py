"""Helpers for building small test tables. Rows are dicts; omitted columns default to null."""

from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import TABLES

NOON = datetime(2024, 3, 1, 12)

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after Monday, 1 January 2024."""
    return date(2024, 1, 1) + timedelta(days=offset)


def make_staging_row(row_id: int, **overrides: object) -> dict:
    """Build a valid staging row with its own order ID, then apply ``overrides``."""
    return {
        "row_id": row_id,
        "order_id": f"O{row_id}",
        "order_date": day(0),
        "ship_date": day(2),
        "customer_id": "C1",
        "region": "West",
        "state": "Utah",
        "category": "Furniture",
        "sub_category": "Chairs",
        "product_id": "P1",
        "sales": 10.0,
        "quantity": 1,
        "discount": 0.0,
        "profit": 1.0,
        "ingested_at": NOON,
    } | overrides


def fact_rows(overrides: list[dict]) -> list[dict]:
    """Build one fact row per dict in ``overrides``, using valid defaults and sequential keys."""
    defaults = {
        "customer_sk": 1,
        "product_sk": 1,
        "region_sk": 1,
        "order_date": day(0),
        "sales": 10.0,
        "quantity": 1,
        "discount": 0.0,
        "profit": 1.0,
    }
    return [
        defaults | {"sale_sk": key, "order_id": f"O{key}"} | row
        for key, row in enumerate(overrides, 1)
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    fields = [
        (column, _ARROW_TYPES[dtype])
        for column, dtype in TABLES[table_name].columns.items()
    ]
    return pa.Table.from_pylist(rows, pa.schema(fields))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLES[table_name].ddl
    )


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write each table to ``<folder>/<table>.parquet``, omitting derived ``fact_sales`` columns."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        derived_columns = (
            ["profit_margin", "order_month", "order_year"]
            if name == "fact_sales"
            else []
        )
        pq.write_table(
            make_arrow_table(name, rows).drop_columns(derived_columns),
            folder / f"{name}.parquet",
        )
    return str(folder)


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def values(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (all by default) as a sorted list of tuples, with nulls first."""
    columns = columns or tuple(df.columns)
    rows = map(tuple, df.select(*columns).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
