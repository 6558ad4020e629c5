"""Table definitions: schemas, constraints and file layout."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from tillhouse.functions.money import line_margin_sql


@dataclass(frozen=True)
class Unique:
    """A unique constraint on ``columns``. Rows with a null are exempt unless ``nulls_equal``."""

    name: str
    columns: tuple[str, ...]
    nulls_equal: bool = False


@dataclass(frozen=True)
class Constraints:
    """Table constraints. Parquet does not enforce them, so jobs validate before publishing."""

    primary_key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    unique: tuple[Unique, ...] = ()


@dataclass(frozen=True)
class Table:
    """A table definition: columns with their Spark SQL types, constraints and file layout.

    If ``newest_by`` is set, appended rows supersede all earlier rows with the same values in those
    columns. This lets a stream upsert a few keys without rewriting a large table. ``derived`` maps
    computed columns to their SQL expressions, so externally written files can omit those columns.
    """

    columns: Mapping[str, str]
    constraints: Constraints = Constraints()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    newest_by: tuple[str, ...] = ()
    derived: Mapping[str, str] = field(default_factory=dict)

    @property
    def ddl(self) -> str:
        return ddl(self.columns)


def ddl(columns: Mapping[str, str]) -> str:
    """Return a DDL schema string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


# Order line columns and their staging types.
ORDER_COLUMNS = {
    "order_id": "string",
    "order_date": "date",
    "ship_date": "date",
    "customer_id": "string",
    "region": "string",
    "state": "string",
    "category": "string",
    "sub_category": "string",
    "product_id": "string",
    "sales": "double",
    "quantity": "int",
    "discount": "double",
    "profit": "double",
}

# Natural keys that uniquely identify an order line and a summary row.
LINE_KEY = ("order_id", "product_id")
SUMMARY_KEY = ("agg_date", "region", "category")

WAREHOUSE_TABLES = {
    "stg_sales": Table(
        {"row_id": "bigint", **ORDER_COLUMNS, "ingested_at": "timestamp_ntz"},
        Constraints(primary_key=("row_id",)),
    ),
    "dim_customer": Table(
        {
            "customer_sk": "bigint",
            "customer_id": "string",
            "created_at": "timestamp_ntz",
        },
        Constraints(
            primary_key=("customer_sk",),
            not_null=("customer_id",),
            unique=(Unique("customer_unique", ("customer_id",)),),
        ),
    ),
    "dim_product": Table(
        {
            "product_sk": "bigint",
            "product_id": "string",
            "category": "string",
            "sub_category": "string",
            "created_at": "timestamp_ntz",
        },
        Constraints(
            primary_key=("product_sk",),
            not_null=("product_id",),
            unique=(Unique("product_unique", ("product_id",)),),
        ),
    ),
    "dim_region": Table(
        {"region_sk": "bigint", "region": "string", "state": "string"},
        Constraints(
            primary_key=("region_sk",),
            not_null=("region",),
            unique=(
                Unique("region_state_unique", ("region", "state"), nulls_equal=True),
            ),
        ),
    ),
    "dim_date": Table(
        {
            "date_sk": "bigint",
            "full_date": "date",
            "day_of_week": "int",
            "day_name": "string",
            "week_of_year": "int",
            "month": "int",
            "month_name": "string",
            "quarter": "int",
            "year": "int",
            "is_weekend": "boolean",
        },
        Constraints(
            primary_key=("date_sk",),
            not_null=("full_date",),
            unique=(Unique("date_unique", ("full_date",)),),
        ),
    ),
    "fact_sales": Table(
        {
            "sale_sk": "bigint",
            "order_id": "string",
            "customer_sk": "bigint",
            "product_sk": "bigint",
            "region_sk": "bigint",
            "date_sk": "bigint",
            "order_date": "date",
            "ship_date": "date",
            "sales": "double",
            "quantity": "int",
            "discount": "double",
            "profit": "double",
            "profit_margin": "double",
            "order_month": "int",
            "order_year": "int",
            "loaded_at": "timestamp_ntz",
        },
        Constraints(primary_key=("sale_sk",), not_null=("order_id",)),
        partition_by=("order_year",),
        sort_by=("order_date",),
        derived={
            "profit_margin": line_margin_sql("profit", "sales"),
            "order_month": "month(order_date)",
            "order_year": "year(order_date)",
        },
    ),
    "agg_sales_summary": Table(
        {
            "agg_sk": "bigint",
            "agg_date": "date",
            "region": "string",
            "category": "string",
            "total_sales": "double",
            "total_profit": "double",
            "total_orders": "bigint",
            "avg_discount": "double",
            "profit_margin": "double",
            "refreshed_at": "timestamp_ntz",
        },
        Constraints(
            primary_key=("agg_sk",),
            not_null=SUMMARY_KEY,
            unique=(Unique("cell_unique", SUMMARY_KEY),),
        ),
    ),
}

TABLES = {
    **WAREHOUSE_TABLES,
    # Files and records rejected by the most recent ingest.
    "rejected_files": Table({"file_path": "string", "reason": "string"}),
    "corrupt_records": Table(
        {
            "file_path": "string",
            "record_no": "bigint",
            "bad_columns": "string",
            "text": "string",
        }
    ),
    # Cleaned lines that cannot be loaded into the star schema.
    "rejected_lines": Table(
        {"row_id": "bigint", **ORDER_COLUMNS, "reject_reason": "string"}
    ),
    # Daily order feed, already parsed into string columns.
    "order_feed": Table(
        {
            "record_id": "bigint",
            "delivery_date": "date",
            **dict.fromkeys(ORDER_COLUMNS, "string"),
            "note": "string",
        }
    ),
    # Summary table from a previous load.
    "prior_summary": WAREHOUSE_TABLES["agg_sales_summary"],
}
