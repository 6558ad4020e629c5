from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.deliveries import DIRTY_CSV, NEXT_DAY_CSV
from tests.rows import NOON, make_df, make_staging_row, values, write_files
from tillhouse.errors import ConstraintError
from tillhouse.operators.dimensions import DIMENSION_TABLES
from tillhouse.plans import load
from tillhouse.plans.ingest import ingest
from tillhouse.schemas import WAREHOUSE_TABLES
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def loads(spark, tmp_path_factory):
    """Return snapshots after loading the dirty batch, the next day's batch, and that batch again."""
    base_dir = tmp_path_factory.mktemp("loads")
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    snapshots = []
    for day, csv_text in enumerate([DIRTY_CSV, NEXT_DAY_CSV, None], 1):
        if csv_text:
            ingest(
                warehouse, write_files(base_dir / f"day{day}", {"orders.csv": csv_text})
            )
        load.load_warehouse(warehouse, load_time=NOON.replace(day=day))
        snapshots.append(warehouse.snapshot())
    return snapshots


def test_surrogate_keys_follow_first_occurrence_in_cleaned_lines(loads):
    tables = loads[0]
    assert values(tables["dim_customer"]) == [(1, "C2", NOON), (2, "C1", NOON)]
    assert values(tables["dim_product"]) == [
        (1, "P1", "Furniture", "Chairs", NOON),
        (2, "P2", "Furniture", "Tables", NOON),
        (3, "P3", "Technology", "Phones", NOON),
    ]
    assert values(tables["dim_region"]) == [
        (1, "West", "Utah"),
        (2, "East", "Ohio"),
        (3, "East", "Maine"),
    ]
    assert values(tables["dim_date"].drop("full_date", "month")) == [
        (20210101, 4, "Friday", 53, "Jan", 1, 2021, False),
        (20210103, 6, "Sunday", 53, "Jan", 1, 2021, True),
        (20210301, 0, "Monday", 9, "Mar", 1, 2021, False),
        (20210302, 1, "Tuesday", 9, "Mar", 1, 2021, False),
        (20211231, 4, "Friday", 52, "Dec", 4, 2021, False),
        (20220102, 6, "Sunday", 52, "Jan", 1, 2022, True),
    ]


def test_fact_table_has_one_row_per_order_line(loads):
    assert values(loads[0]["fact_sales"].drop("order_date", "ship_date")) == [
        (1, "O1", 1, 1, 1, 20210101, 100.0, 2, 0.1, 10.0, 0.1, 1, 2021, NOON),
        (2, "O1", 1, 2, 1, 20210101, 300.0, 1, 0.2, -30.0, -0.1, 1, 2021, NOON),
        (3, "O1", 1, 3, 1, 20210101, 32.0, 2, 0.0, 1.0, 0.0312, 1, 2021, NOON),
        (4, "O2", 2, 3, 2, 20210301, 0.0, 1, 0.0, -5.0, 0.0, 3, 2021, NOON),
        (5, "O3", None, 1, 3, 20211231, 200.0, 4, 0.3, 50.0, 0.25, 12, 2021, NOON),
    ]


def test_summary_aggregates_product_under_its_first_category(loads):
    assert values(loads[0]["agg_sales_summary"]) == [
        (1, date(2021, 1, 1), "West", "Furniture", 400.0, -20.0, 1, 0.15, -0.05, NOON),
        (2, date(2021, 1, 1), "West", "Technology", 32.0, 1.0, 1, 0.0, 0.0313, NOON),
        (3, date(2021, 3, 1), "East", "Technology", 0.0, -5.0, 1, 0.0, 0.0, NOON),
        (4, date(2021, 12, 31), "East", "Furniture", 200.0, 50.0, 1, 0.3, 0.25, NOON),
    ]


def test_next_load_appends_to_dimensions_and_overwrites_fact_and_summary(loads):
    before, after, _ = loads
    added = {}
    for name in DIMENSION_TABLES:
        old, new = values(before[name]), values(after[name])
        assert new[: len(old)] == old
        added[name] = [row[:2] for row in new[len(old) :]]
    assert added == {
        "dim_customer": [(3, "C3")],
        "dim_product": [(4, "P4")],
        "dim_region": [(4, "West")],
        "dim_date": [(20220201, date(2022, 2, 1)), (20220202, date(2022, 2, 2))],
    }
    assert values(after["fact_sales"], "sale_sk", "product_sk", "region_sk") == [
        (1, 1, 1),
        (2, 4, 4),
    ]
    assert values(after["agg_sales_summary"], "category", "total_sales") == [
        ("Furniture", 10.0),
        ("Technology", 20.0),
    ]


def test_reload_is_idempotent_except_for_load_timestamps(loads):
    _, original, reloaded = loads
    for name in WAREHOUSE_TABLES:
        audit_columns = ("loaded_at", "refreshed_at")
        assert values(reloaded[name].drop(*audit_columns)) == values(
            original[name].drop(*audit_columns)
        )


@pytest.mark.parametrize(
    ("column", "rule"),
    [("sale_sk", "primary_key"), ("region_sk", "region_sk_foreign_key")],
)
def test_load_with_key_violation_publishes_nothing(
    spark, warehouse, monkeypatch, column, rule
):
    txn = warehouse.begin()
    txn.replace(
        "stg_sales",
        make_df(spark, "stg_sales", [make_staging_row(1), make_staging_row(2)]),
    )
    staged = txn.publish()
    keyed_lines = load.keyed_lines
    monkeypatch.setattr(
        load,
        "keyed_lines",
        lambda *args: keyed_lines(*args).withColumn(column, F.lit(99)),
    )
    with pytest.raises(ConstraintError, match=f"fact_sales.{rule}"):
        load.load_warehouse(warehouse)
    assert warehouse.latest_version() == staged.version
