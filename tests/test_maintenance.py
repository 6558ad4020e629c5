"""Tests for serving, merging into and deduplicating an existing warehouse."""

from datetime import date
from itertools import pairwise

from pyspark.sql import functions as F

from tests.rows import day, fact_rows, make_df, make_staging_row, values
from tillhouse.operators import cleaning
from tillhouse.plans import admin
from tillhouse.plans.consolidate import consolidate
from tillhouse.plans.load import load_warehouse
from tillhouse.sources import files


def load(warehouse, *rows, merge=False):
    txn = warehouse.begin()
    txn.replace("stg_sales", make_df(warehouse.spark, "stg_sales", list(rows)))
    txn.publish()
    load_warehouse(warehouse, merge=merge)
    return warehouse.snapshot()


def test_another_session_sees_only_the_latest_published_version(spark, warehouse):
    admin.reset_tables(warehouse, "served")
    reader = spark.newSession()
    query = "SELECT sales, order_year FROM served.fact_sales"
    assert values(reader.sql(query)) == []
    for sales in (10.0, 25.0):
        load(warehouse, make_staging_row(1, sales=sales))
        warehouse.begin().append(
            "fact_sales", make_df(spark, "fact_sales", fact_rows([{}]))
        )
        assert values(reader.sql(query)) == values(spark.sql(query)) == [(sales, 2024)]
    assert values(reader.table("served.agg_sales_summary"), "total_sales") == [(25.0,)]


def test_fact_files_have_disjoint_date_ranges_with_shuffle_joins(
    warehouse, as_if_large
):
    rows = [
        make_staging_row(n, order_date=day(n * 37 % 200), customer_id=f"C{n}")
        for n in range(200)
    ]
    fact_df = load(warehouse, *rows)["fact_sales"].withColumn(
        "file", F.input_file_name()
    )
    date_ranges = values(
        fact_df.groupBy("file")
        .agg(F.min("order_date"), F.max("order_date"))
        .drop("file")
    )
    assert len(date_ranges) == 4
    assert all(earlier[1] < later[0] for earlier, later in pairwise(date_ranges))


def test_merge_rewrites_only_partitions_with_updated_rows(warehouse):
    days = [date(2022, 6, 1), date(2023, 6, 1), date(2023, 7, 1), None]
    before = load(
        warehouse, *(make_staging_row(n, order_date=d) for n, d in enumerate(days, 1))
    )
    updated_row = make_staging_row(
        1, order_id="O2", order_date=date(2024, 6, 1), sales=70.0
    )
    after = load(
        warehouse,
        updated_row,
        make_staging_row(9, order_date=days[0], sales=5.0),
        merge=True,
    )

    old_files, new_files = (
        set(tables["fact_sales"].inputFiles()) for tables in (before, after)
    )
    assert old_files & new_files == {
        file for file in old_files if "order_year=2023" not in file
    }
    assert not any("fact_sales" in folder for folder in warehouse.expired_folders(1))
    assert values(after["fact_sales"], "sale_sk", "order_year", "sales") == [
        (1, 2022, 10.0),
        (2, 2024, 70.0),
        (3, 2023, 10.0),
        (4, None, 10.0),
        (5, 2022, 5.0),
    ]
    assert values(after["agg_sales_summary"], "agg_sk", "agg_date", "total_sales") == [
        (1, days[0], 15.0),
        (2, days[2], 10.0),
        (3, date(2024, 6, 1), 70.0),
    ]

    backfilled = load(
        warehouse, make_staging_row(4, order_date=days[2], sales=1.0), merge=True
    )
    assert values(backfilled["fact_sales"].filter("sale_sk >= 4"), "sales") == [
        (1.0,),
        (5.0,),
    ]
    assert values(backfilled["agg_sales_summary"], "total_sales") == [
        (11.0,),
        (15.0,),
        (70.0,),
    ]


def test_merge_groups_only_duplicates_and_writes_denormalized_lines_once(
    warehouse, monkeypatch
):
    load(warehouse, make_staging_row(1))
    write = files.write_parquet
    keep_first = cleaning.keep_first
    denormalized_writes = []
    grouped_ids = []

    def spy_write_parquet(df, /, *args, **kwargs):
        denormalized_writes.append(
            {"sales", "sub_category"} <= set(df.columns) and not df.isEmpty()
        )
        return write(df, *args, **kwargs)

    def spy_keep_first(df):
        grouped_ids.extend(values(df, "row_id"))
        return keep_first(df)

    monkeypatch.setattr(files, "write_parquet", spy_write_parquet)
    monkeypatch.setattr(cleaning, "keep_first", spy_keep_first)
    rows = [make_staging_row(n, sales=float(n)) for n in (1, 2, 3)] + [
        make_staging_row(4, order_id="O3")
    ]
    merged = load(warehouse, *rows, merge=True)
    assert values(
        merged["fact_sales"], "sale_sk", "sales", "profit_margin", "order_month"
    ) == [
        (1, 1.0, 1.0, 1),
        (2, 2.0, 0.5, 1),
        (3, 3.0, 0.3333, 1),
    ]
    assert grouped_ids == [(3,), (4,)]
    # One write for the staging table and one for the cleaned lines.
    assert sum(denormalized_writes) == 2


def test_duplicate_dimension_members_merge_into_lowest_surrogate_key(warehouse):
    spellings = [("Ölm", "West"), (" öLM ", "WEST"), ("Olm", "West"), (None, "west ")]
    rows = [
        make_staging_row(n, customer_id=customer, region=region, state=None)
        for n, (customer, region) in enumerate(spellings)
    ]
    load(warehouse, *rows)
    assert [consolidate(warehouse), consolidate(warehouse)] == [3, 0]
    tables = warehouse.snapshot()
    assert values(tables["dim_customer"], "customer_sk", "customer_id") == [
        (1, "Ölm"),
        (3, "Olm"),
    ]
    assert values(tables["fact_sales"], "customer_sk") == [(None,), (1,), (1,), (3,)]
    assert values(tables["agg_sales_summary"], "region", "total_sales") == [
        ("West", 40.0)
    ]
    assert values(tables["merged_members"]) == [
        ("dim_customer", 2, 1),
        ("dim_region", 2, 1),
        ("dim_region", 3, 1),
    ]
