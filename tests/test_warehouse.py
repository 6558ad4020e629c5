from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.rows import fact_rows, make_df, values, write_tables
from tillhouse import scratch
from tillhouse.plans import admin
from tillhouse.schemas import WAREHOUSE_TABLES, Table
from tillhouse.session import run_in_parallel
from tillhouse.sources import files
from tillhouse.sources.warehouse import open_snapshot


def regions(spark, *keys):
    return make_df(
        spark, "dim_region", [{"region_sk": key, "region": f"R{key}"} for key in keys]
    )


def region_keys(df):
    return [key for (key,) in values(df, "region_sk")]


def add_regions(warehouse, *keys):
    txn = warehouse.begin()
    txn.append("dim_region", regions(warehouse.spark, *keys))
    return txn.publish()


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_transaction_is_visible_to_readers_only_after_publish(spark, warehouse):
    first_snapshot = add_regions(warehouse, 1)
    txn = warehouse.begin()
    assert txn.append("dim_region", regions(spark, 2, 3)) == 2
    assert region_keys(txn.kept("dim_region")) == [1]
    assert region_keys(txn.added("dim_region")) == [2, 3]
    assert region_keys(warehouse.snapshot()["dim_region"]) == [1]
    txn.publish()
    assert region_keys(open_snapshot(spark, warehouse.root)["dim_region"]) == [1, 2, 3]
    assert region_keys(warehouse.snapshot(first_snapshot.version)["dim_region"]) == [1]


def test_second_concurrent_transaction_fails_to_publish(warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.publish()
    with pytest.raises(FileExistsError):
        second_txn.publish()


def test_latest_version_increments_with_each_publish(warehouse):
    for version in range(19):
        assert warehouse.latest_version() == version
        warehouse.begin().publish()


def test_table_metadata_is_preserved_on_append_and_cleared_on_replace(spark, warehouse):
    txn = warehouse.begin()
    txn.note("dim_region", checked=True)
    txn.publish()
    assert add_regions(warehouse, 1).notes("dim_region") == {"checked": True}
    txn = warehouse.begin()
    txn.replace("dim_region", regions(spark))
    assert txn.notes("dim_region") == {}


def test_reset_registers_empty_sql_tables_and_preserves_external_files(
    spark, warehouse, tmp_path
):
    source_path = write_tables(
        tmp_path / "source", dim_region=[{"region_sk": 1, "region": "West"}]
    )
    original_bytes = Path(source_path, "dim_region.parquet").read_bytes()
    admin.register_external_tables(
        warehouse, open_snapshot(spark, source_path), ["dim_region"]
    )
    assert region_keys(add_regions(warehouse, 2)["dim_region"]) == [1, 2]

    description_df = admin.describe_tables(admin.reset_tables(warehouse))
    assert values(
        description_df, "table_name", "column_no", "column_name", "row_count"
    ) == sorted(
        (name, position, column, 0)
        for name, table in WAREHOUSE_TABLES.items()
        for position, column in enumerate(table.columns, 1)
    )
    assert spark.sql("SELECT count(*) FROM dim_region").first()[0] == 0
    assert Path(source_path, "dim_region.parquet").read_bytes() == original_bytes


def test_compaction_preserves_rows_and_lets_old_directories_expire(spark, warehouse):
    add_regions(warehouse, 1)
    uncompacted_paths = add_regions(warehouse, 2).paths("dim_region")
    admin.compact(warehouse, "dim_region")
    warehouse.begin().append("dim_region", regions(spark, 3))
    assert len(warehouse.snapshot().paths("dim_region")) == 1
    assert region_keys(warehouse.snapshot()["dim_region"]) == [1, 2]
    assert warehouse.expired_folders(keep_versions=2) == []
    assert warehouse.expired_folders(keep_versions=1) == uncompacted_paths


def test_compaction_preserves_partitioning_for_later_appends(spark, warehouse):
    table_spec = Table({"id": "bigint", "month": "int"}, partition_by=("month",))
    for month in (1, 2):
        txn = warehouse.begin()
        txn.append(
            "ledger", spark.range(1).selectExpr("id", f"{month} month"), table_spec
        )
        txn.publish()
        compacted_count = admin.compact(warehouse, "ledger")
    assert compacted_count == 2
    assert values(warehouse.snapshot()["ledger"]) == [(0, 1), (0, 2)]


def test_fact_table_prunes_year_partitions_across_appends(spark, warehouse, configure):
    configure({"spark.sql.maxMetadataStringLength": 1000})
    txn = warehouse.begin()
    for years in ([2023, 2024], [2024, None]):
        lines = fact_rows([{"order_year": year} for year in years])
        txn.append("fact_sales", make_df(spark, "fact_sales", lines))
    fact_df = txn.publish()["fact_sales"]
    assert dict(fact_df.dtypes) == WAREHOUSE_TABLES["fact_sales"].columns
    assert values(fact_df, "order_year") == [(None,), (2023,), (2024,), (2024,)]
    assert "PartitionFilters: [isnotnull(order_year" in get_executed_plan(
        fact_df.filter("order_year = 2024")
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    unscoped_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_in_parallel(
            spark, [lambda: scratch.materialize(spark.range(1))]
        )
    scratch_root = (
        files.resolve_path(spark, scratch.get_scratch_root(spark))[1].toUri().getPath()
    )
    assert scratch_root in scoped_df.inputFiles()[0]
    assert not files.exists(spark, scoped_df.inputFiles()[0])
    assert unscoped_df.count() == 1


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_spark = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:/shared"}
    )
    assert scratch.get_scratch_root(configured_spark) == "hdfs:/shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
