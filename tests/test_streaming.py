"""Test that streaming results match batch results regardless of batch boundaries or restarts."""

import os
from random import Random
from shutil import copytree, ignore_patterns

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests import awkward_tables
from tests.comparison import assert_matches_sql
from tests.rows import (
    make_arrow_table,
    day,
    fact_rows,
    make_df,
    make_staging_row,
    values,
    write_tables,
)
from tillhouse.operators.coercion import NUMBER_COLUMNS
from tillhouse.operators.dimensions import DIMENSION_TABLES, FOREIGN_KEYS
from tillhouse.operators.sql import REJECTED_LINES
from tillhouse.plans.admin import register_external_tables, compact, reset_tables
from tillhouse.plans.load import load_warehouse
from tillhouse.plans.sql import LOADED_FACT, QUARANTINED_RECORDS
from tillhouse.schemas import LINE_KEY, Table
from tillhouse.sources.warehouse import Transaction, Warehouse, open_snapshot
from tillhouse.streaming import monitors, queries, sql, staging, star
from tillhouse.streaming.runner import await_all, read_file_stream, upsert_rows


class StreamSourceDir:
    """A file stream source directory that receives batches of rows for one table."""

    def __init__(self, spark, folder, table):
        self.folder, self.table = folder / "inbox", table
        self.folder.mkdir()
        self.stream = read_file_stream(spark, str(self.folder), table, batch_bytes=1)

    def deliver(self, rows):
        filename = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(self.table, rows), self.folder / filename)


def split_into_batches(table, num_batches, order=None):
    rows = awkward_tables.build_tables()[table]
    Random(7).shuffle(rows)
    if order:
        rows.sort(key=lambda row: row[order])
    batch_size = -(-len(rows) // num_batches)
    return [
        rows[start : start + batch_size] for start in range(0, len(rows), batch_size)
    ]


@pytest.fixture(autouse=True)
def few_state_stores(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def run_with_crashes(spark, awkward, warehouse, tmp_path, monkeypatch):
    """Provide a runner that streams a table in two batches and returns the snapshot after each.

    The query fails just after publishing the first batch and just before publishing the second.
    It is restarted after each failure.
    """
    register_external_tables(warehouse, open_snapshot(spark, awkward), DIMENSION_TABLES)
    original_publish = Transaction.publish

    def fail_after_publish(txn):
        original_publish(txn)
        raise OSError("power cut")

    def fail_before_publish(txn):
        raise OSError("power cut")

    def run(start_query, table, order=None):
        source = StreamSourceDir(spark, tmp_path, table)
        snapshots = []
        for rows, failing_publish in zip(
            split_into_batches(table, 2, order),
            [fail_after_publish, fail_before_publish],
            strict=True,
        ):
            source.deliver(rows)
            with monkeypatch.context() as patch:
                patch.setattr(Transaction, "publish", failing_publish)
                with pytest.raises(StreamingQueryException, match="power cut"):
                    start_query(source.stream, warehouse).awaitTermination()
            start_query(source.stream, warehouse).awaitTermination()
            snapshots.append(warehouse.snapshot())
        return snapshots

    return run


def get_summary_rows(snapshot):
    return snapshot["agg_sales_summary"].drop("agg_sk", "refreshed_at")


def test_streaming_load_matches_batch_load(run_with_crashes, awkward):
    _, snapshot = run_with_crashes(
        star.start_warehouse_load, "stg_sales", order="row_id"
    )
    assert_matches_sql(get_summary_rows(snapshot), awkward, sql.STAGING_SUMMARY)
    assert_matches_sql(snapshot["fact_sales"].drop("loaded_at"), awkward, LOADED_FACT)
    assert_matches_sql(snapshot["rejected_lines"], awkward, REJECTED_LINES)


def test_streaming_load_continues_from_batch_load(spark, warehouse, tmp_path):
    txn = warehouse.begin()
    txn.replace("stg_sales", make_df(spark, "stg_sales", [make_staging_row(1)]))
    txn.publish()
    load_warehouse(warehouse)
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    source.deliver(
        [
            make_staging_row(2, order_id="O1"),
            make_staging_row(3, order_id="O1", product_id="P2"),
        ]
    )
    star.start_warehouse_load(source.stream, warehouse).awaitTermination()
    snapshot = warehouse.snapshot()
    assert values(snapshot["fact_sales"], "sale_sk", "product_sk") == [(1, 1), (2, 2)]
    assert values(snapshot["agg_sales_summary"], "total_sales", "total_orders") == [
        (20.0, 1)
    ]


@pytest.mark.parametrize("batch_bytes", [1, 2**30])
def test_streaming_load_keeps_first_duplicate_at_any_batch_size(
    spark, tmp_path, configure, batch_bytes
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    location = write_tables(tmp_path, **dict.fromkeys(DIMENSION_TABLES, []))
    (folder := tmp_path / "stg_sales.parquet").mkdir()
    for row_id, sales, mtime in [(1, 10.0, 2_000_000), (2, 99.0, 1_999_000)]:
        rows = [make_staging_row(row_id, order_id="O1", sales=sales)]
        pq.write_table(
            make_arrow_table("stg_sales", rows), file := folder / f"{row_id}.parquet"
        )
        os.utime(file, (mtime, mtime))
    summary_df = queries.stream_warehouse_load(spark, location, batch_bytes)
    assert values(summary_df, "total_sales") == [(10.0,)]


def test_streaming_load_fails_on_out_of_order_batch(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    source.deliver([make_staging_row(2)])
    star.start_warehouse_load(source.stream, warehouse).awaitTermination()
    source.deliver([make_staging_row(1), make_staging_row(3)])
    with pytest.raises(StreamingQueryException, match="Row 1 arrived after row 2"):
        star.start_warehouse_load(source.stream, warehouse).awaitTermination()
    assert values(warehouse.snapshot()["fact_sales"], "order_id") == [("O2",)]


def test_streaming_summary_builds_on_each_batch_load(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "fact_sales")
    for batch_sales in (100.0, 700.0):
        txn = warehouse.begin()
        txn.replace(
            "stg_sales",
            make_df(spark, "stg_sales", [make_staging_row(1, sales=batch_sales)]),
        )
        txn.publish()
        load_warehouse(warehouse)
        source.deliver(fact_rows([{"order_date": day(1), "sales": 5.0}]))
        star.start_summary(source.stream, warehouse).awaitTermination()
        summary_df = warehouse.snapshot()["agg_sales_summary"]
        assert values(summary_df, "agg_date", "total_sales") == [
            (day(0), batch_sales),
            (day(1), 5.0),
        ]


def test_uses_rocksdb_state_store_without_changing_session_config(
    spark, warehouse, tmp_path
):
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    source.deliver([make_staging_row(1)])
    query = staging.start_dedup(source.stream, warehouse)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_summary_rows_are_upserted(run_with_crashes, awkward):
    first_snapshot, last_snapshot = run_with_crashes(star.start_summary, "fact_sales")
    assert_matches_sql(get_summary_rows(last_snapshot), awkward, sql.SUMMARY_OF_FACT)
    before, after = (
        set(values(snapshot["agg_sales_summary"]))
        for snapshot in (first_snapshot, last_snapshot)
    )
    assert {row[:4] for row in before} < {row[:4] for row in after}
    assert before & after and before - after


def test_customer_surrogate_keys_are_stable(run_with_crashes, awkward):
    first_snapshot, last_snapshot = run_with_crashes(
        star.start_customer_dimension, "stg_sales"
    )
    customer_df = last_snapshot["dim_customer"]
    expected_sql = f"SELECT customer_id FROM ({sql.UPDATED_CUSTOMER_DIMENSION})"
    assert_matches_sql(customer_df.select("customer_id"), awkward, expected_sql)
    assert set(values(first_snapshot["dim_customer"])) <= set(values(customer_df))
    assert len(set(values(customer_df, "customer_sk"))) == customer_df.count()


def test_dedup_keeps_lowest_row_id_regardless_of_arrival_order(
    run_with_crashes, awkward, warehouse
):
    run_with_crashes(staging.start_dedup, "stg_sales")
    columns = (
        *LINE_KEY,
        "row_id",
        "order_date",
        "customer_id",
        *NUMBER_COLUMNS,
        "copies",
    )
    for _ in ("before compaction", "after compaction"):
        deduplicated_df = warehouse.snapshot()["first_lines"]
        assert_matches_sql(
            deduplicated_df.select(*columns), awkward, sql.DEDUPLICATED_LINES
        )
        compact(warehouse, "first_lines")


def test_upsert_periodically_compacts_superseded_rows(spark, warehouse):
    table_spec = Table({"key": "int", "value": "int"}, newest_by=("key",))
    stored_row_counts = []
    for rows in ("(1, 1), (1, 2), (2, 1), (NULL, 1)", "(1, 3)", "(NULL, 4), (3, 4)"):
        txn = warehouse.begin()
        batch_df = spark.sql(f"VALUES {rows} t(key, value)")
        upsert_rows(txn, "keyed", batch_df, table_spec, compact_after=2)
        stored_row_counts.append(
            spark.read.parquet(*txn.publish().paths("keyed")).count()
        )
    assert stored_row_counts == [4, 5, 4]
    assert values(warehouse.snapshot()["keyed"]) == [(None, 4), (1, 3), (2, 1), (3, 4)]


def test_streaming_quality_gate_results_match_batch(run_with_crashes, awkward):
    _, snapshot = run_with_crashes(monitors.start_delivery_verdicts, "order_feed")
    metric_columns = (
        "raw_rows",
        "total_rows",
        "null_pct_customer_id",
        "negative_sales",
        "overall_pass",
    )
    results_df = snapshot["delivery_verdicts"].select("delivery_date", *metric_columns)
    assert_matches_sql(results_df, awkward, sql.QUALITY_GATE_RESULTS)


def test_weekly_revenue_does_not_drop_late_rows(run_with_crashes, awkward):
    _, snapshot = run_with_crashes(monitors.start_weekly_revenue, "stg_sales")
    assert_matches_sql(snapshot["weekly_revenue"], awkward, sql.WEEKLY_REVENUE)


def test_stream_reprocesses_after_reset_but_fails_on_missing_checkpoint(
    spark, warehouse, tmp_path
):
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    source.deliver([make_staging_row(1)])
    for _ in range(2):
        reset_tables(warehouse)
        monitors.start_weekly_revenue(source.stream, warehouse).awaitTermination()
        weekly_revenue_df = warehouse.snapshot()["weekly_revenue"]
        assert values(weekly_revenue_df, "on_time_rows", "late_rows") == [(0, 1)]

    copied_root = copytree(
        warehouse.root, tmp_path / "copy", ignore=ignore_patterns("_checkpoints")
    )
    with pytest.raises(FileNotFoundError, match="_checkpoints"):
        monitors.start_weekly_revenue(source.stream, Warehouse(spark, copied_root))


def test_sessionization_is_independent_of_arrival_order(run_with_crashes, awkward):
    _, snapshot = run_with_crashes(monitors.start_buying_spells, "stg_sales")
    sessions_df = snapshot["buying_spells"].withColumn(
        "revenue", F.col("revenue").cast("double")
    )
    assert_matches_sql(sessions_df, awkward, sql.CUSTOMER_SESSIONS)


def test_late_purchase_merges_two_sessions_in_running_query(spark, warehouse, tmp_path):
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    sessions_by_batch = []
    query = monitors.start_buying_spells(
        source.stream, warehouse, interval="100 milliseconds"
    )
    try:
        for day_offsets in ([0, 60, 91], [30]):
            source.deliver(
                [
                    make_staging_row(offset, order_date=day(offset))
                    for offset in day_offsets
                ]
            )
            query.processAllAvailable()
            sessions_df = warehouse.snapshot()["buying_spells"]
            sessions_by_batch.append(values(sessions_df, "first_date", "row_count"))
    finally:
        query.stop()
    assert sessions_by_batch == [
        [(day(0), 1), (day(60), 1), (day(91), 1)],
        [(day(0), 3), (day(91), 1)],
    ]


def test_each_record_is_staged_or_quarantined_exactly_once_across_restarts(
    spark, awkward, tmp_path
):
    source = StreamSourceDir(spark, tmp_path, "order_feed")
    staging_path = str(tmp_path / "staged")
    quarantine_path = str(tmp_path / "corrupt")
    for rows in [*split_into_batches("order_feed", 2), []]:
        source.deliver(rows)
        await_all(staging.start_ingest(source.stream, staging_path, quarantine_path))
    assert_matches_sql(spark.read.parquet(staging_path), awkward, sql.STAGED_RECORDS)
    expected_quarantine_sql = f"""
        SELECT order_feed.*, bad_columns
        FROM order_feed JOIN ({QUARANTINED_RECORDS}) USING (record_id)"""
    assert_matches_sql(
        spark.read.parquet(quarantine_path), awkward, expected_quarantine_sql
    )


def test_key_lookup_writes_each_line_exactly_once_across_restarts(
    spark, awkward, tmp_path
):
    source = StreamSourceDir(spark, tmp_path, "stg_sales")
    folder = str(tmp_path / "keyed")
    for rows in split_into_batches("stg_sales", 2):
        source.deliver(rows)
        query = staging.start_key_lookup(
            source.stream, open_snapshot(spark, awkward), folder
        )
        query.awaitTermination()
    keyed_df = spark.read.parquet(folder).select("row_id", *FOREIGN_KEYS)
    assert_matches_sql(keyed_df, awkward, sql.ROWS_WITH_DIMENSION_KEYS)
