from dataclasses import replace
from unittest.mock import Mock

import pytest

from tests.rows import day, make_df, make_staging_row, values
from tillhouse.errors import QualityGateError
from tillhouse.plans import load
from tillhouse.plans.history import load_deliveries
from tillhouse.plans.ingest import stage_lines
from tillhouse.plans.refresh import RefreshOptions, refresh
from tillhouse.quality.gate import GateRules
from tillhouse.schemas import ORDER_COLUMNS, WAREHOUSE_TABLES

OPTIONS = RefreshOptions(gate_rules=GateRules(min_rows=1), retry_delay_seconds=0)


def mock_staging_step(spark, *rows):
    staging_df = make_df(spark, "stg_sales", list(rows))
    return Mock(
        side_effect=lambda txn, load_time: stage_lines(txn, load_time, staging_df)
    )


def get_star_schema_files(warehouse):
    snapshot = warehouse.snapshot()
    return {
        name: snapshot.paths(name) for name in WAREHOUSE_TABLES if name != "stg_sales"
    }


def test_refresh_resumes_at_load_after_failure_before_publish(
    spark, warehouse, monkeypatch
):
    refresh(
        warehouse,
        mock_staging_step(spark, make_staging_row(1, customer_id="old")),
        "monday",
        OPTIONS,
    )
    files_before = get_star_schema_files(warehouse)

    stage = mock_staging_step(
        spark,
        make_staging_row(1, customer_id="new"),
        make_staging_row(2, customer_id="old"),
    )
    with monkeypatch.context() as patch:
        patch.setattr(load, "keyed_lines", Mock(side_effect=OSError("disk full")))
        with pytest.raises(OSError, match="disk full"):
            refresh(warehouse, stage, "tuesday", replace(OPTIONS, retries=0))
    assert get_star_schema_files(warehouse) == files_before

    report = refresh(warehouse, stage, "tuesday", OPTIONS)
    snapshot = warehouse.snapshot()
    assert stage.call_count == 1
    assert (report.metrics["total_rows"], report.load.summary_rows) == (2, 1)
    assert values(snapshot["dim_customer"], "customer_sk", "customer_id") == [
        (1, "old"),
        (2, "new"),
    ]
    assert values(snapshot["fact_sales"], "sale_sk", "customer_sk") == [(1, 2), (2, 1)]

    assert refresh(warehouse, stage, "tuesday", OPTIONS) == report
    assert warehouse.latest_version() == snapshot.version


def test_quality_gate_failure_only_updates_staging_and_corrected_delivery_loads(
    spark, warehouse
):
    files_before = get_star_schema_files(warehouse)
    stage_invalid_rows = mock_staging_step(spark, make_staging_row(1, sales=-1.0))
    with pytest.raises(QualityGateError, match="'negative_sales': 1"):
        refresh(warehouse, stage_invalid_rows, "monday", OPTIONS)
    assert stage_invalid_rows.call_count == 1
    assert get_star_schema_files(warehouse) == files_before
    assert values(warehouse.snapshot()["stg_sales"], "sales") == [(-1.0,)]

    refresh(
        warehouse,
        mock_staging_step(spark, make_staging_row(1, sales=1.0)),
        "monday",
        OPTIONS,
    )
    assert values(warehouse.snapshot()["fact_sales"], "sales") == [(1.0,)]


def test_failing_step_is_retried_exactly_twice(warehouse):
    stage = Mock(side_effect=OSError("the share is offline"))
    with pytest.raises(OSError, match="offline"):
        refresh(warehouse, stage, options=OPTIONS)
    assert stage.call_count == 3
    assert warehouse.latest_version() == 0


def test_incremental_load_resumes_after_last_processed_delivery(spark, warehouse):
    def make_feed_record(record_id, sales):
        raw_fields = {
            name: str(make_staging_row(record_id, sales=sales)[name])
            for name in ORDER_COLUMNS
        }
        return raw_fields | {"record_id": record_id, "delivery_date": day(record_id)}

    records = [make_feed_record(1, 5), make_feed_record(2, -7)]
    load_deliveries(warehouse, make_df(spark, "order_feed", records[:1]), OPTIONS)
    loaded_files = get_star_schema_files(warehouse)
    history_df = load_deliveries(
        warehouse, make_df(spark, "order_feed", records), OPTIONS
    )
    assert get_star_schema_files(warehouse) == loaded_files
    assert values(history_df, "delivery_date", "gate_passed", "fact_revenue") == [
        (day(1), True, 5.0),
        (day(2), False, 5.0),
    ]

    records.append(make_feed_record(0, 9))
    rerun_history_df = load_deliveries(
        warehouse, make_df(spark, "order_feed", records), OPTIONS
    )
    assert values(rerun_history_df) == values(history_df)
    assert get_star_schema_files(warehouse) == loaded_files
    assert values(warehouse.snapshot()["late_deliveries"]) == [(day(0), 1)]
