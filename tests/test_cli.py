import json

import pytest

from tests.deliveries import NEXT_DAY_CSV
from tests.rows import values, write_files
from tillhouse.cli import main

LENIENT_GATE_ARGS = ("--min-rows", "1", "--max-null-fraction", "0.2")


@pytest.fixture
def run(spark, capsys):
    """Provide a helper that runs a CLI command, asserts success and returns its stdout."""

    def run_command(*args):
        assert main(list(map(str, args))) == 0
        return capsys.readouterr().out

    return run_command


def test_refresh_command_runs_end_to_end(run, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {"orders.csv": NEXT_DAY_CSV.replace("2022-02-0", "2022.2.")}
    )
    options = ("--run-id", "monday", "--date-format", "yyyy.M.d", *LENIENT_GATE_ARGS)
    report = json.loads(run("refresh", tmp_path / "warehouse", input_dir, *options))
    assert report["run_id"] == "monday"
    assert (report["load"]["fact_rows"], report["load"]["summary_rows"]) == (2, 1)


def test_stream_command_uses_adopted_tables(run, awkward, tmp_path):
    assert "dim_region" in json.loads(run("adopt", tmp_path, awkward))
    run("stream", "weekly-revenue", tmp_path, f"{awkward}/stg_sales.parquet")
    assert "2024-01-01" in run(
        "sql", tmp_path, "SELECT DISTINCT week_start FROM weekly_revenue"
    )


def test_feed_commands_detect_corrupt_records_consistently(
    run, spark, awkward, tmp_path
):
    feed_path = f"{awkward}/order_feed.parquet"
    report = json.loads(run("quarantine", tmp_path / "warehouse", feed_path))
    run("stream-ingest", feed_path, tmp_path / "staged", tmp_path / "corrupt")
    assert (
        spark.read.parquet(str(tmp_path / "corrupt")).count()
        == report["quarantine"]
        > 0
    )
    history = run(
        "refresh-feed", tmp_path / "warehouse", feed_path, "--min-rows", 10_000
    )
    assert history.count("false") == 5


@pytest.mark.parametrize("command", ["gate", "load", "publish", "check-files"])
def test_command_fails_on_missing_path(spark, tmp_path, caplog, command):
    assert main([command, str(tmp_path / "nowhere")]) == 1
    assert "nowhere" in caplog.text
