"""Ingestion tests. All input files, including the malformed ones, are synthetic."""

from pathlib import Path
from random import Random

import pytest

from tests.deliveries import DIRTY_CSV, NEXT_DAY_CSV
from tests.rows import NOON, values, write_files
from tillhouse.plans.ingest import IngestReport, ingest

HEADER, RECORD, _ = NEXT_DAY_CSV.splitlines()


def test_quarantines_corrupt_records_and_rejects_invalid_files(
    warehouse, tmp_path, caplog
):
    files = {
        "a_long.csv": f"{HEADER}\n{RECORD}\n\n{RECORD},\nbroken\n",
        "b_dirty.csv": DIRTY_CSV,
        "c_dash.csv": DIRTY_CSV.replace("Sub Category", "Sub-Category"),
        "d_empty.csv": HEADER,
    }
    report = ingest(warehouse, write_files(tmp_path / "in", files), load_time=NOON)
    tables = warehouse.snapshot()

    assert report == IngestReport(staged_rows=6, dropped_rows=3, rejected_files=2)
    columns = ("row_id", "customer_id", "sales", "quantity", "discount", "ingested_at")
    assert values(tables["stg_sales"], *columns) == [
        (1, "C2", 100.0, 2, 0.1, NOON),
        (2, "C2", 300.0, 1, 0.2, NOON),
        (3, "C9", 999.0, 9, 0.5, NOON),
        (4, "C2", 32.0, 2, None, NOON),
        (5, "C1", 0.0, 1, None, NOON),
        (6, None, 200.0, 4, 0.3, NOON),
    ]
    assert values(tables["corrupt_records"], "record_no", "bad_columns", "text") == [
        (record_no, bad_columns, DIRTY_CSV.splitlines()[record_no])
        for record_no, bad_columns in [(5, "order_date"), (6, "sales"), (9, "sales")]
    ]
    assert values(tables["rejected_files"]) == [
        ("a_long.csv", "record 2 is longer than the header"),
        ("c_dash.csv", "missing columns sub_category"),
    ]
    assert "Rejected c_dash.csv: missing columns sub_category" in caplog.text


def test_row_ids_follow_file_and_line_order_regardless_of_input_splits(
    warehouse, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    rng, files, expected = Random(4), {}, []
    for name, size in [("B", 30), ("a b", 5), ("a!", 300), ("a/long", 100), ("b", 60)]:
        lines = [HEADER]
        for index in range(size):
            order_id = f"{name}-{index}"
            is_valid = not 100 <= index < 170 and rng.random() < 0.8
            lines.append(
                RECORD.replace("O5", order_id)
                if is_valid
                else RECORD.replace("10", "?")
            )
            expected += [order_id] if is_valid and name != "a/long" else []
        files[name] = "\n".join(lines) + (",extra" if name == "a/long" else "")
    ingest(warehouse, write_files(tmp_path / "in", files))
    tables = warehouse.snapshot()
    assert values(tables["stg_sales"], "row_id", "order_id") == list(
        enumerate(expected, 1)
    )
    assert values(tables["rejected_files"]) == [
        ("a/long", "record 100 is longer than the header")
    ]


def test_empty_input_directory_clears_staging(warehouse, tmp_path):
    ingest(warehouse, write_files(tmp_path / "in", {"a.csv": NEXT_DAY_CSV}))
    (tmp_path / "none").mkdir()
    assert ingest(warehouse, str(tmp_path / "none")) == IngestReport(0, 0, 0)
    assert warehouse.snapshot()["stg_sales"].count() == 0


def test_missing_input_directory_fails_before_any_write(warehouse, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingest(warehouse, str(tmp_path / "nowhere"))
    assert not Path(warehouse.root).exists()


def test_hidden_and_empty_files_are_rejected(warehouse, tmp_path):
    files = {
        "out 10:30.csv": NEXT_DAY_CSV,
        "_b.csv": NEXT_DAY_CSV,
        "_late/c.csv": NEXT_DAY_CSV,
        "e.csv": "",
    }
    assert ingest(warehouse, write_files(tmp_path / "in", files)) == IngestReport(
        2, 0, 3
    )
    assert values(warehouse.snapshot()["rejected_files"]) == [
        ("_b.csv", "its name is hidden"),
        ("_late/c.csv", "its name is hidden"),
        ("e.csv", "the file is empty"),
    ]
