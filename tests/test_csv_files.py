"""Test CSV ingestion. All input files, including malformed ones, are synthetic."""

import csv
import gzip
import io
import zlib
from random import Random

import pytest

from tests.rows import values, write_files
from tillhouse.errors import MissingColumnsError, UnreadFilesError
from tillhouse.functions.parsing import MISSING_TOKENS
from tillhouse.schemas import ORDER_COLUMNS
from tillhouse.sources import csv_files

HEADER = ",".join(ORDER_COLUMNS)


def random_files(alphabet, records):
    """Return CSV contents from Python's writer, with shuffled columns, and the expected rows."""
    rng, files, expected = Random(3), {}, []
    dialects = [("a.csv", csv.QUOTE_MINIMAL, "\n"), ("b/c", csv.QUOTE_ALL, "\r\n")]
    for name, quoting, line_end in dialects:
        buffer = io.StringIO()
        header = rng.sample([*ORDER_COLUMNS, "note"], 14)
        writer = csv.DictWriter(
            buffer, header, quoting=quoting, lineterminator=line_end
        )
        writer.writeheader()
        for record_no in range(1, records + 1):
            record = {
                key: "".join(rng.choices(alphabet, k=rng.randint(0, 4)))
                for key in header
            }
            writer.writerow(record)
            buffer.write(line_end * (rng.random() < 0.1))
            fields = [
                None if record[key] in MISSING_TOKENS else record[key]
                for key in ORDER_COLUMNS
            ]
            expected.append((name, record_no, *fields, False))
        files[name] = buffer.getvalue()
    return files, expected


def test_scan_preserves_fields_and_record_order_across_input_splits(
    spark, tmp_path, configure, as_if_large
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    files, expected = random_files(
        ["a", "NA", ",", '"', "\\", " ", "é", "😀", "#"], 200
    )
    assert values(csv_files.scan_csv(spark, write_files(tmp_path, files))) == expected


def test_multi_line_option_parses_quoted_newlines(spark, tmp_path):
    files, expected = random_files(
        ["a", "NA", ",", '"', "\\", " ", "\n", "long " * 50], 1500
    )
    folder = write_files(tmp_path, files)
    assert values(csv_files.scan_csv(spark, folder, multi_line=True)) == expected


@pytest.mark.parametrize("multi_line", [False, True])
def test_pads_short_records_and_flags_extra_fields(spark, tmp_path, multi_line):
    text = (
        '\N{BOM}"Order ID",Sales,sales\n\nO1\nO2,2,9\nO3,3,9,\n \nOrder ID,Sales,sales'
    )
    records = csv_files.scan_csv(
        spark, write_files(tmp_path, {"a": text}), multi_line=multi_line
    )
    assert values(records, "record_no", "order_id", "sales", "profit", "over_long") == [
        (1, "O1", None, None, False),
        (2, "O2", "2", None, False),
        (3, "O3", "3", None, True),
        (4, " ", None, None, False),
        (5, "Order ID", "Sales", None, False),
    ]


def test_large_field_in_compressed_file_is_not_truncated(spark, tmp_path):
    field = 'say ""hi"", ' * 50_000
    (tmp_path / "a.csv.gz").write_bytes(
        gzip.compress(f'state,sales\n"{field}",1\n'.encode())
    )
    records = csv_files.scan_csv(spark, str(tmp_path / "a.csv.gz"))
    assert values(records, "file_path", "state", "sales") == [
        ("a.csv.gz", field.replace('""', '"'), "1")
    ]


def test_header_matching_ignores_only_case_spaces_and_column_order(spark, tmp_path):
    uppercase_header = ",".join(reversed(ORDER_COLUMNS)).upper().replace("_", " ")
    files = {
        "blank": "\n\n",
        "dash": HEADER.replace("sub_category", "Sub-Category"),
        "fine": f'\n\N{BOM}{uppercase_header},"Till, No",Note,note,ØRE Å\n',
    }
    folder = write_files(tmp_path, files)
    assert values(csv_files.check_headers(spark, folder)) == [
        ("blank", 0, ",".join(sorted(ORDER_COLUMNS)), "", False),
        ("dash", 13, "sub_category", "sub-category", False),
        ("fine", 17, "", "till,_no,note,note,øre_å", True),
    ]
    assert ("fine", 14, "Till, No", "till,_no") in values(
        csv_files.read_header_names(spark, folder)
    )
    assert values(csv_files.find_missing_columns(spark, folder))[13:] == [
        ("dash", "sub_category")
    ]
    with pytest.raises(MissingColumnsError, match="dash lacks sub_category"):
        csv_files.validate_headers(spark, folder)
    csv_files.validate_headers(spark, f"{folder}/fine")


def test_header_error_reports_file_count_and_all_missing_columns(spark, tmp_path):
    files = {
        f"{n:02}": HEADER.replace("sales" if n < 24 else "profit", "x")
        for n in range(25)
    }
    with pytest.raises(
        MissingColumnsError, match="profit, sales are missing from 25 .* 5 more"
    ):
        csv_files.validate_headers(spark, write_files(tmp_path, files))


def test_header_check_does_not_read_entire_file(spark, tmp_path):
    records = Random(1).randbytes(2**21).hex("\n", 9)
    compressed = gzip.compress(f"{HEADER}\n{records}".encode())
    (tmp_path / "cut short.gz").write_bytes(compressed[:-1000])
    assert values(csv_files.check_headers(spark, str(tmp_path)), "schema_ok") == [
        (True,)
    ]


def test_header_check_supports_spark_only_codecs(spark, tmp_path):
    for name, text in {"a.deflate": f"\n{HEADER}\nx", "b.deflate": "sales\n1"}.items():
        (tmp_path / name).write_bytes(zlib.compress(text.encode()))
    assert values(csv_files.check_headers(spark, str(tmp_path)), "column_count") == [
        (1,),
        (13,),
    ]


def test_hidden_and_empty_files_are_listed_and_reported_as_unread(spark, tmp_path):
    names = ("a.csv", "_b.csv", "_late/c.csv", ".d.csv", "out 10:30.csv")
    files = dict.fromkeys(names, f"{HEADER}\nO1") | {"e": "", "_SUCCESS": ""}
    folder = write_files(tmp_path, files)
    assert values(csv_files.list_files(spark, folder), "file_path") == sorted(
        zip([*names, "e"])
    )
    assert values(csv_files.scan_csv(spark, folder), "file_path") == [
        ("a.csv",),
        (names[-1],),
    ]
    with pytest.raises(
        UnreadFilesError, match=r"4 file.*_late/c.csv \(its name.*e \(the file is"
    ):
        csv_files.validate_headers(spark, folder)


def test_list_files_returns_relative_paths_and_sizes(spark, tmp_path):
    files = {
        "day=1/a +%20.csv": "é\n",
        "eighth": "x" * 2**17,
        "three_eighths": "x" * 3 * 2**17,
    }
    assert values(
        csv_files.list_files(spark, write_files(tmp_path / "in box", files))
    ) == [
        ("day=1/a +%20.csv", 3, 0.0),
        ("eighth", 131_072, 0.12),
        ("three_eighths", 393_216, 0.38),
    ]


@pytest.mark.parametrize(
    "read", [csv_files.list_files, csv_files.check_headers, csv_files.scan_csv]
)
def test_file_not_found_error_includes_path(spark, tmp_path, read):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read(spark, str(tmp_path / "nowhere"))
