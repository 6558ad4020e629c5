"""Test WARC reading and writing. All pages and archives, including corrupt ones, are synthetic."""

import gzip
import hashlib
from base64 import b32encode
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.texts import documents, generate_text, collect_row_counts
from tillhouse.llm import warc

LONG = generate_text(1, 20_000)
PAGES = [
    (7, LONG, "https://example.com/a"),
    (3, LONG, "https://example.com/é\r\nWARC-Type: forged"),
    (None, LONG, None),
    (5, None, None),
    (6, "", ""),
    (8, "\r\n\r\nWARC/1.1\r\n\r\n", "https://example.com/b"),
    (8, "\r\n\r\nWARC/1.1\r\n\r\n", "https://example.com/b"),
]


def pages(spark, rows):
    df = documents(spark, rows, "url string")
    return df.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "kept": "content"}
    )


def digest(data):
    return b32encode(hashlib.sha1(data).digest()).decode()


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory):
    archive_dir = str(tmp_path_factory.mktemp("warc") / "crawl é")
    assert warc.archive_pages(pages(spark, PAGES), archive_dir, chunk_bytes=777) == len(
        PAGES
    )
    return archive_dir


def test_duplicate_payloads_become_revisit_records_of_lowest_page_id(spark, archives):
    refers_to = [3, None, 3, None, 5, None, None]
    expected = Counter(
        (
            page_id,
            len(data),
            digest(data),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, html, _), original_id in zip(PAGES, refers_to, strict=True)
        for data in [(html or "").encode()]
    )
    assert (
        collect_row_counts(
            warc.build_page_index(warc.read_chunks(spark, archives)), "*"
        )
        == expected
    )


def test_chunks_respect_size_limit_and_include_running_digest(spark, archives):
    chunks = (
        warc.read_chunks(spark, archives, 5000)
        .filter("page_id = '3'")
        .orderBy("chunk_no")
    )
    payload = b""
    for chunk_no, chunk in enumerate(chunks.collect()):
        payload += chunk.data
        assert (chunk.chunk_no, chunk.bytes_so_far) == (chunk_no, len(payload))
        assert chunk.digest_so_far == digest(payload) and len(chunk.data) <= 5000
        assert chunk.target_uri == "https://example.com/é%0D%0AWARC-Type:%20forged"
    assert payload == LONG.encode()


def test_write_chunks_round_trips_shuffled_input_and_rejects_gaps(
    spark, archives, tmp_path
):
    chunks = warc.read_chunks(spark, archives, 5000)
    assert (
        warc.write_chunks(chunks.union(chunks).repartition(3), f"{tmp_path}/again") == 6
    )
    rewritten_chunks = warc.read_chunks(spark, f"{tmp_path}/again", 5000)
    assert set(collect_row_counts(rewritten_chunks, "*")) == set(
        collect_row_counts(chunks, "*")
    )
    with pytest.raises(PythonException, match="missing or altered"):
        warc.write_chunks(chunks.filter("chunk_no <> 2"), f"{tmp_path}/gap")
    with pytest.raises(FileExistsError):
        warc.write_chunks(chunks, archives)


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    warc.archive_pages(pages(spark, PAGES), str(tmp_path), min_revisit_bytes=1)
    contents = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert contents.count(b"\r\nWARC-Type: revisit\r\n") == 2
    assert contents.count(LONG.encode()) == 1


def test_reads_and_validates_uncompressed_third_party_archives(spark, tmp_path):
    record = (
        "WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: folded\r\n  value\r\n"
        f"WARC-Payload-Digest: sha1:{digest(b'hello')}\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    ).encode()
    (tmp_path / "a.warc").write_bytes(record * 2)
    chunks = warc.read_chunks(spark, str(tmp_path))
    expected = {("resource", "folded value", b"hello"): 2}
    assert collect_row_counts(chunks, "record_type", "target_uri", "data") == expected
    error_cases = {
        record[:-6]: "cut short",
        record.replace(b"hello", b"jello"): "digest",
    }
    for corrupt_record, expected_error in error_cases.items():
        (tmp_path / "a.warc").write_bytes(corrupt_record)
        with pytest.raises(PythonException, match=f"DamagedArchive.*{expected_error}"):
            warc.read_chunks(spark, str(tmp_path)).collect()


def test_empty_input_writes_no_records(spark, tmp_path):
    assert warc.archive_pages(pages(spark, []), str(tmp_path)) == 0
    assert warc.build_page_index(warc.read_chunks(spark, str(tmp_path))).count() == 0
