"""Write and read WARC 1.1 web archives as a table of payload chunks.

A record can be gigabytes long, too large for a single row. The *chunk table* has one row per
``record_id`` and ``chunk_no``, holding a bounded slice of the payload plus its cumulative length
and SHA-1. Tasks stream archives to and from this table with one batch of chunks in memory at a
time, and a record's last chunk is enough to verify its whole payload without regrouping.

Each record is a separate gzip member. Archives can be stored on any file system PyArrow supports.
"""

import gzip
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from io import BufferedReader, BytesIO
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote
from uuid import UUID, uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm.batches import to_record_batches, split_batches_by_size
from tillhouse.llm.corpus import broadcast_if_small, text_or_empty, workspace
from tillhouse.scratch import materialize
from tillhouse.sources import files

CHUNK_BYTES = 1 << 16

# Maps column names to WARC header fields. Page-ID is a custom extension field.
_HEADER_FIELDS = {
    "record_id": "WARC-Record-ID",
    "record_type": "WARC-Type",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "content_type": "Content-Type",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "profile": "WARC-Profile",
    "page_id": "Page-ID",
}
CHUNK_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_HEADER_FIELDS, pa.string()),
        "http_head": pa.binary(),
        "payload_bytes": pa.int64(),
        "chunk_no": pa.int64(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_MAX_HEADER_BYTES = 1 << 24
_GZIP_OPTIONS = {"level": 3, "wbits": 31}


class DamagedArchive(ValueError):
    """Raised when an archive or chunk table is truncated, malformed or fails a digest check."""


def archive_pages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
    fetched_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response and the others as revisits referring to it. Null ids sort
    last and ties are broken by URL hash; duplicate rows write the same record again. Null HTML is
    treated as empty, a null URL becomes ``about:blank``, and long HTML is chunked. Empty input
    produces an empty folder.
    """
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = text_or_empty("html").cast("binary")
    url = F.coalesce("url", F.lit("about:blank"))
    page_key = F.struct(
        F.isnull("page_id"), "page_id", F.unhex(F.md5(url)).alias("url_hash")
    )
    # Match payloads by SHA-256 because SHA-1 has known collisions.
    records = pages.select(page_key, F.unhex(F.sha2(payload, 256)), url, payload)
    records = records.toDF("origin", "content", "url", "payload")
    with workspace(pages.sparkSession):
        groups = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
            "content"
        )
        originals = groups.agg(
            F.min("origin").alias("original"), F.count("*").alias("copies")
        )
        originals = broadcast_if_small(
            materialize(originals.where("copies > 1").drop("copies"))
        )
        to_chunks = partial(_page_chunks, date=date, chunk_bytes=chunk_bytes)
        return _write(records.join(originals, "content", "left"), to_chunks, folder)


def write_chunks(chunks: DataFrame, folder: str) -> int:
    """Write a chunk table as archives in a new folder and return the record count.

    Chunks may be in any order and are deduplicated. A missing or corrupt chunk fails the job with
    ``DamagedArchive``.
    """
    partitioned = chunks.select(*CHUNK_SCHEMA.names).repartition("record_id")
    return _write(
        partitioned.sortWithinPartitions("record_id", "chunk_no"), _table_chunks, folder
    )


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files in ``folder`` into a chunk table.

    Every record has at least one chunk. For HTTP messages the payload is the body following
    ``http_head``; for other records it is the whole content block. A corrupt archive fails the job.
    """
    reader = spark.read.format("binaryFile").option(
        "pathGlobFilter", "*.{warc,warc.gz}"
    )
    archives = reader.load(folder)
    uris = archives.select("_metadata.file_path").repartition(
        max(1, len(archives.inputFiles()))
    )
    return uris.mapInArrow(
        partial(_read_files, chunk_bytes=chunk_bytes), from_arrow_schema(CHUNK_SCHEMA)
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit, with its resolved payload's length and base32 SHA-1.

    For a revisit, ``refers_to`` is the page id of the original response. Length and digest describe
    the bytes actually read, and are null for a revisit whose response is missing from ``chunks``.
    """
    last_chunks = chunks.where("bytes_so_far = payload_bytes")
    page_id = F.col("page_id").try_cast("long")
    payload_columns = ("payload_bytes", "digest_so_far")
    records = materialize(
        last_chunks.select(
            "record_id", "record_type", page_id, "refers_to", *payload_columns
        )
    )
    responses = records.where("record_type = 'response'").drop("refers_to")
    originals = responses.select(
        "record_id", F.col("page_id").alias("refers_to"), *payload_columns
    )
    revisits = records.where("record_type = 'revisit'").select(
        F.col("refers_to").alias("record_id"), "record_type", "page_id"
    )
    resolved = revisits.join(originals.distinct(), "record_id", "left")
    digest = F.col("digest_so_far").alias("payload_digest")
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def _chunk_rows(record: dict, payload: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Read a record's ``payload_bytes`` from a stream, yielding one row per chunk."""
    digest = hashlib.sha1()
    total_bytes = record["payload_bytes"]
    for chunk_no, start in enumerate(range(0, max(total_bytes, 1), chunk_bytes)):
        end = min(start + chunk_bytes, total_bytes)
        data = payload.read(end - start)
        if len(data) != end - start:
            raise DamagedArchive(f"Record {record['record_id']} is cut short")
        digest.update(data)
        cumulative = {
            "bytes_so_far": end,
            "digest_so_far": b32encode(digest.digest()).decode(),
        }
        yield record | {"chunk_no": chunk_no, "data": data} | cumulative


def _page_chunks(
    batches: Iterable[pa.RecordBatch], date: str, chunk_bytes: int
) -> Iterator[dict]:
    def make_record_id(page_key: dict, content_hash: bytes) -> str:
        id_hash = hashlib.sha1(
            str(page_key["page_id"]).encode() + page_key["url_hash"] + content_hash
        )
        return f"<urn:uuid:{UUID(bytes=id_hash.digest()[:16], version=5)}>"

    for batch in split_batches_by_size(batches, "payload"):
        for page in batch.to_pylist():
            payload = page["payload"]
            record = {
                "record_id": make_record_id(page["origin"], page["content"]),
                "record_type": "response",
                "date": date,
                "target_uri": re.sub(
                    r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"]
                ),
                "content_type": "application/http; msgtype=response",
                "payload_digest": f"sha1:{b32encode(hashlib.sha1(payload).digest()).decode()}",
                "page_id": page["origin"]["page_id"],
                "http_head": _HTTP_HEADER_TEMPLATE % len(payload),
                "payload_bytes": len(payload),
            }
            if page["original"] not in (None, page["origin"]):
                record |= {
                    "record_type": "revisit",
                    "refers_to": make_record_id(page["original"], page["content"]),
                    "profile": _REVISIT_PROFILE,
                    "payload_bytes": 0,
                }
            yield from _chunk_rows(record, BytesIO(payload), chunk_bytes)


def _table_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    rows = (
        row
        for batch in split_batches_by_size(batches, "data")
        for row in batch.to_pylist()
    )
    return (
        next(group) for _, group in groupby(rows, itemgetter("record_id", "chunk_no"))
    )


def _write(df: DataFrame, to_chunks: Callable[..., Iterator[dict]], folder: str) -> int:
    """Convert each partition with ``to_chunks`` and stream the chunks into one archive.

    Each archive is written to a temporary file and renamed once complete. Task retries use the
    same final name, so losing an executor leaves no partial or duplicate archives.
    """
    file_system, path = files.resolve_path(df.sparkSession, folder)
    if files.list_names(df.sparkSession, folder):
        raise FileExistsError(f"The folder for new archives is not empty: {folder}")
    file_system.mkdirs(path)
    uri = path.toUri().toASCIIString()

    def write_archive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_fs, output_dir = FileSystem.from_uri(uri)
        temp_path = f"{output_dir}/.{uuid4().hex}.draft"
        with arrow_fs.open_output_stream(temp_path, buffer_size=1 << 20) as output:
            num_records = _write_records(to_chunks(batches), output)
        if num_records:
            arrow_fs.move(
                temp_path,
                f"{output_dir}/crawl-{TaskContext.get().partitionId():06d}.warc.gz",
            )
        else:
            arrow_fs.delete_file(temp_path)
        yield pa.record_batch({"records": [num_records]})

    return (
        df.mapInArrow(write_archive, "records bigint").agg(F.sum("records")).first()[0]
        or 0
    )


def _write_records(chunks: Iterator[dict], output: BinaryIO) -> int:
    num_records = 0
    for num_records, chunk in enumerate(chunks, 1):
        record_id = chunk["record_id"]
        http_headers = chunk["http_head"] or b""
        fields = {name: chunk.get(column) for column, name in _HEADER_FIELDS.items()}
        fields["Content-Length"] = len(http_headers) + chunk["payload_bytes"]
        lines = (
            f"{name}: {value}\r\n"
            for name, value in fields.items()
            if value is not None
        )
        compressor = zlib.compressobj(**_GZIP_OPTIONS)
        digest = hashlib.sha1()
        output.write(
            compressor.compress(
                f"WARC/1.1\r\n{''.join(lines)}\r\n".encode() + http_headers
            )
        )
        while True:
            if chunk is not None:
                digest.update(chunk["data"])
            if (
                chunk is None
                or b32encode(digest.digest()).decode() != chunk["digest_so_far"]
            ):
                raise DamagedArchive(
                    f"A chunk of record {record_id} is missing or altered"
                )
            output.write(compressor.compress(chunk["data"]))
            if chunk["bytes_so_far"] == chunk["payload_bytes"]:
                break
            chunk = next(chunks, None)
        output.write(compressor.compress(b"\r\n\r\n") + compressor.flush())
    return num_records


def _read_files(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        arrow_fs, path = FileSystem.from_uri(quote(uri, safe="%/:@"))
        with arrow_fs.open_input_stream(path, compression=None) as raw:
            stream = (
                gzip.GzipFile(fileobj=raw)
                if uri.endswith(".gz")
                else BufferedReader(raw)
            )
            chunks = _read_records(stream, chunk_bytes)
            yield from to_record_batches(
                chunks, CHUNK_SCHEMA, lambda chunk: len(chunk["data"]) + 1000
            )


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    while line := stream.readline(100):
        if line.isspace():
            continue
        warc_headers = _read_headers(stream, _MAX_HEADER_BYTES).decode(errors="replace")
        pairs = (
            field.partition(":")
            for field in re.sub(r"\r?\n[ \t]+", " ", warc_headers).split("\n")
        )
        fields = {name.lower(): value.strip(" \t\r") for name, _, value in pairs}
        if (
            not line.startswith(b"WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise DamagedArchive(f"No record header at {line!r}")
        record = {
            column: fields.get(name.lower()) for column, name in _HEADER_FIELDS.items()
        }
        length = int(fields["content-length"])
        is_http = fields.get("content-type", "").startswith("application/http")
        http_headers = (
            _read_headers(stream, min(length, _MAX_HEADER_BYTES)) if is_http else b""
        )
        record |= {
            "http_head": http_headers,
            "payload_bytes": length - len(http_headers),
        }
        for chunk in _chunk_rows(record, stream, chunk_bytes):
            yield chunk
        declared_digest = re.fullmatch(
            "sha1:([A-Z2-7]{32})", record["payload_digest"] or ""
        )
        has_full_payload = (
            record["record_type"] != "revisit" and "warc-segment-number" not in fields
        )
        if (
            declared_digest
            and has_full_payload
            and declared_digest[1] != chunk["digest_so_far"]
        ):
            raise DamagedArchive(
                f"Record {record['record_id']} does not match its digest"
            )


def _read_headers(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the next blank line, stopping after at most ``max_bytes``."""
    headers = bytearray()
    while line := stream.readline(max_bytes - len(headers)):
        headers += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(headers)
