"""Write web pages to WARC 1.1 archives with a single sorted index, and read them back.

Each record is a separate gzip member, which allows random access through the index. Large payloads
are deduplicated: one page stores the payload, and the others get revisit records that refer to it.
"""

from __future__ import annotations

import base64
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    nullif,
    sha1,
    struct,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from camtally.llm import files
from camtally.llm.capture_index import (
    RUN_SCHEMA,
    Capture,
    merge_runs,
    serialize_run,
    url_key,
)
from camtally.llm.parcels import batch_by_size
from camtally.llm.tasks import SLICE_BYTES, Batches, map_partitions, slice_batches
from camtally.operators.joins import look_up
from camtally.session import get_shuffle_partitions
from camtally.sources.workspace import scratch_tables

ARCHIVE_BYTES = 1 << 30
ARCHIVE_RECORDS = 200_000

_READ_BYTES_PER_TASK = 64 << 20
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_BLANK_LINE = b"\r\n\r\n"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = pa.schema(
    {
        "index_part": pa.int32(),
        "index_line": pa.int64(),
        "url_key": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to_record": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 1000,
    fan_in: int = 256,
) -> DataFrame:
    """Write a WARC record for each row of `page_id`, `url` and `html`, and return the index.

    The payload is the UTF-8 encoded HTML, or empty if `html` is null. Among identical payloads of
    at least `min_revisit_bytes`, the highest id gets the response record and the rest get revisits.
    Rows tied for that id are all responses, and null ids sort lowest. A missing URL is written as
    `about:blank`. The current time is used if `time_column` is omitted or its value is null.

    `folder` must be shared by all executors. Failed tasks may leave orphaned files in it, but the
    index only references files from committed task attempts.
    """
    limits = ARCHIVE_BYTES, ARCHIVE_RECORDS

    def write_partition(batches: Batches) -> Batches:
        rows = (
            row
            for batch in slice_batches(batches, "payload")
            for row in batch.to_pylist()
        )
        for first_row in rows:
            archive_id = uuid.uuid4()
            captures = _write_archive(
                folder, f"{archive_id.hex}.warc.gz", chain([first_row], rows), *limits
            )
            yield from serialize_run(
                archive_id.int >> 65, sorted(capture.line() for capture in captures)
            )

    records = _prepare_records(pages, time_column)
    with scratch_tables(pages.sparkSession) as store:
        responses = store(_find_duplicate_payloads(records, min_revisit_bytes))
        sorted_runs = store(
            map_partitions(
                look_up(records, responses, ["digest"]), write_partition, RUN_SCHEMA
            )
        )
        return merge_runs(sorted_runs, f"{folder}/index", fan_in)


def read_records(captures: DataFrame, folder: str) -> DataFrame:
    """Read the records for the given index rows, range-partitioned by archive and offset.

    The columns are `index_part`, `index_line`, `url_key`, `page_id`, `url`, `date`, `record_id`,
    `record_type`, and either `payload` or, for a revisit, `refers_to_record`. A corrupt record
    fails its checksum and aborts the job.
    """

    def fetch_records(batches: Batches) -> Iterator[dict]:
        index_rows = (row for batch in batches for row in batch.to_pylist())
        for name, archive_captures in groupby(index_rows, itemgetter("archive")):
            with files.open_random_access(f"{folder}/archives/{name}") as archive:
                for capture in archive_captures:
                    yield capture | _parse_record(
                        archive.read_at(capture["length"], capture["offset"])
                    )

    def read_partition(batches: Batches) -> Batches:
        for records in batch_by_size(
            fetch_records(batches), itemgetter("length"), SLICE_BYTES
        ):
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

    sort_keys = ["archive", "offset"]
    index_df = captures.select(
        *sort_keys, "length", "index_part", "index_line", "url_key"
    )
    # Size tasks by record bytes. Spark would use the index rows, which are much smaller.
    n_bytes = captures.agg(zeroifnull(F.sum("length"))).first()[0]
    n_tasks = max(
        get_shuffle_partitions(captures.sparkSession), n_bytes // _READ_BYTES_PER_TASK
    )
    sorted_df = index_df.repartitionByRange(n_tasks, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_partitions(sorted_df, read_partition, from_arrow_schema(_RECORD_SCHEMA))


def _prepare_records(pages: DataFrame, time_column: str | None) -> DataFrame:
    """Select each page's payload, its digest, and a `page` struct that identifies the record."""
    now = lit(int(datetime.now(UTC).timestamp())).cast("long")
    seconds = coalesce(unix_seconds(time_column), now) if time_column else now
    url = coalesce(nullif(col("url").cast("string"), lit("")), lit("about:blank"))
    page = struct(
        col("page_id").cast("long").alias("id"),
        url.cast("binary").alias("url"),
        seconds.alias("seconds"),
    )
    payload = coalesce(col("html").cast("binary"), lit(b""))
    return pages.select(page, payload, sha1(payload)).toDF("page", "payload", "digest")


def _find_duplicate_payloads(records: DataFrame, min_bytes: int) -> DataFrame:
    return (
        records.where(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(F.max("page").alias("response"), count("*").alias("n"))
        .where("n > 1")
        .drop("n")
    )


def _record_identity(page: dict, digest: str) -> tuple[str, str, str]:
    """Return a record's id, URL and date. The id is deterministic, so any task can reference it."""
    url = quote(page["url"], safe=string.punctuation)
    date = (
        datetime.fromtimestamp(page["seconds"], UTC).isoformat().replace("+00:00", "Z")
    )
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{url} {date} {page['id']} {digest}")
    return f"<{record_id.urn}>", url, date


def _write_archive(
    folder: str, name: str, rows: Iterator[dict], max_bytes: int, max_records: int
) -> list[Capture]:
    """Write rows to one archive until it reaches `max_bytes` or `max_records`."""
    captures, offset = [], 0
    with files.created(f"{folder}/archives/{name}") as archive:
        for row in rows:
            headers, block = _record(row)
            header_text = "".join(
                f"{field}: {value}\r\n" for field, value in headers.items()
            )
            record = b"WARC/1.1\r\n%b\r\n%b%b" % (
                header_text.encode(),
                block,
                _BLANK_LINE,
            )
            length = archive.write(
                zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)
            )
            key = url_key(headers["WARC-Target-URI"])
            timestamp = "".join(filter(str.isdigit, headers["WARC-Date"]))
            metadata = headers["WARC-Record-ID"], headers["WARC-Type"], row["digest"]
            captures.append(Capture(key, timestamp, *metadata, name, offset, length))
            offset += length
            if offset >= max_bytes or len(captures) >= max_records:
                break
    return captures


def _record(row: dict) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    page, response, payload, digest = itemgetter(
        "page", "response", "payload", "digest"
    )(row)
    is_revisit = response is not None and response["id"] != page["id"]
    headers = {"WARC-Type": "revisit" if is_revisit else "response"}
    headers.update(
        zip(
            ("WARC-Record-ID", "WARC-Target-URI", "WARC-Date"),
            _record_identity(page, digest),
        )
    )
    if is_revisit:
        fields = "WARC-Refers-To", "WARC-Refers-To-Target-URI", "WARC-Refers-To-Date"
        headers.update(zip(fields, _record_identity(response, digest)))
        headers["WARC-Profile"] = _REVISIT_PROFILE
    if page["id"] is not None:
        headers["Page-ID"] = page["id"]

    block = _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    headers["WARC-Payload-Digest"] = (
        "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()
    )
    headers["Content-Type"] = "application/http; msgtype=response"
    headers["Content-Length"] = len(block)
    return headers, block


def _parse_record(member: bytes) -> dict:
    header_bytes, _, body = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    payload = body[
        body.index(_BLANK_LINE) + len(_BLANK_LINE) : int(headers["Content-Length"])
    ]
    return {
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": headers["WARC-Target-URI"],
        "date": headers["WARC-Date"],
        "record_id": headers["WARC-Record-ID"],
        "record_type": headers["WARC-Type"],
        "refers_to_record": headers.get("WARC-Refers-To"),
        "payload": None if headers["WARC-Type"] == "revisit" else payload,
    }
