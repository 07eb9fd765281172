"""Store web pages as WARC 1.1 records in seekable Zstandard bundles, with deduplicated payloads.

An archive is a folder containing:

- ``bundles/part-*.warc.zst``: one task's records, grouped into independent frames and followed by
  a seek table. A fully decompressed bundle is a standard WARC file.
- ``index``: a Parquet table of ``record_id, page_id, bundle, frame, offset, length``, where the
  offset is relative to the decompressed frame. It is written last and marks the archive complete.

Fetching a record reads only the seek table and one frame. Record ids have no useful sort order, so
the index uses Bloom filters to let an id lookup skip the rows of all other bundles.
"""

from __future__ import annotations

import base64
import hashlib
import itertools
import string
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from waymarts.llm import storage
from waymarts.llm.batches import to_record_batch, iter_rows
from waymarts.llm.documents import text_or_empty
from waymarts.llm.seekable_zstd import SeekableReader, SeekableWriter
from waymarts.operators.skew import lookup
from waymarts.sources.files import FilePath
from waymarts.sources.scratch import materialize

FRAME_BYTES = 1 << 20
UNKNOWN_URL = "about:blank"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_INDEX_OPTIONS = {
    "parquet.bloom.filter.enabled#record_id": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
}
_INDEX_SCHEMA = pa.schema(
    {"record_id": "string", "page_id": "int64", "bundle": "string"}
    | dict.fromkeys(["frame", "offset", "length"], "int64")
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "page_id": "int64",
        "url": "string",
        "record_type": "string",
        "payload_bytes": "int64",
        "payload_digest": "string",
        "refers_to": "int64",
        "refers_to_record": "string",
        "payload": "binary",
    }
)


def write_archive(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    frame_bytes: int = FRAME_BYTES,
    level: int = 3,
) -> None:
    """Write one WARC record per ``page_id, url, html`` row to ``folder``, which must be empty.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the highest id becomes
    the response record and the rest become revisits. Smaller payloads are always responses.
    Duplicates are detected by SHA-256 with map-side aggregation. ``captured_at`` defaults to now.

    Null html becomes an empty payload, and a payload over ``frame_bytes`` gets its own frame.
    A null url is stored as ``about:blank``, and characters invalid in a header are percent-encoded.
    Null ids sort first, and ties are broken by url. Every row is written, and rows that match on
    all three columns produce identical records. Other columns are ignored. Empty input produces an
    empty archive.
    """
    root = storage.require_empty_folder(pages_df.sparkSession, folder)
    captured_at_utc = (captured_at or datetime.now(timezone.utc)).astimezone(
        timezone.utc
    )
    date = captured_at_utc.strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        file_name = storage.part_name(".warc.zst")
        with storage.create(f"{root}/bundles/{file_name}") as file:
            writer = SeekableWriter(file, frame_bytes, level)
            for batch in itertools.chain([first_batch], batches):
                entries = []
                for page in iter_rows([batch]):
                    record_id, record = _format_record(page, date)
                    location = (file_name, *writer.append(record), len(record))
                    entries.append((record_id, page["page_id"], *location))
                yield to_record_batch(entries, _INDEX_SCHEMA)
            writer.finish()

    # Sort deterministically so a retried task writes an identical bundle.
    sorted_df = _mark_revisits(pages_df, min_revisit_bytes).sortWithinPartitions(
        "page_id", "url", "content"
    )
    index_df = sorted_df.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA))
    index_df.write.options(**_INDEX_OPTIONS).parquet(f"{folder}/index")


def read_archive(
    spark: SparkSession, folder: str, where: Column | str = "true"
) -> DataFrame:
    """Read the records whose index rows match ``where``, fetching only the frames they are in.

    The columns are ``record_id, page_id, url, record_type, payload_bytes, payload_digest,
    refers_to, refers_to_record, payload``. The digest is a Base32 SHA-1. A revisit has the size
    and digest of the full payload, and the page id and record id of its response, but no payload.
    """
    root = FilePath(spark, folder).uri()

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name, file_entries in itertools.groupby(
            iter_rows(batches), itemgetter("bundle")
        ):
            with storage.open_random_access(f"{root}/bundles/{file_name}") as file:
                reader = SeekableReader(file)
                for frame_index, entries in itertools.groupby(
                    file_entries, itemgetter("frame")
                ):
                    frame = reader.frame(frame_index)
                    ranges = map(itemgetter("offset", "length"), entries)
                    yield to_record_batch(
                        [_parse_record(frame[pos : pos + n]) for pos, n in ranges],
                        _RECORD_SCHEMA,
                    )

    index_df = spark.read.parquet(f"{folder}/index").where(where)
    partitioned_df = storage.partition_by_file(
        index_df, f"{folder}/bundles", ["bundle", "frame", "offset"]
    )
    return partitioned_df.mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))


def restore_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``page_id, url, html`` for every record, resolving revisits to their response's html.

    URLs are returned as stored, and null html is restored as an empty string.
    """
    records_df = materialize(read_archive(spark, folder))
    responses_df = records_df.where("record_type = 'response'").selectExpr(
        "record_id", "page_id", "url", "string(payload) AS html"
    )
    revisits_df = records_df.where("record_type = 'revisit'").selectExpr(
        "refers_to_record AS record_id", "page_id", "url"
    )
    referenced_df = lookup(
        responses_df, revisits_df.select("record_id").distinct(), ["record_id"]
    )
    html_df = referenced_df.select("record_id", "html").dropDuplicates(["record_id"])
    return responses_df.unionByName(lookup(revisits_df, html_df, ["record_id"])).drop(
        "record_id"
    )


def _mark_revisits(pages_df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return ``page_id, url, payload, content, original``, with ``original`` set only for revisits.

    Only duplicated payloads are joined, so the pages are not shuffled when duplicates are few.
    """
    payloads_df = pages_df.select(
        col("page_id").cast("long").alias("page_id"),
        coalesce(col("url").cast("string"), lit(UNKNOWN_URL)).alias("url"),
        text_or_empty("html").cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    page_key = struct("page_id", "url")
    duplicates_df = (
        payloads_df.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max(page_key).alias("original"), count("*").alias("pages"))
        .where("pages > 1")
    )
    joined_df = lookup(
        payloads_df, materialize(duplicates_df.drop("pages")), ["content"], "left"
    )
    return joined_df.withColumn(
        "original", when(col("original") != page_key, col("original"))
    )


def _format_record(page: dict, date: str) -> tuple[str, bytes]:
    """Return a page's record id and WARC bytes. Revisits keep the HTTP header but no payload."""
    payload = page["payload"]
    original = page["original"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if original else payload
    )
    record_id = _record_id(page, page["content"], date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_url(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha1:{_payload_digest(payload)}",
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_record_id(original, page['content'], date)}>",
            "WARC-Refers-To-Target-URI": _escape_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
            "WARC-Truncated": "length",
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return record_id, _format_header("WARC/1.1", fields) + block + _BLANK_LINE


def _parse_record(record: bytes) -> tuple:
    fields, body = _parse_header(record)
    http_headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    is_response = fields["WARC-Type"] == "response"
    if is_response and _payload_digest(payload) != digest:
        raise ValueError(
            f"the payload of {fields['WARC-Record-ID']} does not match its digest"
        )

    def get_int_field(name: str) -> int | None:
        return int(fields[name]) if name in fields else None

    return (
        fields["WARC-Record-ID"].strip("<>"),
        get_int_field("WARC-Page-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        int(http_headers["Content-Length"]),
        digest,
        get_int_field("WARC-Refers-To-Page-ID"),
        None if is_response else fields["WARC-Refers-To"].strip("<>"),
        payload if is_response else None,
    )


def _format_header(start_line: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body


def _record_id(page: dict, content_hash: str, date: str) -> str:
    """Build a deterministic record id, so a revisit in any task can derive its response's id."""
    return uuid.uuid5(
        uuid.NAMESPACE_URL, f"{date} {content_hash} {page['page_id']} {page['url']}"
    ).urn


def _payload_digest(payload: bytes) -> str:
    return base64.b32encode(
        hashlib.sha1(payload, usedforsecurity=False).digest()
    ).decode()


def _escape_url(url: str) -> str:
    return quote(url, safe=string.punctuation)
