"""Test that archives round-trip pages, deduplicate payloads and are valid seekable WARC files."""

from __future__ import annotations

import base64
import hashlib
import io
import re
import shutil
import struct
from datetime import datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql.functions import lit

from tests.llm.corpus import CLASHING_NAMES, to_multiset, generate_text
from waymarts.llm.warc import read_archive, restore_pages, write_archive

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
# Synthetic pages; some contain text that mimics WARC headers.
PAGES = [
    *((i, f"https://site.test/{i}", f"<p>{generate_text(i)}</p>") for i in range(200)),
    *((i, f"https://mirror.test/{i}", "<p>Not found</p>") for i in range(200, 300)),
    (300, None, None),
    (301, "", ""),
    (302, "https://site.test/é x\r\nWARC-Type: revisit", "😀\r\n\r\nWARC/1.1\r\n\r\n"),
    (303, "https://site.test/long", generate_text(0, 50_000)),
    (None, "https://site.test/copy", f"<p>{generate_text(7)}</p>"),
    (None, "https://site.test/alone", "alone"),
    *[(304, "https://site.test/twice", "twice")] * 2,
    (304, "https://site.test/twice", "same id"),
]


def expected_records(min_revisit_bytes: int = 0):
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        matching_ids = [
            i
            for i, _, other in PAGES
            if (other or "") == (html or "") and i is not None
        ]
        is_revisit = len(payload) >= min_revisit_bytes and page_id != max(
            matching_ids, default=None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_fields = (
            ("revisit", max(matching_ids), None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), digest, *record_fields


def read_records(spark, folder: Path, predicate: str = "true"):
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    return to_multiset(read_archive(spark, str(folder), predicate).select(*columns))


def write(spark, folder: Path, **options) -> Path:
    extra_columns = [lit(0).alias(name) for name in CLASHING_NAMES]
    pages_df = spark.createDataFrame(PAGES, SCHEMA).select("*", *extra_columns)
    write_archive(pages_df, str(folder), CAPTURED_AT, frame_bytes=8_000, **options)
    return folder


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> Path:
    return write(spark, tmp_path_factory.mktemp("archive"))


def test_all_pages_round_trip_and_revisits_reference_their_response(spark, archive):
    assert read_records(spark, archive) == to_multiset(expected_records())
    records = read_archive(spark, str(archive)).collect()
    responses = {r.record_id: r for r in records if r.record_type == "response"}
    for revisit in (record for record in records if record.record_type == "revisit"):
        assert responses[revisit.refers_to_record].page_id == revisit.refers_to
    urls = {record.page_id: record.url for record in records}
    assert urls[300] == "about:blank" and urls[302].endswith(
        "%C3%A9%20x%0D%0AWARC-Type:%20revisit"
    )


def test_restore_pages_returns_original_html(spark, archive):
    restored_df = restore_pages(spark, str(archive))
    assert restored_df.columns == ["page_id", "url", "html"]
    assert to_multiset(restored_df.select("page_id", "html")) == to_multiset(
        (i, html or "") for i, _, html in PAGES
    )


def test_unknown_id_lookup_scans_no_index_rows(spark, archive):
    lookup_df = spark.read.parquet(f"{archive}/index").filter(
        "record_id = 'urn:uuid:8'"
    )
    assert not lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 0


def test_small_payloads_skip_deduplication_with_broadcast_join_disabled(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    write(spark, tmp_path, min_revisit_bytes=17)
    assert read_records(spark, tmp_path) == to_multiset(expected_records(17))


def test_reads_single_record_by_id(spark, archive):
    [entry] = pq.read_table(
        archive / "index", filters=[("page_id", "=", 42)]
    ).to_pylist()
    actual = read_records(spark, archive, f"record_id = '{entry['record_id']}'")
    assert actual == to_multiset(
        record for record in expected_records() if record[0] == 42
    )


def test_bundles_conform_to_warc_and_seekable_zstd_formats(archive):
    total_records = total_frames = 0
    for path in archive.glob("bundles/*.warc.zst"):
        content = path.read_bytes()
        num_frames, _, magic = struct.unpack("<IBI", content[-9:])
        seek_table_start = len(content) - 9 - 8 * num_frames - 8
        assert magic == 0x8F92EAB1
        assert struct.unpack_from("<II", content, seek_table_start) == (
            0x184D2A5E,
            8 * num_frames + 9,
        )
        frame_sizes = list(
            struct.iter_unpack("<II", content[seek_table_start + 8 : -9])
        )
        stream = io.BytesIO(content)
        frames = [
            zstandard.decompress(stream.read(compressed_size))
            for compressed_size, _ in frame_sizes
        ]
        assert [len(frame) for frame in frames] == [size for _, size in frame_sizes]
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(content, read_across_frames=True)
            .read()
        )
        assert decompressed == b"".join(frames) and stream.tell() == seek_table_start
        for remaining in frames:
            while remaining:
                header, _, remaining = remaining.partition(b"\r\n\r\n")
                length = int(re.search(rb"Content-Length: (\d+)", header)[1])
                assert (
                    header.startswith(b"WARC/1.1\r\n")
                    and b"2024-05-01T12:00:00Z" in header
                )
                assert remaining[length : length + 4] == b"\r\n\r\n"
                remaining = remaining[length + 4 :]
                total_records = total_records + 1
        total_frames += num_frames
    assert total_records == len(PAGES) and 20 < total_frames < total_records / 3


def test_rerun_writes_byte_identical_bundles(spark, archive, tmp_path):
    def read_bundles(folder: Path) -> dict[str, bytes]:
        return {path.name: path.read_bytes() for path in folder.glob("bundles/*")}

    assert read_bundles(write(spark, tmp_path)) == read_bundles(archive)


def test_detects_corrupted_frame(spark, archive, tmp_path):
    archive_copy = shutil.copytree(archive, tmp_path / "copy")
    bundle = min(archive_copy.glob("bundles/*.warc.zst"))
    content = bytearray(bundle.read_bytes())
    # Deliberately corrupted for the test.
    content[300] ^= 0xFF
    bundle.write_bytes(content)
    with pytest.raises(PythonException, match="ZstdError"):
        read_records(spark, archive_copy)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert (
        not read_records(spark, tmp_path)
        and restore_pages(spark, str(tmp_path)).isEmpty()
    )
