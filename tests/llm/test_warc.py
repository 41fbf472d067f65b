"""Tests for reading and writing WARC files. All pages and corrupt archives are synthetic."""

import base64
import datetime
import gzip
import hashlib
import io
import random

import pytest

from quotemill.llm.warc import index_pages, list_archives, read_archives, write_archives
from quotemill.llm.warc_format import (
    GZIP_MAGIC,
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.llm.made_up import sort_rows, generate_text

PAGE_SCHEMA = "page_id bigint, url string, html string"
FIXED_TIMESTAMP = datetime.datetime(2024, 5, 1, 12, tzinfo=datetime.UTC)


def read_in_ranges(archive, step):
    ranges = [
        (start, min(start + step, len(archive)))
        for start in range(0, len(archive), step)
    ]
    file = io.BytesIO(archive)
    return [
        record.block
        for bounds in ranges
        for record in read_records_in_range(file, len(archive), *bounds)
    ]


@pytest.mark.parametrize("step", [1, 2, 61, 1000])
def test_each_record_is_read_exactly_once_across_ranges(step):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        b"\r\n\r\nWARC/1.1\r\n",
        gzip.compress(b"not a record"),
        b"last",
    ]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert read_in_ranges(archive, step) == blocks


@pytest.mark.parametrize("inner_records", [1, 3, 150])
def test_archive_nested_in_payload_is_not_parsed_as_records(inner_records):
    rng = random.Random(0)
    inner = b"".join(
        encode_record({"WARC-Type": "resource"}, rng.randbytes(1000))
        for _ in range(inner_records)
    )
    blocks = [b"first", inner, b"between", inner]
    archive = b"".join(
        encode_record({"WARC-Type": "resource"}, block, level=0) for block in blocks
    )
    assert (
        inner[:900] in archive and read_in_ranges(archive, len(archive) // 17) == blocks
    )


@pytest.mark.parametrize("step", [5000, 100_000, 10**6])
def test_reading_corrupt_archive_raises(step):
    rng = random.Random(0)
    archive = b"".join(encode_record({}, rng.randbytes(3000)) for _ in range(80))
    for corrupt_archive in (
        archive[:-1],
        archive[1:],
        archive[:101_000] + b"oops" + archive[101_004:],
    ):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(corrupt_archive, step)


def test_pages_round_trip_with_deduplicated_payloads(spark, table, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", "<p>common é</p>" if n % 3 else generate_text(n))
        for n in range(60)
    ]
    rows += [
        (70, None, None),
        (71, "", ""),
        (72, "http://example.com/a b\r\nPage-ID: 1", generate_text(1, 100_000)),
    ]
    rows += [(None, None, "<p>common é</p>"), rows[0], rows[2]]
    warc_dir = tmp_path / "with space"
    files = write_archives(table(rows, PAGE_SCHEMA), warc_dir, FIXED_TIMESTAMP)

    def expected_row(page_id, html):
        min_id = min(
            row_id
            for row_id, _, row_html in rows
            if (row_html or "") == html and row_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            *(("response", None) if page_id == min_id else ("revisit", min_id)),
        )

    for listing in (files, list_archives(spark, warc_dir)):
        records = read_archives(listing, split_bytes=2000)
        assert sort_rows(index_pages(records).collect()) == sort_rows(
            expected_row(r[0], r[2] or "") for r in rows
        )
    assert {bytes(row.payload) for row in records.collect()} == {
        (html or "").encode() for _, _, html in rows
    }
    assert sum(
        gzip.decompress(file.read_bytes()).count(b"WARC/1.1\r\n")
        for file in warc_dir.iterdir()
    ) == len(rows)
    with pytest.raises(FileExistsError):
        write_archives(table(rows, PAGE_SCHEMA), warc_dir, FIXED_TIMESTAMP)


def test_empty_input_produces_empty_index(table, tmp_path):
    assert index_pages(
        read_archives(write_archives(table([], PAGE_SCHEMA), tmp_path, FIXED_TIMESTAMP))
    ).isEmpty()
