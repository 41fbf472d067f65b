"""Encode and decode WARC 1.1 records as gzip members, and find record boundaries from any byte offset."""

import gzip
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

from quotemill.errors import QuotemillError

# The gzip magic number followed by the compression method byte for deflate.
GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"

# Deflate can store at most this many payload bytes verbatim before it must insert another block header.
_MAX_STORED_BLOCK_BYTES = 65_535

_READ_BYTES = 2**13


class CorruptArchiveError(QuotemillError):
    """Raised when an archive has no complete WARC record at an offset where one is expected."""


class Record(NamedTuple):
    """A WARC record whose gzip member spans the byte range ``[offset, end)``. Header names are lowercased."""

    offset: int
    end: int
    headers: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block with any leading HTTP headers removed."""
        if self.headers.get("content-type", "").startswith("application/http"):
            return self.block.partition(_BLANK_LINE)[2]
        return self.block


def encode_record(headers: Mapping[str, object], block: bytes, level: int = 4) -> bytes:
    """Encode a WARC record as one gzip member, omitting headers whose value is None."""
    fields = [
        f"{name}: {value}" for name, value in headers.items() if value is not None
    ]
    header_text = "\r\n".join(["WARC/1.1", *fields, f"Content-Length: {len(block)}"])
    return gzip.compress(
        b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE]),
        level,
        mtime=0,
    )


def read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Return the record at ``offset``, or None if its gzip header, checksum, WARC header or length is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(wbits=31)
    content = bytearray()
    while not decompressor.eof:
        compressed = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(compressed)
        except zlib.error:
            return None
        if not compressed or not _VERSION_PREFIX.startswith(
            content[: len(_VERSION_PREFIX)]
        ):
            return None
    header_bytes, _, body = bytes(content).partition(_BLANK_LINE)
    lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = headers.get("content-length", "")
    if not content_length.isdecimal() or body[int(content_length) :] != _BLANK_LINE:
        return None
    return Record(
        offset,
        file.tell() - len(decompressor.unused_data),
        headers,
        body[: int(content_length)],
    )


def read_records_in_range(
    file: BinaryIO, file_size: int, start: int, stop: int
) -> Iterator[Record]:
    """Yield the records that start in the byte range ``[start, stop)``. The last may extend well past ``stop``.

    The reader also checks that the following record is at a boundary the next range will accept. Corruption
    therefore raises an error in at least one range instead of silently dropping records.
    """
    boundaries = (
        pos
        for pos in _find_magic_offsets(file, start, stop)
        if _is_record_boundary(file, file_size, pos)
    )
    offset = next(boundaries, None) if start else 0
    if offset is None:
        return
    while offset < stop and (record := read_record_at(file, offset)):
        yield record
        offset = record.end
    if not _is_record_boundary(file, file_size, offset):
        raise CorruptArchiveError(
            f"the chain of records breaks at or soon after byte {offset}"
        )


def _find_magic_offsets(file: BinaryIO, start: int, stop: int) -> Iterator[int]:
    for chunk_start in range(start, stop, _READ_BYTES):
        file.seek(chunk_start)
        chunk = file.read(min(_READ_BYTES, stop - chunk_start) + len(GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(GZIP_MAGIC, chunk)
        )


def _is_record_boundary(file: BinaryIO, file_size: int, offset: int) -> bool:
    """Return whether consecutive valid records from ``offset`` reach EOF or span more than a deflate stored block.

    A nested archive can appear verbatim inside a gzip member, so a single valid record may be a false positive.
    """
    min_end = min(file_size, offset + _MAX_STORED_BLOCK_BYTES + 1)
    while offset < min_end and (record := read_record_at(file, offset)):
        offset = record.end
    return offset >= min_end
