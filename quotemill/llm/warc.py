"""WARC archives: a writer that deduplicates payloads, and a reader that splits files by byte range.

Tasks open files through PyArrow, so a folder may be on any filesystem that both PyArrow and Spark can access.
"""

import base64
import datetime
import hashlib
import io
import itertools
import string
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.skew import salted_left_join
from quotemill.llm.text import batched, limit_text_batches, encode_utf8, values
from quotemill.llm.warc_format import (
    CorruptArchiveError,
    Record,
    encode_record,
    read_records_in_range,
)
from quotemill.session import materialize, task_count
from quotemill.sources.files import Folder, Location

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)

_BUFFER_BYTES = 2**20
_BATCH_BYTES = 2**23


def write_archives(
    pages: DataFrame, folder: Folder, captured_at: datetime.datetime
) -> DataFrame:
    """Write a WARC record for each row of ``(page_id, url, html)``, and return the files as ``(path, length)``.

    Pages are deduplicated by payload: the one with the smallest id becomes a ``response``, and the others become
    ``revisit`` records that refer to it and contain only the HTTP headers. The page id is stored in the ``Page-ID``
    header. The folder must be empty. Each task writes one temporary file and renames it on completion, so task
    retries do not create duplicates.

    A null html becomes an empty payload, a null url becomes ``about:blank``, and characters not allowed in a URI
    are percent-encoded. Null ids sort last. Rows that are identical in all three columns produce duplicate
    records. Other columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target} is not empty")
    uri = str(target)
    date = captured_at.astimezone(datetime.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    limit_text_batches(pages.sparkSession)
    page = F.struct(F.isnull("page_id").alias("no_id"), "page_id", "url").alias("page")
    hashed = pages.select(page, encode_utf8("html").alias("payload")).withColumn(
        "sha1", F.unhex(F.sha1("payload"))
    )
    captures = materialize(hashed.drop("payload"))
    originals = captures.groupBy("sha1").agg(F.min("page").alias("original"))
    revisits = (
        salted_left_join(captures, originals, "sha1", spread_by="page")
        .where("page != original")
        .distinct()
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _encode_page_record(*row, date)
            for batch in batches
            for row in zip(*map(values, batch.columns))
        )
        if first_member := next(members, None):
            filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
            length = _write_file(
                uri, filename, itertools.chain([first_member], members)
            )
            yield pa.record_batch({"path": [f"{uri}/{filename}"], "length": [length]})

    records = hashed.join(revisits, ["page", "sha1"], "left").select(
        "page", "original", "sha1", "payload"
    )
    return materialize(
        records.mapInArrow(write_partition, "path string, length bigint")
    )


def list_archives(spark: SparkSession, folder: Folder) -> DataFrame:
    """Recursively list the ``*.warc.gz`` files in a folder as ``(path, length)``."""
    files = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return files.select("path", "length")


def read_archives(files: DataFrame, split_bytes: int = 2**26) -> DataFrame:
    """Read files given as ``(path, length)`` into ``(path, offset, headers, payload, payload_digest)`` records.

    Each file is divided into splits of ``split_bytes``. A task scans its split for the gzip magic number, validates
    the candidates by decoding them, and reads the records that start within the split, so each is read exactly once
    without an index. Header names are lowercased. The digest is the base32 SHA-1 of the payload as it was read. A
    corrupt or truncated file fails the read; an empty file yields no records.
    """

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for split in (split for batch in batches for split in batch.to_pylist()):
            filesystem, path = _resolve_hadoop_path(split["path"])
            stop = min(split["start"] + split_bytes, split["length"])
            with io.BufferedReader(
                filesystem.open_input_file(path), _BUFFER_BYTES
            ) as file:
                try:
                    for record in read_records_in_range(
                        file, split["length"], split["start"], stop
                    ):
                        yield _row(split["path"], record)
                except CorruptArchiveError as error:
                    error.add_note(f"in {split['path']}")
                    raise

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(
            iter_rows(batches), lambda row: len(row["payload"]) + 1024, _BATCH_BYTES
        ):
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)

    start_expr = f"explode(sequence(0L, length - 1, {split_bytes}L)) AS start"
    splits = files.where("length > 0").selectExpr("path", "length", start_expr)
    return splits.repartition(task_count(files.sparkSession)).mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def index_pages(records: DataFrame) -> DataFrame:
    """Return ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for responses and revisits.

    A revisit takes its payload size and digest from the referenced response, whose page id goes in ``refers_to``.
    All three are null if that response is missing from the input.
    """
    entries = materialize(
        records.selectExpr(
            "bigint(headers['page-id']) AS page_id",
            "headers['warc-type'] AS record_type",
            "headers[if(headers['warc-type'] = 'revisit', 'warc-refers-to', 'warc-record-id')] AS holder",
            "bigint(length(payload)) AS payload_bytes",
            "payload_digest",
        )
    )
    responses = entries.where("record_type = 'response'")
    lookup = responses.selectExpr(
        "holder", "payload_bytes", "payload_digest", "page_id AS refers_to"
    ).distinct()
    revisits = entries.where("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = salted_left_join(revisits, lookup, "holder", spread_by="page_id")
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _encode_page_record(
    page: dict, original: dict | None, sha1: bytes, payload: bytes, date: str
) -> bytes:
    def build_record_id(capture: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr((capture['page_id'], capture['url'], date, sha1))).urn}>"

    def build_target_uri(capture: dict) -> str:
        return quote(capture["url"] or "about:blank", safe=string.punctuation)

    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": build_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": build_target_uri(page),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(sha1).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if not original:
        return encode_record(headers, http_headers + payload)
    headers |= {
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": build_record_id(original),
        "WARC-Refers-To-Target-URI": build_target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return encode_record(headers, http_headers)


def _row(path: str, record: Record) -> dict:
    payload = record.payload
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return dict(
        zip(
            _RECORD_SCHEMA.names,
            (path, record.offset, list(record.headers.items()), payload, digest),
        )
    )


def _write_file(folder: str, filename: str, members: Iterator[bytes]) -> int:
    filesystem, path = _resolve_hadoop_path(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as file:
        bytes_written = sum(map(file.write, members))
    filesystem.move(temp_path, f"{path}/{filename}")
    return bytes_written


def _resolve_hadoop_path(hadoop_path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Return the PyArrow filesystem and path for a Hadoop path, which is unescaped and uses ``s3a`` for S3."""
    scheme, _, rest = hadoop_path.partition(":")
    return pyarrow.fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
