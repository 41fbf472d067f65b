"""Utilities for batching text sent to Python workers and counting words."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Matches the same words as ``bytes.split()`` on UTF-8 text.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PARQUET_BATCH_SIZE_CONF = "spark.sql.parquet.columnarReaderBatchSize"


def limit_text_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap, and a default batch can contain 10,000 documents.
    """
    if not spark.conf.get(_ARROW_BATCH_BYTES_CONF, None):
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def limit_scan_batches(spark: SparkSession) -> None:
    """Limit Parquet reader batches to 256 rows, unless the session already sets a limit.

    With the default of 4,096 documents per batch, each task allocates tens of megabytes of on-heap arrays.
    """
    if not spark.conf.get(_PARQUET_BATCH_SIZE_CONF, None):
        spark.conf.set(_PARQUET_BATCH_SIZE_CONF, "256")


def encode_utf8(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def values(column: pa.Array) -> Iterator:
    """Lazily convert an Arrow array to Python values to avoid holding two copies of a batch in memory."""
    return (value.as_py() for value in column)


def batched[T](
    items: Iterable[T], size_fn: Callable[[T], int], target_size: int
) -> Iterator[list[T]]:
    """Yield consecutive batches, ending each once its total size reaches ``target_size``. Items are never split."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def word_count(text: Column | str) -> Column:
    @F.arrow_udf("bigint")
    def count_words(texts: pa.Array) -> pa.Array:
        return pa.array(
            [len(text_bytes.split()) for text_bytes in values(texts)], pa.int64()
        )

    return count_words(encode_utf8(text))
