"""Order-preserving coalescing of consecutive partitions."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def coalesce_ordered(
    df: DataFrame, num_partitions: int, merge_factor: int
) -> DataFrame:
    """Concatenate every ``merge_factor`` consecutive partitions of ``df``, producing ``num_partitions`` partitions.

    ``coalesce`` does not guarantee order, and re-sorting the rows would take ten times their stored size. Instead, rows
    are shuffled as compressed, numbered Arrow batches, and only the batches are sorted.
    """
    if merge_factor == 1:
        return df

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write_batch(batch)
            yield pa.record_batch({"chunk": [sink.getvalue().to_pybytes()]})

    def decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in batch["chunk"]:
                yield from pa.ipc.open_stream(
                    chunk.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
                )

    shuffle_keys = {
        "part": F.expr(f"int(spark_partition_id() div {merge_factor})"),
        "nth": F.monotonically_increasing_id(),
    }
    chunks = df.mapInArrow(compress, "chunk binary").withColumns(shuffle_keys)
    return (
        chunks.repartitionById(num_partitions, "part")
        .sortWithinPartitions("nth")
        .mapInArrow(decompress, df.schema)
    )
