"""Per-block computations that depend on corpus-wide sums by key.

A computation is a generator that yields hashed keys with amounts and receives replies derived from their global
sums. Each step runs as one Spark job: amounts are shuffled into buckets by key and aggregated, and the responses are
materialized. The next step replays the generator against the stored responses. Keys are pre-aggregated within each
block, so hot keys do not skew bucket sizes, and no process ever holds all the keys.
"""

from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.packed_arrays import (
    iter_groups,
    decode_hash_cells,
    decode_varint_cells,
    decode_bitpacked_cells,
    encode_hash_cells,
    encode_varint_cells,
    encode_bitpacked_cells,
)
from quotemill.session import materialize, task_count

_ROUTING_FIELDS = {"block": pa.int64(), "bucket": pa.int64()}
_REQUEST_SCHEMA = pa.schema(
    _ROUTING_FIELDS
    | dict.fromkeys(["keys", "gaps", "amounts", "large_amounts"], pa.binary())
)
_RESPONSE_SCHEMA = pa.schema(_ROUTING_FIELDS | {"replies": pa.binary()})

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Request(NamedTuple):
    """64-bit hash keys, possibly with duplicates, and columns of non-negative integers to sum by key.

    Replays do not read ``amounts``, so pass a generator if they are expensive to compute.
    """

    keys: np.ndarray
    amounts: Iterable[np.ndarray]


class Response(NamedTuple):
    """Per-key ``replies``, each key's first position in the request (``firsts``), and the inverse ``index``."""

    replies: np.ndarray
    firsts: np.ndarray
    index: np.ndarray


type Steps[T] = Generator[Request, Response, T]

# Maps a key's sums and flag to one non-negative, preferably small, integer. Exactly one of the blocks that sent a
# positive first amount for a key is flagged, so the flags can be used to count distinct keys.
type Reply = Callable[[list[np.ndarray], np.ndarray], np.ndarray]


def map_blocks(
    blocks_df: DataFrame,
    computation: Callable[[dict], Generator],
    replies: Sequence[Reply],
    buckets: int,
    schema: str,
) -> DataFrame:
    """Run ``computation`` on each row and return its result batches as a DataFrame.

    The ``block`` column must be unique, and the computation must yield one request per function in ``replies``.
    """

    def replay_and_advance(
        batches: Iterator[pa.RecordBatch], completed_steps: int
    ) -> Iterator[pa.RecordBatch]:
        for (block,), block_batches in iter_groups(batches, ["block"]):
            rows = pa.Table.from_batches(block_batches)
            generator = computation(rows[:1].to_pylist()[0])
            try:
                request = next(generator)
                for step in range(completed_steps):
                    cells = rows["replies"].filter(pc.equal(rows["step"], step))
                    request = generator.send(
                        Response(
                            decode_varint_cells(cells), *factorize_hashes(request.keys)
                        )
                    )
            except StopIteration as stop:
                yield stop.value
            else:
                generator.close()
                yield partition_request(request, block, buckets)

    def run_step(
        rows: DataFrame, completed_steps: int, output_schema: object
    ) -> DataFrame:
        # Nulls sort first, so each block's input row precedes its responses.
        grouped_df = (
            _dealt(rows, "block", "step", "bucket") if completed_steps else rows
        )
        return grouped_df.mapInArrow(
            lambda batches: replay_and_advance(batches, completed_steps), output_schema
        )

    state_df = blocks_df
    for step, reply in enumerate(replies):
        requests_df = _dealt(
            run_step(state_df, step, from_arrow_schema(_REQUEST_SCHEMA)),
            "bucket",
            "block",
        )
        responses_df = _materialize(
            requests_df.mapInArrow(
                partial(_answer_requests, reply=reply),
                from_arrow_schema(_RESPONSE_SCHEMA),
            )
        )
        state_df = state_df.unionByName(
            responses_df.selectExpr("*", f"{step} AS step"), allowMissingColumns=True
        )
    return run_step(state_df, len(replies), schema)


def factorize_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence and inverse indices of ``keys``, as ``np.unique`` does.

    Sorting is several times faster than argsort, so each key's position is packed into its low bits.
    Distinct hashes rarely collide on the remaining bits, and a second sort corrects the order when they do.
    """
    position_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    order = keys & ~position_mask
    order |= np.arange(len(keys), dtype=np.uint64)
    order.sort()
    order = np.bitwise_and(order, position_mask, out=order).view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        permutation = np.argsort(sorted_keys, kind="stable")
        order = order[permutation]
        sorted_keys = sorted_keys[permutation]
    is_new = np.zeros(len(keys), bool)
    index = np.empty(len(keys), np.int32)
    is_new[1:] = sorted_keys[1:] != sorted_keys[:-1]
    index[order] = np.cumsum(is_new, dtype=np.int32)
    is_new[:1] = True
    return order.compress(is_new), index


def partition_request(request: Request, block: int, buckets: int) -> pa.RecordBatch:
    """Pre-aggregate a request into one row per non-empty bucket. Buckets are equal, ascending hash ranges."""
    first_indices, index = factorize_hashes(request.keys)
    keys = request.keys[first_indices]
    bucket_ids = ((keys >> 32) * buckets >> 32).view(np.int64)
    starts = np.flatnonzero(np.diff(bucket_ids, prepend=-1))
    offsets = np.append(starts, len(keys))
    sums = np.column_stack(_sum_by_key(request.amounts, index, len(keys)))
    cells = [*encode_hash_cells(keys, offsets), *encode_bitpacked_cells(sums, offsets)]
    return pa.record_batch(
        [np.full(len(starts), block), bucket_ids[starts], *cells], _REQUEST_SCHEMA
    )


def _answer_requests(
    batches: Iterator[pa.RecordBatch], reply: Reply
) -> Iterator[pa.RecordBatch]:
    for _, bucket_batches in iter_groups(batches, ["bucket"]):
        rows = pa.Table.from_batches(bucket_batches)
        keys, offsets = decode_hash_cells(rows["keys"], rows["gaps"])
        first_indices, index = factorize_hashes(keys)
        amounts = decode_bitpacked_cells(rows["amounts"], rows["large_amounts"]).T
        sums = [
            column[index] for column in _sum_by_key(amounts, index, len(first_indices))
        ]
        cells = encode_varint_cells(
            reply(sums, _flag_last_positive(amounts[0], index, len(first_indices))),
            offsets,
        )
        yield pa.record_batch(
            [rows["block"].to_numpy(), rows["bucket"].to_numpy(), cells],
            _RESPONSE_SCHEMA,
        )


def _sum_by_key(
    amounts: Iterable[np.ndarray], index: np.ndarray, keys: int
) -> list[np.ndarray]:
    sums = []
    for column in amounts:
        sums.append(np.zeros(keys, np.int64))
        np.add.at(sums[-1], index, column.astype(np.int64))
    return sums


def _flag_last_positive(
    amounts: np.ndarray, index: np.ndarray, keys: int
) -> np.ndarray:
    """Return a mask that flags the last entry with a positive amount for each key."""
    positive_indices = np.flatnonzero(amounts)
    last_indices = np.full(keys, -1)
    flags = np.zeros(len(index), bool)
    np.maximum.at(last_indices, index[positive_indices], positive_indices)
    flags[last_indices[last_indices >= 0]] = True
    return flags


def _dealt(rows: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    return rows.repartition(task_count(rows.sparkSession), key).sortWithinPartitions(
        key, *sort_cols
    )


def _materialize(rows: DataFrame) -> DataFrame:
    """Materialize a step with eager shuffle cleanup, so shuffle files do not accumulate across steps."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
