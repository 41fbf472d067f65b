"""Approximate nearest neighbours per ticker, using random-hyperplane locality-sensitive hashing (Charikar, 2002).

Similar return vectors tend to fall on the same side of a random hyperplane. Several planes define a bucket,
and only tickers that share a bucket are compared. The number of planes grows with the number of tickers, so
buckets stay small and the cost grows much more slowly than the number of pairs. Candidates are prefiltered on
their signatures (one bit per plane), so a vector is shuffled only to the tiles in which it has a candidate.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.models.series import as_matrix, calendar_of
from quotemill.models.tiles import (
    block_size,
    in_tiles,
    score_tiles,
    shared_calendar,
    strips,
)
from quotemill.session import materialize, task_count

_MIN_SIGNATURE_BITS = 1024


class HashingPlan(NamedTuple):
    """LSH parameters: ``tries`` hash tables, each keyed on a separate ``planes``-bit slice of the signature.

    ``bits`` is the signature length, and ``max_differing`` is the maximum Hamming distance for a candidate pair.
    """

    planes: int
    tries: int
    bits: int
    max_differing: int

    def buckets(self, signature_bits: np.ndarray) -> np.ndarray:
        """Return bucket ids, with one row per ticker and one column per hash table."""
        table_bits = signature_bits[:, : self.tries * self.planes].reshape(
            -1, self.tries, self.planes
        )
        return table_bits @ (1 << np.arange(self.planes)) + (
            np.arange(self.tries) << self.planes
        )


def build_hashing_plan(
    n_tickers: int, bucket_size: int, threshold: float, miss_rate: float
) -> HashingPlan:
    """Choose LSH parameters that miss a pair at ``threshold`` with a probability of at most ``miss_rate``.

    The false-negative budget is split evenly between bucketing and signature filtering.
    """
    planes = max(1, math.ceil(math.log2(max(n_tickers, 1) / bucket_size)))
    p_differ = math.acos(threshold) / math.pi
    p_collision = (1 - p_differ) ** planes
    n_tables = (
        math.ceil(math.log(miss_rate / 2) / math.log1p(-p_collision))
        if p_collision < 1
        else 1
    )
    bits = max(_MIN_SIGNATURE_BITS, 8 * math.ceil(planes * n_tables / 8))
    # Hoeffding's inequality bounds how far the Hamming distance can exceed its expected value.
    return HashingPlan(
        planes,
        n_tables,
        bits,
        math.ceil(bits * p_differ + math.sqrt(-bits * math.log(miss_rate / 2) / 2)),
    )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch],
    calendar: np.ndarray,
    plan: HashingPlan,
    seed: int,
):
    normals = np.random.default_rng(seed).standard_normal((len(calendar), plan.bits))
    for batch in batches:
        for rows in strips(batch.num_rows):
            bits = as_matrix(batch[rows], "value", calendar) @ normals > 0
            signatures = list(map(bytes, np.packbits(bits, axis=1)))
            buckets = list(plan.buckets(bits))
            yield pa.record_batch(
                {
                    "ticker": batch["ticker"][rows],
                    "signature": signatures,
                    "buckets": buckets,
                }
            )


def _filter_candidates(
    left: pa.Table, right: pa.Table, plan: HashingPlan
) -> Iterator[pa.Table]:
    """Yield the rows of a tile that belong to a candidate pair.

    A pair qualifies if it is within the maximum Hamming distance and did not collide in an earlier hash table.
    """
    signature_bits = [
        np.unpackbits(
            np.frombuffer(b"".join(side["signature"].to_pylist()), np.uint8)
        ).reshape(-1, plan.bits)
        for side in (left, right)
    ]
    x, y = (2 * bits.astype(np.float32) - 1 for bits in signature_bits)
    earlier_x, earlier_y = (
        plan.buckets(bits).T[: left["bucket"][0].as_py() >> plan.planes]
        for bits in signature_bits
    )
    mask_x = np.zeros(left.num_rows, bool)
    mask_y = mask_x if left is right else np.zeros(right.num_rows, bool)
    for rows in strips(left.num_rows):
        is_close = x[rows] @ y.T >= plan.bits - 2 * plan.max_differing
        i, j = (
            np.argwhere(
                np.triu(is_close, rows.start + 1) if left is right else is_close
            )
            + (rows.start, 0)
        ).T
        for buckets_x, buckets_y in zip(earlier_x, earlier_y):
            is_new_pair = buckets_x[i] != buckets_y[j]
            i, j = i[is_new_pair], j[is_new_pair]
        mask_x[i] = mask_y[j] = True
    yield left.filter(mask_x)
    if left is not right:
        yield right.filter(mask_y)


def _top_k_per_row(
    similarity: np.ndarray, threshold: float, peers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's top ``peers`` values at or above ``threshold``; ties go to the lower column."""
    rows, columns = np.nonzero(similarity >= threshold)
    order = np.lexsort((columns, -similarity[rows, columns], rows))
    rows, columns = rows[order], columns[order]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < peers
    return rows[is_top_k], columns[is_top_k]


def _find_similar_in_tile(
    left: pa.Table, right: pa.Table, threshold: float, peers: int
) -> Iterator[pa.Table]:
    def select_top_peers(tickers, candidates, similarity):
        i, j = _top_k_per_row(similarity, threshold, peers)
        return pa.table(
            {
                "ticker": tickers.take(i),
                "peer": candidates.take(j),
                "similarity": similarity[i, j],
            }
        )

    calendar = shared_calendar(left, right)
    x = as_matrix(left, "value", calendar)
    y = x if left is right else as_matrix(right, "value", calendar)
    for rows in strips(left.num_rows):
        similarity = x[rows] @ y.T
        if left is right:
            np.fill_diagonal(similarity[:, rows], -np.inf)
        else:
            yield select_top_peers(right["ticker"], left["ticker"][rows], similarity.T)
        yield select_top_peers(left["ticker"][rows], right["ticker"], similarity)


def assign_candidate_tiles(
    vectors: DataFrame, plan: HashingPlan, seed: int = 0
) -> DataFrame:
    """Return one row for each ticker and tile in which that ticker belongs to a candidate pair."""
    calendar = calendar_of(vectors)
    hash_vectors = partial(_compute_signatures, calendar=calendar, plan=plan, seed=seed)
    signatures = materialize(
        vectors.mapInArrow(
            hash_vectors, "ticker string, signature binary, buckets array<bigint>"
        )
    )
    members = signatures.select(
        "ticker", "signature", F.explode("buckets").alias("bucket")
    )
    rows_per_block = block_size(max(len(calendar), plan.bits))
    buckets = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / rows_per_block).alias("blocks")
    )
    tiled = in_tiles(members.join(buckets, "bucket"))
    candidates = score_tiles(
        tiled,
        partial(_filter_candidates, plan=plan),
        tiled.schema,
        task_count(vectors.sparkSession),
    )
    return candidates.drop("signature")


def find_similar_tickers(
    vectors: DataFrame,
    peers: int = 5,
    threshold: float = 0.7,
    miss_rate: float = 0.005,
    bucket_size: int = 2500,
    seed: int = 0,
) -> DataFrame:
    """Find up to ``peers`` nearest neighbours per ticker in :func:`~quotemill.models.series.unit_vectors`.

    Reported similarities are exact. A pair at ``threshold`` is missed with a probability of at most ``miss_rate``,
    and more similar pairs are missed less often.
    """
    vectors = materialize(vectors)
    plan = build_hashing_plan(vectors.count(), bucket_size, threshold, miss_rate)
    candidates = score_tiles(
        assign_candidate_tiles(vectors, plan, seed).join(vectors, "ticker"),
        partial(_find_similar_in_tile, threshold=threshold, peers=peers),
        "ticker string, peer string, similarity double",
        task_count(vectors.sparkSession),
    )
    rank_window = Window.partitionBy("ticker").orderBy(F.desc("similarity"), "peer")
    return (
        candidates.groupBy("ticker", "peer")
        .agg(F.max("similarity").alias("similarity"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= peers)
        .drop("place")
    )
