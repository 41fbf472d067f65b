"""Near-duplicate detection for embeddings, using LSH on binary codes and exact cosine verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.binary_codes import Quantizer
from quotemill.llm.graph import find_local_roots, with_component_min
from quotemill.llm.skew import salted_left_join
from quotemill.session import materialize, task_count

_FINGERPRINT_TYPE = "struct<forward: bigint, backward: bigint>"
_CODE_COLUMNS = ("dimension", "code", "factor", "probe", "step")
_CODE_SCHEMA = "keys array<bigint>, dimension int, code binary, factor float, probe binary, step float"
_TILE_KEY = ("bucket", "band", "low", "high")

# Broadcast up to this many oversized buckets (16 bytes each). Above that, use a shuffle join.
_MAX_BROADCAST_BUCKETS = 2_000_000

# Small tiles are decoded together, about this many rows at a time.
_BATCH_ROWS = 1024


def find_near_duplicate_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    miss_rate: float = 1e-6,
    code_bits: int = 256,
    tile_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept)`` for every row of ``(vec_id, embedding, label)``.

    Vectors with the same label are linked if their double-precision cosine similarity is at least ``threshold``.
    There are no false positives, and a pair at the threshold is missed with probability about ``miss_rate``, at any
    table size. ``component_id`` is the minimum id in the connected component, and ``kept`` flags that vector.

    1. Encode each vector as a binary code with a correction factor, and deduplicate identical vectors.
    2. Bucket the codes by label and LSH band. Split oversized buckets into tiles.
    3. Prune pairs whose estimated similarity is below the threshold by more than their confidence margin.
    4. Rescan ``vectors_df`` to fetch only the vectors in candidate pairs. Each tile verifies its pairs exactly and
       emits a count and one edge per vector, so the pairs within a large group are never shuffled.

    A vector is never linked if its label is null, or if it is null, empty, zero or has a null or non-finite
    element. Vectors of different dimensions are never linked. Duplicate rows link to each other, and null ids sort
    last. Other columns are ignored.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    max_label_count = (
        vectors_df.filter("label IS NOT NULL")
        .groupBy("label")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 0
    )
    # Split the miss rate evenly between the LSH bands and the confidence margins.
    bands = choose_bands(max_label_count, threshold, miss_rate / 2, code_bits)
    search = _Search(threshold, miss_rate / 2, code_bits, seed, bands)

    scope = F.xxhash64("label", F.size("embedding")).alias("scope")
    fingerprinted_df = vectors_df.select(
        "vec_id", "embedding", _vector_fingerprint().alias("identity"), scope
    )
    valid_df = fingerprinted_df.filter("identity IS NOT NULL")
    encoded_df = valid_df.mapInArrow(
        search.encode, f"{valid_df.drop('embedding').schema.toDDL()}, {_CODE_SCHEMA}"
    )
    distinct_df = materialize(
        encoded_df.groupBy("identity")
        .agg(
            *[F.first(name).alias(name) for name in ("scope", "keys", *_CODE_COLUMNS)],
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    tile_components_df = materialize(
        _find_tile_components(distinct_df, valid_df, search, tile_size)
    )

    link_counts_df = tile_components_df.groupBy("node").agg(
        F.sum("links").alias("links")
    )
    nodes_df = distinct_df.select("node", "identity", "first_id", "copies")
    components_df = with_component_min(
        nodes_df,
        tile_components_df.filter("node != root").select("node", "root"),
        "node",
        "first_id",
    )
    members_df = materialize(fingerprinted_df.select("vec_id", "identity"))
    return (
        salted_left_join(
            members_df,
            components_df.join(link_counts_df, "node", "left"),
            "identity",
            spread_by="vec_id",
        )
        .selectExpr(
            "vec_id",
            "ifnull(copies - 1 + ifnull(links, 0), 0) AS n_links",
            "ifnull(smallest, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def choose_bands(
    n_vectors: int, threshold: float, miss_rate: float, code_bits: int
) -> np.ndarray:
    """Return the bit indices of each LSH band, one row per band, for a label with ``n_vectors`` vectors.

    Bands are wide enough to leave about a hundred unrelated vectors per bucket. Enough bands are used that a pair
    at the threshold fails to collide in any of them with probability at most ``miss_rate``.
    """
    band_width = max(1, math.ceil(math.log2(max(n_vectors, 1) / 128)))
    flip_prob = math.acos(threshold) / math.pi
    distances = np.arange(code_bits + 1)
    log_binomials = np.array(
        [math.log(math.comb(code_bits, distance)) for distance in distances]
    )
    distance_probs = np.exp(
        log_binomials
        + distances * math.log(flip_prob)
        + (code_bits - distances) * math.log1p(-flip_prob)
    )
    band_miss_probs = 1 - (1 - distances / code_bits) ** band_width
    for n_bands in range(1, 10_000):
        if distance_probs @ band_miss_probs**n_bands <= miss_rate:
            return np.random.default_rng(band_width).integers(
                code_bits, size=(n_bands, band_width)
            )
    raise ValueError(
        "the threshold is too low, or the code too short, for this miss rate"
    )


def _vector_fingerprint() -> Column:
    """Return a 128-bit fingerprint of the label and embedding, or null if either is invalid."""
    max_abs = F.greatest(F.array_max("embedding"), -F.array_min("embedding"))
    # array_contains returns null, not false, if the value is absent and the array has a null element.
    no_nan_or_null = ~F.array_contains("embedding", F.lit(math.nan).cast("float"))
    is_valid = (
        F.col("label").isNotNull()
        & no_nan_or_null
        & (max_abs > 0)
        & (max_abs < math.inf)
    )
    forward = F.xxhash64("label", "embedding")
    backward = F.xxhash64(F.reverse("embedding"), "label")
    return F.when(
        is_valid, F.struct(forward.alias("forward"), backward.alias("backward"))
    ).cast(_FINGERPRINT_TYPE)


def _find_tile_components(
    distinct_df: DataFrame, vectors_df: DataFrame, search: "_Search", tile_size: int
) -> DataFrame:
    """Return one ``(node, links, root)`` row for each tile in which a node has links."""
    banded_df = distinct_df.select(
        "*", F.posexplode("keys").alias("band", "key")
    ).select(
        F.xxhash64("scope", "band", "key").alias("bucket"),
        "band",
        "node",
        "scope",
        *_CODE_COLUMNS,
    )
    oversized_df = (
        banded_df.groupBy("bucket")
        .agg(F.ceil(F.count("*") / tile_size).alias("blocks"))
        .filter("blocks > 1")
    )
    # Each oversized bucket has more than tile_size rows, which bounds the number of such buckets.
    if distinct_df.count() * len(search.bands) <= _MAX_BROADCAST_BUCKETS * tile_size:
        oversized_df = F.broadcast(oversized_df)
    tiled_df = (
        banded_df.join(oversized_df, "bucket", "left")
        .fillna(1, "blocks")
        .selectExpr(
            "*",
            "pmod(xxhash64(node), blocks) AS block",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .select(*_TILE_KEY, "block", "node", "scope", *_CODE_COLUMNS)
    )
    candidates_df = materialize(
        _repartition_by_tile(tiled_df).mapInArrow(search.suspects, tiled_df.schema)
    )
    # Materialize the candidate keys so Spark knows their size and, if it is small, filters the scan with a broadcast.
    candidate_keys_df = materialize(
        distinct_df.join(candidates_df, "node", "left_semi").select(
            "identity", "node", "copies"
        )
    )
    embeddings_df = vectors_df.groupBy("identity").agg(
        F.first("embedding").alias("embedding")
    )
    candidate_vectors_df = (
        embeddings_df.join(candidate_keys_df, "identity", "left_semi")
        .join(candidate_keys_df, "identity")
        .drop("identity")
    )
    return _repartition_by_tile(
        candidates_df.join(candidate_vectors_df, "node")
    ).mapInArrow(search.links, "node bigint, links bigint, root bigint")


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition(task_count(df.sparkSession), *_TILE_KEY).sortWithinPartitions(
        *_TILE_KEY, "node"
    )


def _tile_starts(batch: pa.RecordBatch) -> np.ndarray:
    """Return the start offset of every tile except the first."""
    return (
        np.flatnonzero(
            np.any([np.diff(batch[name].to_numpy()) for name in _TILE_KEY], axis=0)
        )
        + 1
    )


def _split_by_dimension(
    batch: pa.RecordBatch, dimensions: pa.Array
) -> Iterator[pa.RecordBatch]:
    return (
        batch.filter(pc.equal(dimensions, dimension))
        for dimension in pc.unique(dimensions)
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by tile into small batches of one embedding dimension, without splitting any tile."""
    pending = None
    for batch in batches:
        for offset in range(0, len(batch), _BATCH_ROWS):
            rows = batch.slice(offset, _BATCH_ROWS)
            rows = rows if pending is None else pa.concat_batches([pending, rows])
            end = _tile_starts(rows).max(initial=0)
            complete, pending = rows[:end], rows[end:]
            yield from _split_by_dimension(complete, complete["dimension"])
    if pending is not None:
        yield from _split_by_dimension(pending, pending["dimension"])


@dataclass
class _Search:
    """Parameters and executor-side operations for one similarity search."""

    threshold: float
    miss_rate: float
    code_bits: int
    seed: int
    bands: np.ndarray
    quantizers: dict[int, Quantizer] = field(default_factory=dict)

    def quantizer(self, dimension: int) -> Quantizer:
        if dimension not in self.quantizers:
            self.quantizers[dimension] = Quantizer(dimension, self.code_bits, self.seed)
        return self.quantizers[dimension]

    def band_keys(self, bits: np.ndarray) -> np.ndarray:
        return bits[:, self.bands] @ (1 << np.arange(self.bands.shape[1]))

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _split_by_dimension(
                batch, pc.list_value_length(batch["embedding"])
            ):
                unit_vectors = _normalize_embeddings(rows["embedding"])
                quantizer = self.quantizer(dimension := unit_vectors.shape[1])
                bits, factors = quantizer.encode(unit_vectors)
                probes, steps = quantizer.round_probes(
                    unit_vectors, np.random.default_rng(self.seed).random(dimension)
                )
                yield pa.record_batch(
                    {
                        **{
                            name: rows[name] for name in ("vec_id", "identity", "scope")
                        },
                        "keys": list(self.band_keys(bits)),
                        "dimension": np.full(len(rows), dimension, np.int32),
                        "code": list(map(bytes, np.packbits(bits, axis=1))),
                        "factor": factors.astype(np.float32),
                        "probe": list(map(bytes, probes)),
                        "step": steps.astype(np.float32),
                    }
                )

    def open_pairs(
        self, tiles: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile's candidate pairs after pruning by code, skipping tiles with none.

        Each pair is assigned to the first band in which its codes collide and, within it, to its two blocks' tile.
        """
        band, low, high, block = (
            tiles[name].to_numpy() for name in ("band", "low", "high", "block")
        )
        scope, factors, steps = (
            tiles[name].to_numpy() for name in ("scope", "factor", "step")
        )
        codes = _binary_to_matrix(tiles["code"])
        quantizer = self.quantizer(tiles["dimension"][0].as_py())
        decoded = quantizer.decode(codes, factors)
        probes = quantizer.decode_probes(_binary_to_matrix(tiles["probe"]), steps)
        keys = self.band_keys(np.unpackbits(codes, axis=1))
        for tile in np.split(np.arange(len(tiles)), _tile_starts(tiles)):
            start = tile[0]
            rows = tile[block[tile] == low[start]]
            columns = tile[block[tile] == high[start]]
            upper_bounds = decoded[rows] @ probes[columns].T
            upper_bounds += quantizer.margins(
                factors[rows], steps[columns], self.threshold, self.miss_rate
            )
            row, column = np.nonzero(upper_bounds >= self.threshold)
            left, right = rows[row], columns[column]
            is_valid_pair = (scope[left] == scope[right]) & (
                (left < right) | (low[start] != high[start])
            )
            left = left[is_valid_pair]
            right = right[is_valid_pair]
            for earlier_band in range(band[start]):
                if not len(left):
                    break
                keys_differ = keys[left, earlier_band] != keys[right, earlier_band]
                left = left[keys_differ]
                right = right[keys_differ]
            if len(left):
                yield left, right

    def suspects(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the rows of each tile that appear in at least one candidate pair."""
        for tiles in _rebatch_by_tile(batches):
            is_candidate = np.zeros(len(tiles), bool)
            for left, right in self.open_pairs(tiles):
                is_candidate[left] = is_candidate[right] = True
            if is_candidate.any():
                yield tiles.filter(is_candidate)

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify each tile's candidate pairs by exact cosine similarity, and yield link counts and local roots."""
        for tiles in _rebatch_by_tile(batches):
            unit_vectors = _normalize_embeddings(tiles["embedding"])
            copies = tiles["copies"].to_numpy()
            nodes = tiles["node"]
            link_counts = np.zeros(len(tiles), np.int64)
            roots = np.arange(len(tiles))
            for left, right in self.open_pairs(tiles):
                (rows, row), (columns, column) = (
                    np.unique(side, return_inverse=True) for side in (left, right)
                )
                is_match = (unit_vectors[rows] @ unit_vectors[columns].T)[
                    row, column
                ] >= self.threshold
                left, right = left[is_match], right[is_match]
                np.add.at(link_counts, left, copies[right])
                np.add.at(link_counts, right, copies[left])
                roots = np.minimum(roots, find_local_roots(len(tiles), left, right))
            yield pa.record_batch(
                {"node": nodes, "links": link_counts, "root": nodes.take(roots)}
            ).filter(link_counts > 0)


def _normalize_embeddings(embeddings: pa.Array) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling them first to avoid overflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .astype(np.float64)
        .reshape(len(embeddings), -1)
    )
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _binary_to_matrix(column: pa.Array) -> np.ndarray:
    """Convert equal-length binary values to a uint8 matrix with one row per value."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(column)], column), pa.scalar(b"", column.type)
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8).reshape(len(column), -1)
