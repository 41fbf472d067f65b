"""Near-duplicate document detection using SimHash fingerprints and BK-tree search."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.bk_tree import BKTree
from quotemill.llm.graph import find_local_roots, with_component_min
from quotemill.llm.rows import replicate_rows, row_key
from quotemill.llm.skew import salted_left_join
from quotemill.llm.text import limit_text_batches, encode_utf8, values
from quotemill.session import materialize, task_count

HASH_SEED = 42

# Broadcast the trees if they total at most this many nodes (16 bytes each); otherwise use a shuffle join.
BROADCAST_NODES = 2_000_000

# Number of shingles per bit-counting batch. Bounds memory usage on very long texts.
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full ASCII-lowercased text as a signed integer.

    A bit is set if it is set in the XXH64 hash of more than half of the word shingles, including duplicates. A text
    with fewer than ``shingle_words`` words is a single shingle, and a text with no words has fingerprint 0.
    """

    def compute_fingerprint(text_bytes: bytes) -> int:
        words = text_bytes.lower().split()
        shingles = map(
            b" ".join,
            zip(*[words[offset:] for offset in range(min(shingle_words, len(words)))]),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(HASH_SEED)), "<u8"
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
        )

    @F.arrow_udf("bigint")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_fingerprint(text_bytes) for text_bytes in values(texts)],
            pa.int64(),
        )

    return simhash_udf(encode_utf8(text))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    tree_size: int = 2048,
) -> DataFrame:
    """Return ``(row_key, doc_id, fingerprint, component_id, kept)`` for each ``(doc_id, text)`` row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``; the search is exact.
    ``component_id`` is the minimum id in the connected component, and ``kept`` flags that document. Identical
    fingerprints are deduplicated before the search, regardless of how many documents share them.

    Null and empty texts share fingerprint 0, so they form one group. Null ids sort last. Duplicate rows get
    identical results. Other columns are only used to break ties between rows with the same id.
    """
    limit_text_batches(docs.sparkSession)
    hashed_df = materialize(
        docs.select(row_key(), simhash("text", shingle_words).alias("fingerprint"))
    )
    sort_key = F.struct(F.isnull("row_key.doc_id").alias("no_id"), "row_key")
    distinct_df = materialize(
        hashed_df.groupBy("fingerprint").agg(F.min(sort_key).alias("first")),
        narrow_rows=hashed_df.count(),
    )
    links_df = find_fingerprint_links(
        distinct_df.select("fingerprint"), max_distance, tree_size
    )
    components_df = with_component_min(
        distinct_df, links_df, "fingerprint", "first"
    ).drop("first")
    return salted_left_join(
        hashed_df, components_df, "fingerprint", spread_by="row_key"
    ).selectExpr(
        "row_key",
        "row_key.doc_id",
        "fingerprint",
        "smallest.row_key.doc_id AS component_id",
        "smallest.row_key = row_key AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from :func:`find_near_duplicate_groups`."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return replicate_rows(docs, groups_df, F.max(F.col("kept").cast("int")))


def build_shard_masks(max_distance: int) -> list[int]:
    """Build signed bit masks so that any two fingerprints within ``max_distance`` match under at least one.

    At least two of the ``max_distance + 2`` bit blocks must match, so each mask covers a pair of blocks.
    """
    if not 0 <= max_distance <= 14:
        raise ValueError("max_distance must be from 0 to 14")
    num_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(start, 64, num_blocks))
        for start in range(num_blocks)
    ]
    masks = [left | right for left, right in itertools.combinations(blocks, 2)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def find_fingerprint_links(
    fingerprints: DataFrame, max_distance: int, tree_size: int
) -> DataFrame:
    """Return ``(a, b)`` links between distinct fingerprints that preserve the near-duplicate connected components.

    Fingerprints that match under a mask go to the same shard, so each fingerprint only probes the trees in its
    own shards. A large shard is split into trees of about ``tree_size`` nodes, each probed in its own task.
    """
    blocking_keys = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask))
        for mask in build_shard_masks(max_distance)
    ]
    keyed_df = fingerprints.select(
        "fingerprint", F.explode(F.array(*blocking_keys)).alias("key")
    )
    shared_keys_df = materialize(
        keyed_df.groupBy("key").count().filter("count > 1"),
        len(blocking_keys) * fingerprints.count(),
    )
    num_nodes = shared_keys_df.agg(F.sum("count")).first()[0] or 0

    sharded_df = shared_keys_df.withColumn(
        "shard", F.pmod("key", F.lit(1 + 2 * num_nodes // tree_size))
    )
    tree_counts_df = sharded_df.groupBy("shard").agg(
        F.ceil(F.sum("count") / tree_size).alias("trees")
    )
    members_df = keyed_df.join(sharded_df.join(tree_counts_df, "shard"), "key").select(
        "shard",
        F.pmod(F.xxhash64("fingerprint"), F.col("trees")).alias("tree"),
        "fingerprint",
    )
    trees_df = materialize(
        members_df.groupBy("shard", "tree")
        .agg(F.collect_set("fingerprint").alias("members"))
        .mapInArrow(
            _build_trees, "shard bigint, tree bigint, nodes binary, edges binary"
        ),
        narrow_rows=num_nodes,
    )

    def search_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for probes, tree_nodes, edges in zip(*map(values, batch.columns)):
                tree = BKTree(
                    np.frombuffer(tree_nodes, np.uint64), np.frombuffer(edges, np.int64)
                )
                yield _find_spanning_links(
                    tree, np.frombuffer(probes, np.uint64), max_distance
                )

    probes_df = trees_df.selectExpr(
        "shard", "explode(sequence(0, tree)) AS tree", "nodes AS probes"
    )
    if num_nodes <= BROADCAST_NODES:
        num_partitions = min(
            task_count(trees_df.sparkSession), 1 + num_nodes // tree_size
        )
        joined_df = probes_df.repartition(num_partitions).join(
            F.broadcast(trees_df), ["shard", "tree"]
        )
    else:
        joined_df = probes_df.join(trees_df, ["shard", "tree"])
    return joined_df.select("probes", "nodes", "edges").mapInArrow(
        search_trees, "a bigint, b bigint"
    )


def _build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        trees = [
            BKTree.build(members.values.to_numpy().view(np.uint64))
            for members in batch["members"]
        ]
        yield pa.record_batch(
            {
                "shard": batch["shard"],
                "tree": batch["tree"],
                "nodes": pa.array(
                    [tree.nodes.tobytes() for tree in trees], pa.binary()
                ),
                "edges": pa.array(
                    [tree.edges.tobytes() for tree in trees], pa.binary()
                ),
            }
        )


def _find_spanning_links(
    tree: BKTree, probes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Link each non-root fingerprint to the root of its connected component of near-duplicate pairs."""
    vertices, inverse = np.unique(
        np.concatenate([probes, tree.nodes]).view(np.int64), return_inverse=True
    )
    probe_indices, node_indices = tree.search(probes, max_distance)
    roots = vertices[
        find_local_roots(
            len(vertices), inverse[probe_indices], inverse[len(probes) + node_indices]
        )
    ]
    return pa.record_batch(
        {"a": vertices[roots != vertices], "b": roots[roots != vertices]}
    )
