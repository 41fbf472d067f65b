import itertools
import random

import numpy as np
import pytest
import xxhash

from quotemill.llm import simhash
from quotemill.llm.bk_tree import BKTree
from tests.compare import get_executed_plan
from tests.llm.brute_force import connected_component_labels
from tests.llm.made_up import (
    ascii_lower,
    sort_rows,
    edge_case_documents,
    generate_text,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3])
        for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def make_clustered_fingerprints(count):
    """Generate fingerprints by random bit flips, producing near-duplicate chains, near misses and distant values."""
    rng = random.Random(5)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 3, 30]))
        )
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return np.unique(np.array(fingerprints, np.uint64))


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_linear_scan(radius):
    fingerprints = make_clustered_fingerprints(700)
    tree = BKTree.build(fingerprints[::2])
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ tree.nodes) <= radius
    )
    assert sorted(tree.nodes) == list(fingerprints[::2])
    assert sorted(zip(*tree.search(fingerprints, radius))) == list(map(tuple, expected))


@pytest.mark.parametrize("broadcast_nodes", [0, simhash.BROADCAST_NODES])
def test_oversized_shards_preserve_connected_components(
    spark, monkeypatch, broadcast_nodes
):
    monkeypatch.setattr(simhash, "BROADCAST_NODES", broadcast_nodes)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    fingerprints = make_clustered_fingerprints(400).view(np.int64).tolist()
    edges_df = simhash.find_fingerprint_links(
        session.createDataFrame(zip(fingerprints), "fingerprint bigint"), 2, tree_size=8
    )
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 2
    ]
    assert ("BroadcastHashJoin" in get_executed_plan(edges_df)) == bool(broadcast_nodes)
    assert connected_component_labels(
        fingerprints, edges_df.collect()
    ) == connected_component_labels(fingerprints, expected_edges)


def test_groups_match_brute_force_and_deduplication_keeps_one_row_per_group(table):
    base_text = generate_text(1, 1500)
    rows = edge_case_documents() + [(n, generate_text(n), "a") for n in range(20)]
    rows += [
        (100 + n, base_text.upper() if n == 3 else base_text + generate_text(n, n), "a")
        for n in range(30)
    ]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text, _ in rows}
    ids = [doc_id for doc_id in fingerprints if doc_id is not None]
    expected_edges = [
        (a, b)
        for a, b in itertools.combinations(ids, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in expected_edges)
    component_ids = connected_component_labels(ids, expected_edges) | {None: None}

    groups = simhash.find_near_duplicate_groups(table(rows)).collect()
    actual = [(row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups]
    assert sort_rows(actual) == sort_rows(
        (doc_id, fingerprints[doc_id], component_ids[doc_id]) for doc_id, _, _ in rows
    )
    deduplicated_df = simhash.drop_near_duplicates(table(rows))
    assert deduplicated_df.columns == table(rows).columns
    assert sort_rows(deduplicated_df.select("doc_id").collect()) == sort_rows(
        zip(set(component_ids.values()))
    )


def test_empty_table(table):
    assert simhash.find_near_duplicate_groups(table([])).isEmpty()
