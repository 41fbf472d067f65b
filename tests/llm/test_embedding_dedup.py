import itertools

import numpy as np
import pytest

from quotemill.llm.binary_codes import Quantizer
from quotemill.llm.embedding_dedup import choose_bands, find_near_duplicate_vectors
from tests.llm.brute_force import connected_component_labels
from tests.llm.made_up import sort_rows

EMBEDDING_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def make_vector_pair(cosine, rng, dimension=33):
    base, orthogonal = np.linalg.qr(rng.standard_normal((dimension, 2)))[0].T
    return base, cosine * base + np.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("cosine", [0.0, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_margins(cosine):
    rng = np.random.default_rng(0)
    vector, query_vector = make_vector_pair(cosine, rng)
    errors, margins = [], []
    for seed in range(400):
        quantizer = Quantizer(33, 64, seed)
        bits, factors = quantizer.encode(vector[None])
        probes, steps = quantizer.round_probes(query_vector[None], rng.random(33))
        estimate = (
            quantizer.decode(np.packbits(bits, axis=1), factors)
            @ quantizer.decode_probes(probes, steps).T
        )
        errors.append(estimate.item() - cosine)
        margins.append(quantizer.margins(factors, steps, cosine, 0.05).item())
    assert abs(np.mean(errors)) < 3 * np.std(errors) / 20
    assert np.mean(np.add(errors, margins) < 0) <= 0.05 and np.mean(
        margins
    ) < 4 * np.std(errors)


@pytest.mark.parametrize("vectors", [100, 10**6, 10**9])
def test_lsh_bands_bound_false_negative_rate_at_any_scale(vectors):
    bands = choose_bands(vectors, 0.98, 0.01, 256)
    bit_flips = np.random.default_rng(0).random((4000, 256)) < np.arccos(0.98) / np.pi
    assert bit_flips[:, bands].any(axis=2).all(axis=1).mean() < 0.02


@pytest.fixture(params=[24, 1024])
def tile_size(request, spark):
    """Yield a tile size. The small size also uses Arrow batches smaller than a tile and disables auto-broadcast."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": 17,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    if request.param == 24:
        for name, value in settings.items():
            spark.conf.set(name, value)
    yield request.param
    for name in settings:
        spark.conf.unset(name)


def test_near_duplicates_match_brute_force(table, tile_size):
    rng = np.random.default_rng(1)
    cluster = rng.standard_normal(33) + 0.14 * rng.standard_normal((150, 33))
    boundary_vectors = [
        vector
        for cosine in (0.979, 0.9801, 0.99) * 15
        for vector in make_vector_pair(cosine, rng)
    ]
    matrix = np.vstack(
        [
            cluster,
            cluster[:20],
            3 * cluster[:5],
            boundary_vectors,
            rng.standard_normal((200, 33)),
        ]
    ).astype(np.float32)
    labels = [int(n % 7 == 0) for n in range(len(matrix))]
    unit_vectors = matrix.astype(float) / np.linalg.norm(
        matrix.astype(float), axis=1, keepdims=True
    )
    ids = range(len(matrix))
    pairs = itertools.combinations(ids, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if labels[a] == labels[b] and unit_vectors[a] @ unit_vectors[b] >= 0.98
    ]
    degrees = np.bincount(np.ravel(edges), minlength=len(ids)).tolist()
    component_ids = connected_component_labels(ids, edges)

    actual_df = find_near_duplicate_vectors(
        table(list(zip(ids, matrix.tolist(), labels)), EMBEDDING_SCHEMA),
        tile_size=tile_size,
    )
    assert sort_rows(actual_df.collect()) == sort_rows(
        (n, degrees[n], component_ids[n], component_ids[n] == n) for n in ids
    )


def test_handles_edge_case_vectors(table):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(2 * invalid_vectors)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [-1.0], 1),
    ]
    duplicates = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [3e38, 0.0], 1),
        (None, [1e-40, 0.0], 1),
    ]
    expected = [(row[0], 0, row[0], True) for row in rows] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert sort_rows(
        find_near_duplicate_vectors(
            table(rows + duplicates, EMBEDDING_SCHEMA)
        ).collect()
    ) == sort_rows(expected)
    assert find_near_duplicate_vectors(table([], EMBEDDING_SCHEMA)).isEmpty()
