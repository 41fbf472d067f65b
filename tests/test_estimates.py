"""Tests that sketches and locality-sensitive hashing (LSH) match exact results within their error bounds."""

import itertools

import numpy as np
import pandas as pd
import pytest

from quotemill.models import neighbours
from quotemill.queries import analytics, ingest
from quotemill.queries.inputs import LANDED_SQL, RETURNS_SQL
from tests.compare import run_sql


def compute_exact_returns(data_dir):
    return run_sql(f"WITH {RETURNS_SQL} FROM rets", data_dir).to_pandas()


def normalize_returns(returns):
    matrix = returns.pivot(index="ticker", columns="date", values="ret_1d").clip(
        -0.25, 0.25
    )
    matrix = matrix[
        (matrix.count(axis=1) >= 120) & (matrix.min(axis=1) < matrix.max(axis=1))
    ]
    centred = matrix.sub(matrix.mean(axis=1), axis=0).fillna(0)
    return centred.div(np.sqrt((centred**2).sum(axis=1)), axis=0)


def assert_nearest_neighbor_recall(actual_rows, returns):
    vectors = normalize_returns(returns)
    similarity = pd.DataFrame(np.inner(vectors, vectors), vectors.index, vectors.index)
    expected_pairs = {
        (ticker, peer)
        for ticker, row in similarity.iterrows()
        for peer, score in row.drop(ticker).nlargest(5).items()
        if score >= 0.7
    }
    actual_pairs = {(ticker, peer): score for ticker, peer, score in actual_rows}
    assert len(actual_pairs) == len(actual_rows)
    assert all(
        len(list(peers)) <= 5
        for _, peers in itertools.groupby(sorted(actual_pairs), lambda pair: pair[0])
    )
    for (ticker, peer), score in actual_pairs.items():
        assert ticker != peer and 0.7 <= score == pytest.approx(
            similarity.loc[ticker, peer], abs=1e-12
        )
    assert len(expected_pairs & actual_pairs.keys()) >= 0.9 * len(expected_pairs)


def test_return_quantiles_are_within_rank_error(spark, data_dir):
    returns = compute_exact_returns(data_dir)
    returns_by_month = dict(
        list(returns.groupby(returns.date.map(lambda date: date.replace(day=1))).ret_1d)
    )
    rows = analytics.approx_return_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == list(
        itertools.product(sorted(returns_by_month), (1, 5, 50, 95, 99))
    )
    for month, percentile, count, value in rows:
        assert count == len(returns_by_month[month])
        assert (returns_by_month[month] < value).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (returns_by_month[month] <= value).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def test_snapshot_cardinalities_are_within_five_percent(spark, data_dir):
    counts = "count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date))"
    scope = "coalesce(snapshot_date::TEXT, 'all')"
    sql = f"WITH {LANDED_SQL} SELECT {scope}, {counts} FROM landed GROUP BY ROLLUP (snapshot_date)"
    exact_counts = sorted(
        tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()
    )
    estimates = sorted(ingest.approx_snapshot_cardinality(spark, data_dir).collect())
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_lsh_needs_far_fewer_comparisons_than_brute_force():
    plan = neighbours.build_hashing_plan(
        10**7, bucket_size=2500, threshold=0.7, miss_rate=0.02
    )
    assert plan.tries * 2500 < 10**7 / 25


@pytest.mark.parametrize("tickers", [10, 2000, 8000, 10**7])
def test_lsh_plan_uses_fewest_hash_tables_for_target_miss_rate(tickers):
    plan = neighbours.build_hashing_plan(
        tickers, bucket_size=2500, threshold=0.7, miss_rate=0.02
    )
    miss_probability = 1 - (1 - np.arccos(0.7) / np.pi) ** plan.planes
    assert miss_probability**plan.tries <= 0.01 < miss_probability ** (plan.tries - 1)


def assert_matches_svd(loadings, returns):
    vectors = normalize_returns(returns)
    left_vectors, singular_values, _ = np.linalg.svd(
        vectors.to_numpy(float), full_matrices=False
    )
    expected = (left_vectors * singular_values)[:, :3][:, singular_values[:3] > 1e-7]
    loadings_pdf = loadings.toPandas()
    assert len(loadings_pdf) == expected.size
    for factor, loading in enumerate(expected.T, 1):
        actual = (
            loadings_pdf[loadings_pdf.factor == factor]
            .set_index("ticker")
            .loc[vectors.index]
        )
        np.testing.assert_allclose(
            actual.loading,
            loading * np.sign(loading[np.abs(loading).argmax()]),
            atol=1e-7,
        )
        np.testing.assert_allclose(actual.explained_share, np.mean(loading**2))
