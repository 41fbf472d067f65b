"""Leading common factors of daily returns, from a truncated SVD of the tall ticker-by-day matrix."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.models.series import as_matrix, calendar_of, flattened
from quotemill.models.tiles import strips
from quotemill.session import materialize, task_count
from quotemill.sources.tables import empty_table

# Target number of elements in the basis matrix (days by basis vectors), independent of the number of tickers.
BASIS_CELLS = 2_000_000

_MAX_PASSES = 500
_TOLERANCE = 1e-11


def _multiply_gram(
    vectors: DataFrame, calendar: np.ndarray, basis: np.ndarray | None
) -> np.ndarray:
    """Compute ``A'A @ basis`` (``A'A`` if ``basis`` is None) by summing per-partition products in row bands."""
    width = len(calendar) if basis is None else basis.shape[1]

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(calendar), width))
        for batch in batches:
            for rows in strips(batch.num_rows):
                block = as_matrix(batch[rows], "value", calendar)
                total += block.T @ (block if basis is None else block @ basis)
        bands = [
            band.ravel() for band in np.array_split(total, max(1, total.size // 20_000))
        ]
        yield pa.record_batch({"band": np.arange(len(bands)), "cells": bands})

    def sum_partials(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            flattened(batch, "cells").reshape(batch.num_rows, -1).sum(axis=0)
            for batch in batches
        )
        yield pa.record_batch({"band": [key[0].as_py()], "cells": [total]})

    schema = "band bigint, cells array<double>"
    partials = vectors.coalesce(task_count(vectors.sparkSession)).mapInArrow(
        multiply_partition, schema
    )
    bands = partials.groupBy("band").applyInArrow(sum_partials, schema).toArrow()
    return flattened(bands.sort_by("band"), "cells").reshape(len(calendar), width)


def _truncated_svd(
    vectors: DataFrame, calendar: np.ndarray, n_factors: int, basis_cells: int
):
    """Return the largest squared singular values and their right singular vectors.

    A short calendar is solved directly in one pass. A long one uses subspace iteration on a smaller basis.
    """
    width = max(basis_cells // len(calendar), 4 * n_factors)
    if width >= len(calendar):
        eigenvalues, eigenvectors = np.linalg.eigh(
            _multiply_gram(vectors, calendar, None)
        )
        return eigenvalues[::-1][:n_factors], eigenvectors[:, ::-1][:, :n_factors]

    product = np.random.default_rng(0).standard_normal((len(calendar), width))
    for _ in range(_MAX_PASSES):
        basis = np.linalg.qr(product).Q
        product = _multiply_gram(vectors, calendar, basis)
        eigenvalues, rotation = np.linalg.eigh(basis.T @ product)
        eigenvalues = eigenvalues[::-1][:n_factors]
        rotation = rotation[:, ::-1][:, :n_factors]
        if (
            np.abs(product @ rotation - basis @ rotation * eigenvalues).max()
            <= _TOLERANCE * eigenvalues[0]
        ):
            return eigenvalues, basis @ rotation
    raise ConvergenceError(f"the return factors did not settle in {_MAX_PASSES} passes")


def compute_factor_loadings(
    vectors: DataFrame, n_factors: int = 3, basis_cells: int = BASIS_CELLS
) -> DataFrame:
    """Compute each ticker's ``loading`` on the leading factors of :func:`~quotemill.models.series.unit_vectors`.

    Each factor's sign is chosen so that its largest-magnitude loading is positive. ``explained_share`` is the
    factor's mean squared loading.
    """
    vectors = materialize(vectors)
    calendar = calendar_of(vectors)
    schema = "ticker string, factor int, loading double"
    if not len(calendar):
        return empty_table(vectors.sparkSession, f"{schema}, explained_share double")
    eigenvalues, eigenvectors = _truncated_svd(
        vectors, calendar, n_factors, basis_cells
    )
    eigenvectors = eigenvectors[:, eigenvalues > _TOLERANCE * eigenvalues[0]]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in strips(batch.num_rows):
                series = batch[rows]
                for index, loading in enumerate(
                    (as_matrix(series, "value", calendar) @ eigenvectors).T
                ):
                    factor = np.full(series.num_rows, index + 1, np.int32)
                    yield pa.record_batch(
                        {
                            "ticker": series["ticker"],
                            "factor": factor,
                            "loading": loading,
                        }
                    )

    loadings = materialize(vectors.mapInArrow(project, schema))
    factors = loadings.groupBy("factor").agg(
        F.expr("if(max(loading) >= -min(loading), 1, -1) AS sign"),
        F.expr("avg(loading * loading) AS explained_share"),
    )
    return loadings.join(F.broadcast(factors), "factor").selectExpr(
        "ticker", "factor", "sign * loading AS loading", "explained_share"
    )
