"""Outlier-robust beta estimation using Huber regression."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.models.series import pack
from quotemill.operators.risk import with_benchmark_return


def _exact_line_search(residuals: np.ndarray, shift: np.ndarray, delta: float) -> float:
    """Return the step size ``t`` that minimises the Huber loss of ``residuals - t * shift``.

    The derivative in ``t`` is piecewise linear, with a breakpoint wherever an absolute residual crosses ``delta``.
    """
    is_nonzero = np.abs(shift) > 1e-12 * np.abs(shift).max()
    residuals = residuals[is_nonzero]
    shift = shift[is_nonzero]
    half_width = delta / np.abs(shift)
    breakpoints = np.concatenate(
        [residuals / shift - half_width, residuals / shift + half_width]
    )
    order = np.argsort(breakpoints)
    curvature = np.maximum(
        np.cumsum(np.concatenate([shift * shift, -shift * shift])[order]), 0
    )
    derivative_increase = np.concatenate(
        [[0.0], np.cumsum(curvature[:-1] * np.diff(breakpoints[order]))]
    )
    return np.interp(
        delta * np.abs(shift).sum(), derivative_increase, breakpoints[order]
    )


def fit_huber_slope(
    x: np.ndarray, y: np.ndarray, delta: float, max_steps: int = 200
) -> float:
    """Fit a Huber regression using Newton's method with an exact line search, and return its slope."""
    scale = x.std()
    design = np.column_stack([np.ones(len(x)), (x - np.median(x)) / scale])
    coefficients = np.array([np.median(y), 0.0])
    for _ in range(max_steps):
        residuals = y - design @ coefficients
        negative_gradient = design.T @ np.clip(residuals, -delta, delta)
        # Allow for rounding error in the residuals: it grows with the cancelling terms and no step can reduce it.
        rounding_error = np.finfo(float).eps * (
            np.abs(y) + np.abs(design) @ np.abs(coefficients)
        )
        gradient_noise = np.abs(design).T @ np.where(
            np.abs(residuals) <= delta + rounding_error, rounding_error, 0
        )
        if np.all(
            np.abs(negative_gradient) <= 1e-12 * delta * len(x) + 4 * gradient_noise
        ):
            return coefficients[1] / scale
        # Only inliers contribute curvature. A tiny outlier weight keeps the Hessian invertible without inliers.
        weights = np.where(np.abs(residuals) <= delta, 1.0, 1e-9)
        direction = np.linalg.solve((design.T * weights) @ design, negative_gradient)
        coefficients += (
            _exact_line_search(residuals, design @ direction, delta) * direction
        )
    raise ConvergenceError(f"a Huber regression did not settle in {max_steps} steps")


def estimate_robust_beta(
    returns: DataFrame, benchmark: str, delta: float = 0.02, min_days: int = 60
) -> DataFrame:
    """Estimate each ticker's beta to the benchmark by Huber regression, with linear loss beyond ``delta``."""

    @F.pandas_udf("double")
    def huber_slope_udf(
        benchmark_returns: pd.Series, ticker_returns: pd.Series
    ) -> pd.Series:
        return pd.Series(
            [
                fit_huber_slope(x, y, delta)
                for x, y in zip(benchmark_returns, ticker_returns)
            ],
            dtype=float,
        )

    series = pack(
        with_benchmark_return(returns, benchmark),
        ["benchmark_return", "ret_1d"],
        min_days,
    )
    valid_series = series.where(
        "array_min(benchmark_return) < array_max(benchmark_return)"
    )
    return valid_series.select(
        "ticker", "n_days", huber_slope_udf("benchmark_return", "ret_1d").alias("beta")
    )
