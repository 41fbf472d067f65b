"""GARCH(1,1) volatility models with variance targeting, one per ticker.

In units of the long-run variance, the conditional variance of return ``t`` is ``1 + alpha * excess[t]``, where
``excess`` sums the earlier ``squared_return - 1``, discounted by ``beta``. One recursion per ``beta`` can be
reused for every ``alpha``, which makes a full grid search cheap. That matters because bad ticks make the
likelihood multimodal, and a local optimiser would stop at the nearest local maximum.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.models.series import clipped, pack

# Parameters are searched in thousandths: a coarse grid over the full range, then a fine grid around its optimum.
_GRID_SCALE = 1000
_MAX_PERSISTENCE = 999
_COARSE_STEP = 10

_RESULT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_vol")


def _accumulate_excess_variance(
    squared_returns: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute the discounted cumulative excess variance by recursive doubling.

    The result has one row per beta, with a column before each return and one after the last.
    """
    excess = np.zeros((len(betas), len(squared_returns) + 1))
    excess[:, 1:] = squared_returns - 1
    lag = 1
    while lag < len(squared_returns):
        excess[:, lag:] += (betas**lag)[:, None] * excess[:, :-lag]
        lag *= 2
    return excess


def _grid_search(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> tuple[int, int]:
    """Return the ``(alpha, beta)`` grid point with the highest likelihood, in thousandths.

    Uses single precision, which is accurate enough to rank the candidates and twice as fast.
    """
    costs = np.full((len(betas), len(alphas)), np.inf)
    weights = np.column_stack([np.ones(len(alphas)), alphas / _GRID_SCALE]).astype(
        np.float32
    )
    targets = squared_returns.astype(np.float32)
    terms = np.ones((2, len(squared_returns)), np.float32)
    valid_counts = np.searchsorted(alphas, _MAX_PERSISTENCE - betas, side="right")
    for cost, count, excess in zip(
        costs,
        valid_counts,
        _accumulate_excess_variance(squared_returns, betas / _GRID_SCALE),
    ):
        terms[1] = excess[:-1]
        variance = weights[:count] @ terms
        cost[:count] = np.log(variance) @ terms[0] + (1 / variance) @ targets
    row, column = np.unravel_index(costs.argmin(), costs.shape)
    return alphas[column], betas[row]


def fit_garch(returns: np.ndarray) -> tuple[float, float, float, float]:
    """Fit GARCH(1,1) and return alpha, beta, the log-likelihood (up to a constant), and the next bar's volatility."""
    long_run_variance = np.mean(returns * returns)
    squared_returns = returns * returns / long_run_variance
    coarse_grid = np.arange(0, _MAX_PERSISTENCE, _COARSE_STEP)
    coarse_optimum = _grid_search(squared_returns, coarse_grid, coarse_grid)
    fine_grids = [
        np.arange(max(best - _COARSE_STEP, 0), best + _COARSE_STEP)
        for best in coarse_optimum
    ]
    alpha, beta = (
        best / _GRID_SCALE for best in _grid_search(squared_returns, *fine_grids)
    )
    # Floating-point rounding must not push alpha + beta above the persistence limit.
    while alpha + beta > _MAX_PERSISTENCE / _GRID_SCALE:
        alpha, beta = np.nextafter([alpha, beta], 0)
    variance = long_run_variance * (
        1 + alpha * _accumulate_excess_variance(squared_returns, np.array([beta]))[0]
    )
    log_likelihood = (
        -np.sum(np.log(variance[:-1]) + returns * returns / variance[:-1]) / 2
    )
    return alpha, beta, log_likelihood, np.sqrt(variance[-1])


def fit_garch_models(returns: DataFrame, min_returns: int = 250) -> DataFrame:
    """Fit a model to each ticker's clipped returns and forecast the next bar's volatility.

    Tickers with fewer than ``min_returns`` returns, or with only zero returns, are skipped.
    """

    @F.pandas_udf(", ".join(f"{name} double" for name in _RESULT_COLUMNS))
    def fit_garch_udf(series: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            [fit_garch(values) for values in series],
            columns=_RESULT_COLUMNS,
            dtype=float,
        )

    series = pack(clipped(returns), min_days=min_returns).where(
        "array_min(ret_1d) < 0 OR array_max(ret_1d) > 0"
    )
    return series.withColumn("fit", fit_garch_udf("ret_1d")).selectExpr(
        "ticker", "n_days AS n_returns", "fit.*"
    )
