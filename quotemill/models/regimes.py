"""Calm and turbulent volatility regimes, from a two-state hidden Markov model shared by all tickers.

Returns are scaled by each ticker's calm volatility, so that regimes distinguish periods within a ticker's
history rather than types of ticker. The model is fitted by expectation-maximisation (EM). In each iteration,
tasks run the forward-backward algorithm over their tickers and return only nine sufficient statistics.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.errors import ConvergenceError
from quotemill.models.series import flattened, pack
from quotemill.operators.returns import with_returns
from quotemill.session import materialize

log = logging.getLogger(__name__)

# Clip returns at this multiple of the calm volatility, so that bad ticks do not form a regime of their own.
_OUTLIER_LIMIT = 6.0

# A ticker's calm volatility is the 25th percentile of its volatility over non-overlapping windows of this many bars.
_WINDOW_BARS = 21

# Series are padded to a common length and processed together, in panels of about this many elements.
_PANEL_CELLS = 1_000_000


class RegimeModel(NamedTuple):
    """HMM parameters as (calm, turbulent) pairs: the variance of scaled returns and the self-transition probability."""

    variance: tuple[float, float] = (1.1, 5.0)
    stay: tuple[float, float] = (0.98, 0.94)


def _estimate_calm_scale(abs_returns: np.ndarray) -> np.ndarray:
    """Estimate the calm volatility for each row of absolute returns.

    Uses the lower quartile, which, unlike the median, still works for a ticker that is mostly turbulent.
    """
    is_nonzero = abs_returns > 0
    max_windows = abs_returns.shape[1] // _WINDOW_BARS + 1
    n_windows = np.maximum(is_nonzero.sum(axis=1, keepdims=True) // _WINDOW_BARS, 1)
    window_ids = (
        np.minimum((is_nonzero.cumsum(axis=1) - 1) // _WINDOW_BARS, n_windows - 1)
        + max_windows * np.arange(len(abs_returns))[:, None]
    )
    totals, counts = (
        np.bincount(window_ids[is_nonzero], weights, len(abs_returns) * max_windows)
        for weights in (abs_returns[is_nonzero], None)
    )
    means = (totals / np.where(counts, counts, np.nan)).reshape(-1, max_windows)
    return np.take_along_axis(
        np.sort(means, axis=1), (n_windows - 1) // 4, axis=1
    ) * np.sqrt(np.pi / 2)


def _iter_panels(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield panels of similar-length series, with their scaled squared returns by bar and a mask of non-padding cells.

    Missing and zero returns become NaN: they indicate a gap or a stale feed and carry no information on the regime.
    """
    for batch in batches:
        remaining = batch.sort_by([("n_days", "descending")])
        while remaining.num_rows:
            max_length = remaining["n_days"][0].as_py()
            series = remaining[: max(1, _PANEL_CELLS // max_length)]
            remaining = remaining[series.num_rows :]
            is_bar = np.arange(max_length) < series["n_days"].to_numpy()[:, None]
            abs_returns = np.zeros(is_bar.shape)
            abs_returns[is_bar] = np.abs(flattened(series, "ret_1d"))
            scaled = np.where(
                abs_returns > 0,
                np.minimum(
                    abs_returns / _estimate_calm_scale(abs_returns), _OUTLIER_LIMIT
                ),
                np.nan,
            )
            yield series, np.ascontiguousarray(scaled.T**2), is_bar.T


def _forward_backward(
    squared_returns: np.ndarray, model: RegimeModel
) -> tuple[np.ndarray, np.ndarray, float]:
    """Run the forward-backward algorithm.

    Returns the posterior probability that each bar is turbulent, the joint probability that it and the next bar
    both are, and the log-likelihood.
    """
    (calm_var, turbulent_var), (stay_calm, stay_turbulent) = model
    enter_turbulent = 1 - stay_calm
    likelihood_ratio = np.nan_to_num(
        np.sqrt(calm_var / turbulent_var)
        * np.exp(squared_returns * (0.5 / calm_var - 0.5 / turbulent_var)),
        nan=1.0,
    )
    predicted = np.empty_like(likelihood_ratio)
    posterior = np.empty_like(likelihood_ratio)
    prior = enter_turbulent / (enter_turbulent + 1 - stay_turbulent)
    for t in range(len(likelihood_ratio)):
        predicted[t] = prior
        posterior[t] = (
            prior * likelihood_ratio[t] / (1 - prior + prior * likelihood_ratio[t])
        )
        prior = enter_turbulent + (stay_turbulent - enter_turbulent) * posterior[t]
    log_likelihood = (
        np.log(1 - predicted + predicted * likelihood_ratio).sum()
        - np.nansum(np.log(calm_var) + squared_returns / calm_var) / 2
    )

    joint = np.zeros_like(likelihood_ratio[1:])
    for t in reversed(range(len(joint))):
        joint[t] = posterior[t] * stay_turbulent * posterior[t + 1] / predicted[t + 1]
        posterior[t] = joint[t] + posterior[t] * (1 - stay_turbulent) * (
            1 - posterior[t + 1]
        ) / (1 - predicted[t + 1])
    return np.clip(posterior, 0, 1), joint, log_likelihood


def _expectation_step(
    batches: Iterator[pa.RecordBatch], model: RegimeModel
) -> Iterator[pa.RecordBatch]:
    for _, squared_returns, is_bar in _iter_panels(batches):
        posterior, joint, log_likelihood = _forward_backward(squared_returns, model)
        is_observed = ~np.isnan(squared_returns)
        has_next = is_bar[1:]
        stats = {
            "log_likelihood": log_likelihood,
            "returns": is_observed.sum(),
            "squares": np.nansum(squared_returns),
            "turbulent_returns": posterior[is_observed].sum(),
            "turbulent_squares": np.nansum(posterior * squared_returns),
            "steps": has_next.sum(),
            "steps_from_turbulent": posterior[:-1][has_next].sum(),
            "steps_to_turbulent": posterior[1:][has_next].sum(),
            "steps_within_turbulent": joint[has_next].sum(),
        }
        yield pa.record_batch(
            {"name": list(stats), "amount": np.array(list(stats.values()), dtype=float)}
        )


def _maximization_step(stats: dict[str, float]) -> RegimeModel:
    """Re-estimate the model parameters. Add-one smoothing keeps them valid on sparse or degenerate data."""
    calm_var = (stats["squares"] - stats["turbulent_squares"] + 1) / (
        stats["returns"] - stats["turbulent_returns"] + 1
    )
    turbulent_var = (stats["turbulent_squares"] + 1) / (stats["turbulent_returns"] + 1)
    calm_to_turbulent = stats["steps_to_turbulent"] - stats["steps_within_turbulent"]
    stay_calm = 1 - (calm_to_turbulent + 1) / (
        stats["steps"] - stats["steps_from_turbulent"] + 2
    )
    stay_turbulent = (stats["steps_within_turbulent"] + 1) / (
        stats["steps_from_turbulent"] + 2
    )
    states = sorted(
        [(max(calm_var, 0.05), stay_calm), (max(turbulent_var, 0.05), stay_turbulent)]
    )
    return RegimeModel(*zip(*states))


def fit_regimes(
    series: DataFrame, tolerance: float = 1e-4, max_iterations: int = 500
) -> RegimeModel:
    """Fit the model by EM, stopping when the log-likelihood per return improves by less than ``tolerance``."""
    model = RegimeModel()
    prev_log_likelihood = -np.inf
    for _ in range(max_iterations):
        e_step = partial(_expectation_step, model=model)
        partials = series.select("n_days", "ret_1d").mapInArrow(
            e_step, "name string, amount double"
        )
        stats = dict(partials.groupBy("name").sum("amount").collect())
        if not stats.get("returns"):
            break
        model = _maximization_step(stats)
        if stats["log_likelihood"] - prev_log_likelihood < tolerance * stats["returns"]:
            break
        prev_log_likelihood = stats["log_likelihood"]
    else:
        raise ConvergenceError(
            f"the regime model did not settle in {max_iterations} updates"
        )
    log.info("fitted %s", model)
    return model


def label_regimes(bars: DataFrame) -> DataFrame:
    """Return each clean bar's ``regime`` and ``p_turbulent``, smoothed over the whole series, including later bars."""
    series = materialize(pack(with_returns(bars).fillna(0.0, ["ret_1d"])))
    model = fit_regimes(series)

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for panel, squared_returns, is_bar in _iter_panels(batches):
            p_turbulent = _forward_backward(squared_returns, model)[0].T[is_bar.T]
            tickers = panel["ticker"].take(np.nonzero(is_bar.T)[0])
            yield pa.record_batch(
                {
                    "ticker": tickers,
                    "day": flattened(panel, "day"),
                    "p_turbulent": p_turbulent,
                }
            )

    return series.mapInArrow(
        label_partition, "ticker string, day int, p_turbulent double"
    ).selectExpr(
        "ticker",
        "date_from_unix_date(day) AS date",
        "if(p_turbulent > 0.5, 'turbulent', 'calm') AS regime",
        "p_turbulent",
    )
