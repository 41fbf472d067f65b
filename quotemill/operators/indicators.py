"""RSI, momentum and volatility over clean bars.

Window sizes are in rows per ticker, not calendar days. All indicators share a single shuffle by ticker.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import relative_change
from quotemill.operators.bars import (
    date_ordered_window,
    expanding_window,
    trailing_window,
)
from quotemill.operators.smoothing import with_decaying_sums, with_exponential_means

# Window lengths of the stored features, in rows.
RSI_PERIOD = 14
MOMENTUM_LOOKBACK = 10
VOLATILITY_WINDOW = 21


def _over_full_window(
    agg_func: Callable[[str], Column], col_name: str, window_size: int
) -> Column:
    """Aggregate over a trailing window, returning null unless it contains ``window_size`` non-null values.

    Spark re-evaluates a sliding frame for each row, so the count is the difference of two cumulative counts.
    """
    preceding_window = date_ordered_window().rowsBetween(
        Window.unboundedPreceding, -window_size
    )
    non_null_count = F.count(col_name).over(expanding_window()) - F.count(
        col_name
    ).over(preceding_window)
    return F.when(
        non_null_count == window_size,
        agg_func(col_name).over(trailing_window(window_size)),
    )


def rolling_mean(col_name: str, window_size: int) -> Column:
    """Return the mean of a column over the last ``window_size`` rows, or null if any value is missing."""
    return _over_full_window(F.sum, col_name, window_size) / window_size


def rolling_volatility(window_size: int) -> Column:
    """Return the sample standard deviation of the last ``window_size`` returns, or null if any is missing.

    The result is not annualised.
    """
    return _over_full_window(F.stddev_samp, "ret_1d", window_size)


def momentum(lookback: int) -> Column:
    """Return the fractional change in the close from ``lookback`` rows earlier."""
    return relative_change(
        "close", F.lag("close", lookback).over(date_ordered_window())
    )


def relative_strength_index(mean_gain: Column, mean_loss: Column) -> Column:
    """Return the RSI, from 0 to 100. It is undefined when the mean loss is zero, giving null rather than 100."""
    return 100 - 100 / (1 + F.try_divide(mean_gain, mean_loss))


def with_gain_loss(bars: DataFrame) -> DataFrame:
    """Split each change in the close into ``gain`` and ``loss``, and add its row number as ``change_row``.

    All three are null on a ticker's first row and wherever the current or previous close is missing.
    """
    date_window = date_ordered_window()
    return (
        bars.withColumns(
            {
                "_row": F.row_number().over(date_window),
                "_previous": F.lag("close").over(date_window),
            }
        )
        .selectExpr(
            "*",
            "if(close <= _previous, 0, close - _previous) AS gain",
            "if(close >= _previous, 0, _previous - close) AS loss",
            "if(close IS NULL OR _previous IS NULL, NULL, _row) AS change_row",
        )
        .drop("_row", "_previous")
    )


def with_rolling_gain_loss(
    price_changes: DataFrame, period: int = RSI_PERIOD
) -> DataFrame:
    """Add ``avg_gain`` and ``avg_loss``, the simple moving averages of ``gain`` and ``loss``."""
    return price_changes.withColumns(
        {
            "avg_gain": rolling_mean("gain", period),
            "avg_loss": rolling_mean("loss", period),
        }
    )


def with_smoothed_gain_loss(
    price_changes: DataFrame, period: int = RSI_PERIOD
) -> DataFrame:
    """Add ``ewm_gain`` and ``ewm_loss``, exponentially weighted means that tolerate missing closes."""
    return with_exponential_means(
        price_changes,
        {"ewm_gain": "gain", "ewm_loss": "loss"},
        "change_row",
        1 / period,
        period,
    )


def with_rsi(price_changes: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Add ``rsi_<period>``, as the feature table defines it, to the result of :func:`with_gain_loss`.

    This uses simple moving averages and falls back to exponential means only while a missing close leaves the
    window incomplete, so the values differ from those of :func:`wilder_rsi`.
    """
    means = with_smoothed_gain_loss(
        with_rolling_gain_loss(price_changes, period), period
    )
    rsi = relative_strength_index(
        F.coalesce("avg_gain", "ewm_gain"), F.coalesce("avg_loss", "ewm_loss")
    )
    return means.withColumn(f"rsi_{period}", rsi).drop(
        "avg_gain", "avg_loss", "ewm_gain", "ewm_loss"
    )


def wilder_rsi(bars: DataFrame, period: int = RSI_PERIOD) -> DataFrame:
    """Compute Wilder's RSI, the standard in charting tools, over bars with a non-null close.

    The means are seeded with the simple average of the first ``period`` changes. Each later row weights the
    previous mean by ``1 - 1 / period`` and its own gain or loss by ``1 / period``.
    """
    smoothing_steps = F.col("change_row") - (period + 1)
    means = with_decaying_sums(
        with_gain_loss(bars.filter(F.col("close").isNotNull())),
        {"mean_gain": F.col("gain") / period, "mean_loss": F.col("loss") / period},
        decay=F.greatest(smoothing_steps, F.lit(0)) * -math.log1p(-1 / period),
    )
    rsi = relative_strength_index(F.col("mean_gain"), F.col("mean_loss"))
    return means.select(
        "ticker", "date", F.when(smoothing_steps >= 0, rsi).alias("wilder_rsi")
    )


def with_momentum_and_volatility(
    prices: DataFrame, lookbacks: Sequence[int], window_sizes: Sequence[int]
) -> DataFrame:
    """Add ``momentum_<n>d`` for each lookback and ``vol_<n>d`` for each window size. Requires ``ret_1d``."""
    with_momentum = prices.withColumns(
        {f"momentum_{lookback}d": momentum(lookback) for lookback in lookbacks}
    )
    return with_momentum.withColumns(
        {f"vol_{size}d": rolling_volatility(size) for size in window_sizes}
    )


def with_features(
    prices: DataFrame,
    rsi_period: int = RSI_PERIOD,
    momentum_lookback: int = MOMENTUM_LOOKBACK,
    volatility_window: int = VOLATILITY_WINDOW,
) -> DataFrame:
    """Add RSI, momentum and volatility to ``(date, ticker, close, ret_1d)``, each suffixed with its window size."""
    # In this order Spark evaluates all lags in one pass over the sorted rows and all trailing windows in the next.
    price_changes = with_momentum_and_volatility(
        with_gain_loss(prices), [momentum_lookback], [volatility_window]
    )
    feature_cols = (
        f"rsi_{rsi_period}",
        f"momentum_{momentum_lookback}d",
        f"vol_{volatility_window}d",
    )
    return with_rsi(price_changes, rsi_period).select(*prices.columns, *feature_cols)


def compute_features(prices: DataFrame, **window_sizes: int) -> DataFrame:
    """Compute one feature table row per bar, including warm-up rows. See :func:`with_features`."""
    features = with_features(prices, **window_sizes)
    return features.select(
        "date",
        "ticker",
        *[name for name in features.columns if name not in prices.columns],
    )
