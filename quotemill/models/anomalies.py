"""Anomaly scores that flag likely vendor errors, based on the distribution of normal bars.

Each bar is reduced to a few signals: the market-adjusted deviation of its close from the ticker's recent
closes, its open, high and low relative to the close, and the deviation of its volume. The model estimates
each ticker's market beta and signal scales, and the covariance of the signals across all tickers.
A bar's score is its Mahalanobis distance from a typical bar.
"""

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import clip
from quotemill.models.series import RETURN_LIMIT
from quotemill.operators.bars import date_ordered_window, ticker_window
from quotemill.session import materialize

# (prior scale, clip limit) for each signal, in log units. The prior is the scale assumed for a ticker with no
# history. Values are clipped during fitting so that the errors being detected do not distort the baseline.
SIGNALS = {
    "close": (0.02, 0.2),
    "open": (0.02, 0.2),
    "high": (0.01, 0.1),
    "low": (0.01, 0.1),
    "volume": (0.5, 5.0),
}

# The volume signal for a day with no trades, which is unusual but not an error in itself.
_ZERO_VOLUME_SIGNAL = -3.0

# The weight of the prior scales, as an equivalent number of observed bars.
_PRIOR_BARS = 10

# The covariance is estimated from bars whose standardised signals are all within this absolute limit.
_TYPICAL_SIGNAL_LIMIT = 4.0

# The standardised value assigned to a signal whose inputs are missing or inconsistent.
_INVALID_BAR_SIGNAL = 50.0


def _clipped_log_return() -> Column:
    return clip(
        F.col("level") - F.lag("level").over(date_ordered_window()),
        -RETURN_LIMIT,
        RETURN_LIMIT,
    )


def _with_market_level(log_prices: DataFrame, min_tickers: int) -> DataFrame:
    """Add ``market_level``, the cumulative sum of the daily median log return across tickers."""
    median_return = F.expr(
        f"if(count(move) >= {min_tickers}, percentile_approx(move, 0.5, 200), 0)"
    )
    # The aggregation leaves one row per date, which bounds both the unpartitioned window and the broadcast.
    market_level = (
        F.sum(median_return).over(Window.orderBy("date")).alias("market_level")
    )
    return log_prices.join(
        F.broadcast(
            log_prices.withColumn("move", _clipped_log_return())
            .groupBy("date")
            .agg(market_level)
        ),
        "date",
    )


def _deviation_from_median(name: str) -> Column:
    """Return a column's value minus the median of its previous three values.

    The median avoids also flagging the bar after an error. A ticker's first bars fall back on subsequent bars.
    """
    window = date_ordered_window()
    nearby = F.array(
        *[
            F.coalesce(F.lag(name, n).over(window), F.lead(name, 4 - n).over(window))
            for n in (1, 2, 3)
        ]
    )
    return F.col(name) - F.coalesce(F.get(F.sort_array(nearby), 1), name)


def compute_standardised_signals(bars: DataFrame, min_market_tickers: int) -> DataFrame:
    """Compute the ``SIGNALS`` for each clean bar, standardised per ticker."""
    market_return = F.col("market_level") - F.lag("market_level").over(
        date_ordered_window()
    )
    beta = F.coalesce(
        clip(F.regr_slope("move", "market_move").over(ticker_window()), -3.0, 3.0),
        F.lit(1.0),
    )
    adjusted_bars = (
        _with_market_level(bars.withColumn("level", F.log("close")), min_market_tickers)
        .withColumns({"move": _clipped_log_return(), "market_move": market_return})
        .withColumns(
            {
                "own_level": F.col("level") - beta * F.col("market_level"),
                "activity": F.log("volume"),
            }
        )
    )
    signals = adjusted_bars.select(
        "bar_id",
        "ticker",
        "date",
        _deviation_from_median("own_level").alias("close"),
        F.expr("ln(open) - ln(close) AS open"),
        F.expr("if(high < low, NULL, ln(high) - ln(greatest(open, close))) AS high"),
        F.expr("ln(least(open, close)) - ln(low) AS low"),
        F.when(F.col("volume") == 0, _ZERO_VOLUME_SIGNAL)
        .otherwise(_deviation_from_median("activity"))
        .alias("volume"),
    )

    def standardise(name, prior_scale, clip_limit):
        clipped = clip(name, -clip_limit, clip_limit)
        effective_count = F.count(name).over(ticker_window()) + _PRIOR_BARS
        mean = F.sum(clipped).over(ticker_window()) / effective_count
        mean_square = (
            F.sum(clipped**2).over(ticker_window()) + _PRIOR_BARS * prior_scale**2
        ) / effective_count
        return F.coalesce(
            (F.col(name) - mean) / F.sqrt(mean_square - mean**2),
            F.lit(_INVALID_BAR_SIGNAL),
        )

    return signals.withColumns(
        {name: standardise(name, *params) for name, params in SIGNALS.items()}
    )


def score_bars(
    bars: DataFrame, threshold: float = 12.0, min_market_tickers: int = 5
) -> DataFrame:
    """Return each clean bar's anomaly ``score``, its ``main_signal``, and whether the score exceeds ``threshold``.

    Normal bars score around 2. A bad close also distorts the signals derived from it, so it takes precedence as
    ``main_signal``. The market return is the daily median. With very few tickers, an error could shift that median
    and mask itself, so the market return is set to zero on days with fewer than ``min_market_tickers`` tickers.
    """
    signals = materialize(compute_standardised_signals(bars, min_market_tickers))
    inliers = signals.filter(
        " AND ".join(f"abs({name}) <= {_TYPICAL_SIGNAL_LIMIT}" for name in SIGNALS)
    )
    [moments] = inliers.selectExpr(
        *[f"ifnull(avg({a} * {b}), 0)" for a in SIGNALS for b in SIGNALS]
    ).collect()
    # Shrink towards the identity to keep the covariance invertible when signals are constant or collinear.
    covariance = 0.9 * np.reshape(moments, (len(SIGNALS), -1)) + 0.1 * np.eye(
        len(SIGNALS)
    )
    whitening = np.linalg.inv(np.linalg.cholesky(covariance))
    components = [
        " + ".join(f"{weight:.17e} * {name}" for weight, name in zip(row, SIGNALS))
        for row in whitening
    ]
    magnitudes = ", ".join(
        f"struct(abs({name}) AS size, '{name}' AS name)" for name in SIGNALS
    )
    return signals.selectExpr(
        "bar_id",
        "ticker",
        "date",
        f"sqrt({' + '.join(f'pow({component}, 2)' for component in components)}) AS score",
        f"if(abs(close) > {threshold}, 'close', greatest({magnitudes}).name) AS main_signal",
    ).withColumn("is_anomaly", F.col("score") > threshold)
