"""Incremental feature computation from a ticker's most recent bars instead of its full history.

Rolling windows need only the bars just before a row, but EWMAs depend on every bar back to the first.
A *tail* is therefore a ticker's most recent bars, with the EWMA ``state`` stored on the first of them. A tail that
covers the full history has no state.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.bars import (
    date_ordered_window,
    ticker_window,
    expanding_window,
)
from quotemill.operators.indicators import (
    MOMENTUM_LOOKBACK,
    RSI_PERIOD,
    VOLATILITY_WINDOW,
    relative_strength_index,
    with_gain_loss,
    with_momentum_and_volatility,
    with_rolling_gain_loss,
)
from quotemill.operators.returns import with_returns
from quotemill.operators.smoothing import with_exponential_means

# Features computed from a tail are only valid after this many bars.
WARM_UP_BARS = max(RSI_PERIOD, MOMENTUM_LOOKBACK, VOLATILITY_WINDOW)

# The gain and loss EWMAs, the number of price changes observed, and the number of rows since the last one.
_STATE_SCHEMA = "struct<gain: double, loss: double, changes: bigint, idle_rows: int>"


def with_null_state(bars: DataFrame) -> DataFrame:
    """Add a null ``state`` to bars that start a history or follow a tail."""
    return bars.withColumn("state", F.lit(None).cast(_STATE_SCHEMA))


def with_resumed_features(bars: DataFrame) -> DataFrame:
    """Add ``ret_1d`` and the stored features to tails and subsequent bars, and compute ``state`` for every row."""
    indicators = with_momentum_and_volatility(
        with_gain_loss(with_returns(bars)), [MOMENTUM_LOOKBACK], [VOLATILITY_WINDOW]
    )
    # An EWMA starts at its first input, and a series' first row has no price change, so seeding it overwrites nothing.
    seeds = {
        "gain": "state.gain",
        "loss": "state.loss",
        "change_row": "1 - state.idle_rows",
    }
    seeded = indicators.withColumns(
        {name: F.expr(f"ifnull({name}, {seed})") for name, seed in seeds.items()}
    )
    with_counts = with_rolling_gain_loss(seeded).withColumns(
        {
            "changes": F.sum(
                F.expr("ifnull(state.changes, int(change_row IS NOT NULL))")
            ).over(expanding_window()),
            "idle_rows": F.row_number().over(date_ordered_window())
            - F.max("change_row").over(expanding_window()),
        }
    )
    means = with_exponential_means(
        with_counts,
        {"ewm_gain": "gain", "ewm_loss": "loss"},
        "change_row",
        1 / RSI_PERIOD,
        1,
    )
    gain, loss = (
        F.expr(f"ifnull(avg_{x}, if(changes >= {RSI_PERIOD}, ewm_{x}, NULL))")
        for x in ("gain", "loss")
    )
    return means.withColumn(
        "state",
        F.struct("ewm_gain", "ewm_loss", "changes", "idle_rows").cast(_STATE_SCHEMA),
    ).select(
        *bars.columns,
        "ret_1d",
        relative_strength_index(gain, loss).alias("rsi_14"),
        "momentum_10d",
        "vol_21d",
    )


def extract_tails(features: DataFrame, tail_length: int) -> DataFrame:
    """Keep each ticker's last ``tail_length`` rows of :func:`with_resumed_features`, with state on the first only.

    A tail supports updates to bars after ``warm_on``. Shorter tails have a null ``warm_on`` and support any update.
    """
    position = (
        F.row_number().over(date_ordered_window())
        - F.count("*").over(ticker_window())
        + tail_length
    )
    warm_up_end_date = F.max(
        F.when(F.col("place") == WARM_UP_BARS, F.col("date"))
    ).over(ticker_window())
    return (
        features.withColumn("place", position)
        .filter("place >= 1")
        .withColumn("state", F.when(F.col("place") == 1, F.col("state")))
        .withColumn(
            "warm_on",
            F.when(F.min("place").over(ticker_window()) == 1, warm_up_end_date),
        )
        .drop("place")
    )
