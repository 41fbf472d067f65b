"""Cross-sectional rankings and statistics over all tickers on the same date.

The rows per date grow with the ticker universe, so no operator here holds them in memory or sorts them in
a single task (see :mod:`quotemill.operators.ranking`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import (
    finite_or_null,
    is_finite,
    relative_change,
    round_half_away_from_zero,
)
from quotemill.operators.bars import date_ordered_window
from quotemill.operators.indicators import MOMENTUM_LOOKBACK, momentum, with_features
from quotemill.operators.ranking import with_percentile, with_group_position
from quotemill.operators.returns import non_null_returns, with_next_return, with_returns
from quotemill.schemas import FEATURE_COLUMNS

_PERCENTILE_NAMES = {
    "rsi_14": "rsi_pct",
    "momentum_10d": "momentum_pct",
    "vol_21d": "vol_pct",
}


def rank_momentum_extremes(features: DataFrame, places: int = 10) -> DataFrame:
    """Return the top and bottom ``places`` tickers by momentum for each date.

    Spark applies a limit on ``row_number`` in each input task first, so only candidates are shuffled.
    """
    valid_features = features.filter(is_finite("momentum_10d"))

    def rank_side(side, sort_order):
        position = F.row_number().over(
            Window.partitionBy("date").orderBy(sort_order, "ticker")
        )
        ranked = valid_features.select(
            "date",
            F.lit(side).alias("side"),
            position.alias("position"),
            "ticker",
            "momentum_10d",
        )
        return ranked.filter(F.col("position") <= places)

    return rank_side("top", F.desc("momentum_10d")).unionByName(
        rank_side("bottom", F.asc("momentum_10d"))
    )


def compute_feature_percentiles(features: DataFrame) -> DataFrame:
    """Compute each feature's percentile rank among the day's finite values, for comparison across days and features."""
    df = features.select(
        "date",
        "ticker",
        *[
            finite_or_null(name).alias(pct_name)
            for name, pct_name in _PERCENTILE_NAMES.items()
        ],
    )
    for name in _PERCENTILE_NAMES.values():
        df = with_percentile(df, ["date"], name)
    return df


def compute_market_breadth(bars: DataFrame) -> DataFrame:
    """Compute daily advancer and decliner counts, the exact median return and the cumulative advance-decline line."""
    ranked = with_group_position(non_null_returns(bars), ["date"], ["ret_1d", "ticker"])
    daily = ranked.groupBy("date").agg(
        F.expr("count_if(ret_1d > 0) AS advancers"),
        F.expr("count_if(ret_1d < 0) AS decliners"),
        F.expr("count_if(ret_1d = 0) AS unchanged"),
        F.expr(
            "avg(ret_1d) FILTER (WHERE 2 * position BETWEEN group_rows AND group_rows + 2) AS median_return"
        ),
    )
    # The aggregate has one row per calendar day, so the unpartitioned window stays small.
    advance_decline_line = F.sum(F.col("advancers") - F.col("decliners")).over(
        Window.orderBy("date")
    )
    return daily.withColumn("advance_decline_line", advance_decline_line)


def compute_momentum_quintile_returns(
    bars: DataFrame, lookback: int = MOMENTUM_LOOKBACK, horizon: int = 5
) -> DataFrame:
    """Bucket each day's tickers into momentum quintiles and average their forward return over ``horizon`` bars."""
    forward_return = relative_change(
        F.lead("close", horizon).over(date_ordered_window()), "close"
    )
    signals = bars.select(
        "date",
        "ticker",
        momentum(lookback).alias("momentum"),
        forward_return.alias("forward"),
    )
    ranked = with_group_position(
        signals.filter("momentum IS NOT NULL"), ["date"], ["momentum", "ticker"]
    )
    return (
        ranked.filter("group_rows >= 5")
        .groupBy(
            "date",
            F.expr("int(5 * (position - 1) DIV group_rows) + 1").alias("quintile"),
        )
        .agg(
            F.count("*").alias("n_tickers"),
            F.count("forward").alias("n_forward"),
            F.avg("forward").alias("mean_forward_return"),
        )
    )


def compute_feature_rank_correlation(
    bars: DataFrame, min_tickers: int = 5, decimals: int = 8
) -> DataFrame:
    """Compute the daily Spearman correlation between each feature and the ticker's next return.

    Values are rounded to ``decimals`` places so that floating-point noise does not break ties.
    """
    features = with_features(with_next_return(with_returns(bars))).filter(
        "next_return IS NOT NULL"
    )
    pairs = (
        features.withColumns(
            {
                name: round_half_away_from_zero(name, decimals)
                for name in ("next_return", *FEATURE_COLUMNS)
            }
        )
        .select(
            "date",
            "ticker",
            "next_return",
            F.posexplode(F.array(*FEATURE_COLUMNS)).alias("feature", "signal"),
        )
        .filter("signal IS NOT NULL")
    )
    for name in ("signal", "next_return"):
        pairs = with_percentile(pairs, ["date", "feature"], name)
    # Percentile ranks have mean 0.5, and are exactly 0.5 if all values tie.
    x, y = "(signal - 0.5)", "(next_return - 0.5)"
    correlation = F.expr(
        f"try_divide(sum({x} * {y}), sqrt(sum({x} * {x}) * sum({y} * {y})))"
    )
    return (
        pairs.groupBy("date", "feature")
        .agg(F.count("*").alias("n_tickers"), correlation.alias("rank_correlation"))
        .filter(F.col("n_tickers") >= min_tickers)
        .withColumn("feature", F.lit(list(FEATURE_COLUMNS))[F.col("feature")])
    )


def approx_return_quantiles(
    returns: DataFrame,
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = 0.0004,
) -> DataFrame:
    """Compute approximate percentiles of each month's pooled returns using mergeable quantile sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    monthly = returns.groupBy(F.trunc("date", "month").alias("month_start")).agg(
        F.count("*").alias("n_returns"),
        F.percentile_approx("ret_1d", probabilities, int(1 / rank_error)).alias(
            "value"
        ),
    )
    return (
        monthly.withColumn("pct", F.lit(list(percentiles)))
        .select("month_start", "n_returns", F.inline(F.arrays_zip("pct", "value")))
        .select("month_start", "pct", "n_returns", "value")
    )
