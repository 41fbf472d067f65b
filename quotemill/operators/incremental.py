"""Incremental feature recomputation, limited to each ticker's rows from its earliest changed bar onward."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.operators.bars import date_ordered_window, ticker_window
from quotemill.operators.indicators import with_features
from quotemill.operators.tails import WARM_UP_BARS
from quotemill.schemas import FEATURE_COLUMNS, FEATURE_KEY

MAX_BROADCAST_TICKERS = 1_000_000


def earliest_change_dates(changed_keys: DataFrame) -> DataFrame:
    """Return each ticker's earliest ``date`` among the changed keys."""
    return changed_keys.groupBy("ticker").agg(F.min("date").alias("date"))


def changed_histories(bars: DataFrame, changes: DataFrame) -> DataFrame:
    """Return all bars of the tickers in :func:`earliest_change_dates`, with that date as ``first_change``.

    The full history is needed because the exponential means depend on every earlier bar of a ticker. The changed
    tickers are broadcast when there are few enough, to avoid shuffling the bars of unchanged tickers.
    """
    join_strategy = "broadcast" if changes.count() <= MAX_BROADCAST_TICKERS else "merge"
    return bars.join(
        changes.withColumnRenamed("date", "first_change").hint(join_strategy), "ticker"
    )


def _trim_to_required_history(histories: DataFrame) -> DataFrame:
    """Keep only the bars needed to recompute features from the first change onward.

    Trailing windows need only the last few bars before the change. The exponential means need all of them, but are
    used only where a window contains a null close, so only those tickers keep their full history.
    """
    last_dependent_date = F.lead("date", WARM_UP_BARS).over(date_ordered_window())
    return (
        histories.withColumn(
            "_in_window",
            last_dependent_date.isNull()
            | (last_dependent_date >= F.col("first_change")),
        )
        .withColumn(
            "_has_hole",
            F.bool_or(F.col("_in_window") & F.isnull("close")).over(ticker_window()),
        )
        .filter("_in_window OR _has_hole")
        .select(histories.columns)
    )


def affected_features(histories: DataFrame) -> DataFrame:
    """Recompute features from the first change onward. Expects :func:`changed_histories` output with ``ret_1d``."""
    features = with_features(_trim_to_required_history(histories))
    return features.filter("date >= first_change").select(
        *FEATURE_KEY, *FEATURE_COLUMNS
    )
