"""Simple returns between consecutive bars."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null, relative_change
from quotemill.operators.bars import date_ordered_window, expanding_window
from quotemill.operators.slicing import with_lag


def with_returns(
    bars: DataFrame, series_col: str = "ticker", price: str = "close"
) -> DataFrame:
    """Add ``ret_1d`` to bars that are unique per series and date.

    The return is null on a series' first row, if the current or previous price is null, or if the previous is zero.
    """
    return bars.withColumn(
        "ret_1d",
        relative_change(price, F.lag(price).over(date_ordered_window(series_col))),
    )


def with_padded_returns(bars: DataFrame) -> DataFrame:
    """Add the forward-filled ``filled_close`` and its ``ret_1d``, so a missing close has a return of 0."""
    filled = bars.withColumn(
        "filled_close", F.last("close", ignorenulls=True).over(expanding_window())
    )
    return with_returns(filled, price="filled_close")


def with_next_return(bars: DataFrame) -> DataFrame:
    """Add ``next_date`` and ``next_return``, the date and the return of the ticker's next row."""
    window = date_ordered_window()
    return bars.withColumns(
        {
            "next_date": F.lead("date").over(window),
            "next_return": relative_change(F.lead("close").over(window), "close"),
        }
    )


def non_null_returns(bars: DataFrame) -> DataFrame:
    """Compute ``(ticker, date, ret_1d)`` from clean bars, dropping null returns."""
    return (
        with_returns(bars)
        .filter(F.col("ret_1d").isNotNull())
        .select("ticker", "date", "ret_1d")
    )


def with_row_returns(prices: DataFrame, series_col: str) -> DataFrame:
    """Add ``ret_1d`` to rows that may have null or duplicate keys, keeping every row.

    Each series is ordered by date, close and, if present, volume, nulls last; null series keys form one series.
    Duplicates make its length unbounded, so it is processed in slices. An optional ``row_id`` column
    allows even identical rows to be distributed across tasks.
    """
    order_cols = [
        name for name in ("date", "close", "volume", "row_id") if name in prices.columns
    ]
    lagged = with_lag(
        prices.withColumn("close", finite_or_null("close")),
        [series_col],
        order_cols,
        "close",
        "_previous",
    )
    return lagged.withColumn("ret_1d", relative_change("close", "_previous")).drop(
        "_previous"
    )


def attach_returns(prices: DataFrame, returns: DataFrame) -> DataFrame:
    """Left-join ``ret_1d`` from a separate table that is unique per date and ticker."""
    return prices.join(
        returns.select("date", "ticker", "ret_1d"), ["date", "ticker"], "left"
    )
