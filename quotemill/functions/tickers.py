"""Normalize user-entered ticker symbols."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_PADDING_PATTERN = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trim_whitespace(ticker: Column | str) -> Column:
    """Trim Unicode whitespace; ``trim`` alone would leave tabs and non-breaking spaces."""
    return F.regexp_replace(ticker, _PADDING_PATTERN, "")


def symbol_of(ticker: Column | str) -> Column:
    return F.upper(trim_whitespace(ticker))


def parse_watchlist(tickers: Column | str) -> Column:
    """Parse a comma-separated watchlist into an array of distinct, non-empty symbols."""
    return F.array_remove(
        F.array_distinct(F.transform(F.split(tickers, ","), symbol_of)), ""
    )
