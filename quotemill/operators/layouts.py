"""Schema normalisation for price tables with different column names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import MissingInputError
from quotemill.functions.numbers import finite_or_null
from quotemill.operators.returns import with_padded_returns
from quotemill.session import repartition_by_size

# Accepted column names, in order of preference.
TICKER_COLUMN_ALIASES = ("ticker", "symbol", "Ticker", "SYMBOL")
CLOSE_COLUMN_ALIASES = ("close", "Close")

# Placeholder ticker for a single-series table with no ticker column.
UNKNOWN_TICKER = "UNKNOWN"


def require_columns(df: DataFrame, *names: str) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise MissingInputError(
            f"the price table has no {' or '.join(missing)} column; it has {df.columns}"
        )


def resolve_column_names(df: DataFrame) -> dict[str, str]:
    """Map ``date``, ``ticker``, ``close`` and ``ret_1d`` to their source column names, omitting missing columns."""
    aliases = {
        "date": ["date"],
        "ticker": TICKER_COLUMN_ALIASES,
        "close": CLOSE_COLUMN_ALIASES,
        "ret_1d": ["ret_1d"],
    }
    matches = {
        canonical: [name for name in names if name in df.columns]
        for canonical, names in aliases.items()
    }
    return {canonical: names[0] for canonical, names in matches.items() if names}


def standardize_columns(df: DataFrame) -> DataFrame:
    """Select ``date`` and, if present, ``ticker``, ``close``, ``ret_1d`` and ``row_id``, with canonical names and types."""
    require_columns(df, "date")
    source_names = resolve_column_names(df)
    columns = {"date": F.col("date").cast("date")}
    if ticker_col := source_names.get("ticker"):
        columns["ticker"] = F.col(ticker_col).cast("string")
    if close_col := source_names.get("close"):
        columns["close"] = finite_or_null(F.col(close_col).cast("double"))
    if "ret_1d" in df.columns:
        columns["ret_1d"] = finite_or_null(F.col("ret_1d").cast("double"))
    if "row_id" in df.columns:
        columns["row_id"] = F.col("row_id")
    return df.select(*[column.alias(name) for name, column in columns.items()])


def normalize_prices(df: DataFrame, by_ticker: bool = False) -> DataFrame:
    """Return ``(date, ticker, close, ret_1d)`` from any price table with one row per ticker and date.

    Stored returns are used if the table has both return and ticker columns. Otherwise returns are derived
    from forward-filled closes. Set ``by_ticker`` to partition by ticker for downstream window functions.
    """
    prices = standardize_columns(df)
    require_columns(prices, "close")
    if "ticker" not in prices.columns:
        prices = prices.drop("ret_1d").withColumn("ticker", F.lit(UNKNOWN_TICKER))
    if "ret_1d" not in prices.columns:
        prices = with_padded_returns(repartition_by_size(prices, "ticker"))
    elif by_ticker:
        prices = repartition_by_size(prices, "ticker")
    return prices.select("date", "ticker", "close", "ret_1d")
