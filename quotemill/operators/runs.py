"""Detect runs of consecutive rows with the same value (gaps and islands)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import is_finite
from quotemill.operators.bars import date_ordered_window


def find_runs(df: DataFrame, value_col: str, min_rows: int = 1) -> DataFrame:
    """Return the first row of each maximal run of a ticker's rows with the same non-null ``value_col``.

    Adds ``n_rows``, ``last_date`` and ``next_date``, the date of the row after the run. The first pass keeps
    only each run's first and last rows, so the second is cheap regardless of run length.
    """
    window = date_ordered_window()
    flagged = df.withColumns(
        {
            "_row": F.row_number().over(window).cast("bigint"),
            "_starts": ~F.lag(value_col).over(window).eqNullSafe(F.col(value_col)),
            "_ends": ~F.lead(value_col).over(window).eqNullSafe(F.col(value_col)),
            "_next_date": F.lead("date").over(window),
        }
    )
    boundaries = flagged.filter(F.col(value_col).isNotNull()).filter(
        "_starts != _ends" if min_rows > 1 else "_starts OR _ends"
    )

    def get_run_end_value(name):
        return F.when(F.col("_ends"), F.col(name)).otherwise(F.lead(name).over(window))

    run_stats = boundaries.withColumns(
        {
            "n_rows": get_run_end_value("_row") - F.col("_row") + 1,
            "last_date": get_run_end_value("date"),
            "next_date": get_run_end_value("_next_date"),
        }
    )
    return run_stats.filter(f"_starts AND n_rows >= {min_rows}").select(
        *df.columns, "n_rows", "last_date", "next_date"
    )


def stale_close_runs(bars: DataFrame, min_bars: int = 5) -> DataFrame:
    """Find runs in which a ticker's close is constant, a sign of a stale feed."""
    return find_runs(bars, "close", min_bars).selectExpr(
        "ticker", "date AS first_date", "last_date", "close", "n_rows AS n_bars"
    )


def rsi_zone_entries(
    features: DataFrame, oversold: float = 30, overbought: float = 70
) -> DataFrame:
    """Find each ticker's overbought and oversold runs. Rows without an RSI are skipped and do not end a run."""
    rsi = F.col("rsi_14")
    zone = F.when(rsi > overbought, "overbought").when(rsi < oversold, "oversold")
    rsi_zones = features.filter(is_finite(rsi)).select(
        "ticker", "date", rsi, zone.alias("zone")
    )
    return find_runs(rsi_zones, "zone").selectExpr(
        "ticker",
        "date AS entry_date",
        "zone",
        "rsi_14 AS entry_rsi",
        "n_rows",
        "next_date AS exit_date",
    )
