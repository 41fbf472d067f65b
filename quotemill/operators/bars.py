"""Clean and deduplicate bars to one row per ticker and date.

Most operators start here. Duplicates are pre-aggregated before the shuffle by ticker, which removes skew:
even a ticker that makes up a third of the raw table ends up with at most one row per calendar day.
That bound makes per-ticker windows and arrays safe.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null
from quotemill.functions.weekdays import is_weekday
from quotemill.operators.keys import SALT_COLUMN, repartition_with_salt
from quotemill.schemas import PRICE_COLUMNS
from quotemill.session import repartition_by_size


def ticker_window(*partition_columns: str) -> WindowSpec:
    """Return an unordered window partitioned by ``partition_columns``, or by ``ticker`` if none are given."""
    return Window.partitionBy(*(partition_columns or ("ticker",)))


def date_ordered_window(*partition_columns: str) -> WindowSpec:
    """Return a per-series window ordered by date, with nulls last."""
    return ticker_window(*partition_columns).orderBy(F.asc_nulls_last("date"))


def expanding_window(*partition_columns: str) -> WindowSpec:
    """Return a window over the current row and all preceding rows of its series."""
    return date_ordered_window(*partition_columns).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def trailing_window(n_rows: int) -> WindowSpec:
    """Return a per-ticker window of ``n_rows`` rows ending at the current row, regardless of date gaps."""
    return date_ordered_window().rowsBetween(1 - n_rows, Window.currentRow)


def drop_null_keys(prices: DataFrame) -> DataFrame:
    """Drop raw rows with a null symbol or date."""
    return prices.filter(F.col("symbol").isNotNull() & F.col("date").isNotNull())


def clean_bars(prices: DataFrame, columns: Sequence[str] = ("close",)) -> DataFrame:
    """Return ``ticker``, ``date`` and ``columns`` from the most recently loaded bar for each key.

    Rows with a null symbol or date are dropped, and non-finite prices become null. The result is
    partitioned by ticker, so windows over it run in small tasks and need no further shuffle.
    """

    def latest_value(name):
        if name == "bar_id":
            return F.max(name)
        return F.max_by(
            finite_or_null(name) if name in PRICE_COLUMNS else name, "bar_id"
        )

    key_columns = ["ticker", "date"]
    salted_groups = repartition_with_salt(
        drop_null_keys(prices).withColumn("ticker", F.col("symbol")),
        key_columns,
        "bar_id",
    ).groupBy(*key_columns, SALT_COLUMN)
    candidates = salted_groups.agg(
        *[
            latest_value(name).alias(name)
            for name in dict.fromkeys([*columns, "bar_id"])
        ]
    )
    return (
        repartition_by_size(candidates, "ticker")
        .groupBy(*key_columns)
        .agg(*[latest_value(name).alias(name) for name in columns])
    )


def deduplicate_series(series: DataFrame) -> DataFrame:
    """Deduplicate a series that has no ticker or load order, keeping the maximum finite close per date."""
    return (
        series.filter(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.max(finite_or_null("close")).alias("close"))
    )


def resample_bars(bars: DataFrame) -> DataFrame:
    """Resample clean bars to Monday-to-Sunday weeks and calendar months, ignoring null values."""
    periods = F.create_map(
        F.lit("week"),
        F.date_sub("date", F.weekday("date")),
        F.lit("month"),
        F.trunc("date", "month"),
    )

    def date_if_not_null(name):
        return F.when(F.col(name).isNotNull(), F.col("date"))

    return (
        repartition_by_size(bars, "ticker")
        .select("*", F.explode(periods).alias("period", "period_start"))
        .groupBy("ticker", "period", "period_start")
        .agg(
            F.min_by("open", date_if_not_null("open")).alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.max_by("close", date_if_not_null("close")).alias("close"),
            F.try_sum("volume").alias("volume"),
            F.count("*").alias("n_bars"),
        )
    )


def build_weekday_panel(bars: DataFrame) -> DataFrame:
    """Return one row per ticker and weekday in its date range, with the close forward-filled.

    Each bar is exploded into the days up to the ticker's next bar, which avoids a calendar join.
    """
    forward_filled = bars.select(
        "ticker",
        F.col("date").alias("bar_date"),
        F.coalesce(
            F.date_sub(F.lead("date").over(date_ordered_window()), 1), "date"
        ).alias("last_day"),
        F.last("close", ignorenulls=True).over(expanding_window()).alias("known_close"),
        F.max(F.when(F.col("close").isNotNull(), F.col("date")))
        .over(expanding_window())
        .alias("close_date"),
    )
    return (
        forward_filled.withColumn(
            "date",
            F.explode(F.sequence(F.unix_date("bar_date"), F.unix_date("last_day"))),
        )
        .withColumn("date", F.date_from_unix_date("date"))
        .filter(is_weekday("date"))
        .select(
            "ticker",
            "date",
            F.col("known_close").alias("close"),
            "close_date",
            (F.col("date") == F.col("bar_date")).alias("has_bar"),
        )
    )
