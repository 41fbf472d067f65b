"""Serving-layer queries: summaries, latest cross-sections and histories."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import finite_or_null, relative_change
from quotemill.operators.keys import in_key_order
from quotemill.operators.ranking import with_global_position
from quotemill.operators.returns import with_row_returns
from quotemill.operators.slicing import (
    nulls_last_sort_key,
    lag_across_slices,
    with_slices,
)
from quotemill.schemas import FEATURE_COLUMNS, FEATURE_KEY
from quotemill.session import materialize

HISTORY_COLUMNS = ("date", "ticker", "close", "ret_1d", *FEATURE_COLUMNS)
PREVIEW_ROWS = 5


def warehouse_summary(raw: DataFrame) -> DataFrame:
    """Return one row with the raw table's row count, exact distinct symbol count and latest date."""
    return raw.agg(
        F.count("*").alias("total_rows"),
        F.count_distinct("symbol").alias("symbols"),
        F.max("date").alias("max_date"),
    )


def preview_candidates(prices: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Filter out symbols that sort too late for :func:`preview_prices`, enabling data skipping on sorted files.

    The maximum symbol of any ``rows`` rows is an upper bound for the first ``rows`` rows, regardless of file layout.
    """
    symbols = [row.symbol for row in prices.select("symbol").dropna().take(rows)]
    return (
        prices.filter(F.col("symbol") <= max(symbols, default=""))
        if len(symbols) == rows
        else prices
    )


def preview_prices(raw: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first fact rows. They include their own predecessors, so returns are computed after the limit."""
    sort_cols = [
        F.asc_nulls_last(name) for name in ("symbol", "date", "close", "volume")
    ]
    first_rows = (
        raw.select("symbol", "date", finite_or_null("close").alias("close"), "volume")
        .orderBy(*sort_cols)
        .limit(rows)
    )
    window = Window.partitionBy("symbol").orderBy(*sort_cols)
    derived_cols = {
        "ret_1d": relative_change("close", F.lag("close").over(window)),
        "place": F.row_number().over(window),
    }
    return (
        first_rows.withColumns(derived_cols)
        .orderBy(sort_cols[0], "place")
        .drop("place")
    )


def recent_features(features: DataFrame, rows: int = 10) -> DataFrame:
    return features.orderBy(F.desc("date"), "ticker").limit(rows)


def latest_date(df: DataFrame) -> DataFrame:
    return df.agg(F.max("date").alias("max_date"))


def last_day(df: DataFrame) -> Column:
    """Return the table's latest date as a literal, so filters on it can be pushed down to the scan."""
    [(epoch_day,)] = latest_date(df).select(F.unix_date("max_date")).collect()
    return F.date_from_unix_date(F.lit(epoch_day))


def filter_to_latest_date(df: DataFrame) -> DataFrame:
    """Keep the rows on the latest date of the whole table; tickers that end earlier are excluded."""
    return df.filter(F.col("date") == last_day(df))


def latest_prices(prices: DataFrame) -> DataFrame:
    """Get closes and returns on the table's latest date.

    If returns are not stored, only each ticker's last row before that date is needed to compute them.
    A single aggregation finds it along with the latest rows, without shuffling the history.
    """
    if "ret_1d" in prices.columns:
        return filter_to_latest_date(prices)
    is_latest = F.col("date") == last_day(prices)
    row_id = F.col("row_id") if "row_id" in prices.columns else F.lit(0)
    # A ticker's earlier rows form one group, and each of its latest rows forms its own.
    latest_and_previous = materialize(
        prices.filter("date IS NOT NULL")
        .groupBy(
            "ticker",
            F.when(is_latest, row_id).alias("row_id"),
            F.when(is_latest, F.col("close")),
        )
        .agg(
            F.max(nulls_last_sort_key(["date", "close"])).alias("last_row"),
            F.count_if(is_latest).alias("copies"),
        )
        .selectExpr(
            "last_row.date",
            "ticker",
            "last_row.close",
            "row_id",
            "explode(sequence(1, greatest(copies, 1)))",
        )
        .drop("col")
    )
    return with_row_returns(latest_and_previous, "ticker").filter("row_id IS NOT NULL")


def price_feature_history(prices: DataFrame, features: DataFrame) -> DataFrame:
    """Left-join stored features onto prices by date and ticker."""
    return prices.join(
        features.select(*FEATURE_KEY, *FEATURE_COLUMNS), list(FEATURE_KEY), "left"
    )


def sort_for_display(rows: DataFrame) -> DataFrame:
    """Sort by ticker and date. The extra sort keys let Spark split duplicates of one key across tasks."""
    return in_key_order(rows, ["ticker", "date", "close"])


def history_for_display(prices: DataFrame, features: DataFrame) -> DataFrame:
    """Return :func:`price_feature_history` in display order, adding row-to-row returns if none are stored.

    Returns are computed after the join, so a single shuffle both sorts the rows and co-locates each slice.
    """
    if "ret_1d" in prices.columns:
        return sort_for_display(price_feature_history(prices, features)).select(
            *HISTORY_COLUMNS
        )
    order_cols = [
        name for name in ("date", "close", "row_id") if name in prices.columns
    ]
    sliced = with_slices(prices, ["ticker"], order_cols).selectExpr(
        *prices.columns, "_slice", "_cut_before.close AS _last"
    )
    partition_cols = ["_nameless", "ticker", "_slice"]
    previous_close = lag_across_slices(
        partition_cols[:2], order_cols, "close", F.col("_last")
    )
    return (
        price_feature_history(sliced, features)
        .withColumn("_nameless", F.isnull("ticker"))
        .repartitionByRange(*partition_cols)
        .withColumn("ret_1d", relative_change("close", previous_close))
        .sortWithinPartitions(*partition_cols, *map(F.asc_nulls_last, order_cols))
        .select(*HISTORY_COLUMNS)
    )


def list_tickers(prices: DataFrame) -> DataFrame:
    """Return the distinct tickers with their ``position`` in code-point order."""
    return with_global_position(
        prices.select("ticker").filter(F.col("ticker").isNotNull()).distinct(),
        ["ticker"],
    )


def with_last_known_features(bars: DataFrame, features: DataFrame) -> DataFrame:
    """Join each clean bar to its ticker's latest feature row on or before its date, and add that row's age.

    This as-of join unions the two tables and forward-fills features by date, so each row is
    shuffled once and no bar matches more than one candidate.
    """
    feature_struct = F.struct(F.col("date").alias("feature_date"), *FEATURE_COLUMNS)
    timeline = bars.select(
        "ticker", "date", "close", F.lit(True).alias("is_bar")
    ).unionByName(
        features.select(
            "ticker",
            "date",
            F.lit(False).alias("is_bar"),
            feature_struct.alias("known"),
        ),
        allowMissingColumns=True,
    )
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy("date", "is_bar")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline.withColumn(
            "known", F.last("known", ignorenulls=True).over(fill_window)
        )
        .filter("is_bar")
        .selectExpr(
            "ticker",
            "date",
            "close",
            "known.feature_date",
            "datediff(date, known.feature_date) AS age_days",
            *[f"known.{name}" for name in FEATURE_COLUMNS],
        )
    )
