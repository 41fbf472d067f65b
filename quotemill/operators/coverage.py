"""Weekday coverage, gap detection and freshness checks for each ticker.

``prices`` requires ``ticker`` and ``date`` columns; nulls and duplicate keys are allowed.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.bitsets import bitset_agg, count_distinct_in_word, word_index
from quotemill.functions.weekdays import (
    business_days_between,
    is_weekday,
    weekday_number_to_date,
    weekday_number,
    count_weekdays_inclusive,
)
from quotemill.operators.bars import date_ordered_window
from quotemill.session import task_count

# Data is stale when its latest date is more than this many business days from the as-of date.
MAX_BUSINESS_DAYS = 3

# Row limit and ticker filter for the missing-weekdays report.
TOP_GAPS_LIMIT = 10
HAS_WEEKDAYS = "ticker IS NOT NULL AND have_days > 0"


def build_weekday_calendar(prices: DataFrame) -> DataFrame:
    """Return every weekday from the table's first date through its last, as column ``d``."""
    date_range = prices.agg(
        F.sequence(F.unix_date(F.min("date")), F.unix_date(F.max("date"))).alias("days")
    )
    days = date_range.select(F.explode("days").alias("day"))
    return days.select(F.date_from_unix_date("day").alias("d")).filter(is_weekday("d"))


def expected_days() -> Column:
    """Count the weekdays from ``min_d`` through ``max_d``, or return 0 if the dates are null."""
    return F.coalesce(count_weekdays_inclusive("min_d", "max_d"), F.lit(0))


def compute_ticker_coverage(prices: DataFrame) -> DataFrame:
    """Return each ticker's first and last date, with the actual and expected weekday counts for that range."""
    epoch_day = F.unix_date("date")
    return (
        prices.filter(F.col("ticker").isNotNull())
        .groupBy("ticker", word_index(epoch_day))
        .agg(
            F.min("date").alias("min_d"),
            F.max("date").alias("max_d"),
            count_distinct_in_word(epoch_day, is_weekday("date")).alias("have_days"),
        )
        .groupBy("ticker")
        .agg(
            F.min("min_d").alias("min_d"),
            F.max("max_d").alias("max_d"),
            F.sum("have_days").alias("have_days"),
        )
        .withColumn("expected_days", expected_days())
    )


def worst_gaps(coverage: DataFrame, limit: int = TOP_GAPS_LIMIT) -> DataFrame:
    """Return the tickers from :func:`compute_ticker_coverage` with the most missing weekdays.

    Tickers with no weekday rows are excluded.
    """
    return (
        coverage.filter(HAS_WEEKDAYS)
        .selectExpr(
            "ticker",
            "min_d",
            "max_d",
            "have_days",
            "expected_days - have_days AS missing_weekdays_estimate",
        )
        .orderBy(F.desc("missing_weekdays_estimate"), "ticker")
        .limit(limit)
    )


def _distinct_ticker_days(prices: DataFrame) -> DataFrame:
    """Return the distinct non-null ``(ticker, date)`` keys, using bitsets to shuffle one bit per key."""
    epoch_day = F.unix_date("date")
    return (
        prices.filter("ticker IS NOT NULL AND date IS NOT NULL")
        .groupBy("ticker", word_index(epoch_day).alias("word"))
        .agg(bitset_agg(epoch_day).alias("bits"))
        .repartition(task_count(prices.sparkSession), "ticker")
        .withColumn("bit", F.expr("explode(sequence(0, 63))"))
        .filter("getbit(bits, bit) = 1")
        .selectExpr("ticker", "date_from_unix_date(64 * word + bit) AS date")
    )


def compute_calendar_coverage(prices: DataFrame) -> DataFrame:
    """Count the expected, present and missing tickers for each weekday.

    Each ticker adds 1 to the expected count on its first date and subtracts 1 after its last. A running sum
    of these deltas avoids a range join between ticker date ranges and the calendar.
    """
    ticker_days = _distinct_ticker_days(prices)
    deltas = (
        ticker_days.groupBy("ticker")
        .agg(F.min("date").alias("min_d"), F.max("date").alias("max_d"))
        .selectExpr("stack(2, min_d, 1, date_add(max_d, 1), -1) AS (d, step)")
    )
    events = deltas.unionByName(
        ticker_days.selectExpr("date AS d", "1 AS present"), allowMissingColumns=True
    ).unionByName(
        build_weekday_calendar(prices).withColumn("listed", F.lit(True)),
        allowMissingColumns=True,
    )
    # The aggregate has one row per calendar day, so the unpartitioned window stays small.
    daily = events.groupBy("d").agg(
        F.sum("step").alias("step"),
        F.count("present").alias("present_tickers"),
        F.max("listed").alias("listed"),
    )
    return (
        daily.withColumn(
            "expected_tickers",
            F.coalesce(F.sum("step").over(Window.orderBy("d")), F.lit(0)),
        )
        .filter("listed")
        .selectExpr(
            "d",
            "expected_tickers",
            "present_tickers",
            "expected_tickers - present_tickers AS missing_tickers",
        )
    )


def find_missing_trading_days(prices: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Count each ticker's present and missing trading days, inferring holidays from the data.

    A trading day is a weekday on which more than ``min_share`` of the expected tickers have a row. A ticker
    is expected on every trading day from its first date through its last, even if those dates are weekends.
    """
    # There is at most one row per calendar day, so the unpartitioned window and the broadcasts stay small.
    is_open = F.col("present_tickers") > min_share * F.col("expected_tickers")
    trading_days = compute_calendar_coverage(prices).select(
        F.col("d").alias("date"), is_open.alias("is_open")
    )
    dates = (
        prices.select("date")
        .distinct()
        .join(trading_days, "date", "full")
        .fillna(False)
    )
    cumulative_trading_days = F.count_if("is_open").over(Window.orderBy("date"))
    trading_calendar = dates.filter("date IS NOT NULL").withColumn(
        "through", cumulative_trading_days
    )
    return (
        prices.select("ticker", "date")
        .filter("ticker IS NOT NULL")
        .distinct()
        .join(F.broadcast(trading_calendar), "date", "left")
        .groupBy("ticker")
        .agg(
            F.count_if("is_open").alias("have_days"),
            F.expr(
                "ifnull(max(through) - min(through - int(is_open)) - count_if(is_open), 0) AS missing_days"
            ),
        )
    )


def find_missing_weekday_ranges(prices: DataFrame) -> DataFrame:
    """Find each ticker's ranges of consecutive missing weekdays from adjacent rows, without enumerating the days."""
    window = date_ordered_window()
    is_endpoint = (
        F.lag("date").over(window).isNull() | F.lead("date").over(window).isNull()
    )
    # A weekend bar does not split a gap, but it can start or end the ticker's date range.
    boundary_dates = (
        _distinct_ticker_days(prices)
        .withColumn("counts", is_weekday("date") | is_endpoint)
        .filter("counts")
    )
    return (
        boundary_dates.withColumn("previous", F.lag("date").over(window))
        .withColumns(
            {
                "start": weekday_number(F.date_add("previous", 1)),
                "stop": weekday_number("date"),
            }
        )
        .filter("stop > start")
        .select(
            "ticker",
            weekday_number_to_date(F.col("start")).alias("gap_start"),
            weekday_number_to_date(F.col("stop") - 1).alias("gap_end"),
            (F.col("stop") - F.col("start")).alias("n_weekdays"),
        )
    )


def _with_staleness(
    last_dates: DataFrame, as_of: datetime.date, max_days: int
) -> DataFrame:
    return last_dates.withColumn(
        "business_days_since_max_date", business_days_between("max_date", F.lit(as_of))
    ).withColumn(
        "stale",
        F.coalesce(F.col("business_days_since_max_date") > max_days, F.lit(True)),
    )


def compute_freshness(
    prices: DataFrame, as_of: datetime.date, max_days: int = MAX_BUSINESS_DAYS
) -> DataFrame:
    """Return one row with the table's latest date, its business-day distance from ``as_of`` and a ``stale`` flag."""
    return _with_staleness(prices.agg(F.max("date").alias("max_date")), as_of, max_days)


def compute_ticker_freshness(
    prices: DataFrame, as_of: datetime.date, max_days: int = MAX_BUSINESS_DAYS
) -> DataFrame:
    """Return the :func:`compute_freshness` metrics for each ticker."""
    last_dates = (
        prices.filter(F.col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(F.max("date").alias("max_date"))
    )
    return _with_staleness(last_dates, as_of, max_days)
