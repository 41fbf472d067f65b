"""Data quality checks for nulls, duplicate keys, implausible bars and stale features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import INFINITY, finite_or_null
from quotemill.functions.weekdays import is_weekday
from quotemill.operators.bars import date_ordered_window
from quotemill.operators.coverage import expected_days
from quotemill.operators.keys import SALT_COLUMN, repartition_with_salt
from quotemill.operators.returns import with_returns
from quotemill.schemas import FEATURE_COLUMNS, FEATURE_KEY
from quotemill.session import repartition_by_size

# The name under which each feature's null count is reported.
FEATURE_NULL_CHECKS = {
    "rsi_14": "null_rsi",
    "momentum_10d": "null_mom",
    "vol_21d": "null_vol",
}


def _days_with_stored_returns(prices: DataFrame, daily_aggs: list[Column]) -> DataFrame:
    sort_key = (
        F.coalesce("close", F.lit(INFINITY)) if "close" in prices.columns else F.lit(0)
    )
    is_null_return = F.col("ret_1d").isNull()
    return prices.groupBy("ticker", "date").agg(
        *daily_aggs,
        F.count_if(is_null_return).alias("null_returns"),
        F.min(F.when(is_null_return, sort_key))
        .eqNullSafe(F.min(sort_key))
        .alias("opens_with_null_return"),
    )


def _days_with_derived_returns(
    prices: DataFrame, daily_aggs: list[Column]
) -> DataFrame:
    """Count null returns per ticker and date without computing the returns.

    Rows within a day are ordered by close, nulls last. A row's return is null if its own close is null, if the previous
    close is zero, or if it is the day's first row and the previous day did not end with a non-null, non-zero close.
    """
    daily_stats = prices.groupBy("ticker", "date").agg(
        *daily_aggs,
        F.expr("count_if(close = 0) AS zeros"),
        F.max("close").alias("highest"),
    )
    has_valid_last_close = F.expr("null_close = 0 AND highest != 0")
    return daily_stats.withColumn(
        "follows_usable",
        F.lag(has_valid_last_close, 1, False).over(date_ordered_window()),
    ).selectExpr(
        "*",
        "null_close + zeros - int(highest <=> 0) + int(highest IS NOT NULL AND NOT follows_usable) AS null_returns",
        "highest IS NULL OR NOT follows_usable AS opens_with_null_return",
    )


def ticker_profiles(prices: DataFrame) -> DataFrame:
    """Compute all per-ticker statistics for the quality checks in a single scan.

    ``prices`` must have ``ticker`` and ``date`` and may have ``close`` and ``ret_1d``; counts that depend on a missing
    column are omitted. Null tickers form one group. Rows are pre-aggregated by ticker and date,
    so duplicates are counted but never shuffled.
    """
    daily_aggs = [F.count("*").alias("n_rows")]
    ticker_aggs = [
        F.sum("n_rows").alias("n_rows"),
        F.expr("sum(if(date IS NULL, n_rows, 0)) AS null_date"),
        F.expr("count_if(n_rows > 1) AS n_dupes"),
        F.min("date").alias("min_d"),
        F.max("date").alias("max_d"),
        F.count_if(is_weekday("date")).alias("have_days"),
    ]
    if "close" in prices.columns:
        daily_aggs.append(F.expr("count_if(close IS NULL) AS null_close"))
        ticker_aggs.append(F.sum("null_close").alias("null_close"))

    if "ret_1d" in prices.columns:
        daily_stats = _days_with_stored_returns(prices, daily_aggs)
    elif "close" in prices.columns:
        daily_stats = _days_with_derived_returns(prices, daily_aggs)
    else:
        daily_stats = prices.groupBy("ticker", "date").agg(*daily_aggs)

    if "null_returns" in daily_stats.columns:
        first_row_null_sql = f"bigint(min_by(opens_with_null_return, ifnull(unix_date(date), {2**31 - 1})))"
        ticker_aggs.append(
            F.expr(
                f"sum(null_returns) - {first_row_null_sql} AS null_ret_1d_excl_first"
            )
        )
        ticker_aggs.append(F.expr(f"{first_row_null_sql} AS null_ret_1d_first_rows"))
    return (
        daily_stats.groupBy("ticker")
        .agg(*ticker_aggs)
        .withColumn("expected_days", expected_days())
    )


def null_totals(profiles: DataFrame) -> list[Column]:
    """Build aggregate expressions that roll up :func:`ticker_profiles` into table-level null counts."""
    count_exprs = {
        "null_date": "null_date",
        "null_ticker": "if(ticker IS NULL, n_rows, 0)",
    }
    for name in ("null_close", "null_ret_1d_excl_first", "null_ret_1d_first_rows"):
        if name in profiles.columns:
            count_exprs[name] = name
    return [
        F.expr(f"ifnull(sum({count_expr}), 0) AS {name}")
        for name, count_expr in count_exprs.items()
    ]


def null_profile(prices: DataFrame) -> DataFrame:
    """Return one row of null counts. A ticker's first row cannot have a return, so those nulls are counted separately."""
    profiles = ticker_profiles(prices)
    return profiles.agg(*null_totals(profiles))


def null_profile_by_ticker(prices: DataFrame) -> DataFrame:
    """Return each ticker's null counts and whether they would fail the quality gate."""
    return ticker_profiles(prices).selectExpr(
        "ticker",
        "n_rows",
        "null_date",
        "null_close",
        "null_ret_1d_excl_first",
        "ticker IS NULL OR null_date + null_close + null_ret_1d_excl_first > 0 AS failed",
    )


def feature_nulls(features: DataFrame) -> DataFrame:
    """Return one row with the count of null or non-finite values in each feature column present."""
    checks = {
        name: check
        for name, check in FEATURE_NULL_CHECKS.items()
        if name in features.columns
    }
    null_counts = [
        F.count_if(finite_or_null(name).isNull()).alias(check)
        for name, check in checks.items()
    ]
    return features.agg(F.count("*"), *null_counts).select(*checks.values())


def duplicate_keys(raw: DataFrame) -> DataFrame:
    """Find duplicate keys in the raw table. ``n_closes`` above 1 indicates conflicting closes rather than exact duplicates."""
    key = ["date", "ticker"]
    bars = raw.select(
        "date",
        F.col("symbol").alias("ticker"),
        finite_or_null("close").alias("close"),
        "bar_id",
    )
    partial_counts = (
        repartition_with_salt(bars, key, "bar_id")
        .groupBy(*key, SALT_COLUMN, "close")
        .agg(F.count("*").alias("n_rows"), F.max("bar_id").alias("bar_id"))
    )
    return (
        repartition_by_size(partial_counts, *key)
        .groupBy(*key)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count_distinct("close").alias("n_closes"),
            F.max("bar_id").alias("last_bar_id"),
        )
        .filter("n_rows > 1")
    )


def suspect_bars(bars: DataFrame, max_move: float = 0.5) -> DataFrame:
    """Return one row per clean bar and plausibility rule it violates. Nulls never count as violations."""
    rules = {
        "nonpositive_price": "least(open, high, low, close) <= 0",
        "high_below_low": "high < low",
        "outside_range": "greatest(open, close) > high OR least(open, close) < low",
        "negative_volume": "volume < 0",
        "large_move": f"abs(ret_1d) > {max_move}",
    }
    violations = F.array(
        *[F.when(F.expr(condition), rule) for rule, condition in rules.items()]
    )
    return (
        with_returns(bars)
        .filter(" OR ".join(rules.values()))
        .select(
            "bar_id",
            F.explode(F.array_compact(violations)).alias("rule"),
            "ticker",
            "date",
        )
    )


def reconcile_features(
    computed: DataFrame, stored: DataFrame, tolerance: float = 1e-6
) -> DataFrame:
    """Count each ticker's stored feature rows that are missing, orphaned, current or outdated."""
    expected = computed.select(*FEATURE_KEY, F.struct(*FEATURE_COLUMNS).alias("fresh"))
    actual = stored.select(
        *FEATURE_KEY,
        F.struct(*[finite_or_null(name).alias(name) for name in FEATURE_COLUMNS]).alias(
            "kept"
        ),
    )
    values_match = " AND ".join(
        f"ifnull(abs(fresh.{name} - kept.{name}) <= {tolerance}D, fresh.{name} <=> kept.{name})"
        for name in FEATURE_COLUMNS
    )
    keys_match = "fresh IS NOT NULL AND kept IS NOT NULL"
    return (
        expected.join(actual, list(FEATURE_KEY), "full")
        .groupBy("ticker")
        .agg(
            F.expr("count_if(kept IS NULL) AS n_missing"),
            F.expr("count_if(fresh IS NULL) AS n_orphaned"),
            F.expr(f"count_if({keys_match} AND {values_match}) AS n_current"),
            F.expr(f"count_if({keys_match} AND NOT ({values_match})) AS n_outdated"),
        )
    )
