"""The data quality gate and diagnostic reports for investigating its results."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import coverage, drift, quality, runs
from quotemill.operators.indicators import compute_features
from quotemill.operators.layouts import standardize_columns
from quotemill.operators.returns import with_returns
from quotemill.plans.quality import run_quality_gate
from quotemill.queries.inputs import (
    BAR_FEATURES_SQL,
    BARS_SQL,
    PRICE_ROWS_SQL,
    PRICES_SQL,
    finite_sql,
    read_bars,
    create_temp_warehouse,
)
from quotemill.schemas import FEATURE_COLUMNS, PRICE_COLUMNS
from quotemill.sources.tables import read_table

# Default as-of dates for checks on the price table and the index series.
PRICES_AS_OF = datetime.date(2024, 12, 4)
INDEX_AS_OF = datetime.date(2024, 12, 5)


def _read_price_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_columns(read_table(spark, data_dir, "equity_prices"))


def _weekdays_sql(start_date: str, end_date: str) -> str:
    return f"[day::DATE FOR day IN generate_series({start_date}, {end_date}, INTERVAL 1 DAY) IF isodow(day) <= 5]"


def _business_days_sql(date_expr: str, as_of: datetime.date) -> str:
    weekdays = _weekdays_sql(
        f"least({date_expr}, DATE '{as_of}')",
        f"greatest({date_expr}, DATE '{as_of}') - 1",
    )
    return f"if({date_expr} IS NULL, NULL, len({weekdays}))"


def weekday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every weekday from the price table's first date through its last."""
    return coverage.build_weekday_calendar(_read_price_rows(spark, data_dir))


WEEKDAY_CALENDAR_SQL = (
    f"SELECT unnest({_weekdays_sql('min(date)', 'max(date)')}) AS d FROM equity_prices"
)


def ticker_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's date range with its actual and expected weekday counts."""
    return coverage.compute_ticker_coverage(_read_price_rows(spark, data_dir))


TICKER_COVERAGE_SQL = f"""SELECT *, coalesce(len({_weekdays_sql("min_d", "max_d")}), 0) AS expected_days FROM (
    SELECT symbol AS ticker, min(date) AS min_d, max(date) AS max_d,
        count(DISTINCT date) FILTER (isodow(date) <= 5) AS have_days
    FROM equity_prices WHERE symbol IS NOT NULL GROUP BY symbol
)"""


def date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten tickers with the most missing weekdays within their own date range."""
    return coverage.worst_gaps(ticker_coverage(spark, data_dir))


DATE_GAPS_SQL = f"""SELECT ticker, min_d, max_d, have_days, expected_days - have_days AS missing_weekdays_estimate
FROM ({TICKER_COVERAGE_SQL}) WHERE have_days > 0 ORDER BY missing_weekdays_estimate DESC, ticker LIMIT 10"""


def weekday_calendar_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count expected and present tickers per weekday to reveal holidays and outages."""
    return coverage.compute_calendar_coverage(_read_price_rows(spark, data_dir))


_EXPECTED_DAYS_SQL = f"""due AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY d) AS day_no,
        EXISTS (FROM equity_prices p WHERE p.symbol = ticker AND p.date = d) AS present
    FROM (SELECT ticker, unnest({_weekdays_sql("min_d", "max_d")}) AS d FROM ({TICKER_COVERAGE_SQL}))
)"""
CALENDAR_COVERAGE_SQL = f"""WITH {_EXPECTED_DAYS_SQL}
SELECT d, count(ticker) AS expected_tickers, count(*) FILTER (present) AS present_tickers,
    count(*) FILTER (NOT present) AS missing_tickers
FROM ({WEEKDAY_CALENDAR_SQL}) LEFT JOIN due USING (d) GROUP BY d"""


def missing_weekday_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's consecutive missing weekdays as date ranges to backfill."""
    return coverage.find_missing_weekday_ranges(_read_price_rows(spark, data_dir))


MISSING_RANGES_SQL = f"""WITH {_EXPECTED_DAYS_SQL}
SELECT ticker, min(d) AS gap_start, max(d) AS gap_end, count(*) AS n_weekdays
FROM (SELECT *, day_no - row_number() OVER (PARTITION BY ticker ORDER BY d) AS gap FROM due WHERE NOT present)
GROUP BY ticker, gap"""


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ticker's missing days, excluding days when most of the market was closed."""
    return coverage.find_missing_trading_days(_read_price_rows(spark, data_dir))


MISSING_TRADING_DAYS_SQL = f"""WITH trading AS (
    SELECT d FROM ({CALENDAR_COVERAGE_SQL}) WHERE 2 * present_tickers > expected_tickers
), spans AS (
    SELECT symbol AS ticker, count(DISTINCT d) AS have_days, min(date) AS min_d, max(date) AS max_d
    FROM equity_prices LEFT JOIN trading ON d = date WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT ticker, have_days, (SELECT count(*) FROM trading WHERE d BETWEEN min_d AND max_d) - have_days AS missing_days
FROM spans"""


def freshness(
    spark: SparkSession, data_dir: str, as_of: datetime.date = PRICES_AS_OF
) -> DataFrame:
    """Check whether the price table's latest date is more than three business days old."""
    return coverage.compute_freshness(_read_price_rows(spark, data_dir), as_of)


_STALENESS_SQL = f"""{_business_days_sql("max_date", PRICES_AS_OF)} AS business_days_since_max_date,
    coalesce(business_days_since_max_date > 3, true) AS stale"""
FRESHNESS_SQL = (
    f"SELECT *, {_STALENESS_SQL} FROM (SELECT max(date) AS max_date FROM equity_prices)"
)


def ticker_freshness(
    spark: SparkSession, data_dir: str, as_of: datetime.date = PRICES_AS_OF
) -> DataFrame:
    """Flag tickers whose latest date is more than three business days old."""
    return coverage.compute_ticker_freshness(_read_price_rows(spark, data_dir), as_of)


TICKER_FRESHNESS_SQL = f"""SELECT *, {_STALENESS_SQL}
FROM (SELECT ticker, max_d AS max_date FROM ({TICKER_COVERAGE_SQL}))"""


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null dates, tickers, closes and returns in the price table."""
    return quality.null_profile(_read_price_rows(spark, data_dir))


NULL_PROFILE_SQL = f"""WITH {PRICE_ROWS_SQL}
SELECT count(*) - count(date) AS null_date, count(*) - count(ticker) AS null_ticker,
    count(*) - count(close) AS null_close,
    count(*) FILTER (ret_1d IS NULL AND row_no > 1) AS null_ret_1d_excl_first,
    count(*) FILTER (ret_1d IS NULL AND row_no = 1) AS null_ret_1d_first_rows
FROM price_rows"""


def null_profile_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the null check per ticker to identify the failing series."""
    return quality.null_profile_by_ticker(_read_price_rows(spark, data_dir))


TICKER_NULL_PROFILE_SQL = f"""WITH {PRICE_ROWS_SQL}
SELECT ticker, count(*) AS n_rows, count(*) - count(date) AS null_date, count(*) - count(close) AS null_close,
    count(*) FILTER (ret_1d IS NULL AND row_no > 1) AS null_ret_1d_excl_first,
    ticker IS NULL OR null_date > 0 OR null_close > 0 OR null_ret_1d_excl_first > 0 AS failed
FROM price_rows GROUP BY ticker"""


def feature_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values for each stored feature."""
    return quality.feature_nulls(read_table(spark, data_dir, "feat_equity_daily"))


FEATURE_NULLS_SQL = f"""SELECT count(*) - count({finite_sql("rsi_14")}) AS null_rsi,
    count(*) - count({finite_sql("momentum_10d")}) AS null_mom, count(*) - count({finite_sql("vol_21d")}) AS null_vol
FROM feat_equity_daily"""


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift for each stored feature."""
    return drift.compute_feature_drift(read_table(spark, data_dir, "feat_equity_daily"))


_BINNED_SQL = " UNION ALL ".join(
    f"""SELECT date_trunc('month', date)::DATE AS month_start, '{name}' AS feature,
        if(isfinite({name}), floor(least(greatest({name}, {low}), {high}) * {scale}), 'inf'::DOUBLE) AS bin
    FROM feat_equity_daily""" for name, (low, high, scale) in drift.BINS.items()
)
FEATURE_DRIFT_SQL = f"""WITH shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY month_start, feature) AS share
    FROM (SELECT month_start, feature, bin, count(*) AS n FROM ({_BINNED_SQL}) GROUP BY ALL)
), earlier AS (SELECT (month_start + INTERVAL 1 MONTH)::DATE AS month_start, feature, bin, share AS was FROM shares)
SELECT month_start, feature, sum(n)::BIGINT AS n_rows,
    if(month_start IN (SELECT month_start FROM earlier), 1 - sum(least(share, coalesce(was, 0))), NULL) AS drift
FROM shares LEFT JOIN earlier USING (month_start, feature, bin) GROUP BY month_start, feature"""


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate (date, ticker) keys and report whether their closes conflict."""
    return quality.duplicate_keys(read_table(spark, data_dir, "equity_prices"))


DUPLICATE_KEYS_SQL = """SELECT date, symbol AS ticker, count(*) AS n_rows,
    count(DISTINCT close) FILTER (isfinite(close)) AS n_closes, max(bar_id) AS last_bar_id
FROM equity_prices GROUP BY date, symbol HAVING count(*) > 1"""


def quality_gate(
    spark: SparkSession, data_dir: str, as_of: datetime.date = PRICES_AS_OF
) -> DataFrame:
    """Run all quality checks on the stored prices and features, returning each result and the overall verdict."""
    warehouse = create_temp_warehouse(
        spark, data_dir, raw="equity_prices", features="feat_equity_daily"
    )
    return run_quality_gate(warehouse, as_of).to_frame(spark)


def _quality_report_sql(metrics_sql: str, hard: str) -> str:
    return f"""WITH checks AS (
        SELECT check_name, value,
            if(check_name IN ({hard}, 'business_days_since_max_date'), 'hard', 'info') AS severity,
            CASE
                WHEN severity = 'info' THEN 'info'
                WHEN check_name = 'business_days_since_max_date' THEN if(value <= 3, 'pass', 'fail')
                WHEN value IS NULL THEN 'skipped'
                ELSE if(value = 0, 'pass', 'fail')
            END AS status
        FROM ({metrics_sql}) UNPIVOT INCLUDE NULLS (value FOR check_name IN (COLUMNS(*)))
    )
    SELECT * FROM checks
    UNION ALL
    SELECT 'verdict', count(*), 'hard', if(count(*) = 0, 'pass', 'fail') FROM checks WHERE status = 'fail'"""


QUALITY_GATE_SQL = _quality_report_sql(
    f"""SELECT *,
        (SELECT count(*) FROM ({DUPLICATE_KEYS_SQL})) AS n_dupes,
        (SELECT business_days_since_max_date FROM ({FRESHNESS_SQL})) AS business_days_since_max_date,
        (SELECT coalesce(max(missing_weekdays_estimate), 0) FROM ({DATE_GAPS_SQL})) AS max_missing_weekdays
    FROM ({NULL_PROFILE_SQL}) POSITIONAL JOIN ({FEATURE_NULLS_SQL})""",
    hard="'null_date', 'null_ticker', 'null_close', 'null_ret_1d_excl_first', 'n_dupes'",
)


def quality_gate_single_series(
    spark: SparkSession, data_dir: str, as_of: datetime.date = INDEX_AS_OF
) -> DataFrame:
    """Run the quality gate on the index series, a price table without a ticker column."""
    return run_quality_gate(
        create_temp_warehouse(spark, data_dir, raw="index_levels"), as_of
    ).to_frame(spark)


SERIES_GATE_SQL = _quality_report_sql(
    f"""SELECT null_date, null_close, have_days, NULL::BIGINT AS n_dupes,
        coalesce(len({_weekdays_sql("min_d", "max_d")}), 0) - have_days AS missing_weekdays_estimate,
        {_business_days_sql("max_d", INDEX_AS_OF)} AS business_days_since_max_date
    FROM (
        SELECT count(*) - count(date) AS null_date, count(*) - count({finite_sql("close")}) AS null_close,
            count(DISTINCT date) FILTER (isodow(date) <= 5) AS have_days, min(date) AS min_d, max(date) AS max_d
        FROM index_levels
    )""",
    hard="'null_date', 'null_close', 'n_dupes'",
)


def suspect_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars with invalid prices or volume, or an implausibly large change in close."""
    return quality.suspect_bars(
        read_bars(spark, data_dir, *PRICE_COLUMNS, "volume", "bar_id")
    )


SUSPECT_BARS_SQL = f"""WITH {BARS_SQL}, {PRICES_SQL}, rules AS (
    SELECT bar_id, ticker, date,
        open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 AS nonpositive_price, high < low AS high_below_low,
        open > high OR open < low OR close > high OR close < low AS outside_range,
        volume < 0 AS negative_volume, abs(ret_1d) > 0.5 AS large_move
    FROM prices
)
SELECT bar_id, rule, ticker, date
FROM rules UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (bar_id, ticker, date)))) WHERE broken"""


def stale_close_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of five or more consecutive bars with the same close, which suggest a stale feed."""
    return runs.stale_close_runs(read_bars(spark, data_dir))


STALE_RUNS_SQL = f"""WITH {BARS_SQL}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date)
        - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run
    FROM bars
)
SELECT ticker, min(date) AS first_date, max(date) AS last_date, close, count(*) AS n_bars
FROM numbered WHERE close IS NOT NULL GROUP BY ticker, close, run HAVING count(*) >= 5"""


def reconcile_stored_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored and recomputed features, counting missing, orphaned, current and outdated rows per ticker."""
    expected_df = compute_features(with_returns(read_bars(spark, data_dir)))
    return quality.reconcile_features(
        expected_df, read_table(spark, data_dir, "feat_equity_daily")
    )


_FEATURES_MATCH_SQL = " AND ".join(
    f"(f.{name} IS NULL AND {finite_sql(f's.{name}')} IS NULL OR abs(f.{name} - s.{name}) <= 1e-6) IS TRUE"
    for name in FEATURE_COLUMNS
)
RECONCILIATION_SQL = f"""WITH {BAR_FEATURES_SQL}
SELECT ticker, count(*) FILTER (s.date IS NULL) AS n_missing, count(*) FILTER (f.date IS NULL) AS n_orphaned,
    count(*) FILTER (f.date = s.date AND {_FEATURES_MATCH_SQL}) AS n_current,
    count(*) - n_missing - n_orphaned - n_current AS n_outdated
FROM features f FULL JOIN feat_equity_daily s USING (date, ticker) GROUP BY ticker"""
