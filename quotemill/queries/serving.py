"""Serving queries for the dashboard."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import bars, serving
from quotemill.operators.indicators import with_features
from quotemill.operators.returns import with_returns
from quotemill.plans.dashboard import Dashboard
from quotemill.queries.inputs import (
    BAR_FEATURES_SQL,
    BARS_SQL,
    BENCHMARK_TICKER,
    PRICE_ROWS_SQL,
    read_bars,
    create_temp_warehouse,
)
from quotemill.sources.tables import read_table


def _create_dashboard(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard(
        create_temp_warehouse(
            spark, data_dir, raw="equity_prices", features="feat_equity_daily"
        )
    )


def latest_day_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's close, daily return and recomputed features for the latest date in the cleaned bars."""
    bars_df = read_bars(spark, data_dir)
    latest_df = serving.filter_to_latest_date(with_features(with_returns(bars_df)))
    return latest_df.select(*serving.HISTORY_COLUMNS)


LATEST_DAY_SQL = f"""WITH {BAR_FEATURES_SQL}
SELECT {", ".join(serving.HISTORY_COLUMNS)} FROM features WHERE date = (SELECT max(date) FROM bars)"""


def load_dashboard_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every price row with its return and stored features, by ticker and date.

    :class:`~quotemill.plans.dashboard.Dashboard` also exposes the ticker list and the latest date, prices and features.
    """
    return _create_dashboard(spark, data_dir).history()


HISTORY_SQL = f"""WITH {PRICE_ROWS_SQL}
SELECT {", ".join(serving.HISTORY_COLUMNS)} FROM price_rows LEFT JOIN feat_equity_daily USING (date, ticker)"""


def ticker_history(
    spark: SparkSession, data_dir: str, ticker: str = BENCHMARK_TICKER
) -> DataFrame:
    """Return one ticker's close, daily return and stored features in date order."""
    return _create_dashboard(spark, data_dir).ticker_history(ticker)


TICKER_HISTORY_SQL = f"{HISTORY_SQL} WHERE ticker = '{BENCHMARK_TICKER}'"


def latest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in the price table."""
    return _create_dashboard(spark, data_dir).latest_date()


LATEST_DATE_SQL = "SELECT max(date) AS max_date FROM equity_prices"


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the close and daily return for the price table's latest date, by ticker."""
    return _create_dashboard(spark, data_dir).latest_prices()


LATEST_PRICES_SQL = f"""WITH {PRICE_ROWS_SQL}
SELECT date, ticker, close, ret_1d FROM price_rows WHERE date = ({LATEST_DATE_SQL})"""


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored features for the feature table's own latest date, by ticker."""
    return _create_dashboard(spark, data_dir).latest_features()


LATEST_FEATURES_SQL = "SELECT * FROM feat_equity_daily WHERE date = (SELECT max(date) FROM feat_equity_daily)"


def list_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the selectable tickers, numbered in code-point order."""
    return _create_dashboard(spark, data_dir).tickers()


TICKER_LIST_SQL = """SELECT symbol AS ticker, row_number() OVER (ORDER BY symbol) AS position
FROM equity_prices WHERE symbol IS NOT NULL GROUP BY symbol"""


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table's row count, distinct symbol count and latest date."""
    return serving.warehouse_summary(read_table(spark, data_dir, "equity_prices"))


SUMMARY_SQL = """SELECT count(*) AS total_rows, count(DISTINCT symbol) AS symbols, max(date) AS max_date
FROM equity_prices"""


def preview_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the fact table."""
    return serving.preview_prices(read_table(spark, data_dir, "equity_prices"))


PREVIEW_SQL = f"""WITH {PRICE_ROWS_SQL}
SELECT ticker AS symbol, date, close, volume, ret_1d FROM price_rows ORDER BY ticker NULLS LAST, row_no LIMIT 5"""


def recent_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent rows of the feature table."""
    return serving.recent_features(read_table(spark, data_dir, "feat_equity_daily"))


RECENT_FEATURES_SQL = (
    "SELECT * FROM feat_equity_daily ORDER BY date DESC, ticker LIMIT 10"
)


def history_with_last_known_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join bars to the stored features and add their age, so a lagging feature table remains usable."""
    features_df = read_table(spark, data_dir, "feat_equity_daily")
    return serving.with_last_known_features(read_bars(spark, data_dir), features_df)


LAST_KNOWN_FEATURES_SQL = f"""WITH {BARS_SQL}
SELECT b.ticker, b.date, close, f.date AS feature_date, (b.date - f.date)::INT AS age_days,
    rsi_14, momentum_10d, vol_21d
FROM bars b ASOF LEFT JOIN feat_equity_daily f ON b.ticker = f.ticker AND b.date >= f.date"""


def fill_weekday_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a row for every weekday in each ticker's date range, forward-filling missing closes."""
    return bars.build_weekday_panel(read_bars(spark, data_dir))


WEEKDAY_PANEL_SQL = f"""WITH {BARS_SQL}, days AS (
    SELECT ticker, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM bars GROUP BY ticker
)
SELECT d.ticker, d.date, k.close, k.date AS close_date,
    EXISTS (FROM bars b WHERE b.ticker = d.ticker AND b.date = d.date) AS has_bar
FROM days d ASOF LEFT JOIN (FROM bars WHERE close IS NOT NULL) k ON d.ticker = k.ticker AND d.date >= k.date
WHERE isodow(d.date) <= 5"""
