"""Queries for returns, technical indicators and the feature table."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import bars, indicators
from quotemill.operators.returns import with_padded_returns, with_returns
from quotemill.plans.features import apply_feature_batches
from quotemill.queries.inputs import (
    BAR_FEATURES_SQL,
    BARS_SQL,
    PADDED_PRICES_SQL,
    PRICES_SQL,
    relative_change_sql,
    read_bars,
    volatility_sql,
    create_temp_warehouse,
)
from quotemill.schemas import FEATURES, PRICE_COLUMNS
from quotemill.sources.tables import read_table

# In trading days: a week, month, quarter and year for momentum; two weeks and a quarter for volatility.
MOMENTUM_LOOKBACKS = (5, 21, 63, 252)
VOLATILITY_WINDOWS = (10, 63)


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's return between consecutive bars, regardless of date gaps."""
    return with_returns(read_bars(spark, data_dir))


DAILY_RETURNS_SQL = (
    f"WITH {BARS_SQL}, {PRICES_SQL} SELECT ticker, date, close, ret_1d FROM prices"
)


def padded_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute returns after forward-filling missing closes."""
    return with_padded_returns(read_bars(spark, data_dir))


PADDED_RETURNS_SQL = f"""WITH {BARS_SQL}, {PADDED_PRICES_SQL}
SELECT ticker, date, close, filled_close, ret_1d FROM prices"""


def rolling_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split price changes into gains and losses, and compute their 14-row simple moving averages."""
    changes = indicators.with_gain_loss(read_bars(spark, data_dir))
    return indicators.with_rolling_gain_loss(changes).select(
        "ticker", "date", "gain", "loss", "avg_gain", "avg_loss"
    )


ROLLING_GAIN_LOSS_SQL = f"WITH {BAR_FEATURES_SQL} SELECT ticker, date, gain, loss, avg_gain, avg_loss FROM features"


def smoothed_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages of gains and losses over each ticker's full history."""
    changes = indicators.with_gain_loss(read_bars(spark, data_dir))
    return indicators.with_smoothed_gain_loss(changes).select(
        "ticker", "date", "ewm_gain", "ewm_loss"
    )


SMOOTHED_GAIN_LOSS_SQL = (
    f"WITH {BAR_FEATURES_SQL} SELECT ticker, date, ewm_gain, ewm_loss FROM features"
)


def rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feature table's RSI from simple moving averages, using exponential ones only across missing closes."""
    return indicators.with_rsi(
        indicators.with_gain_loss(read_bars(spark, data_dir))
    ).select("ticker", "date", "rsi_14")


RSI_SQL = f"WITH {BAR_FEATURES_SQL} SELECT ticker, date, rsi_14 FROM features"


def wilder_rsi_14(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI with Wilder's recursive smoothing, as used by charting tools."""
    return indicators.wilder_rsi(read_bars(spark, data_dir))


WILDER_RSI_SQL = f"""WITH RECURSIVE {BARS_SQL}, moves AS MATERIALIZED (
    SELECT ticker, date, row_number() OVER w AS bar_no, close - lag(close) OVER w AS change
    FROM bars WHERE close IS NOT NULL WINDOW w AS (PARTITION BY ticker ORDER BY date)
), means AS (
    SELECT ticker, max(bar_no) AS bar_no, avg(greatest(change, 0)) AS gain, avg(greatest(-change, 0)) AS loss
    FROM moves WHERE bar_no BETWEEN 2 AND 15 GROUP BY ticker HAVING count(*) = 14
    UNION ALL
    SELECT m.ticker, m.bar_no, (13 * gain + greatest(change, 0)) / 14, (13 * loss + greatest(-change, 0)) / 14
    FROM means s JOIN moves m ON m.ticker = s.ticker AND m.bar_no = s.bar_no + 1
)
SELECT ticker, date, 100 - 100 / (1 + gain / nullif(loss, 0)) AS wilder_rsi
FROM moves LEFT JOIN means USING (ticker, bar_no)"""


def compute_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RSI, momentum and volatility for every clean bar without storing the results."""
    return indicators.compute_features(with_returns(read_bars(spark, data_dir)))


COMPUTED_FEATURES_SQL = f"WITH {BAR_FEATURES_SQL} SELECT date, ticker, rsi_14, momentum_10d, vol_21d FROM features"


def features_custom_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute momentum and volatility over multiple windows, suffixing each column with its window size."""
    prices = with_returns(read_bars(spark, data_dir))
    features = indicators.with_momentum_and_volatility(
        prices, MOMENTUM_LOOKBACKS, VOLATILITY_WINDOWS
    )
    return features.drop("close", "ret_1d", "bar_no")


CUSTOM_WINDOWS_SQL = f"""WITH {BARS_SQL}, {PRICES_SQL}
SELECT ticker, date,
    {", ".join(f"{relative_change_sql('close', rows=lookback)} AS momentum_{lookback}d" for lookback in MOMENTUM_LOOKBACKS)},
    {", ".join(f"{volatility_sql(window)} AS vol_{window}d" for window in VOLATILITY_WINDOWS)}
FROM prices"""


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return bars.resample_bars(read_bars(spark, data_dir, *PRICE_COLUMNS, "volume"))


PERIOD_BARS_SQL = f"""WITH {BARS_SQL}
SELECT ticker, period, date_trunc(period, date)::DATE AS period_start,
    arg_min(open, date) AS open, max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
    TRY_CAST(sum(volume) AS BIGINT) AS volume, count(*) AS n_bars
FROM (SELECT *, unnest(['week', 'month']) AS period FROM bars) GROUP BY ALL"""


def upsert_feature_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all staged batches with valid keys and return the resulting feature table."""
    warehouse = create_temp_warehouse(spark, data_dir, features="feat_equity_daily")
    apply_feature_batches(warehouse, read_table(spark, data_dir, "feature_updates"))
    return warehouse.read(FEATURES)


MERGED_BATCHES_SQL = """WITH sound AS (
    SELECT batch_id FROM feature_updates GROUP BY batch_id
    HAVING count(*) = count(DISTINCT (date, ticker)) FILTER (date IS NOT NULL AND ticker IS NOT NULL)
), versions AS (
    SELECT *, NULL AS last_batch_id FROM feat_equity_daily
    UNION ALL
    SELECT date, ticker, rsi_14, momentum_10d, vol_21d, batch_id FROM feature_updates JOIN sound USING (batch_id)
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY last_batch_id DESC NULLS LAST) = 1"""
