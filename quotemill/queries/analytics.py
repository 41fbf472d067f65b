"""Queries for stock screens, cross-sectional statistics, risk metrics and feature evaluation against forward returns."""

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators import cross_section, risk, runs, watchlists
from quotemill.plans.research import backtest_momentum
from quotemill.queries.inputs import (
    BAR_FEATURES_SQL,
    BARS_SQL,
    BENCHMARK_TICKER,
    REQUESTS_SQL,
    RETURNS_SQL,
    relative_change_sql,
    finite_sql,
    read_bars,
    read_returns,
)
from quotemill.sources.tables import read_table
from quotemill.sources.warehouse import Warehouse


def momentum_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten and bottom ten tickers by stored momentum for each date."""
    return cross_section.rank_momentum_extremes(
        read_table(spark, data_dir, "feat_equity_daily")
    )


MOMENTUM_LEADERS_SQL = """SELECT date, side,
    (row_number() OVER (
        PARTITION BY date, side ORDER BY if(side = 'top', -1, 1) * momentum_10d, ticker
    ))::INT AS position,
    ticker, momentum_10d
FROM (SELECT *, unnest(['top', 'bottom']) AS side FROM feat_equity_daily WHERE isfinite(momentum_10d))
QUALIFY position <= 10"""


def rsi_zone_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entry date and duration of each ticker's overbought and oversold periods."""
    return runs.rsi_zone_entries(read_table(spark, data_dir, "feat_equity_daily"))


ZONE_ENTRIES_SQL = """WITH zoned AS (
    SELECT *, CASE WHEN rsi_14 > 70 THEN 'overbought' WHEN rsi_14 < 30 THEN 'oversold' END AS zone
    FROM feat_equity_daily WHERE isfinite(rsi_14)
), numbered AS (
    SELECT *, lead(date) OVER w AS next_date,
        row_number() OVER w - row_number() OVER (PARTITION BY ticker, zone ORDER BY date) AS run
    FROM zoned WINDOW w AS (PARTITION BY ticker ORDER BY date)
)
SELECT ticker, min(date) AS entry_date, zone, arg_min(rsi_14, date) AS entry_rsi, count(*) AS n_rows,
    arg_max_null(next_date, date) AS exit_date
FROM numbered WHERE zone IS NOT NULL GROUP BY ticker, zone, run"""


def feature_cross_section_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored feature's percentile rank across all tickers on the same date."""
    return cross_section.compute_feature_percentiles(
        read_table(spark, data_dir, "feat_equity_daily")
    )


def _percentile_sql(expr: str, partition_by: str = "date") -> str:
    lower_count = (
        f"rank() OVER (PARTITION BY {partition_by} ORDER BY {expr} NULLS LAST) - 1"
    )
    tie_count = f"nullif(count({expr}) OVER (PARTITION BY {partition_by}, {expr}), 0)"
    return f"({lower_count} + {tie_count} / 2) / count({expr}) OVER (PARTITION BY {partition_by})"


FEATURE_PERCENTILES_SQL = f"""SELECT date, ticker, {_percentile_sql(finite_sql("rsi_14"))} AS rsi_pct,
    {_percentile_sql(finite_sql("momentum_10d"))} AS momentum_pct, {_percentile_sql(finite_sql("vol_21d"))} AS vol_pct
FROM feat_equity_daily"""


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily advancer and decliner counts, the median return and the advance-decline line."""
    return cross_section.compute_market_breadth(read_bars(spark, data_dir))


MARKET_BREADTH_SQL = f"""WITH {RETURNS_SQL}
SELECT date, count(*) FILTER (ret_1d > 0) AS advancers, count(*) FILTER (ret_1d < 0) AS decliners,
    count(*) FILTER (ret_1d = 0) AS unchanged, median(ret_1d) AS median_return,
    (sum(advancers - decliners) OVER (ORDER BY date))::BIGINT AS advance_decline_line
FROM rets GROUP BY date"""


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean five-bar forward return for each date and momentum quintile."""
    return cross_section.compute_momentum_quintile_returns(read_bars(spark, data_dir))


QUINTILE_RETURNS_SQL = f"""WITH {BARS_SQL}, signals AS (
    SELECT ticker, date, {relative_change_sql("close", rows=10)} AS momentum,
        lead(close, 5) OVER (PARTITION BY ticker ORDER BY date) / nullif(close, 0) - 1 AS forward
    FROM bars
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY date ORDER BY momentum, ticker) - 1 AS r,
        count(*) OVER (PARTITION BY date) AS n
    FROM signals WHERE momentum IS NOT NULL
)
SELECT date, (5 * r // n + 1)::INT AS quintile, count(*) AS n_tickers, count(forward) AS n_forward,
    avg(forward) AS mean_forward_return
FROM ranked WHERE n >= 5 GROUP BY ALL"""


def feature_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily Spearman rank correlation between each feature and the next-bar return."""
    return cross_section.compute_feature_rank_correlation(read_bars(spark, data_dir))


RANK_CORRELATION_SQL = f"""WITH {BAR_FEATURES_SQL}, pairs AS (
    SELECT date, feature, round(signal, 8) AS x, round(next_return, 8) AS y
    FROM (SELECT *, lead(ret_1d) OVER (PARTITION BY ticker ORDER BY date) AS next_return FROM features)
        UNPIVOT (signal FOR feature IN (rsi_14, momentum_10d, vol_21d))
    WHERE next_return IS NOT NULL
), ranked AS (
    SELECT date, feature, {_percentile_sql("x", "date, feature")} AS x, {_percentile_sql("y", "date, feature")} AS y
    FROM pairs
)
SELECT date, feature, count(*) AS n_tickers,
    if(min(x) < max(x) AND min(y) < max(y), corr(x, y), NULL) AS rank_correlation
FROM ranked GROUP BY date, feature HAVING count(*) >= 5"""


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of daily returns across all tickers for each month."""
    return cross_section.approx_return_quantiles(read_returns(spark, data_dir))


def rolling_beta(
    spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK_TICKER
) -> DataFrame:
    """Compute each ticker's rolling beta and correlation to the benchmark over their last 60 common trading days."""
    return risk.rolling_beta(read_returns(spark, data_dir), benchmark)


ROLLING_BETA_SQL = f"""WITH {RETURNS_SQL}, windows AS (
    SELECT ticker, date, count(*) OVER w = 60 AND min(x) OVER w < max(x) OVER w AS defined,
        min(ret_1d) OVER w < max(ret_1d) OVER w AS moves,
        regr_slope(ret_1d, x) OVER w AS slope, corr(ret_1d, x) OVER w AS pearson
    FROM rets JOIN (SELECT date, ret_1d AS x FROM rets WHERE ticker = '{BENCHMARK_TICKER}') USING (date)
    WINDOW w AS (PARTITION BY ticker ORDER BY date ROWS 59 PRECEDING)
)
SELECT ticker, date, if(defined, if(moves, slope, 0), NULL) AS beta, if(defined AND moves, pearson, NULL) AS correlation
FROM windows"""


def ticker_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's total return, daily volatility and maximum drawdown."""
    return risk.risk_summary(read_bars(spark, data_dir))


RISK_SUMMARY_SQL = f"""WITH {BARS_SQL}, kept AS (
    SELECT *, {relative_change_sql("close")} AS ret_1d,
        close / max(close) OVER (PARTITION BY ticker ORDER BY date) - 1 AS drawdown
    FROM bars WHERE close > 0
)
SELECT ticker, count(*) AS n_bars, arg_max(close, date) / arg_min(close, date) - 1 AS total_return,
    stddev_samp(ret_1d) AS daily_vol, min(drawdown) AS max_drawdown, first(date ORDER BY drawdown, date) AS trough_date
FROM kept GROUP BY ticker"""


def watchlist_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each watchlist's equal-weighted daily return, using the members from its latest run."""
    members = watchlists.current_members(read_table(spark, data_dir, "loader_runs"))
    return watchlists.watchlist_returns(members, read_returns(spark, data_dir))


WATCHLIST_RETURNS_SQL = f"""WITH {RETURNS_SQL}, {REQUESTS_SQL}, members AS (
    SELECT list_id, symbol AS ticker, count(*) OVER (PARTITION BY list_id) AS n_members
    FROM requests WHERE run_id IN (SELECT max(run_id) FROM loader_runs GROUP BY list_id)
)
SELECT list_id, date, n_members, count(*) AS n_returns, avg(ret_1d) AS mean_return
FROM members JOIN rets USING (ticker) GROUP BY ALL"""


def backtest_momentum_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily value, net of costs, of a top-quintile momentum portfolio rebalanced monthly."""
    return backtest_momentum(
        Warehouse.temporary(spark), read_bars(spark, data_dir), BENCHMARK_TICKER
    )
