"""Queries that run each streaming job over all available input and return its output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quotemill.queries.inputs import (
    BARS_SQL,
    LANDED_SQL,
    PRICES_SQL,
    REQUESTS_SQL,
    trim_whitespace_sql,
    deduplicate_sql,
    create_temp_warehouse,
)
from quotemill.schemas import FEATURES
from quotemill.sources.tables import read_table, stream_table
from quotemill.sources.warehouse import Warehouse
from quotemill.streaming import features, feeds, landing


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append bars from incoming vendor feeds exactly once. The final result matches the batch ``conform_bars``."""
    warehouse = Warehouse.temporary(spark)
    read_runs = partial(read_table, spark, data_dir, "loader_runs")
    feeds.start_feed_ingest(
        warehouse, stream_table(spark, data_dir, "vendor_feeds"), read_runs
    ).awaitTermination()
    return warehouse.read(feeds.FEED_BARS)


def stream_overdue_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find requested tickers for which the vendor sent no data within an hour."""
    warehouse = Warehouse.temporary(spark)
    runs_df = stream_table(spark, data_dir, "loader_runs")
    feeds_df = stream_table(spark, data_dir, "vendor_feeds")
    feeds.start_request_watch(warehouse, runs_df, feeds_df).awaitTermination()
    return feeds.overdue_requests(warehouse)


OVERDUE_REQUESTS_SQL = f"""WITH {REQUESTS_SQL}
SELECT run_id, symbol, list_id, run_date FROM requests r WHERE NOT EXISTS (
    FROM vendor_feeds f
    WHERE f.run_id = r.run_id AND upper({trim_whitespace_sql("ticker")}) = symbol AND len(bar_lines) > 0
        AND fetched_at BETWEEN started_at AND started_at + INTERVAL 1 HOUR
)"""


def stream_snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming snapshot lines, keeping the latest bar per symbol and date."""
    warehouse = Warehouse.temporary(spark)
    landing.start_snapshot_upsert(
        warehouse, stream_table(spark, data_dir, "snapshot_rows")
    ).awaitTermination()
    return warehouse.read(landing.CURRENT_PRICES).select(
        "symbol", "date", "close", "volume", "snapshot_date"
    )


CURRENT_PRICES_SQL = f"""WITH {LANDED_SQL}, {deduplicate_sql()}
SELECT symbol, date, close, volume, snapshot_date FROM winners"""


def stream_landing_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly counts and data quality metrics for incoming snapshot lines."""
    warehouse = Warehouse.temporary(spark)
    landing.start_landing_monitor(
        warehouse, stream_table(spark, data_dir, "snapshot_rows")
    ).awaitTermination()
    return warehouse.read(landing.LANDING_COUNTS)


LANDING_COUNTS_SQL = f"""WITH {LANDED_SQL}
SELECT landed_at::DATE AS landing_date, hour(landed_at)::INT AS landing_hour,
    count(*) AS n_deliveries, count(DISTINCT line_id) AS n_lines,
    count(DISTINCT line_id) FILTER (bad_column IS NOT NULL) AS n_malformed,
    count(DISTINCT line_id) FILTER (lower(trim(coalesce(close, ''), ' ')) IN ('', 'nan')) AS n_missing_close,
    count(DISTINCT line_id) FILTER (landed_at::DATE > snapshot_date) AS n_late
FROM typed GROUP BY ALL"""


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh features as bars arrive or are corrected. The final result matches the batch ``compute_features``."""
    warehouse = Warehouse.temporary(spark)
    features.start_feature_refresh(
        warehouse, stream_table(spark, data_dir, "equity_prices")
    ).awaitTermination()
    return warehouse.read(FEATURES)


def stream_feature_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert staged rows into the feature table. The result is independent of arrival order."""
    warehouse = create_temp_warehouse(spark, data_dir, features="feat_equity_daily")
    features.start_feature_upserts(
        warehouse, stream_table(spark, data_dir, "feature_updates")
    ).awaitTermination()
    return warehouse.read(FEATURES)


UPDATED_FEATURES_SQL = """WITH versions AS (
    SELECT *, NULL AS last_update_id FROM feat_equity_daily
    UNION ALL
    SELECT date, ticker, rsi_14, momentum_10d, vol_21d, update_id FROM feature_updates
    WHERE date IS NOT NULL AND ticker IS NOT NULL
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY date, ticker ORDER BY last_update_id DESC NULLS LAST) = 1"""


def stream_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of each ticker's latest close and return as bars arrive."""
    warehouse = Warehouse.temporary(spark)
    features.start_quote_board(
        warehouse, stream_table(spark, data_dir, "equity_prices")
    ).awaitTermination()
    return warehouse.read(features.LATEST_QUOTES).select(
        "ticker", "date", "close", "prev_date", "ret_1d"
    )


LATEST_QUOTES_SQL = f"""WITH {BARS_SQL}, {PRICES_SQL}
SELECT ticker, date, close, lag(date) OVER w AS prev_date, ret_1d
FROM prices WINDOW w AS (PARTITION BY ticker ORDER BY date) QUALIFY lead(date) OVER w IS NULL"""
