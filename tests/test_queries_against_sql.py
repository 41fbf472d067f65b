"""Test that each query matches its reference SQL on sample, edge-case and empty tables."""

import pytest

from quotemill.queries import (
    analytics,
    indicators,
    ingest,
    quality,
    restatements,
    serving,
    streams,
)
from tests.compare import assert_same_rows, assert_scalable_plan, run_sql

SQL_BY_QUERY = {
    ingest.ingest_daily_snapshots: ingest.INGESTED_SNAPSHOTS_SQL,
    ingest.resolve_feed_columns: ingest.FEED_COLUMNS_SQL,
    ingest.rejected_feeds: ingest.REJECTED_FEEDS_SQL,
    ingest.dead_tickers: ingest.DEAD_TICKERS_SQL,
    ingest.conform_bars: ingest.CONFORMED_BARS_SQL,
    ingest.build_raw_prices: ingest.RAW_PRICES_SQL,
    ingest.build_fact_prices: ingest.FACT_PRICES_SQL,
    ingest.validate_snapshot_files: ingest.FILE_VALIDATION_SQL,
    indicators.daily_returns: indicators.DAILY_RETURNS_SQL,
    indicators.padded_returns: indicators.PADDED_RETURNS_SQL,
    indicators.rolling_gain_loss: indicators.ROLLING_GAIN_LOSS_SQL,
    indicators.smoothed_gain_loss: indicators.SMOOTHED_GAIN_LOSS_SQL,
    indicators.rsi_14: indicators.RSI_SQL,
    indicators.wilder_rsi_14: indicators.WILDER_RSI_SQL,
    indicators.compute_features: indicators.COMPUTED_FEATURES_SQL,
    indicators.features_custom_windows: indicators.CUSTOM_WINDOWS_SQL,
    indicators.period_bars: indicators.PERIOD_BARS_SQL,
    indicators.upsert_feature_batches: indicators.MERGED_BATCHES_SQL,
    quality.quality_gate: quality.QUALITY_GATE_SQL,
    quality.quality_gate_single_series: quality.SERIES_GATE_SQL,
    quality.null_profile: quality.NULL_PROFILE_SQL,
    quality.null_profile_by_ticker: quality.TICKER_NULL_PROFILE_SQL,
    quality.feature_nulls: quality.FEATURE_NULLS_SQL,
    quality.feature_drift: quality.FEATURE_DRIFT_SQL,
    quality.duplicate_keys: quality.DUPLICATE_KEYS_SQL,
    quality.weekday_calendar: quality.WEEKDAY_CALENDAR_SQL,
    quality.weekday_calendar_coverage: quality.CALENDAR_COVERAGE_SQL,
    quality.ticker_coverage: quality.TICKER_COVERAGE_SQL,
    quality.date_gaps: quality.DATE_GAPS_SQL,
    quality.missing_weekday_ranges: quality.MISSING_RANGES_SQL,
    quality.missing_trading_days: quality.MISSING_TRADING_DAYS_SQL,
    quality.freshness: quality.FRESHNESS_SQL,
    quality.ticker_freshness: quality.TICKER_FRESHNESS_SQL,
    quality.suspect_bars: quality.SUSPECT_BARS_SQL,
    quality.stale_close_runs: quality.STALE_RUNS_SQL,
    quality.reconcile_stored_features: quality.RECONCILIATION_SQL,
    serving.latest_day_screen: serving.LATEST_DAY_SQL,
    serving.load_dashboard_data: serving.HISTORY_SQL,
    serving.ticker_history: serving.TICKER_HISTORY_SQL,
    serving.latest_date: serving.LATEST_DATE_SQL,
    serving.latest_prices: serving.LATEST_PRICES_SQL,
    serving.latest_features: serving.LATEST_FEATURES_SQL,
    serving.list_tickers: serving.TICKER_LIST_SQL,
    serving.warehouse_summary: serving.SUMMARY_SQL,
    serving.preview_prices: serving.PREVIEW_SQL,
    serving.recent_features: serving.RECENT_FEATURES_SQL,
    serving.history_with_last_known_features: serving.LAST_KNOWN_FEATURES_SQL,
    serving.fill_weekday_panel: serving.WEEKDAY_PANEL_SQL,
    restatements.price_version_history: restatements.VERSION_HISTORY_SQL,
    restatements.prices_as_known_on: restatements.PRICES_AS_OF_SQL,
    restatements.detect_price_adjustments: restatements.PRICE_ADJUSTMENTS_SQL,
    restatements.rebase_adjusted_history: restatements.REBASED_HISTORY_SQL,
    restatements.replay_daily_runs: restatements.REPLAYED_RUNS_SQL,
    restatements.restatement_impact: restatements.RESTATEMENT_IMPACT_SQL,
    analytics.momentum_leaders: analytics.MOMENTUM_LEADERS_SQL,
    analytics.rsi_zone_entries: analytics.ZONE_ENTRIES_SQL,
    analytics.feature_cross_section_ranks: analytics.FEATURE_PERCENTILES_SQL,
    analytics.market_breadth: analytics.MARKET_BREADTH_SQL,
    analytics.momentum_quintile_returns: analytics.QUINTILE_RETURNS_SQL,
    analytics.feature_rank_correlation: analytics.RANK_CORRELATION_SQL,
    analytics.rolling_beta: analytics.ROLLING_BETA_SQL,
    analytics.ticker_risk_summary: analytics.RISK_SUMMARY_SQL,
    analytics.watchlist_daily_returns: analytics.WATCHLIST_RETURNS_SQL,
    streams.stream_feed_ingest: ingest.CONFORMED_BARS_SQL,
    streams.stream_overdue_requests: streams.OVERDUE_REQUESTS_SQL,
    streams.stream_snapshot_upsert: streams.CURRENT_PRICES_SQL,
    streams.stream_landing_monitor: streams.LANDING_COUNTS_SQL,
    streams.stream_features: indicators.COMPUTED_FEATURES_SQL,
    streams.stream_feature_upserts: streams.UPDATED_FEATURES_SQL,
    streams.stream_latest_quotes: streams.LATEST_QUOTES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(query, data_dir, outcomes):
    result_df, actual_rows = outcomes[query].result()
    assert_same_rows(actual_rows, run_sql(SQL_BY_QUERY[query], data_dir))
    assert_scalable_plan(result_df)
