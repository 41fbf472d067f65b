"""Names and schemas of the tables that the jobs read and write."""

RAW_PRICES = "raw.equity_prices"
REJECTED_ROWS = "raw.rejected_rows"
REJECTED_FEEDS = "raw.rejected_feeds"
FACT_PRICES = "core.fct_prices_daily"
FEATURES = "core.feat_equity_daily"
PENDING_CHANGES = "core.pending_feature_changes"
REJECTED_BATCHES = "core.refused_feature_batches"
WIDE_FEATURES = "core.feat_equity_wide"
LOAD_AUDIT = "core.load_audit"
REPLAYED_RUNS = "core.replayed_runs"
PORTFOLIO_HOLDINGS = "core.portfolio_holdings"
PORTFOLIO_HISTORY = "core.portfolio_history"

PRICE_COLUMNS = ("open", "high", "low", "close")
BAR_COLUMNS = ("date", *PRICE_COLUMNS, "volume")
SNAPSHOT_COLUMNS = (*BAR_COLUMNS, "symbol")
FEATURE_KEY = ("date", "ticker")
FEATURE_COLUMNS = ("rsi_14", "momentum_10d", "vol_21d")

RAW_SCHEMA = "date date, open double, high double, low double, close double, volume bigint, symbol string"
FEATURE_SCHEMA = (
    "date date, ticker string, rsi_14 double, momentum_10d double, vol_21d double"
)

# Schemas of the Parquet tables in a data directory. Timestamps are UTC and stored without a time zone.
INPUT_SCHEMAS = {
    "loader_runs": "run_id bigint, list_id bigint, run_date date, started_at timestamp_ntz, tickers string",
    "vendor_feeds": (
        "feed_id bigint, run_id bigint, ticker string, fetched_at timestamp_ntz, "
        "header_levels array<array<string>>, bar_lines array<string>"
    ),
    "snapshot_rows": (
        "line_id bigint, list_id bigint, snapshot_date date, landed_at timestamp_ntz, "
        "date string, open string, high string, low string, close string, volume string, symbol string"
    ),
    "equity_prices": f"bar_id bigint, {RAW_SCHEMA}",
    "feat_equity_daily": FEATURE_SCHEMA,
    "feature_updates": f"update_id bigint, batch_id bigint, staged_at timestamp_ntz, {FEATURE_SCHEMA}",
    "index_levels": "date date, close double",
}
