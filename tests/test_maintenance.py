"""Test compaction, backfills, replays, audits and backtests using the sample tables and synthetic data."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from quotemill.errors import (
    ColumnMismatchError,
    ConcurrentWriteError,
    WriteVerificationError,
)
from quotemill.plans import audit, compaction, features, research
from quotemill.queries import analytics
from quotemill.queries.inputs import BENCHMARK_TICKER, read_bars, create_temp_warehouse
from quotemill.schemas import FACT_PRICES, FEATURES, PORTFOLIO_HOLDINGS, RAW_PRICES
from quotemill.sources.tables import read_table
from tests.compare import assert_same_rows
from tests.made_up import make_time_series_df, zigzag


def test_compaction_sorts_globally_and_preserves_rows(spark, awkward_dir):
    warehouse = create_temp_warehouse(spark, awkward_dir, raw="equity_prices")
    report = compaction.compact_table(warehouse, RAW_PRICES, file_bytes=20_000)
    assert (
        report.files_after > report.files_before == 1
        and report.rows_before == report.rows_after
    )
    assert_same_rows(
        warehouse.read(RAW_PRICES), read_table(spark, awkward_dir, "equity_prices")
    )
    files = sorted(warehouse.read(RAW_PRICES).inputFiles())
    keys = pa.concat_tables(
        pq.read_table(path, columns=["symbol", "date"]) for path in files
    )
    assert keys == keys.sort_by([("symbol", "ascending"), ("date", "ascending")])


def test_compaction_preserves_partitions_and_aborts_on_row_loss_or_concurrent_write(
    spark, warehouse, monkeypatch
):
    warehouse.replace(RAW_PRICES, make_time_series_df(spark, B=zigzag(), A=zigzag()))
    features.build_features(warehouse)
    compaction.compact_table(warehouse, FEATURES)
    assert [
        row.ticker for row in warehouse.read(FEATURES, months=[202403]).collect()
    ] == ["A", "B"]

    sort = compaction.in_key_order
    monkeypatch.setattr(
        compaction, "in_key_order", lambda *args: sort(*args).filter("ticker = 'A'")
    )
    with pytest.raises(WriteVerificationError):
        compaction.compact_table(warehouse, RAW_PRICES)
    new_df = make_time_series_df(spark, C=[1])
    monkeypatch.setattr(
        compaction,
        "in_key_order",
        lambda *args: warehouse.replace(RAW_PRICES, new_df) or sort(*args),
    )
    with pytest.raises(ConcurrentWriteError):
        compaction.compact_table(warehouse, RAW_PRICES)
    assert_same_rows(warehouse.read(RAW_PRICES), new_df)


def test_new_momentum_window_fails_schema_check_but_can_be_backfilled(spark, warehouse):
    warehouse.replace(RAW_PRICES, make_time_series_df(spark, A=zigzag()))
    for _ in range(2):
        with pytest.raises(ColumnMismatchError, match="momentum_10d.*momentum_5d"):
            features.build_features(warehouse, momentum_lookback=5)
        features.build_features(warehouse)
    backfilled_df = features.backfill_momentum(warehouse, 5)
    assert backfilled_df.selectExpr(
        "count(momentum_10d)", "count(momentum_5d)"
    ).first() == (35, 40)
    assert_same_rows(backfilled_df.drop("momentum_5d"), warehouse.read(FEATURES))


def test_replaying_a_day_overwrites_only_its_partition(spark, warehouse, awkward_dir):
    bars = read_bars(spark, awkward_dir)
    snapshot_df = read_table(spark, awkward_dir, "snapshot_rows")
    initial_df = research.replay_daily_runs(warehouse, bars, snapshot_df)
    run_day = initial_df.first().run_day
    replayed_df = research.replay_daily_runs(warehouse, bars, snapshot_df, [run_day])
    assert_same_rows(replayed_df, initial_df)
    assert all(
        (path in initial_df.inputFiles()) != (f"={run_day}/" in path)
        for path in replayed_df.inputFiles()
    )


def test_audit_reports_resolved_source_and_skipped_feed_columns(
    spark, warehouse, sample_dir, tmp_path
):
    runs, feeds = (
        read_table(spark, sample_dir, name) for name in ("loader_runs", "vendor_feeds")
    )
    report = audit.audit_daily_load(warehouse, runs, feeds, tmp_path / "landing")
    assert (report.quality.table, report.quality.columns["ticker"]) == (
        FACT_PRICES,
        "symbol",
    )
    skipped = report.ingest.skipped_feeds.filter("reason = 'missing_columns'").collect()
    assert any(row.column_names for row in skipped)
    assert all(
        set(row.missing.split(",")).isdisjoint(row.column_names.split(","))
        for row in skipped
    )


def reference_backtest(bars):
    """Simulate the momentum strategy day by day, tracking cash and share counts."""
    histories = {}
    for bar in sorted(
        (bar for bar in bars if bar.close and bar.close > 0), key=lambda bar: bar.date
    ):
        histories.setdefault(bar.ticker, {})[bar.date] = bar.close
    cash, shares, month = 1.0, {}, None
    for today in histories.get(BENCHMARK_TICKER, {}):
        prices = {
            ticker: [close for date, close in closes.items() if date <= today]
            for ticker, closes in histories.items()
        }
        nav, turnover = (
            cash
            + sum(quantity * prices[ticker][-1] for ticker, quantity in shares.items()),
            0.0,
        )
        if month != (month := today.replace(day=1)):
            eligible = [
                ticker
                for ticker, closes in prices.items()
                if today in histories[ticker] and len(closes) >= 12
            ]
            eligible.sort(
                key=lambda ticker: (
                    -(prices[ticker][-2] / prices[ticker][-12] - 1),
                    ticker,
                )
            )
            selected = eligible[: math.ceil(len(eligible) / 5)]
            for ticker in {*selected, *shares}:
                target_weight = 1 / len(selected) if ticker in selected else 0
                turnover += abs(
                    target_weight - shares.get(ticker, 0) * prices[ticker][-1] / nav
                )
            nav *= 1 - 0.001 * turnover
            cash, shares = 0 if selected else nav, {
                ticker: nav / len(selected) / prices[ticker][-1] for ticker in selected
            }
        yield today, len(shares), pytest.approx(turnover, abs=1e-10), pytest.approx(
            nav, rel=1e-10
        )


def test_backtest_matches_reference_implementation(spark, data_dir):
    actual = (
        analytics.backtest_momentum_portfolio(spark, data_dir).orderBy("date").collect()
    )
    assert actual == list(reference_backtest(read_bars(spark, data_dir).collect()))


def test_backtest_writes_holdings(spark, warehouse):
    bars = make_time_series_df(
        spark, **{f"T{n:02}": [100 + n * i for i in range(25)] for n in range(15)}
    )
    history = research.backtest_momentum(
        warehouse, bars, "T00", share=0.2, cost_rate=0.5
    )
    assert sorted(row[1:3] for row in warehouse.read(PORTFOLIO_HOLDINGS).collect()) == [
        (ticker, 1 / 3) for ticker in ("T12", "T13", "T14")
    ]
    assert history.filter("date = '2024-02-01'").first()[1:] == (3, 1, 0.5)
