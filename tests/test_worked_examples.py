"""Operator tests on small synthetic inputs with hand-calculated expected results. 2024-01-01 is a Monday."""

import datetime
import math

import numpy as np
import pytest
from quotemill.operators import (
    bars,
    coverage,
    cross_section,
    drift,
    feeds,
    hindsight,
    layouts,
    quality,
    restatements,
    risk,
    runs,
    serving,
    watchlists,
)
from quotemill.schemas import FEATURE_SCHEMA
from tests.compare import get_executed_plan
from tests.made_up import SINGLE_ROW_HEADER, make_df, make_time_series_df, make_weekdays

FIXED_TIMESTAMP = datetime.datetime(2024, 1, 5, 12)
CLOSE_SCHEMA = "ticker string, date date, close double"
OHLCV_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint, bar_id bigint"
LANDED = "symbol string, date date, close double, volume bigint, snapshot_date date, landed_at timestamp_ntz"


def january_date(day_number):
    return datetime.date(2024, 1, 1) + datetime.timedelta(day_number - 1)


def assert_rows_approx_equal(df, *expected_rows):
    actual_rows = df.orderBy(*df.columns).collect()
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert list(actual) == [
            pytest.approx(value) if isinstance(value, float) else value
            for value in expected
        ]


def landed(spark, *records):
    """Build snapshot bars for ticker A from (day, close, volume, snapshot day, landing day) tuples."""
    rows = [
        (
            "A",
            january_date(day),
            close,
            volume,
            january_date(snapshot_day),
            datetime.datetime.combine(
                january_date(landing_day), FIXED_TIMESTAMP.time()
            ),
        )
        for day, close, volume, snapshot_day, landing_day in records
    ]
    return make_df(spark, rows, LANDED)


def features(spark, *rows):
    return make_df(
        spark,
        [
            (january_date(day), ticker, value, value, value)
            for day, ticker, value in rows
        ],
        FEATURE_SCHEMA,
    )


def test_counts_missing_trading_days_over_full_date_range(spark):
    # The 10th is a holiday. WEEKENDS spans the 8th to the 12th, and EDGES the 8th to the 11th.
    days_by_ticker = {ticker: (5, 8, 9, 11, 12) for ticker in "ABC"} | {
        "WEEKENDS": (6, 13),
        "EDGES": (7, 10, 11, 11),
    }
    rows = [
        (ticker, january_date(day))
        for ticker, days in days_by_ticker.items()
        for day in days
    ] + [("UNDATED", None)]
    result_df = coverage.find_missing_trading_days(
        make_df(spark, rows, "ticker string, date date")
    )
    assert_rows_approx_equal(
        result_df,
        ("A", 5, 0),
        ("B", 5, 0),
        ("C", 5, 0),
        ("EDGES", 1, 2),
        ("UNDATED", 0, 0),
        ("WEEKENDS", 0, 4),
    )


def test_rolling_beta_with_constant_and_near_constant_returns(spark):
    market_returns = np.random.default_rng(1).normal(0, 0.01, 61)
    returns_by_ticker = {
        "M": market_returns,
        "a": 0.01 + 1e-7 * market_returns,
        "b": 0.01 - 1e-6 * market_returns,
        "c": [0.5] + [0.1] * 60,
    }
    returns_df = make_time_series_df(spark, value="ret_1d", **returns_by_ticker)
    last_date_filter = f"date = '{make_weekdays('2024-01-01', 61)[-1]}'"
    result_df = risk.rolling_beta(returns_df, "M").filter(last_date_filter).drop("date")
    assert_rows_approx_equal(
        result_df, ("M", 1.0, 1.0), ("a", 1e-7, 1.0), ("b", -1e-6, -1.0), ("c", 0, None)
    )
    assert (
        risk.rolling_beta(returns_df, "c")
        .filter(last_date_filter)
        .filter("beta IS NOT NULL")
        .isEmpty()
    )


def test_missing_ticker_column_defaults_to_unknown(spark):
    prices_df = make_time_series_df(spark, A=[100, None, 110]).selectExpr(
        "date", "close AS Close", "9D AS ret_1d"
    )
    expected = [
        (january_date(1), "UNKNOWN", 100, None),
        (january_date(2), "UNKNOWN", None, 0),
        (january_date(3), "UNKNOWN", 110, 0.1),
    ]
    assert_rows_approx_equal(layouts.normalize_prices(prices_df), *expected)


def test_latest_prices_compute_returns_from_previous_row_per_ticker(spark):
    rows = [
        ("A", 1, 9.0),
        ("A", 2, 10.0),
        ("A", 2, 8.0),
        ("A", 5, 11.0),
        ("A", 5, 11.0),
        ("B", 5, 3.0),
        ("C", 4, 1.0),
    ]
    prices_df = make_df(
        spark,
        [(ticker, january_date(day), close) for ticker, day, close in rows],
        CLOSE_SCHEMA,
    )
    result_df = serving.latest_prices(prices_df).select("ticker", "close", "ret_1d")
    assert_rows_approx_equal(result_df, ("A", 11, 0), ("A", 11, 0.1), ("B", 3, None))


def test_version_history_and_point_in_time_prices(spark):
    late_records = [(2, 11.0, 9, 3, 9), (2, 99.0, 1, 3, 9), (2, 11.0, 9, 4, 9)]
    snapshot_df = landed(spark, (2, 10.0, 5, 2, 2), (3, 12.0, 1, 3, 3), *late_records)
    assert_rows_approx_equal(
        restatements.version_history(snapshot_df),
        ("A", january_date(2), 1, 10, 5, january_date(2), january_date(3)),
        ("A", january_date(2), 2, 11, 9, january_date(3), None),
        ("A", january_date(3), 1, 12, 1, january_date(3), None),
    )
    as_of_df = restatements.prices_as_of(snapshot_df, FIXED_TIMESTAMP)
    assert_rows_approx_equal(
        as_of_df,
        ("A", january_date(2), 10, 5, january_date(2), None),
        ("A", january_date(3), 12, 1, january_date(3), 0.2),
    )


def test_detects_stock_split_and_rebases_earlier_closes(spark):
    post_split_df = landed(
        spark, *[(day, 50.0, 1, 9, 9) for day in (2, 3, 4, 5, 8)], (9, 55.0, 1, 9, 9)
    )
    versions_df = restatements.price_versions(
        make_time_series_df(spark, A=[80, 100, 100, 100, 100, 100]), post_split_df
    )
    adjustments_df = restatements.detect_adjustments(versions_df)
    assert_rows_approx_equal(adjustments_df, ("A", january_date(9), 5, 0.5))
    price_changes_df = (
        restatements.rebase_history(versions_df, adjustments_df)
        .filter("NOT ret_1d <=> 0")
        .drop("ticker")
    )
    assert_rows_approx_equal(
        price_changes_df,
        (january_date(1), 0.5, 40, None),
        (january_date(2), 1, 50, 0.25),
        (january_date(9), 1, 55, 0.1),
    )


def test_restated_first_close_changes_one_momentum_value(spark):
    impact_df = hindsight.restatement_impact(
        make_time_series_df(spark, A=[100] * 15), landed(spark, (1, 125.0, 1, 30, 30))
    )
    # The drop from 125 is the only loss, so the RSI of the 15th row changes from undefined to 0.
    assert_rows_approx_equal(
        impact_df, ("A", january_date(1), 100, 125, None, 0.2, None, 1)
    )


def test_late_older_snapshot_does_not_change_replayed_closes(spark):
    snapshot_df = landed(
        spark, (3, 12.0, 1, 4, 4), (3, 99.0, 1, 3, 5), (2, 8.0, 1, 3, 5)
    )
    result_df = hindsight.replay_run_days(
        make_time_series_df(spark, A=[5, 10]),
        snapshot_df,
        [january_date(3), january_date(4), january_date(5)],
    )
    expected = [
        (january_date(3), january_date(2), 10, 1.0),
        (january_date(4), january_date(3), 12, 0.2),
        (january_date(5), january_date(3), 12, 0.5),
    ]
    assert_rows_approx_equal(
        result_df.select("run_day", "date", "close", "ret_1d"), *expected
    )


def test_weekly_and_monthly_resampling_ignores_nulls(spark):
    daily_bars = [
        (30, None, 5.0, 1.0, 2.0, 10),
        (31, 3.0, 7.0, 2.0, 4.0, None),
        (32, 4.0, 6.0, 3.0, None, 5),
    ]
    assert_rows_approx_equal(
        bars.resample_bars(
            make_df(
                spark,
                [("A", january_date(day), *bar, day) for day, *bar in daily_bars],
                OHLCV_SCHEMA,
            )
        ).drop("ticker"),
        ("month", january_date(1), 3, 7, 1, 4, 10, 2),
        ("month", january_date(32), 4, 6, 3, None, 5, 1),
        ("week", january_date(29), 3, 7, 1, 4, 15, 3),
    )


def test_weekday_panel_forward_fills_weekend_close(spark):
    prices_df = make_df(
        spark, [("A", january_date(6), 2.0), ("A", january_date(9), None)], CLOSE_SCHEMA
    )
    assert_rows_approx_equal(
        bars.build_weekday_panel(prices_df),
        ("A", january_date(8), 2, january_date(6), False),
        ("A", january_date(9), 2, january_date(6), True),
    )


def test_suspect_bars_report_each_rule_violation(spark):
    daily_bars = [
        (10.0, 11.0, 9.0, 10.0, 0),
        (15.0, None, None, 15.0, -1),
        (0.0, 20.0, 30.0, 23.0, None),
    ]
    result_df = quality.suspect_bars(
        make_df(
            spark,
            [("A", january_date(n), *bar, n) for n, bar in enumerate(daily_bars, 1)],
            OHLCV_SCHEMA,
        )
    )
    last_bar_violations = [
        (3, rule)
        for rule in (
            "high_below_low",
            "large_move",
            "nonpositive_price",
            "outside_range",
        )
    ]
    assert_rows_approx_equal(
        result_df.select("bar_id", "rule"), (2, "negative_volume"), *last_bar_violations
    )


def test_stale_close_runs_and_rsi_zone_entries(spark):
    prices_df = make_time_series_df(
        spark, A=[1, 2, 2, 2, 2, 2, 3], B=[2, 2, None, 2, 2, 2], C=[None] * 6
    )
    assert_rows_approx_equal(
        runs.stale_close_runs(prices_df), ("A", january_date(2), january_date(8), 2, 5)
    )
    features_df = features(
        spark,
        *[(n, "A", rsi) for n, rsi in enumerate([70.0, 71.0, None, 80.0, 29.0], 1)],
    )
    expected = [
        ("A", january_date(2), "overbought", 71, 2, january_date(5)),
        ("A", january_date(5), "oversold", 29, 1, None),
    ]
    assert_rows_approx_equal(runs.rsi_zone_entries(features_df), *expected)


def test_drift_is_fraction_of_rows_that_changed_bins(spark):
    features_df = features(
        spark,
        (1, "A", 15.0),
        (2, "A", 55.0),
        (32, "A", 12.0),
        (33, "A", 18.0),
        (34, "A", None),
    )
    result_df = drift.compute_feature_drift(features_df).filter("feature = 'rsi_14'")
    assert_rows_approx_equal(
        result_df,
        (january_date(1), "rsi_14", 2, None),
        (january_date(32), "rsi_14", 3, 0.5),
    )


def test_detects_dead_tickers_and_shuffles_feed_lines_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    loader_runs_df = make_df(
        session,
        [
            (1, 1, january_date(4), FIXED_TIMESTAMP, "ok,typo,empty"),
            (2, 2, january_date(5), FIXED_TIMESTAMP, "OK, TYPO"),
        ],
        "loader_runs",
    )
    vendor_feeds = [
        (1, 1, "OK", FIXED_TIMESTAMP, SINGLE_ROW_HEADER, ["x"]),
        (2, 1, "EMPTY", FIXED_TIMESTAMP, SINGLE_ROW_HEADER, []),
    ]
    vendor_feeds = make_df(session, vendor_feeds, "vendor_feeds")
    assert_rows_approx_equal(
        feeds.dead_tickers(loader_runs_df, vendor_feeds),
        ("EMPTY", 1, 1, january_date(4)),
        ("TYPO", 2, 2, january_date(5)),
    )
    # One of the two exchanges shuffles the requests, so the feed lines are shuffled only once.
    assert (
        get_executed_plan(
            feeds.conform_bars(feeds.requested_feeds(loader_runs_df, vendor_feeds))
        ).count("Exchange")
        == 2
    )


def test_momentum_extremes_and_percentiles_with_ties(spark):
    features_df = features(
        spark,
        (1, "A", 1.0),
        (1, "B", 2.0),
        (1, "C", 2.0),
        (1, "D", 0.0),
        (1, "E", None),
    )
    extremes_df = cross_section.rank_momentum_extremes(features_df, places=1).select(
        "side", "ticker"
    )
    assert_rows_approx_equal(extremes_df, ("bottom", "D"), ("top", "B"))
    percentiles_df = cross_section.compute_feature_percentiles(features_df).select(
        "ticker", "vol_pct"
    )
    assert_rows_approx_equal(
        percentiles_df,
        ("A", 0.375),
        ("B", 0.75),
        ("C", 0.75),
        ("D", 0.125),
        ("E", None),
    )


def test_market_breadth_quintile_returns_and_rank_correlation(spark):
    prices_df = make_time_series_df(spark, A=[10, 11, 11], B=[10, 12, 6], C=[10, 9])
    assert_rows_approx_equal(
        cross_section.compute_market_breadth(prices_df),
        (january_date(2), 2, 1, 0, 0.1, 1),
        (january_date(3), 0, 1, 1, -0.25, 0),
    )

    # Every ticker ends at 20, so higher momentum means a lower forward return.
    rising_prices_df = make_time_series_df(
        spark, **{f"T{n}": [10] * 10 + [10 + n, 20] for n in range(1, 6)}
    )
    quintiles_df = cross_section.compute_momentum_quintile_returns(
        rising_prices_df, horizon=1
    ).filter("n_forward > 0")
    assert_rows_approx_equal(
        quintiles_df,
        *[(january_date(15), n, 1, 1, 20 / (10 + n) - 1) for n in range(1, 6)],
    )
    assert_rows_approx_equal(
        cross_section.compute_feature_rank_correlation(rising_prices_df),
        (january_date(15), "momentum_10d", 5, -1.0),
    )


def test_risk_summary_and_watchlist_returns(spark):
    result_df = risk.risk_summary(make_time_series_df(spark, A=[100, 200, 0, 100, 150]))
    assert_rows_approx_equal(
        result_df, ("A", 4, 0.5, math.sqrt(7 / 12), -0.5, january_date(4))
    )
    loader_runs_df = make_df(
        spark,
        [
            (1, 7, january_date(4), FIXED_TIMESTAMP, "C"),
            (2, 7, january_date(5), FIXED_TIMESTAMP, "a,B,b,GONE"),
        ],
        "loader_runs",
    )
    returns_df = make_time_series_df(
        spark, value="ret_1d", A=[0.1, 0.2], B=[0.3], C=[9]
    )
    result_df = watchlists.watchlist_returns(
        watchlists.current_members(loader_runs_df), returns_df
    )
    assert_rows_approx_equal(
        result_df, (7, january_date(1), 3, 2, 0.2), (7, january_date(2), 3, 1, 0.2)
    )
