"""Test fitted models against NumPy reference implementations or the ground truth of synthetic data."""

import datetime

import numpy as np
import pandas as pd
import pytest

from quotemill.models import anomalies, garch, regimes, regression, robust, segments
from quotemill.queries.inputs import BAR_FEATURES_SQL
from quotemill.schemas import FEATURE_SCHEMA
from tests.compare import assert_scalable_plan, run_sql
from tests.made_up import make_df, make_time_series_df, make_weekdays

CUTOFF = datetime.date(2024, 9, 2)


def compute_exact_features(data_dir):
    sql = f"""WITH {BAR_FEATURES_SQL}
    SELECT ticker, date, ret_1d, rsi_14, momentum_10d, vol_21d,
        lead(ret_1d) OVER w AS next_return, coalesce(lead(date) OVER w < DATE '{CUTOFF}', false) AS trains,
        lead(vol_21d, 21) OVER w AS later_vol, lead(date, 21, DATE '2200-01-01') OVER w AS later_date
    FROM features WINDOW w AS (PARTITION BY ticker ORDER BY date) ORDER BY ticker, date"""
    return run_sql(sql, data_dir).to_pandas()


def build_design_matrix(pdf):
    return np.c_[
        np.ones(len(pdf)),
        pdf.rsi_14 / 100,
        pdf.momentum_10d.clip(-0.5, 0.5),
        pdf.vol_21d.clip(upper=0.2),
    ]


def to_sorted_pandas(df, *sort_cols):
    assert_scalable_plan(df)
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


@pytest.mark.parametrize(
    "rows",
    [
        [(0, 1.0, 2.0), (1, 1.0, 2.0), (0, 2.0, 4.0), (1, 3.0, 6.0)],
        [(0, 1.0, 5.0), (0, 2.0, 1.0), (1, 3.0, 2.0), (1, 4.0, 7.0)],
        [
            (0, 1.0, 5.0),
            (0, 2.0, 1.0),
            (1, 2.0, 1.0),
            (0, 2.0, 3.0),
            (1, 2.0, 3.0),
            (1, 4.0, 7.0),
        ],
    ],
    ids=["collinear", "separated", "touching"],
)
def test_logistic_regression_returns_none_without_unique_solution(spark, rows):
    assert (
        regression.fit_logistic(
            make_df(spark, rows, "label int, a double, b double"), ["a", "b"]
        )
        is None
    )


def reference_huber_irls(x, y):
    weights = np.ones(len(x))
    for _ in range(400):
        slope, intercept = np.polyfit(x, y, 1, w=np.sqrt(weights))
        weights = 0.02 / np.maximum(np.abs(y - intercept - slope * x), 0.02)
    return slope


@pytest.mark.parametrize("seed", range(5))
def test_huber_slope_matches_reference_with_outliers_in_x_and_y(seed):
    rng = np.random.default_rng(seed)
    x = rng.normal(0, 0.01, 200)
    y = 1.5 * x + rng.normal(0, 0.03, 200)
    y[:3], x[3:5] = [99, -0.99, 9], [99, -0.99]
    assert robust.fit_huber_slope(x, y, 0.02) == pytest.approx(
        reference_huber_irls(x, y), abs=1e-8
    )


def reference_garch(returns, alpha, beta):
    long_run_variance = np.mean(returns**2)
    variance, log_likelihood = long_run_variance, 0
    for ret in returns:
        log_likelihood = log_likelihood - (np.log(variance) + ret**2 / variance) / 2
        variance = (
            long_run_variance * (1 - alpha - beta) + alpha * ret**2 + beta * variance
        )
    return log_likelihood, np.sqrt(variance)


def assert_garch_maximizes_likelihood(returns, alpha, beta, *fit_stats):
    grid = np.array([(a, b) for a in range(100) for b in range(100 - a)]).T / 100
    assert alpha >= 0 and beta >= 0 and alpha + beta <= 0.999
    assert fit_stats == pytest.approx(reference_garch(returns, alpha, beta), rel=1e-10)
    assert reference_garch(returns, *grid)[0].max() <= fit_stats[0] + 0.01


@pytest.mark.parametrize(
    "returns", [[0.01] * 300, [0.25, -0.25] + [0.0] * 298, [0.0] * 299 + [1e-9]]
)
def test_garch_on_degenerate_series(returns):
    assert_garch_maximizes_likelihood(
        np.array(returns), *garch.fit_garch(np.array(returns))
    )


@pytest.mark.parametrize(
    ("levels", "clusters"),
    [
        ([], []),
        ([7, 3, 7, 3], [0, 1, 0, 1]),
        ([1, 1, 2, 9, 30, 60, 90], [0, 0, 0, 1, 2, 3, 4]),
    ],
)
def test_clustering_with_few_distinct_profiles(spark, levels, clusters):
    rows = [
        (date, f"T{n}", float(level), 0.1, 0.3)
        for n, level in enumerate(levels)
        for date in make_weekdays("2024-01-01", 60 + n)
    ]
    actual = segments.cluster_behaviour_profiles(
        segments.build_behaviour_profiles(make_df(spark, rows, FEATURE_SCHEMA))
    )
    assert list(to_sorted_pandas(actual, "ticker").cluster_id) == clusters


def test_flags_injected_vendor_errors_but_not_market_crash(spark):
    rng = np.random.default_rng(8)
    market = rng.normal(0, 0.008, 200)
    market[120] = -0.2
    close = 50 * np.exp(
        np.cumsum(
            rng.uniform(0.7, 1.2, (20, 1)) * market + rng.normal(0, 0.008, (20, 200)),
            axis=1,
        )
    )
    open_ = close * np.exp(rng.normal(0, 0.008, close.shape))
    wicks = np.exp(np.abs(rng.normal(0, 0.004, (2, *close.shape))))
    prices = np.stack(
        [
            open_,
            np.maximum(open_, close) * wicks[0],
            np.minimum(open_, close) / wicks[1],
            close,
        ]
    )
    injected_errors = {
        (0, 0): (3, 10),
        (1, 50): (3, 1.4),
        (2, 199): (slice(4), 100),
        (3, 80): (1, 0.5),
        (4, 9): (0, -1),
    }
    for (ticker, bar), (ohlc_index, factor) in injected_errors.items():
        prices[ohlc_index, ticker, bar] *= factor
    rows = [
        (
            200 * ticker + bar,
            f"T{ticker}",
            date,
            *prices[:, ticker, bar],
            int(rng.lognormal(12, 0.4)),
        )
        for ticker in range(20)
        for bar, date in enumerate(make_weekdays("2024-01-01", 200))
    ]
    schema = "bar_id long, ticker string, date date, open double, high double, low double, close double, volume long"
    flagged = (
        anomalies.score_bars(make_df(spark, rows, schema)).where("is_anomaly").collect()
    )
    assert {divmod(row.bar_id, 200) for row in flagged} == injected_errors.keys()
    assert {row.ticker: row.main_signal for row in flagged}["T2"] == "close"


def test_recovers_hidden_regimes_regardless_of_ticker_volatility_scale(spark):
    rng = np.random.default_rng(9)
    is_turbulent = np.cumsum(rng.random((20, 400)) < 0.02, axis=1) % 3 == 2
    returns = (
        rng.normal(0, 1, is_turbulent.shape)
        * np.where(is_turbulent, 3, 1)
        * rng.uniform(0.002, 0.03, (20, 1))
    )
    closes = {
        f"T{n:02}": series
        for n, series in enumerate(100 * np.cumprod(1 + returns, axis=1))
    }
    labels = to_sorted_pandas(
        regimes.label_regimes(make_time_series_df(spark, **closes)), "ticker", "date"
    ).regime
    for regime, mask in (("turbulent", is_turbulent), ("calm", ~is_turbulent)):
        assert (labels[mask.ravel()] == regime).mean() > 0.9
