"""Test returns and indicators against hand-computed values and loop-based reference implementations."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.operators import indicators
from quotemill.operators.returns import (
    attach_returns,
    with_padded_returns,
    with_returns,
)
from quotemill.queries.inputs import read_bars
from tests.compare import assert_same_rows, get_executed_plan
from tests.made_up import day, make_time_series_df, zigzag


def collect_columns_by_ticker(df):
    pdf = df.toPandas().sort_values("date").astype(object)
    return {
        ticker: group.where(group.notna(), None).to_dict("list")
        for ticker, group in pdf.groupby("ticker")
    }


def get_null_row_numbers(values):
    return [row_number for row_number, value in enumerate(values, 1) if value is None]


@pytest.fixture(scope="module")
def features(spark):
    closes_with_null = zigzag()
    closes_with_null[19] = None
    bars = make_time_series_df(
        spark,
        zigzag=zigzag(),
        hole=closes_with_null,
        short=zigzag(10),
        flat=[100] * 30,
        rising=range(101, 131),
        falling=range(199, 169, -1),
    )
    return collect_columns_by_ticker(indicators.with_features(with_returns(bars)))


def test_warm_up_lengths(features):
    nulls = {
        name: get_null_row_numbers(features["zigzag"][name])
        for name in ("ret_1d", "momentum_10d", "rsi_14", "vol_21d")
    }
    assert (
        [max(rows) for rows in nulls.values()]
        == [len(rows) for rows in nulls.values()]
        == [1, 10, 14, 21]
    )
    assert [
        features["short"][name] for name in ("momentum_10d", "rsi_14", "vol_21d")
    ] == [[None] * 10] * 3


def test_rsi_uses_simple_moving_averages(features):
    assert features["zigzag"]["rsi_14"][14:] == pytest.approx([200 / 3] * 31)
    assert features["zigzag"]["momentum_10d"][10] == pytest.approx(0.05)


def test_rsi_is_null_without_losses_and_zero_without_gains(features):
    assert features["rising"]["rsi_14"] == features["flat"]["rsi_14"] == [None] * 30
    assert features["falling"]["rsi_14"][14:] == [0] * 16
    assert features["flat"]["vol_21d"][21:] == [0] * 9


def test_rsi_falls_back_to_ewma_after_null_close(features):
    gap_features = features["hole"]
    rsi_values = [
        gap_features["rsi_14"][row_number - 1]
        for row_number in (19, 20, 21, 22, 34, 35)
    ]
    assert rsi_values == pytest.approx(
        [66.666667, 76.396572, 76.396572, 78.740818, 72.796763, 66.666667]
    )
    assert get_null_row_numbers(gap_features["ret_1d"]) == [1, 20, 21]
    assert get_null_row_numbers(gap_features["momentum_10d"]) == [*range(1, 11), 20, 30]
    assert get_null_row_numbers(gap_features["vol_21d"]) == list(range(1, 42))


def test_wilder_rsi_smooths_from_the_sixteenth_row(spark):
    rsi = collect_columns_by_ticker(
        indicators.wilder_rsi(make_time_series_df(spark, a=[None, *zigzag()]))
    )["a"]["wilder_rsi"]
    assert rsi[13:16] == [None, pytest.approx(66.666667), pytest.approx(69.767442)]


def test_unpadded_and_padded_returns_differ_around_null_closes(spark):
    bars = make_time_series_df(spark, hole=[100, None, 110], zero=[100, 0, 50])
    unpadded = collect_columns_by_ticker(with_returns(bars))
    padded = collect_columns_by_ticker(with_padded_returns(bars))
    assert unpadded["hole"]["ret_1d"] == [None, None, None]
    assert padded["hole"]["ret_1d"] == [None, 0, pytest.approx(0.1)]
    assert unpadded["zero"]["ret_1d"] == padded["zero"]["ret_1d"] == [None, -1, None]


def test_attach_returns_joins_on_ticker_and_date(spark):
    joined_df = attach_returns(
        make_time_series_df(spark, a=[1, 2]),
        make_time_series_df(spark, value="ret_1d", a=[0.5], b=[0.7]),
    )
    assert collect_columns_by_ticker(joined_df)["a"]["ret_1d"] == [0.5, None]


def test_ewma_matches_recurrence_on_long_series_with_gaps(spark):
    rng = random.Random(3)
    closes = [
        None if rng.random() < 0.05 else rng.uniform(10, 20) for _ in range(36_000)
    ]
    closes[5_000:8_000] = [15.0] * 3_000
    closes[15_000:30_000] = [None] * 15_000

    expected = [None]
    ewma = None
    num_observations = 0
    last_index = 0
    for index, (prev_close, close) in enumerate(zip(closes, closes[1:])):
        if prev_close is not None and close is not None:
            loss = max(prev_close - close, 0)
            decay = (13 / 14) ** (index - last_index)
            ewma = (
                loss if ewma is None else (decay * ewma + loss / 14) / (decay + 1 / 14)
            )
            num_observations = num_observations + 1
            last_index = index
        expected.append(ewma if num_observations >= 14 else None)

    gain_loss_df = indicators.with_gain_loss(
        make_time_series_df(spark, first="1901-01-01", a=closes)
    )
    actual = collect_columns_by_ticker(
        indicators.with_smoothed_gain_loss(gain_loss_df)
    )["a"]["ewm_loss"]
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), rtol=1e-9
    )


def test_feature_column_names_include_window_size(spark):
    prices = with_returns(make_time_series_df(spark, a=zigzag()))
    features = indicators.compute_features(
        prices, rsi_period=4, momentum_lookback=2, volatility_window=3
    )
    assert features.columns == ["date", "ticker", "rsi_4", "momentum_2d", "vol_3d"]
    assert [
        len(get_null_row_numbers(values))
        for values in collect_columns_by_ticker(features)["a"].values()
    ] == [0, 0, 4, 2, 3]


def test_features_ignore_row_order_other_tickers_and_future_bars(spark, awkward_dir):
    bars = read_bars(spark, awkward_dir)
    predicate = (F.col("ticker") == "HOLES") & (F.col("date") < day("2024-09-01"))
    subset_features = indicators.compute_features(
        with_returns(bars.where(predicate).repartition(5, "close"))
    )
    all_features = indicators.compute_features(with_returns(bars)).toArrow()
    assert_same_rows(
        subset_features, spark.createDataFrame(all_features).where(predicate)
    )


def test_feature_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = get_executed_plan(
        indicators.compute_features(
            with_returns(make_time_series_df(spark, a=zigzag()))
        )
    )
    assert plan.count("Exchange") == 1
    assert plan.count("- Sort") == 2
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
