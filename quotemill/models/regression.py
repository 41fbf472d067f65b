"""Linear models on the stored features, trained on historical data and scored out of sample.

Every fit uses sums of products aggregated by Spark, so training rows are never collected to the driver.
To avoid look-ahead bias, a bar is used for training only if its target date precedes the scoring period.
"""

import datetime
from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.errors import ConvergenceError
from quotemill.functions.numbers import clip
from quotemill.models.series import RETURN_LIMIT
from quotemill.operators.bars import date_ordered_window
from quotemill.operators.indicators import (
    MOMENTUM_LOOKBACK,
    VOLATILITY_WINDOW,
    with_features,
    with_momentum_and_volatility,
)
from quotemill.operators.returns import with_next_return, with_returns
from quotemill.schemas import FEATURE_COLUMNS
from quotemill.session import materialize

INPUTS = ("rsi", "momentum", "vol")

# Inputs are clipped to these limits so that a bad tick cannot dominate a fit.
MOMENTUM_LIMIT = 0.5
VOLATILITY_LIMIT = 0.2

# Volatility at or below this threshold indicates a stale feed rather than a valid measurement.
MIN_VOLATILITY = 1e-6

_SINGULARITY_TOLERANCE = 1e-12


def build_model_inputs(bars: DataFrame) -> DataFrame:
    """Return the scaled ``INPUTS``, ``next_date`` and ``next_return`` for bars with no null features."""
    features = with_features(with_next_return(with_returns(bars))).dropna(
        subset=FEATURE_COLUMNS
    )
    return features.select(
        "ticker",
        "date",
        "next_date",
        "next_return",
        (F.col("rsi_14") / 100).alias("rsi"),
        clip("momentum_10d", -MOMENTUM_LIMIT, MOMENTUM_LIMIT).alias("momentum"),
        clip("vol_21d", high=VOLATILITY_LIMIT).alias("vol"),
    )


def _logit_sql(input_columns: Sequence[str], weights: np.ndarray) -> str:
    return " + ".join(
        f"{weight:.17e} * {term}"
        for weight, term in zip(weights, ("1", *input_columns))
    )


def _with_probability(
    df: DataFrame, input_columns: Sequence[str], weights: np.ndarray
) -> DataFrame:
    return df.withColumn(
        "p_up", F.expr(f"1 / (1 + exp(-({_logit_sql(input_columns, weights)})))")
    )


def _is_separating_direction(
    df: DataFrame, input_columns: Sequence[str], direction: np.ndarray
) -> bool:
    """Check for separation: no row's likelihood decreases along ``direction``, so there is no finite optimum."""
    return df.filter(
        f"(2 * label - 1) * ({_logit_sql(input_columns, direction / np.abs(direction).max())}) < -1e-9"
    ).isEmpty()


def fit_logistic(
    df: DataFrame, input_columns: Sequence[str], max_steps: int = 30
) -> np.ndarray | None:
    """Fit a logistic regression for ``label`` using Newton's method, with one scan per iteration.

    Return the maximum-likelihood intercept and weights, or ``None`` if the inputs are collinear or separate
    the labels so that the weights diverge. Raise ``ConvergenceError`` on any other failure to converge.
    """
    terms = ("1", *input_columns)
    sum_exprs = [f"sum((label - p_up) * {term})" for term in terms]
    sum_exprs += [
        f"sum(p_up * (1 - p_up) * {a} * {b})"
        for a, b in combinations_with_replacement(terms, 2)
    ]
    weights = np.zeros(len(terms))
    upper_indices = np.triu_indices(len(terms))
    for _ in range(max_steps):
        totals = np.array(
            _with_probability(df, input_columns, weights)
            .selectExpr(*sum_exprs)
            .collect()[0],
            dtype=float,
        )
        hessian = np.zeros((len(terms), len(terms)))
        hessian[upper_indices] = hessian.T[upper_indices] = totals[len(terms) :]
        scale = np.sqrt(hessian.diagonal())
        if (
            not np.all(scale > 0)
            or np.linalg.eigvalsh(hessian / np.outer(scale, scale))[0]
            < _SINGULARITY_TOLERANCE
        ):
            return None
        step = np.linalg.solve(hessian, totals[: len(terms)])
        weights += step
        # Convergence is quadratic, so the error remaining after a step this small is below floating-point noise.
        if np.abs(step).max() < 1e-5:
            return weights
    if _is_separating_direction(df, input_columns, weights) or _is_separating_direction(
        df, input_columns, step
    ):
        return None
    raise ConvergenceError(
        f"the logistic regression did not settle in {max_steps} steps"
    )


def predict_next_day_direction(bars: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Score bars on or after ``cutoff`` with the probability that the ticker's next return is positive."""
    labelled = (
        build_model_inputs(bars)
        .withColumn("label", F.expr("int(next_return > 0)"))
        .drop("next_return")
    )
    samples = materialize(labelled)
    weights = fit_logistic(
        samples.filter(
            F.col("label").isNotNull() & (F.col("next_date") < F.lit(cutoff))
        ),
        INPUTS,
    )
    test_samples = samples.filter(F.col("date") >= F.lit(cutoff))
    if weights is None:
        scored = test_samples.withColumn("p_up", F.lit(None).cast("double"))
    else:
        scored = _with_probability(test_samples, INPUTS, weights)
    return scored.select("ticker", "date", "label", "p_up")


def _cross_product_terms(columns: Sequence[str]) -> dict[str, str]:
    """Map the name of each least-squares sufficient statistic to the SQL expression to sum."""
    products = {
        f"sum_{a}_{b}": f"{a} * {b}"
        for a, b in combinations_with_replacement(columns, 2)
    }
    return {"n_train": "1L"} | {f"sum_{name}": name for name in columns} | products


def _with_centred_products(
    sums: DataFrame, columns: Sequence[str], ridge: float = 0.0
) -> DataFrame:
    """Add the mean-centred sum of products ``a_b`` for each column pair, with ``ridge`` added to the diagonal."""
    return sums.selectExpr(
        "*",
        *[
            f"sum_{a}_{b} - try_divide(sum_{a} * sum_{b}, n_train) + {ridge if a == b else 0}D AS {a}_{b}"
            for a, b in combinations_with_replacement(columns, 2)
        ],
    )


def forecast_volatility(
    bars: DataFrame, horizon: int = 21, min_train: int = 100
) -> DataFrame:
    """Forecast each bar's volatility ``horizon`` bars ahead, with one least-squares fit per calendar quarter.

    Log future volatility (``y``) is regressed on log current volatility (``level``) and absolute momentum
    (``trend``). Sufficient statistics are aggregated by the quarter of the target date and accumulated, so
    all fits share a single scan.
    """
    features = with_momentum_and_volatility(
        with_returns(bars), [MOMENTUM_LOOKBACK], [VOLATILITY_WINDOW]
    )
    lead_columns = {
        f"later_{name}": F.lead(name, horizon).over(date_ordered_window())
        for name in ("date", "vol_21d")
    }
    samples = materialize(
        features.withColumns(lead_columns)
        .filter(f"momentum_10d IS NOT NULL AND vol_21d > {MIN_VOLATILITY}")
        .selectExpr(
            "ticker",
            "date",
            "later_date",
            "ln(vol_21d) AS level",
            f"least(abs(momentum_10d), {MOMENTUM_LIMIT}) AS trend",
            f"if(later_vol_21d > {MIN_VOLATILITY}, ln(later_vol_21d), NULL) AS y",
        )
    )
    columns = ("level", "trend", "y")
    products = _cross_product_terms(columns)
    training_terms = samples.filter("y IS NOT NULL").selectExpr(
        "trunc(later_date, 'quarter') AS quarter",
        *[f"{term} AS {name}" for name, term in products.items()],
    )
    samples = samples.withColumn("quarter", F.trunc("date", "quarter"))
    # The aggregate has one row per calendar quarter, so the unpartitioned window and the broadcast stay small.
    prior_quarters = Window.orderBy("quarter").rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = (
        training_terms.unionByName(
            samples.select("quarter").distinct(), allowMissingColumns=True
        )
        .groupBy("quarter")
        .agg(
            *[F.sum(F.sum(name)).over(prior_quarters).alias(name) for name in products]
        )
    )
    determinant = "(level_level * trend_trend - level_trend * level_trend)"
    models = (
        _with_centred_products(sums.filter(F.col("n_train") >= min_train), columns)
        .filter(
            f"{determinant} > {_SINGULARITY_TOLERANCE} * sum_level_level * sum_trend_trend"
        )
        .selectExpr(
            "quarter",
            "n_train",
            f"(level_y * trend_trend - trend_y * level_trend) / {determinant} AS w_level",
            f"(trend_y * level_level - level_y * level_trend) / {determinant} AS w_trend",
            "(sum_y - w_level * sum_level - w_trend * sum_trend) / n_train AS intercept",
        )
    )
    return samples.join(F.broadcast(models), "quarter").selectExpr(
        "ticker",
        "date",
        "n_train",
        "exp(intercept + w_level * level + w_trend * trend) AS forecast_vol",
    )


def fit_ticker_return_models(
    bars: DataFrame, cutoff: datetime.date, ridge: float = 0.01, min_train: int = 60
) -> DataFrame:
    """Fit a ridge regression per ticker of the next return ``y`` on the features, with test RMSE from ``cutoff`` on.

    The three normal equations are solved by elimination in SQL, so fitting and testing need no further shuffle.
    """
    columns = (*INPUTS, "y")
    samples = build_model_inputs(bars).filter("next_return IS NOT NULL")
    samples = samples.withColumns(
        {
            "y": clip("next_return", -RETURN_LIMIT, RETURN_LIMIT),
            "trains": F.col("next_date") < F.lit(cutoff),
        }
    )
    ticker_stats = samples.groupBy("ticker").agg(
        *[
            F.expr(f"sum({term}) FILTER (WHERE trains) AS {name}")
            for name, term in _cross_product_terms(columns).items()
        ],
        F.collect_list(F.when(~F.col("trains"), F.struct(*columns))).alias("held_out"),
    )
    models = _with_centred_products(
        ticker_stats.filter(F.col("n_train") >= min_train), columns, ridge
    ).selectExpr(
        "*",
        "momentum_momentum - rsi_momentum * rsi_momentum / rsi_rsi AS mm",
        "momentum_vol - rsi_momentum * rsi_vol / rsi_rsi AS mv",
        "vol_vol - rsi_vol * rsi_vol / rsi_rsi AS vv",
        "momentum_y - rsi_momentum * rsi_y / rsi_rsi AS my",
        "vol_y - rsi_vol * rsi_y / rsi_rsi AS vy",
        "(vy - mv * my / mm) / (vv - mv * mv / mm) AS w_vol",
        "(my - mv * w_vol) / mm AS w_momentum",
        "(rsi_y - rsi_momentum * w_momentum - rsi_vol * w_vol) / rsi_rsi AS w_rsi",
        "(sum_y - w_rsi * sum_rsi - w_momentum * sum_momentum - w_vol * sum_vol) / n_train AS intercept",
    )
    residual = "bar.y - intercept - w_rsi * bar.rsi - w_momentum * bar.momentum - w_vol * bar.vol"
    sum_squared_errors = (
        f"aggregate(held_out, 0D, (total, bar) -> total + pow({residual}, 2))"
    )
    return models.selectExpr(
        "ticker",
        "n_train",
        "bigint(size(held_out)) AS n_test",
        "intercept",
        *[f"w_{name}" for name in INPUTS],
        f"sqrt(try_divide({sum_squared_errors}, size(held_out))) AS test_rmse",
    )
