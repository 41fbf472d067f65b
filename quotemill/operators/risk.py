"""Per-ticker risk metrics, both standalone and relative to a benchmark."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.numbers import clip, relative_change
from quotemill.operators.bars import expanding_window
from quotemill.operators.returns import with_returns


def with_benchmark_return(returns: DataFrame, benchmark: str) -> DataFrame:
    """Add ``benchmark_return``, keeping only dates on which the benchmark also has a return."""
    # A ticker has at most one row per calendar day, which bounds the broadcast size.
    benchmark_returns = returns.filter(F.col("ticker") == benchmark).select(
        "date", F.col("ret_1d").alias("benchmark_return")
    )
    return returns.join(F.broadcast(benchmark_returns), "date")


def rolling_beta(returns: DataFrame, benchmark: str, days: int = 60) -> DataFrame:
    """Compute beta and correlation to the benchmark over the last ``days`` dates on which both have a return.

    Both are null if the benchmark's returns are constant. If only the ticker's are constant, beta is 0.
    """
    pairs = with_benchmark_return(returns, benchmark).withColumnsRenamed(
        {"benchmark_return": "x", "ret_1d": "y"}
    )
    # Spark recomputes a sliding frame for every row, so build the window from a few equal-sized blocks.
    block_size = next(
        size for size in range(math.isqrt(days), days + 1) if days % size == 0
    )
    over_prefix = "OVER (PARTITION BY ticker ORDER BY date NULLS LAST"
    over_block, over_expanding = (
        f"{over_prefix} ROWS {start} PRECEDING)"
        for start in (block_size - 1, "UNBOUNDED")
    )
    covariance_cols = ("xx", "xy", "yy")
    block_stats = pairs.selectExpr(
        "ticker",
        "date",
        f"row_number() {over_prefix}) AS row_no",
        *[f"{a} != lag({a}) {over_prefix}) AS {a}_moved" for a in "xy"],
        *[f"avg({a}) {over_block} AS mean_{a}" for a in "xy"],
        *[f"covar_pop({a}, {b}) {over_block} AS {a}{b}" for a, b in covariance_cols],
    )

    def build_block_lags(name: str) -> list[str]:
        return [
            f"lag({name}, {offset}) {over_prefix})"
            for offset in range(block_size, days, block_size)
        ]

    def build_covariance_sql(a: str, b: str) -> str:
        """Build SQL that sums the within-block and between-block covariances, shifting means by the last block's."""
        shifts_a, shifts_b = (
            ["0", *[f"({mean} - mean_{c})" for mean in build_block_lags(f"mean_{c}")]]
            for c in (a, b)
        )
        terms = [
            a + b,
            *build_block_lags(a + b),
            *map(" * ".join, zip(shifts_a, shifts_b)),
        ]
        return f"{' + '.join(terms)} - ({' + '.join(shifts_a)}) * ({' + '.join(shifts_b)}) / {days // block_size}"

    moments = block_stats.selectExpr(
        "ticker",
        "date",
        *[f"{build_covariance_sql(a, b)} AS {a}{b}" for a, b in covariance_cols],
        *[
            f"row_no >= {days} AND max(if({a}_moved, row_no, 0)) {over_expanding} > row_no - {days - 1} AS {a}_varies"
            for a in "xy"
        ],
    )
    correlation = clip(F.expr("try_divide(xy, sqrt(xx) * sqrt(yy))"), -1.0, 1.0)
    return moments.select(
        "ticker",
        "date",
        F.expr(
            "CASE WHEN x_varies THEN if(y_varies, try_divide(xy, xx), 0) END AS beta"
        ),
        F.when(F.expr("x_varies AND y_varies"), correlation).alias("correlation"),
    )


def risk_summary(bars: DataFrame) -> DataFrame:
    """Compute each ticker's total return, daily volatility and maximum drawdown from its positive closes."""
    drawdown = relative_change("close", F.max("close").over(expanding_window()))
    return (
        with_returns(bars.filter(F.col("close") > 0))
        .withColumn("drawdown", drawdown)
        .groupBy("ticker")
        .agg(
            F.count("*").alias("n_bars"),
            relative_change(F.max_by("close", "date"), F.min_by("close", "date")).alias(
                "total_return"
            ),
            F.stddev_samp("ret_1d").alias("daily_vol"),
            F.min(F.struct("drawdown", "date")).alias("trough"),
        )
        .selectExpr(
            "* EXCEPT (trough)",
            "trough.drawdown AS max_drawdown",
            "trough.date AS trough_date",
        )
    )
