"""Exponentially weighted moving averages (EWMAs) computed as ordinary window sums.

The recurrence ``y = w * y + (1 - w) * x`` unrolls to a weighted sum of all earlier inputs. With
``decay`` the running sum of ``-ln(w)``, that sum is ``exp(-decay) * sum((1 - w) * x * exp(decay))``.
On a long series ``exp(decay)`` would overflow, so the series is split into blocks (``_era``) and the exponent resets
in each. A row then needs its own block's running sum and the previous block's total; older inputs weigh less
than ``exp(-DECAY_BLOCK_SIZE)``, about 1e-222. The computation is linear in series length and runs entirely in the JVM.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.operators.bars import date_ordered_window, expanding_window

DECAY_BLOCK_SIZE = 512


def with_decaying_sums(
    df: DataFrame, terms: Mapping[str, Column], decay: Column
) -> DataFrame:
    """Add each ticker's running sum of every term, scaling a term by ``exp(-d)`` as ``decay`` increases by ``d``.

    ``decay`` must be non-decreasing by date within each ticker. Null terms are ignored.
    """
    current_block_window = expanding_window("ticker", "_era")
    previous_block_window = (
        Window.partitionBy("ticker").orderBy("_era").rangeBetween(-1, -1)
    )
    carryover_cols = {name: f"_carried_{name}" for name in terms}
    sums = {
        name: F.expr(
            f"(ifnull({name}, 0) + ifnull({carryover_cols[name]}, 0) * exp(-{DECAY_BLOCK_SIZE})) / _growth"
        )
        for name in terms
    }
    return (
        df.withColumn("_decay", decay)
        .selectExpr(
            "*",
            f"floor(_decay / {DECAY_BLOCK_SIZE}) AS _era",
            f"exp(_decay - {DECAY_BLOCK_SIZE} * floor(_decay / {DECAY_BLOCK_SIZE})) AS _growth",
        )
        .withColumns(
            {
                name: F.sum(term * F.col("_growth")).over(current_block_window)
                for name, term in terms.items()
            }
        )
        .withColumns(
            {
                carryover_cols[name]: F.max_by(name, "date").over(previous_block_window)
                for name in terms
            }
        )
        .withColumns(sums)
        .drop("_decay", "_era", "_growth", *carryover_cols.values())
    )


def with_exponential_means(
    df: DataFrame,
    inputs: Mapping[str, str],
    input_row_col: str,
    alpha: float,
    min_periods: int,
) -> DataFrame:
    """Add an EWMA for each entry of ``inputs``, which maps output names to input columns.

    ``input_row_col`` holds the row number within the ticker on rows with inputs, and null elsewhere. Each EWMA
    is seeded with its first input. An input ``x`` that comes ``g`` rows after the previous one updates it to
    ``(q * y + alpha * x) / (q + alpha)``, where ``q = (1 - alpha) ** g``. The EWMA is forward-filled on rows
    without an input, and is null until ``min_periods`` inputs have been observed.
    """
    if not 0 < alpha < 1:
        raise ValueError("alpha must lie strictly between 0 and 1")
    preceding_window = date_ordered_window().rowsBetween(Window.unboundedPreceding, -1)
    log_q = (
        F.col(input_row_col) - F.max(input_row_col).over(preceding_window)
    ) * math.log1p(-alpha)
    weighted = (
        df.withColumns(
            {
                "_log_q": log_q,
                "_inputs": F.count(input_row_col).over(expanding_window()),
            }
        )
        .withColumn("_total", F.exp("_log_q") + alpha)
        .selectExpr(
            "*",
            f"if({input_row_col} IS NULL, NULL, ifnull(try_divide({alpha}D, _total), 1)) AS _share",
            "ifnull(ln(_total) - _log_q, 0) AS _decay_step",
        )
    )
    terms = {
        name: F.expr(f"_share * {source_col}") for name, source_col in inputs.items()
    }
    means = with_decaying_sums(
        weighted, terms, decay=F.sum("_decay_step").over(expanding_window())
    )
    return means.selectExpr(
        *df.columns,
        *[f"if(_inputs >= {min_periods}, {name}, NULL) AS {name}" for name in inputs],
    )
