"""Ordered window operations on groups that are too large for one task.

A window processes each group in a single task. That is fine for a ticker's clean bars, but not for a day's
cross-section of all tickers, or for a skewed symbol in a table that keeps every download. This module splits
such groups into consecutive ranges of their sort order, called slices. Windows then run per slice and read
any values they need from earlier slices from a small lookup table. Every row is kept and results are exact,
regardless of where the slice boundaries fall.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotemill.session import task_count

# Session config for the average rows per slice. Slices grow larger once a table reaches the boundary limit.
SLICE_ROWS_CONF = "spark.quotemill.sliceRows"
DEFAULT_SLICE_ROWS = 20_000

# A few dozen slices per task are enough to balance the load. The overall limit caps the boundary broadcast size.
_BOUNDARIES_PER_TASK = 31
MAX_CUTS = 2**17 - 1


def get_rows_per_slice(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_CONF, str(DEFAULT_SLICE_ROWS)))


def nulls_last_sort_key(names: Sequence[str]) -> Column:
    """Build a struct that sorts by the named columns, each ascending with nulls last."""
    fields = [f"{name} IS NULL AS no_{name}, {name}" for name in names]
    return F.expr(f"struct({', '.join(fields)})")


def with_slices(
    rows: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``_slice``, the slice index within each group, ordered by ``order_cols`` ascending with nulls last.

    Each boundary is an actual row, sampled by hash, and is the last row of its slice. ``_cut_before`` therefore
    holds the sort key of the row just before the slice, and ``_cut_after`` that of its last row; they are
    null at the ends of the group. Rows that tie on ``order_cols`` share a slice, so end ``order_cols`` with a
    tiebreaker that distinguishes duplicates.
    """
    rows = rows.withColumns(
        {"_group": F.struct(*group_cols), "_order": nulls_last_sort_key(order_cols)}
    )
    max_boundaries = min(MAX_CUTS, _BOUNDARIES_PER_TASK * task_count(rows.sparkSession))
    boundaries = (
        rows.select(
            "_group",
            "_order",
            F.xxhash64(*group_cols, *order_cols)
            .bitwiseAND(2**62 - 1)
            .alias("_lottery"),
        )
        .filter(F.col("_lottery") < 2**62 // get_rows_per_slice(rows.sparkSession))
        .orderBy("_lottery", "_group", "_order")
        .limit(max_boundaries)
        .groupBy("_group")
        .agg(F.sort_array(F.collect_list("_order")).alias("_cuts"))
    )
    rows = rows.join(F.broadcast(boundaries), "_group", "left")

    # Binary search for the number of boundaries below the row, unrolled to allow whole-stage codegen.
    index_sql, probes = "0", {}
    for step in (2**power for power in reversed(range(max_boundaries.bit_length()))):
        probes[f"_below_{step}"] = F.expr(
            f"{index_sql} + if(get(_cuts, {index_sql} + {step - 1}) < _order, {step}, 0)"
        )
        index_sql = f"_below_{step}"
    # The stack generator is an optimizer barrier: tracing a join key would otherwise expand the search exponentially.
    return (
        rows.withColumns(probes)
        .selectExpr(
            "*",
            f"get(_cuts, {index_sql} - 1) AS _cut_before",
            f"get(_cuts, {index_sql}) AS _cut_after",
        )
        .selectExpr("*", f"stack(1, {index_sql}) AS _slice")
        .drop("_group", "_order", "_cuts", *probes)
    )


def lag_across_slices(
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    source_col: str,
    boundary_value: Column,
) -> Column:
    """Return the previous row's ``source_col`` in sliced data, using ``boundary_value`` for a slice's first row."""
    slice_window = Window.partitionBy(*group_cols, "_slice").orderBy(
        *map(F.asc_nulls_last, order_cols)
    )
    return F.when(F.row_number().over(slice_window) == 1, boundary_value).otherwise(
        F.lag(source_col).over(slice_window)
    )


def with_lag(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    source_col: str,
    name: str,
) -> DataFrame:
    """Add the previous row's value of ``source_col``, which must be one of ``order_cols``."""
    previous_value = lag_across_slices(
        group_cols, order_cols, source_col, F.col("_cut_before")[source_col]
    )
    return with_slices(rows, group_cols, order_cols).select(
        *rows.columns, previous_value.alias(name)
    )
