"""Exact row numbers and percentile ranks within groups of any size.

Each group is ranked one slice at a time, and an offset table with one row per slice supplies the preceding row count.
Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quotemill.operators.slicing import with_slices
from quotemill.session import materialize


def _full_partition_window(ordered_window: WindowSpec) -> WindowSpec:
    """Extend the frame to the whole partition, keeping the ordering so that identically ordered windows share a pass."""
    return ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def with_global_position(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add ``position``, the 1-based global row number by ``order_cols``, using a sort and per-partition offsets."""
    id_cols = {"_part": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
    indexed = materialize(df.orderBy(*order_cols).withColumns(id_cols))
    # Aggregating to one row per partition bounds the size of both the unpartitioned window and the broadcast.
    cumulative_count = F.sum(F.count("*")).over(Window.orderBy("_part"))
    offsets = indexed.groupBy("_part").agg(
        (cumulative_count - F.max("_id")).alias("_shift")
    )
    return indexed.join(F.broadcast(offsets), "_part").selectExpr(
        *df.columns, "_id + _shift AS position"
    )


def with_group_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add ``position``, the 1-based row number by ``order_cols`` within the group, and the group size ``group_rows``."""
    sort_cols = [F.asc_nulls_last(name) for name in order_cols]
    sliced = with_slices(materialize(df), group_cols, order_cols)
    slice_window = Window.partitionBy(*group_cols).orderBy("_slice")
    offsets = sliced.groupBy(*group_cols, "_slice").agg(
        (F.sum(F.count("*")).over(slice_window) - F.count("*")).alias("_before"),
        F.sum(F.count("*"))
        .over(_full_partition_window(slice_window))
        .alias("group_rows"),
    )
    position = F.col("_before") + F.row_number().over(
        Window.partitionBy(*group_cols, "_slice").orderBy(*sort_cols)
    )
    return sliced.join(offsets, [*group_cols, "_slice"]).select(
        *df.columns, position.alias("position"), "group_rows"
    )


def _mid_rank(value_col: str, value_window: WindowSpec) -> Column:
    """Return the count of smaller values plus half the count of equal values."""
    return F.when(
        F.col(value_col).isNotNull(),
        (F.rank().over(value_window) - 1 + F.count(value_col).over(value_window)) / 2,
    )


def with_percentile(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Replace ``value_col`` with its percentile rank, ``(smaller + equal / 2) / n``, among the group's ``n`` non-null values.

    Requires a ``ticker`` column, which is used to spread a large group of tied values across several slices.
    """
    # Only a slice's two boundary values can tie with other slices, so they get their own buckets (``_cell``).
    # Buckets with the same minimum value then form one tie group.
    boundary_sql = f"CASE WHEN {value_col} <=> _cut_before.{value_col} THEN 0 WHEN {value_col} <=> _cut_after.{value_col} THEN 2 ELSE 1 END"
    bucketed = with_slices(
        materialize(df), group_cols, [value_col, "ticker"]
    ).withColumn("_cell", F.expr(f"3 * _slice + {boundary_sql}"))
    cumulative_count = F.sum("_values").over(
        Window.partitionBy(*group_cols).orderBy("_lowest")
    )
    tie_group_count = F.sum("_values").over(Window.partitionBy(*group_cols, "_lowest"))
    offsets = (
        bucketed.groupBy(*group_cols, "_cell")
        .agg(F.count(value_col).alias("_values"), F.min(value_col).alias("_lowest"))
        .withColumn(
            "_group_values", F.sum("_values").over(Window.partitionBy(*group_cols))
        )
        .withColumn(
            "_offset", cumulative_count - (tie_group_count + F.col("_values")) / 2
        )
    )
    rank = _mid_rank(
        value_col,
        Window.partitionBy(*group_cols, "_cell").orderBy(F.asc_nulls_last(value_col)),
    )
    percentile = F.try_divide(F.col("_offset") + rank, "_group_values")
    return (
        bucketed.join(offsets, [*group_cols, "_cell"])
        .withColumn(value_col, percentile)
        .select(df.columns)
    )
