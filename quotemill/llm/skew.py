"""Skew-resistant ranks, running totals and joins that stay distributed when a hot key holds most of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.session import task_count

# Each group is split into this many buckets per task. Does not affect results.
_BUCKETS_PER_TASK = 4


def _num_buckets(df: DataFrame) -> int:
    return _BUCKETS_PER_TASK * task_count(df.sparkSession)


def uniform_hash(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 24) / 2.0**40


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    fraction_col: str,
    tiebreak_cols: Sequence[str],
    weight: str | None = None,
) -> DataFrame:
    """Add ``before`` (the exclusive running sum of weights per group) and ``total`` (the group's total weight).

    Rows are ordered by ``fraction_col``, which should be well distributed over [0, 1), then by ``tiebreak_cols``.
    Without ``weight``, each row counts as 1, so ``before`` is a zero-based rank. Each group is split into
    equal-width buckets on ``fraction_col``. Row-level windows are partitioned by bucket, and only the bucket
    subtotals are combined across a group. Null keys are treated as a regular group.
    """
    row_weight = F.col(weight) if weight else F.lit(1)
    df = df.withColumn(
        "_lane",
        F.struct(
            *group_cols, F.floor(F.col(fraction_col) * _num_buckets(df)).alias("_step")
        ),
    )
    group_window = Window.partitionBy(*[F.col("_lane")[name] for name in group_cols])
    offsets_df = (
        df.groupBy("_lane")
        .agg(F.sum(row_weight).alias("_sum"))
        .select(
            "_lane",
            (
                F.sum("_sum").over(group_window.orderBy("_lane._step")) - F.col("_sum")
            ).alias("_offset"),
            F.sum("_sum").over(group_window).alias("total"),
        )
    )
    bucket_window = (
        Window.partitionBy("_lane")
        .orderBy(fraction_col, *tiebreak_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_weight = (
        F.col("_offset") + F.sum(row_weight).over(bucket_window) - row_weight
    )
    return (
        df.join(offsets_df, "_lane")
        .withColumn("before", preceding_weight)
        .drop("_lane", "_offset")
    )


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left join to a lookup table with one row per key, salting the join key with a hash of ``spread_by``.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no overhead.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(spread_by), F.lit(_num_buckets(df)))
    )
    salted_lookup_df = (
        salted_df.select(join_key, "_salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "_salt"], "left").drop("_salt")
