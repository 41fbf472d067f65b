"""Deduplication, salting and sorting by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.session import repartition_by_size

SALT_COLUMN = "_lane"
_NUM_SALT_BUCKETS = 64


def repartition_with_salt(
    rows: DataFrame, key: Sequence[str], salt_source: Column | str
) -> DataFrame:
    """Repartition by ``key`` and :data:`SALT_COLUMN`, hashed from a ``salt_source`` that varies among a key's rows.

    Aggregating directly over a scan holds every key of a file split in memory. Aggregating by key and salt holds only a
    small task's keys, spreads a hot key across many tasks, and leaves a few dozen of its rows for a final aggregation by key.
    """
    return repartition_by_size(
        rows.withColumn(
            SALT_COLUMN, F.pmod(F.hash(salt_source), F.lit(_NUM_SALT_BUCKETS))
        ),
        *key,
        SALT_COLUMN
    )


def greatest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Return the ``key`` and ``precedence`` columns of each key's highest-precedence row; nulls rank lowest.

    This uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle. It is
    also idempotent and order-independent, so streams can reapply it on every micro-batch.
    """
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*precedence)).alias("winner"))
        .select(*key, "winner.*")
    )


def salted_greatest_per_key(
    rows: DataFrame, key: Sequence[str], precedence: Sequence[str]
) -> DataFrame:
    """Apply :func:`greatest_per_key` with salting to keep tasks small. The result is partitioned by ``key[0]``."""
    salted = repartition_with_salt(
        rows.select(*key, *precedence), key, F.spark_partition_id()
    )
    return greatest_per_key(
        repartition_by_size(
            greatest_per_key(salted, [*key, SALT_COLUMN], precedence), key[0]
        ),
        key,
        precedence,
    )


def latest_per_key(rows: DataFrame, key: Sequence[str], version: str) -> DataFrame:
    """Return each key's row with the highest ``version``; nulls rank lowest. Tied rows must be exact duplicates."""
    version_order = F.coalesce(version, F.lit(-(2**63)))
    latest_values = [
        F.max_by(name, version_order).alias(name)
        for name in rows.columns
        if name not in (*key, version)
    ]
    return (
        rows.groupBy(*key)
        .agg(F.max(version).alias(version), *latest_values)
        .select(rows.columns)
    )


def in_key_order(
    rows: DataFrame, key: Sequence[str], parts: int | None = None
) -> DataFrame:
    """Sort globally by ``key``, nulls last. An optional ``row_id`` lets duplicate keys span partitions and is dropped."""
    sort_cols = [
        F.asc_nulls_last(name) for name in (*key, "row_id") if name in rows.columns
    ]
    sorted_rows = (
        rows.repartitionByRange(parts, *sort_cols).sortWithinPartitions(*sort_cols)
        if parts
        else rows.orderBy(*sort_cols)
    )
    return sorted_rows.drop("row_id")
