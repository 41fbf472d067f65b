"""Exact distinct counts of integers using bitsets, with one 64-bit word per row.

Group by :func:`word_index` and aggregate with :func:`bitset_agg`. Partial aggregation removes duplicates before
the shuffle, as it does for ``count_distinct``, and also combines runs of consecutive line ids or days.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def word_index(value: Column) -> Column:
    return F.shiftright(value, 6)


def bitset_agg(value: Column, condition: Column | None = None) -> Column:
    """Aggregate values into a 64-bit word, setting one bit per distinct value that meets the condition."""
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), value.bitwiseAND(63).cast("int")
    )
    return F.bit_or(bit if condition is None else F.when(condition, bit).otherwise(0))


def count_distinct_in_word(value: Column, condition: Column | None = None) -> Column:
    """Return an aggregate that counts the distinct values in a 64-bit word that meet the condition."""
    return F.bit_count(bitset_agg(value, condition))
