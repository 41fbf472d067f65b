"""Validate (ticker, date) primary keys, which Parquet does not enforce."""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.errors import InvalidKeyError
from quotemill.functions.bitsets import count_distinct_in_word
from quotemill.sources.warehouse import partition_month


def count_key_violations(
    df: DataFrame, *group_columns: str, ticker: str = "ticker"
) -> DataFrame:
    """Count rows (``n_rows``) and null or duplicate keys (``n_faults``) by ``group_columns``, ticker and ``month``."""
    has_key = F.col(ticker).isNotNull() & F.col("date").isNotNull()
    return df.groupBy(
        *group_columns, ticker, partition_month("date").alias("month")
    ).agg(
        F.count("*").alias("n_rows"),
        (F.count("*") - count_distinct_in_word(F.dayofmonth("date"), has_key)).alias(
            "n_faults"
        ),
    )


def require_valid_keys(
    df: DataFrame, description: str, ticker: str = "ticker"
) -> Counter[int]:
    """Return row counts by month, raising ``InvalidKeyError`` if any key is null or duplicated."""
    monthly_stats = (
        count_key_violations(df, ticker=ticker)
        .groupBy("month")
        .sum("n_rows", "n_faults")
        .collect()
    )
    if total_violations := sum(
        violation_count for _, _, violation_count in monthly_stats
    ):
        raise InvalidKeyError(
            f"{total_violations} rows of {description} have a null or repeated key"
        )
    return Counter({month: row_count for month, row_count, _ in monthly_stats})
