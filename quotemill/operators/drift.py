"""Distribution drift metrics for the stored features."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.numbers import clip, finite_or_null

# Histogram settings per feature: (lower bound, upper bound, bins per unit). Outliers are clipped into the end bins.
BINS = {
    "rsi_14": (0.0, 100.0, 0.1),
    "momentum_10d": (-0.2, 0.2, 50.0),
    "vol_21d": (0.0, 0.1, 200.0),
}


def compute_feature_drift(features: DataFrame) -> DataFrame:
    """Compute each feature's month-over-month drift as the total variation distance between histograms.

    Drift ranges from 0 to 1 and is null if the previous month has no rows. Missing values have their own bin,
    so the metric detects broken feeds as well as market changes.
    """
    bin_columns = [
        F.floor(clip(finite_or_null(name), low, high) * scale).alias(name)
        for name, (low, high, scale) in BINS.items()
    ]
    group_columns = ["month_start", "feature"]
    # This aggregation leaves only a few dozen rows per calendar month.
    histograms = (
        features.select(F.trunc("date", "month").alias("month_start"), *bin_columns)
        .unpivot("month_start", list(BINS), "feature", "bin")
        .groupBy(*group_columns, "bin")
        .count()
        .withColumn(
            "share",
            F.col("count") / F.sum("count").over(Window.partitionBy(*group_columns)),
        )
    )
    # Emit each share for its own month and negated for the next, so the sum is the month-over-month difference.
    signed_shares = "stack(2, month_start, count, share, add_months(month_start, 1), NULL, -share) AS (month_start, n, share)"
    differences = (
        histograms.selectExpr("feature", "bin", signed_shares)
        .groupBy(*group_columns, "bin")
        .agg(
            F.sum("n").alias("n"),
            F.abs(F.sum("share")).alias("gap"),
            F.bool_or(F.isnull("n")).alias("has_before"),
        )
    )
    return (
        differences.groupBy(*group_columns)
        .agg(
            F.sum("n").alias("n_rows"),
            F.when(F.bool_or("has_before"), F.sum("gap") / 2).alias("drift"),
        )
        .filter("n_rows > 0")
    )
