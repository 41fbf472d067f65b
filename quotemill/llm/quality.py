"""Quality filtering: fixed base rules, then an isolation forest on the rule statistics."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.isolation_forest import IsolationForest
from quotemill.llm.rows import row_key
from quotemill.llm.rule_statistics import rule_statistics
from quotemill.llm.skew import uniform_hash
from quotemill.llm.text import limit_text_batches
from quotemill.session import materialize

# Isolation forest features are ratios, so length alone does not make a document an outlier. The smoothing
# constants stop a single occurrence in a short text from inflating a ratio.
FEATURES = (
    "n_words / greatest(word_chars, 1)",
    "n_symbols / (n_words + 10)",
    "n_dup_lines / (n_lines + 20)",
    "n_repeat_words / (n_words + 200)",
    "n_echo_words / (n_words + 10)",
    "n_lines / (n_words + 10)",
    "n_capitals / (word_chars + 50)",
    "n_digits / (word_chars + 500)",
    "n_marks / (word_chars + 50)",
)

# Scores are rounded so that the histogram used for threshold calibration is exact and bounded in size.
_SCORE_DECIMALS = 4


class BaseRules(NamedTuple):
    """Per-document limits: minimum word count and maximum percentage of words in repeated n-grams."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self) -> Column:
        return F.expr(
            f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        )


def assess_quality(
    docs: DataFrame,
    labels: DataFrame,
    rules: BaseRules = BaseRules(),
    sample_size: int = 20_000,
    seed: int = 0,
    carried: Sequence[Column] = (),
) -> DataFrame:
    """Classify each ``(doc_id, text)`` row using ``labels`` of ``(doc_id, quality)``, where 1 is good and 0 is bad.

    Returns ``row_key``, ``doc_id``, the rule statistics, ``base_failed``, ``anomaly_score`` and ``kept``. A
    document is kept if it passes the base rules and its score does not exceed the calibrated threshold.

    The forest is trained on at most ``sample_size`` documents that pass the base rules and are labelled good, so
    common low-quality text is not learned as normal. The threshold minimizes misclassifications over all labelled
    documents that pass the base rules. The forest rejects nothing unless at least two of them are good and one is bad.

    Null and empty texts have zero counts and so fail the base rules. Null labels are ignored, and a document with
    conflicting labels counts as bad. Duplicate rows get the same result. Columns in ``carried`` are passed through
    to the output; all others are ignored.
    """
    limit_text_batches(docs.sparkSession)
    counts_df = docs.select(
        row_key(), "doc_id", *carried, rule_statistics("text").alias("counts")
    )
    flagged_df = (
        counts_df.select("*", "counts.*")
        .drop("counts")
        .withColumn("base_failed", rules.failed())
    )
    # Compress pass-through columns: they may hold full texts and stay on disk until the application ends.
    stats_df = materialize(flagged_df, compression="zstd" if carried else None)
    doc_labels_df = labels.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    labelled_df = stats_df.filter("NOT base_failed").join(
        doc_labels_df.filter("quality IS NOT NULL"), "doc_id"
    )

    train_df = (
        labelled_df.filter("quality != 0")
        .orderBy(uniform_hash(seed, "doc_id"), "row_key")
        .limit(sample_size)
    )
    forest = IsolationForest.fit(
        _columns_to_matrix(train_df.selectExpr(*FEATURES).toArrow().columns), seed=seed
    )
    calibration_df = labelled_df.select(anomaly_score(forest).alias("score"), "quality")
    threshold = calibrate_threshold(calibration_df) if forest.trees else math.inf
    scored_df = stats_df.withColumn("anomaly_score", anomaly_score(forest))
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= threshold)
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, rules: BaseRules = BaseRules()
) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`assess_quality`, preserving all columns.

    Each row is materialized once with its statistics, so text is never joined or shuffled, however many are rejected.
    """
    return (
        assess_quality(docs, labels, rules, carried=[F.struct("*").alias("row")])
        .filter("kept")
        .select("row.*")
    )


def anomaly_score(forest: IsolationForest) -> Column:
    """Return a column that scores each row's rule statistics with the isolation forest."""

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            forest.score(_columns_to_matrix(features.flatten())).round(_SCORE_DECIMALS)
        )

    return score(F.struct(*map(F.expr, FEATURES)))


def calibrate_threshold(labelled_df: DataFrame) -> float:
    """Return the threshold that misclassifies the fewest ``(score, quality)`` rows when higher scores are rejected.

    Ties go to the threshold that keeps the most rows. The result is the midpoint of the two adjacent scores.
    """
    gain = F.sum(F.when(F.col("quality") == 0, 1).otherwise(-1))
    histogram = sorted(labelled_df.groupBy("score").agg(gain).collect(), reverse=True)
    cutoff_index = int(np.argmax(np.cumsum([0, *(row[1] for row in histogram)])))
    scores = [*(row[0] for row in histogram), 0.0]
    return (
        (scores[cutoff_index - 1] + scores[cutoff_index]) / 2
        if cutoff_index
        else math.inf
    )


def _columns_to_matrix(columns: list[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])
