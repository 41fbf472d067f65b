"""Mix sources to target weights using a low-discrepancy schedule of fixed-size blocks."""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.errors import QuotemillError
from quotemill.llm.rows import replicate_rows, row_key
from quotemill.llm.skew import uniform_hash, with_running_total
from quotemill.llm.text import limit_text_batches, word_count
from quotemill.session import materialize, task_count

Source = str | None

# A source-to-weight mapping, or a function returning weights for all sources (sorted by code point, null last).
Weights = Mapping[Source, float] | Callable[[list[Source]], Sequence[float]]

# The plan has one row per source and is broadcast, so corpora with more sources are rejected.
MAX_SOURCES = 100_000


class Mix(NamedTuple):
    """A data mixture, represented as per-document usage and a read order.

    ``documents`` has one row per input row: ``row_key, doc_id, source, size, source_size, target, taken, copies``.
    ``taken`` is the number of sampled words, including repeats, and ``copies`` rounds it to whole documents.

    ``spans`` has one row per document span within a block: ``slot, offset, source, doc_id, epoch, start, length``.
    To reconstruct the mix, sort by ``slot`` and ``offset`` and read ``length`` words from word index ``start``.
    """

    documents: DataFrame
    spans: DataFrame


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], share: float, max_epochs: int
) -> list[Fraction]:
    """Allocate ``share * sum(sizes)`` by weight, capping each source at ``max_epochs`` and redistributing the excess."""
    if any(not 0 <= weight < math.inf for weight in weights):
        raise ValueError("weights must be finite and not negative")
    exact_weights = [Fraction(weight) for weight in weights]
    targets = [Fraction(0)] * len(sizes)
    budget = Fraction(share) * sum(sizes)
    remaining_weight = sum(exact_weights)
    # Sources hit their cap in order of size-to-weight ratio, so a single pass is enough.
    for index in sorted(
        (i for i, weight in enumerate(exact_weights) if weight),
        key=lambda i: sizes[i] / exact_weights[i],
    ):
        targets[index] = min(
            budget * exact_weights[index] / remaining_weight,
            Fraction(max_epochs * sizes[index]),
        )
        budget = budget - targets[index]
        remaining_weight = remaining_weight - exact_weights[index]
    return targets


def golden_ratio_stride(num_slots: int) -> int:
    """Return a stride coprime with ``num_slots`` and close to ``num_slots`` divided by the golden ratio.

    Its multiples form a golden-ratio sequence snapped to a grid, so a source assigned ``k`` grid points gets exactly
    ``k`` slots. The discrepancy between any prefix and the weights is bounded by the sum of the continued fraction
    terms of ``stride / num_slots``, so the nearby candidate with the smallest sum is chosen.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * (math.sqrt(5) - 1) / 2)
    return min(
        (
            stride
            for stride in range(max(1, ideal - 64), ideal + 65)
            if math.gcd(stride, num_slots) == 1
        ),
        key=sum_continued_fraction_terms,
    )


def build_source_schedule(spark: SparkSession, quotas: Sequence[int]) -> DataFrame:
    """Return ``(slot, source_index, rank)``, giving source ``i`` ``quotas[i]`` evenly spaced slots ranked from 0."""
    num_slots = sum(quotas)
    point = F.expr(
        f"bigint(CAST(slot AS decimal(18, 0)) * {golden_ratio_stride(num_slots)} % {max(num_slots, 1)})"
    )
    schedule_df = _with_source_index(_range_df(spark, num_slots, "slot"), point, quotas)
    progress_df = schedule_df.withColumn("progress", F.col("slot") / max(num_slots, 1))
    ranked_df = with_running_total(progress_df, ["source_index"], "progress", ["slot"])
    return ranked_df.select("slot", "source_index", F.col("before").alias("rank"))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 2,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Mix ``(doc_id, source, text)`` by source weight, targeting ``share`` times the total word count.

    Each source's documents are reshuffled every epoch and concatenated up to its target. That stream is split into
    blocks of ``block_words``; only the last may be shorter, so the target word count is met exactly. Blocks are
    shuffled within their epoch and joined by rank to the source's slots in the golden-ratio schedule.

    Null is treated as a regular source. Sources without a weight and empty documents are never sampled. Duplicate
    rows and rows with a null id each count as a document. The result is deterministic regardless of partitioning.
    """
    if max_epochs < 1 or block_words < 1 or share < 0:
        raise ValueError(
            "max_epochs and block_words must be positive, and share not negative"
        )
    spark = docs.sparkSession
    limit_text_batches(spark)
    # This surrogate key only distinguishes duplicate rows, and is stable once materialized.
    serial = F.monotonically_increasing_id().alias("serial")
    doc_sizes_df = materialize(
        docs.select(row_key(), serial, "source", word_count("text").alias("size"))
    )
    plan = _plan_source_quotas(doc_sizes_df, weights, share, max_epochs, block_words)
    quotas = plan["quota"].to_pylist()
    sources_df = F.broadcast(spark.createDataFrame(plan))
    planned_df = doc_sizes_df.join(
        sources_df, F.col("source").eqNullSafe(F.col("name"))
    ).drop("name")

    blocks_df = (
        _with_source_index(
            _range_df(spark, sum(quotas), "block"), F.col("block"), quotas
        )
        .join(sources_df, "source_index")
        .withColumn(
            "epoch", F.expr(f"(block - first_block) * {block_words} div source_size")
        )
        .select(
            "source_index",
            "block",
            ((F.col("epoch") + uniform_hash(seed, "block")) / max_epochs).alias("draw"),
        )
    )
    slots_df = (
        with_running_total(blocks_df, ["source_index"], "draw", ["block"])
        .withColumnRenamed("before", "rank")
        .join(build_source_schedule(spark, quotas), ["source_index", "rank"])
        .select("block", "slot")
    )
    spans_df = _split_into_block_spans(planned_df, max_epochs, block_words, seed).join(
        slots_df, "block"
    )

    sampled_words_df = spans_df.groupBy("serial").agg(F.sum("length").alias("taken"))
    documents_df = planned_df.join(sampled_words_df, "serial", "left").selectExpr(
        "row_key",
        "row_key.doc_id",
        "source",
        "size",
        "source_size",
        "target",
        "ifnull(taken, 0) AS taken",
        "ifnull(int(round(try_divide(taken, size))), 0) AS copies",
    )
    return Mix(
        documents_df,
        spans_df.select(
            "slot", "offset", "source", "row_key.doc_id", "epoch", "start", "length"
        ),
    )


def resample_documents(docs: DataFrame, mix: Mix) -> DataFrame:
    """Repeat each row of ``docs`` as many times as it occurs in the mix.

    Texts are not truncated: the document that straddles a source's target counts if at least half of it is sampled.
    """
    return replicate_rows(docs, mix.documents, F.sum("copies"))


def _plan_source_quotas(
    doc_sizes_df: DataFrame,
    weights: Weights,
    share: float,
    max_epochs: int,
    block_words: int,
) -> pa.Table:
    """Compute each source's size, target, number of words to sample and block quota."""
    source_rows = (
        doc_sizes_df.groupBy("source")
        .agg(F.sum("size"))
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(source_rows) > MAX_SOURCES:
        raise QuotemillError(
            f"cannot mix more than {MAX_SOURCES} sources; group them first"
        )
    source_rows.sort(key=lambda row: (row[0] is None, row[0]))
    names = [row[0] for row in source_rows]
    sizes = [row[1] for row in source_rows]
    source_weights = (
        weights(names)
        if callable(weights)
        else [weights.get(name, 0) for name in names]
    )
    targets = allocate_capped_targets(sizes, source_weights, share, max_epochs)
    target_words = np.array([round(target) for target in targets], np.int64)
    quotas = -(-target_words // block_words)
    return pa.table(
        {
            "name": pa.array(names, pa.string()),
            "source_index": np.arange(len(names)),
            "source_size": pa.array(sizes, pa.int64()),
            "target": pa.array(map(float, targets), pa.float64()),
            "words": target_words,
            "quota": quotas,
            "first_block": np.cumsum(quotas) - quotas,
        }
    )


def _split_into_block_spans(
    planned_df: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Concatenate each source's shuffled epochs and split the documents at block boundaries."""
    doc_epochs_df = (
        planned_df.filter("size > 0 AND words > 0")
        .withColumn(
            "epoch", F.expr("explode(sequence(0, int((words - 1) div source_size)))")
        )
        .withColumn(
            "draw",
            (F.col("epoch") + uniform_hash(seed, "row_key", "epoch")) / max_epochs,
        )
    )
    return (
        with_running_total(
            doc_epochs_df,
            ["source_index"],
            "draw",
            ["row_key", "serial"],
            weight="size",
        )
        .filter("before < words")
        .withColumn("end", F.expr("least(before + size, words)"))
        .withColumn(
            "nth",
            F.expr(
                f"explode(sequence(before div {block_words}, (end - 1) div {block_words}))"
            ),
        )
        .withColumn("first", F.expr(f"greatest(before, nth * {block_words})"))
        .selectExpr(
            "first_block + nth AS block",
            f"first % {block_words} AS offset",
            "source",
            "row_key",
            "serial",
            "epoch",
            "first - before AS start",
            f"least(end, (nth + 1) * {block_words}) - first AS length",
        )
    )


def _range_df(spark: SparkSession, num_rows: int, column_name: str) -> DataFrame:
    return spark.range(num_rows, numPartitions=task_count(spark)).toDF(column_name)


def _with_source_index(
    df: DataFrame, point: Column, quotas: Sequence[int]
) -> DataFrame:
    """Add the ``source_index`` whose cumulative quota range contains ``point``.

    Uses a binned range join with as many bins as sources, so each point is compared with two ranges on average.
    """
    ends = np.cumsum(quotas, dtype=np.int64)
    bin_width = sum(quotas) // max(len(quotas), 1) + 1
    starts = np.append(0, ends)[:-1]
    ranges_df = (
        df.sparkSession.createDataFrame(
            pa.table({"source_index": np.arange(len(ends)), "low": starts, "end": ends})
        )
        .filter("low < end")
        .withColumn(
            "bin",
            F.expr(
                f"explode(sequence(low div {bin_width}, (end - 1) div {bin_width}))"
            ),
        )
    )
    binned_df = df.withColumn("point", point).withColumn(
        "bin", F.expr(f"point div {bin_width}")
    )
    matched_df = binned_df.join(F.broadcast(ranges_df), "bin").filter(
        "point >= low AND point < end"
    )
    return matched_df.select(*df.columns, "source_index")
