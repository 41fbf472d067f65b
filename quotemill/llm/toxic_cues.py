"""Derive word-level labels for training a span tagger from document-level labels.

All words in a clean document are labelled clean. In a toxic document, a word is labelled toxic if it matches a
cue: a word or stem that occurs in toxic documents far more often than expected by chance.
"""

import itertools
import math
import string
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.simhash import simhash
from quotemill.llm.skew import uniform_hash
from quotemill.llm.text import batched, encode_utf8, values
from quotemill.session import materialize

_PUNCTUATION = string.punctuation + "¡¿«»“”„‘’…"
_STEM_LENGTHS = range(3, 9)

# Sampled documents whose fingerprints are within this Hamming distance are counted only once.
_NEAR_DUPLICATE_BITS = 14

# Minimum ratio of a cue's frequency in toxic documents to its frequency in clean ones.
_MIN_ENRICHMENT = 8

_WINDOW_SCHEMA = pa.schema(
    {
        "words": pa.list_(pa.binary()),
        "tags": pa.list_(pa.int32()),
        "has_cue": pa.bool_(),
    }
)
_COUNT_SCHEMA = pa.schema(
    {"feature": pa.string(), "toxic": pa.int64(), "clean": pa.int64()}
)
_BATCH_BYTES = 2**21

# The sample size is bounded, so derive the partition count from that bound rather than from the corpus files.
_DOCS_PER_TASK = 1000


def word_features(word: bytes) -> list[str]:
    """Return the case-folded word with surrounding punctuation stripped, followed by its prefix stems."""
    normalized = word.decode(errors="replace").casefold().strip(_PUNCTUATION)
    return [
        normalized,
        *[
            normalized[:length] + " "
            for length in _STEM_LENGTHS
            if length < len(normalized)
        ],
    ]


def resolve_document_labels(labels: DataFrame) -> DataFrame:
    """Return one ``(doc_id, toxic)`` row per id. Null labels are ignored, and conflicting labels resolve to toxic."""
    return (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .where("toxic IS NOT NULL")
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, docs_per_class: int, seed: int = 0
) -> DataFrame:
    """Return a seeded, stratified ``(text, toxic)`` sample with at most ``docs_per_class`` documents per class.

    Near-duplicates are dropped because they would turn every rare word in their text into a cue. Null labels are
    ignored, and conflicting labels resolve to toxic.
    """
    resolved_labels_df = resolve_document_labels(labels)
    toxic_df, clean_df = (
        resolved_labels_df.where(predicate)
        .orderBy(uniform_hash(seed, "doc_id"))
        .limit(docs_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    num_partitions = 1 + 2 * docs_per_class // _DOCS_PER_TASK
    texts_df = (
        docs.select("doc_id", "text")
        .join(F.broadcast(toxic_df.union(clean_df)), "doc_id")
        .repartition(num_partitions)
    )
    sample_df = materialize(
        texts_df.select(
            encode_utf8("text").alias("text"),
            "toxic",
            simhash("text").alias("fingerprint"),
        )
    )

    fingerprints_df = (
        sample_df.select("fingerprint")
        .distinct()
        .orderBy("fingerprint")
        .limit(2 * docs_per_class)
    )
    fingerprints = fingerprints_df.toArrow()["fingerprint"].to_numpy().view(np.uint64)
    keep_mask = [
        np.bitwise_count(fingerprints[:i] ^ fp).min(initial=64) > _NEAR_DUPLICATE_BITS
        for i, fp in enumerate(fingerprints)
    ]
    retained_df = docs.sparkSession.createDataFrame(
        pa.table({"fingerprint": fingerprints[keep_mask].view(np.int64)})
    )
    grouped = sample_df.join(F.broadcast(retained_df), "fingerprint").groupBy(
        "fingerprint", "toxic"
    )
    return materialize(
        grouped.agg(F.min("text").alias("text"))
        .select("text", "toxic")
        .repartition(num_partitions)
    )


def build_labelled_windows(
    sample_df: DataFrame,
    max_windows: int,
    window_words: int = 16,
    max_cues: int = 100_000,
    seed: int = 0,
) -> DataFrame:
    """Build up to ``max_windows`` rows of ``(words, tags)``, tagged using the sample's top ``max_cues`` cues.

    Half of the limit is reserved for windows containing a cue, so the tagger also sees cues in non-toxic contexts.
    """
    cue_scores, significance_threshold = _select_cues(sample_df, max_cues)

    def iter_windows(words: list[bytes], is_toxic: bool) -> Iterator[dict]:
        word_scores = {
            word: max(cue_scores.get(feature, 0) for feature in word_features(word))
            for word in set(words)
        }
        # A toxic document must contain a toxic word, so fall back to its top cue if none is significant.
        threshold = (
            min(significance_threshold, max(word_scores.values(), default=0))
            if is_toxic
            else math.inf
        )
        if not threshold:
            return
        # Drop weaker cues from toxic documents: their labels are ambiguous and give no training signal.
        labelled_words = [
            word
            for word in words
            if not (is_toxic and 0 < word_scores[word] < threshold)
        ]
        for start in range(0, len(labelled_words), window_words):
            window = labelled_words[start : start + window_words]
            scores = [word_scores[word] for word in window]
            yield {
                "words": window,
                "tags": [int(score >= threshold) for score in scores],
                "has_cue": any(scores),
            }

    def tag_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_labelled_texts(batches):
            rows = [
                window
                for text_bytes, is_toxic in batch
                for window in iter_windows(text_bytes.split(), is_toxic)
            ]
            yield pa.RecordBatch.from_pylist(rows, _WINDOW_SCHEMA)

    tagged_df = materialize(
        sample_df.mapInArrow(tag_batches, from_arrow_schema(_WINDOW_SCHEMA))
    )
    with_cue_df, without_cue_df = (
        tagged_df.where(predicate)
        .orderBy(uniform_hash(seed, "words", "tags"))
        .limit(max_windows // 2)
        for predicate in ("has_cue", "NOT has_cue")
    )
    return with_cue_df.union(without_cue_df).select("words", "tags")


def _select_cues(sample_df: DataFrame, max_cues: int) -> tuple[dict[str, float], float]:
    """Return each cue's log-likelihood ratio and a significance threshold unlikely to be reached by chance."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_labelled_texts(batches):
            counts_by_label = {True: Counter(), False: Counter()}
            for text_bytes, is_toxic in batch:
                # Within a document, count each word once and each stem once per distinct word that extends it.
                features_by_word = {
                    features[0]: features
                    for features in map(word_features, set(text_bytes.split()))
                }
                counts_by_label[is_toxic].update(
                    itertools.chain.from_iterable(features_by_word.values())
                )
            features = list(
                counts_by_label[True].keys() | counts_by_label[False].keys()
            )
            counts = [
                [counts_by_label[is_toxic][feature] for feature in features]
                for is_toxic in (True, False)
            ]
            yield pa.record_batch([features, *counts], _COUNT_SCHEMA)

    sum_exprs = [F.sum(name).alias(name) for name in ("toxic", "clean")]
    counts_df = (
        sample_df.mapInArrow(count_features, from_arrow_schema(_COUNT_SCHEMA))
        .groupBy("feature")
        .agg(*sum_exprs)
    )
    counts_df = materialize(counts_df.coalesce(len(sample_df.inputFiles())))
    total_toxic, total_clean, num_features = counts_df.agg(
        *sum_exprs, F.count("*")
    ).first()
    if not total_toxic or not total_clean:
        return {}, math.inf

    def build_llr_term(name: str, total: int) -> str:
        return f"ifnull({name} * ln({name} / (toxic + clean) * {total_toxic + total_clean} / {total}), 0)"

    min_ratio = _MIN_ENRICHMENT * total_toxic / total_clean
    significance_threshold = math.log(num_features)
    cues_df = (
        counts_df.where(f"toxic > 1 AND toxic >= clean * {min_ratio}D")
        .selectExpr(
            "*",
            f"{build_llr_term('toxic', total_toxic)} + {build_llr_term('clean', total_clean)} AS evidence",
        )
        .orderBy(F.desc("evidence"), "feature")
        .limit(max_cues)
    )
    return (
        _drop_ambiguous_stems(cues_df.collect(), min_ratio, significance_threshold),
        significance_threshold,
    )


def _drop_ambiguous_stems(
    cues: list[Row], min_ratio: float, significance_threshold: float
) -> dict[str, float]:
    """Drop stems whose score is explained by longer cues and that otherwise prefix non-toxic words."""
    cue_scores = {}
    explained_counts = defaultdict(lambda: np.zeros(2))
    for cue in sorted(cues, key=lambda cue: -len(cue.feature.rstrip(" "))):
        counts = np.array([cue.toxic, cue.clean])
        residual_toxic, residual_clean = counts - explained_counts[cue.feature]
        if is_retained := residual_toxic >= residual_clean * min_ratio:
            cue_scores[cue.feature] = cue.evidence
        parent_stem = cue.feature.rstrip(" ")[:-1][: max(_STEM_LENGTHS)] + " "
        explained_counts[parent_stem] += (
            counts
            if is_retained and cue.evidence >= significance_threshold
            else explained_counts[cue.feature]
        )
    return cue_scores


def _batch_labelled_texts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[tuple[bytes, bool]]]:
    rows = (
        row
        for batch in batches
        for row in zip(values(batch["text"]), values(batch["toxic"]))
    )
    return batched(rows, lambda row: len(row[0]), _BATCH_BYTES)
