"""Toxic span detection and document scoring with a word-level linear-chain conditional random field (CRF)."""

import itertools
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from quotemill.llm import crf
from quotemill.llm.minimizing import minimize
from quotemill.llm.rows import prefilter_by_key_bitmap
from quotemill.llm.text import (
    WORD_PATTERN,
    batched,
    limit_text_batches,
    encode_utf8,
    values,
)
from quotemill.llm.toxic_cues import (
    resolve_document_labels,
    sample_labelled_documents,
    build_labelled_windows,
    word_features,
)

_SPAN_TYPE = pa.struct(
    {"start": pa.int64(), "end": pa.int64(), "probability": pa.float64()}
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "evidence": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)

# Minimum marginal probability for a word to be included in a toxic span.
_SPAN_THRESHOLD = 0.3

# L2 penalty that keeps the calibration slope finite when the marginals separate the labels perfectly.
_CALIBRATION_PENALTY = 0.01

# Round the log evidence to this many decimals to keep the calibration histogram small.
_CALIBRATION_DECIMALS = 3

# Target batch size for tagging. A single long document may exceed it.
_BATCH_BYTES = 2**21


class Tagger(NamedTuple):
    """A trained CRF tagger. Model size is bounded by the size of the training windows."""

    weights: dict[str, float]
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, words: Sequence[Sequence[bytes]], tags: Sequence[Sequence[int]]
    ) -> "Tagger":
        """Fit on word sequences tagged 1 (toxic) or 0 (clean). With no toxic tags, all words are predicted clean."""
        flat_words = list(itertools.chain(*words))
        flat_tags = np.fromiter(itertools.chain(*tags), np.int64)
        if not flat_tags.any():
            return cls({}, -np.inf, np.zeros((2, 2)))
        features_by_word = {word: word_features(word) for word in set(flat_words)}
        # Only toxic words and words sharing a feature with them get weights; the bias covers the rest, seen or unseen.
        toxic_features = {
            name
            for word in itertools.compress(flat_words, flat_tags)
            for name in features_by_word[word]
        }
        feature_names = sorted(
            {
                name
                for names in features_by_word.values()
                if not toxic_features.isdisjoint(names)
                for name in names
            }
        )
        feature_ids = {name: index for index, name in enumerate(feature_names)}
        active_features = [
            (i, feature_ids[name])
            for i, word in enumerate(flat_words)
            for name in features_by_word[word]
            if name in feature_ids
        ]
        fitted = crf.fit(
            crf.Examples(*np.array(active_features).T, flat_tags, _starts(words)),
            len(feature_names),
        )
        return cls(
            dict(zip(feature_names, fitted.features.tolist())),
            fitted.bias,
            fitted.transitions,
        )

    def marginals(self, words: Sequence[Sequence[bytes]]) -> list[np.ndarray]:
        """Return the marginal probability that each word is toxic, as one array per sequence."""
        encoded = pa.array(
            itertools.chain.from_iterable(words), pa.large_binary()
        ).dictionary_encode()
        zeros = itertools.repeat(0.0)
        word_scores = [
            sum(map(self.weights.get, word_features(word), zeros))
            for word in encoded.dictionary.to_pylist()
        ]
        emissions = self.bias + np.array(word_scores)[encoded.indices.to_numpy()]
        probabilities = crf.marginals(emissions, self.transitions, _starts(words))
        return np.split(
            probabilities,
            np.cumsum([len(sequence) for sequence in words[:-1]], dtype=np.int64),
        )


class ToxicityModel(NamedTuple):
    """A tagger with a logistic calibration that maps word marginals to a document-level toxicity probability."""

    tagger: Tagger
    intercept: float
    slope: float

    def verdict(self, text_bytes: bytes, marginals: np.ndarray) -> dict:
        in_span = marginals >= _SPAN_THRESHOLD
        span_bounds = np.flatnonzero(
            np.diff(in_span, prepend=False, append=False)
        ).reshape(-1, 2)
        offsets = (
            [
                word.span()
                for word in re.finditer(
                    WORD_PATTERN, text_bytes.decode(errors="replace")
                )
            ]
            if len(span_bounds)
            else []
        )
        evidence = np.square(marginals).sum()
        return {
            "score": _sigmoid(self.intercept + self.slope * np.log1p(evidence)),
            "evidence": evidence,
            "spans": [
                (offsets[start][0], offsets[end - 1][1], marginals[start:end].max())
                for start, end in span_bounds
            ],
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    docs_per_class: int = 5000,
    max_windows: int = 16_000,
) -> ToxicityModel:
    """Train a toxicity model on ``(doc_id, text)`` documents and ``(doc_id, toxic)`` labels.

    The tagger is fitted on at most ``max_windows`` short windows from at most ``docs_per_class`` documents per
    class. That sample may not reflect the true class balance, so calibration uses all labelled documents.
    If either class is missing, the model predicts everything as clean.
    """
    limit_text_batches(docs.sparkSession)
    sample_df = sample_labelled_documents(docs, labels, docs_per_class)
    windows = build_labelled_windows(sample_df, max_windows).toArrow()
    model = ToxicityModel(
        Tagger.fit(windows["words"].to_pylist(), windows["tags"].to_pylist()),
        -np.inf,
        0.0,
    )
    if not model.tagger.weights:
        return model

    # Score before joining to the labels so that only the log evidence is shuffled, not the text.
    resolved_labels_df = resolve_document_labels(labels)
    log_evidence = F.round(
        F.log1p(toxicity(model, "text")["evidence"]), _CALIBRATION_DECIMALS
    )
    scored_df = prefilter_by_key_bitmap(
        docs.select("doc_id", "text"), resolved_labels_df, "doc_id"
    ).select("doc_id", log_evidence.alias("level"))
    histogram_df = (
        scored_df.join(resolved_labels_df, "doc_id").groupBy("level", "toxic").count()
    )
    bin_values, targets, counts = np.array(sorted(histogram_df.collect()), float).T
    design_matrix = np.column_stack([np.ones(len(bin_values)), bin_values])

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = design_matrix @ params
        loss = (
            counts @ (np.logaddexp(0, log_odds) - log_odds * targets)
            + _CALIBRATION_PENALTY / 2 * params @ params
        )
        return (
            loss,
            (counts * (_sigmoid(log_odds) - targets)) @ design_matrix
            + _CALIBRATION_PENALTY * params,
        )

    return ToxicityModel(model.tagger, *minimize(objective, np.zeros(2)))


def toxicity(model: ToxicityModel, text: Column | str) -> Column:
    """Return a struct of ``score``, ``evidence`` and ``spans`` for the full text. No other columns are used.

    The score is derived from the evidence, the sum of squared marginals. This approximates the number of
    high-confidence toxic words and keeps small probabilities on clean words from accumulating in long texts. A span
    is a run of likely toxic words, with code point offsets ``[start, end)`` and its maximum marginal
    ``probability``. Null or empty text has no spans and gets the lowest score.
    """

    def iter_predictions(texts: pa.Array) -> Iterator[dict]:
        for batch in batched(values(texts), len, _BATCH_BYTES):
            yield from map(
                model.verdict,
                batch,
                model.tagger.marginals([text_bytes.split() for text_bytes in batch]),
            )

    @F.arrow_udf(from_arrow_type(_PREDICTION_TYPE))
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(iter_predictions(texts)), _PREDICTION_TYPE)

    return toxicity_udf(encode_utf8(text))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return only ``doc_id`` and the :func:`toxicity` fields for each row, including duplicates and null ids."""
    limit_text_batches(docs.sparkSession)
    return docs.select("doc_id", toxicity(model, "text").alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep rows that score below ``threshold``, preserving all columns. Requires no shuffle."""
    limit_text_batches(docs.sparkSession)
    return docs.where(toxicity(model, "text")["score"] < threshold)


def _starts(sequences: Sequence[Sequence]) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences], np.int64)
    is_start = np.zeros(lengths.sum(), bool)
    is_start[(np.cumsum(lengths) - lengths)[lengths > 0]] = True
    return is_start


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
