"""Document scoring with a probabilistic suffix tree trained on the corpus itself.

The contexts and their next-word counts both grow with the corpus, so they stay in tables bucketed by hash. Each
block of documents receives statistics only for the nodes that its own tokens visit.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.llm.corpus_sums import Steps, map_blocks
from quotemill.llm.packed_arrays import unpack
from quotemill.llm.suffix_tree import (
    count_levels,
    compute_level_statistics,
    find_retained_contexts,
    build_tree_replies,
)
from quotemill.llm.token_blocks import build_token_blocks
from quotemill.session import task_count

BLOCK_TOKENS = 2**20

_SCORE_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)


class TreeSettings(NamedTuple):
    """Pruning thresholds that control which contexts the tree retains.

    A context of up to ``max_depth`` words must precede at least ``min_count`` training tokens. Its next-word
    distribution must also diverge from its suffix's by ``min_divergence`` nats, unless a longer context that extends
    it qualifies. For a coarser model, set ``min_share`` to the fraction of all training tokens that it must precede.
    """

    max_depth: int = 4
    min_share: float = 0.0
    min_count: int = 5
    min_divergence: float = 0.02


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    settings: TreeSettings = TreeSettings(),
    block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Train on the rows of ``(doc_id, text)`` where ``is_training`` is true, and score every row.

    Returns ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``. Tokens are the words, with
    ASCII letters lowercased, plus an end-of-document token; ``n_known`` of them occur in the training data. Both
    scores are log10 probabilities of the whole text: ``base_score`` uses the root's unigram model with add-one
    smoothing, and ``score`` uses the longest retained suffix of each token's history.

    Null or empty text has only the end token. Without training rows, every token is unknown and both scores are 0.
    Rows where ``is_training`` is null are held out. Duplicate rows are counted and scored individually. Other columns
    are ignored.
    """
    blocks_df = build_token_blocks(docs_df, is_training, block_tokens)
    total_tokens, train_tokens = (
        total or 0
        for total in blocks_df.agg(F.sum("n_tokens"), F.sum("train_tokens")).first()
    )
    n_buckets = max(
        task_count(docs_df.sparkSession), math.ceil(total_tokens / block_tokens)
    )
    score_fn = partial(_score_block, settings=settings, train_tokens=train_tokens)
    return map_blocks(
        blocks_df,
        score_fn,
        build_tree_replies(settings.max_depth, settings.min_divergence),
        n_buckets,
        _SCORE_SCHEMA,
    )


def _score_block(
    block: dict, settings: TreeSettings, train_tokens: int
) -> Steps[pa.RecordBatch]:
    symbols, codes, lengths, is_train_doc = (
        unpack(block[name]) for name in ("symbols", "codes", "lengths", "training")
    )
    is_train_token = np.repeat(is_train_doc, lengths)
    min_count = max(1, settings.min_count, settings.min_share * train_tokens)
    levels = yield from count_levels(
        symbols, codes, is_train_token, train_tokens, settings.max_depth, min_count
    )
    vocab_size, type_counts, divergence_flags = yield from compute_level_statistics(
        levels, is_train_token
    )
    retained = yield from find_retained_contexts(levels, divergence_flags)

    unigram_probs = (levels[0].counts + 1) / (train_tokens + vocab_size + 1)
    probs = unigram_probs.copy()
    # Witten-Bell smoothing: weight the parent's estimate by the context's number of distinct next words.
    for level, n_types, is_retained in zip(levels[1:], type_counts, retained):
        tokens = level.tokens[is_retained]
        weight = n_types[is_retained]
        probs[tokens] = (level.counts[is_retained] + weight * probs[tokens]) / (
            level.totals[is_retained] + weight
        )

    starts = np.cumsum(lengths) - lengths
    return pa.record_batch(
        {
            "doc_id": pa.array(block["doc_ids"], pa.int64()),
            "held_out": ~is_train_doc,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(np.sign(levels[0].counts), starts),
            "train_tokens": np.full(len(lengths), train_tokens),
            "base_score": np.add.reduceat(np.log10(unigram_probs), starts),
            "score": np.add.reduceat(np.log10(probs), starts),
        }
    )
