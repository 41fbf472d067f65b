"""Compute the probabilistic suffix tree nodes (Ron, Singer and Tishby, 1996) visited by one token block.

Contexts and (context, next word) pairs are identified by a 64-bit hash of their words. The end-of-document token
also marks the start of the next document, and contexts never cross it. Counts are aggregated across all blocks
through :mod:`quotemill.llm.corpus_sums` requests.
"""

import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from quotemill.llm.corpus_sums import Reply, Request, Steps
from quotemill.llm.token_blocks import END, hash_words

# Divergences are summed as fixed-point integers so that results do not depend on block boundaries.
_UNITS_PER_NAT = 2**20


class Level(NamedTuple):
    """One tree level. ``tokens`` holds the ascending block positions whose context at this depth is frequent.

    ``totals`` is the training count of each token's context, and ``counts`` is that of its (context, word) pair.
    For each pair with a positive count, exactly one occurrence in the corpus is ``marked``. At the root,
    ``marked`` has one entry per distinct word instead of one per token.
    """

    tokens: np.ndarray
    contexts: np.ndarray
    totals: np.ndarray
    counts: np.ndarray
    marked: np.ndarray


def build_tree_replies(max_depth: int, min_divergence: float) -> list[Reply]:
    """Build the reply handlers: counts for the root and each depth, then the divergence test and suffix retention.

    Replies are stored per requesting block, so decisions are made during aggregation and returned as a single bit.
    """

    def encode_counts(sums: list[np.ndarray], marks: np.ndarray) -> np.ndarray:
        return sums[0] << 1 | marks

    def encode_statistics(sums: list[np.ndarray], _: np.ndarray) -> np.ndarray:
        distinct_counts, totals, gains = sums
        return distinct_counts << 1 | (
            gains / _UNITS_PER_NAT / np.maximum(totals, 1) - np.log(2) >= min_divergence
        )

    def encode_retention(sums: list[np.ndarray], _: np.ndarray) -> np.ndarray:
        return np.sign(sums[0])

    return [*[encode_counts] * (max_depth + 1), encode_statistics, encode_retention]


def count_levels(
    symbols: np.ndarray,
    codes: np.ndarray,
    train_mask: np.ndarray,
    train_tokens: int,
    max_depth: int,
    min_count: float,
) -> Steps[list[Level]]:
    """Compute counts for each level from the root to ``max_depth``, using one request per level.

    A (context, next word) pair is the following token's context at the next depth. Each level's counts therefore
    identify the next level's frequent contexts, and words following infrequent contexts are never counted.
    """
    counts, marked = yield from _sum_over_corpus(
        symbols, np.bincount(codes[train_mask], minlength=len(symbols))
    )
    word_hashes = symbols.take(codes)
    counts = counts.take(codes)
    ngram_hashes = word_hashes
    is_end = word_hashes == hash_words([END])
    root_fields = (
        np.broadcast_to(value, len(codes)) for value in (np.uint64(0), train_tokens)
    )
    levels = [
        Level(np.arange(len(codes), dtype=np.int32), *root_fields, counts, marked)
    ]
    for depth in range(1, max_depth + 1):
        positions = levels[-1].tokens
        if depth == 1:
            ngram_hashes = np.roll(ngram_hashes, 1)
            counts = np.roll(counts, 1)
            is_frequent = counts >= min_count
        else:
            positions, is_frequent = (
                positions + 1,
                (counts >= min_count) & ~is_end[positions],
            )
        indices = np.flatnonzero(is_frequent)
        positions = positions[indices]
        contexts = ngram_hashes[indices]
        totals = counts[indices]
        ngram_hashes = _mix_hashes(contexts) + word_hashes.take(positions)
        counts, marked = yield from _sum_over_corpus(
            ngram_hashes, train_mask.take(positions)
        )
        levels.append(Level(positions, contexts, totals, counts, marked))
    return levels


def compute_level_statistics(
    levels: list[Level], train_mask: np.ndarray
) -> Steps[tuple[int, list, list]]:
    """Return the vocabulary size, plus each non-root context's distinct next-word count and divergence flag."""
    root, *non_root = levels

    def iter_summands() -> Iterator[np.ndarray]:
        yield np.concatenate(
            [[root.marked.sum()], *(level.marked for level in non_root)], dtype=np.int32
        )
        yield np.concatenate(
            [[False], *(train_mask.take(level.tokens) for level in non_root)]
        )
        yield np.concatenate(
            [
                [0],
                *(
                    _divergence_terms(*pair, train_mask)
                    for pair in itertools.pairwise(levels)
                ),
            ],
            dtype=np.int32,
        )

    response = yield Request(
        np.concatenate([root.contexts[:1], *(level.contexts for level in non_root)]),
        iter_summands(),
    )
    replies = response.replies.take(response.index)
    lengths = [len(level.tokens) for level in non_root]
    distinct_counts = replies >> 1
    is_divergent = (replies & 1).astype(bool)
    return (
        int(distinct_counts[0]),
        _split_by_lengths(distinct_counts[1:], lengths),
        _split_by_lengths(is_divergent[1:], lengths),
    )


def find_retained_contexts(
    levels: list[Level], divergent_masks: list[np.ndarray]
) -> Steps[list[np.ndarray]]:
    """Flag each non-root context that is divergent or is a suffix of a divergent context in any block."""
    root, *non_root = levels
    max_divergent_depth = np.zeros(len(root.tokens), np.int32)
    for depth, (level, is_divergent) in enumerate(zip(non_root, divergent_masks), 1):
        max_divergent_depth[level.tokens[is_divergent]] = depth
    keys = [np.empty(0, np.uint64)]
    suffix_masks = [np.empty(0, bool)]
    for depth, (level, is_divergent) in enumerate(
        zip(non_root[:-1], divergent_masks), 1
    ):
        keys.append(level.contexts[~is_divergent])
        suffix_masks.append(max_divergent_depth[level.tokens[~is_divergent]] > depth)
    response = yield Request(np.concatenate(keys), [np.concatenate(suffix_masks)])
    suffix_flags = response.replies.take(response.index)
    retained_masks = [mask.copy() for mask in divergent_masks]
    for is_retained, flags in zip(
        retained_masks,
        _split_by_lengths(suffix_flags, [len(level_keys) for level_keys in keys[1:]]),
    ):
        is_retained[~is_retained] = flags > 0
    return retained_masks


def _sum_over_corpus(
    keys: np.ndarray, amounts: np.ndarray
) -> Steps[tuple[np.ndarray, np.ndarray]]:
    """Return each entry's corpus-wide sum by key, and a mask marking one corpus entry per key with a positive sum."""
    response = yield Request(keys, [amounts])
    marked = np.zeros(len(keys), bool)
    marked[response.firsts] = (response.replies & 1).astype(bool)
    return (response.replies >> 1).take(response.index), marked


def _divergence_terms(
    parent: Level, level: Level, train_mask: np.ndarray
) -> np.ndarray:
    """Compute terms whose mean over a context's training tokens, minus log 2, is its divergence from its parent.

    Raw frequencies of rare words would make every context look informative. Each occurrence is therefore scored
    with a leave-one-out estimate that weights node and parent equally, so uninformative contexts score below 0.
    """
    parent_indices = np.searchsorted(parent.tokens, level.tokens)
    node_prob = np.maximum(level.counts - 1, 0) / np.maximum(level.totals - 1, 1)
    parent_prob = (parent.counts[parent_indices] - 1) / np.maximum(
        parent.totals[parent_indices] - 1, 1
    )
    ratio = np.divide(
        node_prob, parent_prob, out=np.ones(len(node_prob)), where=parent_prob > 0
    )
    return (
        np.rint(np.log1p(ratio) * _UNITS_PER_NAT).astype(np.int32)
        * train_mask[level.tokens]
    )


def _split_by_lengths(array: np.ndarray, lengths: list[int]) -> list[np.ndarray]:
    return np.split(array, np.cumsum(lengths, dtype=np.int64))[:-1]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser so that n-gram hashes depend on word order."""
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return hashes ^ hashes >> 31
