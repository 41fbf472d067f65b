import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotemill.llm import corpus_sums, packed_arrays
from quotemill.llm.language_model import TreeSettings, score_documents
from tests.llm.made_up import VOCABULARY, ascii_lower, edge_case_documents, split_words

END = " "
TRAIN_FILTER = "doc_id % 7 != 2"


def get_token_contexts(text, max_depth):
    """Yield each token with its preceding contexts of up to ``max_depth`` tokens, shortest first."""
    tokens = [END, *split_words(ascii_lower(text)), END]
    for i in range(1, len(tokens)):
        yield tokens[i], [
            tuple(tokens[i - length : i]) for length in range(min(i, max_depth) + 1)
        ]


class ReferenceContextTree:
    def __init__(self, texts, settings):
        self.depth = settings.max_depth
        self.following = defaultdict(Counter)
        for text in texts:
            for token, contexts in get_token_contexts(text, self.depth):
                for context in contexts:
                    self.following[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.following.items()
        }
        min_count = max(settings.min_count, settings.min_share * self.totals[()])
        candidates = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        informative = [
            context
            for context in candidates
            if self.divergence(context) >= settings.min_divergence
        ]
        self.retained = {
            context[start:] for context in informative for start in range(len(context))
        }
        self.pruned = set(candidates) - self.retained

    def divergence(self, context):
        total, result = self.totals[context], 0.0
        for token, count in self.following[context].items():
            if parent_prob := (self.following[context[1:]][token] - 1) / (
                self.totals[context[1:]] - 1
            ):
                result += (
                    count
                    / total
                    * math.log((1 + (count - 1) / (total - 1) / parent_prob) / 2)
                )
        return result

    def scores(self, text):
        unigram_counts = self.following[()]
        in_vocab_count = 0
        base_score = 0.0
        score = 0.0
        for token, contexts in get_token_contexts(text, self.depth):
            prob = (unigram_counts[token] + 1) / (
                self.totals[()] + len(unigram_counts) + 1
            )
            in_vocab_count = in_vocab_count + (token in unigram_counts)
            base_score = base_score + math.log10(prob)
            for context in filter(self.retained.__contains__, contexts):
                counts = self.following[context]
                prob = (counts[token] + len(counts) * prob) / (
                    self.totals[context] + len(counts)
                )
            score += math.log10(prob)
        return (
            len(split_words(text)) + 1,
            in_vocab_count,
            self.totals[()],
            base_score,
            score,
        )


def patterned(seed):
    """Generate random, mostly common words mixed with phrases whose first word predicts the last."""
    rng = random.Random(seed)
    phrases = ["Red big round apple", "blue big round ball", *VOCABULARY[:12]]
    return " ".join(
        rng.choice([*phrases, rng.choice(VOCABULARY)])
        for _ in range(rng.randrange(120))
    )


@pytest.mark.parametrize("block_tokens", [700, 2**20])
def test_scores_match_reference_tree_for_any_block_size(table, block_tokens):
    rows = [(n, patterned(n), "a") for n in range(200)] + [
        row for row in edge_case_documents() if row[0] != 9001
    ]
    rows.append((9004, " ".join(map(patterned, range(1000, 1300))), "a"))
    rows += [(n, "hot " * 400 + patterned(n), "a") for n in range(200, 280)]
    settings = TreeSettings(max_depth=3, min_share=1e-3)
    is_train = {
        doc_id: doc_id is not None and (doc_id < 0 or doc_id % 7 != 2)
        for doc_id, _, _ in rows
    }
    reference_tree = ReferenceContextTree(
        [text for doc_id, text, _ in rows if is_train[doc_id]], settings
    )
    assert ("red", "big", "round") in reference_tree.retained and reference_tree.pruned

    actual = score_documents(
        table(rows), F.expr(TRAIN_FILTER), settings, block_tokens
    ).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _, _ in rows
    )
    expected = {doc_id: reference_tree.scores(text) for doc_id, text, _ in rows}
    for row in actual:
        assert row.held_out != is_train[row.doc_id] and row[2:] == pytest.approx(
            expected[row.doc_id], rel=1e-6
        )
    held_out_rows = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out_rows) > 0.9 * sum(
        row.base_score for row in held_out_rows
    )


def test_rare_informative_context_is_retained_in_large_corpus(table):
    phrases = ["red big round apple", "blue big round ball"]
    texts = [*phrases, *5 * phrases, *30 * ["filler " * 10_000]]
    reference_tree = ReferenceContextTree(texts[2:], TreeSettings(min_share=0))
    assert ("red", "big", "round") in reference_tree.retained
    scores_df = score_documents(
        table([(n, text, "a") for n, text in enumerate(texts)]), F.expr("doc_id >= 2")
    )
    scores = [row.score for row in sorted(scores_df.filter("held_out").collect())]
    assert scores == pytest.approx(
        [reference_tree.scores(text)[-1] for text in phrases], rel=1e-6
    )


def test_hot_key_does_not_skew_buckets(table, monkeypatch):
    original_repartition = corpus_sums._dealt
    bucket_sizes = []

    def repartition_spy(df, key, *sort_cols):
        if key == "bucket":
            bucket_sizes.append(
                [
                    row[1]
                    for row in df.groupBy(key).agg(F.sum(F.length("keys"))).collect()
                ]
            )
        return original_repartition(df, key, *sort_cols)

    monkeypatch.setattr(corpus_sums, "_dealt", repartition_spy)
    texts = [
        "hot " * 50 + " hot ".join(random.Random(n).sample(VOCABULARY, 300))
        for n in range(50)
    ]
    score_documents(
        table([(n, text, "a") for n, text in enumerate(texts)]),
        F.lit(True),
        TreeSettings(2),
        4000,
    )
    assert len(bucket_sizes) == 5 and all(
        len(sizes) >= 8 and max(sizes) < 1.5 * np.mean(sizes)
        for sizes in bucket_sizes[:4]
    )
    # The last step looks up only the few contexts that failed the divergence test.
    assert max(bucket_sizes[4]) < min(bucket_sizes[0])


def test_request_keys_are_compressed_losslessly():
    keys = np.random.default_rng(0).integers(2**64, size=500_000, dtype=np.uint64)
    keys = np.concatenate(
        [keys, keys[:100] ^ 1, keys[:100], np.array([0, 2**64 - 1], np.uint64)]
    )
    amounts = np.append(2 ** np.arange(62), np.ones(len(keys) - 62, np.int64))
    rows = corpus_sums.partition_request(
        corpus_sums.Request(keys, [amounts]), block=0, buckets=50
    )
    assert rows.nbytes < 7.1 * len(keys)

    unique_keys, first_indices, inverse_indices = np.unique(
        keys, return_index=True, return_inverse=True
    )
    assert all(
        map(
            np.array_equal,
            corpus_sums.factorize_hashes(keys),
            (first_indices, inverse_indices),
        )
    )
    assert np.array_equal(
        packed_arrays.decode_hash_cells(rows["keys"], rows["gaps"])[0], unique_keys
    )
    np.add.at(sums := np.zeros(len(unique_keys), np.int64), inverse_indices, amounts)
    assert np.array_equal(
        packed_arrays.decode_bitpacked_cells(rows["amounts"], rows["large_amounts"]),
        sums[:, None],
    )


def test_handles_empty_training_set(table):
    assert score_documents(table([]), F.lit(True)).isEmpty()
    assert score_documents(table([(2, "a b", None)]), F.lit(False)).collect() == [
        (2, True, 3, 0, 0, 0.0, 0.0)
    ]
