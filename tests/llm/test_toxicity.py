import itertools

import numpy as np
import pytest

from quotemill.errors import ConvergenceError
from quotemill.llm import crf
from quotemill.llm.toxicity import Tagger, drop_toxic, score_toxicity, train_toxicity
from tests.compare import shuffled_columns
from tests.llm.made_up import (
    TOXIC_WORDS,
    sort_rows,
    generate_toxic_text,
    edge_case_documents,
    generate_text,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


def compute_path_weights(emissions, transitions):
    paths = np.array(list(itertools.product([0, 1], repeat=len(emissions))))
    return paths, np.exp(
        paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    )


def test_crf_marginals_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = [1, 7, 2, 1, 6]
    emissions = rng.normal(0, 2, 17)
    transitions = rng.normal(0, 1, (2, 2))
    tags = rng.integers(2, size=17)
    starts = np.isin(np.arange(17), np.cumsum([0, *lengths]))
    expected_marginals, expected_loss = [], 0.0
    for indices in np.split(np.arange(17), np.cumsum(lengths[:-1])):
        paths, weights = compute_path_weights(emissions[indices], transitions)
        expected_marginals += list(weights @ paths / weights.sum())
        expected_loss -= np.log(
            weights[(paths == tags[indices]).all(axis=1)].item() / weights.sum()
        )
    assert crf.marginals(emissions, transitions, starts) == pytest.approx(
        expected_marginals
    )

    def loss(params):
        weights = crf.Weights(params[:17], params[17], params[18:].reshape(2, 2))
        return crf.negative_log_likelihood(
            weights, crf.Examples(np.arange(17), np.arange(17), tags, starts)
        )

    params = np.concatenate([emissions, [0.0], transitions.ravel()])
    numeric_grad = [
        (loss(params + step)[0] - loss(params - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(22)
    ]
    assert loss(params)[0] == pytest.approx(expected_loss) and loss(params)[
        1
    ] == pytest.approx(numeric_grad, abs=1e-5)
    with pytest.raises(ConvergenceError):
        crf.fit(
            crf.Examples(np.arange(17), np.arange(17), tags, starts), 17, max_steps=1
        )


def test_word_toxicity_depends_on_context():
    sentences = 30 * [b"you zork head there".split(), b"my head is there".split()]
    [toxic_probs, clean_probs] = Tagger.fit(
        sentences, 30 * [[0, 1, 1, 0], [0, 0, 0, 0]]
    ).marginals(sentences[:2])
    assert toxic_probs[2] > 0.9 and clean_probs[1] < 0.1


@pytest.fixture(scope="module")
def model(spark, table):
    """Train on data with many near-duplicates of one toxic text, whose benign words must not be learned as toxic."""
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n), "a")
        for n in range(400)
    ]
    rows += [
        (n, generate_toxic_text(7, 300) + generate_text(n, 3), "a")
        for n in range(400, 700)
    ]
    rows[:10] = [(n, f"{text} snappy{n}", source) for n, text, source in rows[:10]]
    labels = [(n, int(n % 5 == 0 or n >= 400)) for n in range(700)] + [
        (-5, 1),
        (9002, None),
        (None, 1),
    ]
    return train_toxicity(
        table(rows + edge_case_documents()), spark.createDataFrame(labels, LABEL_SCHEMA)
    )


def test_classifies_unseen_documents_and_locates_toxic_spans(table, model):
    texts = {
        n: "é😀 " + (generate_toxic_text(n) if n % 2 else generate_text(n))
        for n in range(2000, 2200)
    }
    texts[2200] = "snappy0 snappy5 and snappier only start like an insult"
    texts[2201] = generate_text(3, 30_000) + "Zorkhead!"
    for row in score_toxicity(
        table([(n, text, None) for n, text in texts.items()]), model
    ).collect():
        assert (row.score >= 0.3) == row.doc_id % 2
        span_text = (
            " ".join(texts[row.doc_id][span.start : span.end] for span in row.spans)
            .lower()
            .strip("!")
        )
        assert set(span_text.split()) <= set(TOXIC_WORDS)


def test_edge_case_documents_are_not_flagged(table, model):
    docs = table([*edge_case_documents(), (None, generate_toxic_text(1), None)])
    filtered_df = drop_toxic(docs, model, 0.3)
    assert filtered_df.columns == docs.columns
    assert sort_rows(
        filtered_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(edge_case_documents())
    assert score_toxicity(table([(1, None, None)]), model).collect() == [
        (1, pytest.approx(0, abs=0.02), 0, [])
    ]


def test_model_trained_without_labels_flags_nothing(spark, table):
    untrained_model = train_toxicity(table([]), spark.createDataFrame([], LABEL_SCHEMA))
    assert (
        score_toxicity(table([(1, generate_toxic_text(1), None)]), untrained_model)
        .first()
        .score
        < 1e-9
    )
    assert score_toxicity(table([]), untrained_model).isEmpty()


@pytest.fixture(scope="module")
def mostly_clean(spark, table):
    # 10% of these synthetic texts are labelled toxic, but most of those contain no toxic words.
    docs = table(
        [
            (n, generate_toxic_text(n) if n % 50 in (0, 10) else generate_text(n), "a")
            for n in range(1500)
        ]
    )
    labels = spark.createDataFrame(
        [(n, int(n % 10 == 0)) for n in range(1500)], LABEL_SCHEMA
    )
    return docs, labels


def test_mean_score_matches_base_rate_after_downsampling(mostly_clean):
    docs, labels = mostly_clean
    rows = score_toxicity(
        docs, train_toxicity(docs, labels, docs_per_class=150)
    ).collect()
    assert np.mean([row.score for row in rows]) == pytest.approx(0.1, abs=0.001)


@pytest.mark.xfail(
    strict=True,
    raises=AssertionError,
    reason="a tagger from few clean texts learns chance cues",
)
def test_downsampling_does_not_increase_false_positives(table, mostly_clean):
    docs, labels = mostly_clean
    holdout_df = table(
        [
            (n, generate_toxic_text(n) if n % 2 else generate_text(n), "a")
            for n in range(2000, 2200)
        ]
    )
    for docs_per_class in (1500, 150):
        rows = score_toxicity(
            holdout_df, train_toxicity(docs, labels, docs_per_class)
        ).collect()
        clean_scores, toxic_scores = (
            [row.score for row in rows if row.doc_id % 2 == label] for label in (0, 1)
        )
        assert max(clean_scores) < 0.3 <= min(toxic_scores)
        assert np.median(clean_scores) == pytest.approx(90 / 1440, abs=0.01)


def test_calibration_counts_all_labelled_rows_without_shuffling_text(
    spark, table, no_broadcasts, monkeypatch
):
    rows = [
        (n, generate_toxic_text(n) if n % 3 == 0 else generate_text(n), "a")
        for n in range(400)
    ]
    docs = table([*rows, rows[0], (None, generate_toxic_text(1), "a")])
    labels = spark.createDataFrame(
        [(n, int(n % 3 == 0)) for n in range(300)] + [(None, 1)],
        "doc_id int, toxic int",
    )
    original_collect = type(docs).collect
    collected_dfs = []
    monkeypatch.setattr(
        type(docs),
        "collect",
        lambda self: collected_dfs.append(self) or original_collect(self),
    )
    monkeypatch.setattr("quotemill.llm.rows._SIEVE_WORDS", 4)
    train_toxicity(docs, labels, docs_per_class=400)

    [histogram] = [df for df in collected_dfs if "level" in df.columns]
    assert "doc_id" in shuffled_columns(histogram) and "text" not in shuffled_columns(
        histogram
    )
    counts = original_collect(histogram)
    assert [
        sum(count for _, toxic, count in counts if toxic == label)
        for label in (True, False)
    ] == [101, 200]
