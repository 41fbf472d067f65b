import math

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from quotemill.llm.isolation_forest import IsolationForest
from quotemill.llm.quality import assess_quality, calibrate_threshold, drop_low_quality
from quotemill.llm.rule_statistics import compute_text_statistics
from tests.llm.made_up import sort_rows, edge_case_documents, generate_text, split_words

LABEL_SCHEMA = "doc_id bigint, quality int"


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigram_starts = {}
    for i in range(len(words) - 2):
        trigram_starts.setdefault(tuple(words[i : i + 3]), []).append(i)
    repeated_positions = {
        i + offset
        for starts in trigram_starts.values()
        if len(starts) > 1
        for i in starts
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
    )


@given(
    st.lists(
        st.sampled_from(
            ["a", "b ", "a ", "é", "😀", "#", "\n", "\r", "\x0b", "\u00a0", "\x85"]
        )
    ).map("".join)
)
def test_text_statistics_match_reference(text):
    assert compute_text_statistics(text.encode())[:5] == reference_counts(text)


def test_anomaly_score_increases_with_distance():
    sample = np.column_stack(
        [np.random.default_rng(0).standard_normal((500, 2)), np.zeros(500)]
    )
    scores = IsolationForest.fit(sample).score(
        np.array([[0, 0, 0], [2, 0, 0], [8, 0, 0], [0, 0, 100.0]])
    )
    assert list(scores) == sorted(scores) and scores[0] < 0.5 < 0.85 < scores[-1]


def test_threshold_minimizes_misclassifications(spark):
    def get_threshold(*rows):
        return calibrate_threshold(
            spark.createDataFrame(rows, "score double, quality int")
        )

    assert (
        get_threshold(
            (0.9, 0), (0.8, 1), (0.75, 0), (0.75, 0), (0.5, 1), (0.4, 0), (0.3, 1)
        )
        == 0.625
    )
    assert get_threshold((0.9, 1), (0.5, 0)) == get_threshold() == math.inf


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark, table):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "### "),
    ]
    rows = [(n, generate_text(n, 60 + n), "a") for n in range(400)]
    rows += [(n, corruptions[n % 3](generate_text(n)), "a") for n in range(400, 490)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 400)) for n in range(0, 490, 2)] + [(1, None), (None, 0)],
        LABEL_SCHEMA,
    )
    filtered_df = drop_low_quality(table(rows), labels_df)
    assert filtered_df.columns == table(rows).columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(400))


def test_only_base_rules_apply_to_edge_cases_without_labels(spark, table):
    empty_labels_df = spark.createDataFrame([], LABEL_SCHEMA)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    actual = (
        assess_quality(table(edge_case_documents()), empty_labels_df)
        .select("doc_id", *count_cols, "kept")
        .collect()
    )
    expected = [
        (doc_id, *reference_counts(text), len(split_words(text)) >= 50)
        for doc_id, text, _ in edge_case_documents()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    filtered_df = drop_low_quality(
        table([*edge_case_documents(), (None, "short", "b")]), empty_labels_df
    )
    assert sort_rows(filtered_df.select("doc_id").collect()) == sort_rows(
        row[:1] for row in expected if row[-1]
    )
    assert assess_quality(table([]), empty_labels_df).isEmpty()
