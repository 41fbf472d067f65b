from collections import Counter

import numpy as np
import pytest

from quotemill.llm.mixing import (
    allocate_capped_targets,
    mix_sources,
    resample_documents,
    build_source_schedule,
)
from tests.llm.made_up import sort_rows, edge_case_documents, generate_text, split_words


def test_excess_over_source_cap_is_redistributed():
    # 1800 splits by weight into 1125, 450 and 225. Capping the first at 200 raises the second to its cap of 600.
    assert allocate_capped_targets([100, 300, 800], [5, 2, 1], 1.5, 2) == [
        200,
        600,
        1000,
    ]
    assert allocate_capped_targets([0, 10, 10], [5, 0, 1], 3, 2) == [0, 0, 20]
    with pytest.raises(ValueError):
        allocate_capped_targets([1], [-1], 1, 1)


def test_schedule_meets_quotas_and_interleaves_sources_proportionally(spark):
    quotas = [3000, 0, 1250, 743, 7]
    rows = build_source_schedule(spark, quotas).orderBy("slot").collect()
    assert [row.slot for row in rows] == list(range(5000))
    for source, quota in enumerate(quotas):
        assert [row["rank"] for row in rows if row.source_index == source] == list(
            range(quota)
        )
        cumulative_counts = np.cumsum([row.source_index == source for row in rows])
        assert np.abs(cumulative_counts - quota * np.arange(1, 5001) / 5000).max() < 4


def test_mix_uses_fixed_size_blocks_and_meets_word_targets(table):
    rows = [
        (n, generate_text(n, 5 + n % 90), ("a", "b", "b", None, None, None)[n % 6])
        for n in range(120)
    ]
    weights = {"a": 5, "b": 2, None: 1}
    mix = mix_sources(table(rows), weights, share=1.5, block_words=50)
    documents = mix.documents.collect()
    spans = mix.spans.orderBy("slot", "offset").collect()

    source_sizes = [
        sum(len(split_words(text)) for _, text, source in rows if source == name)
        for name in weights
    ]
    for name, target in zip(
        weights, allocate_capped_targets(source_sizes, list(weights.values()), 1.5, 2)
    ):
        assert sum(row.taken for row in documents if row.source == name) == round(
            target
        )
    assert all(row.taken <= 2 * row["size"] for row in documents)

    block_sizes, read_counts = Counter(), Counter()
    for span in spans:
        assert span.offset == block_sizes[span.slot]
        block_sizes[span.slot] += span.length
        read_counts.update(
            (span.doc_id, span.epoch, position)
            for position in range(span.start, span.start + span.length)
        )
    assert (
        sorted(block_sizes) == list(range(len(block_sizes)))
        and sum(size != 50 for size in block_sizes.values()) <= 3
    )
    assert set(read_counts.values()) == {1}
    assert Counter(doc_id for doc_id, _, _ in read_counts) == Counter(
        {row.doc_id: row.taken for row in documents}
    )
    repartitioned_mix = mix_sources(
        table(rows).repartition(7), weights, share=1.5, block_words=50
    )
    assert sort_rows(repartitioned_mix.spans.collect()) == sort_rows(spans)


def test_upsampling_repeats_edge_case_documents_in_full(table):
    docs_df = table(edge_case_documents())
    mix = mix_sources(docs_df, lambda sources: [1] * len(sources), share=2)
    resampled_df = resample_documents(docs_df, mix)
    assert resampled_df.columns == docs_df.columns and mix.documents.count() == len(
        edge_case_documents()
    )
    non_blank_rows = [row for row in edge_case_documents() if split_words(row[1])]
    assert sort_rows(
        resampled_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(2 * non_blank_rows)


@pytest.mark.parametrize("rows", [[], [(1, None, "a")]])
def test_empty_input_or_null_text_produces_no_spans(table, rows):
    mix = mix_sources(table(rows), {"a": 1})
    assert mix.spans.isEmpty() and [row.taken for row in mix.documents.collect()] == [
        0
    ] * len(rows)
