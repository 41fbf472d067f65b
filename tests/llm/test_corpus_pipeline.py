from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm import quality, queries
from quotemill.llm.tables import CORPUS_SCHEMAS, read_corpus_table
from quotemill.session import materialize, estimate_input_bytes
from tests.compare import assert_scalable_plan, get_executed_plan, shuffled_columns
from tests.llm.made_up import (
    DOCUMENT_SCHEMA,
    generate_toxic_text,
    edge_case_documents,
    generate_text,
)

READER_BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def test_each_stage_transforms_previous_stage_output(spark, table, tmp_path):
    clean = [(n, generate_text(n, 60 + n % 50), "abc"[n % 3]) for n in range(200)]
    low_quality = [
        (n, generate_text(n).replace(" ", "### "), "a") for n in range(200, 230)
    ]
    toxic = [(n, generate_toxic_text(n), "b") for n in range(230, 330)]
    duplicates = [(n, clean[n % 4][1], "c") for n in range(330, 500)]
    labels = [(n, int(not 200 <= n < 230), int(n >= 230)) for n in range(330) if n % 4]
    spark.createDataFrame(labels, CORPUS_SCHEMAS["labels"]).write.parquet(
        str(tmp_path / "labels.parquet")
    )

    results = [table(clean + low_quality + toxic + duplicates + edge_case_documents())]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    assert all(df.columns == results[0].columns for df in results[:-1])
    _, high_quality, non_toxic, deduplicated, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )

    assert high_quality == Counter(
        [*range(200), *range(230, 500), None, 9001, 9002, 9002, 9003]
    )
    assert high_quality - non_toxic == Counter(range(230, 330))
    assert deduplicated == Counter([*range(200), None, 9001, 9002])
    assert mixed.keys() <= deduplicated.keys() and set(mixed.values()) == {1, 2}
    assert (
        Counter(row.doc_id for row in results[-1].filter("start = 0").collect())
        == mixed
    )


def test_quality_filter_does_not_shuffle_text(spark, table, no_broadcasts):
    valid_rows = [
        (1, generate_text(1), "a"),
        (1, generate_text(1), "a"),
        (None, generate_text(2), None),
    ]
    docs_df = table([*valid_rows, (1, "too short", "a"), (None, None, "b")])
    filtered_df = quality.drop_low_quality(
        docs_df, spark.createDataFrame([(1, 1, 0)], CORPUS_SCHEMAS["labels"])
    )
    assert not shuffled_columns(filtered_df)
    assert filtered_df.columns == docs_df.columns and Counter(
        row[:3] for row in filtered_df.collect()
    ) == Counter(valid_rows)


@pytest.fixture(scope="module")
def corpus_in_parts(spark, tmp_path_factory):
    """Return a data directory with documents split across twice as many files as there are cores."""
    corpus_dir = tmp_path_factory.mktemp("parts")
    num_files = 2 * spark.sparkContext.defaultParallelism
    docs_df = spark.createDataFrame(
        [(n, generate_text(n), "abc"[n % 3]) for n in range(20 * num_files)],
        DOCUMENT_SCHEMA,
    )
    docs_df.repartition(num_files).write.parquet(str(corpus_dir / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0)], CORPUS_SCHEMAS["labels"]).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    return str(corpus_dir)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_reads_small_batches_without_coalescing(spark, corpus_in_parts, name):
    session = spark.newSession()
    # Force one partition per file, as in a large corpus.
    session.conf.set("spark.sql.files.openCostInBytes", "128m")
    docs_df = read_corpus_table(session, corpus_in_parts, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](session, docs_df, corpus_in_parts)
    assert len(result_df.inputFiles()) >= len(docs_df.inputFiles())
    assert "Coalesce" not in get_executed_plan(result_df)
    assert int(session.conf.get(READER_BATCH_SIZE_KEY)) <= 256


def test_stage_preserves_configured_batch_size(spark, corpus_in_parts):
    session = spark.newSession()
    session.conf.set(READER_BATCH_SIZE_KEY, "1000")
    corpus_pipeline.filter_quality(
        session,
        read_corpus_table(session, corpus_in_parts, "documents"),
        corpus_in_parts,
    )
    assert session.conf.get(READER_BATCH_SIZE_KEY) == "1000"


def test_quality_filter_stores_text_compactly(spark):
    docs_df = materialize(
        spark.createDataFrame(
            [(n, generate_text(n, 1000), "a") for n in range(50)], DOCUMENT_SCHEMA
        ).coalesce(1)
    )
    filtered_df = quality.drop_low_quality(
        docs_df, spark.createDataFrame([(1, 1, 0)], CORPUS_SCHEMAS["labels"])
    )
    assert filtered_df.count() == 50 and estimate_input_bytes(
        filtered_df
    ) < 0.8 * estimate_input_bytes(docs_df)


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], CORPUS_SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


@pytest.mark.parametrize(
    ("corpus_query", "name"),
    [
        (queries.embedding_duplicates, "embeddings"),
        (queries.stratified_shards, "documents"),
        (queries.quality_verdicts, "documents"),
        (queries.source_mix, "documents"),
        (queries.archived_pages, "pages"),
        (queries.simhash_groups, "documents"),
        (queries.packed_pieces, "documents"),
        (queries.language_model_scores, "documents"),
    ],
    ids=lambda value: getattr(value, "__name__", value),
)
def test_builtin_queries_cover_all_sample_rows(spark, sample_dir, corpus_query, name):
    result_df = corpus_query(spark, sample_dir)
    source_df = read_corpus_table(spark, sample_dir, name)
    assert {row[0] for row in result_df.collect()} == {
        row[0] for row in source_df.select(source_df.columns[0]).collect()
    }
    assert_scalable_plan(result_df)


def test_detects_toxicity_in_held_out_documents(spark, sample_dir):
    scores_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    labelled_df = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in labelled_df.collect()
    )
    assert (
        confusion_matrix[1, 1] > 5 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 20 * confusion_matrix[0, 1]
    )
