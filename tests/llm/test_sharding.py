import zlib
from collections import Counter

from pyspark.sql import functions as F

from quotemill.llm import queries, sharding
from quotemill.llm.sharding import assign_shards, write_shards
from quotemill.llm.tables import read_corpus_table
from tests.compare import get_executed_plan
from tests.llm.made_up import CONFLICTING_COLUMN_NAMES, sort_rows, edge_case_documents


def test_shards_are_balanced_and_stratified_with_contiguous_slots(table):
    sources = (
        ["hot"] * 700 + ["warm"] * 230 + [None] * 57 + [f"tiny{n}" for n in range(60)]
    )
    rows = assign_shards(
        table([(n, "same", source) for n, source in enumerate(sources)]), 7
    ).collect()
    shard_sizes = Counter(row.shard for row in rows)
    assert (
        sorted(shard_sizes) == list(range(7))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    for shard, size in shard_sizes.items():
        shard_rows = [row for row in rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(size))
        for source in ("hot", "warm", None):
            assert (
                abs(
                    sum(row.source == source for row in shard_rows)
                    - sources.count(source) / 7
                )
                <= 6
            )


def test_single_source_assignment_depends_on_seed_not_partitioning(table):
    docs_df = table([(n, "text", "a") for n in range(100)])

    def get_assignments(df, seed):
        return sort_rows(
            assign_shards(df, 3, seed=seed).select("doc_id", "shard", "slot").collect()
        )

    assert (
        get_assignments(docs_df, 0)
        == get_assignments(docs_df.repartition(5), 0)
        != get_assignments(docs_df, 1)
    )


def test_edge_case_rows_preserve_columns_and_are_written_in_slot_order(
    spark, table, tmp_path
):
    docs_df = table(edge_case_documents()).selectExpr("*", "'old' AS shard")
    sharded_df = assign_shards(docs_df, 2)
    write_shards(sharded_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sort_rows(
        written_df.select("doc_id", "text", "source").collect()
    ) == sort_rows(edge_case_documents())
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "source",
        *CONFLICTING_COLUMN_NAMES,
        "shard",
        "slot",
    ]
    assert written_df.where("slot != _metadata.row_index").isEmpty()
    assert not any(
        name in get_executed_plan(sharded_df) for name in ("Python", "Arrow", "Pandas")
    )


def test_fewer_rows_than_shards(table):
    assert assign_shards(table([]), 40).isEmpty()
    rows = assign_shards(table([(1, "a", "a"), (2, "b", "a")]), 40).collect()
    assert len({row.shard for row in rows}) == 2 and {row.slot for row in rows} == {0}


def test_sizes_and_checksums_are_computed_from_sharded_text(
    spark, sample_dir, monkeypatch
):
    def shard_and_corrupt(docs, shards):
        # Deliberately corrupt the text; the sizes and checksums must reflect the change.
        return assign_shards(docs, shards).withColumn(
            "text", F.concat_ws("", "text", F.lit("!"))
        )

    monkeypatch.setattr(sharding, "assign_shards", shard_and_corrupt)
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    texts = [(row.doc_id, (row.text or "").encode() + b"!") for row in docs]
    expected = [
        (doc_id, len(data) + queries.ROW_OVERHEAD_BYTES, zlib.crc32(data))
        for doc_id, data in texts
    ]
    actual_df = queries.stratified_shards(spark, sample_dir).select(
        "doc_id", "size", "text_crc32"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
