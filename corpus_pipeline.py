"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All stages except
the last return rows of ``docs`` with any extra columns preserved. Empty input produces empty output.

Text partitions are never coalesced. A coalesced task holds the Python buffers of all its partitions until it
finishes, and writes row groups large enough to exhaust the next stage's heap as well. To run all stages::

    spark-submit corpus_pipeline.py DATA OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import mixing, packing, quality, queries, simhash, toxicity
from quotemill.llm.tables import read_corpus_table
from quotemill.llm.text import limit_scan_batches
from quotemill.session import materialize, session_builder


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules (including null and empty texts) or by the isolation forest."""
    limit_scan_batches(spark)
    return quality.drop_low_quality(docs, read_corpus_table(spark, data_dir, "labels"))


def filter_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the documents' labels and drop those it flags. Null texts are kept."""
    limit_scan_batches(spark)
    model = toxicity.train_toxicity(docs, read_corpus_table(spark, data_dir, "labels"))
    return toxicity.drop_toxic(docs, model, queries.TOXICITY_THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash group, keeping the smallest id. Texts with no words form one group."""
    limit_scan_batches(spark)
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so each source, including null, meets its target. Copies keep their id."""
    limit_scan_batches(spark)
    return mixing.resample_documents(docs, queries.build_production_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document piece with its token ids, sequence and offset. A null text yields only the EOS token id."""
    limit_scan_batches(spark)
    return packing.pack_pieces(
        queries.build_production_pieces(docs), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("toxicity", filter_toxicity),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in shared scratch space."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and pack a corpus."
    )
    parser.add_argument("data", help="a folder with the tables documents and labels")
    parser.add_argument(
        "output", help="a new folder for the padded sequences, as Parquet"
    )
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    pieces = run(session_builder("quotemill-corpus").getOrCreate(), args.data)
    packing.assemble_sequences(
        pieces, args.pad_id, queries.SEQUENCE_TOKENS
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
