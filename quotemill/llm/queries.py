"""Full-table queries that run each operator with production settings, as functions of ``(spark, data_dir)``."""

import datetime
import itertools
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    chat,
    embedding_dedup,
    language_model,
    mixing,
    packing,
    quality,
    sharding,
    simhash,
    toxicity,
    warc,
)
from quotemill.llm.tables import read_corpus_table
from quotemill.llm.text import encode_utf8
from quotemill.session import create_scratch_dir

MIN_COSINE = 0.98

SHARDS = 40
ROW_OVERHEAD_BYTES = 16

# Weights are assigned to sources round-robin. The mix totals MIX_SHARE times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2

ARCHIVE_SPLIT_BYTES = 2**22

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 2

TOXICITY_THRESHOLD = 0.3

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
SEQUENCE_TOKENS = 4096


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the holdout fold, where the CRC-32 of its id modulo ``num_folds`` is 2."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(2)


def build_production_mix(docs: DataFrame) -> mixing.Mix:
    def assign_weights(sources: list[mixing.Source]) -> list[int]:
        return list(itertools.islice(itertools.cycle(SOURCE_WEIGHTS), len(sources)))

    return mixing.mix_sources(docs, assign_weights, MIX_SHARE, MAX_EPOCHS)


def build_production_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return packing.tokenize_and_split(docs, tokenizer_path, END_ID, SEQUENCE_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether it is kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), MIN_COSINE
    )


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum. Shards are balanced by row count, so none can grow."""
    sharded_df = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    )
    digest_columns = {
        "size": F.length(encode_utf8("text")).cast("bigint") + ROW_OVERHEAD_BYTES,
        "text_crc32": F.crc32(encode_utf8("text")),
    }
    return sharded_df.withColumns(digest_columns).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "source",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the base rules and the isolation forest."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.assess_quality(docs, labels).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly_score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the weighted mix samples from each document, with its source's size and target."""
    mix = build_production_mix(read_corpus_table(spark, data_dir, "documents"))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and compute digests of the turns and loss mask read back from the formatted output."""
    return chat.compute_conversation_digests(chat.format_conversations(conversations))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in shared scratch space, then read them back and index each page's record."""
    pages = read_corpus_table(spark, data_dir, "pages")
    files = warc.write_archives(
        pages, create_scratch_dir(spark), datetime.datetime.now(datetime.UTC)
    )
    return warc.index_pages(warc.read_archives(files, ARCHIVE_SPLIT_BYTES))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return simhash.find_near_duplicate_groups(
        docs, SHINGLE_WORDS, MAX_DIFFERING_BITS
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
        "kept",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out a quarter of the labels from training."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = toxicity.train_toxicity(docs, labels.filter(~held_out(4)))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out(4).alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        F.expr(
            "array_join(transform(spans, span -> concat(span.start, '-', span.end)), ',')"
        ).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum in place of its token ids."""
    pieces = build_production_pieces(read_corpus_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a suffix tree model trained on six sevenths of the corpus."""
    return language_model.score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~held_out(7)
    )
