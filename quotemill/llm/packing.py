"""Pack tokenized documents into training sequences using cutting-stock patterns."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.cutting_stock import solve_cutting_stock, bucket_lengths
from quotemill.llm.rows import materialize_keyed_rows, join_decisions
from quotemill.llm.skew import uniform_hash, with_running_total
from quotemill.llm.text import batched, limit_text_batches, values
from quotemill.llm.tokenizing import load_encoder, tokenize

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_BATCH_TOKENS = 2**19


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, max_length: int = 4096
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` into pieces ``(doc_id, start, length, doc_tokens, ids)``.

    ``eos_id`` is appended to every document, so null or empty text yields just that token. Documents longer than
    ``max_length`` are split at multiples of it. ``ids`` holds little-endian uint32 token ids. The tokenizer file
    only needs to exist on the driver. Other columns are ignored.
    """
    limit_text_batches(docs.sparkSession)
    # Workers reuse broadcast values across tasks, so each loads the vocabulary once and keeps its word cache.
    encoder = docs.sparkSession.sparkContext.broadcast(load_encoder(tokenizer_path))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for doc_id, text_ids in zip(
                values(batch["doc_id"]), tokenize(encoder.value, batch["text"])
            ):
                ids = np.append(text_ids, eos_id).astype("<u4")
                for start in range(0, len(ids), max_length):
                    piece = ids[start : start + max_length]
                    yield doc_id, start, len(piece), len(ids), piece.tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for piece_batch in batched(
            iter_pieces(batches), lambda piece: piece[2], _BATCH_TOKENS
        ):
            *int_columns, ids = zip(*piece_batch)
            columns = [
                *(pa.array(column, pa.int64()) for column in int_columns),
                pa.array(ids, pa.binary()),
            ]
            yield pa.record_batch(
                columns, names=["doc_id", "start", "length", "doc_tokens", "ids"]
            )

    texts_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "ifnull(make_valid_utf8(text), '') AS text"
    )
    return texts_df.mapInArrow(tokenize_partition, _PIECE_SCHEMA)


def pack_pieces(
    pieces: DataFrame, max_length: int = 4096, classes: int = 256, seed: int = 0
) -> DataFrame:
    """Add ``sequence_id`` (contiguous from 0) and ``offset`` to pieces that have a ``doc_id`` and a ``length``.

    Lengths are rounded up into ``classes`` size buckets, and the histogram is solved as a cutting-stock problem.
    The solution maps rank ranges in each bucket to sequences. Pieces are ranked within their bucket in seeded order
    and joined to that mapping. Within a sequence, pieces are contiguous from offset 0, longest first.

    Duplicate rows and null ids are treated as regular pieces. A length outside 1 to ``max_length`` raises
    ``ValueError``. All columns are preserved, except that existing ``sequence_id`` or ``offset`` columns are replaced.
    """
    keyed_df = materialize_keyed_rows(pieces)
    lengths_df = keyed_df.select("serial", "row_key", "row.length")
    length_or_zero = F.when(
        F.col("length").between(1, max_length), F.col("length")
    ).otherwise(0)
    lengths, counts = (
        np.array(sorted(lengths_df.groupBy(length_or_zero).count().collect()), np.int64)
        .reshape(-1, 2)
        .T
    )
    if 0 in lengths:
        raise ValueError(f"every piece needs a length from 1 to {max_length}")
    sizes, demands = bucket_lengths(lengths, counts, classes)

    # Both lookup tables are bounded by max_length and classes, regardless of the number of pieces.
    spark = pieces.sparkSession
    size_lookup_df = spark.createDataFrame(
        pa.table({"length": lengths, "size": sizes[np.searchsorted(sizes, lengths)]})
    )
    rank_ranges_df = spark.createDataFrame(
        _assign_rank_ranges(sizes, *solve_cutting_stock(sizes, demands, max_length))
    )

    bucketed_df = lengths_df.join(F.broadcast(size_lookup_df), "length").withColumn(
        "draw", uniform_hash(seed, "row_key")
    )
    assigned_df = (
        with_running_total(bucketed_df, ["size"], "draw", ["row_key", "serial"])
        .join(F.broadcast(rank_ranges_df), "size")
        .filter("before >= first_rank AND before < end_rank")
        .withColumn(
            "sequence_id",
            F.expr("first_sequence + (before - first_rank) div per_sequence"),
        )
    )
    window = Window.partitionBy("sequence_id").orderBy(
        F.desc("length"), "row_key", "serial"
    )
    offset = F.sum("length").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("length")
    return join_decisions(
        keyed_df, assigned_df.select("serial", "sequence_id", offset.alias("offset"))
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, max_length: int = 4096
) -> DataFrame:
    """Build ``(sequence_id, n_tokens, doc_ids, offsets, ids)`` from packed pieces that include an ``ids`` column.

    Each sequence is padded to ``max_length`` unless its length is already a power of two.
    """
    pad_length = F.expr(f"if(bit_count(n_tokens) = 1, 0, int({max_length} - n_tokens))")
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    return (
        packed_df.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id"))).alias("pieces"),
            F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat("ids", padding).alias("ids"),
        )
    )


def _assign_rank_ranges(
    sizes: np.ndarray, patterns: np.ndarray, pattern_counts: np.ndarray
) -> pa.Table:
    """Return the rank range assigned to each size in each pattern, along with the pattern's first sequence id."""
    piece_counts = patterns * pattern_counts[:, None]
    end_ranks = np.cumsum(piece_counts, axis=0)
    pattern_indices, size_indices = np.nonzero(piece_counts)
    return pa.table(
        {
            "size": sizes[size_indices],
            "first_rank": (end_ranks - piece_counts)[pattern_indices, size_indices],
            "end_rank": end_ranks[pattern_indices, size_indices],
            "per_sequence": patterns[pattern_indices, size_indices],
            "first_sequence": (np.cumsum(pattern_counts) - pattern_counts)[
                pattern_indices
            ],
        }
    )
