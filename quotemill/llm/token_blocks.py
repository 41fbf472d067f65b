"""Encode documents as blocks of hashed tokens."""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quotemill.llm.packed_arrays import single_row_batch, pack
from quotemill.llm.text import batched, limit_text_batches, encode_utf8, values
from quotemill.session import materialize

# End-of-document sentinel. Words never contain spaces, so it cannot collide with one.
END = b" end"

_BLOCK_SCHEMA = pa.schema(
    {
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.binary(),
        "training": pa.binary(),
        "symbols": pa.binary(),
        "codes": pa.binary(),
        "n_tokens": pa.int64(),
        "train_tokens": pa.int64(),
    }
)


def hash_words(words: Iterable[bytes]) -> np.ndarray:
    """Return the 64-bit hash that identifies each token."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64)


def iter_token_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the token hashes for each text in a binary array. Each distinct word is hashed once."""
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.cast(pa.large_binary()).view(pa.large_string()))
    )
    words = word_lists.flatten().cast(pa.large_binary())
    offsets = word_lists.offsets.to_numpy().tolist()
    encoded = words.dictionary_encode()
    end_hash = hash_words([END])
    hashes = hash_words(encoded.dictionary.to_numpy(zero_copy_only=False)).take(
        encoded.indices.to_numpy()
    )
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    for start, stop in itertools.pairwise(offsets):
        yield np.concatenate([hashes[start:stop][is_word[start:stop]], end_hash])


def build_token_blocks(
    docs: DataFrame, is_training: Column, block_tokens: int
) -> DataFrame:
    """Materialize whole documents in blocks of about ``block_tokens`` tokens, one row each, keyed by ``block``.

    A document's tokens are its ASCII-lowercased words followed by :data:`END`. Blocks are dictionary-encoded:
    ``symbols`` holds the distinct token hashes, and ``codes`` holds each token's index into it. Symbols are sorted
    by descending frequency, so most codes are small.
    """

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed_rows = (
            row
            for batch in batches
            for row in zip(
                values(batch[0]), values(batch[1]), iter_token_hashes(batch[2])
            )
        )
        for block_rows in batched(
            hashed_rows, lambda row: len(row[2]) + 8, block_tokens
        ):
            doc_ids, train_flags, tokens = zip(*block_rows)
            lengths = np.array([len(doc_tokens) for doc_tokens in tokens])
            encoded = pa.array(np.concatenate(tokens)).dictionary_encode()
            symbols = encoded.dictionary.to_numpy()
            codes = encoded.indices.to_numpy()
            order = np.lexsort((symbols, -np.bincount(codes)))
            arrays = (
                lengths,
                np.array(train_flags),
                symbols[order],
                np.argsort(order).astype(np.uint32)[codes],
            )
            yield single_row_batch(
                _BLOCK_SCHEMA,
                doc_ids,
                *map(pack, arrays),
                lengths.sum(),
                lengths @ np.array(train_flags)
            )
        pa.default_memory_pool().release_unused()

    limit_text_batches(docs.sparkSession)
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"),
        F.coalesce(is_training, F.lit(False)),
        encode_utf8("text"),
    )
    blocks_df = texts_df.toDF("doc_id", "training", "text").mapInArrow(
        encode_blocks, from_arrow_schema(_BLOCK_SCHEMA)
    )
    return materialize(blocks_df.withColumn("block", F.monotonically_increasing_id()))
