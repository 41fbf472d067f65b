"""Batch tokenization using a tokenizer file from the ``tokenizers`` library."""

import itertools
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from quotemill.llm.text import batched, concat_ranges, values

# A tokenizer discards whitespace if encoding this text whole and word by word gives the same ids.
_SPACING_PROBE = " One  two's\tthree,\n4 56 é !? \r\n\n五 end. "

# Never occurs within a word, so it can serve as a special token delimiting words encoded in one call.
_WORD_SEPARATOR = "\n"
_WORD_BATCH_SIZE = 100

# Size limit for the token id cache. It holds the first words an encoder sees, which covers the frequent ones.
_REMEMBERED_BYTES = 2**25

# Target batch size for splitting text into words. A single long document may exceed it.
_SLICE_BYTES = 2**22


def load_encoder(path: str) -> SimpleNamespace:
    """Load a tokenizer without truncation or padding, bundled with a word cache as plain data for broadcasting."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    per_word_ids = [
        token for word in _SPACING_PROBE.split() for token in _encode(tokenizer, word)
    ]
    if by_word := _encode(tokenizer, _SPACING_PROBE) == per_word_ids:
        tokenizer.add_special_tokens([_WORD_SEPARATOR])
    words = pa.array([], pa.string())
    ids = np.empty(0, np.uint32)
    return SimpleNamespace(tokenizer=tokenizer, by_word=by_word, words=words, ids=ids)


def tokenize(encoder: SimpleNamespace, texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield token ids for each full text. If the tokenizer discards whitespace, only uncached words are encoded."""
    if not encoder.by_word:
        yield from (
            np.array(_encode(encoder.tokenizer, text), np.uint32)
            for text in values(texts)
        )
        return
    for batch in batched(values(texts), len, _SLICE_BYTES):
        word_lists = pc.ascii_split_whitespace(pa.array(batch, pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids, starts, lengths = _encode_words(encoder, words.dictionary)
        for word_indices in np.split(
            words.indices.to_numpy(), word_lists.offsets.to_numpy()[1:-1]
        ):
            yield ids[concat_ranges(starts[word_indices], lengths[word_indices])]
    # Arrow would otherwise retain the memory used by the split words for the lifetime of the worker.
    pa.default_memory_pool().release_unused()


def _encode_words(
    encoder: SimpleNamespace, words: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of token ids, plus the start offset and length of each distinct word's slice."""
    cache_to_input = pc.index_in(encoder.words, words).fill_null(-1).to_numpy()
    cache_indices = np.full(len(words), -1)
    cache_indices[cache_to_input[cache_to_input >= 0]] = np.flatnonzero(
        cache_to_input >= 0
    )
    uncached_words = words.filter(cache_indices < 0)
    cache_indices[cache_indices < 0] = len(encoder.words) + np.arange(
        len(uncached_words)
    )

    id_chunks = [encoder.ids]
    for batch in itertools.batched(uncached_words.to_pylist(), _WORD_BATCH_SIZE):
        id_chunks.append(
            np.array(
                _encode(encoder.tokenizer, _WORD_SEPARATOR.join([*batch, ""])),
                np.uint32,
            )
        )
    ids = np.concatenate(id_chunks)
    if encoder.words.nbytes + encoder.ids.nbytes < _REMEMBERED_BYTES:
        encoder.words, encoder.ids = (
            pa.concat_arrays([encoder.words, uncached_words]),
            ids,
        )
    offsets = np.append(
        0, np.flatnonzero(ids == encoder.tokenizer.token_to_id(_WORD_SEPARATOR)) + 1
    )
    return (
        ids,
        offsets[cache_indices],
        offsets[cache_indices + 1] - offsets[cache_indices] - 1,
    )


def _encode(tokenizer: Tokenizer, text: str) -> list[int]:
    """Encode a single text. Larger batches would make every task use one thread per CPU core."""
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
