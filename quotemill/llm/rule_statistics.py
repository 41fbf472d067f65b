"""Text statistics used by the quality rules, computed over the full text in one pass."""

import string
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from quotemill.llm.text import encode_utf8, values

_WHITESPACE_BYTES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_WINDOW_WORDS = 3


class RuleStatistics(NamedTuple):
    n_words: int
    # Code points within words.
    word_chars: int
    # Occurrences of # * $ % & | < >.
    n_symbols: int
    # Non-blank lines that duplicate an earlier line.
    n_dup_lines: int
    # Words covered by a repeated trigram, including its first occurrence.
    n_repeat_words: int
    # Non-blank lines.
    n_lines: int
    # Words identical to the preceding word.
    n_echo_words: int
    # ASCII uppercase letters, digits and punctuation marks.
    n_capitals: int
    n_digits: int
    n_marks: int


def compute_text_statistics(data: bytes) -> RuleStatistics:
    def count_occurrences(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    words = data.split()
    lines = [line for line in data.split(b"\n") if line.strip()]
    return RuleStatistics(
        n_words=len(words),
        word_chars=len(data)
        - count_occurrences(_WHITESPACE_BYTES + _CONTINUATION_BYTES),
        n_symbols=count_occurrences(_SYMBOLS),
        n_dup_lines=len(lines) - len(set(lines)),
        n_repeat_words=_count_repeated_words(words),
        n_lines=len(lines),
        n_echo_words=sum(map(bytes.__eq__, words, words[1:])),
        n_capitals=count_occurrences(string.ascii_uppercase.encode()),
        n_digits=count_occurrences(string.digits.encode()),
        n_marks=count_occurrences(string.punctuation.encode()),
    )


def rule_statistics(text: Column | str) -> Column:
    """Return a struct column of :class:`RuleStatistics`. All counts are zero for null or empty text."""

    @F.arrow_udf(", ".join(f"{name} bigint" for name in RuleStatistics._fields))
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        struct_type = pa.struct(dict.fromkeys(RuleStatistics._fields, pa.int64()))
        return pa.array(
            [compute_text_statistics(data) for data in values(texts)], struct_type
        )

    return compute_batch_statistics(encode_utf8(text))


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*[words[offset:] for offset in range(_WINDOW_WORDS)]))
    ngram_counts = Counter(ngrams)
    if len(ngram_counts) == len(ngrams):
        return 0
    is_repeated = (
        np.fromiter(map(ngram_counts.__getitem__, ngrams), np.int64, len(ngrams)) > 1
    )
    return int(
        np.count_nonzero(np.convolve(is_repeated, np.ones(_WINDOW_WORDS, np.int8)))
    )
