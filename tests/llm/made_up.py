"""Synthetic texts and tables for tests. The toxic words are nonsense placeholders."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"

TOXIC_WORDS = ("zorkhead", "zorkface", "zorkbrain", "blurgh", "snarf")

# Column names that the operators also use.
CONFLICTING_COLUMN_NAMES = (
    "row row_key before total draw size count score kept fingerprint node serial quality toxic copies block section "
    "payload stratum _lane _salt with.dot"
).split()

_SYLLABLES = ("ba", "ko", "mi", "tu", "re", "sa", "li", "no", "vé", "da", "pu", "ge")
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", *_SYLLABLES)
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    return "".join(
        rng.choice(VOCABULARY) + rng.choice([" "] * 17 + [", ", ". ", ".\n"])
        for _ in range(num_words)
    )


def generate_toxic_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)
    parts = generate_text(seed, num_words).split(" ")
    for toxic_word in rng.choices(TOXIC_WORDS, k=2):
        parts.insert(rng.randrange(len(parts)), toxic_word)
    return " ".join(parts)


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, unusual characters, and duplicates."""
    return [
        (-5, None, "a"),
        (-4, "", None),
        (-3, " \t\r\n\v\f", "b"),
        (-2, "One", "é"),
        (-1, "ÉCOLE Two\u00a0words\u2003here \x1c 😀 \x00 <|endoftext|>", "a"),
        (None, generate_text(1001), "b"),
        (9001, generate_text(1002, 40_000), None),
        (9002, generate_text(1003), "a"),
        (9002, generate_text(1003), "a"),
        (9003, generate_text(1003), "b"),
        (2**62, "a b c a b c a b c # $ |\nsame line\nsame line\n\n\nsame line\r", "a"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *[F.lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def sort_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
