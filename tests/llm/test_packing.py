import itertools
import os
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quotemill.errors import ConvergenceError
from quotemill.llm import packing, queries, tokenizing
from quotemill.llm.cutting_stock import (
    find_best_patterns,
    solve_cutting_stock,
    bucket_lengths,
    solve_relaxation,
)
from quotemill.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from quotemill.llm.tables import read_corpus_table
from tests.llm.made_up import (
    sort_rows,
    edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("seed", range(10))
def test_knapsack_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    sizes = np.sort(rng.choice(np.arange(3, 31), 5, replace=False))
    prices = sizes * rng.uniform(-0.2, 1, 5)
    feasible = [
        counts
        for counts in itertools.product(*[range(30 // size + 1) for size in sizes])
        if counts @ sizes <= 30
    ]
    patterns = find_best_patterns(sizes, prices, 30)
    assert (patterns @ sizes <= 30).all()
    assert patterns @ prices == pytest.approx(
        [max(counts @ prices for counts in feasible if counts[i]) for i in range(5)]
    )


def test_column_generation_beats_first_fit_decreasing():
    # First-fit decreasing needs 1100 sequences. The optimum is 600 of 51 + 26 + 23 and 300 of 27 + 27 + 23 + 23.
    sizes = np.array([23, 26, 27, 51])
    demands = np.array([1200, 600, 600, 600])
    patterns, pattern_counts = solve_cutting_stock(sizes, demands, 100)
    assert pattern_counts.sum() == 900 and (pattern_counts @ patterns == demands).all()
    with pytest.raises(ConvergenceError):
        solve_relaxation(sizes, demands, 100, max_pricings=1)


@pytest.mark.parametrize("scale", [1, 10**8])
def test_packing_plan_meets_demand_with_high_utilization_at_any_scale(scale):
    sampled_lengths = (
        np.random.default_rng(0).lognormal(4.5, 1, 5000).astype(int) % 512 + 1
    )
    lengths, counts = np.unique(sampled_lengths, return_counts=True)
    sizes, demands = bucket_lengths(lengths, counts * scale, 128)
    patterns, pattern_counts = solve_cutting_stock(sizes, demands, 512)
    assert (
        (pattern_counts @ patterns == demands).all()
        and (patterns @ sizes <= 512).all()
        and len(patterns) < 400
    )
    assert sampled_lengths.sum() * scale / (512 * pattern_counts.sum()) > 0.985


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunked_tokenization_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_SLICE_BYTES", 1)
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    texts = [text or "" for _, text, _ in edge_case_documents()] + [
        "e \u0301 ΟΔΟΣ İ it 's 12,5<|startoftext|>x\x85y"
    ]
    encoder = tokenizing.load_encoder(get_tokenizer_path(name))
    actual = [
        token_ids.tolist()
        for token_ids in tokenizing.tokenize(encoder, pa.array(texts))
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_sequences_contain_every_token_exactly_once(table):
    rows = edge_case_documents() + [
        (n, generate_text(n, n % 70), "a") for n in range(200)
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORD_TOKENIZER))
    expected = []
    for doc_id, text, _ in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, len(token_ids), token_ids[start : start + 256])
            for start in range(0, len(token_ids), 256)
        ]

    pieces_df = with_conflicting_columns(
        tokenize_and_split(table(rows), get_tokenizer_path(WORD_TOKENIZER), 2, 256)
    )
    packed_df = pack_pieces(pieces_df, 256, classes=40)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df, 7, 256).collect()
    }
    actual, token_counts = [], Counter()
    for piece in packed_df.orderBy("offset").collect():
        assert piece.offset == token_counts[piece.sequence_id]
        token_counts[piece.sequence_id] += piece.length
        token_ids = sequences[piece.sequence_id][piece.offset :][: piece.length]
        actual.append((piece.doc_id, piece.start, piece.doc_tokens, token_ids.tolist()))
    assert sort_rows(actual) == sort_rows(expected)
    assert (
        sorted(token_counts) == list(range(len(token_counts)))
        and token_counts.total() / (256 * len(token_counts)) > 0.99
    )
    for sequence_id, length in token_counts.items():
        assert sequences[sequence_id][length:].tolist() == (
            [] if length.bit_count() == 1 else [7] * (256 - length)
        )


def test_handles_empty_input_and_null_text_and_rejects_oversized_pieces(table):
    def build_sequences(rows):
        return assemble_sequences(
            pack_pieces(
                tokenize_and_split(table(rows), get_tokenizer_path(WORD_TOKENIZER), 2)
            ),
            0,
        )

    assert build_sequences([]).isEmpty()
    assert build_sequences([(1, None, None)]).collect() == [
        (0, 1, [1], [0], b"\2\0\0\0")
    ]
    with pytest.raises(ValueError):
        pack_pieces(table([(1, 5000)], "doc_id bigint, length bigint"))


def test_checksums_are_computed_from_packed_token_ids(spark, sample_dir, monkeypatch):
    def pack_and_corrupt(pieces, max_length):
        # Deliberately corrupt the token IDs; the checksums must reflect the change.
        return pack_pieces(pieces, max_length).withColumn(
            "ids", F.concat("ids", F.lit(b"!"))
        )

    monkeypatch.setattr(packing, "pack_pieces", pack_and_corrupt)
    pieces = queries.build_production_pieces(
        read_corpus_table(spark, sample_dir, "documents")
    ).collect()
    expected = [(row.doc_id, row.start, zlib.crc32(row.ids + b"!")) for row in pieces]
    actual_df = queries.packed_pieces(spark, sample_dir).select(
        "doc_id", "start", "ids_crc32"
    )
    assert sort_rows(actual_df.collect()) == sort_rows(expected)
