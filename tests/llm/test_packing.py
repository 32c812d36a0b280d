from __future__ import annotations

import random
import zlib

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bracketloom.llm.bpe import BytePairCodec, get_tokenizer_path
from bracketloom.llm.packing import (
    CONTEXT_SIZES,
    assemble_sequences,
    pack_documents,
    plan_pool,
)
from bracketloom.llm.queries import BYTE_TOKENIZER, PACKING_TOKENIZER, packed_pieces
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_rows,
    make_corpus,
    generate_text,
    assert_rows_equal,
)

TOKENIZER = get_tokenizer_path(PACKING_TOKENIZER)
CODEC = BytePairCodec(TOKENIZER)


def encode_texts(texts, path=TOKENIZER):
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [np.array([*encoding.ids, 2], "<u4") for encoding in encodings]


def make_packing_plan(lengths, context_sizes, step_tokens=32):
    columns = [
        "doc_id",
        "start",
        "length",
        "sequence_id",
        "offset",
        "context_size",
        "step_id",
    ]
    return pd.DataFrame(plan_pool(lengths, context_sizes, step_tokens), columns=columns)


def assert_contiguous(pieces, group_col, offset_col):
    ordered = pieces.sort_values(offset_col)
    assert (
        ordered.groupby(group_col)["length"].cumsum() - ordered["length"]
        == ordered[offset_col]
    ).all()


def compute_padding(pieces):
    sequences = pieces.groupby("sequence_id")
    return sequences["context_size"].first() - sequences["length"].sum()


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=40),
    st.sampled_from([(4, 8, 16), (16,), (3, 10)]),
)
def test_packs_each_token_once_and_pads_at_most_one_window(lengths, context_sizes):
    pieces = make_packing_plan(lengths, context_sizes)
    assert (
        pieces.groupby("doc_id")["length"].sum().tolist() == lengths
        and (pieces["length"] > 0).all()
    )
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    assert (compute_padding(pieces) != 0).sum() <= 1 and 0 <= compute_padding(
        pieces
    ).sum() < context_sizes[0]
    assert (pieces.groupby("step_id")["context_size"].nunique() == 1).all()
    assert (pieces.groupby("step_id")["length"].sum() <= 32).all()


def reference_windows(lengths, context_sizes):
    """Yield each window's size and (length, document, start) pieces, selecting each piece by linear search."""

    def get_tier(piece):
        return min(size for size in context_sizes if size >= piece[0])

    def select_next_piece(capacity):
        available_lengths = {length for length, _, _ in pending}
        pairable_lengths = [
            candidate
            for candidate in available_lengths
            if capacity - candidate in available_lengths and 2 * candidate > capacity
        ]
        target_length = (
            capacity
            if capacity in available_lengths
            else min(pairable_lengths, default=capacity)
        )
        lowest_tier = [
            piece for piece in pending if get_tier(piece) == min(map(get_tier, pending))
        ]
        return max(
            [piece for piece in pending if piece[0] <= target_length] or lowest_tier
        )

    max_size = context_sizes[-1]
    pending = [
        (min(max_size, n - start), doc_id, start)
        for doc_id, n in enumerate(lengths)
        for start in range(0, n, max_size)
    ]
    while pending:
        fillable_sizes = [
            size
            for size in context_sizes
            if size <= min(get_tier(max(pending)), sum(piece[0] for piece in pending))
        ]
        size = capacity = max(fillable_sizes, default=context_sizes[0])
        window = []
        while capacity and pending:
            pending.remove(
                piece := select_next_piece(capacity) if window else max(pending)
            )
            length, doc_id, start = piece
            pending += (
                [(length - capacity, doc_id, start + capacity)]
                if length > capacity
                else []
            )
            window.append((min(length, capacity), doc_id, start))
            capacity -= window[-1][0]
        yield size, window


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 40), min_size=1, max_size=30),
    st.sampled_from([(4, 8, 16), (16,), (3, 10)]),
)
def test_tiered_packing_matches_linear_search_reference(lengths, context_sizes):
    pieces = make_packing_plan(lengths, context_sizes).sort_values(
        ["sequence_id", "offset"]
    )
    windows = enumerate(reference_windows(lengths, context_sizes))
    expected = [
        [sequence_id, size, *piece]
        for sequence_id, (size, window_pieces) in windows
        for piece in window_pieces
    ]
    assert (
        pieces[["sequence_id", "context_size", "length", "doc_id", "start"]]
        .to_numpy()
        .tolist()
        == expected
    )


def test_documents_stay_in_their_tier_unless_filling_longer_windows():
    pieces = make_packing_plan([16, 11, 8, 5, 4], (4, 8, 16))
    assert pieces["context_size"].tolist() == [16, 16, 8, 16, 4]
    assert pieces["sequence_id"][1] == pieces["sequence_id"][3]


def test_balances_step_costs_and_splits_few_documents():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 4000).astype(int) + 1
    pieces = make_packing_plan(lengths.tolist(), CONTEXT_SIZES, 32_768)
    steps = (
        pieces.assign(cost=pieces["length"] ** 2)
        .query("context_size == 4096")
        .groupby("step_id")
        .sum()
    )
    costs = steps.query("length == 32768")["cost"]
    assert costs.max() < 1.05 * costs.min()
    assert len(pieces) < 1.1 * np.ceil(lengths / 4096).sum()


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, BYTE_TOKENIZER])
def test_edge_case_token_ids_match_tokenizers_library(spark, name):
    codec = BytePairCodec(get_tokenizer_path(name))
    pieces = pack_documents(
        make_corpus(spark, enumerate(EDGE_CASE_TEXTS)), codec, 2, (4, 8)
    ).toPandas()
    ids_by_doc = pieces.sort_values("start").groupby("doc_id")["ids"].agg(b"".join)
    assert ids_by_doc.tolist() == [
        ids.tobytes() for ids in encode_texts(EDGE_CASE_TEXTS, get_tokenizer_path(name))
    ]


def test_sequences_preserve_all_tokens_of_edge_case_rows(spark):
    rows = make_edge_case_rows()
    sequences = assemble_sequences(
        pack_documents(make_corpus(spark, rows), CODEC, 2), pad_id=70_000
    ).collect()
    assert all(len(row.ids) == 4 * row.context_size for row in sequences)
    packed_ids = np.concatenate([np.frombuffer(row.ids, "<u4") for row in sequences])
    expected = np.concatenate(encode_texts([text for _, text in rows]))
    assert np.array_equal(np.sort(packed_ids[packed_ids != 70_000]), np.sort(expected))
    assert sum(sum(row.piece_lengths) for row in sequences) == len(expected)


def test_pools_are_independent_of_input_order(spark):
    rows = list(
        enumerate(generate_text(random.Random(seed % 50), 40) for seed in range(200))
    )
    forward_df, reversed_df = (
        pack_documents(make_corpus(spark, input_rows), CODEC, 2, pool_bytes=8000)
        for input_rows in (rows, rows[::-1])
    )
    assert_rows_equal(forward_df.collect(), reversed_df.collect())


def test_empty_table(spark):
    assert pack_documents(make_corpus(spark, []), CODEC, 2).collect() == []


def test_report_on_sample_data(spark, sample_dir, sample_documents):
    doc_ids, texts = zip(*sample_documents)
    expected = dict(zip(doc_ids, encode_texts(texts)))
    pieces = packed_pieces(spark, sample_dir).toPandas()
    for piece in pieces.itertuples():
        ids = expected[piece.doc_id]
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(ids),
            zlib.crc32(ids[piece.start :][: piece.length]),
        )
    assert pieces["length"].sum() == sum(map(len, expected.values()))
    assert_contiguous(pieces, "doc_id", "start")
    assert_contiguous(pieces, "sequence_id", "offset")
    assert set(pieces["context_size"]) == set(CONTEXT_SIZES)
    assert compute_padding(pieces).sum() < 0.002 * pieces["length"].sum()
