from __future__ import annotations

import itertools
import math
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from bracketloom.llm.best_fit import tokenize_and_split, assign_pieces_to_sequences
from bracketloom.llm.bpe import BytePairCodec, get_tokenizer_path
from bracketloom.llm.configurations import (
    MAX_CELLS,
    Knapsack,
    best_fit_decreasing,
    pack_histogram,
    solve_lp_relaxation,
)
from bracketloom.llm.queries import BYTE_TOKENIZER, best_fit_pieces
from bracketloom.operators.timeline import SLICE_ROWS_SETTING
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_edge_case_rows, make_corpus, assert_rows_equal
from tests.plan_checks import max_partition_fraction, find_unscalable_steps


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec(get_tokenizer_path(BYTE_TOKENIZER))


def reference_pieces(rows, capacity):
    """Yield each expected piece's doc_id, index, start, length and packed ids, using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(BYTE_TOKENIZER))
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    for (doc_id, _), encoding in zip(rows, encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        boundaries = [0, *reversed(range(len(ids), 0, -capacity))]
        for piece_index, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()


def validate_and_count_sequences(packed_pieces, capacity):
    """Assert that the sequences have no gaps and fit within ``capacity``, then return their count."""
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    return len(sequence_lengths)


def pack_and_validate(counts, most_cells=MAX_CELLS):
    packing = pack_histogram(counts, most_cells)
    packed_counts = np.zeros_like(counts)
    for configuration, num_sequences in packing.sequences.items():
        assert num_sequences > 0 and 0 < sum(map(math.prod, configuration)) < len(
            counts
        )
        for length, num_pieces in configuration:
            packed_counts[length] += num_sequences * num_pieces
    assert packed_counts.tolist() == counts.tolist()
    return packing


@cache
def fewest_sequences(lengths, capacity, room=0):
    def count_with_next_piece(index):
        remaining = lengths[:index] + lengths[index + 1 :]
        length = lengths[index]
        return (length > room) + fewest_sequences(
            remaining, capacity, (capacity if length > room else room) - length
        )

    return min(map(count_with_next_piece, range(len(lengths))), default=0)


@settings(deadline=None)
@given(st.lists(st.integers(1, 16), min_size=1, max_size=9), st.integers(0, 1000))
def test_knapsack_matches_brute_force(lengths, seed):
    prices = np.random.default_rng(seed).random(17)
    counts = np.bincount(lengths, minlength=17)
    subsets = [
        subset
        for size in range(len(lengths))
        for subset in itertools.combinations(lengths, size + 1)
    ]
    for max_length, bundles in zip(
        sorted(set(lengths)), Knapsack(counts).best(prices), strict=True
    ):
        selected_lengths = np.repeat(bundles >> 32, bundles & 0xFFFFFFFF)
        assert (
            selected_lengths.max() == max_length
            and selected_lengths.sum() <= 16
            and Counter(selected_lengths.tolist()) <= Counter(lengths)
        )
        best_value = max(
            prices[list(subset)].sum()
            for subset in subsets
            if max(subset) == max_length and sum(subset) <= 16
        )
        assert prices[selected_lengths].sum() == pytest.approx(best_value)


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 30), max_size=10), st.integers(1, 29))
def test_quantized_packing_assigns_every_piece_with_valid_lower_bound(
    lengths, most_cells
):
    counts = np.bincount(np.array(lengths, int), minlength=31)
    packing = pack_and_validate(counts, most_cells)
    assert packing.lower_bound <= fewest_sequences(tuple(sorted(lengths)), 30)
    assert packing.sequences.total() <= best_fit_decreasing(counts).total()


def test_quantized_packing_beats_best_fit_on_long_sequences():
    capacity = 32_003
    counts = np.bincount(
        np.random.default_rng(0).integers(6400, 16_000, 200_000), minlength=capacity + 1
    )
    packing = pack_and_validate(counts, most_cells=512)
    assert packing.sequences.total() < min(
        1.005 * packing.lower_bound, 0.96 * best_fit_decreasing(counts).total()
    )


@settings(deadline=None, max_examples=40)
@given(st.lists(st.integers(1, 30), max_size=11))
def test_optimum_is_between_lower_bound_and_packed_sequence_count(lengths):
    packing = pack_and_validate(np.bincount(np.array(lengths, int), minlength=31))
    optimum = fewest_sequences(tuple(sorted(lengths)), 30)
    assert packing.lower_bound <= optimum <= packing.sequences.total() <= optimum + 1


@pytest.mark.parametrize("times", [1, 10**9])
def test_lp_packing_is_optimal_on_best_fit_worst_case(times):
    counts = np.zeros(101, np.int64)
    counts[[51, 27, 26, 23]] = np.array([6, 6, 6, 12]) * times
    assert best_fit_decreasing(counts).total() == 11 * times
    assert solve_lp_relaxation(counts).amounts.sum() == pytest.approx(
        9 * times, rel=0.02
    )
    packing = pack_and_validate(counts)
    assert (
        packing.lower_bound == 9 * times
        and packing.sequences.total() == pytest.approx(9 * times, rel=1e-5)
    )


def test_packing_is_near_lower_bound_without_short_pieces():
    counts = np.bincount(
        np.random.default_rng(0).integers(50, 125, 100_000), minlength=257
    )
    packing = pack_and_validate(counts)
    assert (
        packing.sequences.total()
        < 1.001 * packing.lower_bound
        < 0.96 * best_fit_decreasing(counts).total()
    )


def test_packs_edge_case_rows(spark, codec):
    rows = [
        *make_edge_case_rows(),
        *(
            (200 + num_words, " the" * num_words)
            for num_words in (62, 63, 64, 127, 128)
        ),
    ]
    packed_pieces = assign_pieces_to_sequences(
        tokenize_and_split(make_corpus(spark, rows), codec, 2, 64), 64
    ).collect()
    assert_rows_equal(
        [(*piece[:4], bytes(piece.ids)) for piece in packed_pieces],
        reference_pieces(rows, 64),
    )
    assert (
        validate_and_count_sequences(packed_pieces, 64)
        <= math.ceil(sum(piece.length for piece in packed_pieces) / 64) + 1
    )
    assert (
        assign_pieces_to_sequences(
            tokenize_and_split(make_corpus(spark, []), codec, 2)
        ).collect()
        == []
    )


def test_packing_skewed_lengths_is_balanced_and_independent_of_input_order(
    spark, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    columns = (
        "id AS doc_id",
        "0 AS piece",
        "if(id % 2 = 0, 7, id % 31 + 1) AS length",
        "'x' AS turn",
        "'x' AS offset",
    )
    pieces_df = spark.range(4000).selectExpr(*columns)
    packed_df = assign_pieces_to_sequences(pieces_df, 32)
    assert (
        validate_and_count_sequences(packed_df.collect(), 32)
        and max_partition_fraction(packed_df) < 0.3
        and not find_unscalable_steps(packed_df)
    )
    assert_same_rows(
        assign_pieces_to_sequences(pieces_df.repartition(3), 32, slice_pieces=5),
        packed_df,
    )


def test_duplicate_pieces_are_spread_across_partitions(spark, configure):
    configure(
        {
            SLICE_ROWS_SETTING: 100,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
    packed_df = assign_pieces_to_sequences(
        spark.range(3000).selectExpr("1 AS doc_id", "0 AS piece", "10 AS length"), 32
    )
    assert (
        validate_and_count_sequences(packed_df.collect(), 32) == 1000
        and max_partition_fraction(packed_df) < 0.3
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        assign_pieces_to_sequences(
            spark.sql(
                "SELECT 1 AS doc_id, 0 AS piece, explode(array(NULL, 0, 5, 9)) AS length"
            ),
            8,
        )


def test_best_fit_pieces_on_sample_data(spark, sample_dir, sample_documents):
    report_df = best_fit_pieces(spark, sample_dir)
    assert ", ".join(map(" ".join, report_df.dtypes)) == (
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    )
    packed_pieces = report_df.collect()
    expected = reference_pieces(sample_documents, 1024)
    assert_rows_equal(
        [piece[:5] for piece in packed_pieces],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in expected],
    )
    counts = np.bincount([piece.length for piece in packed_pieces])
    assert validate_and_count_sequences(packed_pieces, 1024) <= min(
        best_fit_decreasing(counts).total(), counts @ np.arange(1025) / 1024 + 3
    )
