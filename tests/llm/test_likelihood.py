from __future__ import annotations

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketloom.llm.likelihood import (
    LongWordLattice,
    WordLattices,
    score_documents,
    train_language_model,
)
from bracketloom.llm.pieces import STRETCH_BYTES, PieceVocabulary
from bracketloom.llm.queries import document_likelihood
from bracketloom.llm.ragged import Ragged
from tests.llm.corpora import make_edge_case_rows, make_corpus, measure_peak_memory

SMALL_VOCABULARY = PieceVocabulary(
    [" ", " a", "a", "b", "ab", "ba", "aba", " ab", "é"], -np.linspace(1.1, 4.3, 9)
)


def enumerate_segmentations(content):
    """Yield every segmentation of the bytes as a list of SMALL_VOCABULARY piece IDs."""
    if not content:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if content.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(content[len(piece) :])
            )


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), b""]


def assert_counts_match_reference(actual, rows, training_texts):
    counts = Counter(token for text in training_texts for token in tokenize_text(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text in rows:
        frequencies = [counts[token] for token in tokenize_text(text)]
        expected.append(
            (
                str(doc_id),
                len(frequencies),
                sum(map(bool, frequencies)),
                sum(math.log10((n + 0.5) / smoothed_total) for n in frequencies),
            )
        )
    actual = sorted(
        (str(row.doc_id), row.n_tokens, row.n_known, row.base_score) for row in actual
    )
    assert actual == [
        (*row[:3], pytest.approx(row[3], rel=1e-9)) for row in sorted(expected)
    ]
    return counts


@settings(deadline=None)
@given(
    st.lists(
        st.text("abé?", min_size=1, max_size=6).map(str.encode), min_size=1, max_size=5
    )
)
def test_lattice_sums_over_all_segmentations(words):
    lattices = WordLattices(
        Ragged.of_bytes(words), SMALL_VOCABULARY, SMALL_VOCABULARY.scores
    )
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    marginals = []
    for frequency, word in enumerate(words, 1):
        segmentations = [
            (piece_ids, math.exp(SMALL_VOCABULARY.scores[piece_ids].sum()))
            for piece_ids in enumerate_segmentations(b" " + word)
        ]
        marginals.append(sum(probability for _, probability in segmentations))
        for piece_ids, probability in segmentations:
            np.add.at(
                expected_counts, piece_ids, frequency * probability / marginals[-1]
            )
    assert lattices.log_probabilities() == pytest.approx(np.log(marginals))
    assert lattices.expected_uses(np.arange(1, len(words) + 1)) == pytest.approx(
        expected_counts
    )


@pytest.mark.parametrize(
    "letters", [1, STRETCH_BYTES - 1, STRETCH_BYTES, 3 * STRETCH_BYTES + 1]
)
def test_chunked_lattice_matches_full_lattice(letters):
    words = Ragged.of_bytes(["".join(random.Random(0).choices("ab", k=letters))])
    frequencies = np.array([3])
    chunked_lattice = LongWordLattice(
        words[0], SMALL_VOCABULARY, SMALL_VOCABULARY.scores
    )
    full_lattice = WordLattices(words, SMALL_VOCABULARY, SMALL_VOCABULARY.scores)
    assert chunked_lattice.log_probabilities() == pytest.approx(
        full_lattice.log_probabilities(), rel=1e-12
    )
    assert chunked_lattice.expected_uses(frequencies) == pytest.approx(
        full_lattice.expected_uses(frequencies)
    )


def test_long_word_lattice_uses_bounded_memory_per_byte(vocabulary):
    def measure_lattice_memory(num_bytes):
        return measure_peak_memory(
            lambda: LongWordLattice(
                np.full(num_bytes, ord("-"), np.uint8), vocabulary, vocabulary.scores
            )
        )

    assert measure_lattice_memory(
        3 * STRETCH_BYTES
    ) + 20 * 4 * STRETCH_BYTES > measure_lattice_memory(7 * STRETCH_BYTES)


def test_handles_edge_case_rows(spark, vocabulary):
    rows = make_edge_case_rows()
    training_rows = rows[:6] + rows[9:11]
    model = train_language_model(make_corpus(spark, training_rows), vocabulary)
    scored_rows = score_documents(
        make_corpus(spark, rows), model, block_bytes=300_000
    ).collect()
    assert_counts_match_reference(
        scored_rows, rows, [text for _, text in training_rows]
    )
    assert np.exp(model.scores).sum() + math.exp(model.end_score) == pytest.approx(1)

    scores = dict(zip(vocabulary.pieces, model.scores))

    @cache
    def compute_log_marginal(word):
        forward = [0.0]
        for end in range(1, len(word) + 1):
            starts = [
                start
                for start in range(max(0, end - 48), end)
                if word[start:end] in scores
            ]
            forward.append(
                np.logaddexp.reduce(
                    [forward[start] + scores[word[start:end]] for start in starts]
                )
            )
        return forward[-1]

    expected = [
        sum(compute_log_marginal(b" " + word) for word in tokenize_text(text)[:-1])
        + model.end_score
        for _, text in rows
    ]
    assert sorted(row.score * math.log(10) for row in scored_rows) == pytest.approx(
        sorted(expected), rel=1e-9
    )


def test_score_adaptation_improves_held_out_likelihood(
    spark, vocabulary, sample_documents
):
    training_df = make_corpus(spark, sample_documents[:200])
    held_out_df = make_corpus(spark, sample_documents[200:300])
    baseline_model, adapted_model = (
        train_language_model(training_df, vocabulary, passes) for passes in (0, 2)
    )
    assert np.ptp(baseline_model.scores - vocabulary.scores) < 1e-9
    baseline_score, adapted_score = (
        score_documents(held_out_df, model).toPandas()["score"].sum()
        for model in (baseline_model, adapted_model)
    )
    assert 0.8 * baseline_score < adapted_score < 0


def test_handles_empty_input(spark):
    untrained_model = train_language_model(make_corpus(spark, []), SMALL_VOCABULARY)
    assert score_documents(make_corpus(spark, []), untrained_model).collect() == []
    rows = [(1, "ab"), (2, None)]
    scored_rows = score_documents(make_corpus(spark, rows), untrained_model).collect()
    assert_counts_match_reference(scored_rows, rows, [])
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_sample_report_matches_reference_counts(spark, sample_dir, sample_documents):
    held_out_ids = {
        doc_id
        for doc_id, _ in sample_documents
        if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    training_texts = [
        text for doc_id, text in sample_documents if doc_id not in held_out_ids
    ]
    scored_rows = document_likelihood(spark, sample_dir).collect()
    counts = assert_counts_match_reference(
        scored_rows, sample_documents, training_texts
    )
    assert {row.doc_id for row in scored_rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in scored_rows} == {counts.total()}
