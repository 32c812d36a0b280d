from __future__ import annotations

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.models import Unigram

from bracketloom.llm.pieces import STRETCH_BYTES, PieceVocabulary
from bracketloom.llm.queries import document_token_counts
from bracketloom.llm.ragged import Ragged
from bracketloom.llm.token_counts import (
    PrefixTrie,
    count_tokens,
    aggregate_token_counts,
)
from tests.llm.corpora import make_edge_case_rows, make_corpus, assert_rows_equal

# These scores sum without floating-point error, so many segmentations tie.
TIED_SCORE_VOCABULARY = PieceVocabulary(
    [" ", "  ", " a", "a", "b", "ab", "aba", "th", "é"],
    [-1, -2, -2, -1, -1, -2, -3.5, -1, -4],
)


def best_segmentation(content):
    """Return the token count and score of the best segmentation, using Viterbi over the unsplit bytes."""
    scores = dict(
        zip(TIED_SCORE_VOCABULARY.pieces, TIED_SCORE_VOCABULARY.scores.tolist())
    )
    best = [(0.0, 0)]
    for end in range(1, len(content) + 1):
        candidates = [
            (best[start], scores.get(content[start:end], -math.inf))
            for start in range(max(0, end - 3), end)
        ]
        best.append(
            max(
                (score + piece_score, neg_count - 1)
                for (score, neg_count), piece_score in candidates
            )
        )
    return -best[-1][1], best[-1][0]


@settings(deadline=None)
@given(
    st.sets(
        st.text("ab é?", min_size=1, max_size=7).map(str.encode),
        min_size=1,
        max_size=20,
    ).map(sorted)
)
def test_trie_has_one_node_per_prefix_and_finds_best_segmentations(words):
    trie = PrefixTrie(Ragged.of_bytes(words))
    assert len(trie.symbols) == len(
        {word[:end] for word in words for end in range(len(word) + 1)}
    )
    assert list(zip(*trie.best_segmentations(TIED_SCORE_VOCABULARY))) == list(
        map(best_segmentation, words)
    )


def test_edge_case_rows(spark):
    rows = [*make_edge_case_rows(), (200, "a▁a   ")]
    rows += enumerate(
        (
            pattern * (3 * STRETCH_BYTES + delta)
            for pattern in (" ", "aba", "é")
            for delta in (-1, 0)
        ),
        201,
    )
    counts_df = count_tokens(make_corpus(spark, rows), TIED_SCORE_VOCABULARY).select(
        "doc_id", "n_tokens", "log_probability"
    )
    normalized_rows = [
        (doc_id, f" {text}".replace("▁", " ").encode() if text else b"")
        for doc_id, text in rows
    ]
    assert_rows_equal(
        counts_df.collect(),
        [(doc_id, *best_segmentation(content)) for doc_id, content in normalized_rows],
    )


def test_aggregates_token_counts_by_group(spark):
    docs_df = make_corpus(spark, [(1, "a"), (1, "a a"), (None, "th"), (2, None)])
    assert_rows_equal(
        aggregate_token_counts(docs_df, TIED_SCORE_VOCABULARY, ["doc_id"]).collect(),
        [(1, 2, 4, 3), (None, 1, 2, 2), (2, 1, 0, 0)],
    )


def test_empty_table(spark):
    assert count_tokens(make_corpus(spark, []), TIED_SCORE_VOCABULARY).collect() == []


def test_rejects_pieces_spanning_word_boundaries():
    with pytest.raises(ValueError, match="across words"):
        PieceVocabulary(["of the"], [-1.0])


def test_report_matches_tokenizers_unigram_model(
    spark, sample_dir, sample_documents, vocabulary
):
    def format_piece(piece):
        return (
            f"<0x{piece[0]:02X}>"
            if len(piece) == 1 and not piece.isascii()
            else piece.decode()
        )

    scored_pieces = [
        ("<unk>", 0.0),
        *zip(map(format_piece, vocabulary.pieces), vocabulary.scores.tolist()),
    ]
    reference_tokenizer = Tokenizer(Unigram(scored_pieces, 0, byte_fallback=True))
    actual = (
        document_token_counts(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, len(reference_tokenizer.encode(f" {text}")))
            for doc_id, text in sample_documents
        ],
    )


def serialize_unigram_model(scores):
    """Serialize a SentencePiece unigram model as protobuf, with one (text, score, type) record per piece."""
    normal_type, unknown_type, content = 1, 2, b""
    for piece, score in {"<unk>": 0.0, **scores}.items():
        text = piece.encode()
        piece_type = unknown_type if piece == "<unk>" else normal_type
        record = (
            bytes([0x0A, len(text)])
            + text
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type)
        )
        content += bytes([0x0A, len(record)]) + record
    return content


def test_loaded_unigram_model_preserves_scores_and_matches_sentencepiece_counts(
    spark, tmp_path
):
    # Synthetic vocabulary for this test.
    scores = {
        "▁": -2.5,
        "a": -2.25,
        "b": -3.125,
        "▁a": -1.5,
        "ab": -1.75,
        "▁ab": -7.5,
        "bab": -2.0625,
    }
    path = tmp_path / "unigram.model"
    path.write_bytes(serialize_unigram_model(scores))
    vocabulary = PieceVocabulary.from_sentencepiece(str(path))
    reference_tokenizer = SentencePieceProcessor(model_file=str(path))
    assert vocabulary.scores[: len(scores)].tolist() == list(scores.values())
    rows = list(enumerate(["a", "ab", "abab", "b bab abba", "aab bbb ababab"]))
    actual = (
        count_tokens(make_corpus(spark, rows), vocabulary)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert_rows_equal(
        actual,
        [(doc_id, len(reference_tokenizer.encode(text))) for doc_id, text in rows],
    )
