"""Language model scoring: compute a text's marginal probability over all subword segmentations.

Texts are split on ASCII whitespace and ASCII letters are lowercased. Each word is prefixed with a space,
and an end-of-sequence (EOS) token follows the last word. Pieces never cross word boundaries, so the marginal
probability factorizes over words and only one lattice is needed per distinct word in a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import (
    MEGABYTE,
    DocumentBlock,
    PartitionedCorpus,
    Columns,
    map_texts,
)
from bracketloom.llm.pieces import STRETCH_BYTES, PieceVocabulary
from bracketloom.llm.ragged import Ragged
from bracketloom.llm.words import SPACE, EncodedWords, lower_ascii, split_words
from bracketloom.session import get_shuffle_partitions
from bracketloom.sources.workspace import materialize

_BLOCK_BYTES = 8 * MEGABYTE
_LATTICE_BYTES = MEGABYTE // 8


class WordLattices:
    """Segmentation lattices for a batch of space-prefixed words, with their forward log probabilities."""

    def __init__(self, words: Ragged, vocabulary: PieceVocabulary, scores: np.ndarray):
        prefixed = Ragged(
            np.insert(words.values, words.offsets[:-1], SPACE),
            words.offsets + np.arange(len(words) + 1),
        )
        depths = np.append(0, prefixed.positions() + 1)
        parents = np.where(depths > 1, np.arange(len(depths)) - 1, 0)
        self._spaced = prefixed
        self._piece_count = len(scores)
        self._lattice = lattice = vocabulary.lattice(
            np.append(0, prefixed.values), parents, depths
        )
        self._weights = scores[lattice.piece]
        self._forward = forward = np.append(0.0, np.full(len(prefixed.values), -np.inf))
        for edges in lattice.by_depth():
            np.logaddexp.at(
                forward,
                lattice.target[edges],
                forward[lattice.source[edges]] + self._weights[edges],
            )

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log of each word's marginal probability over all segmentations."""
        return self._forward[self._spaced.offsets[1:]]

    def expected_uses(self, frequencies: np.ndarray) -> np.ndarray:
        """Return each piece's expected count over all segmentations, weighted by the word ``frequencies``."""
        source, target, piece, _ = self._lattice
        backward = np.full(len(self._forward), -np.inf)
        backward[self._spaced.offsets[1:]] = (
            np.log(frequencies) - self.log_probabilities()
        )
        for edges in reversed(list(self._lattice.by_depth())):
            np.logaddexp.at(
                backward, source[edges], backward[target[edges]] + self._weights[edges]
            )
        return np.bincount(
            piece,
            np.exp(self._forward[source] + self._weights + backward[target]),
            self._piece_count,
        )


def _propagate_log_sums(
    log_sums: np.ndarray, source: np.ndarray, target: np.ndarray, weights: np.ndarray
) -> None:
    """Propagate log-space sums along the edges in order, updating ``log_sums`` in place."""
    values = log_sums.tolist()
    for src, dst, weight in zip(source.tolist(), target.tolist(), weights.tolist()):
        current = values[dst]
        incoming = values[src] + weight
        values[dst] = (current if current > incoming else incoming) + math.log1p(
            math.exp(-abs(current - incoming))
        )
    log_sums[:] = values


class LongWordLattice:
    """Equivalent of ``WordLattices`` for a single word of any length.

    Stores one forward sum per byte, but holds the edges of only one chunk at a time.
    """

    def __init__(
        self, word: np.ndarray, vocabulary: PieceVocabulary, scores: np.ndarray
    ):
        self._word = np.insert(word, 0, SPACE)
        self._vocabulary = vocabulary
        self._scores = scores
        self._starts = range(0, len(self._word), STRETCH_BYTES)
        self._forward = np.full(len(self._word) + 1, -np.inf)
        self._forward[0] = 0
        for start in self._starts:
            nodes, source, target, piece = vocabulary.stretch(self._word, start)
            _propagate_log_sums(self._forward[nodes], source, target, scores[piece])

    def log_probabilities(self) -> np.ndarray:
        return self._forward[-1:]

    def expected_uses(self, frequencies: np.ndarray) -> np.ndarray:
        backward = np.full(len(self._forward), -np.inf)
        counts = np.zeros(len(self._scores))
        backward[-1:] = np.log(frequencies) - self.log_probabilities()
        for start in reversed(self._starts):
            nodes, source, target, piece = self._vocabulary.stretch(self._word, start)
            _propagate_log_sums(
                backward[nodes], target[::-1], source[::-1], self._scores[piece[::-1]]
            )
            np.add.at(
                counts,
                piece,
                np.exp(
                    self._forward[nodes][source]
                    + self._scores[piece]
                    + backward[nodes][target]
                ),
            )
        return counts


def _build_lattices(
    words: Ragged, vocabulary: PieceVocabulary, scores: np.ndarray
) -> Iterator[tuple[np.ndarray, WordLattices | LongWordLattice]]:
    """Yield (word indices, lattice) pairs that cover all words with lattices of bounded size."""
    is_long = words.lengths > STRETCH_BYTES
    remaining = np.flatnonzero(~is_long)
    for batch in words.take(remaining).portions(_LATTICE_BYTES):
        indices, remaining = np.split(remaining, [len(batch)])
        yield indices, WordLattices(batch, vocabulary, scores)
    for indices in np.argwhere(is_long):
        yield indices, LongWordLattice(words[indices[0]], vocabulary, scores)


@dataclass(frozen=True)
class LanguageModel:
    """A unigram model over a fixed subword vocabulary, with the word counts of its training corpus.

    Attributes:
        scores: The natural-log probability of each piece, normalized jointly with the EOS ``end_score``.
        word_counts: A materialized DataFrame with columns word and n.
        texts: The number of training texts, which is also the number of EOS tokens.
        tokens: The total number of words and EOS tokens, of which ``distinct_tokens`` are distinct.
    """

    vocabulary: PieceVocabulary
    scores: np.ndarray
    end_score: float
    word_counts: DataFrame
    texts: int
    tokens: int
    distinct_tokens: int


def _words(texts: Ragged) -> EncodedWords:
    return split_words(lower_ascii(texts))


def _count_words(texts: Ragged) -> Columns:
    words = _words(texts)
    return {"word": words.distinct.to_binary(), "n": words.frequencies()}


def _expected_piece_counts(
    word_counts: DataFrame, vocabulary: PieceVocabulary, scores: np.ndarray
) -> np.ndarray:
    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(scores))
        for batch in batches:
            frequencies = batch["n"].to_numpy()
            for indices, lattice in _build_lattices(
                Ragged.from_binary(batch["word"]), vocabulary, scores
            ):
                counts += lattice.expected_uses(frequencies[indices])
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts != 0]}
        )

    partial_counts = word_counts.mapInArrow(
        compute_partial_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(scores)
    )


def train_language_model(
    docs: DataFrame,
    vocabulary: PieceVocabulary,
    iterations: int = 2,
    prior_weight: float = 1000.0,
) -> LanguageModel:
    """Count the words in ``text`` and fit the piece scores with expectation-maximization (EM).

    The set of pieces is fixed. Each iteration sets a piece's weight to its expected count plus ``prior_weight``
    times its prior probability under the vocabulary's scores. With zero ``iterations`` or no words, piece
    probabilities stay proportional to the prior. A null text contributes only an EOS token, and rows are
    not deduplicated.
    """
    partial_counts = map_texts(
        docs, _count_words, "word binary, n long", carry=(), batch_bytes=_BLOCK_BYTES
    )
    by_word = partial_counts.repartition(
        get_shuffle_partitions(docs.sparkSession), "word"
    ).groupBy("word")
    word_counts = materialize(by_word.agg(F.sum("n").alias("n")), "word-counts")
    n_distinct_words, n_words = word_counts.agg(
        F.count("*"), F.coalesce(F.sum("n"), F.lit(0))
    ).first()
    n_texts = docs.count()

    prior = np.exp(vocabulary.scores - np.logaddexp.reduce(vocabulary.scores))
    weights = (n_words + prior_weight) * prior
    eos_weight = n_texts + 1
    for _ in range(iterations):
        scores = np.log(weights / (weights.sum() + eos_weight))
        weights = (
            _expected_piece_counts(word_counts, vocabulary, scores)
            + prior_weight * prior
        )
    total = weights.sum() + eos_weight
    return LanguageModel(
        vocabulary=vocabulary,
        scores=np.log(weights / total),
        end_score=math.log(eos_weight / total),
        word_counts=word_counts,
        texts=n_texts,
        tokens=n_words + n_texts,
        distinct_tokens=n_distinct_words + (n_texts > 0),
    )


def _build_count_lookup_keys(block: DocumentBlock) -> Columns:
    distinct = _words(block.texts).distinct
    codes = np.arange(len(distinct))
    return {
        "block": np.full_like(codes, block.number),
        "code": codes,
        "word": distinct.to_binary(),
    }


def score_documents(
    docs: DataFrame, model: LanguageModel, block_bytes: int = _BLOCK_BYTES
) -> DataFrame:
    """Score each full text in ``docs`` (doc_id, text) with the lattice model and a word-count baseline.

    The word counts stay distributed and are joined to each block's distinct words. A null or empty text is
    scored as a single EOS token. Duplicate rows and rows with null ids each produce a result.
    Empty input produces empty output.

    Returns:
        doc_id; n_tokens, the number of words plus EOS; n_known, the number of those seen in training;
        base_score, the sum of log10((count + 0.5) / (tokens + 0.5 * (distinct tokens + 1))); score, the log10
        of the text's marginal probability under the lattice model; and that model's per-token perplexity.
    """
    vocabulary = model.vocabulary
    scores = model.scores
    eos_score = model.end_score
    eos_count = model.texts
    smoothed_total = model.tokens + 0.5 * (model.distinct_tokens + 1)

    def score_block(block: DocumentBlock, known_counts: pa.Table) -> Columns:
        words = _words(block.texts)
        counts = np.zeros(len(words.distinct), np.int64)
        counts[known_counts["code"].to_numpy()] = known_counts["n"].to_numpy()
        base_scores = np.log10((np.append(counts, eos_count) + 0.5) / smoothed_total)
        word_log_probs = np.zeros(len(words.distinct))
        for indices, lattice in _build_lattices(words.distinct, vocabulary, scores):
            word_log_probs[indices] = lattice.log_probabilities()
        n_tokens = words.codes.lengths + 1
        log_probability = words.totals(word_log_probs) + eos_score
        with np.errstate(over="ignore"):
            perplexity = np.exp(-log_probability / n_tokens)
        return {
            "n_tokens": n_tokens,
            "n_known": words.totals(counts > 0) + (eos_count > 0),
            "base_score": words.totals(base_scores) + base_scores[-1],
            "score": log_probability / math.log(10),
            "perplexity": perplexity,
        }

    blocks = PartitionedCorpus(docs, block_bytes)
    known_counts = (
        blocks.map(_build_count_lookup_keys, "block int, code int, word binary")
        .join(model.word_counts, "word")
        .drop("word")
    )
    output_schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return blocks.map_with(known_counts, score_block, output_schema, per_text=True)
