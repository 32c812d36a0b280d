"""Count unigram tokens without materializing them, using dynamic programming over a trie of distinct pre-tokens."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, Columns, map_texts
from bracketloom.llm.pieces import STRETCH_BYTES, WORD_BOUNDARY_MARKER, PieceVocabulary
from bracketloom.llm.ragged import Ragged, lengths_to_offsets
from bracketloom.llm.words import SPACE, EncodedWords, split_before

_TRIE_BYTES = MEGABYTE // 4


class PrefixTrie:
    """A trie of sorted, non-empty words, with one node per distinct prefix. Node 0 is the root (the empty prefix).

    Attributes:
        symbols: The byte that each node appends to the prefix of its parent in ``parents``.
        depths: The length of each node's prefix.
        terminals: The node at which each word ends.
    """

    def __init__(self, words: Ragged):
        lengths = words.lengths
        positions = words.positions()
        prev_word_lengths = np.repeat(np.append(0, lengths[:-1]), lengths)
        prev_word_bytes = words.values[np.arange(len(positions)) - prev_word_lengths]
        cum_mismatches = lengths_to_offsets(
            (positions >= prev_word_lengths) | (words.values != prev_word_bytes)
        )
        is_new = cum_mismatches[1:] > np.repeat(
            cum_mismatches[words.offsets[:-1]], lengths
        )
        # Within each depth, bytes that share a node are adjacent, so a cumulative sum assigns the node ids.
        depth_order = np.argsort(
            positions.astype(np.min_scalar_type(lengths.max())), kind="stable"
        )
        nodes = np.empty(len(positions), np.int64)
        nodes[depth_order] = np.cumsum(is_new[depth_order])
        node_offsets = depth_order[is_new[depth_order]]
        self.symbols = np.append(0, words.values[node_offsets])
        self.parents = np.append(
            0, np.where(positions[node_offsets] > 0, nodes[node_offsets - 1], 0)
        )
        self.depths = np.append(0, positions[node_offsets] + 1)
        self.terminals = nodes[words.offsets[1:] - 1]

    def best_segmentations(
        self, vocabulary: PieceVocabulary
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's Viterbi token count and log probability. Shared prefixes are scored only once."""
        lattice = vocabulary.lattice(self.symbols, self.parents, self.depths)
        weights = vocabulary.scores[lattice.piece]
        scores = np.where(self.depths > 0, -np.inf, 0.0)
        counts = self.depths.copy()
        for edges in lattice.by_depth():
            source = lattice.source[edges]
            target = lattice.target[edges]
            path_scores = scores[source] + weights[edges]
            np.maximum.at(scores, target, path_scores)
            is_best = path_scores == scores[target]
            np.minimum.at(counts, target[is_best], counts[source[is_best]] + 1)
        return counts[self.terminals], scores[self.terminals]


def _viterbi_long_word(
    word: np.ndarray, vocabulary: PieceVocabulary
) -> tuple[int, float]:
    """Return the Viterbi token count and log probability of a single word of any length.

    The word is processed in chunks, carrying over only the scores that the next chunk's pieces can reach.
    """
    counts, scores, first_node = [0], [0.0], 0
    for start in range(0, len(word), STRETCH_BYTES):
        nodes, sources, targets, piece_ids = vocabulary.stretch(word, start)
        n_dropped = nodes.start - first_node
        n_new = nodes.stop - start - 1
        first_node = nodes.start
        counts = counts[n_dropped:] + [0] * n_new
        scores = scores[n_dropped:] + [-math.inf] * n_new
        for source, target, weight in zip(
            sources.tolist(), targets.tolist(), vocabulary.scores[piece_ids].tolist()
        ):
            path_score = scores[source] + weight
            if path_score >= scores[target] and (
                path_score > scores[target] or counts[source] < counts[target]
            ):
                counts[target], scores[target] = counts[source] + 1, path_score
    return counts[-1], scores[-1]


def _pre_tokenize(texts: Ragged) -> EncodedWords:
    """Split texts into words with their leading spaces. As in SentencePiece, non-empty texts get a prefix space."""
    texts = Ragged.from_binary(
        pc.replace_substring(texts.to_binary(), WORD_BOUNDARY_MARKER, " ")
    )
    is_nonempty = texts.lengths > 0
    prefixed = np.insert(texts.values, texts.offsets[:-1][is_nonempty], SPACE)
    return split_before(
        Ragged(prefixed, lengths_to_offsets(texts.lengths + is_nonempty)),
        prefixed == SPACE,
        unless_after=b" ",
    )


def count_tokens(
    docs_df: DataFrame, vocabulary: PieceVocabulary, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Count the tokens in the most probable segmentation of each full ``text``, in a single scan.

    Ties go to the segmentation with the fewest tokens. Out-of-vocabulary characters fall back to one token
    per byte. Null and empty texts have zero tokens. Duplicate rows and rows with null ids are preserved.

    Returns:
        The ``carry`` columns, n_bytes, n_pre_tokens, n_tokens, and the segmentation's log_probability (natural log).
    """

    def count_batch(texts: Ragged) -> Columns:
        words = _pre_tokenize(texts)
        counts = np.zeros(len(words.distinct), np.int64)
        scores = np.zeros(len(words.distinct))
        is_long = words.distinct.lengths > STRETCH_BYTES
        sorted_codes = pc.sort_indices(words.distinct.to_binary()).to_numpy()
        for code in np.flatnonzero(is_long):
            counts[code], scores[code] = _viterbi_long_word(
                words.distinct[code], vocabulary
            )
        pending_codes = sorted_codes[~is_long[sorted_codes]]
        for chunk in words.distinct.take(pending_codes).portions(_TRIE_BYTES):
            codes, pending_codes = np.split(pending_codes, [len(chunk)])
            counts[codes], scores[codes] = PrefixTrie(chunk).best_segmentations(
                vocabulary
            )
        return {
            "n_bytes": texts.lengths,
            "n_pre_tokens": words.codes.lengths,
            "n_tokens": words.totals(counts),
            "log_probability": words.totals(scores),
        }

    output_schema = (
        "n_bytes long, n_pre_tokens long, n_tokens long, log_probability double"
    )
    return map_texts(
        docs_df, count_batch, output_schema, carry, batch_bytes=8 * MEGABYTE
    )


def aggregate_token_counts(
    docs_df: DataFrame, vocabulary: PieceVocabulary, group_cols: Sequence[str]
) -> DataFrame:
    """Count documents, bytes and tokens per group, such as source or language. Null keys form their own group."""
    totals = [F.sum(name).alias(name) for name in ("n_bytes", "n_tokens")]
    return (
        count_tokens(docs_df, vocabulary, carry=group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_docs"), *totals)
    )
