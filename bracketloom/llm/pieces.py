"""A fixed vocabulary of subword pieces with unigram scores, and the segmentation lattices built from it."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from bracketloom.llm.ragged import run_offsets

# SentencePiece encodes a space as this character.
WORD_BOUNDARY_MARKER = "▁"

# Shorter words are processed as a batch, one byte at a time. Longer ones are processed individually, in chunks of this size.
STRETCH_BYTES = 1 << 12


class Lattice(NamedTuple):
    """A segmentation lattice in which edge ``i`` goes from ``source[i]`` to ``target[i]`` with label ``piece[i]``.

    Every word starts at node 0. Edges are sorted by target depth, and ``levels`` holds the offset of each depth.
    """

    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    levels: np.ndarray

    def by_depth(self) -> Iterator[slice]:
        offsets = self.levels.tolist()
        return map(slice, offsets, offsets[1:])


def _as_log_probabilities(scores: np.ndarray, pieces: Sequence[str]) -> np.ndarray:
    """Return unigram scores unchanged, or convert a BPE model's integer ranks to log probabilities by Zipf's law."""
    if (scores != np.round(scores)).any():
        return scores
    # BPE models rank whitespace runs last so that they merge last, but they are as frequent as top-ranked pieces.
    ranks = np.where(
        [piece.isspace() for piece in pieces],
        100,
        np.argsort(np.argsort(-scores, kind="stable")),
    )
    weights = 1 / (ranks + 10)
    return np.log(weights / weights.sum())


class PieceVocabulary:
    """Subword pieces stored as UTF-8 bytes, with natural-log probabilities.

    Missing single bytes are added as fallback pieces, scored ``fallback_penalty`` below the lowest score, so that
    every text can be segmented. Spaces are allowed only at the start of a piece or as the entire piece.
    """

    def __init__(
        self,
        pieces: Sequence[str],
        log_probabilities: Sequence[float],
        fallback_penalty: float = 10.0,
    ):
        if any(" " in piece.lstrip(" ") or not piece for piece in pieces):
            raise ValueError("Pieces must not be empty or reach across words.")
        piece_scores = dict(
            zip((piece.encode() for piece in pieces), log_probabilities, strict=True)
        )
        fallback_score = min(log_probabilities, default=0.0) - fallback_penalty
        piece_scores |= {
            bytes([byte]): piece_scores.get(bytes([byte]), fallback_score)
            for byte in range(256)
        }
        self.pieces = list(piece_scores)
        self.scores = np.array(list(piece_scores.values()), np.float64)
        self._longest = max(map(len, piece_scores))

        # Build a trie of the reversed pieces. Transition i, keyed by state and byte, leads to state i + 1.
        transitions: dict[int, int] = {}
        piece_by_state = {}
        for piece_id, piece in enumerate(self.pieces):
            state = 0
            for byte in reversed(piece):
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            piece_by_state[state] = piece_id
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.array(
            [piece_by_state.get(state, -1) for state in range(len(transitions) + 1)],
            np.int32,
        )

    @classmethod
    def from_sentencepiece(cls, path: str) -> PieceVocabulary:
        """Load the regular pieces and their scores from a SentencePiece model. The file is read only on the driver."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(check(piece_id) for check in special_checks)
        ]
        pieces = [
            piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in model.id_to_piece(ids)
        ]
        return cls(
            pieces,
            _as_log_probabilities(
                np.array([model.get_score(piece_id) for piece_id in ids]), pieces
            ),
        )

    def lattice(
        self, symbols: np.ndarray, parents: np.ndarray, depths: np.ndarray
    ) -> Lattice:
        """Build the lattice of all pieces ending at each node of a word trie, where a node appends a byte to its parent."""
        targets = np.arange(1, len(symbols))
        cursors = targets
        states = np.zeros(len(targets), np.int64)
        edges = [np.zeros((3, 0), np.int64)]
        while len(targets):
            states = self._steps.get_indexer(states << 8 | symbols[cursors]) + 1
            active = np.flatnonzero(states)
            targets = targets[active]
            cursors = parents[cursors[active]]
            states = states[active]
            piece_ids = self._piece_at[states]
            matched = np.flatnonzero(piece_ids >= 0)
            edges.append(
                np.stack([cursors[matched], targets[matched], piece_ids[matched]])
            )
        source, target, piece = np.concatenate(edges, axis=1)
        depth = depths.astype(np.min_scalar_type(depths.max()))[target]
        order = np.argsort(depth, kind="stable")
        return Lattice(
            source[order], target[order], piece[order], run_offsets(depth[order])
        )

    def stretch(
        self, word: np.ndarray, start: int
    ) -> tuple[slice, np.ndarray, np.ndarray, np.ndarray]:
        """Find the pieces that end in the ``STRETCH_BYTES`` chunk of ``word`` at ``start``, sorted by end position.

        Returns the slice of byte boundaries they span, their sources and targets relative to it, and the piece ids.
        """
        window_start = max(0, start - self._longest + 1)
        symbols = np.append(0, word[window_start : start + STRETCH_BYTES])
        nodes = np.arange(len(symbols))
        *edges, levels = self.lattice(symbols, np.maximum(nodes - 1, 0), nodes)
        return slice(window_start, window_start + len(nodes)), *(
            column[levels[start - window_start] :] for column in edges
        )
