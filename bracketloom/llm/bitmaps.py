"""Bitmap filter that prunes dissimilar set pairs with no false negatives (Sandes et al., 2020).

A bitmap uses a few bits per set element, and each element toggles one bit. Shared elements toggle the same bits, so
the Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.
"""

from __future__ import annotations

from itertools import product
from typing import NamedTuple

import numpy as np

from bracketloom.llm.ragged import Ragged, lengths_to_offsets

_MEMBERS_PER_WORD = 32
_PAIR_BATCH_SIZE = 1 << 16


class Bitmaps(NamedTuple):
    """Set ``sizes`` and bitmaps, each bitmap stored as a power-of-two number of 64-bit ``words``."""

    sizes: np.ndarray
    words: Ragged

    @classmethod
    def of(cls, sets: Ragged) -> Bitmaps:
        """Build bitmaps from sets of 64-bit hashes."""
        widths = 1 << np.ceil(
            np.log2(np.maximum(sets.lengths / _MEMBERS_PER_WORD, 1))
        ).astype(np.int64)
        offsets = lengths_to_offsets(widths)
        rows = sets.row_numbers()
        words = np.zeros(offsets[-1], np.uint64)
        word_indices = (sets.values >> 6).view(np.int64) % widths[rows]
        np.bitwise_xor.at(
            words, offsets[rows] + word_indices, np.uint64(1) << (sets.values & 63)
        )
        return cls(sets.lengths, Ragged(words, offsets))

    def with_a_chance(
        self, left: np.ndarray, right: np.ndarray, labels: np.ndarray, percent: int
    ) -> np.ndarray:
        """Return a mask of the sets that appear in a candidate pair between ``left`` and ``right``.

        A pair is a candidate if its labels differ and its Jaccard similarity may reach ``percent``.
        """
        widths = self.words.lengths
        is_candidate = np.zeros(len(labels), bool)
        by_width = (
            [indices[widths[indices] == width] for width in np.unique(widths[indices])]
            for indices in (left, right)
        )
        for rows, columns in product(*by_width):
            smaller, larger = sorted(
                (self.sizes[rows], self.sizes[columns]), key=np.min
            )
            if 100 * smaller.max() >= percent * larger.min():
                self._mark(rows, columns, labels, percent, is_candidate)
        return is_candidate

    def _mark(
        self,
        rows: np.ndarray,
        columns: np.ndarray,
        labels: np.ndarray,
        percent: int,
        is_candidate: np.ndarray,
    ) -> None:
        width = self.words.lengths[[rows[0], columns[0]]].min()
        batch_size = 1 + _PAIR_BATCH_SIZE // len(columns)
        row_words = self._folded(rows, width)
        column_words = self._folded(columns, width)
        for start in range(0, len(rows), batch_size):
            batch = rows[start : start + batch_size, None]
            hamming_distance = np.zeros((len(batch), len(columns)), np.int32)
            for row_word, column_word in zip(
                row_words[:, start : start + batch_size, None], column_words
            ):
                hamming_distance += np.bitwise_count(row_word ^ column_word)
            max_distance = (
                (100 - percent)
                * (self.sizes[batch] + self.sizes[columns])
                // (100 + percent)
            )
            pair_mask = (hamming_distance <= max_distance) & (
                labels[batch] != labels[columns]
            )
            is_candidate[batch[pair_mask.any(axis=1)]] = is_candidate[
                columns[pair_mask.any(axis=0)]
            ] = True

    def _folded(self, rows: np.ndarray, width: int) -> np.ndarray:
        """XOR-fold equal-width bitmaps down to ``width`` words, returning one row per word position."""
        return np.bitwise_xor.reduce(
            self.words.take(rows).values.reshape(len(rows), -1, width), axis=1
        ).T.copy()
