"""Vectorized word splitting and n-gram hashing for batches of UTF-8 texts."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from bracketloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)

SPACE = ord(" ")

# The increment and the two multipliers of SplitMix64.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _SPLITMIX_MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class EncodedWords(NamedTuple):
    """Dictionary-encoded texts: each row of ``codes`` indexes into the batch's ``distinct`` words."""

    distinct: Ragged
    codes: Ragged

    def totals(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one value per distinct word, over the words of each text."""
        dtype = np.float64 if word_values.dtype.kind == "f" else np.int64
        return segment_sums(word_values[self.codes.values], self.codes.offsets, dtype)

    def frequencies(self) -> np.ndarray:
        return np.bincount(self.codes.values, minlength=len(self.distinct))

    def hashes(self) -> Ragged:
        """Return the 64-bit word hashes of each text. Unlike the codes, these are stable across batches."""
        positional_bytes = self.distinct.positions() << 8 | self.distinct.values
        word_hashes = mix64(
            segment_sums(mix64(positional_bytes), self.distinct.offsets, np.uint64)
        )
        return Ragged(word_hashes[self.codes.values], self.codes.offsets)

    def spelled_with(self, replacements: Ragged) -> Ragged:
        """Rebuild each text, replacing every word with its row in ``replacements``."""
        return replacements.take(self.codes.values).joined(self.codes.offsets)


def is_space(content: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (content == SPACE) | (content - np.uint8(9) <= 4)


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase A to Z, leaving all other bytes unchanged."""
    is_upper = texts.values - np.uint8(ord("A")) < 26
    return Ragged(texts.values | is_upper.view(np.uint8) << 5, texts.offsets)


def _dictionary_encode(
    words: Ragged, starts: np.ndarray, texts: Ragged
) -> EncodedWords:
    distinct, codes = words.distinct()
    return EncodedWords(distinct, Ragged(codes, np.searchsorted(starts, texts.offsets)))


def word_bounds(texts: Ragged, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run in the ``inside`` mask. Runs never cross text boundaries."""
    is_boundary = np.ones(len(inside) + 1, bool)
    is_boundary[1:-1] = inside[1:] != inside[:-1]
    is_boundary[texts.offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & inside),
        np.flatnonzero(is_boundary[1:] & inside) + 1,
    )


def split_words(texts: Ragged, inside: np.ndarray | None = None) -> EncodedWords:
    """Split texts into the runs of bytes selected by the ``inside`` mask. By default, split on ASCII whitespace."""
    inside = ~is_space(texts.values) if inside is None else inside
    starts, ends = word_bounds(texts, inside)
    return _dictionary_encode(
        Ragged(texts.values[inside], lengths_to_offsets(ends - starts)), starts, texts
    )


def split_before(
    texts: Ragged, is_delimiter: np.ndarray, unless_after: bytes
) -> EncodedWords:
    """Split texts before each delimiter that doesn't follow a byte in ``unless_after``, keeping all bytes."""
    content = texts.values
    is_boundary = np.append(is_delimiter, True)
    positions = np.flatnonzero(is_delimiter[1:]) + 1
    is_boundary[
        positions[np.isin(np.arange(256), list(unless_after))[content[positions - 1]]]
    ] = False
    is_boundary[texts.offsets] = True
    offsets = np.flatnonzero(is_boundary)
    return _dictionary_encode(Ragged(content, offsets), offsets, texts)


def ngram_hashes(rows: Ragged, n: int) -> Ragged:
    """Compute a 64-bit hash of every n-gram in each row. Rows shorter than ``n`` produce no hashes."""
    n_windows = max(0, len(rows.values) - n + 1)
    hashes = np.full(n_windows, n, np.uint64)
    for shift in range(n):
        hashes *= GOLDEN_RATIO_64
        hashes += rows.values[shift : shift + n_windows]
    lengths = np.maximum(rows.lengths - n + 1, 0)
    within_row = np.ones(len(rows.values), bool)
    within_row[concat_ranges(rows.offsets[:-1] + lengths, rows.lengths - lengths)] = (
        False
    )
    return Ragged(mix64(hashes[within_row[:n_windows]]), lengths_to_offsets(lengths))
