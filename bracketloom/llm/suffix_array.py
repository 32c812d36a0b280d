"""Find maximal repeats in a bounded set of texts using the LCP interval tree of an enhanced suffix array.

The array is sparse: it holds only the suffixes at which a maximal repeat can begin. The bottom-up traversal
follows Abouelhoda, Kurtz and Ohlebusch (2004), and the phrase-based sorting follows Boucher et al. (2019).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from bracketloom.llm.ragged import Ragged, concat_ranges
from bracketloom.llm.words import GOLDEN_RATIO_64

_CACHED_WINDOWS = 1 << 15

# Sentinel preceding byte for an interval whose suffixes are not all preceded by the same byte.
_LEFT_DIVERSE = -1


def window_hashes(content: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``window_size`` bytes by repeatedly doubling the hashed span."""
    hashes = np.empty(max(0, len(content) - window_size + 1), np.uint64)
    for offset in range(0, len(hashes), _CACHED_WINDOWS):
        chunk = content[offset : offset + _CACHED_WINDOWS + window_size - 1]
        span = 8 if window_size >= 8 else 1
        chunk_hashes = (
            np.ndarray(len(chunk) - span + 1, f"<u{span}", chunk, strides=(1,))
            * GOLDEN_RATIO_64
        )
        while span < window_size:
            step = min(span, window_size - span)
            chunk_hashes ^= chunk_hashes >> 29
            chunk_hashes = (
                chunk_hashes[:-step] * GOLDEN_RATIO_64 + chunk_hashes[step:]
            ) * GOLDEN_RATIO_64
            span += step
        hashes[offset : offset + len(chunk_hashes)] = chunk_hashes
    return hashes


class SuffixArray(NamedTuple):
    """Suffixes in lexicographic order, each truncated at the end of its own text.

    Attributes:
        starts: The offset of each suffix in the concatenated texts.
        common: The length in bytes of its longest common prefix (LCP) with the previous suffix.
        preceding: The byte before it, or -1 at the start of a text.
    """

    starts: np.ndarray
    common: list[int]
    preceding: list[int]


class Repeat(NamedTuple):
    """A maximal repeat of ``length`` bytes: the common prefix of the suffixes ranked ``low`` to ``high - 1``.

    Attributes:
        first: The rank of its earliest occurrence.
        later: The occurrences for which no longer repeat has an earlier occurrence.
    """

    length: int
    low: int
    high: int
    first: int
    later: list[int]


def _find_candidate_starts(
    texts: Ragged, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offset and preceding byte of each left-diverse window of ``window_size`` bytes."""
    prev_bytes = np.empty(len(texts.values) + 1, np.int32)
    prev_bytes[1:] = texts.values
    prev_bytes[texts.offsets] = -1 - np.arange(len(texts.offsets))
    starts = concat_ranges(
        texts.offsets[:-1], np.maximum(texts.lengths - window_size + 1, 0)
    )
    window_ids, unique_hashes = pd.factorize(
        window_hashes(texts.values, window_size)[starts]
    )
    prev_bytes = prev_bytes[starts]
    reference_bytes = np.empty(len(unique_hashes), np.int32)
    reference_bytes[window_ids] = prev_bytes
    is_left_diverse = np.zeros(len(unique_hashes), bool)
    is_left_diverse[window_ids[reference_bytes[window_ids] != prev_bytes]] = True
    is_candidate = is_left_diverse[window_ids]
    return starts[is_candidate], np.maximum(prev_bytes[is_candidate], _LEFT_DIVERSE)


def _suffix_ranks(symbols: np.ndarray) -> np.ndarray:
    """Rank the suffixes of a sequence of densely numbered symbols by prefix doubling."""
    ranks, step = symbols, 1
    while ranks.max(initial=-1) + 1 < len(ranks):
        pairs = ranks * (len(ranks) + 1)
        pairs[:-step] += ranks[step:] + 1
        ranks = np.unique(pairs, return_inverse=True)[1]
        step = 2 * step
    return ranks


def _common_prefix_length(left: bytes, right: bytes) -> int:
    length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:length], "big") ^ int.from_bytes(
        right[:length], "big"
    )
    return length - (diff_bits.bit_length() + 7) // 8


def build_suffix_array(texts: Ragged, min_length: int) -> SuffixArray:
    """Sort the suffixes at which a maximal repeat of at least ``min_length`` bytes can begin.

    A phrase runs from one candidate start to ``min_length`` bytes past the next, or to the end of the text.
    Since the starts are content-defined, suffixes sort in the same order as their phrase sequences. Hashes
    are only used to select the starts; the sort order and LCP lengths are computed from the bytes.
    """
    starts, prev_bytes = _find_candidate_starts(texts, min_length)
    content = texts.values.tobytes()
    offsets = starts.tolist()
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, side="right")]
    next_starts = np.append(starts, len(content))[1:]
    is_last = next_starts >= text_ends
    ends = np.where(is_last, text_ends, next_starts + min_length).tolist()
    # Give each text's last phrase a unique terminator so that matches cannot cross text boundaries.
    terminators = np.where(is_last, text_ends, 0).tolist()
    phrase_to_id: dict[tuple[bytes, int], int] = {}
    phrase_ids = [
        phrase_to_id.setdefault((content[a:b], end), len(phrase_to_id))
        for a, b, end in zip(offsets, ends, terminators)
    ]
    phrases = list(phrase_to_id)
    ranks = _suffix_ranks(
        np.argsort(sorted(range(len(phrases)), key=phrases.__getitem__))[phrase_ids]
    )
    order = np.argsort(ranks).tolist()

    # Kasai's algorithm: dropping a suffix's first phrase shortens its LCP with its predecessor by at most one phrase.
    lcp, n_shared = [0] * len(offsets), 0
    for suffix, rank in enumerate(ranks.tolist()):
        if rank:
            prev = order[rank - 1]
            while phrase_ids[suffix + n_shared] == phrase_ids[prev + n_shared]:
                n_shared += 1
            tail_lcp = _common_prefix_length(
                phrases[phrase_ids[suffix + n_shared]][0],
                phrases[phrase_ids[prev + n_shared]][0],
            )
            lcp[rank] = offsets[suffix + n_shared] - offsets[suffix] + tail_lcp
        n_shared = max(n_shared - 1, 0)
    return SuffixArray(starts[order], lcp, prev_bytes[order].tolist())


class _LcpInterval:
    """An open LCP interval on the traversal stack, with the state merged from its children so far."""

    __slots__ = ("length", "low", "preceding", "first", "later")

    def __init__(self, length: int, low: int, preceding: int, first: int):
        self.length = length
        self.low = low
        self.preceding = preceding
        self.first = first
        self.later: list[int] = []

    def adopt(self, preceding: int, first: int, sort_keys: Sequence[int]) -> None:
        if preceding != self.preceding:
            self.preceding = _LEFT_DIVERSE
        if sort_keys[first] < sort_keys[self.first]:
            self.first, first = first, self.first
        self.later.append(first)


def find_maximal_repeats(
    suffix_array: SuffixArray, sort_keys: Sequence[int], min_length: int
) -> Iterator[Repeat]:
    """Traverse the LCP intervals bottom-up with a stack and yield those that are left-diverse.

    An interval's string cannot be extended to the right without losing an occurrence; if different bytes
    precede it, it cannot be extended to the left either. The earliest suffix has the lowest ``sort_keys`` value.
    """
    stack: list[_LcpInterval] = []
    for rank, (preceding, next_lcp) in enumerate(
        zip(suffix_array.preceding, [*suffix_array.common[1:], 0])
    ):
        low = first = rank
        while stack and stack[-1].length > next_lcp:
            interval = stack.pop()
            interval.adopt(preceding, first, sort_keys)
            low = interval.low
            preceding = interval.preceding
            first = interval.first
            if preceding == _LEFT_DIVERSE:
                yield Repeat(interval.length, low, rank + 1, first, interval.later)
        if stack and stack[-1].length == next_lcp:
            stack[-1].adopt(preceding, first, sort_keys)
        elif next_lcp >= min_length:
            stack.append(_LcpInterval(next_lcp, low, preceding, first))
