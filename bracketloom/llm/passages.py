"""Exact search of a text for passages whose bigram sets are similar to a template's.

A passage's Dice coefficient is at least t if its margin, 2 * shared - t * (passage size + template size), is
non-negative. This implies two size bounds: a minimum number of shared bigrams and a maximum number of unmatched ones.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np

from bracketloom.llm.ragged import lengths_to_offsets

# Margins are rounded to this many decimals so that floating-point error doesn't break ties.
_DECIMALS = 9


class Passage(NamedTuple):
    """Bigrams ``first`` to ``last`` of a text, inclusive. ``deficit`` is the negated margin, so the best sorts first."""

    deficit: float
    last: int
    first: int
    template: int
    dice: float


def min_shared_bigrams(size: np.ndarray | int, threshold: float) -> np.ndarray:
    """Return the minimum number of bigrams a matching passage must share with a template of ``size`` bigrams."""
    return np.maximum(
        np.ceil(np.round(threshold * size / (2 - threshold), _DECIMALS)), 1
    )


def _previous_occurrences(bigrams: np.ndarray) -> np.ndarray:
    """Return the index of each bigram's previous occurrence, or ``-len(bigrams)`` if there is none."""
    order = np.argsort(bigrams, kind="stable")
    is_repeat = bigrams[order[1:]] == bigrams[order[:-1]]
    previous = np.full(len(order), -len(order))
    previous[order[1:][is_repeat]] = order[:-1][is_repeat]
    return previous


class _PassageSearch:
    """Searches a text for one template of ``size`` bigrams. ``shared`` marks the text's bigrams found in the template."""

    def __init__(
        self,
        template_id: int,
        size: int,
        shared: np.ndarray,
        before: np.ndarray,
        threshold: float,
    ):
        self.shared = shared
        self._template = template_id
        self._size = size
        self._before, self._threshold = before, threshold
        self._least_shared = int(min_shared_bigrams(size, threshold))
        self._most_foreign = math.floor(
            round(2 * (1 - threshold) * size / threshold, _DECIMALS)
        )

    def starts(self) -> list[int]:
        """Return the starts of the runs of shared bigrams where the shortest possible match satisfies the size bounds."""
        min_length = self._least_shared
        positions = np.arange(len(self.shared))
        unmatched_cumsum = lengths_to_offsets(
            ~self.shared & (self._before <= positions - min_length)
        )
        starts = np.flatnonzero(self.shared & ~np.append(False, self.shared[:-1]))
        starts = starts[starts + min_length <= len(positions)]
        return starts[
            unmatched_cumsum[starts + min_length] - unmatched_cumsum[starts]
            <= self._most_foreign
        ].tolist()

    def strongest(self, starts: Sequence[int], end: int) -> Iterator[Passage]:
        """For each start position, yield the best matching passage that ends before ``end``, if any.

        The window slides right to left. It holds only the first occurrence of each bigram, up to the maximum
        number of unmatched bigrams, so its length is bounded however repetitive the text is.
        """
        window = np.zeros(0, np.int64)
        for start in reversed(starts):
            window = np.append(np.arange(start, end), window)
            end = start
            window = window[self._before[window] < start]
            window = window[np.cumsum(~self.shared[window]) <= self._most_foreign]
            n_shared = np.cumsum(self.shared[window])
            total_sizes = self._size + np.arange(1, len(window) + 1)
            margins = np.round(2 * n_shared - self._threshold * total_sizes, _DECIMALS)
            if margins[best_idx := margins.argmax()] >= 0:
                last = int(window[best_idx])
                dice = float(2 * n_shared[best_idx] / total_sizes[best_idx])
                yield Passage(
                    -float(margins[best_idx]), last, start, self._template, dice
                )


def matching_passages(
    bigrams: np.ndarray,
    templates: Mapping[int, tuple[int, np.ndarray]],
    threshold: float,
) -> Iterator[Passage]:
    """Greedily yield non-overlapping matching passages across all templates, highest margin first.

    A passage always starts with a bigram from its template.

    Args:
        templates: Maps each template id to its size and a boolean mask of the text's bigrams that it contains.
    """
    previous = _previous_occurrences(bigrams)
    searches = {
        template_id: _PassageSearch(template_id, *template, previous, threshold)
        for template_id, template in templates.items()
    }
    heap = sorted(
        match
        for search in searches.values()
        for match in search.strongest(search.starts(), len(bigrams))
    )
    covered = np.append(np.zeros(len(bigrams), bool), True)
    while heap:
        passage = heapq.heappop(heap)
        # The uncovered span before a selected passage, or the rest of a run it splits, may contain a weaker match.
        if (span_covered := covered[passage.first : passage.last + 1]).any():
            retries = [(searches[passage.template], passage.first)]
        else:
            span_covered[:] = True
            retries = [
                (search, passage.last + 1)
                for search in searches.values()
                if search.shared[passage.last]
            ]
            yield passage
        for search, start in retries:
            if not covered[start] and search.shared[start]:
                for match in search.strongest(
                    [start], start + covered[start:].argmax()
                ):
                    heapq.heappush(heap, match)
