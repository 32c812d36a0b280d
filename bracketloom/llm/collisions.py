"""MinHash signatures and an inverted-index similarity join over the documents in one bounded-size tile."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd

from bracketloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from bracketloom.llm.words import lower_ascii, mix64, ngram_hashes, split_words

_SHINGLE_BATCH_SIZE = 1024
_POSTING_LIST_BATCH_SIZE = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection and MinHash signature comparison.

    Attributes:
        percent: Minimum Jaccard similarity between two shingle sets, as a percentage.
        words: Number of words per shingle. A shorter text has one shingle; a text with no words has none.
        coordinates: MinHash signature length.
        miss_rate: Acceptable false negative rate: the probability that a pair at exactly ``percent`` similarity
            has too few matching coordinates.
    """

    percent: int = 80
    words: int = 5
    coordinates: int = 64
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not 0 < self.percent <= 100 or self.words < 1 or self.min_matches() < 1:
            raise ValueError(
                "Give a percentage up to 100, a word or more, and coordinates enough for the miss rate."
            )

    def min_matches(self) -> int:
        """Return the highest threshold on matching coordinates that keeps false negatives within ``miss_rate``."""
        n, p = self.coordinates, self.percent / 100
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def shingles(self, texts: Ragged) -> Ragged:
        """Return each text's distinct shingles as sorted 64-bit hashes, lowercasing ASCII letters first."""
        word_hashes = split_words(lower_ascii(texts)).hashes()
        shingle_sets = []
        for words, hashes in zip(word_hashes, ngram_hashes(word_hashes, self.words)):
            if 0 < len(words) < self.words:
                hashes = ngram_hashes(
                    Ragged(words, lengths_to_offsets([len(words)])), len(words)
                ).values
            hashes = np.sort(hashes)
            shingle_sets.append(hashes[run_offsets(hashes)[:-1]])
        return Ragged(
            np.concatenate(shingle_sets),
            lengths_to_offsets(list(map(len, shingle_sets))),
        )

    def signatures(self, shingle_sets: Ragged) -> np.ndarray:
        """Return one MinHash signature per set: its minimum shingle hash under each coordinate's permutation."""
        multipliers = (mix64(np.arange(self.coordinates)) | 1)[:, None]
        min_hashes = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.uint64).max, np.uint64
        )
        for signature, shingles in zip(min_hashes, shingle_sets):
            for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = multipliers * shingles[offset : offset + _SHINGLE_BATCH_SIZE]
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return min_hashes


class PostingLists:
    """Inverted index from keys to zero-based document indices. A key identifies a coordinate and its value."""

    def __init__(self, keys: Ragged, min_matches: int):
        """Build the index from each document's ``keys``, which must be ordered rarest first."""
        self._count = len(keys)
        self._min_matches = min_matches
        self._lists = Ragged(pd.factorize(keys.values)[0] * self._count, keys.offsets)
        self._postings = np.sort(self._lists.values + keys.row_numbers())

    def matching(self, doc_idx: int, eligible: np.ndarray) -> np.ndarray:
        """Return the ``eligible`` documents sharing at least ``min_matches`` keys with ``doc_idx``, most matches first.

        Uses prefix filtering: a match must appear in a posting list other than the ``min_matches - 1`` longest, so
        only those prefix lists are merged and counted. The long lists are probed by binary search instead of being
        scanned, and a candidate is pruned as soon as the remaining lists cannot bring it up to the threshold.
        """
        lists = self._lists[doc_idx]
        postings = self._postings
        prefix, suffix = np.split(lists, [max(0, len(lists) - self._min_matches + 1)])
        starts, ends = np.searchsorted(postings, [prefix, prefix + self._count])
        collisions = np.bincount(
            postings[concat_ranges(starts, ends - starts)] % self._count,
            minlength=self._count,
        )
        candidates = np.flatnonzero(eligible & (collisions > 0))
        pending = candidates[collisions[candidates] < self._min_matches]
        while len(pending) and len(suffix):
            probes = suffix[:_POSTING_LIST_BATCH_SIZE, None] + pending
            suffix = suffix[_POSTING_LIST_BATCH_SIZE:]
            collisions[pending] += (
                postings.take(postings.searchsorted(probes), mode="clip") == probes
            ).sum(axis=0)
            matches_needed = self._min_matches - collisions[pending]
            pending = pending[(matches_needed > 0) & (matches_needed <= len(suffix))]
        matches = candidates[collisions[candidates] >= self._min_matches]
        return matches[np.argsort(-collisions[matches], kind="stable")]


class ShingleSets:
    """Full shingle sets of a tile's documents, used to verify candidate pairs by exact Jaccard similarity."""

    def __init__(self, shingle_sets: Ragged, percent: int):
        codes, uniques = pd.factorize(shingle_sets.values)
        self._sets = Ragged(codes, shingle_sets.offsets)
        self._sizes = shingle_sets.lengths
        self._percent = percent
        self._marked = np.zeros(len(uniques), bool)

    def of_like_size(self, doc_idx: int) -> np.ndarray:
        """Return a mask of the documents whose set size allows a match with ``doc_idx`` (length filtering)."""
        size = self._sizes[doc_idx]
        return 100 * np.minimum(self._sizes, size) >= self._percent * np.maximum(
            self._sizes, size
        )

    def similar(self, doc_idx: int, candidates: np.ndarray) -> np.ndarray:
        """Return the ``candidates`` whose Jaccard similarity with ``doc_idx`` meets the threshold."""
        sizes = self._sizes[candidates]
        self._marked[self._sets[doc_idx]] = True
        overlap = segment_sums(
            self._marked[
                self._sets.values[concat_ranges(self._sets.offsets[candidates], sizes)]
            ],
            lengths_to_offsets(sizes),
        )
        self._marked[self._sets[doc_idx]] = False
        return candidates[
            100 * overlap >= self._percent * (sizes + self._sizes[doc_idx] - overlap)
        ]


def find_spanning_edges(
    postings: PostingLists,
    shingle_sets: ShingleSets,
    labels: np.ndarray,
    join_sides: np.ndarray,
) -> list[tuple[int, int]]:
    """Return a minimal set of edges between ``labels`` that connects all similar documents on different ``join_sides``.

    Documents with the same label are already connected and are not compared. The top candidate is
    verified first, since in a group of near duplicates that usually lets all the others be skipped.
    """
    labels, edges, indices = labels.copy(), [], np.arange(len(labels))
    for doc_idx in range(1, len(labels)):
        eligible = (
            (indices < doc_idx)
            & (join_sides != join_sides[doc_idx])
            & (labels != labels[doc_idx])
        )
        eligible &= shingle_sets.of_like_size(doc_idx)
        candidates = (
            postings.matching(doc_idx, eligible) if eligible.any() else indices[:0]
        )
        for batch in (candidates[:1], candidates[1:]):
            batch = batch[labels[batch] != labels[doc_idx]]
            if len(batch):
                matched_labels = np.unique(labels[shingle_sets.similar(doc_idx, batch)])
                edges += [
                    (int(labels[doc_idx]), label) for label in matched_labels.tolist()
                ]
                labels[np.isin(labels, matched_labels)] = labels[doc_idx]
    return edges
