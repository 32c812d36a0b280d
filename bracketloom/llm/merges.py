"""Apply BPE merges to batches of words using vectorized scans over contiguous rank arrays."""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd

from bracketloom.llm.ragged import Ragged, lengths_to_offsets, segment_sums

TOKEN_ID_DTYPE = "<u4"

# Scanning is quadratic in word length, so longer words use a heap of ranks instead.
MAX_LINEAR_SCAN_LENGTH = 128
# The heap uses on the order of 100x the word's size in memory, so words are split into chunks of about this size.
STRETCH_BYTES = 1 << 14


class MergeTable:
    """Token pairs ordered by merge rank. The lowest rank merges first, and ties go to the leftmost pair."""

    def __init__(self, ids: Mapping[str, int], merges: Sequence[Sequence[str]]):
        self._size = max(ids.values()) + 1
        self._pairs = pd.Index(
            [ids[left] * self._size + ids[right] for left, right in merges]
        )
        self._merged = np.array([ids[left + right] for left, right in merges], np.int32)

    def apply(self, words: Ragged) -> Ragged:
        """Apply merges until no mergeable pair remains, and return each word's token ids."""
        merged = np.full(len(words.values), -1, np.int32)
        lengths = words.lengths
        for starts, tokens in self._scan_short_words(words):
            merged[starts[:, None] + np.arange(tokens.shape[1])] = tokens
        for row in np.flatnonzero(lengths > MAX_LINEAR_SCAN_LENGTH):
            merged[words.offsets[row] : words.offsets[row + 1]] = (
                self._merge_in_stretches(words[row])
            )
        return Ragged(
            merged[merged >= 0].astype(TOKEN_ID_DTYPE),
            lengths_to_offsets(segment_sums(merged >= 0, words.offsets)),
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or the maximum uint32 value if the pair has no merge."""
        keys = left.astype(np.int64) * self._size + right
        return (
            self._pairs.get_indexer(keys.ravel()).astype(np.uint32).reshape(keys.shape)
        )

    def _scan_short_words(self, words: Ragged) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge all short words in lockstep and return (offsets, tokens) for each group of finished words.

        Words that currently have ``width`` tokens are rows in two arrays: the tokens, and the rank of the pair
        starting at each token. Each iteration merges the lowest-ranked pair in every row and updates the two
        adjacent ranks. The rows, now one token shorter, are then batched with the words of that length.
        """
        lengths, finished = words.lengths, []
        max_width = min(int(lengths.max(initial=0)), MAX_LINEAR_SCAN_LENGTH)
        starts = np.zeros(0, np.int64)
        tokens = np.zeros((0, max_width), np.int32)
        ranks = np.zeros((0, max_width), np.uint32)
        no_merge = np.iinfo(np.uint32).max
        for width in range(max_width, 0, -1):
            new_starts = words.offsets[:-1][lengths == width]
            new_tokens = words.values[new_starts[:, None] + np.arange(width)]
            new_ranks = np.full(new_tokens.shape, no_merge, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            starts, tokens, ranks = map(
                np.concatenate,
                ((starts, new_starts), (tokens, new_tokens), (ranks, new_ranks)),
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
            can_merge = min_ranks != no_merge
            finished.append((starts[~can_merge], tokens[~can_merge]))
            keep_mask = can_merge[:, None] & (np.arange(width) != merge_pos[:, None])
            starts = starts[can_merge]
            merge_pos = merge_pos[can_merge]
            rows = np.arange(can_merge.sum())
            tokens = tokens[keep_mask].reshape(len(rows), width - 1)
            ranks = ranks[keep_mask].reshape(len(rows), width - 1)
            tokens[rows, merge_pos] = self._merged[min_ranks[can_merge]]
            for boundary in (merge_pos - 1, merge_pos):
                row = np.flatnonzero((boundary >= 0) & (boundary < width - 2))
                ranks[row, boundary[row]] = self._ranks(
                    tokens[row, boundary[row]], tokens[row, boundary[row] + 1]
                )
        return finished

    def _merge_in_stretches(self, word: np.ndarray) -> np.ndarray:
        """Compute the same result as ``_merge_long_word`` in overlapping chunks to limit memory use.

        A token sequence is the word's BPE encoding if every adjacent pair is the encoding of its own bytes.
        Each chunk therefore starts at a token near the end of the previous chunk and is accepted if it
        reproduces that token. Otherwise it is retried with a larger overlap.
        """
        merged = np.empty_like(word)
        for offset in range(0, len(word), STRETCH_BYTES):
            end = offset + STRETCH_BYTES
            overlap = 1 + STRETCH_BYTES // 64
            while True:
                start = max(0, offset - overlap)
                while start and merged[start] < 0:
                    start -= 1
                tokens = self._merge_long_word(word[start:end])
                if not start or tokens[0] == merged[start]:
                    break
                overlap *= 2
            merged[start:end] = tokens
        return merged

    def _merge_long_word(self, word: np.ndarray) -> list[int]:
        """Apply merges in rank order using a heap, leaving -1 in place of the right token of each merged pair."""
        tokens = word.tolist()
        end = len(word)
        no_merge = len(self._merged)
        ranks = [*self._ranks(word[:-1], word[1:]).tolist(), no_merge]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted((rank, pos) for pos, rank in enumerate(ranks) if rank < no_merge)
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), -1
            ranks[pos] = ranks[right] = no_merge
            next_pos[pos] = next_pos[right]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair_key = tokens[left] * self._size + tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair_key)
                        if pair_key in self._pairs
                        else no_merge
                    )
                    if ranks[left] < no_merge:
                        heapq.heappush(heap, (ranks[left], left))
        return tokens
