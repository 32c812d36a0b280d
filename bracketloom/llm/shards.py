"""Partition candidate duplicate text into shards of bounded size, so that identical windows are co-located.

A window is a substring of ``width`` bytes. Its anchor (minimizer) is the lowest hash among its shorter
n-grams, so identical windows have the same anchor and neighbouring windows usually share one.

1. A global aggregation counts each anchor and finds its owner, the first document that contains it. Windows
   whose anchor occurs once are unique and are filtered out, which eliminates most of a corpus.
2. Windows with a hot anchor are recounted by a longer n-gram around it, the core, which separates the
   different contexts of a common line. If the core is also hot, they are recounted by the full window.
3. Consecutive windows with the same owner are shuffled to the owner's shard as one fragment, so a duplicate
   document is shuffled once and in one piece. A window that is itself hot is salted across several shards,
   and its first occurrence is replicated to each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import DocumentBlock, PartitionedCorpus, Columns
from bracketloom.llm.ragged import Ragged, concat_ranges, run_offsets, segment_sums
from bracketloom.llm.suffix_array import window_hashes
from bracketloom.llm.words import mix64
from bracketloom.operators.joins import skew_safe_join

_WINDOWS_PER_BATCH = 1 << 15
_WINDOWS_PER_PAGE = 16 * _WINDOWS_PER_BATCH
_KEY_COUNTS_SCHEMA = "key long, block int, n int, owner long, offset int"
_FRAGMENT_SCHEMA = "route long, copies int, crowd long, home int, row int, doc_id long, start int, content binary"


class WindowRuns(NamedTuple):
    """Ordered runs of consecutive windows in a block, each with a start, window count, anchor position and key."""

    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray
    keys: np.ndarray

    def where(self, indexer: np.ndarray) -> WindowRuns:
        return WindowRuns(*(column[indexer] for column in self))

    def windows_skipped(self) -> np.ndarray:
        """Return the cumulative number of windows skipped before each run, which is equal for contiguous runs."""
        return self.starts + self.counts - np.cumsum(self.counts)

    def among(self, keys: pd.Index) -> tuple[WindowRuns, np.ndarray]:
        """Return the runs whose key is in ``keys``, and each matching run's index into ``keys``."""
        key_indices = keys.get_indexer(self.keys)
        return self.where(key_indices >= 0), key_indices[key_indices >= 0]


def _positions_to_rows(texts: Ragged, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(texts.offsets, positions, side="right") - 1


def _aggregate_key_counts(block_counts: DataFrame) -> DataFrame:
    """Join each block's keys to their global count and first occurrence, dropping keys that occur only once."""
    first_occurrence = F.min(F.struct("owner", "block", "offset")).alias("first")
    totals = (
        block_counts.groupBy("key")
        .agg(F.sum("n").alias("n"), first_occurrence)
        .where(F.col("n") > 1)
    )
    key_stats = skew_safe_join(
        block_counts.select("key", "block"), totals, ["key"], "inner"
    )
    return key_stats.selectExpr(
        "key",
        "block",
        "n",
        "first.owner",
        "first.offset",
        "first.block = block AS has_first",
    )


def _count_keys(
    keys: np.ndarray, starts: np.ndarray, counts: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return the distinct keys in first-seen order, with the first position and total count of each."""
    codes, distinct = pd.factorize(keys)
    is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
    return distinct, starts[is_first], np.bincount(codes, counts).astype(np.int64)


def _next_power_of_two(values: np.ndarray) -> np.ndarray:
    return 1 << np.ceil(np.log2(np.maximum(values, 1))).astype(np.int64)


@dataclass(frozen=True)
class ShardingConfig:
    """Settings for sharding text. Only ``width`` affects which windows are co-located with their first occurrence.

    Attributes:
        width: Window size in bytes.
        crowd: Hot key threshold. A key with more occurrences than this is hot.
        owner_bytes: Approximate bytes routed to an owner before its document is split across shards.
    """

    width: int
    crowd: int = 2048
    owner_bytes: int = 1 << 20

    def fragments(self, corpus: PartitionedCorpus) -> DataFrame:
        """Return each fragment's content, source document (``home`` block, row, doc_id), start and shard key (``route``).

        If its windows are salted across several shards, ``crowd`` is their highest occurrence count; otherwise it is 0.
        """
        key_stats = _aggregate_key_counts(corpus.map(self._tally, _KEY_COUNTS_SCHEMA))
        is_hot = F.col("n") > self.crowd
        resolved = []
        for level in range(1, len(self._grams)):
            resolved.append(key_stats.where(~is_hot))
            key_stats = _aggregate_key_counts(
                corpus.map_with(
                    key_stats.where(is_hot),
                    partial(self._tally, level=level),
                    _KEY_COUNTS_SCHEMA,
                )
            )
        fragments = corpus.map_with(
            reduce(DataFrame.union, resolved, key_stats),
            self._cut_fragments,
            _FRAGMENT_SCHEMA,
        )
        routes = F.sequence("route", F.col("route") + F.col("copies") - 1)
        return fragments.withColumn("route", F.explode(routes)).drop("copies")

    @property
    def _grams(self) -> list[int]:
        """The n-gram size in bytes for each key level: anchor, core and full window."""
        return sorted(
            {max(1, self.width * percent // 100) for percent in (32, 88, 100)}
        )

    def _pages(self, texts: Ragged) -> Iterator[tuple[int, Ragged]]:
        """Yield (offset, page) pairs, where pages have bounded size and each window is in exactly one page.

        In a run of one repeated byte every window has its own anchor, so a whole text could use too much memory.
        """
        for offset in range(0, len(texts.values) or 1, _WINDOWS_PER_PAGE):
            content = texts.values[offset : offset + _WINDOWS_PER_PAGE + self.width - 1]
            yield offset, Ragged(
                content, np.clip(texts.offsets - offset, 0, len(content))
            )

    def _anchors(self, texts: Ragged) -> WindowRuns:
        """Group windows into runs by anchor position, which ensures that no run contains duplicate windows."""
        ngram_size = self._grams[0]
        ngrams_per_window = self.width - ngram_size + 1
        window_ends = np.maximum(texts.offsets[1:] - self.width + 1, texts.offsets[:-1])
        is_run_start = np.zeros(len(texts.values) + 1, bool)
        is_run_start[texts.offsets] = is_run_start[window_ends] = is_run_start[
            ::_WINDOWS_PER_BATCH
        ] = True
        n_windows = max(0, len(texts.values) - self.width + 1)
        anchor_batches = [np.zeros((2, 0), np.int64)]
        # Pack each hash's position into its low bits, so the sliding minimum also gives the argmin.
        position_mask = np.uint64(
            2 ** (_WINDOWS_PER_BATCH + ngrams_per_window).bit_length() - 1
        )
        for offset in range(0, n_windows, _WINDOWS_PER_BATCH):
            hashes = window_hashes(
                texts.values[offset : offset + _WINDOWS_PER_BATCH + self.width - 1],
                ngram_size,
            )
            min_hashes = hashes & ~position_mask | np.arange(
                len(hashes), dtype=np.uint64
            )
            covered = 1
            while covered < ngrams_per_window:
                step = min(covered, ngrams_per_window - covered)
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                covered = covered + step
            batch_is_run_start = is_run_start[offset : offset + len(min_hashes)]
            batch_is_run_start[1:] |= min_hashes[1:] != min_hashes[:-1]
            anchor_positions = (min_hashes[batch_is_run_start] & position_mask).view(
                np.int64
            )
            anchor_batches.append(
                [
                    offset + anchor_positions,
                    hashes[anchor_positions].view(np.int64) ^ ngram_size,
                ]
            )
        starts = np.flatnonzero(is_run_start[:n_windows])
        runs = WindowRuns(
            starts,
            np.diff(starts, append=n_windows),
            *np.concatenate(anchor_batches, axis=1),
        )
        return runs.where(starts < window_ends[_positions_to_rows(texts, starts)])

    def _cores(self, texts: Ragged, runs: WindowRuns, ngram_size: int) -> WindowRuns:
        """Split runs into sub-runs that share a core of ``ngram_size`` bytes.

        Cores are spaced from the anchor at the largest stride that leaves one in every window, so a
        window's core depends only on its content.
        """
        windows, anchors = concat_ranges(runs.starts, runs.counts), np.repeat(
            runs.anchors, runs.counts
        )
        cores = windows + (anchors - windows) % (self.width - ngram_size + 1)
        bounds = run_offsets(anchors, cores)
        windows, anchors, cores = (
            column[bounds[:-1]] for column in (windows, anchors, cores)
        )

        span_bounds = run_offsets(runs.windows_skipped())
        starts = runs.starts[span_bounds[:-1]]
        spans = texts.slices(
            starts, segment_sums(runs.counts, span_bounds) + self.width - 1
        )
        shifts = (spans.offsets[:-1] - starts)[
            np.searchsorted(starts, windows, side="right") - 1
        ]
        keys = (
            window_hashes(spans.values, ngram_size)[cores + shifts].view(np.int64)
            ^ ngram_size
        )
        return WindowRuns(windows, np.diff(bounds), anchors, keys)

    def _tally(
        self,
        block: DocumentBlock,
        hot_key_stats: pa.Table | None = None,
        level: int = 0,
    ) -> Columns:
        """Return the count and first location of each key in the block at the given level.

        Hot keys from earlier levels are re-emitted as hot, so the next level only needs the
        result of this level's aggregation.
        """
        hot_keys = pd.Index(np.array(hot_key_stats["key"] if level else [], np.int64))
        texts = Ragged.of_bytes([]) if level and hot_keys.empty else block.texts
        page_counts = []
        for offset, page in self._pages(texts):
            runs = self._anchors(page)
            for ngram_size in self._grams[1 : level + 1]:
                runs = self._cores(page, runs.among(hot_keys)[0], ngram_size)
            page_counts.append(_count_keys(runs.keys, offset + runs.starts))
        keys, starts, counts = _count_keys(*map(np.concatenate, zip(*page_counts)))
        starts = np.pad(starts, (0, len(hot_keys)))
        rows = _positions_to_rows(texts, starts)
        return {
            "key": np.append(keys, hot_keys),
            "block": np.full(len(starts), block.number),
            "n": np.pad(counts, (0, len(hot_keys)), constant_values=self.crowd + 1),
            "owner": block.sort_keys()[rows],
            "offset": starts - texts.offsets[rows],
        }

    def _repeated_runs(
        self, texts: Ragged, keys: pd.Index, is_hot: np.ndarray
    ) -> tuple[WindowRuns, np.ndarray]:
        """Return runs with repeated keys, each at its first non-hot level (or the last), and their indices into ``keys``."""
        runs, resolved = self._anchors(texts), []
        for ngram_size in self._grams[1:]:
            runs, key_indices = runs.among(keys)
            resolved.append(runs.where(~is_hot[key_indices]))
            runs = self._cores(texts, runs.where(is_hot[key_indices]), ngram_size)
        runs = WindowRuns(*map(np.concatenate, zip(*resolved, runs)))
        return runs.where(np.argsort(runs.starts, kind="stable")).among(keys)

    def _shards_of(self, key_stats: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of consecutive shards each key is distributed across, as (first shard, shard count)."""
        counts, owner, offset = (
            key_stats[name].to_numpy() for name in ("n", "owner", "offset")
        )
        offset_bucket = (
            offset
            * _next_power_of_two(np.minimum(counts, self.crowd))
            // self.owner_bytes
        )
        return mix64(mix64(owner) + offset_bucket.astype(np.uint64)).view(
            np.int64
        ) >> 1, _next_power_of_two(counts / self.crowd)

    def _stretches(
        self, block: DocumentBlock, key_stats: pd.DataFrame
    ) -> Iterator[np.ndarray]:
        """Yield each page's fragments as block-relative starts and ends, routes, replica counts and hot key counts."""
        keys = pd.Index(key_stats["key"])
        counts = key_stats["n"].to_numpy()
        first_pending = key_stats["has_first"].to_numpy(copy=True)
        first_shards, n_shards = self._shards_of(key_stats)
        for offset, page in self._pages(block.texts):
            runs, key_indices = self._repeated_runs(page, keys, counts > self.crowd)
            rows = _positions_to_rows(page, runs.starts)
            starts = offset + runs.starts
            is_first = first_pending[key_indices] & ~pd.Index(key_indices).duplicated()
            first_pending[key_indices] = False
            salts = mix64(
                mix64(block.number << 32 | rows).view(np.int64)
                + starts // _WINDOWS_PER_BATCH
            ).view(np.int64)
            routes = first_shards[key_indices] + np.where(
                is_first, 0, salts % n_shards[key_indices]
            )
            copies = np.where(is_first, n_shards[key_indices], 1)
            hot_counts = np.where(n_shards[key_indices] > 1, counts[key_indices], 0)

            fragment_bounds = run_offsets(
                routes, copies, hot_counts > 0, rows, runs.windows_skipped()
            )
            first = fragment_bounds[:-1]
            last = fragment_bounds[1:] - 1
            ends = starts[last] + runs.counts[last] + self.width - 1
            yield np.stack(
                [
                    starts[first],
                    ends,
                    routes[first],
                    copies[first],
                    np.maximum.reduceat(hot_counts, first),
                ]
            )

    def _cut_fragments(self, block: DocumentBlock, key_stats: pa.Table) -> Columns:
        texts = block.texts
        content = memoryview(block.texts.values)
        starts, ends, routes, copies, hot_counts = np.hstack(
            list(self._stretches(block, key_stats.to_pandas()))
        )
        rows = _positions_to_rows(texts, starts)
        return {
            "route": routes,
            "copies": copies,
            "crowd": hot_counts,
            "home": np.full(len(rows), block.number),
            "row": rows,
            "doc_id": block.rows["doc_id"].take(rows),
            "start": starts - texts.offsets[rows],
            "content": [
                bytes(content[start:end])
                for start, end in zip(starts.tolist(), ends.tolist())
            ],
        }
