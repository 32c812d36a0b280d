"""Exact substring deduplication: find long repeated substrings and keep only their first occurrences.

``ShardingConfig`` co-locates identical spans of text in shards of bounded size. Each shard builds an
enhanced suffix array, whose LCP interval tree yields the maximal repeats.

Texts are UTF-8 bytes, nulls are treated as empty, and matches never cross documents. Occurrences are ordered
by doc_id (nulls last), then by position. Rows that share an id are separate documents in a deterministic
order, so one copy of a duplicate row keeps its text. Empty input yields empty output.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from bracketloom.llm.batches import (
    MEGABYTE,
    DocumentBlock,
    PartitionedCorpus,
    Columns,
    to_arrow_batch,
    schemas,
)
from bracketloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    portions,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from bracketloom.llm.shards import ShardingConfig
from bracketloom.llm.stitching import stitch_repeats
from bracketloom.llm.suffix_array import build_suffix_array, find_maximal_repeats
from bracketloom.sources.workspace import materialize

MIN_REPEAT_BYTES = 100

# Approximate size limit when batching fragments from several routes into one scan.
_SHARD_BYTES = MEGABYTE // 4


class _Shard:
    """A shard's maximal repeats and the corpus position of each suffix, indexed by suffix array rank."""

    def __init__(self, fragments: pa.Table, min_length: int):
        self._fragments = _merge_overlapping_fragments(fragments, min_length)
        self.texts = Ragged.from_binary(self._fragments["content"])
        suffix_array = build_suffix_array(self.texts, min_length)
        self.starts, self.width, self.crowds = (
            suffix_array.starts,
            min_length,
            self._fragments["crowd"].to_numpy(),
        )
        self._fragment = (
            np.searchsorted(self.texts.offsets, suffix_array.starts, side="right") - 1
        )
        offset_in_fragment = suffix_array.starts - self.texts.offsets[self._fragment]
        block_id, row, start = (
            self._fragments[name].to_numpy().astype(np.int64)
            for name in ("home", "row", "start")
        )
        doc_rank = np.cumsum(np.diff(block_id << 32 | row, prepend=-1) != 0)
        self.age = (doc_rank << 32 | start)[self._fragment] + offset_in_fragment
        self.repeats = list(
            find_maximal_repeats(suffix_array, self.age.tolist(), min_length)
        )

    def places(self, positions: np.ndarray) -> Columns:
        """Map byte positions in the shard to corpus locations (doc_id, block, row, start)."""
        fragment_indices = (
            np.searchsorted(self.texts.offsets, positions, side="right") - 1
        )
        fragments = self._fragments.select(["doc_id", "home", "row", "start"]).take(
            fragment_indices
        )
        start = (
            fragments["start"].to_numpy()
            + positions
            - self.texts.offsets[fragment_indices]
        )
        return {
            "doc_id": fragments["doc_id"],
            "block": fragments["home"],
            "row": fragments["row"],
            "start": start,
        }

    def largest_groups(self) -> np.ndarray:
        """Return the highest occurrence count of any repeat in each fragment. Assumes intervals are in post-order."""
        counts = np.zeros(len(self.starts), np.int64)
        covered_from = len(self.starts)
        max_counts = self.crowds.copy()
        for repeat in reversed(self.repeats):
            if repeat.high <= covered_from:
                counts[repeat.low : repeat.high], covered_from = (
                    repeat.high - repeat.low,
                    repeat.low,
                )
        np.maximum.at(max_counts, self._fragment, counts)
        return max_counts


def _merge_overlapping_fragments(fragments: pa.Table, width: int) -> pa.Table:
    """Merge each document's fragments that have overlapping or adjacent windows, and return them in corpus order."""
    fragments = fragments.sort_by(
        [(name, "ascending") for name in ("doc_id", "home", "row", "start")]
    )
    records = zip(
        *(
            fragments[name].to_numpy().tolist()
            for name in ("home", "row", "start", "content")
        )
    )
    first_indices = []
    contents = []
    current_doc = None
    end = 0
    for index, (block_id, row, start, content) in enumerate(records):
        if (block_id, row) != current_doc or start > end - width + 1:
            first_indices.append(index)
            contents.append([])
            current_doc, end = (block_id, row), start
        contents[-1].append(content[end - start :])
        end += len(contents[-1][-1])
    merged_content = pa.array(
        [b"".join(parts) for parts in contents], pa.large_binary()
    )
    hot_counts = pa.array(
        np.maximum.reduceat(fragments["crowd"].to_numpy(), first_indices)
    )
    records = fragments.drop_columns(["content", "crowd"]).take(first_indices)
    return records.append_column("content", merged_content).append_column(
        "crowd", hot_counts
    )


def _scan_shards(
    corpus: PartitionedCorpus,
    sharding: ShardingConfig,
    report: Callable[[_Shard], Columns],
    results: str,
) -> DataFrame:
    schema, arrow_schema = schemas(results)

    def scan(fragments: pa.Table) -> pa.Table:
        fragments = fragments.sort_by("route")
        bounds = run_offsets(fragments["route"].to_numpy())
        route_byte_offsets = Ragged.from_binary(fragments["content"]).offsets[bounds]
        chunks = (
            fragments[bounds[start] : bounds[end]]
            for start, end in portions(route_byte_offsets, _SHARD_BYTES)
        )
        return pa.Table.from_batches(
            to_arrow_batch(report(_Shard(chunk, sharding.width)), arrow_schema)
            for chunk in chunks
        )

    fragments = sharding.fragments(corpus)
    return corpus.group(
        fragments.withColumn("block", corpus.number(fragments["route"]))
    ).applyInArrow(scan, schema)


def _find_repeat_boundaries(shard: _Shard) -> Columns:
    """Locate the first and last byte of every repeat occurrence in the shard.

    A hot window is treated as a repeat, because occurrences in other shards may make it the start or end of one.
    """
    is_start, is_end = np.zeros((2, len(shard.texts.values)), bool)
    for repeat in shard.repeats:
        starts = shard.starts[repeat.low : repeat.high]
        is_start[starts] = is_end[starts + repeat.length - 1] = True
    hot_fragments = np.flatnonzero(shard.crowds)
    starts = concat_ranges(
        shard.texts.offsets[hot_fragments],
        shard.texts.lengths[hot_fragments] - shard.width + 1,
    )
    is_start[starts] = is_end[starts + shard.width - 1] = True
    positions = np.flatnonzero(is_start | is_end)
    return {
        **shard.places(positions),
        "opens": is_start[positions],
        "closes": is_end[positions],
    }


def _attach_boundaries(block: DocumentBlock, boundaries: pa.Table) -> Columns:
    locations = (
        boundaries["row"].to_numpy().astype(np.int64) << 32
        | boundaries["start"].to_numpy()
    )
    rows = np.unique(locations >> 32)

    def collect_offsets(flag_col: str, shift: int) -> pa.Array:
        flagged = np.unique(locations[boundaries[flag_col].to_numpy()])
        return pa.ListArray.from_arrays(
            np.append(np.searchsorted(flagged >> 32, rows), len(flagged)),
            flagged % (1 << 32) + shift,
        )

    doc_columns = {name: block.rows[name].take(rows) for name in ("doc_id", "text")}
    return {
        "row": block.number << 32 | rows,
        **doc_columns,
        "starts": collect_offsets("opens", 0),
        "ends": collect_offsets("closes", 1),
    }


def find_repeat_groups(
    docs: DataFrame,
    sharding: ShardingConfig = ShardingConfig(MIN_REPEAT_BYTES),
    block_bytes: int = 4 * MEGABYTE,
) -> DataFrame:
    """Find all occurrences of maximal repeats of at least ``sharding.width`` bytes in ``docs`` (doc_id, text).

    A repeat is maximal if it cannot be extended at either end without losing an occurrence somewhere in the corpus.
    Partial matches are stitched across shards, so no other setting affects the result. Nested repeats each list all
    their occurrences, so many near-duplicates or a long run of one byte can produce many rows; ``remove_repeats``
    never expands them.

    Returns:
        One row per occurrence: repeat_id (a hash of the repeated bytes), length, doc_id, start and is_first.
    """
    corpus = PartitionedCorpus(docs, block_bytes)
    boundaries = _scan_shards(
        corpus,
        sharding,
        _find_repeat_boundaries,
        "block int, row int, start int, opens boolean, closes boolean",
    )
    result_schema = (
        "row long, doc_id long, text binary, starts array<long>, ends array<long>"
    )
    return stitch_repeats(
        materialize(
            corpus.map_with(boundaries, _attach_boundaries, result_schema), "marked"
        ),
        sharding.width,
    )


def _find_duplicate_spans(shard: _Shard) -> Columns:
    """Return the spans covered by all but the first occurrence of each repeat.

    Only the longest repeat at each occurrence is needed. Zero-length spans report each fragment's largest group size.
    """
    ranks = np.fromiter(
        chain.from_iterable(repeat.later for repeat in shard.repeats), np.int64
    )
    lengths = np.fromiter(
        (repeat.length for repeat in shard.repeats for _ in repeat.later), np.int64
    )
    first_indices, merged_lengths = _merge_spans(shard.age[ranks], lengths)
    group_sizes = shard.largest_groups()
    repeat_fragments = np.flatnonzero(group_sizes)
    return {
        **shard.places(
            np.append(
                shard.starts[ranks[first_indices]],
                shard.texts.offsets[repeat_fragments],
            )
        ),
        "length": np.pad(merged_lengths, (0, len(repeat_fragments))),
        "group": np.pad(group_sizes[repeat_fragments], (len(merged_lengths), 0)),
    }


def _merge_spans(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans, returning each merged span's first input index and length in start order."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate((starts + lengths)[order])
    is_boundary = np.ones(len(order) + 1, bool)
    is_boundary[1:-1] = starts[order[1:]] > max_ends[:-1]
    first_indices = order[is_boundary[:-1]]
    return first_indices, max_ends[is_boundary[1:]] - starts[first_indices]


def _snap_to_char_boundaries(
    texts: Ragged, begin: np.ndarray, end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shrink each span at both ends to the nearest UTF-8 character boundary."""
    is_continuation = np.append(texts.values & 0xC0 == 0x80, False)
    is_continuation[texts.offsets] = False
    for _ in range(3):
        begin = begin + is_continuation[begin]
        end = end - is_continuation[end]
    return begin, end


def _remove_spans(
    block: DocumentBlock, stretches: pa.Table, whole_characters: bool
) -> Columns:
    texts = block.texts
    row, start, length = (
        stretches[name].to_numpy().astype(np.int64)
        for name in ("row", "start", "length")
    )
    largest_groups = np.zeros(len(texts), np.int64)
    np.maximum.at(largest_groups, row, stretches["group"].to_numpy())
    first_indices, length = _merge_spans(row << 32 | start, length)
    row, begin = row[first_indices], (texts.offsets[row] + start)[first_indices]
    begin, end = (
        _snap_to_char_boundaries(texts, begin, begin + length)
        if whole_characters
        else (begin, begin + length)
    )
    row, begin, end = (column[end > begin] for column in (row, begin, end))
    span_offsets = np.searchsorted(row, np.arange(len(texts) + 1))
    n_removed = segment_sums(end - begin, span_offsets)
    keep_mask = np.ones(len(texts.values), bool)
    for span in map(slice, begin.tolist(), end.tolist()):
        keep_mask[span] = False
    spans = pa.StructArray.from_arrays(
        [begin - texts.offsets[row], end - begin], ["start", "length"]
    )
    return {
        "n_bytes": texts.lengths,
        "n_removed": n_removed,
        "largest_group": largest_groups,
        "spans": pa.ListArray.from_arrays(span_offsets, spans),
        "kept": Ragged(
            texts.values[keep_mask], lengths_to_offsets(texts.lengths - n_removed)
        ).to_binary(),
    }


def remove_repeats(
    docs: DataFrame,
    sharding: ShardingConfig = ShardingConfig(MIN_REPEAT_BYTES),
    block_bytes: int = 4 * MEGABYTE,
    whole_characters: bool = False,
    payload: Column | None = None,
) -> DataFrame:
    """Remove every window of ``sharding.width`` bytes that also occurs earlier in ``docs`` (doc_id, text).

    Occurrences may overlap. All are matched against the original input, before any removal.

    Args:
        whole_characters: Preserve characters that a removal would split, so the output stays valid UTF-8.
        payload: An optional column to pass through to the output as ``payload``.

    Returns:
        One row per document: doc_id, n_bytes, n_removed, the removed spans (start, length), the kept bytes, and
        largest_group, the highest occurrence count of any maximal repeat in the document (0 if there are none).
    """
    corpus = PartitionedCorpus(docs, block_bytes, payload)
    duplicate_spans = _scan_shards(
        corpus,
        sharding,
        _find_duplicate_spans,
        "block int, row int, start int, length int, group long",
    )
    spans_field = "spans array<struct<start: long, length: long>>"
    result_schema = (
        f"n_bytes long, n_removed long, {spans_field}, kept binary, largest_group long"
    )
    return corpus.map_with(
        duplicate_spans,
        partial(_remove_spans, whole_characters=whole_characters),
        result_schema,
        per_text=True,
    )
