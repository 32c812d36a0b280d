"""Merge the partial repeats found by each shard into the maximal repeats of the whole corpus.

The shard holding a repeat's first window marks a start at each of its occurrences, and the shard holding its last
window marks an end, so every repeat spans a marked start and a marked end. These candidates are grouped by hash and
are maximal if they are both left-diverse and right-diverse. They are checked in rounds of increasing length. A start
is pruned once its candidate is always preceded by the same byte, since that also holds for every longer candidate.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import chain, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import schemas
from bracketloom.operators.joins import skew_safe_join
from bracketloom.sources.workspace import materialize

_CANDIDATE_SCHEMA = "repeat_id long, length long, doc_id long, start long, row long, before int, after int"
_LENGTH_GROWTH_FACTOR = 8
_BATCH_ROWS = 100_000
# Sentinel for a position beyond either end of a text. Treated as distinct from every other byte.
_NO_BYTE = -1


def _extract_candidate_strings(
    marked_df: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """For each start, hash the substrings in the length range that stop at a marked end, plus the ``max_length`` one."""
    schema, arrow_schema = schemas(_CANDIDATE_SCHEMA)

    def iter_candidates(
        row: int, doc_id: int | None, text: bytes, starts: list[int], ends: list[int]
    ) -> Iterator[tuple]:
        for start in starts:
            candidate_ends = ends[
                bisect_left(ends, start + min_length) : bisect_left(
                    ends, start + max_length
                )
            ]
            candidate_ends += (
                [start + max_length] if start + max_length <= len(text) else []
            )
            hasher = xxhash.xxh3_64()
            prev_byte = text[start - 1] if start else _NO_BYTE
            for prev_end, end in zip([start, *candidate_ends], candidate_ends):
                hasher.update(text[prev_end:end])
                repeat_id = int.from_bytes(hasher.digest(), "big", signed=True)
                yield repeat_id, end - start, doc_id, start, row, prev_byte, (
                    text[end] if end < len(text) else _NO_BYTE
                )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = chain.from_iterable(
                map(iter_candidates, *batch.to_pydict().values())
            )
            while chunk := list(islice(rows, _BATCH_ROWS)):
                yield pa.RecordBatch.from_struct_array(
                    pa.array(chunk, pa.struct(arrow_schema))
                )

    return marked_df.select("row", "doc_id", "text", "starts", "ends").mapInArrow(
        process_batches, schema
    )


def _is_diverse(byte_col: str) -> Column:
    return (F.min(byte_col) == _NO_BYTE) | (F.min(byte_col) != F.max(byte_col))


def stitch_repeats(marked_df: DataFrame, window_size: int) -> DataFrame:
    """Return every occurrence of every maximal repeat of at least ``window_size`` bytes.

    Args:
        marked_df: Materialized texts (a unique row, doc_id, text) with sorted candidate ``starts`` and ``ends``.
            False-positive offsets add runtime but do not affect the result.
    """
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "start")
    repeat_dfs = []
    min_length = window_size
    max_length = window_size
    active_df = marked_df
    while True:
        candidates_df = _extract_candidate_strings(active_df, min_length, max_length)
        groups_df = candidates_df.groupBy("repeat_id", "length").agg(
            ((F.count("*") > 1) & _is_diverse("before")).alias("begins"),
            _is_diverse("after").alias("ends"),
            F.min(sort_key).alias("first"),
        )
        matches_df = skew_safe_join(
            candidates_df, groups_df.where("begins"), ["repeat_id", "length"], "inner"
        )
        matches_df = matches_df.withColumn("is_first", sort_key == F.col("first")).drop(
            "first", "begins", "before", "after"
        )
        matches_df = materialize(matches_df, "repeats")
        repeat_dfs.append(
            matches_df.where("ends").select(
                "repeat_id", "length", "doc_id", "start", "is_first"
            )
        )
        pending_df = matches_df.where(F.col("length") == max_length)
        if pending_df.isEmpty():
            return reduce(DataFrame.union, repeat_dfs)
        starts_df = pending_df.groupBy("row").agg(
            F.collect_list("start").alias("starts")
        )
        active_df = marked_df.drop("starts").join(starts_df, "row")
        min_length = max_length + 1
        max_length = max_length * _LENGTH_GROWTH_FACTOR
