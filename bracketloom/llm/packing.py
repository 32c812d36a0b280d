"""Pack documents into training sequences of several context sizes, with minimal padding."""

from __future__ import annotations

import heapq
import itertools
from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, DocumentBlock, PartitionedCorpus, Columns
from bracketloom.llm.bpe import BytePairCodec
from bracketloom.llm.ragged import Ragged, lengths_to_offsets

CONTEXT_SIZES = (512, 1024, 2048, 4096)


class Piece(NamedTuple):
    """A span of ``length`` tokens at offset ``start`` in the pool's document at index ``document``."""

    length: int
    document: int
    start: int


class _LengthBuckets:
    """Pending pieces, bucketed by the smallest context size that fits them and sorted by ascending length."""

    def __init__(self, context_sizes: Sequence[int], doc_lengths: Sequence[int]):
        self._sizes = context_sizes
        self._waiting: list[list[Piece]] = [[] for _ in context_sizes]
        self._tokens = sum(doc_lengths)
        self._of_length = [0] * (context_sizes[-1] + 1)
        for doc_idx, length in enumerate(doc_lengths):
            for start in range(0, length, context_sizes[-1]):
                self._route(
                    Piece(min(context_sizes[-1], length - start), doc_idx, start)
                )

    def pack(self) -> Iterator[tuple[int, list[Piece]]]:
        """Yield each sequence's context size and pieces, largest context size first.

        A sequence starts with the longest piece in its bucket. Once too few tokens remain to fill one, the rest
        move to smaller buckets, so only the last sequence of the smallest context size can need padding.
        """
        for bucket_idx in reversed(range(len(self._sizes))):
            size = self._sizes[bucket_idx]
            while any(self._waiting[bucket_idx:]) and (
                self._tokens >= size or not bucket_idx
            ):
                longest_bucket = next(
                    bucket for bucket in reversed(self._waiting) if bucket
                )
                sequence = [self._take(longest_bucket, -1, size)]
                gap = size - sequence[0].length
                while gap and self._tokens:
                    sequence.append(self._filler(gap))
                    gap -= sequence[-1].length
                yield size, sequence

    def _filler(self, gap: int) -> Piece:
        """Remove and return the best piece to fill ``gap``.

        Prefer an exact fit, alone or as one of a pair, then the longest piece that fits, then a prefix of a longer one.
        Among exact-fit pairs, choose the most evenly split, which saves the shortest pieces for the smallest gaps.
        """
        counts = self._of_length
        lengths = itertools.chain([gap], range(gap // 2 + 1, gap))
        exact_fits = (
            length
            for length in lengths
            if counts[length] and (length == gap or counts[gap - length])
        )
        target_length = next(exact_fits, gap)
        for bucket in reversed(self._waiting):
            if n_fitting := bisect_left(bucket, (target_length + 1,)):
                return self._take(bucket, n_fitting - 1, gap)
        return self._take(next(bucket for bucket in self._waiting if bucket), -1, gap)

    def _take(self, bucket: list[Piece], index: int, max_length: int) -> Piece:
        piece = bucket.pop(index)
        self._of_length[piece.length] -= 1
        if piece.length > max_length:
            self._route(
                Piece(
                    piece.length - max_length, piece.document, piece.start + max_length
                )
            )
            piece = piece._replace(length=max_length)
        self._tokens -= piece.length
        return piece

    def _route(self, piece: Piece) -> None:
        insort(self._waiting[bisect_left(self._sizes, piece.length)], piece)
        self._of_length[piece.length] += 1


def balance_steps(costs: Sequence[int], batch_size: int) -> list[int]:
    """Assign sequences to training steps of ``batch_size`` sequences, balancing the total cost per step.

    In descending order of cost, each sequence goes to the least loaded step that isn't full.
    The cheapest leftover sequences form a final, partial step.
    """
    full_steps = len(costs) // batch_size
    open_steps = [(0, step, 0) for step in range(full_steps)]
    steps = [full_steps] * len(costs)
    for sequence_idx in sorted(range(len(costs)), key=lambda i: -costs[i])[
        : full_steps * batch_size
    ]:
        load, steps[sequence_idx], n_assigned = heapq.heappop(open_steps)
        if n_assigned + 1 < batch_size:
            heapq.heappush(
                open_steps,
                (load + costs[sequence_idx], steps[sequence_idx], n_assigned + 1),
            )
    return steps


def plan_pool(
    doc_lengths: Sequence[int], context_sizes: Sequence[int], step_tokens: int
) -> np.ndarray:
    """Return rows of (document, start, length, sequence, offset, context size, step), sorted by document and start."""
    rows = []
    sequence_ids = itertools.count()
    first_step = 0
    for size, packed in itertools.groupby(
        _LengthBuckets(context_sizes, doc_lengths).pack(), key=lambda item: item[0]
    ):
        sequences = [pieces for _, pieces in packed]
        attention_costs = [
            sum(piece.length**2 for piece in pieces) for pieces in sequences
        ]
        steps = balance_steps(attention_costs, max(1, step_tokens // size))
        for pieces, step, sequence_id in zip(sequences, steps, sequence_ids):
            offsets = itertools.accumulate(
                (piece.length for piece in pieces), initial=0
            )
            for piece, offset in zip(pieces, offsets):
                rows.append(
                    (
                        piece.document,
                        piece.start,
                        piece.length,
                        sequence_id,
                        offset,
                        size,
                        first_step + step,
                    )
                )
        first_step += max(steps) + 1
    return np.array(sorted(rows), np.int64).reshape(-1, 7)


def pack_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    eos_id: int,
    context_sizes: Sequence[int] = CONTEXT_SIZES,
    step_tokens: int = 32_768,
    pool_bytes: int = 12 * MEGABYTE,
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``eos_id`` to each, and pack every token into exactly one sequence.

    A single shuffle distributes the documents into pools of about ``pool_bytes``. Within a pool, each document is
    split at the largest context size, and each piece goes to the smallest bucket that fits it. Buckets are packed
    from largest to smallest. Gaps are filled by best fit from smaller buckets, and any remainder by splitting a
    short piece, so every sequence except a pool's last is exactly full. Each bucket's sequences are then assigned
    to steps of ``step_tokens`` tokens with balanced attention cost (the sum of squared piece lengths).

    A null or empty text produces only the EOS token. Duplicate rows and null ids are treated as regular documents,
    and empty input gives empty output. Ties are broken by id and text, so the result is independent of input order.

    Returns:
        One row per piece: doc_id; start and length within the document's doc_tokens tokens; the packed token
        ids; sequence_id and the offset in that sequence; the sequence's context_size; and its step_id.
    """
    sizes = sorted(set(context_sizes))
    if not sizes or sizes[0] < 1:
        raise ValueError("Give at least one context size, and only positive ones.")

    def pack_pool(pool: DocumentBlock) -> Columns:
        tokens = codec.encode(pool.texts)
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_id)
        doc_tokens = tokens.lengths + 1
        doc_idx, start, length, sequence_id, offset, size, step = plan_pool(
            doc_tokens.tolist(), sizes, step_tokens
        ).T
        return {
            "doc_id": pool.rows["doc_id"].take(doc_idx),
            "start": start,
            "length": length,
            "ids": Ragged(ids, lengths_to_offsets(length)).to_binary(),
            "doc_tokens": doc_tokens[doc_idx],
            "sequence_id": pool.number << 32 | sequence_id,
            "offset": offset,
            "context_size": size,
            "step_id": pool.number << 32 | step,
        }

    return PartitionedCorpus(docs, pool_bytes).map(
        pack_pool,
        "doc_id long, start long, length long, ids binary, doc_tokens long, "
        "sequence_id long, offset long, context_size int, step_id long",
    )


def assemble_sequences(pieces: DataFrame, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into rows of (sequence_id, step_id, context_size, piece_lengths, ids), padded to context size."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    sequences = pieces.groupBy("sequence_id", "step_id", "context_size").agg(
        sorted_pieces.alias("pieces")
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded = F.rpad(ids, 4 * F.col("context_size"), F.lit(pad_id.to_bytes(4, "little")))
    return sequences.select(
        "sequence_id",
        "step_id",
        "context_size",
        F.col("pieces.length").alias("piece_lengths"),
        padded.alias("ids"),
    )
