"""Pack documents into as few sequences as possible, splitting only those that are longer than a sequence.

A single packing plan is computed for the whole corpus from the histogram of piece lengths. The plan maps the n-th
piece of each length to a sequence and offset, so placing the pieces only requires numbering them.
"""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, Columns, map_texts, with_distribution_hash
from bracketloom.llm.bpe import BytePairCodec
from bracketloom.llm.configurations import Configuration, pack_histogram
from bracketloom.llm.ragged import Ragged, lengths_to_offsets
from bracketloom.session import get_shuffle_partitions, create_small_df
from bracketloom.sources.workspace import materialize

logger = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024


def tokenize_and_split(
    docs: DataFrame, codec: BytePairCodec, end_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text), append ``end_id``, and split into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``. A null or empty text yields just ``end_id``.
    Duplicate rows and null ids are treated as ordinary documents. Empty input produces empty output.

    Returns:
        One row per piece: doc_id, the zero-based ``piece`` index, start, length and the packed ids.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one id.")

    def split_batch(texts: Ragged) -> Columns:
        tokens = codec.encode(texts)
        full_pieces, remainder = np.divmod(tokens.lengths, capacity)
        lengths = Ragged(
            np.full(full_pieces.sum() + len(texts), capacity),
            lengths_to_offsets(full_pieces + 1),
        )
        lengths.values[lengths.offsets[:-1]] = remainder + 1
        ids = Ragged(
            np.insert(tokens.values, tokens.offsets[1:], end_id),
            lengths_to_offsets(lengths.values),
        )
        starts = ids.offsets[:-1] - ids.offsets[lengths.offsets[lengths.row_numbers()]]
        fields = {
            "piece": lengths.positions(),
            "start": starts,
            "length": lengths.values,
            "ids": ids.to_binary(),
        }
        return {
            "pieces": pa.ListArray.from_arrays(
                lengths.offsets, pa.record_batch(fields).to_struct_array()
            )
        }

    result_ddl = (
        "pieces array<struct<piece: int, start: long, length: long, ids: binary>>"
    )
    return map_texts(docs, split_batch, result_ddl, batch_bytes=6 * MEGABYTE).select(
        "doc_id", F.inline("pieces")
    )


def _slots(sequence_counts: Counter[Configuration]) -> Iterator[tuple[int, ...]]:
    """Yield one slot range for each piece length in each configuration.

    Each tuple is (length, first piece index, piece count, pieces per sequence, first sequence id, first offset).
    """
    next_index: Counter[int] = Counter()
    first_sequence = 0
    for configuration, n_sequences in sorted(sequence_counts.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            yield length, next_index[
                length
            ], n_sequences * copies, copies, first_sequence, offset
            next_index[length] += n_sequences * copies
            offset += length * copies
        first_sequence += n_sequences


def _with_index_per_length(df: DataFrame, min_buckets: int) -> DataFrame:
    """Add a zero-based index per length in hash order, without shuffling a whole length into one partition.

    The ``lot`` hash is uniform, so its leading bits split each length into at least ``min_buckets`` buckets of
    similar size. Rows are numbered within each bucket, then offset by the row count of the preceding buckets.
    """
    bucket_keys = ["length", "slice"]
    bucketed_df = df.withColumn(
        "slice", F.shiftright("lot", 64 - min_buckets.bit_length())
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - F.col("count")
    offsets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("earlier"))
    )
    row_number = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy("lot"))
    return bucketed_df.join(offsets_df.hint("merge"), bucket_keys).withColumn(
        "turn", F.col("earlier") + row_number - 1
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, slice_pieces: int = 1_000_000
) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to ``pieces`` (doc_id, piece, length), both starting at 0 with no gaps.

    Other columns are passed through. Only the length histogram is collected to the driver, and the broadcast plan
    has a few rows per length. Planning cost depends on ``capacity``, not on corpus size.

    Pieces of equal length are ordered by a hash of doc_id and piece, which mixes the sources; input order only
    matters among rows that share both values. Empty input produces empty output. The most frequent length is
    spread across all tasks in buckets of up to about ``slice_pieces`` rows, which does not affect the result.

    Raises:
        ValueError: If a length is null or outside the range 1 to ``capacity``.
    """
    df = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("row"),
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length"),
    )
    df = materialize(df, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in df.groupBy("length").count().collect():
        histogram[length] = count
    if histogram[0]:
        raise ValueError(
            f"{histogram[0]} pieces don't have a length from 1 to {capacity}."
        )
    plan = pack_histogram(histogram)
    logger.info(
        "Packed into %d sequences; no packing has fewer than %d",
        plan.sequences.total(),
        plan.lower_bound,
    )

    schema = "slot_length long, first_turn long, turns long, copies long, first_sequence long, first_offset long"
    slots_df = F.broadcast(
        create_small_df(pieces.sparkSession, _slots(plan.sequences), schema)
    )
    hashed_df, _ = with_distribution_hash(df, ["row.doc_id", "row.piece"], F.lit(1))
    indexed_df = _with_index_per_length(
        hashed_df,
        max(
            4 * get_shuffle_partitions(pieces.sparkSession),
            int(histogram.max()) // slice_pieces,
        ),
    )
    slot_index = "(turn - first_turn)"
    return indexed_df.join(
        slots_df,
        F.expr(f"length = slot_length AND {slot_index} BETWEEN 0 AND turns - 1"),
    ).selectExpr(
        "row.*",
        f"first_sequence + {slot_index} div copies AS sequence_id",
        f"first_offset + {slot_index} % copies * length AS offset",
    )
