"""Fill-in-the-middle (FIM) training examples (Bavarian et al., 2022), assembled with a secondary sort.

Each text is split at two random points into prefix, middle and suffix segments, and each segment into chunks with
a bounded number of units. Each chunk is emitted as a piece, keyed by document and output position. Repartitioning
by document and sorting within partitions orders the pieces, so a task can stream them into a digest or a text.
To restore the source, the pieces are rekeyed by their sentinels and sorted again within partitions.

A pieces DataFrame has the columns document, position, content and ``facts`` (document metadata, first piece only).
"""

from __future__ import annotations

import hashlib
import re
import struct
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby, permutations, product
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from bracketloom.llm.batches import MEGABYTE, text_bytes
from bracketloom.llm.ragged import Ragged
from bracketloom.llm.words import is_space
from bracketloom.session import get_shuffle_partitions

_PREFIX, _MIDDLE, _SUFFIX = range(3)
_SEGMENT_ORDERS = {
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}
_METADATA_SCHEMA = (
    "doc_id: long, n: long, form: string, prefix_chars: long, middle_chars: long"
)
_BATCH_ROWS, _BATCH_BYTES = 10_000, 4 * MEGABYTE


def _is_character_start(content: np.ndarray) -> np.ndarray:
    return content & 0xC0 != 0x80


def _is_token_start(content: np.ndarray) -> np.ndarray:
    space_mask = is_space(content)
    return space_mask & ~np.roll(space_mask, 1)


def _is_line_start(content: np.ndarray) -> np.ndarray:
    return np.roll(content, 1) == ord("\n")


# Predicates for the bytes that start a unit; a text's first byte always does. A token is a word plus its
# leading whitespace.
UNITS = {
    "token": _is_token_start,
    "character": _is_character_start,
    "line": _is_line_start,
}


class _Piece(NamedTuple):
    document: int
    position: int
    facts: dict | None
    content: bytes


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings. All randomness derives from the SHA-256 of ``<seed>:<doc_id>``, so runs are deterministic.

    Attributes:
        percent: Percentage of texts to transform.
        spm_percent: Percentage of transformed texts that start with the suffix; the rest start with the prefix.
        unit: Split granularity, one of ``UNITS``.
        sentinels: Markers inserted before the prefix, the middle and the suffix.
        chunk_units: Maximum number of units per piece. Does not affect results.
    """

    seed: int = 42
    percent: int = 50
    spm_percent: int = 80
    unit: str = "token"
    sentinels: tuple[str, str, str] = ("<P>", "<M>", "<S>")
    chunk_units: int = 4096

    def __post_init__(self):
        if self.unit not in UNITS or self.chunk_units < 1:
            raise ValueError(f"A piece must hold at least one {' or '.join(UNITS)}.")
        nested = any(left in right for left, right in permutations(self.sentinels, 2))
        pairs = product(self.sentinels, repeat=2)
        if nested or any(
            left.endswith(right[:size])
            for left, right in pairs
            for size in range(1, len(right))
        ):
            raise ValueError(
                "Sentinels that can overlap each other could not be told apart from the text."
            )

    def pieces(
        self, doc_id: int | None, text: bytes, bounds: np.ndarray
    ) -> tuple[dict, list[bytes]]:
        """Return a text's metadata and output chunks. ``bounds`` holds the unit start offsets and the end offset."""
        hash_key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        *cuts, fim_draw, spm_draw = struct.unpack_from(
            ">4I", hashlib.sha256(hash_key.encode()).digest()
        )
        n = len(bounds) - 1
        sentinels = [sentinel.encode() for sentinel in self.sentinels]

        def split_into_chunks(start_unit: int, end_unit: int) -> list[bytes]:
            offsets = [
                *bounds[start_unit : end_unit : self.chunk_units].tolist(),
                int(bounds[end_unit]),
            ]
            return [text[start:stop] for start, stop in zip(offsets, offsets[1:])] or [
                b""
            ]

        if (
            not text
            or fim_draw % 100 >= self.percent
            or any(sentinel in text for sentinel in sentinels)
        ):
            return {"doc_id": doc_id, "n": n, "form": "plain"}, split_into_chunks(0, n)
        form = "spm" if spm_draw % 100 < self.spm_percent else "psm"
        edges = [0, *sorted(cut % (n + 1) for cut in cuts), n]
        chunks = []
        for segment in _SEGMENT_ORDERS[form]:
            first, *rest = split_into_chunks(edges[segment], edges[segment + 1])
            chunks += [sentinels[segment] + first, *rest]
        char_start_masks = np.split(
            _is_character_start(np.frombuffer(text, np.uint8)), bounds[edges[1:3]]
        )
        prefix_chars, middle_chars, _ = map(np.count_nonzero, char_start_masks)
        metadata = {
            "doc_id": doc_id,
            "n": n,
            "form": form,
            "prefix_chars": prefix_chars,
            "middle_chars": middle_chars,
        }
        return metadata, chunks


def _map_rows(
    df: DataFrame, transform: Callable[[Iterator], Iterable[tuple]], schema: StructType
) -> DataFrame:
    """Stream each partition's Arrow batches through ``transform`` and emit its rows in size-bounded batches.

    The last field of each output row must be its byte payload.
    """
    row_type = pa.struct(to_arrow_schema(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in transform(batches):
            buffer.append(row)
            buffered_bytes += len(row[-1])
            if buffered_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, row_type))

    return df.mapInArrow(process_partition, schema)


def _group_pieces_by_document(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, dict, Iterator[bytes]]]:
    """Yield the key, metadata and a lazy chunk iterator for each document in a sorted partition."""
    pieces = chain.from_iterable(
        map(_Piece, *batch.select(_Piece._fields).to_pydict().values())
        for batch in batches
    )
    for doc_key, group in groupby(pieces, attrgetter("document")):
        first = next(group)
        yield doc_key, first.facts, (piece.content for piece in chain([first], group))


def build_output_pieces(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Transform ``docs`` (doc_id, text) into pieces, co-located by document and sorted by position.

    The generated document key only needs to be unique. All pieces of a document move from one map task to one
    reduce task in a single shuffle block, so they stay together when a task is retried. The partition key also
    hashes the source partition ID, so even duplicate rows are spread across partitions.
    """

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            keys = zip(
                *batch.select(["lot", "document", "doc_id"]).to_pydict().values()
            )
            for texts in Ragged.from_binary(batch["text"]).portions(MEGABYTE):
                is_boundary = np.append(UNITS[config.unit](texts.values), True)
                is_boundary[texts.offsets] = True
                for text, start, (partition_key, doc_key, doc_id) in zip(
                    texts, texts.offsets.tolist(), keys
                ):
                    bounds = np.flatnonzero(is_boundary[start : start + len(text) + 1])
                    metadata, chunks = config.pieces(doc_id, text.tobytes(), bounds)
                    for position, chunk in enumerate(chunks):
                        yield partition_key, doc_key, position, (
                            None if position else metadata
                        ), chunk

    keyed_df = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).withColumns(
        {
            "lot": F.hash("doc_id", "text", F.spark_partition_id()),
            "document": F.monotonically_increasing_id(),
        }
    )
    schema = StructType.fromDDL(
        f"lot int, document long, position long, facts struct<{_METADATA_SCHEMA}>, content binary"
    )
    partitioned_df = _map_rows(keyed_df, split_documents, schema).repartition(
        get_shuffle_partitions(docs.sparkSession), "lot"
    )
    return partitioned_df.sortWithinPartitions("document", "position").drop("lot")


def restore_source_order(
    pieces: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Sort transformed pieces back into source order, using only their content and form.

    Adds ``output_sha256``, the digest of the transformed text, to ``facts``. Does not shuffle.
    """
    segment_by_sentinel = {
        sentinel.encode(): segment for segment, sentinel in enumerate(config.sentinels)
    }
    sentinel_pattern = re.compile(
        b"(" + b"|".join(map(re.escape, segment_by_sentinel)) + b")"
    )

    def rekey_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for doc_key, metadata, chunks in _group_pieces_by_document(batches):
            digest = hashlib.sha256()
            segment = _PREFIX
            positions = count()
            is_transformed = metadata["form"] in _SEGMENT_ORDERS
            for chunk in chunks:
                digest.update(chunk)
                for fragment in (
                    sentinel_pattern.split(chunk) if is_transformed else [chunk]
                ):
                    if is_transformed and fragment in segment_by_sentinel:
                        segment = segment_by_sentinel[fragment]
                    elif fragment:
                        yield _Piece(
                            doc_key, segment << 32 | next(positions), None, fragment
                        )
            yield _Piece(
                doc_key, -1, metadata | {"output_sha256": digest.hexdigest()}, b""
            )

    metadata_type = StructType(
        [*pieces.schema["facts"].dataType, StructField("output_sha256", StringType())]
    )
    schema = (
        StructType.fromDDL("document long, position long")
        .add("facts", metadata_type)
        .add("content", "binary")
    )
    return _map_rows(pieces, rekey_pieces, schema.toNullable()).sortWithinPartitions(
        "document", "position"
    )


def assemble_documents(pieces: DataFrame, with_text: bool = True) -> DataFrame:
    """Concatenate sorted pieces into one row per document with its metadata, ``sha256`` and ``text``.

    With ``with_text=False``, a task holds at most one batch of pieces in memory.
    """

    def concat_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for _, metadata, chunks in _group_pieces_by_document(batches):
            digest, buffer = hashlib.sha256(), []
            for chunk in chunks:
                digest.update(chunk)
                buffer += [chunk] if with_text else []
            yield metadata, digest.hexdigest(), b"".join(buffer)

    schema = StructType(
        [pieces.schema["facts"], *StructType.fromDDL("sha256 string, text binary")]
    )
    text_cols = [F.col("text").cast("string")] if with_text else []
    return _map_rows(pieces, concat_pieces, schema).select(
        "facts.*", "sha256", *text_cols
    )


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Reorder a sample of ``docs`` (doc_id, text) so a model learns to predict the middle from prefix and suffix.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain``. A text stays plain if
    it isn't sampled, is null or empty, or contains a sentinel. Equal split points give an empty middle. A null ID is
    hashed as an empty string. Duplicate rows are preserved, and empty input produces empty output.

    Returns:
        A DataFrame with doc_id, n (the number of units), form, prefix_chars and middle_chars (both null for plain
        texts), and the output's sha256 and text.
    """
    return assemble_documents(build_output_pieces(docs, config))


def restore(
    transformed_df: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Invert ``fill_in_middle``, returning the doc_id and source text for each (doc_id, form, text) row.

    A null or unknown form is treated as plain, and a null text as empty. Text before the first sentinel is
    part of the prefix.
    """
    pieces = transformed_df.select(
        F.monotonically_increasing_id().alias("document"),
        F.lit(0).alias("position"),
        F.struct("doc_id", "form").alias("facts"),
        text_bytes().alias("content"),
    )
    return assemble_documents(restore_source_order(pieces, config)).select(
        "doc_id", "text"
    )
