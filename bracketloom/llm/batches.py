"""Process texts with NumPy in size-bounded batches, either during the scan or in hash-partitioned blocks."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bracketloom.llm.ragged import Ragged, portions
from bracketloom.operators.timeline import Timeline
from bracketloom.session import get_shuffle_partitions
from bracketloom.sources.workspace import materialize

MEGABYTE = 1 << 20

# Per-row overhead, so that empty texts also count toward the block size.
_ROW_BYTES = 32

Columns = Mapping[str, Any]


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def to_arrow_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch matching ``schema`` from named NumPy arrays, Arrow arrays or lists."""

    def to_array(values: Any, data_type: pa.DataType) -> pa.Array:
        values = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
        )
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema=schema
    )


def schemas(
    result_ddl: str, passthrough_df: DataFrame | None = None
) -> tuple[StructType, pa.Schema]:
    """Return the Spark and Arrow output schemas: passthrough columns followed by result columns.

    A result column replaces any passthrough column with the same name.
    """
    result_schema = StructType.fromDDL(result_ddl)
    passthrough_fields = (
        []
        if passthrough_df is None
        else [
            field
            for field in passthrough_df.schema
            if field.name.lower() not in result_schema.names
        ]
    )
    schema = StructType(passthrough_fields + result_schema.fields).toNullable()
    return schema, to_arrow_schema(schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[Ragged], Columns],
    result_ddl: str,
    carry: Sequence[str] = ("doc_id",),
    column: str = "text",
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to whole texts in batches of about ``batch_bytes``, without a shuffle.

    ``func`` must return the columns declared in ``result_ddl``, with one row per text unless ``carry`` is empty.
    """
    schema, arrow_schema = schemas(result_ddl, docs.select(*carry))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *_, text_array = batch.columns
            for start, end in portions(
                Ragged.from_binary(text_array).offsets, batch_bytes
            ):
                *passthrough, texts = batch.slice(start, end - start).columns
                yield to_arrow_batch(
                    {
                        **dict(zip(carry, passthrough)),
                        **func(Ragged.from_binary(texts)),
                    },
                    arrow_schema,
                )

    temp_col = "_".join([*carry, column, "bytes"])
    return docs.select(*carry, text_bytes(column).alias(temp_col)).mapInArrow(
        process_batches, schema
    )


class DocumentBlock:
    """The documents in one block, sorted by id (nulls last) and text."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number: int = rows["block"][0].as_py()
        self.texts = Ragged.from_binary(self.rows["text"])

    def sort_keys(self) -> np.ndarray:
        """Return the document ids, with nulls replaced by the maximum int64 value."""
        return self.rows["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def with_distribution_hash(
    rows: DataFrame, key_cols: Sequence[str], weight: Column
) -> tuple[DataFrame, int]:
    """Add a hash column ``lot`` for even partitioning, and return the rows with their total weight.

    Hashing ``key_cols`` alone cannot separate duplicate keys, so duplicates are numbered and salted with that
    number. The resulting hashes depend only on the data, not on row order.
    """
    hashed_df = rows.withColumn("lot", F.xxhash64(*key_cols))
    hash_stats = hashed_df.groupBy("lot").agg(
        F.sum(weight).alias("weight"), F.count("*").alias("copies")
    )
    total_weight, n_duplicate_hashes = hash_stats.agg(
        F.sum("weight"), F.count_if(F.col("copies") > 1)
    ).first()
    if not n_duplicate_hashes:
        return hashed_df, total_weight or 0
    duplicate_hashes = materialize(
        hash_stats.where("copies > 1").select("lot"), "repeated-lots"
    )
    duplicates_df = hashed_df.join(duplicate_hashes, "lot", "left_semi").withColumn(
        "serial", F.monotonically_increasing_id()
    )
    duplicates_df = materialize(duplicates_df, "copies")
    numbered_df = Timeline(duplicates_df, ["serial"]).accumulate(
        duplicates_df, ["lot"], {"copy": "1"}
    )
    salted_df = numbered_df.withColumn("lot", F.xxhash64("lot", "copy"))
    return (
        salted_df.select(*hashed_df.columns).unionByName(
            hashed_df.join(duplicate_hashes, "lot", "left_anti")
        ),
        total_weight,
    )


class PartitionedCorpus:
    """A corpus hash-partitioned into blocks of similar size, for operations that need corpus-wide statistics.

    Each block emits each lookup key once (e.g. a word whose frequency it needs), and the results are cogrouped
    back to it. Even a hot key therefore has at most one row per block, and the texts are shuffled only once
    regardless of the number of passes. Hashing avoids skew from large sources or duplicate groups, and keeps
    blocks deterministic across task retries.

    Args:
        block_bytes: Upper limit on the mean block size. Blocks may shrink to a quarter of this to keep all
            tasks busy. Texts are never split.
        payload: An extra column passed through with each document.
    """

    def __init__(
        self, docs: DataFrame, block_bytes: int, payload: Column | None = None
    ):
        payload_cols = [] if payload is None else [payload.alias("payload")]
        rows = docs.select(
            F.col("doc_id").cast("long"), text_bytes().alias("text"), *payload_cols
        )
        hashed_df, total_bytes = with_distribution_hash(
            rows, ["doc_id", "text"], F.octet_length("text") + _ROW_BYTES
        )
        total_bytes = max(total_bytes, 1)
        max_useful_tasks = math.ceil(4 * total_bytes / block_bytes)
        self.tasks = max(
            min(get_shuffle_partitions(docs.sparkSession), max_useful_tasks),
            math.ceil(total_bytes / (1 << 30)),
        )
        self.count = self.tasks * math.ceil(total_bytes / block_bytes / self.tasks)
        self._carried = rows.drop("text")
        self._grouped = self.group(
            hashed_df.withColumn("block", self.number(F.col("lot"))).drop("lot")
        )

    def number(self, hash_col: Column) -> Column:
        return F.pmod(hash_col, self.count).cast("int")

    def group(self, rows: DataFrame) -> GroupedData:
        """Group rows by ``block``, assigning the same number of blocks to each partition."""
        return rows.repartitionById(self.tasks, "block").groupBy("block")

    def map(
        self, func: Callable[[DocumentBlock], Columns], result_ddl: str
    ) -> DataFrame:
        """Apply ``func`` to each block and return the resulting rows."""
        schema, arrow_schema = schemas(result_ddl)

        def process_block(rows: pa.Table) -> pa.Table:
            return pa.table(to_arrow_batch(func(DocumentBlock(rows)), arrow_schema))

        return self._grouped.applyInArrow(process_block, schema)

    def map_with(
        self,
        lookup_df: DataFrame,
        func: Callable[[DocumentBlock, pa.Table], Columns],
        result_ddl: str,
        per_text: bool = False,
    ) -> DataFrame:
        """Cogroup the corpus with ``lookup_df`` by block number and apply ``func`` to each group.

        If ``per_text`` is set, ``func`` must return one row per text, and the id and payload are added to each row.
        """
        schema, arrow_schema = schemas(result_ddl, self._carried if per_text else None)

        def process_block(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
            block = DocumentBlock(rows)
            block_columns = dict(zip(block.rows.column_names, block.rows.columns))
            return pa.table(
                to_arrow_batch(
                    {**block_columns, **func(block, lookup_rows)}, arrow_schema
                )
            )

        return self._grouped.cogroup(self.group(lookup_df)).applyInArrow(
            process_block, schema
        )
