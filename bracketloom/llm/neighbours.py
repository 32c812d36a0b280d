"""Approximate nearest neighbour search by cosine similarity: one HNSW graph per shard, with results merged.

Rows are ignored if the id is null, or the vector is null, empty, all zeros or has a null or non-finite
component. Only vectors of the same dimension are compared. Ties are broken by the smaller id.

Broadcast tables have one row per distinct vector dimension, so their row count is at most the largest dimension.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketloom.llm.batches import MEGABYTE, to_arrow_batch, schemas
from bracketloom.llm.hnsw import NO_NODE, HnswGraph
from bracketloom.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from bracketloom.session import get_shuffle_partitions
from bracketloom.sources.workspace import materialize

_INDEX_SCHEMA = "width int, shard int, degree int, node int, vec_ids array<long>, vector array<double>, links array<int>"
# Sentinel shard id that identifies query rows when they are shuffled together with the index.
_QUERY_MARKER = -1


def _distinct_valid_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate, since identical rows would all hash to the same shard and skew it."""
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = df.where(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    distinct_df = valid_df.select("vec_id", "embedding").distinct()
    return distinct_df.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.size(vector).alias("width"),
    )


def _assign_shards(vectors: DataFrame, shard_rows: int) -> DataFrame:
    """Hash the vectors of each dimension into shards of about ``shard_rows`` rows."""
    shard_counts = vectors.groupBy("width").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards")
    )
    shard = F.pmod(F.xxhash64("vec_id", "vector"), "shards").cast("int")
    return (
        vectors.join(F.broadcast(shard_counts), "width")
        .withColumn("shard", shard)
        .drop("shards")
    )


def _repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count, so Spark doesn't coalesce many small groups into one task."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def _lists(column: pa.ChunkedArray) -> Ragged:
    list_array = column.combine_chunks()
    return Ragged(
        list_array.flatten().to_numpy(),
        lengths_to_offsets(list_array.value_lengths().to_numpy()),
    )


def _normalize_vectors(vectors: Ragged) -> np.ndarray:
    """L2-normalize the vectors. Scaling by a power of two first avoids overflow when squaring extreme values."""
    matrix = vectors.values.reshape(len(vectors), -1)
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_index(
    vectors: DataFrame, shard_rows: int = 10_000, degree: int = 16, beam_width: int = 64
) -> DataFrame:
    """Index every valid row of ``vectors`` (vec_id, embedding) and materialize the index in shared storage.

    Shards are assigned by hash, so they stay balanced however the vectors cluster. Identical vectors in a shard
    share a node. The result is a regular table with one row and one flat neighbour array per node.

    Args:
        shard_rows: Upper bound on the mean number of rows per shard. Larger shards make searches cheaper.
        degree: Number of neighbours a new node gets in each of its layers.
        beam_width: Number of candidates from which those neighbours are selected.
    """
    if degree < 2:
        raise ValueError("A node needs at least two neighbours.")
    schema, arrow_schema = schemas(_INDEX_SCHEMA)

    def build_shard(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("lot")
        distinct_vectors, nodes = _lists(rows["vector"]).distinct()
        members = np.unique(np.column_stack([nodes, rows["vec_id"].to_numpy()]), axis=0)
        links = HnswGraph.build(
            _normalize_vectors(distinct_vectors), degree, beam_width
        ).links
        constants = zip(
            ("width", "shard", "degree"), (key[0].as_py(), key[1].as_py(), degree)
        )
        columns = {
            **{
                name: np.full(len(distinct_vectors), value) for name, value in constants
            },
            "node": np.arange(len(distinct_vectors)),
            "vec_ids": pa.ListArray.from_arrays(
                run_offsets(members[:, 0]), members[:, 1]
            ),
            "vector": pa.ListArray.from_arrays(
                distinct_vectors.offsets, distinct_vectors.values
            ),
            "links": pa.ListArray.from_arrays(links.offsets, links.values),
        }
        return pa.table(to_arrow_batch(columns, arrow_schema))

    rows = _assign_shards(_distinct_valid_vectors(vectors), shard_rows).withColumn(
        "lot", F.xxhash64("vector")
    )
    shards = _repartition_by_keys(rows, "width", "shard").groupBy("width", "shard")
    return materialize(shards.applyInArrow(build_shard, schema), "vector-index")


def default_beam_width(dimensions: int) -> int:
    """Return a beam width that grows with dimension to offset distance concentration, even for random vectors."""
    return max(160, round(10 * dimensions ** (2 / 3)))


class _Shard:
    """One shard's HNSW graph, held in memory while queries are processed."""

    def __init__(self, nodes: pa.Table):
        self._vectors = _normalize_vectors(_lists(nodes["vector"]))
        self._members = _lists(nodes["vec_ids"])
        self._graph = HnswGraph(
            self._vectors, _lists(nodes["links"]), nodes["degree"][0].as_py()
        )

    def nearest(
        self, query_vectors: np.ndarray, k: int, beam_width: int
    ) -> pd.DataFrame:
        """Return at least the top ``k`` matches per query, rescoring the graph's candidates in double precision."""
        candidates = self._graph.search(query_vectors, max(beam_width, k))
        scores = np.column_stack(
            [
                (self._vectors[column] * query_vectors).sum(axis=1)
                for column in candidates.T
            ]
        )
        scores[candidates == NO_NODE] = -np.inf
        query_idx, candidate_idx = np.nonzero(
            (scores >= np.sort(scores)[:, -k, None]) & (candidates != NO_NODE)
        )
        members = self._members
        nodes = candidates[query_idx, candidate_idx]
        counts = np.minimum(members.lengths[nodes], k)
        ids = members.values[concat_ranges(members.offsets[nodes], counts)]
        scores = np.repeat(scores[query_idx, candidate_idx], counts)
        return pd.DataFrame(
            {"query": np.repeat(query_idx, counts), "vec_id": ids, "score": scores}
        )


def _parts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], int, pa.RecordBatch]]:
    """Split sorted batches at key boundaries, yielding ((width, host), shard, rows) for each part."""
    for batch in batches:
        width, host, shard = (
            batch[name].to_numpy() for name in ("width", "host", "shard")
        )
        for start, end in pairwise(run_offsets(width, host, shard).tolist()):
            yield (width[start], host[start]), shard[start], batch[start:end]


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    beam_width: int | None = None,
    host_bytes: int = 256 * MEGABYTE,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each of ``queries`` (vec_id, embedding), excluding its own id.

    The index is shuffled once. Each host is a group of as many shards as fit in ``host_bytes``, or fewer to keep all
    cores busy; a task loads them and streams the queries through. Each query is therefore replicated once per host
    and searches every shard, keeping ``beam_width`` candidates. The default grows with the vector dimension.

    A query with fewer than ``k`` candidates returns them all, and the result is empty if either input is. Duplicate
    ids, in the queries or the index, are deduplicated by keeping the best score.

    Returns:
        query_id, rank (1-based), vec_id and score (cosine similarity of the original vectors in double precision).
    """
    schema, arrow_schema = schemas("query_id long, vec_id long, score double")

    def search_batch(query_batch: pa.Table, shards: Sequence[_Shard]) -> pa.RecordBatch:
        query_vectors = _normalize_vectors(_lists(query_batch["vector"]))
        search_width = beam_width or default_beam_width(query_vectors.shape[1])
        top_hits = None
        for shard in shards:
            top_hits = pd.concat(
                [top_hits, shard.nearest(query_vectors, k + 1, search_width)]
            )
            top_hits = top_hits.sort_values(
                ["score", "vec_id"], ascending=[False, True]
            ).drop_duplicates(["query", "vec_id"])
            top_hits = top_hits.groupby("query").head(k + 1)
        return to_arrow_batch(
            {
                "query_id": query_batch["vec_id"].take(top_hits["query"].to_numpy()),
                **top_hits,
            },
            arrow_schema,
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, host_parts in groupby(_parts(batches), itemgetter(0)):
            shards = []
            for shard_id, parts in groupby(host_parts, itemgetter(1)):
                if shard_id == _QUERY_MARKER:
                    yield from (
                        search_batch(pa.table(part), shards) for *_, part in parts
                    )
                else:
                    shards.append(
                        _Shard(pa.Table.from_batches(part for *_, part in parts))
                    )

    # Each vector is held in both double and single precision, so a component takes 12 bytes.
    hosts_by_size = F.ceil(
        F.sum(12 * F.col("width") + 4 * F.size("links") + 8 * F.size("vec_ids"))
        / host_bytes
    )
    target_hosts = F.greatest(
        hosts_by_size, F.lit(index.sparkSession.sparkContext.defaultParallelism)
    )
    host_counts = F.broadcast(
        index.groupBy("width").agg(
            F.least(target_hosts, F.max("shard") + 1).cast("int").alias("hosts")
        )
    )
    nodes = index.join(host_counts, "width").withColumn(
        "host", F.col("shard") % F.col("hosts")
    )
    host_queries = (
        _distinct_valid_vectors(queries)
        .join(host_counts, "width")
        .withColumn("host", F.expr("explode(sequence(0, hosts - 1))"))
    )
    rows = nodes.unionByName(
        host_queries.withColumn("shard", F.lit(_QUERY_MARKER)), allowMissingColumns=True
    ).drop("hosts")
    rows = _repartition_by_keys(rows, "width", "host").sortWithinPartitions(
        "width", "host", F.desc("shard"), "node"
    )
    hits = rows.mapInArrow(search_partition, schema).where("query_id != vec_id")
    best_scores = (
        hits.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )
