"""K-means over embeddings in exact integer arithmetic, so results are deterministic across partitionings and reruns.

Vectors are packed into blocks and materialized once as a bucketed table. Each iteration joins them with the previous
iteration's co-bucketed distance bounds and writes only the new bounds. Only per-task deltas to the cluster sums are
shuffled, and losing an executor costs only part of one iteration. The driver holds only the centroid history.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketloom.llm.batches import to_arrow_batch, schemas, with_distribution_hash
from bracketloom.llm.centroid_bounds import (
    BOUNDS,
    MAX_ROUNDS,
    UNASSIGNED,
    Centroids,
    to_python_ints,
    initial_bounds,
)
from bracketloom.session import get_shuffle_partitions, create_small_df
from bracketloom.sources.bucketed import MAX_BUCKETS, BucketSpec
from bracketloom.sources.workspace import materialize

_ASSIGNMENTS_SCHEMA = "vec_id long, cluster int, distance long, rescans int"
_STATE_SCHEMA = "block long, bounds binary, changes array<struct<cell: long, place: long, digit: long>>"
_BLOCK_COMPONENTS = 1 << 16
_BLOCKS_PER_BUCKET = 2048
_DIGIT_BITS = 32
# Each block is stored in the narrowest dtype that fits. Readers infer the dtype from the bytes per component.
_COMPONENT_TYPES = {2: "<i2", 4: "<i4", 8: "<f8"}


class Clustering(NamedTuple):
    """The final ``centroids``, on the same scale as the quantized vectors, and the materialized ``assignments``.

    ``assignments`` holds each vector's vec_id, cluster, squared distance and ``rescans``: the number of assignment
    steps in which its bounds were inconclusive and it was compared with every centroid.
    """

    centroids: list[list[int]]
    assignments: DataFrame

    def clusters(self) -> DataFrame:
        """Return one row per cluster with its id, comma-separated centroid, vector count and inertia.

        ``cluster_inertia`` is the cluster's sum of squared distances and ``inertia`` is the total over all clusters.
        Each is null if it overflows a 64-bit long.
        """
        # A null distance means it overflowed a 64-bit long.
        distance = F.coalesce(
            F.col("distance").cast("decimal(28)"), F.lit(1e19).cast("decimal(28)")
        )
        stats = (
            self.assignments.groupBy("cluster")
            .agg(F.count("*"), F.sum(distance))
            .collect()
        )
        sizes, sums = (
            {row[0]: int(row[col_idx]) for row in stats} for col_idx in (1, 2)
        )
        inertia = _long_or_none(sum(sums.values()))
        rows = [
            (
                cluster,
                ",".join(map(str, centroid)),
                sizes.get(cluster, 0),
                _long_or_none(sums.get(cluster, 0)),
                inertia,
            )
            for cluster, centroid in enumerate(self.centroids)
        ]
        schema = "cluster int, centroid string, n_vectors long, cluster_inertia long, inertia long"
        return create_small_df(self.assignments.sparkSession, rows, schema)


def collect_centroids(clusters_df: DataFrame) -> list[list[int]]:
    """Collect the centroids from the output of ``Clustering.clusters``, ordered by cluster id."""
    rows = sorted(clusters_df.select("cluster", "centroid").collect())
    return [list(map(int, centroid.split(","))) for _, centroid in rows]


def _long_or_none(value: int) -> int | None:
    return value if value < 1 << 63 else None


def _quantize_vectors(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    components = vectors.combine_chunks().flatten().to_numpy().astype(np.float64)
    return np.floor(scale * components).reshape(len(vectors), -1)


def _filter_valid_vectors(
    vectors_df: DataFrame, dimensions: int, scale: int
) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    # Nulls sort first, and NaN compares greater than infinity.
    min_value = F.get(F.sort_array(vector), 0)
    max_value = F.array_max(vector)
    is_finite = (scale * min_value > -math.inf) & (scale * max_value < math.inf)
    valid_df = vectors_df.where((F.array_size(vector) == dimensions) & is_finite)
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _materialize_blocks(
    vectors_df: DataFrame, scale: int, rows_per_block: int
) -> tuple[DataFrame, BucketSpec]:
    """Materialize quantized vectors, about ``rows_per_block`` per output row. Return the table and its bucket spec."""
    hashed_df, row_count = with_distribution_hash(
        vectors_df, vectors_df.columns, F.lit(1)
    )
    num_blocks = math.ceil(row_count / rows_per_block)
    parallelism = min(
        get_shuffle_partitions(vectors_df.sparkSession), math.ceil(num_blocks / 2)
    )
    buckets = BucketSpec(
        ["block"],
        min(max(parallelism, math.ceil(num_blocks / _BLOCKS_PER_BUCKET)), MAX_BUCKETS),
    )
    schema, arrow_schema = schemas("block long, vec_ids array<long>, components binary")

    def pack_block(rows: pa.Table) -> pa.Table:
        components = _quantize_vectors(rows["embedding"], scale)
        item_size = next(
            (size for size in (2, 4) if np.abs(components).max() < 1 << 8 * size - 1), 8
        )
        columns = {
            "block": rows["block"][:1],
            "vec_ids": pa.ListArray.from_arrays(
                [0, len(rows)], rows["vec_id"].combine_chunks()
            ),
            "components": [components.astype(_COMPONENT_TYPES[item_size]).tobytes()],
        }
        return pa.table(to_arrow_batch(columns, arrow_schema))

    bucketed_df = buckets.deal(
        hashed_df.withColumn("block", F.pmod("lot", F.lit(num_blocks))).drop("lot")
    )
    return (
        buckets.materialize(
            bucketed_df.groupBy("block").applyInArrow(pack_block, schema),
            "vector-blocks",
        ),
        buckets,
    )


class _VectorBlock(NamedTuple):
    number: int
    vec_ids: pa.Array
    vectors: np.ndarray
    bounds: np.ndarray


def _read_stored_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[_VectorBlock]:
    for batch in batches:
        for block_id, ids, blob, raw_bounds in zip(
            *batch.select(["block", "vec_ids", "components", "bounds"]).columns
        ):
            components = blob.as_buffer()
            vectors = np.frombuffer(
                components, _COMPONENT_TYPES[len(components) // len(ids) // dimensions]
            )
            bounds = (
                np.frombuffer(raw_bounds.as_buffer(), BOUNDS)
                if raw_bounds.is_valid
                else initial_bounds(len(ids))
            )
            yield _VectorBlock(
                block_id.as_py(), ids.values, vectors.reshape(-1, dimensions), bounds
            )


def _read_vectors_as_blocks(
    batches: Iterator[pa.RecordBatch], dimensions: int, scale: int
) -> Iterator[_VectorBlock]:
    """Quantize already validated vectors and yield them in input order, as blocks with initial bounds."""
    for batch in batches:
        for rows in pa.table(batch).to_batches(
            math.ceil(_BLOCK_COMPONENTS / dimensions)
        ):
            vectors = _quantize_vectors(pa.chunked_array([rows["embedding"]]), scale)
            yield _VectorBlock(0, rows["vec_id"], vectors, initial_bounds(len(rows)))


def _split_into_digits(values: np.ndarray) -> pa.Array:
    """Split arbitrary-precision integers into (cell, place, digit) structs that Spark can sum without overflow."""
    cells = np.flatnonzero(values)
    place = 0
    chunks = [np.zeros((3, 0), np.int64)]
    values = values.ravel()[cells]
    while len(cells):
        carry = (values + (1 << _DIGIT_BITS - 1)) >> _DIGIT_BITS
        chunks.append(
            np.array(
                [cells, np.full_like(cells, place), values - (carry << _DIGIT_BITS)],
                np.int64,
            )
        )
        cells = cells[carry != 0]
        values = carry[carry != 0]
        place = place + 1
    return pa.StructArray.from_arrays(
        list(np.concatenate(chunks, axis=1)), ["cell", "place", "digit"]
    )


def _reassign_blocks(blocks_df: DataFrame, centroids: Centroids) -> DataFrame:
    """Return each block's updated bounds, plus one row per task with its ``changes`` to the cluster sums and sizes."""
    schema, arrow_schema = schemas(_STATE_SCHEMA)
    k, dimensions = centroids.points.shape

    def reassign_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        deltas = np.zeros((k + 1, dimensions + 1), object)
        block = None
        for block in _read_stored_blocks(batches, dimensions):
            bounds = centroids.assign(block.vectors, block.bounds)
            reassigned = bounds["cluster"] != block.bounds["cluster"]
            points = np.insert(
                centroids.exactly(block.vectors[reassigned])[0], dimensions, 1, axis=1
            )
            cluster_ids = np.concatenate(
                [bounds["cluster"][reassigned], block.bounds["cluster"][reassigned]]
            )
            affected_clusters, inverse = np.unique(cluster_ids, return_inverse=True)
            block_deltas = np.zeros(
                (len(affected_clusters), dimensions + 1), points.dtype
            )
            np.add.at(block_deltas, inverse, np.concatenate([points, -points]))
            deltas[affected_clusters] += to_python_ints(block_deltas)
            yield to_arrow_batch(
                {
                    "block": [block.number],
                    "bounds": [bounds.tobytes()],
                    "changes": [None],
                },
                arrow_schema,
            )
        if block:
            digits = _split_into_digits(deltas[:UNASSIGNED])
            changes = pa.ListArray.from_arrays([0, len(digits)], digits)
            yield to_arrow_batch(
                {"block": [block.number], "bounds": [None], "changes": changes},
                arrow_schema,
            )

    return blocks_df.mapInArrow(reassign_partition, schema)


def _accumulate_cluster_deltas(totals: np.ndarray, state_df: DataFrame) -> None:
    """Add one iteration's deltas to the cluster sums and sizes in place, collecting only a few digits per value."""
    digits_df = (
        state_df.select(F.inline("changes"))
        .groupBy("cell", "place")
        .agg(F.sum("digit"))
    )
    for cell, place, digit in zip(*digits_df.toArrow().to_pydict().values()):
        totals.flat[cell] += digit << place * _DIGIT_BITS


def _compute_assignments(
    df: DataFrame,
    centroids: Centroids,
    read_blocks: Callable[..., Iterator[_VectorBlock]],
) -> DataFrame:
    schema, arrow_schema = schemas(_ASSIGNMENTS_SCHEMA)

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in read_blocks(batches, centroids.points.shape[1]):
            bounds = centroids.assign(block.vectors, block.bounds)
            distances = centroids.distances(block.vectors, bounds["cluster"])
            columns = {
                name: bounds[name].astype(np.int32) for name in ("cluster", "rescans")
            }
            int64_distances = (
                list(map(_long_or_none, distances))
                if distances.dtype == object
                else distances.astype(np.int64)
            )
            yield to_arrow_batch(
                {"vec_id": block.vec_ids, "distance": int64_distances, **columns},
                arrow_schema,
            )

    return materialize(df.mapInArrow(assign_partition, schema), "assignments")


def _validate_centroids(
    centroids: Sequence[Sequence[int]], dimensions: int
) -> np.ndarray:
    if not dimensions or {len(centroid) for centroid in centroids} != {dimensions}:
        raise ValueError(
            "Give at least one centroid, and all with as many components as the vectors."
        )
    return to_python_ints(np.array(centroids, object))


def _sample_initial_centroids(
    vectors_df: DataFrame, k: int, seed: int, scale: int
) -> np.ndarray:
    sort_key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    sample = (
        vectors_df.orderBy(sort_key.asc_nulls_last(), "embedding").limit(k).toArrow()
    )
    return to_python_ints(_quantize_vectors(sample["embedding"], scale))


def assign_vectors(
    vectors_df: DataFrame, centroids: Sequence[Sequence[int]], scale: int = 1024
) -> Clustering:
    """Assign each row of ``vectors_df`` (vec_id, embedding) to its nearest centroid, in one scan with no shuffle.

    The centroids are not updated. Invalid vectors, ties and duplicate rows are handled as in ``cluster_vectors``, and
    ``scale`` must match the value used to fit the centroids. Empty input produces no assignments.
    """
    dimensions = max(map(len, centroids), default=0)
    model = Centroids([_validate_centroids(centroids, dimensions)])
    valid_df = _filter_valid_vectors(vectors_df, dimensions, scale)
    return Clustering(
        model.points.tolist(),
        _compute_assignments(
            valid_df, model, partial(_read_vectors_as_blocks, scale=scale)
        ),
    )


def cluster_vectors(
    vectors_df: DataFrame,
    k: int,
    dimensions: int,
    rounds: int = 10,
    seed: int = 3,
    scale: int = 1024,
    block_components: int = _BLOCK_COMPONENTS,
    start: Sequence[Sequence[int]] | None = None,
) -> Clustering:
    """Cluster ``vectors_df`` (vec_id, embedding) with Lloyd's algorithm, quantizing each component to floor(scale * x).

    Vectors are dropped unless they have ``dimensions`` components, all non-null and finite after scaling. The initial
    centroids are the ``k`` vectors with the lowest SHA-256 of ``<seed>:<vec_id>``, or all vectors if there are fewer;
    null ids sort last, and duplicate ids are ordered by embedding. Each iteration assigns every vector to its nearest
    centroid, breaking ties by lowest cluster id, and updates each centroid to the floor of its cluster's mean. Empty
    clusters keep their centroid. A final assignment pass follows the last iteration.

    Duplicate rows are each counted and assigned. With no valid rows, the result has no centroids or assignments.
    Comparisons are exact at any magnitude, but a squared distance that overflows a 64-bit long is reported as null.

    Args:
        start: The ``k`` centroids of a previous clustering, used as a warm start instead of sampling new ones.
    """
    if k < 1 or dimensions < 1 or scale < 1 or not 0 <= rounds <= MAX_ROUNDS:
        raise ValueError(
            f"Give a positive k, dimensions and scale, and up to {MAX_ROUNDS} rounds."
        )
    if start is not None and len(start) != k:
        raise ValueError(f"Give {k} centroids to start from, not {len(start)}.")
    valid_df = _filter_valid_vectors(vectors_df, dimensions, scale)
    if valid_df.isEmpty():
        return Clustering(
            [], create_small_df(vectors_df.sparkSession, [], _ASSIGNMENTS_SCHEMA)
        )

    initial_centroids = (
        _sample_initial_centroids(valid_df, k, seed, scale)
        if start is None
        else _validate_centroids(start, dimensions)
    )
    packed_df, buckets = _materialize_blocks(
        valid_df, scale, math.ceil(block_components / dimensions)
    )
    blocks_df = packed_df.withColumn("bounds", F.lit(None).cast("binary"))
    history = [initial_centroids]
    totals = np.zeros((len(initial_centroids), dimensions + 1), object)
    for _ in range(rounds):
        state_df = buckets.materialize(
            _reassign_blocks(blocks_df, Centroids(history)), "bounds"
        )
        blocks_df = packed_df.join(
            state_df.select("block", "bounds").dropna().hint("shuffle_hash"), "block"
        )
        _accumulate_cluster_deltas(totals, state_df)
        sums, sizes = np.hsplit(totals, [dimensions])
        history.append(np.where(sizes > 0, sums // np.maximum(sizes, 1), history[-1]))
        if np.array_equal(history[-1], history[-2]):
            break
    return Clustering(
        history[-1].tolist(),
        _compute_assignments(blocks_df, Centroids(history), _read_stored_blocks),
    )
