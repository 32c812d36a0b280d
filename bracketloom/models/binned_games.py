"""Training data binned to one byte per feature and cached on the executors for repeated boosting passes.

Each pair of features is packed into one cell (a joint bin index), so a single addition updates both histograms.
A pass returns only aggregates, whose size is independent of the row count.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from bracketloom.session import ROWS_PER_TASK

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size and number of bins used to compute split thresholds, matching Spark ML.
SAMPLE_ROWS = 10_000
NUM_BINS = 32
# A larger-than-expected sample produces extra bins. This allows for twelve standard deviations of the sample size.
MAX_BINS = 36

BLOCK_ROWS = 1 << 14

# Above this many tasks, results are partially aggregated on the executors first.
MAX_CONCURRENT_AGGREGATIONS = 64

# Every pass reapplies the latest trees. These intervals control when margins are persisted and lineage is truncated.
TREES_PER_UPDATE = 10
TREES_PER_CHECKPOINT = 200

# A batch of games: cells (one row per feature pair), signs (1 for a win, -1 for a loss) and margins (half the log-odds).
Block = tuple[np.ndarray, np.ndarray, np.ndarray]
# The splits from the root to a node, each as (feature, last bin of the left child, whether to go right).
Path = tuple[tuple[int, int, bool], ...]
# Either a leaf index or (feature, last bin of the left child, left subtree, right subtree).
Branch = int | tuple
# A tree and each leaf's contribution to the margin.
BoostingStep = tuple[Branch, np.ndarray]


def _cuts(values: Sequence[float], n_expected: float, n_bins: int) -> np.ndarray:
    """Return midpoints that split a sample into equal-frequency bins. Omitted zeros are inferred from ``n_expected``."""
    distinct, counts = np.unique(values, return_counts=True)
    if (n_zeros := n_expected - len(values)) > 100 * len(
        values
    ) * sys.float_info.epsilon:
        zero_index = np.searchsorted(distinct, 0.0)
        distinct = np.insert(distinct, zero_index, 0.0)
        counts = np.insert(counts.astype(float), zero_index, n_zeros)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    stride = target = n_expected / n_bins
    thresholds = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        if abs(current_count - target) < abs(next_count - target):
            thresholds.append(midpoint)
            target += stride
    return np.array(thresholds)


def candidate_thresholds(
    vectors_df: DataFrame, n_rows: int, n_features: int, seed: int
) -> list[np.ndarray]:
    """Return the candidate split thresholds per feature that Spark ML would use for the same rows and seed."""
    spark = vectors_df.sparkSession
    fraction = min(1.0, SAMPLE_ROWS / n_rows)
    if fraction < 1:
        # Only the JVM RDD sampler reproduces Spark ML's sample.
        sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
            seed
        ).nextInt()
        sample_rdd = vectors_df._jdf.javaRDD().sample(False, fraction, sample_seed)
        vectors_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, vectors_df._jdf.schema()),
            spark,
        )
    exploded_df = vectors_df.select(
        F.posexplode(vector_to_array(F.col("features"))).alias("feature", "value")
    )
    values_df = (
        exploded_df.where(F.col("value") != 0)
        .groupBy("feature")
        .agg(F.collect_list("value"))
    )
    thresholds = values_df.rdd.mapValues(
        partial(_cuts, n_expected=fraction * n_rows, n_bins=min(NUM_BINS, n_rows))
    ).collectAsMap()
    return [thresholds.get(feature, np.empty(0)) for feature in range(n_features)]


def _bin_features(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["values"].flatten().to_numpy().reshape(-1, len(thresholds))
        bins = np.zeros((len(thresholds) + len(thresholds) % 2, len(values)), np.uint16)
        for feature, bin_edges in enumerate(thresholds):
            bins[feature] = np.searchsorted(bin_edges, values[:, feature])
        cells = np.ravel_multi_index(
            (bins[::2], bins[1::2]), (MAX_BINS, MAX_BINS)
        ).T.astype(np.uint16, order="C")
        yield pa.record_batch(
            {
                "y": batch["y"],
                "cells": pa.array([row.tobytes() for row in cells], pa.binary()),
            }
        )


def _iter_blocks(rows: Iterable[Row]) -> Iterator[Block]:
    rows = iter(rows)
    while block_rows := list(islice(rows, BLOCK_ROWS)):
        labels, cells = zip(*block_rows)
        cells_by_row = np.frombuffer(b"".join(cells), np.uint16).reshape(
            len(block_rows), -1
        )
        yield np.ascontiguousarray(cells_by_row.T), 2 * np.array(
            labels, np.int8
        ) - 1, np.zeros(len(block_rows))


def _goes_right(cells: np.ndarray, feature: int, split_bin: int) -> np.ndarray:
    pair_cells = cells[feature // 2]
    if feature % 2:
        # Integer division is many times faster than modulo in NumPy.
        return pair_cells - pair_cells // MAX_BINS * MAX_BINS > split_bin
    return pair_cells >= (split_bin + 1) * MAX_BINS


def _leaf_indices(cells: np.ndarray, node: Branch) -> np.ndarray | np.uint8:
    if isinstance(node, int):
        return np.uint8(node)
    feature, split_bin, left, right = node
    right_mask = _goes_right(cells, feature, split_bin).view(np.uint8)
    # Taking the maximum works because leaves are numbered from left to right.
    return np.maximum(
        _leaf_indices(cells, left), _leaf_indices(cells, right) * right_mask
    )


def _update_margins(steps: Sequence[BoostingStep], block: Block) -> Block:
    cells, signs, margins = block
    for tree, leaf_values in steps:
        margins = margins + leaf_values.take(_leaf_indices(cells, tree))
    return cells, signs, margins


def _pseudo_residuals(block: Block, n_trees: int) -> np.ndarray:
    """Return the next tree's targets: signed labels for the first tree, the negative loss gradient for the rest."""
    _, signs, margins = block
    return (
        4 * signs / (1 + np.exp(2 * signs * margins))
        if n_trees
        else signs.astype(float)
    )


def _compute_histograms(
    paths: Sequence[Path], n_pairs: int, n_trees: int, blocks: Iterable[Block]
) -> np.ndarray:
    # The imaginary part holds row counts. Root counts never change, so they are computed only for the first tree.
    histograms = [
        np.zeros((n_pairs, MAX_BINS**2), complex if path or not n_trees else float)
        for path in paths
    ]
    for block in blocks:
        residuals = _pseudo_residuals(block, n_trees)
        for path, histogram in zip(paths, histograms):
            cells, weights = block[0], residuals
            if path:
                masks = (
                    _goes_right(cells, feature, split_bin) == is_right
                    for feature, split_bin, is_right in path
                )
                row_indices = np.flatnonzero(reduce(np.logical_and, masks))
                cells, weights = cells.take(row_indices, axis=1), weights.take(
                    row_indices
                )
            if np.iscomplexobj(histogram):
                weights = weights + 1j
                for sums, pair_cells in zip(histogram, cells):
                    np.add.at(sums, pair_cells.astype(np.intp), weights)
            else:
                for sums, pair_cells in zip(histogram, cells):
                    sums += np.bincount(pair_cells, weights, MAX_BINS**2)
    joint_histograms = [
        histogram.reshape(n_pairs, MAX_BINS, MAX_BINS) for histogram in histograms
    ]
    marginals = np.array(
        [
            np.hstack([joint.sum(axis=2), joint.sum(axis=1)])
            for joint in joint_histograms
        ]
    )
    return marginals.reshape(len(paths), -1, MAX_BINS)


def _total_loss(blocks: Iterable[Block]) -> float:
    return sum(
        2 * np.logaddexp(0, -2 * signs * margins).sum() for _, signs, margins in blocks
    )


def _leaf_sums_of_squares(
    steps: Sequence[BoostingStep], blocks: Iterable[Block]
) -> np.ndarray:
    sums = np.zeros((len(steps), max(len(leaf_values) for _, leaf_values in steps)))
    for cells, signs, _ in blocks:
        margins = np.zeros(len(signs))
        for index, (tree, leaf_values) in enumerate(steps):
            leaves = np.broadcast_to(_leaf_indices(cells, tree), signs.shape)
            sums[index] += np.bincount(
                leaves,
                _pseudo_residuals((cells, signs, margins), index) ** 2,
                sums.shape[1],
            )
            margins += leaf_values.take(leaves)
    return sums


class BinnedGames:
    """Binned, labelled vectors and their margins under the current ensemble. Call ``close`` to unpersist them."""

    def __init__(
        self, vectors_df: DataFrame, n_rows: int, thresholds: Sequence[np.ndarray]
    ):
        # Task startup is expensive relative to the aggregation, so use one partition per core until they are full.
        n_cores = vectors_df.sparkSession.sparkContext.defaultParallelism
        n_partitions = min(
            math.ceil(n_rows / BLOCK_ROWS),
            n_cores * math.ceil(n_rows / (n_cores * ROWS_PER_TASK)),
        )
        label = F.when(F.col("y").isin(0, 1), F.col("y")).otherwise(
            F.raise_error("Labels must be 0 or 1.")
        )
        df = vectors_df.select(
            label.cast("double").alias("y"),
            vector_to_array(F.col("features")).alias("values"),
        )
        binned_df = df.mapInArrow(
            partial(_bin_features, thresholds), "y double, cells binary"
        ).repartition(n_partitions)
        self._blocks = binned_df.rdd.mapPartitions(_iter_blocks).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )
        self._levels = max(
            1, math.ceil(math.log(n_partitions, MAX_CONCURRENT_AGGREGATIONS))
        )
        self._n_rows = n_rows
        self._n_pairs = math.ceil(len(thresholds) / 2)
        self._steps: list[BoostingStep] = []
        self._n_stored = 0
        self._root_counts: np.ndarray | None = None

    def add(self, step: BoostingStep) -> None:
        self._steps.append(step)

    def histograms(self, paths: Sequence[Path]) -> dict[Path, np.ndarray]:
        """Return row counts and pseudo-residual sums by feature and bin for each given node of the next tree."""
        if not paths:
            return {}
        sums = self._add_up(
            partial(_compute_histograms, paths, self._n_pairs, len(self._steps))
        )
        by_path = {
            path: np.array([histogram.imag, histogram.real])
            for path, histogram in zip(paths, sums)
        }
        if () in by_path:
            if self._steps:
                by_path[()][0] = self._root_counts
            self._root_counts = by_path[()][0]
        return by_path

    def loss(self) -> float:
        """Return the mean loss as defined by Spark ML, which is twice the standard log loss."""
        return self._add_up(_total_loss) / self._n_rows

    def squares(self) -> np.ndarray:
        """Return the sum of squared pseudo-residuals by tree and leaf."""
        return self._add_up(partial(_leaf_sums_of_squares, self._steps))

    def close(self) -> None:
        self._blocks.unpersist()

    def _add_up(
        self, agg_func: Callable[[Iterable[Block]], np.ndarray | float]
    ) -> np.ndarray | float:
        previous_rdd, steps = self._blocks, self._steps[self._n_stored :]
        if len(steps) >= TREES_PER_UPDATE:
            self._blocks = previous_rdd.map(partial(_update_margins, steps)).persist(
                StorageLevel.MEMORY_AND_DISK_DESER
            )
            self._n_stored, steps = len(self._steps), []
            if self._n_stored % TREES_PER_CHECKPOINT == 0:
                self._blocks.checkpoint()
        try:
            sums_rdd = self._blocks.mapPartitions(
                lambda blocks: [
                    agg_func(_update_margins(steps, block) for block in blocks)
                ]
            )
            return sums_rdd.treeReduce(np.add, self._levels)
        finally:
            if previous_rdd is not self._blocks:
                previous_rdd.unpersist()
