"""Histogram-based gradient boosting that builds Spark ML's trees more cheaply for large datasets and many rounds.

Thresholds, targets, gains and the stopping rule match Spark ML, and the result is a Spark ML model. Below the root,
histogram subtraction is used: only the smaller child of each split is aggregated, and its sibling is derived from
the parent. Ties in gain go to the first split, whereas Spark ML's choice depends on floating-point rounding.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, closing
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.util import DefaultParamsWriter
from pyspark.sql import DataFrame, SparkSession

from bracketloom.models.binned_games import (
    BinnedGames,
    Branch,
    Path,
    candidate_thresholds,
)
from bracketloom.session import create_small_df
from bracketloom.sources.workspace import enable_checkpoints, new_folder

# Gains up to _MIN_GAIN, and relative differences between gains up to _GAIN_TOLERANCE, are treated as rounding error.
_MIN_GAIN = 1e-18
_GAIN_TOLERANCE = 1e-10

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


@dataclass
class _Node:
    path: Path
    n_rows: float
    total: float
    gain: float = -1.0
    children: tuple[_Node, ...] = ()

    @property
    def mean(self) -> float:
        return self.total / self.n_rows

    @property
    def split(self) -> tuple[int, int]:
        return self.children[0].path[-1][:2]

    def leaves(self) -> list[_Node]:
        return [leaf for child in self.children for leaf in child.leaves()] or [self]

    def branch(self, leaf_ids: Iterator[int]) -> Branch:
        return (
            (*self.split, *(child.branch(leaf_ids) for child in self.children))
            if self.children
            else next(leaf_ids)
        )

    def divide(self, histogram: np.ndarray, min_rows: int) -> list[_Node]:
        """Apply the split with the largest variance reduction. Return the children, smaller first; empty if no gain."""
        left = histogram.cumsum(axis=2)
        right = left[:, :, -1:] - left
        with np.errstate(divide="ignore", invalid="ignore"):
            gains = (
                left[0]
                * right[0]
                * ((left[1] / left[0] - right[1] / right[0]) / self.n_rows) ** 2
            )
        gains[np.minimum(left[0], right[0]) < min_rows] = 0
        if (best_gain := gains.max()) > _MIN_GAIN:
            feature, split_bin = np.argwhere(
                gains >= best_gain * (1 - _GAIN_TOLERANCE)
            )[0].tolist()
            self.gain = float(best_gain)
            self.children = tuple(
                _Node(
                    (*self.path, (feature, split_bin, side is right)),
                    *side[:, feature, split_bin].tolist(),
                )
                for side in (left, right)
            )
        return sorted(self.children, key=lambda child: child.n_rows)


def _grow_tree(games: BinnedGames, max_depth: int, min_rows: int) -> _Node:
    histograms = games.histograms([()])
    root = _Node((), *histograms[()][:, 0].sum(axis=1).tolist())
    level = [root]
    for remaining_depth in reversed(range(max_depth)):
        splits = [
            (node, *children)
            for node in level
            if (children := node.divide(histograms[node.path], min_rows))
        ]
        if remaining_depth:
            histograms |= games.histograms([smaller.path for _, smaller, _ in splits])
            histograms |= {
                larger.path: histograms[node.path] - histograms[smaller.path]
                for node, smaller, larger in splits
            }
            level = [child for node in level for child in node.children]
    return root


def _serialize_nodes(
    node: _Node,
    node_id: int,
    leaf_sum_squares: Iterator[float],
    thresholds: Sequence[np.ndarray],
) -> list[dict]:
    """Serialize a subtree to Spark ML's node format, in preorder.

    ``leaf_sum_squares`` yields each leaf's sum of squared targets in the same order.
    """
    descendants = []
    child_ids = (-1, -1)
    split = (-1, [], -1)
    if node.children:
        left = _serialize_nodes(
            node.children[0], node_id + 1, leaf_sum_squares, thresholds
        )
        right = _serialize_nodes(
            node.children[1], node_id + 1 + len(left), leaf_sum_squares, thresholds
        )
        feature, split_bin = node.split
        descendants = left + right
        child_ids = (left[0]["id"], right[0]["id"])
        split = (feature, [thresholds[feature][split_bin]], -1)
        sum_squares = left[0]["impurityStats"][2] + right[0]["impurityStats"][2]
    else:
        sum_squares = next(leaf_sum_squares)
    node_data = {
        "id": node_id,
        "prediction": node.mean,
        "impurity": sum_squares / node.n_rows - node.mean**2,
        "impurityStats": [node.n_rows, node.total, sum_squares],
        "rawCount": int(node.n_rows),
        "gain": node.gain,
        "leftChild": child_ids[0],
        "rightChild": child_ids[1],
        "split": dict(
            zip(("featureIndex", "leftCategoriesOrThreshold", "numCategories"), split)
        ),
    }
    return [node_data, *descendants]


def _to_spark_model(
    spark: SparkSession,
    estimator: GBTClassifier,
    trees: Sequence[list[dict]],
    weights: Sequence[float],
    n_features: int,
) -> GBTClassificationModel:
    # Spark only accepts prebuilt trees from a saved model, so write them in its format and load them back.
    model_dir = new_folder(spark, "trees")
    model_metadata = {
        "class": "org.apache.spark.ml.classification.GBTClassificationModel",
        "numFeatures": n_features,
    }
    DefaultParamsWriter.saveMetadata(
        estimator, model_dir, spark, {**model_metadata, "numTrees": len(trees)}
    )
    tree_metadata = {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "sparkVersion": spark.version,
    }
    tree_metadata |= {"timestamp": 0, "paramMap": {}, "defaultParamMap": {}}
    metadata_rows = [
        (i, json.dumps({**tree_metadata, "uid": f"{estimator.uid}_{i}"}), weights[i])
        for i in range(len(trees))
    ]
    create_small_df(spark, metadata_rows, "_1 int, _2 string, _3 double").coalesce(
        1
    ).write.parquet(f"{model_dir}/treesMetadata")
    node_rows = [
        (tree_id, node)
        for tree_id, tree_nodes in enumerate(trees)
        for node in tree_nodes
    ]
    create_small_df(spark, node_rows, _SAVED_NODE_SCHEMA).coalesce(1).write.parquet(
        f"{model_dir}/data"
    )
    return GBTClassificationModel.load(model_dir)


def fit_binned(
    estimator: GBTClassifier,
    n_features: int,
    training: tuple[DataFrame, int],
    validation: tuple[DataFrame, int] | None = None,
) -> GBTClassificationModel:
    """Fit shallow boosted trees on binned features, matching the given ``Boosting`` estimator.

    Each dataset is a tuple of labelled feature vectors and their row count. If ``validation`` is given, the model
    ends before the first tree that does not reduce the validation loss.
    """
    spark = training[0].sparkSession
    enable_checkpoints(spark)
    thresholds = candidate_thresholds(*training, n_features, estimator.getSeed())
    weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    roots, best_loss = [], math.inf
    with ExitStack() as stack:
        train_set = stack.enter_context(closing(BinnedGames(*training, thresholds)))
        validation_set = validation and stack.enter_context(
            closing(BinnedGames(*validation, thresholds))
        )
        for weight in weights:
            root = _grow_tree(
                train_set, estimator.getMaxDepth(), estimator.getMinInstancesPerNode()
            )
            step = root.branch(count()), weight * np.array(
                [leaf.mean for leaf in root.leaves()]
            )
            train_set.add(step)
            if validation_set:
                validation_set.add(step)
                loss = validation_set.loss()
                if best_loss - loss < estimator.getValidationTol() * max(loss, 0.01):
                    break
                best_loss = loss
            roots.append(root)
        trees = [
            _serialize_nodes(root, 0, iter(sum_squares), thresholds)
            for root, sum_squares in zip(roots, train_set.squares())
        ]
    return _to_spark_model(spark, estimator, trees, weights, n_features)
