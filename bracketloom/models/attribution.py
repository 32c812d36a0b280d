"""Explain the win classifier with exact SHAP values.

This is path-dependent TreeSHAP from Lundberg, Erion and Lee, "Consistent Individualized Feature
Attribution for Tree Ensembles" (2018): where a feature is unknown, a row follows both branches, weighted
by their training row counts. A leaf's contribution depends only on which of its path conditions a row
satisfies, so it is precomputed once per leaf and tasks only perform table lookups.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    Examples,
    WinModel,
    load_examples,
)
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings

# Maps each feature index on the path to a node to (exclusive lower bound, inclusive upper bound, cover fraction).
# The cover fraction is the share of training rows that pass that feature's splits.
Path = Mapping[int, tuple[float, float, float]]


def _iter_leaf_paths(
    nodes: Mapping[int, Row], node: Row, path: Path
) -> Iterator[tuple[float, Path]]:
    if node.left_child is None:
        yield node.value, path
        return
    lower, upper, fraction = path.get(node.feature_index, (-math.inf, math.inf, 1.0))
    for child, interval in (
        (nodes[node.left_child], (lower, min(upper, node.threshold))),
        (nodes[node.right_child], (max(lower, node.threshold), upper)),
    ):
        yield from _iter_leaf_paths(
            nodes,
            child,
            {
                **path,
                node.feature_index: (*interval, fraction * child.n_rows / node.n_rows),
            },
        )


def _shapley_table(cover_fractions: np.ndarray) -> np.ndarray:
    """Compute the SHAP values of a leaf with value 1, indexed by the bitmask of satisfied path conditions.

    A feature's value is its marginal contribution when each other feature is known with probability t, integrated
    over t from 0 to 1. The integrand is a low-degree polynomial, so Gauss-Legendre quadrature is exact.
    """
    n_features = len(cover_fractions)
    satisfied = (np.arange(2**n_features)[:, None] >> np.arange(n_features)) & 1
    table = np.zeros(satisfied.shape)
    for point, weight in zip(*np.polynomial.legendre.leggauss(n_features)):
        pass_probs = cover_fractions + (point + 1) / 2 * (satisfied - cover_fractions)
        table += (
            weight
            / 2
            * (satisfied - cover_fractions)
            * pass_probs.prod(axis=1, keepdims=True)
            / pass_probs
        )
    return table


def _build_leaf_tables(
    spark: SparkSession, model: WinModel
) -> list[tuple[np.ndarray, ...]]:
    """Return each leaf's feature indices, their lower and upper bounds, and its SHAP lookup table in log-odds."""
    if model.trees is None:
        return []
    trees: dict[int, dict[int, Row]] = {}
    # Safe to collect: the node count is bounded by the hyperparameters, not the data size.
    for node in model.nodes(spark).collect():
        trees.setdefault(node.tree, {})[node.node] = node
    leaf_tables = []
    for tree_id, weight in enumerate(model.trees.treeWeights):
        for value, path in _iter_leaf_paths(trees[tree_id], trees[tree_id][0], {}):
            if path:
                lower, upper, cover_fractions = np.array(list(path.values())).T
                # Spark's log-odds are twice the weighted sum of the leaf values.
                leaf_tables.append(
                    (
                        np.array(list(path)),
                        lower,
                        upper,
                        2 * weight * value * _shapley_table(cover_fractions),
                    )
                )
    return leaf_tables


def contributions(model: WinModel, examples: Examples) -> DataFrame:
    """Return a ``contributions`` array per ``row_id``, holding each model feature's SHAP value in log-odds."""
    leaf_tables = _build_leaf_tables(examples.rows.sparkSession, model)
    n_features = len(model.features)

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch["values"].flatten().to_numpy().reshape(-1, n_features)
            shap_values = np.zeros(values.shape)
            for feature_indices, lower, upper, table in leaf_tables:
                satisfied = (values[:, feature_indices] > lower) & (
                    values[:, feature_indices] <= upper
                )
                shap_values[:, feature_indices] += table[
                    satisfied @ (1 << np.arange(len(feature_indices)))
                ]
            arrays = pa.ListArray.from_arrays(
                np.arange(0, shap_values.size + 1, n_features, dtype=np.int32),
                shap_values.ravel(),
            )
            yield pa.record_batch({"row_id": batch["row_id"], "contributions": arrays})

    features_df = examples.rows.select(
        "row_id", examples.values_of(model.features).alias("values")
    )
    return features_df.mapInArrow(
        explain_batches, "row_id bigint, contributions array<double>"
    )


def compute_shap_importance(model: WinModel, examples: Examples) -> DataFrame:
    """Compute each feature's mean absolute SHAP value in log-odds over the examples, or 0 if there are none."""
    importance_df = (
        contributions(model, examples)
        .select(F.posexplode("contributions").alias("feature_index", "contribution"))
        .groupBy("feature_index")
        .agg(
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.count("*").alias("n_games"),
        )
    )
    feature_names_df = model.feature_table(examples.rows.sparkSession)
    return (
        feature_names_df.join(importance_df, "feature_index", "left")
        .fillna(0)
        .drop("feature_index")
    )


def feature_attribution(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Rank features by their mean absolute contribution to the classifier's log-odds over the training games."""
    train_set = load_examples(
        spark, data_dir, settings.reaching(season), saved_table
    ).before(season)
    return compute_shap_importance(
        WinModel.fit(train_set, boosting), train_set
    ).orderBy(F.desc("mean_abs_contribution"), "feature")
