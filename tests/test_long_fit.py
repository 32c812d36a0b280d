"""Test long boosting runs on binned features against Spark ML's GBTClassifier."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from bracketloom.models import binned_games, classifier
from bracketloom.models.binned_games import NUM_BINS, SAMPLE_ROWS, candidate_thresholds
from bracketloom.models.classifier import (
    LONG_FIT_ROWS,
    LONG_FIT_TREES,
    Boosting,
    Examples,
    WinModel,
)
from bracketloom.models.long_fit import fit_binned
from tests.comparing import assert_same_rows
from tests.invented_games import FAST_BOOSTING


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Generate synthetic games with continuous, discrete, nullable, sparse and constant features."""
    games_df = spark.range(0, LONG_FIT_ROWS + 2000, 1, 2).selectExpr(
        "id AS row_id",
        f"if(id < {LONG_FIT_ROWS}, 2020, 2021) AS season",
        "randn(10) AS strong",
        "round(3 * randn(20)) AS stepped",
        "if(rand(30) < 0.2, null, randn(40)) AS gappy",
        "greatest(randn(50) - 1, 0) AS rare",
        "0d AS zero",
        "1d AS constant",
        "randn(60) AS noise",
    )
    is_win = F.expr(
        "strong + stepped / 4 + nvl(gappy, 1) / 2 + rare + 2 * randn(70) > 0"
    )
    return Examples.of(games_df.withColumn("y", is_win.cast("double"))).stored()


def fit_binned_model(examples: Examples, boosting: Boosting) -> WinModel:
    training_data = (
        examples.ready_to_fit(examples.features, boosting.depth),
        examples.size,
    )
    return WinModel(
        examples.features,
        fit_binned(boosting.learner(), len(examples.features), training_data),
    )


def assert_same_trees(spark, actual: WinModel, expected: WinModel) -> None:
    assert_same_rows(actual.nodes(spark), expected.nodes(spark))
    assert actual.trees.treeWeights == expected.trees.treeWeights
    assert actual.importances == pytest.approx(expected.importances)


def test_long_fit_uses_binned_training_and_unpersists_rdds(
    spark, examples, monkeypatch, tmp_path
):
    boosting = Boosting(depth=1, trees=LONG_FIT_TREES)
    expected = WinModel.fit(examples, replace(boosting, trees=25)).staged_losses(
        examples
    )
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("Every pass would add up all games."),
    )
    monkeypatch.setattr(binned_games, "TREES_PER_CHECKPOINT", 20)
    persisted_before = set(spark.sparkContext._jsc.getPersistentRDDs())
    WinModel.fit(examples, boosting).save(spark, str(tmp_path))
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= persisted_before
    losses = WinModel.load(spark, str(tmp_path)).staged_losses(examples)
    assert len(losses) == LONG_FIT_TREES and (np.diff(losses) < 0).all()
    assert losses[:25] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("n_games", [1, 30, SAMPLE_ROWS // 2, LONG_FIT_ROWS])
def test_binned_fit_matches_spark_ml(spark, examples, n_games):
    training = examples.where(F.col("row_id") < n_games)
    boosting = Boosting(trees=12)
    assert_same_trees(
        spark, fit_binned_model(training, boosting), WinModel.fit(training, boosting)
    )


def test_binned_fit_matches_spark_ml_with_oversized_sample(spark, examples):
    vectors = examples.ready_to_fit(examples.features, FAST_BOOSTING.depth)
    shape = examples.size, len(examples.features)
    seed = next(
        seed
        for seed in range(20)
        if len(candidate_thresholds(vectors, *shape, seed)[0]) >= NUM_BINS
    )
    boosting = replace(FAST_BOOSTING, seed=seed)
    assert_same_trees(
        spark, fit_binned_model(examples, boosting), WinModel.fit(examples, boosting)
    )


def test_binned_fit_early_stopping_matches_spark_ml(spark, examples, monkeypatch):
    boosting = Boosting(learning_rate=0.5, trees=1000)
    binned_model = WinModel.fit(
        examples.before(2021), boosting, validation=examples.during(2021)
    )
    monkeypatch.setattr(classifier, "LONG_FIT_ROWS", examples.size)
    assert_same_trees(
        spark,
        binned_model,
        WinModel.fit(examples.before(2021), boosting, validation=examples.during(2021)),
    )
    assert 1 < binned_model.trees.getNumTrees < 100


@pytest.mark.parametrize("label", [None, 0.5])
def test_binned_fit_rejects_non_binary_labels(examples, label):
    mislabelled_df = examples.rows.withColumn(
        "y", F.when(F.col("row_id") == 7, label).otherwise(F.col("y"))
    )
    with pytest.raises(PySparkException, match="Labels must be 0 or 1"):
        fit_binned_model(Examples(mislabelled_df, examples.features), FAST_BOOSTING)
