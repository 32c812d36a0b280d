"""Tests that jobs fitting multiple models prepare their training data once and match independent fits."""

from __future__ import annotations

import time

import pytest
from pyspark.sql import functions as F

from bracketloom.functions.scoring import log_loss
from bracketloom.models import classifier
from bracketloom.models.calibration import (
    NUM_FOLDS,
    cross_fit,
    out_of_fold,
    raw_predictions,
)
from bracketloom.models.classifier import (
    Examples,
    WinModel,
    max_concurrent_fits,
    num_fit_tasks,
)
from bracketloom.models.selection import sweep_thresholds
from bracketloom.session import MAX_CONCURRENT_JOBS
from tests.comparing import collect_as_dict
from tests.invented_games import FAST_BOOSTING
from tests.plan_checks import get_physical_plan

IMPORTANCES = {"strong": 0.6, "weak": 0.3, "noise": 0.1, "constant": 0.0}


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    """Generate enough synthetic games that a fit runs in multiple tasks and samples its candidate split thresholds."""
    games = spark.range(20_000).selectExpr(
        "id AS row_id",
        "if(id % 5 = 0, 2021, 2020) AS season",
        "concat('m', id DIV 2) AS match_id",
        "double(sin(id) + cos(3 * id) > cos(7 * id)) AS y",
        "sin(11 * id) AS noise",
        "sin(id) AS strong",
        "1D AS constant",
        "cos(3 * id) AS weak",
    )
    return Examples.of(games).stored()


@pytest.fixture
def shuffles(monkeypatch) -> list[int]:
    """Record the task count of each shuffle that orders the training data for fitting."""
    task_counts = []
    original_in_fitting_order = classifier.in_fitting_order

    def record_shuffle(df, n_rows, depth):
        task_counts.append(num_fit_tasks(n_rows, depth))
        return original_in_fitting_order(df, n_rows, depth)

    monkeypatch.setattr(classifier, "in_fitting_order", record_shuffle)
    return task_counts


@pytest.fixture
def overlaps(monkeypatch) -> list[int]:
    """Stub out training and record the number of concurrent fits as each one starts, including that fit."""
    active_fits, concurrency_counts = [], []

    def slow_fit(training, boosting, features=None):
        active_fits.append(boosting)
        concurrency_counts.append(len(active_fits))
        time.sleep(0.3)
        active_fits.pop()
        return WinModel(tuple(features or training.features), None)

    monkeypatch.setattr(WinModel, "fit", slow_fit)
    return concurrency_counts


def test_prepared_examples_preserve_values_and_recompute_subset_size(examples):
    prepared = examples.placed()
    assert (prepared.size, prepared.during(2021).size) == (20_000, 4000)
    assert (
        prepared.rows.select(*examples.rows.columns).exceptAll(examples.rows).isEmpty()
    )


def test_sweep_matches_independent_fits_with_multiple_partitions(examples):
    expected = {}
    for threshold in IMPORTANCES.values():
        selected_features = [
            name for name in examples.features if IMPORTANCES[name] >= threshold
        ]
        games = (
            WinModel.fit(examples.before(2021), FAST_BOOSTING, selected_features)
            .predict(examples.during(2021))
            .rows
        )
        expected[threshold] = games.agg(log_loss(F.col("prediction"))).first()[0]
    actual = sweep_thresholds(
        examples, 2021, IMPORTANCES, FAST_BOOSTING, first_position=1
    )
    assert collect_as_dict(actual, "threshold", "log_loss") == pytest.approx(
        expected, abs=1e-12
    )


def test_sweep_avoids_rebuilding_arrays_and_reads_unimportant_features_only_for_full_fit(
    examples, monkeypatch
):
    plans, input_feature_counts = [], {}

    def recording_fit(training, boosting, features):
        plans.append(get_physical_plan(training.labelled_vectors(features)))
        input_feature_counts[len(features)] = len(training.features)
        return WinModel(tuple(features), None)

    monkeypatch.setattr(WinModel, "fit", recording_fit)
    sweep_thresholds(examples, 2021, IMPORTANCES, first_position=1)
    assert input_feature_counts == {4: 4, 3: 3, 2: 3, 1: 3}
    assert not any("values#" in plan for plan in plans)


def test_sweep_fits_run_sequentially_when_memory_is_limited(
    spark, examples, overlaps, monkeypatch
):
    assert [
        max_concurrent_fits(spark, n_rows, 197) for n_rows in (0, 1000, 10**12)
    ] == [MAX_CONCURRENT_JOBS] * 2 + [1]
    monkeypatch.setattr(classifier, "FITTING_BYTES_PER_CORE", 1)
    sweep_thresholds(examples, 2021, IMPORTANCES, first_position=1)
    assert overlaps == [1] * len(IMPORTANCES)


@pytest.mark.parametrize(
    ("matchup", "tasks"),
    [("match_id", [3]), ("if(row_id < 14000, NULL, match_id)", [2, 4])],
)
def test_folds_share_shuffle_and_scan_and_match_independent_fits(
    examples, shuffles, written, matchup, tasks
):
    games = Examples(
        examples.rows.withColumn("match_id", F.expr(matchup)), examples.features
    )
    actual = out_of_fold(games, FAST_BOOSTING)
    assert sorted(shuffles) == tasks and "Union" not in get_physical_plan(written[-1])
    shuffles.clear()
    fold_col = F.pmod(F.xxhash64("match_id"), F.lit(NUM_FOLDS))
    expected = {}
    for fold_id in range(NUM_FOLDS):
        holdout_df = raw_predictions(
            WinModel.fit(games.where(fold_col != fold_id), FAST_BOOSTING),
            games.where(fold_col == fold_id),
        )
        expected |= collect_as_dict(holdout_df, "row_id", "raw_prediction")
    assert sorted(set(shuffles)) == tasks
    assert (
        actual.count() == 20_000
        and collect_as_dict(actual, "row_id", "raw_prediction") == expected
    )


def test_fold_fits_and_full_fit_run_sequentially_when_memory_is_limited(
    examples, overlaps, monkeypatch
):
    monkeypatch.setattr(classifier, "FITTING_BYTES_PER_CORE", 1)
    cross_fit(examples, FAST_BOOSTING)
    assert overlaps == [1] * (NUM_FOLDS + 1)
