"""Tests for the win models: no label leakage, no dropped rows, and agreement with brute-force results."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from bracketloom.cli import main
from bracketloom.models import selection, stacking
from bracketloom.models.attribution import compute_shap_importance, contributions
from bracketloom.models.classifier import Boosting, Examples, WinModel
from bracketloom.models.evaluation import hold_out
from bracketloom.models.points import fit_log_points
from bracketloom.models.selection import split_usage, sweep_thresholds
from bracketloom.models.tuning import tune
from bracketloom.session import create_small_df
from bracketloom.settings import Seasons
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.invented_games import FEATURES, FAST_BOOSTING, make_synthetic_games
from tests.plan_checks import get_physical_plan
from tests.scores import compute_log_loss


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    return Examples.of(make_synthetic_games(spark)).stored()


@pytest.fixture(scope="module")
def model(examples) -> WinModel:
    return WinModel.fit(examples.before(2022), FAST_BOOSTING)


@pytest.mark.parametrize("n_rows", [300, 30_000])
def test_default_hyperparameters_do_not_depend_on_row_count(spark, n_rows):
    games = spark.range(n_rows).selectExpr(
        "id AS row_id", "double(sin(id) > cos(7 * id)) AS y", "sin(id) AS x"
    )
    trees = WinModel.fit(Examples.of(games)).trees
    defaults = Boosting()
    assert (trees.getNumTrees, trees.getMaxDepth(), trees.getStepSize()) == (
        defaults.trees,
        defaults.depth,
        0.08,
    )


def test_rows_with_missing_or_infinite_values_are_not_dropped(spark, examples, model):
    assert (
        collect_sorted_tuples(model.nodes(spark).where("node = 0"), "n_rows")
        == [(300,)] * FAST_BOOSTING.trees
    )
    assert (
        model.predict(examples).rows.where("prediction BETWEEN 0 AND 1").count() == 450
    )


def test_importances_and_split_usage(spark, model):
    assert (
        next(iter(model.importances)) == "strong" and model.importances["constant"] == 0
    )
    assert sum(model.importances.values()) == pytest.approx(1)
    usage = {row.feature: row for row in split_usage(spark, model).collect()}
    for index, name in enumerate(FEATURES):
        assert usage[name].n_splits == model.trees.toDebugString.count(
            f"If (feature {index} "
        )
        assert (
            (10 <= usage[name].cover <= 300)
            if usage[name].n_splits
            else usage[name].cover == 0
        )


def test_loaded_model_resolves_features_by_name(spark, examples, tmp_path):
    fitted = WinModel.fit(examples, FAST_BOOSTING, ["weak", "strong"])
    fitted.save(spark, str(tmp_path))
    reordered = Examples.of(
        examples.rows.selectExpr(
            "row_id", "values[1] AS weak", "0D AS new", "values[0] AS strong"
        )
    )
    scored = WinModel.load(spark, str(tmp_path)).predict(reordered)
    assert collect_as_dict(scored.rows, "row_id", "prediction") == collect_as_dict(
        fitted.predict(examples).rows, "row_id", "prediction"
    )


def test_save_overwrites_previous_model_but_not_unrelated_files(spark, model, tmp_path):
    for _ in range(2):
        model.save(spark, str(tmp_path))
    (tmp_path / "trees/notes.txt").write_text("mine")
    with pytest.raises(Exception, match="already exists"):
        model.save(spark, str(tmp_path))
    assert (tmp_path / "trees/notes.txt").exists() and WinModel.load(
        spark, str(tmp_path)
    ).features == model.features


def test_load_rejects_partially_overwritten_model(spark, examples, model, tmp_path):
    model.save(spark, str(tmp_path))
    WinModel.fit(
        examples, FAST_BOOSTING, FEATURES[::-1]
    ).trees.write().overwrite().save(str(tmp_path / "trees"))
    with pytest.raises(ValueError, match="different fits"):
        WinModel.load(spark, str(tmp_path))


def test_empty_training_set_falls_back_to_constant_model(spark, examples, tmp_path):
    WinModel.fit(examples.before(1900)).save(spark, str(tmp_path))
    untrained = WinModel.load(spark, str(tmp_path))
    assert set(
        collect_sorted_tuples(untrained.predict(examples).rows, "prediction")
    ) == {(0.5,)}
    assert list(untrained.importances.items()) == [
        (name, 0) for name in sorted(FEATURES)
    ]
    assert set(
        collect_sorted_tuples(
            compute_shap_importance(untrained, examples), "mean_abs_contribution"
        )
    ) == {(0,)}
    assert set(collect_sorted_tuples(split_usage(spark, untrained), "n_splits")) == {
        (0,)
    }
    assert collect_sorted_tuples(
        sweep_thresholds(examples, 1900, untrained.importances, first_position=6)
    ) == [(6, 0, 6, None)]
    stacked = stacking.stack(
        examples.before(1900), examples, {"first": ["strong"], "second": ["weak"]}
    )
    assert set(collect_sorted_tuples(stacked, "first", "second", "prediction")) == {
        (0.5, 0.5, 0.5)
    }


def test_fit_handles_single_training_row(examples):
    fitted = WinModel.fit(examples.where(F.col("row_id") == 0), FAST_BOOSTING)
    assert (
        fitted.predict(examples).rows.where("prediction BETWEEN 0 AND 1").count() == 450
    )
    assert sum(fitted.importances.values()) == 0


def test_no_label_leakage_from_holdout_or_later_seasons(examples):
    flipped = Examples(
        examples.rows.withColumn("y", F.expr("if(season >= 2021, 1 - y, y)")),
        examples.features,
    )
    assert_same_rows(
        hold_out(flipped, 2021, FAST_BOOSTING).drop("y"),
        hold_out(examples, 2021, FAST_BOOSTING).drop("y"),
    )


def test_fit_is_independent_of_partitioning_and_row_order(spark):
    games = spark.range(12_000).selectExpr(
        "id AS row_id", "double(sin(id) > cos(7 * id)) AS y", "sin(id) AS x"
    )
    baseline, shuffled = (
        WinModel.fit(Examples.of(df), FAST_BOOSTING)
        for df in (games, games.repartition(5).orderBy("x"))
    )
    assert_same_rows(baseline.nodes(spark), shuffled.nodes(spark))


def test_meta_learner_trains_on_out_of_fold_predictions_for_all_rows(
    examples, monkeypatch
):
    original_fit = WinModel.fit
    original_predict = WinModel.predict
    train_keys_by_uid = {}
    predict_calls = []

    def collect_matchup_keys(dataset: Examples) -> set:
        return set(collect_sorted_tuples(dataset.rows, "season", "match_id"))

    def recording_fit(training, *args):
        fitted = original_fit(training, *args)
        train_keys_by_uid[fitted.trees.uid] = collect_matchup_keys(training)
        return fitted

    def recording_predict(fitted, dataset, *args):
        predict_calls.append((fitted, collect_matchup_keys(dataset)))
        return original_predict(fitted, dataset, *args)

    monkeypatch.setattr(WinModel, "fit", recording_fit)
    monkeypatch.setattr(WinModel, "predict", recording_predict)
    stacking.stack(
        examples.before(2022),
        examples.during(2022),
        {"first": ["strong"], "second": ["weak"]},
        FAST_BOOSTING,
    )
    assert all(
        train_keys_by_uid[fitted.trees.uid].isdisjoint(scored_keys)
        for fitted, scored_keys in predict_calls
    )
    (meta_learner,) = [
        fitted for fitted, _ in predict_calls if fitted.features == ("first", "second")
    ]
    assert train_keys_by_uid[meta_learner.trees.uid] == collect_matchup_keys(
        examples.before(2022)
    )


@pytest.mark.parametrize("hard", [False, True])
def test_sweep_matches_refit_at_every_threshold(examples, hard):
    importances = {
        "constant": 0,
        "noise": 0.05,
        "more_noise": 0.05,
        "strong": 0.2,
        "gappy": 0.3,
        "weak": 0.4,
    }
    boosting = Boosting(learning_rate=0.3, depth=1, trees=3)
    expected = []
    for position, threshold in enumerate(sorted(importances.values()), start=1):
        selected_features = [
            name for name in FEATURES if importances[name] >= threshold
        ]
        games = (
            WinModel.fit(examples.before(2022), boosting, selected_features)
            .predict(examples.during(2022))
            .rows.toPandas()
        )
        loss = compute_log_loss(
            games["y"], games["prediction"].round() if hard else games["prediction"]
        )
        expected.append(
            (
                position,
                threshold,
                len(selected_features),
                pytest.approx(loss, abs=1e-12),
            )
        )
    assert (
        collect_sorted_tuples(
            sweep_thresholds(
                examples, 2022, importances, boosting, first_position=1, hard=hard
            )
        )
        == expected
    )


def test_sweep_fits_once_per_distinct_threshold_with_given_params(
    spark, examples, monkeypatch, tmp_path
):
    importances = dict(zip(FEATURES, (0.5, 0.2, 0.2, 0.1, 0.0, 0.0))) | {
        f"unused{i}": 0.0 for i in range(40)
    }
    fit_calls = []

    def recording_fit(training, boosting, features=FEATURES):
        fit_calls.append((boosting, len(features)))
        return WinModel(tuple(features), None)

    monkeypatch.setattr(selection, "load_examples", lambda *_: examples)
    monkeypatch.setattr(WinModel, "fit", recording_fit)
    monkeypatch.setattr(WinModel, "importances", importances)
    Boosting(depth=9).save(spark, params_path := str(tmp_path / "tuned.json"))
    assert (
        main(
            [
                "run",
                "importance_threshold_sweep",
                "archive",
                "--tuned",
                params_path,
                "--trees",
                "7",
            ]
        )
        == 0
    )
    assert sorted(n_features for _, n_features in fit_calls) == [1, 3, 4, 6, 6]
    assert {boosting for boosting, _ in fit_calls} == {Boosting(depth=9, trees=7)}


def test_sweep_fits_do_not_shuffle(examples, model, monkeypatch):
    plans = []

    def recording_fit(training, boosting, features):
        plans.append(get_physical_plan(training.labelled_vectors(features)))
        return WinModel(tuple(features), None)

    monkeypatch.setattr(WinModel, "fit", recording_fit)
    sweep_thresholds(examples, 2022, model.importances, first_position=1)
    assert len(plans) > 2 and not any("Exchange" in plan for plan in plans)


def test_training_input_plan_has_no_shuffle_sort_or_file_scan(examples, monkeypatch):
    fit_inputs = []
    monkeypatch.setattr(GBTClassifier, "fit", lambda _, df: fit_inputs.append(df))
    WinModel.fit(examples.before(2022), FAST_BOOSTING, validation=examples.during(2022))
    (df,) = fit_inputs
    assert not any(
        step in get_physical_plan(df) for step in ("Exchange", "Sort", "FileScan")
    )
    assert dict(df.groupBy("validates").count().collect()) == {False: 300, True: 150}


def test_tuning_staged_loss_matches_refit_with_same_tree_count(examples):
    later_flipped = Examples(
        examples.rows.withColumn("y", F.expr("if(season > 2021, 1 - y, y)")),
        examples.features,
    )
    best_params, results_df = tune(
        later_flipped, Seasons(2021, 2021), Boosting(trees=10), depths=(2, 1)
    )
    rows = results_df.collect()
    assert [row[:5] for row in rows] == [
        (depth, step, step, 150, 150) for depth in (1, 2) for step in range(1, 11)
    ]
    games = hold_out(examples, 2021, Boosting(depth=2, trees=4)).toPandas()
    assert rows[13].log_loss == pytest.approx(
        compute_log_loss(games["y"], games["prediction"]), abs=1e-12
    )
    best = min(rows, key=lambda row: row.log_loss)
    assert [row for row in rows if row.chosen] == [best] and best_params == Boosting(
        depth=best[0], trees=best.n_rounds
    )


@pytest.mark.parametrize("season", [2020, 2030])
def test_tuning_selects_smallest_model_without_training_or_validation_rows(
    examples, season
):
    _, results_df = tune(
        examples, Seasons(season, season), FAST_BOOSTING, depths=(2, 1)
    )
    assert set(collect_sorted_tuples(results_df, "log_loss")) == {(None,)}
    assert collect_sorted_tuples(results_df.where("chosen"), "max_depth", "step") == [
        (1, 1)
    ]


def test_contributions_match_shapley_values_of_log_odds(spark, examples, model):
    nodes = {(node.tree, node.node): node for node in model.nodes(spark).collect()}

    def compute_expectation(node, values, coalition) -> float:
        if node.left_child is None:
            return node.value
        children = [
            nodes[node.tree, node.left_child],
            nodes[node.tree, node.right_child],
        ]
        if node.feature_index in coalition:
            return compute_expectation(
                children[values[node.feature_index] > node.threshold], values, coalition
            )
        return sum(
            child.n_rows / node.n_rows * compute_expectation(child, values, coalition)
            for child in children
        )

    def compute_log_odds(values, coalition) -> float:
        return 2 * sum(
            weight * compute_expectation(nodes[tree, 0], values, coalition)
            for tree, weight in enumerate(weights)
        )

    def compute_shapley_value(values, feature) -> float:
        other_features = [i for i in range(n_features) if i != feature]
        return sum(
            (
                compute_log_odds(values, {*coalition, feature})
                - compute_log_odds(values, coalition)
            )
            / (n_features * math.comb(n_features - 1, size))
            for size in range(n_features)
            for coalition in itertools.combinations(other_features, size)
        )

    weights = model.trees.treeWeights
    n_features = len(FEATURES)
    sample = examples.where(F.col("row_id") < 25)
    games = (
        model.predict(sample)
        .rows.join(contributions(model, sample), "row_id")
        .collect()
    )
    assert len(games) == 25
    for game in games:
        assert game.contributions == pytest.approx(
            [
                compute_shapley_value(game["values"], index)
                for index in range(n_features)
            ]
        )
        odds = game.prediction / (1 - game.prediction)
        assert sum(game.contributions) + compute_log_odds([], ()) == pytest.approx(
            math.log(odds)
        )
    expected = dict(
        zip(FEATURES, np.abs([game.contributions for game in games]).mean(axis=0))
    )
    assert collect_as_dict(
        compute_shap_importance(model, sample), "feature", "mean_abs_contribution"
    ) == pytest.approx(expected)


def test_log_points_fit_matches_least_squares_and_is_null_when_rank_deficient(spark):
    def fit_coefficients(rows):
        return tuple(
            fit_log_points(
                create_small_df(spark, rows, "points double, ppg double, oppg double")
            ).first()
        )

    rows = np.random.default_rng(6).uniform(50, 90, (40, 3))
    solution = np.linalg.lstsq(
        np.column_stack([np.ones(40), np.log(rows[:, 1:])]), np.log(rows[:, 0])
    )[0]
    assert fit_coefficients(rows.tolist()) == pytest.approx(solution, rel=1e-9)
    collinear = [(points, ppg, 2 * ppg) for points, ppg, _ in rows.tolist()]
    constant = [(points, ppg, 70.1) for points, ppg, _ in rows.tolist()]
    for degenerate in (collinear, constant, rows[:2].tolist(), []):
        assert fit_coefficients(degenerate) == (None, None, None)
