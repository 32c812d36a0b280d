"""Test probability calibration and method selection against NumPy, using synthetic predictions."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketloom.models.calibration import (
    NUM_FOLDS,
    CalibratedModel,
    IsotonicCalibration,
)
from bracketloom.models.classifier import Examples, WinModel
from bracketloom.models.corrections import CORRECTION_METHODS, choose_correction
from bracketloom.models.forecast import load_model
from bracketloom.models.scaling import LogitScaling
from bracketloom.session import create_small_df
from bracketloom.sources.workspace import materialize
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.invented_games import FAST_BOOSTING, make_synthetic_games
from tests.scores import compute_log_loss


def make_predictions_df(spark, raw_probs, labels):
    rows = [
        (f"m{index}", float(y), float(x))
        for index, (x, y) in enumerate(zip(raw_probs, labels))
    ]
    predictions_df = create_small_df(
        spark, rows, "match_id string, y double, raw_prediction double"
    )
    return materialize(predictions_df.coalesce(2), "games")


def apply_platt_scaling(raw_probs, slope, intercept):
    return 1 / (1 + np.exp(-slope * np.log(raw_probs / (1 - raw_probs)) - intercept))


def make_underconfident_predictions(spark, seed):
    """Generate labelled predictions whose true log-odds are three times the predicted log-odds."""
    rng = np.random.default_rng(seed)
    raw_probs = rng.uniform(0.2, 0.8, 2000)
    return make_predictions_df(
        spark, raw_probs, rng.random(2000) < apply_platt_scaling(raw_probs, 3, 0)
    )


def reference_platt_fit(predictions_pdf):
    """Fit Platt scaling with Newton's method and return the slope and intercept."""
    raw_probs = predictions_pdf["raw_prediction"].to_numpy()
    is_win = predictions_pdf["y"].to_numpy() == 1
    targets = np.where(
        is_win, (is_win.sum() + 1) / (is_win.sum() + 2), 1 / ((~is_win).sum() + 2)
    )
    design_matrix = np.column_stack(
        [np.log(raw_probs / (1 - raw_probs)), np.ones(len(raw_probs))]
    )
    coefs = np.zeros(2)
    for _ in range(30):
        fitted = apply_platt_scaling(raw_probs, *coefs)
        coefs += np.linalg.solve(
            design_matrix.T * fitted * (1 - fitted) @ design_matrix,
            design_matrix.T @ (targets - fitted),
        )
    return tuple(coefs)


def test_correction_is_selected_by_cross_validation_not_holdout_loss(spark):
    train_df = make_underconfident_predictions(spark, 0)
    holdout_df = make_underconfident_predictions(spark, 1).withColumn(
        "y", 1 - F.col("y")
    )
    correction, report_df = choose_correction(train_df, holdout_df)
    train_pdf = train_df.withColumn(
        "fold", F.pmod(F.xxhash64("match_id"), F.lit(NUM_FOLDS))
    ).toPandas()
    assert (correction.slope, correction.intercept) == pytest.approx(
        reference_platt_fit(train_pdf), abs=1e-6
    )

    fold_coefs = np.array(
        [
            reference_platt_fit(train_pdf[train_pdf["fold"] != fold])
            for fold in range(NUM_FOLDS)
        ]
    )
    out_of_fold_probs = apply_platt_scaling(
        train_pdf["raw_prediction"], *fold_coefs[train_pdf["fold"]].T
    )
    validation_losses, holdout_losses = (
        collect_as_dict(report_df, "method", loss_column)
        for loss_column in ("validation_log_loss", "log_loss")
    )
    assert validation_losses["platt"] == pytest.approx(
        compute_log_loss(train_pdf["y"], out_of_fold_probs)
    )
    assert validation_losses["none"] == pytest.approx(
        compute_log_loss(train_pdf["y"], train_pdf["raw_prediction"])
    )
    assert min(holdout_losses, key=holdout_losses.get) == "none"
    assert collect_sorted_tuples(
        report_df.where("chosen"), "method", "n_train", "n_games"
    ) == [("platt", 2000, 2000)]


def test_only_unsmoothed_isotonic_saturates_on_separable_data(spark):
    predictions_df = make_predictions_df(
        spark, [0.0, 0.2, 0.3, 0.4, 0.6, 0.7, 0.8, 1.0], [0] * 4 + [1] * 4
    )
    probs_by_method = {
        method: [
            p
            for (p,) in collect_sorted_tuples(
                fit(predictions_df).apply(predictions_df), "prediction"
            )
        ]
        for method, fit in CORRECTION_METHODS.items()
    }
    assert probs_by_method["isotonic"] == [0] * 4 + [1] * 4
    assert probs_by_method["cautious_isotonic"] == pytest.approx(
        [1 / 5] * 4 + [4 / 5] * 4
    )
    assert (
        0.05 < probs_by_method["platt"][0] < 0.5 < probs_by_method["platt"][-1] < 0.95
    )
    assert (
        IsotonicCalibration.fit(predictions_df.where("false"), assumed_upsets=1).curve
        is None
    )


def test_calibration_handles_constant_predictions_single_class_and_empty_input(spark):
    assert LogitScaling.fit(
        make_predictions_df(spark, [0.7] * 4, [0, 1, 0, 1])
    ) == LogitScaling(0.0, 0.0)
    assert LogitScaling.fit(
        make_predictions_df(spark, [0.2, 0.7], [1, 1])
    ).intercept == pytest.approx(math.log(3))
    empty_df = make_predictions_df(spark, [], [])
    correction, report_df = choose_correction(empty_df, empty_df)
    assert correction == LogitScaling()
    assert collect_sorted_tuples(report_df) == [
        (method, 0, None, 0, None, method == "none")
        for method in sorted(CORRECTION_METHODS)
    ]


def test_platt_scaled_model_save_load_round_trip(spark, tmp_path):
    games_df = make_synthetic_games(spark)
    path = str(tmp_path / "model")
    model = CalibratedModel(
        WinModel.fit(Examples.of(games_df), FAST_BOOSTING), LogitScaling(1 / 3, -0.1)
    )
    model.save(spark, path)
    scored_df = (
        load_model(spark, path)
        .score(games_df)
        .select("row_id", "raw_prediction", "prediction")
    )
    assert_same_rows(scored_df, model.score(games_df).select(*scored_df.columns))
    scored_pdf = scored_df.toPandas()
    assert scored_pdf["prediction"].tolist() == pytest.approx(
        apply_platt_scaling(scored_pdf["raw_prediction"], 1 / 3, -0.1).tolist()
    )
