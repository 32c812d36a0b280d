"""Test learning curves, imputation, calibration and permutation importance against reference implementations."""

from __future__ import annotations

import math
from dataclasses import replace
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from bracketloom.models.calibration import (
    CalibratedModel,
    IsotonicCalibration,
    calibrate,
    reliability_curve,
)
from bracketloom.models.classifier import (
    MAX_ROWS_PER_TASK,
    Boosting,
    Examples,
    WinModel,
    num_fit_tasks,
)
from bracketloom.models.forecast import load_model
from bracketloom.models.gap_fills import ImputingModel, count_missing_values
from bracketloom.models.learning_curve import learning_curve, stop_early
from bracketloom.models.permutation import group_importance, permuted_losses
from bracketloom.operators.permutation import with_permuted_column
from bracketloom.session import create_small_df
from bracketloom.settings import Seasons
from bracketloom.sources.schemas import SourceError
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.invented_games import FEATURES, FAST_BOOSTING, make_synthetic_games
from tests.plan_checks import find_unscalable_steps
from tests.scores import compute_log_loss


@pytest.fixture(scope="module")
def examples(spark) -> Examples:
    return Examples.of(make_synthetic_games(spark)).stored()


@pytest.fixture(scope="module")
def model(examples) -> WinModel:
    return WinModel.fit(examples.before(2022), FAST_BOOSTING)


def compute_model_loss(model: WinModel, examples: Examples) -> float:
    predictions_pdf = model.predict(examples).rows.select("y", "prediction").toPandas()
    return compute_log_loss(predictions_pdf["y"], predictions_pdf["prediction"])


def with_flipped_labels(examples: Examples, condition: str) -> Examples:
    return Examples(
        examples.rows.withColumn("y", F.expr(f"if({condition}, 1 - y, y)")),
        examples.features,
    )


def compute_permuted_loss(
    model: WinModel, examples: Examples, features: list[str], seed: int = 0
) -> float:
    """Return the log loss after permuting the given feature columns with NumPy."""
    permutation_df = with_permuted_column(
        examples.rows.select("row_id"), "row_id", "row_id", "giver", seed
    )
    games_pdf = (
        examples.rows.select("row_id", "y", "values")
        .toPandas()
        .set_index("row_id")
        .sort_index()
    )
    original = np.stack(games_pdf["values"])
    permuted = np.stack(
        games_pdf["values"][
            [source_id for _, source_id in collect_sorted_tuples(permutation_df)]
        ]
    )
    permuted_rows = zip(
        games_pdf["y"],
        np.where(np.isin(FEATURES, features), permuted, original).tolist(),
    )
    permuted_df = create_small_df(
        examples.rows.sparkSession, permuted_rows, "y double, values array<double>"
    )
    return compute_model_loss(model, Examples(permuted_df, model.features))


def reference_isotonic_fit(points_pdf: pd.DataFrame) -> pd.Series:
    """Return the fitted value for each distinct raw prediction using the pool adjacent violators algorithm (PAVA)."""
    groups = points_pdf.groupby("raw_prediction")["y"].agg(["sum", "count"])
    pools = []
    for wins, games in groups.to_numpy():
        pools.append(np.array([wins, games, 1]))
        while (
            len(pools) > 1 and pools[-2][0] / pools[-2][1] > pools[-1][0] / pools[-1][1]
        ):
            pools.append(pools.pop() + pools.pop())
    return pd.Series(
        [wins / games for wins, games, width in pools for _ in range(int(width))],
        groups.index,
    )


def test_fit_partition_count_depends_on_row_count_not_session_config(spark, configure):
    synthetic_df = spark.range(12_000).selectExpr(
        "id AS row_id", "sin(id) AS x", "double(sin(id) > cos(7 * id)) AS y"
    )
    training = Examples.of(synthetic_df).stored()
    predictions = []
    for num_partitions in (3, 200):
        configure(
            {
                "spark.sql.shuffle.partitions": num_partitions,
                "spark.sql.adaptive.enabled": False,
            }
        )
        assert training.labelled_vectors(training.features).rdd.getNumPartitions() == 3
        predictions.append(
            WinModel.fit(training, FAST_BOOSTING)
            .predict(training)
            .rows.select("row_id", "prediction")
            .toArrow()
        )
    assert_same_rows(*predictions)
    assert num_fit_tasks(0) == 1 and num_fit_tasks(10_000 * MAX_ROWS_PER_TASK) == 10_000


def test_learning_curve_matches_separate_fits_for_each_tree_count(examples, model):
    training = examples.before(2022)
    holdout = examples.during(2022)
    models = [
        WinModel.fit(training, replace(FAST_BOOSTING, trees=num_trees))
        for num_trees in (1, 2)
    ] + [model]
    expected = [
        pytest.approx(
            (compute_model_loss(fitted, training), compute_model_loss(fitted, holdout)),
            abs=1e-12,
        )
        for fitted in models
    ]
    curve = collect_sorted_tuples(
        learning_curve(model, training, holdout, rounds=3, chosen=2)
    )
    assert [row[1:3] for row in curve] == expected
    assert [row[::3] for row in curve] == [(1, False), (2, True), (3, False)]
    assert (
        collect_sorted_tuples(
            learning_curve(model, training, examples.during(1900), 3, 3),
            "holdout_log_loss",
        )
        == [(None,)] * 3
    )


def test_early_stopping_selects_best_round_without_using_future_labels(examples):
    boosting = Boosting(learning_rate=0.3, depth=1, least_leaf_rows=5, trees=1000)
    stopped_params = stop_early(
        with_flipped_labels(examples, "season > 2021"), boosting, Seasons(2021, 2021)
    )
    extra_round_model = WinModel.fit(
        examples.before(2021), replace(boosting, trees=stopped_params.trees + 1)
    )
    loss_deltas = np.diff(extra_round_model.staged_losses(examples.during(2021)))
    assert (
        1 < stopped_params.trees < 100
        and (loss_deltas[:-1] < 0).all()
        and loss_deltas[-1] >= 0
    )
    assert [
        stop_early(examples, boosting, Seasons(season, season))
        for season in (2020, 2030)
    ] == [boosting, boosting]


def test_imputer_is_fitted_on_training_data_and_saved_with_model(spark, tmp_path):
    games_df = make_synthetic_games(spark).withColumns(
        {
            "weak": F.expr("if(row_id % 7 = 0, double('nan'), weak)"),
            "noise": F.expr("if(season = 2022, NULL, noise)"),
            "constant": F.expr("if(season = 2022, 5, double('-inf'))"),
        }
    )
    training_df = games_df.where("season < 2022")
    path = str(tmp_path / "model")
    fitted = ImputingModel.fit(training_df, FAST_BOOSTING)
    for _ in range(2):
        fitted.save(spark, path)
    loaded = load_model(spark, path)
    games_pdf = games_df.toPandas().replace([math.inf, -math.inf], math.nan)
    training_pdf = games_pdf[games_pdf["season"] < 2022][FEATURES]
    assert loaded.fills() == pytest.approx(training_pdf.mean().fillna(0).to_dict())
    assert (
        count_missing_values(training_df, FEATURES)
        == training_pdf.isna().sum().to_dict()
    )

    missing_indicators = {
        f"{name}_gap": games_pdf[name].isna().astype(float)
        for name in ("weak", "gappy", "constant")
    }
    assert PipelineModel.load(path).stages[2].getInputCols()[len(FEATURES) :] == list(
        missing_indicators
    )
    manually_imputed = Examples.of(
        spark.createDataFrame(
            games_pdf.fillna(loaded.fills()).assign(**missing_indicators)
        )
    )
    expected_df = (
        WinModel.fit(manually_imputed.before(2022), FAST_BOOSTING)
        .predict(manually_imputed)
        .rows.select("row_id", "prediction")
    )
    for imputing_model in (fitted, loaded):
        assert_same_rows(
            imputing_model.score(games_df.select(games_df.columns[::-1])).select(
                "row_id", "prediction"
            ),
            expected_df,
        )
    with pytest.raises(SourceError, match="lack the features weak"):
        loaded.score(games_df.drop("weak"))


def test_isotonic_calibration_matches_pava_reference(spark):
    rng = Random(0)
    raw_predictions = [
        rng.choice([0.5, round(rng.uniform(0.1, 0.9), 2), rng.uniform(0.1, 0.9)])
        for _ in range(6000)
    ]
    points_df = create_small_df(
        spark,
        [(x, float(rng.random() < x**2)) for x in raw_predictions],
        "raw_prediction double, y double",
    )
    reference_curve = reference_isotonic_fit(points_df.toPandas())
    query_points = [*raw_predictions, *np.linspace(0, 1, 999).tolist()]
    calibrator = IsotonicCalibration.fit(points_df.repartition(5))
    actual_pdf = calibrator.apply(
        create_small_df(spark, zip(query_points), "raw_prediction double")
    ).toPandas()
    assert actual_pdf["prediction"].to_numpy() == pytest.approx(
        np.interp(actual_pdf["raw_prediction"], reference_curve.index, reference_curve)
    )


def test_calibration_uses_out_of_fold_predictions_without_holdout_leakage(examples):
    def calibrate_with_flipped_labels(condition: str):
        flipped = with_flipped_labels(examples, condition)
        return calibrate(flipped.before(2022), flipped.during(2022), FAST_BOOSTING)[
            1
        ].drop("y")

    baseline_df = calibrate_with_flipped_labels("false")
    flip_condition = "match_id = 'm7' AND season < 2022"
    assert baseline_df.count() == 450
    assert_same_rows(calibrate_with_flipped_labels("season = 2022"), baseline_df)
    before, after = (
        collect_as_dict(df, "row_id", "raw_prediction")
        for df in (baseline_df, calibrate_with_flipped_labels(flip_condition))
    )
    assert before != after and all(
        before[row_id] == after[row_id]
        for (row_id,) in collect_sorted_tuples(
            baseline_df.where(flip_condition), "row_id"
        )
    )


def test_saved_calibrated_model_reproduces_predictions_on_wide_rows(
    spark, examples, model, tmp_path
):
    fitted, predictions_df = calibrate(
        examples.before(2022), examples.during(2022), FAST_BOOSTING
    )
    path = str(tmp_path / "model")
    columns = ["row_id", "raw_prediction", "prediction"]
    for _ in range(2):
        fitted.save(spark, path)
    scored_df = load_model(spark, path).score(
        make_synthetic_games(spark).where("season = 2022")
    )
    assert_same_rows(
        scored_df.select(*columns),
        predictions_df.where("season = 2022").select(*columns),
    )

    model.save(spark, f"{path}/classifier")
    with pytest.raises(ValueError, match="different fits"):
        CalibratedModel.load(spark, path)


def test_reliability_curve_bins(spark):
    rows = [(0.0, 0.5, 0.0), (0.4, 0.5, 1.0), (1.0, 0.8, 1.0)]
    curve_df = reliability_curve(
        create_small_df(
            spark, rows, "raw_prediction double, prediction double, y double"
        ),
        bands=2,
    )
    calibrated_bin = ("after", 0.5, 1.0, 3, pytest.approx(0.6), pytest.approx(2 / 3))
    assert collect_sorted_tuples(curve_df) == [
        calibrated_bin,
        ("before", 0.0, 0.5, 2, 0.2, 0.5),
        ("before", 0.5, 1.0, 1, 1.0, 1.0),
    ]


def test_permutation_is_global_and_independent_of_row_order_and_partitioning(spark):
    df = spark.range(5000)
    permuted_df = with_permuted_column(df, "id", "id", "other", seed=4)
    pairs = np.array(collect_sorted_tuples(permuted_df))
    assert (
        sorted(pairs[:, 1]) == list(range(5000))
        and abs(np.corrcoef(pairs.T)[0, 1]) < 0.05
    )
    assert not find_unscalable_steps(permuted_df)
    assert_same_rows(
        with_permuted_column(
            df.orderBy(F.desc("id")).repartition(3), "id", "id", "other", seed=4
        ),
        permuted_df,
    )
    assert collect_sorted_tuples(
        with_permuted_column(df, "id", "id", "other", seed=5)
    ) != collect_sorted_tuples(permuted_df)


def test_permuted_losses_match_permuting_one_column_at_a_time(examples, model):
    holdout = examples.during(2022)
    base_loss = compute_model_loss(model, holdout)
    expected = []
    for feature in FEATURES:
        loss = compute_permuted_loss(model, holdout, [feature])
        expected.append(
            (
                feature,
                150,
                *(
                    pytest.approx(value, abs=1e-12)
                    for value in (base_loss, loss, loss - base_loss)
                ),
            )
        )
    losses_df = permuted_losses(model, holdout)
    loss_increases = collect_as_dict(losses_df, "feature", "loss_increase")
    assert (
        collect_sorted_tuples(losses_df) == sorted(expected)
        and max(loss_increases, key=loss_increases.get) == "strong"
    )
    assert loss_increases["constant"] == 0


def test_group_importance_permutes_features_jointly_and_averages_over_seeds(
    examples, model
):
    holdout = examples.during(2022)
    groups = {"signal": FEATURES[:3], "mixed": ["weak", "noise"], "idle": ["constant"]}
    base_loss = compute_model_loss(model, holdout)
    expected = []
    for group, features in groups.items():
        loss_increases = [
            compute_permuted_loss(model, holdout, features, seed) - base_loss
            for seed in (3, 4)
        ]
        loss_stats = (
            pytest.approx(value, abs=1e-12)
            for value in (
                base_loss,
                np.mean(loss_increases),
                np.std(loss_increases, ddof=1),
            )
        )
        expected.append(
            (
                group,
                len(features),
                sum(model.importances[name] > 0 for name in features),
                150,
                *loss_stats,
            )
        )
    assert collect_sorted_tuples(
        group_importance(model, holdout, groups, seeds=(3, 4))
    ) == sorted(expected)
    with pytest.raises(ValueError, match="no features called height"):
        group_importance(model, holdout, {"size": ["height"]})


def test_handles_empty_training_or_holdout_set(spark, examples, model, tmp_path):
    empty_examples = examples.before(1900)
    unfitted, predictions_df = calibrate(empty_examples, examples)
    assert set(
        collect_sorted_tuples(predictions_df, "raw_prediction", "prediction")
    ) == {(0.5, 0.5)}
    assert [
        row[3:]
        for row in collect_sorted_tuples(
            group_importance(model, empty_examples, {"all": FEATURES})
        )
    ] == [(0, None, None, None)]
    assert {
        row[1:] for row in collect_sorted_tuples(permuted_losses(model, empty_examples))
    } == {(0, None, None, None)}
    assert set(
        collect_sorted_tuples(
            permuted_losses(WinModel.fit(empty_examples), examples), "loss_increase"
        )
    ) == {(0,)}
    assert collect_sorted_tuples(
        learning_curve(WinModel.fit(empty_examples), empty_examples, examples, 1, 1)
    ) == [(1, None, None, True)]
    for empty_model in (
        unfitted,
        ImputingModel.fit(make_synthetic_games(spark).where("false")),
    ):
        empty_model.save(spark, path := str(tmp_path / type(empty_model).__name__))
        loaded = load_model(spark, path)
        assert type(loaded) is type(empty_model)
        assert set(
            collect_sorted_tuples(
                loaded.score(make_synthetic_games(spark)), "prediction"
            )
        ) == {(0.5,)}


def test_deep_trees_use_fewer_partitions_of_bounded_size(spark, monkeypatch):
    synthetic_df = spark.range(60_000).selectExpr(
        "id AS row_id", "sin(id) AS x", "double(id % 2) AS y"
    )
    fit_calls = []
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda _, df: fit_calls.append((df.rdd.getNumPartitions(), df.count())),
    )
    for depth in (3, 10):
        WinModel.fit(Examples.of(synthetic_df), Boosting(depth=depth))
    assert fit_calls == [(6, 60_000), (3, 60_000)]
    assert [
        num_fit_tasks(600 * MAX_ROWS_PER_TASK, depth) for depth in (5, 6, 10, 30)
    ] == [600, 300, 100, 100]
