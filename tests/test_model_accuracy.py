"""Test the model jobs on the large sample, where several hundred holdout games make accuracy measurable."""

from __future__ import annotations

import pytest

from bracketloom.definitions import build_reference_query
from bracketloom.matchups.games import filter_by_teams, labelled_games
from bracketloom.matchups.modelling import features_by_source
from bracketloom.models.attribution import feature_attribution
from bracketloom.models.brackets import title_odds
from bracketloom.models.calibration import calibrated_predictions
from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    WinModel,
    load_examples,
)
from bracketloom.models.evaluation import season_backtest, win_model_holdout
from bracketloom.models.forecast import (
    candidate_predictions,
    saved_model_scoring,
    score_with_saved_model,
)
from bracketloom.models.gap_fills import fitted_gap_fills
from bracketloom.models.learning_curve import full_size_win_model
from bracketloom.models.new_season import new_season_forecast
from bracketloom.models.permutation import permutation_importance, source_importance
from bracketloom.models.selection import (
    SWEEP_BOOSTING,
    feature_importance,
    importance_threshold_sweep,
    top_feature_cover,
    top_feature_refit,
)
from bracketloom.models.stacking import stacked_win_model
from bracketloom.models.team_chances import team_prediction_lookup
from bracketloom.models.tuning import win_model_tuning
from bracketloom.plans.matchup_files import model_input
from tests.comparing import assert_same_rows, collect_as_dict, run_sql
from tests.scores import area_under_roc, compute_log_loss


@pytest.fixture(scope="module")
def run(spark, large_sample_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("modelling")
    model_input(spark, large_sample_dir, str(output_dir))
    return lambda job, *args: job(
        spark, large_sample_dir, *args, saved_table=str(output_dir / "all_features")
    )


@pytest.fixture(scope="module")
def holdout(run):
    return run(win_model_holdout).toPandas().set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def importance(run):
    return run(feature_importance).toPandas().sort_values("position")


def test_holdout(spark, large_sample_dir, holdout):
    assert (
        len(holdout)
        == labelled_games(spark, large_sample_dir).where("season = 2021").count()
    )
    assert area_under_roc(holdout["y"], holdout["prediction"]) > 0.75
    assert holdout["log_loss"].to_numpy() == pytest.approx(
        compute_log_loss(holdout["y"], holdout["prediction"])
    )


def test_feature_importance(importance):
    assert list(importance["position"]) == list(range(1, 198))
    assert importance["importance"].is_monotonic_decreasing and importance[
        "importance"
    ].sum() == pytest.approx(1)
    assert list(importance["selected"]) == [True] * 60 + [False] * 137


def test_top_feature_is_predictive_on_its_own(run, importance):
    training = run(load_examples).before(2021)
    games_pdf = training.rows.select(
        "y", training.values_of(importance["feature"][:1])[0].alias("value")
    ).toPandas()
    assert abs(area_under_roc(games_pdf["y"], games_pdf["value"]) - 0.5) > 0.2


def test_top_feature_refit(
    spark, large_sample_dir, run, holdout, importance, tmp_path, monkeypatch
):
    refit_df = run(top_feature_refit, str(tmp_path))
    games_pdf = refit_df.toPandas().set_index("row_id").sort_index()
    assert list(games_pdf["prediction"]) == pytest.approx(list(holdout["prediction"]))
    assert area_under_roc(games_pdf["y"], games_pdf["new_prediction"]) > 0.75
    assert games_pdf["new_log_loss"].to_numpy() == pytest.approx(
        compute_log_loss(games_pdf["y"], games_pdf["new_prediction"])
    )

    saved_model = WinModel.load(spark, str(tmp_path / "top_feature_model"))
    assert list(saved_model.features) == list(importance["feature"][:60])
    predictions_df = saved_model.predict(run(load_examples).during(2021)).rows
    assert (
        collect_as_dict(predictions_df, "row_id", "prediction")
        == games_pdf["new_prediction"].to_dict()
    )
    team_id = int(games_pdf["a_team_id"].iloc[0])
    assert (
        filter_by_teams(refit_df, team_id).count()
        == games_pdf[["h_team_id", "a_team_id"]].eq(team_id).sum().sum()
    )

    monkeypatch.delattr(WinModel, "fit")
    scored_df = saved_model_scoring(spark, large_sample_dir, str(tmp_path))
    expected = dict(zip(games_pdf["match_id"], games_pdf["new_prediction"]))
    assert (
        collect_as_dict(scored_df.where("season = 2021"), "match_id", "prediction")
        == expected
    )
    played_pdf = (
        labelled_games(spark, large_sample_dir)
        .join(scored_df.where("played"), "match_id")
        .toPandas()
    )
    assert (
        len(played_pdf) > 300
        and area_under_roc(played_pdf["y"], played_pdf["prediction"]) > 0.75
    )


def test_top_feature_cover(run, importance):
    cover_pdf = run(top_feature_cover).toPandas()
    assert (
        set(cover_pdf["feature"]) == set(importance["feature"][:60])
        and cover_pdf["cover"].is_monotonic_decreasing
    )


def test_threshold_sweep(run, importance):
    sweep_pdf = run(importance_threshold_sweep).toPandas().sort_values("position")
    assert list(sweep_pdf["position"]) == list(range(41, 198))
    assert list(sweep_pdf["threshold"]) == pytest.approx(
        sorted(importance["importance"])[40:]
    )
    assert (
        sweep_pdf["n_features"].is_monotonic_decreasing
        and (sweep_pdf["n_features"] >= 198 - sweep_pdf["position"]).all()
    )
    assert (
        sweep_pdf.groupby("threshold")["log_loss"].nunique().max() == 1
        and sweep_pdf["log_loss"].min() < 0.6
    )


def test_stacking(run, holdout):
    games_pdf = run(stacked_win_model).toPandas()
    assert sorted(games_pdf["row_id"]) == list(holdout.index)
    for column in ("stats_prediction", "rank_prediction", "prediction"):
        assert area_under_roc(games_pdf["y"], games_pdf[column]) > 0.75


def test_backtest(spark, large_sample_dir, run, tmp_path):
    games_pdf = run(season_backtest, str(tmp_path)).toPandas()
    seasons = (
        labelled_games(spark, large_sample_dir)
        .where("season >= 2003")
        .toPandas()["season"]
    )
    scores_df = spark.read.csv(
        str(tmp_path / "backtest_scores"), header=True, inferSchema=True
    )
    loss_by_season = collect_as_dict(scores_df, "season", "log_loss")
    assert sorted(loss_by_season) == [2017, 2018, 2019, 2020, 2021]
    assert (games_pdf["predicted_y"] == (games_pdf["prediction"] > 0.5)).all()
    for season, season_pdf in games_pdf.groupby("season"):
        assert len(season_pdf) == (seasons == season).sum() and set(
            season_pdf["n_train"]
        ) == {(seasons < season).sum()}
        assert area_under_roc(season_pdf["y"], season_pdf["prediction"]) > 0.75
        assert loss_by_season[season] == pytest.approx(
            compute_log_loss(season_pdf["y"], season_pdf["prediction"])
        )


def test_attribution(run, importance):
    attribution_pdf = run(feature_attribution).toPandas()
    assert (
        len(attribution_pdf) == 197
        and attribution_pdf["feature"][0] == importance["feature"].iloc[0]
    )
    contributing_pdf = attribution_pdf.query("mean_abs_contribution > 0")
    assert set(contributing_pdf["feature"]) == set(
        importance.query("importance > 0")["feature"]
    )


def test_forecast(spark, large_sample_dir, tmp_path):
    predictions_df = candidate_predictions(spark, large_sample_dir, str(tmp_path))
    written_df = spark.read.csv(
        str(tmp_path / "predictions"), header=True, inferSchema=True
    )
    assert_same_rows(written_df, predictions_df.select("match_id", "prediction"))
    candidate_ids = run_sql(large_sample_dir, build_reference_query("candidate_pairs"))[
        "match_id"
    ].to_pylist()
    assert set(collect_as_dict(predictions_df, "match_id", "prediction")) == set(
        candidate_ids
    )
    played_pdf = (
        labelled_games(spark, large_sample_dir).join(written_df, "match_id").toPandas()
    )
    assert (
        len(played_pdf) > 300
        and area_under_roc(played_pdf["y"], played_pdf["prediction"]) > 0.75
    )


@pytest.mark.parametrize("boosting", [DEFAULT_BOOSTING, SWEEP_BOOSTING])
def test_models_use_at_least_sixty_features_on_small_sample(
    spark, sample_dir, boosting
):
    assert (
        feature_importance(spark, sample_dir, boosting=boosting)
        .where("importance > 0")
        .count()
        >= 60
    )


def test_tuning(spark, run, tmp_path):
    losses_df = run(win_model_tuning, str(tmp_path))
    (best,) = losses_df.where("chosen").collect()
    assert losses_df.count() == 30 and best.log_loss < 0.62
    saved_params = Boosting.load(spark, str(tmp_path / "tuned_boosting.json"))
    assert saved_params == Boosting(depth=best.max_depth, trees=best.n_rounds)


def test_title_odds_favour_actual_winners(spark, large_sample_dir):
    odds_pdf = title_odds(spark, large_sample_dir).toPandas()
    assert odds_pdf.groupby("slot_id")[
        "win_probability"
    ].sum().to_numpy() == pytest.approx(1, abs=1e-9)
    title_probs = (
        odds_pdf.query("round_num == 6").groupby("team_id")["win_probability"].max()
    )
    games_pdf = (
        labelled_games(spark, large_sample_dir).where("season = 2022").toPandas()
    )
    assert (
        games_pdf["w_team_id"].map(title_probs).fillna(0)
        > games_pdf["l_team_id"].map(title_probs).fillna(0)
    ).mean() > 0.6


def test_new_season_forecast_correlates_with_seed_difference(spark, large_sample_dir):
    forecast_pdf = new_season_forecast(spark, large_sample_dir).toPandas()
    assert (
        forecast_pdf["match_id"].is_unique
        and forecast_pdf["prediction"].corr(forecast_pdf["tourn_seed_diff"]) < -0.4
    )


def test_learning_curve_matches_default_model_and_marks_early_stopping_round(
    spark, run, holdout, tmp_path
):
    curve_pdf = (
        run(full_size_win_model, str(tmp_path), 2021, Boosting(trees=100))
        .toPandas()
        .set_index("n_rounds")
    )
    (best_round,), holdout_losses = (
        curve_pdf.index[curve_pdf["chosen"]],
        curve_pdf["holdout_log_loss"],
    )
    assert (
        list(curve_pdf.index) == list(range(1, 101))
        and (curve_pdf["train_log_loss"].iloc[9::10].diff()[1:] < 0).all()
    )
    assert holdout_losses[DEFAULT_BOOSTING.trees] == pytest.approx(
        holdout["log_loss"].iloc[0]
    )
    assert best_round < 100 and holdout_losses[best_round] < 0.62
    assert Boosting.load(spark, str(tmp_path / "stopped_boosting.json")) == Boosting(
        trees=best_round
    )
    assert (
        WinModel.load(spark, str(tmp_path / "full_size_model")).trees.getNumTrees == 100
    )


def test_missing_value_imputation(spark, run, large_sample_dir, holdout, tmp_path):
    fill_values_df = run(fitted_gap_fills, str(tmp_path))
    assert_same_rows(
        fill_values_df.drop("log_loss"),
        run_sql(large_sample_dir, build_reference_query("feature_gaps")),
    )
    assert fill_values_df.first().log_loss < 0.6
    scored_df = score_with_saved_model(
        spark, str(tmp_path / "gap_filling_model"), large_sample_dir
    )
    predictions = holdout["match_id"].map(
        collect_as_dict(scored_df, "match_id", "prediction")
    )
    assert compute_log_loss(holdout["y"], predictions) == pytest.approx(
        fill_values_df.first().log_loss
    )


def test_calibration(spark, large_sample_dir, run, holdout, tmp_path):
    games_pdf = (
        run(calibrated_predictions, str(tmp_path))
        .where("season = 2021")
        .orderBy("row_id")
        .toPandas()
    )
    assert games_pdf["raw_prediction"].to_numpy() == pytest.approx(
        holdout["prediction"].to_numpy()
    )
    assert area_under_roc(games_pdf["y"], games_pdf["prediction"]) > 0.75
    reliability_df, losses_df = (
        spark.read.csv(str(tmp_path / name), header=True, inferSchema=True)
        for name in ("reliability", "calibration_losses")
    )
    assert dict(reliability_df.groupBy("calibration").sum("n_games").collect()) == {
        "before": len(games_pdf),
        "after": len(games_pdf),
    }
    expected = {
        "before": holdout["log_loss"].iloc[0],
        "after": compute_log_loss(games_pdf["y"], games_pdf["prediction"]),
    }
    assert collect_as_dict(losses_df, "calibration", "log_loss") == pytest.approx(
        expected
    )
    scored_df = score_with_saved_model(
        spark, str(tmp_path / "calibrated_model"), large_sample_dir
    ).where("season = 2021")
    assert collect_as_dict(scored_df, "match_id", "prediction") == pytest.approx(
        dict(zip(games_pdf["match_id"], games_pdf["prediction"]))
    )


def test_permutation_importance(run, holdout, importance):
    result_pdf = run(permutation_importance).toPandas().merge(importance, on="feature")
    assert len(result_pdf) == 197 and result_pdf[
        "base_log_loss"
    ].to_numpy() == pytest.approx(holdout["log_loss"].iloc[0])
    assert (
        result_pdf["loss_increase"].max() > 0.002
        and not result_pdf["loss_increase"][result_pdf["importance"] == 0].any()
    )


def test_source_importance(run, importance):
    result_pdf = run(source_importance).toPandas().set_index("source")
    groups = features_by_source()
    assert set().union(*groups.values()) == set(importance["feature"])
    used_features = set(importance.query("importance > 0")["feature"])
    assert result_pdf["n_used"].to_dict() == {
        source: len(used_features.intersection(names))
        for source, names in groups.items()
    }
    top_source = result_pdf.loc[result_pdf["loss_increase"].idxmax()]
    assert top_source["loss_increase"] > max(0.02, 2 * top_source["increase_stddev"])
    assert (
        abs(result_pdf.loc["conf_games", "loss_increase"])
        < top_source["loss_increase"] / 4
    )


def test_team_prediction_lookup_favours_top_seeds(spark, large_sample_dir):
    lookup_df = team_prediction_lookup(spark, large_sample_dir)
    assert_same_rows(
        lookup_df.drop("win_probability"),
        run_sql(large_sample_dir, build_reference_query("followed_matchups")),
    )
    teams_pdf = run_sql(
        large_sample_dir, build_reference_query("combined_feature_set")
    ).to_pandas()
    games_pdf = lookup_df.toPandas()
    seeds = teams_pdf.set_index(["season", "team_id"])["tourn_seed"]
    team_seeds, opponent_seeds = (
        games_pdf.join(seeds, on=["season", id_col])["tourn_seed"]
        for id_col in ("team_id", "opp_team_id")
    )
    assert games_pdf["win_probability"].corr(team_seeds - opponent_seeds) < -0.4
