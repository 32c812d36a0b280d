"""Tests that incremental forecast revisions match a full rescore while scoring only the affected matchups."""

from __future__ import annotations

from itertools import combinations
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from bracketloom.matchups.games import MATCHUP_COLUMNS
from bracketloom.matchups.modelling import ModellingTables, with_model_features
from bracketloom.models.classifier import Examples, WinModel
from bracketloom.models.revisions import (
    VersionedForecast,
    forecast_revision,
    find_changed_teams,
)
from bracketloom.session import create_small_df
from bracketloom.settings import PREDICTION_SEASON
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SourceError
from tests.comparing import assert_same_rows, collect_sorted_tuples
from tests.invented_games import FAST_BOOSTING
from tests.plan_checks import find_unscalable_steps

# Synthetic (ppg, oppg, apg) values, keyed by team ID.
TEAM_STATS = {
    team: (60.0 + 7 * team % 11, 70.0 - 3 * team % 7, 10.0) for team in range(12)
}


def feature_set(spark, team_stats):
    rows = [(2022, team, *values) for team, values in team_stats.items()]
    return create_small_df(
        spark, rows, "season int, team_id long, ppg double, oppg double, apg double"
    )


def make_matchups_df(spark, team_ids):
    rows = [(2022, f"2022_{h}_{a}", h, a) for h, a in combinations(team_ids, 2)]
    return create_small_df(
        spark, rows, "season int, match_id string, h_team_id long, a_team_id long"
    )


def rescore_matchups(model, matchups, features):
    return model.score(with_model_features(matchups, features)).select(
        *MATCHUP_COLUMNS, "prediction"
    )


@pytest.fixture(scope="module")
def model(spark) -> WinModel:
    """Fit a model that splits only on the expected margin, which is derived from ppg and oppg."""
    games = with_model_features(
        make_matchups_df(spark, TEAM_STATS), feature_set(spark, TEAM_STATS)
    )
    games = games.withColumns(
        {"row_id": F.xxhash64("match_id"), "y": F.expr("double(exp_points > 0)")}
    )
    return WinModel.fit(
        Examples.of(games, ["exp_points", "apg_diff"]).stored(), FAST_BOOSTING
    )


def test_revision_scores_only_new_or_changed_matchups_after_interruption(
    spark, model, tmp_path, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    updated_stats = TEAM_STATS | {
        1: (67.0, 20.0, 10.0),
        2: (None, *TEAM_STATS[2][1:]),
        3: (*TEAM_STATS[3][:2], 99.0),
        12: TEAM_STATS[0],
    }
    del updated_stats[4]
    versions = {1: feature_set(spark, TEAM_STATS), 2: feature_set(spark, updated_stats)}
    forecast = VersionedForecast(
        spark, str(tmp_path), SimpleNamespace(features=versions.get), 2022
    )
    with pytest.raises(SourceError, match="No forecast"):
        forecast.predictions()
    forecast.revise(make_matchups_df(spark, TEAM_STATS), model, 1)

    matchups = make_matchups_df(spark, range(1, 13))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(filesystem, "publish_text", raise_interrupted)
        forecast.revise(matchups, model, 2)
    assert forecast.revise(matchups.union(matchups), model, 2).number == 2
    assert_same_rows(
        forecast.predictions().drop("scored_in"),
        rescore_matchups(model, matchups, versions[2]),
    )
    rescored = collect_sorted_tuples(
        forecast.predictions().where("scored_in = 2"), "h_team_id", "a_team_id"
    )
    assert rescored == [
        pair for pair in combinations(range(1, 13), 2) if {1, 2, 4, 12} & set(pair)
    ]

    forecast.revise(matchups, WinModel(model.features, None), 2)
    assert set(
        collect_sorted_tuples(forecast.predictions(), "prediction", "scored_in")
    ) == {(0.5, 3)}
    assert forecast.predictions(1).count() == 66


def test_change_detection_is_null_safe_and_exact(spark, model):
    non_finite_stats = {1: (None, float("nan"), 1.0), 2: (float("inf"), 1.0, 1.0)}
    old_df, new_df = (
        feature_set(spark, non_finite_stats | {3: (ppg, 1.0, 1.0)})
        for ppg in (70.0, 70 + 1e-12)
    )
    assert collect_sorted_tuples(find_changed_teams(old_df, new_df, model)) == [
        (2022, 3)
    ]


def test_revised_sample_forecast_matches_full_rebuild(
    spark, sample_dir, tmp_path, written
):
    revised = forecast_revision(
        spark, sample_dir, str(tmp_path), boosting=FAST_BOOSTING
    )
    assert [
        step for df in [*written, revised] for step in find_unscalable_steps(df)
    ] == []
    model = WinModel.load(
        spark, str(tmp_path / f"standing_forecast_{PREDICTION_SEASON}/model")
    )
    expected = model.score(
        ModellingTables(Archive(spark, sample_dir)).possible(PREDICTION_SEASON)
    )
    assert_same_rows(
        revised.drop("first_prediction"),
        expected.select(*MATCHUP_COLUMNS, "prediction"),
    )
    assert revised.where("first_prediction IS NULL").isEmpty()
    assert not revised.where("first_prediction != prediction").isEmpty()
    assert_same_rows(forecast_revision(spark, sample_dir, str(tmp_path)), revised)
