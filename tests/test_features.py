"""Test features against hand-computed values, with default settings and with each optional flag."""

from __future__ import annotations

from math import inf, isnan, log

import pytest

from bracketloom.features.box_scores import season_rates, season_totals
from bracketloom.features.coaches import COACH_FEATURES, coach_features
from bracketloom.features.conferences import conference_champions
from bracketloom.features.feature_sets import build_rank_features, build_stats_features
from bracketloom.features.game_log import pregame_features
from bracketloom.features.ranks import rank_trends
from bracketloom.features.ratings import rate_teams
from bracketloom.features.results import (
    close_game_rate,
    opponent_features,
    points_allowed,
    recent_form,
)
from bracketloom.features.spine import team_spine, join_feature_block, with_season_trend
from bracketloom.matchups.comparison import compare_teams
from bracketloom.matchups.games import all_matchups, filter_by_teams
from bracketloom.session import create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, FeatureSettings, Seasons
from bracketloom.sources.archive import Archive
from tests.archives import make_game, rank, write_archive
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples


def test_game_count_sums_distinct_win_days_and_loss_days(spark, tmp_path):
    games = [
        make_game(1, 2, day=5),
        make_game(1, 3, day=5),
        make_game(3, 1, day=5),
        make_game(1, 2, day=69),
    ]
    folder = write_archive(tmp_path, box_scores=games)
    assert collect_sorted_tuples(
        season_totals(spark, folder), "team_id", "games", "wins", "total_score"
    )[0] == (1, 3, 2, 270)


def test_rates_with_zero_divisors(spark, tmp_path):
    folder = write_archive(
        tmp_path, box_scores=[make_game(1, 2, w_ast=4, w_to=0, w_fga=50, w_fta=25)]
    )
    assert collect_sorted_tuples(
        season_rates(spark, folder), "team_id", "ast_tov", "tsp"
    ) == [(1, inf, 70 / 122), (2, 0, inf)]


def test_close_games_are_within_ten_points_or_overtime(spark, tmp_path):
    games = [
        make_game(1, 2, score=(70, 60)),
        make_game(1, 3, score=(71, 60), num_ot=0),
        make_game(4, 1, score=(None, 60), num_ot=1),
    ]
    folder = write_archive(tmp_path, regular_games=games)
    assert collect_as_dict(
        close_game_rate(spark, folder), "team_id", "close_win_perc"
    ) == {1: 0.5, 2: 0, 4: 1}
    assert (
        collect_as_dict(
            close_game_rate(spark, folder, FeatureSettings(close_margin=11)),
            "team_id",
            "close_wins",
        )[1]
        == 2
    )


def test_recent_form_divides_by_ten_unless_overridden(spark, tmp_path):
    folder = write_archive(
        tmp_path,
        regular_games=[
            make_game(1, 2, day=9),
            make_game(2, 1, day=9),
            make_game(1, 2, day=3),
        ],
    )

    def get_win_rates(**overrides):
        return collect_as_dict(
            recent_form(spark, folder, FeatureSettings(**overrides)),
            "team_id",
            "win_perc_l10",
        )

    assert get_win_rates() == {1: 0.2, 2: 0.1}
    assert get_win_rates(form_by_games_played=True) == {1: 2 / 3, 2: 1 / 3}
    assert get_win_rates(form_games=1) == {1: 0, 2: 1}


def test_self_matchup_counts_once_and_sums_both_scores(spark, tmp_path):
    folder = write_archive(tmp_path, regular_games=[make_game(1, 1, score=(70, 60))])
    assert collect_sorted_tuples(points_allowed(spark, folder)) == [
        (2020, 1, 1, 130, 130, 130, 0.5)
    ]
    assert collect_sorted_tuples(recent_form(spark, folder)) == [(2020, 1, 1, 1, 0.1)]


def test_team_without_games_is_imputed_with_means(spark, tmp_path):
    folder = write_archive(
        tmp_path,
        tourney_games=[make_game(8, 8)],
        regular_games=[make_game(1, 2, season=1970)],
    )
    assert collect_sorted_tuples(opponent_features(spark, folder)) == [
        (2020, 8, 0, 65, 65, pytest.approx(0.5), 0)
    ]
    filled_df = opponent_features(
        spark, folder, FeatureSettings(fills={"win_perc_l10": 0.5, "ppg": 13})
    )
    assert collect_sorted_tuples(filled_df, "win_perc_l10", "ppg_oppg_ratio") == [
        (0.5, 0.2)
    ]


def test_pregame_features_exclude_same_day_games(spark, tmp_path):
    games = [
        make_game(1, 2, day=1, score=(None, 50)),
        make_game(2, 1, day=2),
        make_game(1, 2, day=2),
        make_game(1, 2, day=3),
    ]
    pregame_df = pregame_features(
        spark, write_archive(tmp_path, regular_games=games)
    ).where("team_id = 1")
    assert collect_sorted_tuples(
        pregame_df,
        "row_id",
        "games_before",
        "win_perc_before",
        "ppg_before",
        "oppg_before",
    ) == [
        (1, 0, None, None, None),
        (2, 1, 1, None, 50),
        (3, 1, 1, None, 50),
        (4, 3, 2 / 3, 65, 60),
    ]


def test_conference_final_is_first_reported_game_of_last_day(spark, tmp_path):
    games = [
        make_game(winner, 9, day, conf_abbrev="acc")
        for winner, day in [(1, 130), (2, 131), (3, 131)]
    ]
    assert collect_sorted_tuples(
        conference_champions(spark, write_archive(tmp_path, conf_games=games))
    ) == [(2020, 1, "acc", 2, 131)]


def test_coach_changing_teams_inherits_new_teams_previous_result(spark, tmp_path):
    stints = [
        (2018, 1, "ada"),
        (2019, 1, "ada"),
        (2019, 2, "bo"),
        (2020, 2, "ada"),
        (2021, 3, "ada"),
        (2021, 2, None),
    ]
    folder = write_archive(
        tmp_path,
        team_coaches=[
            dict(zip(("season", "team_id", "coach_name"), stint)) for stint in stints
        ],
        tourney_games=[
            make_game(1, 9, 134, season=2018),
            make_game(9, 1, 135, season=2018),
            make_game(2, 9, 134, season=2019),
        ],
    )
    assert collect_sorted_tuples(
        coach_features(spark, folder), "row_id", *COACH_FEATURES
    ) == [
        (1, 1, 1, 0, 0, 0),
        (2, 2, 2, 1, 0.5, 0.5),
        (3, 1, 1, 0, 0, 0),
        (4, 1, 3, 1, 2 / 3, 1),
        (5, 1, 4, 0, 0, 0),
        (6, 0, 0, 0, 0, 1),
    ]


def test_ratings_after_two_passes(spark, tmp_path):
    folder = write_archive(
        tmp_path,
        regular_games=[
            make_game(1, 2, score=(66, 60)),
            make_game(2, 3, score=(63, 60)),
        ],
    )
    ratings = collect_as_dict(
        rate_teams(Archive(spark, folder)["regular_games"], passes=2),
        "team_id",
        "rating",
    )
    assert ratings == {1: (6 - 1) / 2, 2: (-3 + 3 - 1.5) / 3, 3: (-3 - 1) / 2}


def test_salting_skewed_teams_does_not_change_ratings(spark, awkward_dir, monkeypatch):
    games_df = Archive(spark, awkward_dir)["regular_games"]
    unsalted_df = rate_teams(games_df, passes=3)
    monkeypatch.setattr("bracketloom.features.ratings.OPPONENTS_PER_PART", 3)
    assert_same_rows(rate_teams(games_df, passes=3), unsalted_df)


class TestRanks:
    SETTINGS = {"systems": ("POM", "AP", "SAG"), "history_lists": (2, 3, 4)}

    @pytest.fixture
    def folder(self, tmp_path):
        history = [
            rank("POM", 1, position, day)
            for day, position in [(0, 24), (10, 12), (20, 9), (30, 6), (133, 2)]
        ]
        other_rankings = [
            rank("AP", 1, 4),
            rank("POM", 2, 10),
            rank("POM", 3, 1, day=30),
            rank("POM", 9, 50, season=2010),
        ]
        return write_archive(
            tmp_path,
            rankings=history + other_rankings,
            tourney_games=[make_game(1, 2), make_game(1, 3)],
        )

    def features(self, spark, folder, *columns, **overrides):
        features_df = build_rank_features(
            Archive(spark, folder), FeatureSettings(**self.SETTINGS, **overrides)
        )
        return collect_sorted_tuples(features_df, "team_id", *columns)

    def test_imputes_missing_ranks_before_ratio_and_unranked_teams_after(
        self, spark, folder
    ):
        assert self.features(
            spark,
            folder,
            "pom",
            "sag",
            "avg_rank_l31",
            "rank_l31_delta",
            "avg_rank_pre",
        ) == [
            (1, 2, 3, 6, 2, 14),
            (2, 10, 10, 50, 5, 50),
            (3, 50, 50, 50, 50, 50),
        ]

    def test_unranked_fill_by_season(self, spark, folder):
        assert self.features(
            spark, folder, "avg_rank_l31", unranked_fill_by_season=True
        ) == [(1, 6), (2, 10), (3, 10)]

    @pytest.mark.parametrize(("switched", "delta"), [(False, 3), (True, 4)])
    def test_oldest_trend(self, spark, folder, switched, delta):
        trends_df = rank_trends(
            spark, folder, FeatureSettings(**self.SETTINGS, true_oldest_trend=switched)
        )
        assert collect_as_dict(trends_df, "team_id", "rank_l91_delta")[1] == delta


def test_multiple_conference_codes_and_coach_stints_fan_out_unless_deduplicated(
    spark, tmp_path
):
    folder = write_archive(
        tmp_path,
        tourney_games=[make_game(1, 1)],
        bracket_entries=[{"team_id": 2}],
        conf_games=[
            make_game(1, 5, conf_abbrev="acc"),
            make_game(5, 1, conf_abbrev="acc "),
        ],
        team_coaches=[{"team_id": 1, "coach_name": "ada"}] * 2,
    )
    columns = ("team_id", "major_conf", "coach_tot_yrs", "year_trend")
    trend = pytest.approx(log(35.001))
    fanned_out_df = build_stats_features(Archive(spark, folder))
    assert collect_sorted_tuples(fanned_out_df, *columns) == [
        (1, 0, 1, trend),
        (1, 0, 2, trend),
        (1, 1, 1, trend),
        (1, 1, 2, trend),
    ]
    deduplicated_df = build_stats_features(
        Archive(spark, folder),
        FeatureSettings(one_row_per_team=True, include_entrants=True),
    )
    assert collect_sorted_tuples(deduplicated_df, *columns) == [
        (1, 1, 1, trend),
        (2, 0, 0, trend),
    ]


def test_custom_feature_block_extends_feature_set(spark, tmp_path):
    spine_df = team_spine(
        spark, write_archive(tmp_path, tourney_games=[make_game(1, 2)])
    )
    seniors_df = create_small_df(
        spark, [(2020, 1, 3), (2020, 5, 1)], "season int, team_id bigint, seniors int"
    )
    extended_df = with_season_trend(
        join_feature_block(spine_df, seniors_df), Seasons(2020, 2020)
    )
    assert collect_sorted_tuples(extended_df, "team_id", "seniors") == [(1, 3), (2, 0)]
    assert collect_sorted_tuples(extended_df, "year_trend") == collect_sorted_tuples(
        spine_df, "year_trend"
    )


def test_season_ranges():
    assert DEFAULT_SETTINGS.combined_seasons() == Seasons(2003, 2022)
    assert DEFAULT_SETTINGS.combined_seasons(only=Seasons(2020, 2030)) == Seasons(
        2020, 2022
    )
    assert DEFAULT_SETTINGS.reaching(2024).combined_seasons() == Seasons(2003, 2024)
    assert DEFAULT_SETTINGS.reaching(2010) == DEFAULT_SETTINGS


def test_matchups_put_smaller_team_id_first(spark, tmp_path):
    entries = [{"season": 2022, "team_id": team_id} for team_id in (10, 9, 9)]
    entries.append({"season": 2022, "team_id": 3, "league_id": 2})
    folder = write_archive(
        tmp_path,
        tourney_games=[make_game(9, 10), make_game(10, 2), make_game(4, 4)],
        bracket_entries=entries,
    )
    matchups_df = all_matchups(spark, folder)
    assert collect_sorted_tuples(matchups_df, "match_id", "y") == [
        ("2020_2_10", 0),
        ("2020_9_10", 1),
        *[("2022_9_10", -1)] * 2,
    ]
    assert [row.season for row in filter_by_teams(matchups_df, 9).collect()] == [
        2022,
        2022,
        2020,
    ]


def test_zero_denominator_returns_numerator_unless_infinite_ratios_enabled(spark):
    teams = [(2020, 1, 6.0, 0.0), (2020, 2, 0.0, 0.0)]
    features_df = create_small_df(
        spark, teams, "season int, team_id int, x double, z double"
    )
    matchups_df = create_small_df(
        spark,
        [(2020, 1, 2), (2020, 1, 3)],
        "season int, h_team_id bigint, a_team_id bigint",
    )
    comparison_df = compare_teams(matchups_df, features_df)
    assert collect_sorted_tuples(comparison_df, "hx", "ax", "x_diff", "x_ratio") == [
        (6, None, None, None),
        (6, 0, 6, 6),
    ]
    ieee_row = (
        compare_teams(matchups_df, features_df, FeatureSettings(infinite_ratios=True))
        .where("a_team_id = 2")
        .first()
    )
    assert ieee_row.x_ratio == inf and isnan(ieee_row.z_ratio)
