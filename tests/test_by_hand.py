"""Test jobs against hand-computed results on small synthetic inputs with nulls, duplicates and ties."""

from __future__ import annotations

from datetime import datetime
from math import log, sqrt

import pytest

from bracketloom.jobs import JOBS
from tests.archives import make_game, rank, write_archive
from tests.awkward import BOM
from tests.comparing import collect_sorted_tuples


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        rows = collect_sorted_tuples(
            JOBS[job_name](spark, write_archive(tmp_path, **tables)), *columns
        )
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in rows
        ]

    return run_job


def make_bracket_entry(
    team_id: int, bracket_code: str | None = None, **extra_fields
) -> dict:
    return {"team_id": team_id, "bracket_code": bracket_code, **extra_fields}


def make_coach_tenure(
    team_id: int, coach_name: str | None = None, **extra_fields
) -> dict:
    return {"team_id": team_id, "coach_name": coach_name, **extra_fields}


def make_delivery_file(name: str, *lines: bytes, **extra_fields) -> dict:
    return {"file_name": f"{name}.csv", "content": b"\r\n".join(lines), **extra_fields}


def test_rank_trend_by_seasons_lookback_extends_before_first_rank_season(run):
    rank_by_season = {1999: 90, 2001: 10, 2002: 20, 2003: 5, 2005: 25, 2009: 7}
    rankings = [
        rank("POM", 1, ordinal_rank, season=season)
        for season, ordinal_rank in rank_by_season.items()
    ]
    rankings += [
        rank("POM", 1, None, season=2004),
        rank("POM", 1, 1, day=100, season=2004),
        rankings[1],
    ]
    assert run("rank_trend_by_seasons", rankings=rankings) == [
        (2003, 1, 5, 2, 15, 3),
        (2005, 1, 25, 2, 12.5, 0.5),
        (2009, 1, 7, 0, None, None),
    ]


def test_baseline_log_loss(run):
    actual = run(
        "baseline_log_loss",
        tourney_games=[
            make_game(1, 2),
            make_game(1, 2),
            make_game(2, 1),
            make_game(1, 1),
            make_game(1, 2, season=2002),
        ],
        bracket_entries=[
            make_bracket_entry(1, "W01"),
            make_bracket_entry(1, "W09"),
            make_bracket_entry(2, "W03"),
        ],
        regular_games=[make_game(1, 2, score=(70, 0))],
    )
    expected_seed_row = (2020, "seed", 3, -(2 * log(0.75) + log(0.25)) / 3, 2 / 3)
    assert actual == [
        (2020, "pythag", 3, log(2), 0.5),
        (2020, "rank", 3, log(2), 0.5),
        expected_seed_row,
    ]


def test_seed_matchup_win_rates(run):
    entries = [
        make_bracket_entry(1, "W02"),
        make_bracket_entry(1, "X05"),
        make_bracket_entry(2, "Y7"),
        make_bracket_entry(3, "Z02a"),
        make_bracket_entry(4, " W03"),
        make_bracket_entry(4),
    ]
    games = [
        make_game(1, 2),
        make_game(1, 2),
        make_game(2, 3),
        make_game(1, 3),
        make_game(1, 4),
        make_game(1, 1),
    ]
    actual = run("seed_matchup_win_rates", tourney_games=games, bracket_entries=entries)
    assert actual == [(2, 2, 1, 0, None), (2, 7, 3, 2, 2 / 3)]


def test_ranking_system_accuracy(run):
    rankings = [
        rank("AP", 1, 9, day=50),
        rank("AP", 1, 1, day=90),
        rank("AP", 1, 3, day=90),
        rank("AP", 1, None),
    ]
    rankings += [
        rank("AP", 1, 50, day=140),
        rank("AP", 2, 5),
        rank("AP", 3, 2),
        rank("ap", 4, 1),
    ]
    games = [
        make_game(1, 2),
        make_game(1, 2),
        make_game(2, 3),
        make_game(1, 3),
        make_game(1, 4),
        make_game(1, 1),
    ]
    assert run("ranking_system_accuracy", rankings=rankings, tourney_games=games) == [
        ("AP", 4, 2, 1, 2.5 / 4)
    ]


def test_expected_score_backtest(run):
    actual = run(
        "expected_score_backtest",
        tourney_games=[
            make_game(1, 2, score=(70, 60)),
            make_game(2, 1, score=(64, 60)),
            make_game(1, 2, score=(70, None)),
        ],
        box_scores=[make_game(1, 2, score=(80, 60))],
        regular_games=[make_game(1, 2, score=(55, 50))],
    )
    errors = {
        percent: (5 + 0.15 * percent - 10, 5 + 0.15 * percent + 4)
        for percent in range(0, 101, 5)
    }
    assert actual == [
        (pct, 2, (abs(a) + abs(b)) / 2, sqrt((a * a + b * b) / 2))
        for pct, (a, b) in errors.items()
    ]


def test_box_score_reconciliation(run):
    game_results = [
        make_game(1, 2, 1, (1, 0)),
        make_game(1, 2, 1),
        make_game(1, 2, 2, (None, 5)),
        make_game(1, 2, 3),
        make_game(1, 2, 4),
    ]
    box_scores = [
        make_game(1, 2, 1),
        make_game(1, 2, 2, (None, 5)),
        make_game(1, 2, 3),
        make_game(1, 2, 3, (70, None)),
        make_game(1, 2, 5),
    ]
    assert run(
        "box_score_reconciliation",
        regular_games=[*game_results, make_game(1, 2, season=1999)],
        box_scores=box_scores,
    ) == [
        (2020, 3, 1, 2, "scores_differ", 70, 60, 70, None),
        (2020, 4, 1, 2, "no_box_score", 70, 60, None, None),
        (2020, 5, 1, 2, "no_result", None, None, 70, 60),
    ]


def test_team_reference_check(run):
    teams = [{"team_id": 1, "first_season": 2020}, {"team_id": 2, "last_season": 2019}]
    actual = run(
        "team_reference_check",
        teams=teams,
        conf_games=[make_game(3, 3), make_game(1, 3)],
        team_coaches=[make_coach_tenure(2)] * 2,
    )
    assert actual == [
        ("conf_games", 2020, 3, "unknown_team", 3),
        ("team_coaches", 2020, 2, "outside_seasons", 2),
    ]


def test_feature_fill_audit(run):
    actual = run(
        "feature_fill_audit",
        tourney_games=[
            make_game(1, 2),
            make_game(1, 2),
            make_game(1, 3),
            make_game(1, 2, season=1984),
        ],
        conf_games=[make_game(9, 1), make_game(2, 1)],
        regular_games=[
            make_game(3, 9, score=(None, None)),
            make_game(1, 2, season=2019),
        ],
        team_coaches=[make_coach_tenure(1), make_coach_tenure(1)],
        bracket_entries=[
            make_bracket_entry(1),
            make_bracket_entry(2),
            make_bracket_entry(3),
        ],
        rankings=[
            rank("AP", 1, 4),
            rank("AP", 2, None),
            rank("BPI", 3, 1),
            rank("AP", 3, 1, day=100),
        ],
    )
    assert actual == [(2020, 3, 1, 3, 2, 2, 0, 2)]


def test_multiplied_feature_keys(run):
    actual = run(
        "multiplied_feature_keys",
        tourney_games=[make_game(1, 2), make_game(1, 3), make_game(1, 2, season=2002)],
        conf_games=[
            make_game(1, 9, conf_abbrev=code) for code in ("acc", "acc", "ACC")
        ],
        team_coaches=[make_coach_tenure(1)] * 3,
        bracket_entries=[
            make_bracket_entry(2),
            make_bracket_entry(2),
            make_bracket_entry(3),
            make_bracket_entry(1, season=2002),
            make_bracket_entry(1, season=2002),
        ],
    )
    assert actual == [(2020, 1, 2, 2, 3, 0, 12, 1), (2020, 2, 0, 0, 0, 2, 1, 2)]


def test_teams_per_season(run):
    games = [
        make_game(1, 2),
        make_game(2, 1),
        make_game(3, 3),
        make_game(1, 2, season=2102),
    ]
    entries = [
        make_bracket_entry(1),
        make_bracket_entry(1, league_id=2),
        make_bracket_entry(4),
        make_bracket_entry(5, season=2021),
    ]
    actual = run("teams_per_season", tourney_games=games, bracket_entries=entries)
    assert actual == [(2020, 3, 2, 2, 1), (2021, 0, 1, 0, 1)]


def test_pythag_outliers(run):
    actual = run(
        "pythag_outliers",
        tourney_games=[make_game(1, 2), make_game(1, 3), make_game(1, 4)],
        regular_games=[make_game(1, 3, score=(80, 40))] * 2
        + [make_game(2, 9, score=(2, None)), make_game(8, 9, score=(90, 10))],
        teams=[{"team_id": 1, "team_name": " Élan "}],
    )
    assert actual == [
        (2020, 1, " Élan ", 1 / (1 + 0.5**11.5), 2, 160, 80),
        (2020, 2, None, 1, 1, 2, 0),
    ]


def test_rank_history_by_days(run):
    rankings = [
        rank("AP", 1, 2, day=102),
        rank("AP", 1, 2, day=102),
        rank("AP", 1, 50, day=103),
    ]
    rankings += [
        rank("AP", 2, None, day=70),
        rank("AP", 1, 30, day=60),
        rank("POM", 1, 8, day=43),
    ]
    assert run("rank_history_by_days", rankings=rankings) == [
        (2020, 1, 31, 4, 2),
        (2020, 1, 61, 8, 1),
    ]


def test_all_system_rank_history(run):
    rankings = [rank("x", 1, day, day) for day in range(1, 9)] + [
        rank("x", 2, None, day=9)
    ]
    rankings += [rank("X", 1, 30, day) for day in (1, 1, 2, 3, 4)]
    actual = run("all_system_rank_history", rankings=rankings)
    assert actual == [
        (2020, 1, 66 / 3, 2, None, 61 / 3),
        (2020, 2, None, None, None, None),
    ]


def test_snapshot_calendar(run):
    rankings = [
        rank("AP", 1, 1, 5),
        rank("AP", 1, 2, 5),
        rank("AP", 2, 3, 5),
        rank("AP", 1, None, 9),
    ]
    actual = run("snapshot_calendar", rankings=[*rankings, rank("AP ", 1, 1)])
    assert actual == [
        ("AP", 2020, 5, 1, 2, 3, 2),
        ("AP", 2020, 9, 2, 1, 1, 1),
        ("AP ", 2020, 133, 1, 1, 1, 1),
    ]


def test_corrected_features(run):
    rankings = [rank("AP", 9, 40, day) for day in range(122, 134)]
    rankings += [
        rank("AP", 1, 0),
        rank("AP", 2, 10, day=122),
        rank("AP", 9, 99, season=2019),
    ]
    actual = run(
        "corrected_features",
        tourney_games=[make_game(1, 2), make_game(1, 2), make_game(3, 3, season=2021)],
        regular_games=[make_game(1, 9), make_game(1, 9), make_game(9, 1)],
        rankings=rankings,
    )
    assert actual == [
        (2020, 1, 2 / 3, 0, 40, None),
        (2020, 2, 0, 40, 10, 0.25),
        (2021, 3, 0, None, None, None),
    ]


def test_combined_feature_set(run):
    actual = run(
        "combined_feature_set",
        *(
            "team_id",
            "conf_champ",
            "major_conf",
            "tourn_seed",
            "coach_tot_yrs",
            "oppg",
            "avg_rank_c",
            "year_trend",
        ),
        tourney_games=[make_game(1, 1), make_game(5, 6, season=2002)],
        bracket_entries=[
            make_bracket_entry(1, "W07"),
            make_bracket_entry(1, "X03"),
            make_bracket_entry(2),
        ],
        conf_games=[
            make_game(1, 9, conf_abbrev="lakes"),
            make_game(9, 1, conf_abbrev="acc"),
        ],
        team_coaches=[
            make_coach_tenure(1, "old_hand"),
            make_coach_tenure(1, "new_face"),
            make_coach_tenure(9, "old_hand", season=2019),
        ],
        regular_games=[make_game(1, 9, score=(80, 50))],
        rankings=[rank("AP", 1, 3), rank("AP", 9, 20)],
    )
    assert actual == [
        (1, 1, 1, 3, 2, 50, 3, log(17.001)),
        (2, 0, 0, 16, 0, 65, 20, log(17.001)),
    ]


def test_team_matchup_history(run):
    games = [
        make_game(10, 9, day=140),
        make_game(9, 10, day=140),
        make_game(10, 3, day=150, season=2019),
        make_game(9, 9),
    ]
    assert run(
        "team_matchup_history",
        tourney_games=games,
        teams=[{"team_id": 10, "team_name": "Ten"}],
    ) == [
        (3, 1, None, 3, 2019, "2019_3_10", 10, "Ten", False),
        (9, 1, None, 2, 2020, "2020_9_10", 10, "Ten", True),
        (9, 2, None, 1, 2020, "2020_9_10", 10, "Ten", False),
        (10, 1, "Ten", 2, 2020, "2020_9_10", 9, None, False),
        (10, 2, "Ten", 1, 2020, "2020_9_10", 9, None, True),
        (10, 3, "Ten", 3, 2019, "2019_3_10", 3, None, True),
    ]


def test_ranking_system_profile(run):
    rankings = [
        rank("AP", 1, 4, 9),
        rank("AP", 1, 4, 9),
        rank("AP", 2, 7, 20),
        rank("AP", 1, None, season=2102),
    ]
    actual = run("ranking_system_profile", rankings=[*rankings, rank("ap", 1, None)])
    assert actual == [
        ("AP", 9, 133, 4, 7, 2, 2020, 2102),
        ("ap", 133, 133, None, None, 1, 2020, 2020),
    ]


def test_prior_delivery_profile(run):
    late_arrival = {"received_at": datetime(2021, 7, 1)}
    rankings = [
        rank("AP", 1, 4, 9),
        rank("AP", 1, None),
        rank("AP", 1, 1, **late_arrival),
        rank("DOL", 1, 1),
    ]
    rankings += [rank("AP", 1, 1, season=2022, **late_arrival)] * 2 + [
        rank("BPI", 1, 1, **late_arrival)
    ]
    assert run("prior_delivery_profile", rankings=rankings) == [
        ("AP", 9, 133, 4, 4, 1, 2020, 2020, 3, 1),
        ("BPI", None, None, None, None, 0, None, None, 1, 1),
    ]


def test_final_day_coverage(run):
    rankings = [
        rank("AP", 1, 1),
        rank("AP", 1, 2),
        rank("AP", 2, 5, day=9),
        rank("AP", 2, None),
    ]
    actual = run(
        "final_day_coverage",
        rankings=[*rankings, rank("AP", 3, None, day=140), rank("X", 1, None)],
    )
    assert actual == [("AP", 2020, 140, 2, 1, 0.5), ("X", 2020, 133, 0, 0, None)]


def test_rank_pivot_completeness(run):
    rankings = [
        rank("AP", 1, 1),
        rank("AP", 1, 1),
        rank("AP", 1, 1, season=1999),
        rank("LRMC", 2, 1),
    ]
    actual = run(
        "rank_pivot_completeness",
        rankings=[*rankings, rank("POM", 3, None), rank("BPI", 4, 1)],
    )
    missing_system_rows = [
        (system, 3, 0, 0)
        for system in ("KPK", "MAS", "MOR", "NET", "POM", "RPI", "SAG", "USA")
    ]
    assert actual == sorted(
        [("AP", 3, 2, 2 / 3), ("LRMC", 3, 1, 1 / 3), *missing_system_rows]
    )


def test_source_schema_check(run):
    files = [
        make_delivery_file("teams", BOM + b'"TeamName",TeamID'),
        make_delivery_file("teams", b"TeamID,TeamName,LeagueID"),
        make_delivery_file("team_coaches", b"", b"season,TeamID,x,x"),
        make_delivery_file("teams", b"TeamID,TeamName", b"1,\xe9"),
        make_delivery_file("spellings", b"x"),
    ]
    assert run("source_schema_check", source_files=files) == [
        (1, "teams.csv", "", 0, True),
        (2, "teams.csv", "", 1, True),
        (3, "team_coaches.csv", "Season,CoachName", 3, False),
        (4, "teams.csv", "TeamID,TeamName", 0, False),
    ]


def test_ranking_files_load(run):
    header = b"TeamID,Season,RankingDayNum,SystemName,OrdinalRank"
    valid_line = b'7,2023,1,"A,P ",'
    files = [
        make_delivery_file(
            "rankings",
            header,
            valid_line,
            valid_line,
            b"7,2023,1,,3",
            b"7,2023,1,AP,1.5",
        )
    ]
    files += [make_delivery_file("rankings", header, valid_line, stage=1)]
    assert (
        run("ranking_files_load", source_files=files)
        == [(1, 2023, 1, "A,P ", 7, None)] * 2
    )


def test_coach_files_load(run):
    file = make_delivery_file(
        "team_coaches",
        b"CoachName,Season,TeamID",
        b"ada_x ,2023,7",
        b",2023,8",
        b",2023,8",
        b"bo_y,,9",
    )
    actual = run("coach_files_load", source_files=[file])
    assert actual == [(1, 2023, 7, "ada_x "), (1, 2023, 8, None), (1, 2023, 8, None)]


def test_bracket_files_load(run):
    file_with_league = make_delivery_file(
        "bracket_entries",
        b"Season,BracketCode,TeamID,LeagueID",
        b"2023,,7,1",
        b"2023,W01,8,",
    )
    file_without_league = make_delivery_file(
        "bracket_entries", b"Season,BracketCode,TeamID", b"2023,W01,9"
    )
    assert run(
        "bracket_files_load", source_files=[file_with_league, file_without_league]
    ) == [(1, 2023, None, 7, 1)]


def test_team_files_load_preserves_league_id_when_present(run):
    file_with_league = make_delivery_file(
        "teams", b"TeamID,TeamName,LeagueID", b"7,A,4", b"8,,", b"9,C,n/a"
    )
    actual = run(
        "team_files_load",
        source_files=[
            file_with_league,
            make_delivery_file("teams", b"TeamName,TeamID", b"D,10"),
        ],
    )
    assert actual == [(1, 7, 4, "A"), (1, 8, None, None), (2, 10, None, "D")]
