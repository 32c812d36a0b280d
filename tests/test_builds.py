"""Tests for build output files and the CLI commands that produce them."""

from __future__ import annotations

import gzip
import math
import re
from pathlib import Path

import pytest

from bracketloom.cli import main
from bracketloom.features.feature_sets import STATS_FEATURES
from bracketloom.jobs import JOBS
from bracketloom.matchups.comparison import unpivot_comparison
from bracketloom.matchups.modelling import model_features, load_modelling_table
from bracketloom.plans import full_build
from bracketloom.plans.feature_files import configured_feature_build, rank_feature_set
from bracketloom.plans.full_build import full_build_run
from bracketloom.plans.matchup_files import model_input, prediction_input
from bracketloom.session import get_shuffle_partitions
from bracketloom.settings import DEFAULT_SETTINGS, Seasons
from bracketloom.sources.schemas import BOX_SCORE_STATS
from tests.archives import make_game, rank, write_archive
from tests.comparing import (
    assert_matches_sql_definition,
    assert_same_rows,
    collect_as_dict,
    collect_sorted_tuples,
)
from tests.plan_checks import get_physical_plan

# Synthetic source files for a single league in the raw delivery format, without row IDs or league IDs.
RESULT_HEADER = "Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"
BOX_HEADER = ",".join(
    f"{side}{stat.upper()}" for side in "WL" for stat in BOX_SCORE_STATS
)
SINGLE_LEAGUE_CSVS = {
    "tourney_games": f"{RESULT_HEADER}\n2021,134,2,70,1,60,N,0\n",
    "regular_games": f"{RESULT_HEADER}\n2021,5,1,80,2,60,H,0\n",
    "box_scores": f"{RESULT_HEADER},{BOX_HEADER}\n2021,5,1,80,2,60,H,0{',4' * 26}\n",
    "conf_games": "Season,ConfAbbrev,DayNum,WTeamID,LTeamID\n2021,acc,130,2,1\n2021,acc,130,1,2\n",
    "team_coaches": "Season,TeamID,CoachName\n2021,1,ada_x\n",
    "bracket_entries": "Season,Seed,TeamID\n2021,W01,1\n2021,W16a,2\n2021,X01,3\n",
    "rankings": "Season,RankingDayNum,SystemName,TeamID,OrdinalRank\n2021,133,POM,1,3\n",
}


def read_csv_header(table_dir: Path) -> list[str]:
    (header,) = {file.read_text().splitlines()[0] for file in table_dir.glob("*.csv")}
    return header.split(",")


@pytest.fixture
def league_dir(tmp_path):
    (tmp_path / "stage_1").mkdir()
    for name, text in SINGLE_LEAGUE_CSVS.items():
        (tmp_path / f"stage_1/{name}.csv").write_text(text)
    return tmp_path


def test_rerun_completes_interrupted_build(spark, awkward_dir, tmp_path, monkeypatch):
    save_matchup_file = full_build.save_matchup_file

    def fail_after_partial_write(matchups, *args):
        save_matchup_file(matchups.where("season = 2020"), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(full_build, "save_matchup_file", fail_after_partial_write)
        full_build_run(spark, awkward_dir, str(tmp_path))
    assert_matches_sql_definition(
        full_build_run(spark, awkward_dir, str(tmp_path)), "full_build_run", awkward_dir
    )

    outputs = sorted(re.sub(r"\d", "9", path.name) for path in tmp_path.iterdir())
    assert outputs == [
        "rank_data",
        "raw_feats_rank_9999_99_99",
        "raw_feats_stats_9999_99_99",
        "stats_data",
    ]
    assert read_csv_header(tmp_path / "stats_data") == [
        *["season", "match_id", "h_team_id", "a_team_id", "y"],
        *[f"h{name}" for name in STATS_FEATURES],
        *[f"a{name}" for name in STATS_FEATURES],
        *[
            column
            for name in STATS_FEATURES
            for column in (f"{name}_diff", f"{name}_ratio")
        ],
        "exp_score",
    ]


def test_exported_sources_and_large_matchup_tables_are_compressed(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("bracketloom.plans.matchup_files.MOST_PLAIN_MATCHUPS", 1)
    monkeypatch.setattr(
        full_build, "new_folder", lambda _, label: str(tmp_path / label)
    )
    assert_matches_sql_definition(
        full_build_run(spark, awkward_dir, str(tmp_path)), "full_build_run", awkward_dir
    )
    table_dirs = [
        *tmp_path.glob("delivery/stage_2/*.csv"),
        tmp_path / "stats_data",
        tmp_path / "rank_data",
    ]
    assert len(table_dirs) == 9
    for table_dir in table_dirs:
        (header,) = {
            gzip.decompress(part_file.read_bytes()).splitlines()[0]
            for part_file in table_dir.glob("part-*")
        }
        assert b"season" in header.split(b",")


def test_build_scans_each_source_once(spark, league_dir, written, configure):
    configure({"spark.sql.maxMetadataStringLength": 2000})
    full_build.build_stage(
        spark, str(league_dir), stage=1, season=2021, single_league=True
    )
    scanned_sources = [
        name
        for df in written
        for name in re.findall(r"FileScan csv.*stage_1/(\w+)", get_physical_plan(df))
    ]
    assert sorted(scanned_sources) == sorted(SINGLE_LEAGUE_CSVS)


def test_save_false_skips_write(spark, awkward_dir, tmp_path):
    assert_matches_sql_definition(
        rank_feature_set(spark, awkward_dir, str(tmp_path), save=False),
        "rank_feature_set",
        awkward_dir,
    )
    assert not list(tmp_path.iterdir())


def test_training_and_scoring_tables_are_saved_with_same_features(
    spark, awkward_dir, tmp_path
):
    result_df = model_input(spark, awkward_dir, str(tmp_path))
    prediction_input(spark, awkward_dir, str(tmp_path))
    train_df = load_modelling_table(
        spark, awkward_dir, saved_table=str(tmp_path / "all_features")
    )
    assert read_csv_header(tmp_path / "all_features") == train_df.columns
    assert len(model_features(train_df)) == 197
    assert len(train_df.inputFiles()) == get_shuffle_partitions(spark)
    assert model_features(
        spark.read.parquet(str(tmp_path / "to_score"))
    ) == model_features(train_df)
    assert_same_rows(unpivot_comparison(train_df), result_df)


def test_build_command_processes_single_league_files(spark, league_dir, capsys):
    options = [
        "--stage",
        "1",
        "--season",
        "2021",
        "--single-league",
        "--form-by-games-played",
    ]
    assert main(["build", str(league_dir), *options]) == 0
    assert re.search(
        r"stats_data *\|2021 *\|4 *\|3 *\|2 *\|126", capsys.readouterr().out
    )
    labelled_df = spark.read.csv(
        str(league_dir / "training/stats_data"), header=True, inferSchema=True
    ).where("y >= 0")
    assert collect_sorted_tuples(
        labelled_df, "y", "conf_champ_diff", "hwin_perc_l10", "exp_score"
    ) == [(0, -1, 1, pytest.approx(20))]


def test_build_command_fails_before_writing_if_column_is_missing(
    spark, league_dir, capsys
):
    assert main(["build", str(league_dir), "--stage", "1"]) == 2
    assert "lacks the columns row_id, league_id" in capsys.readouterr().err
    assert not (league_dir / "training").exists()


def test_run_command_runs_job_on_imported_files(spark, league_dir):
    archive_dir = str(league_dir / "archive")
    output_dir = str(league_dir / "result")
    assert (
        main(
            ["import", str(league_dir), archive_dir, "--stage", "1", "--single-league"]
        )
        == 0
    )
    assert (
        main(
            [
                "run",
                "candidate_pairs",
                archive_dir,
                "--season",
                "2021",
                "--team",
                "3",
                "--save-to",
                output_dir,
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(spark.read.parquet(output_dir), "match_id") == [
        ("2021_1_3",),
        ("2021_2_3",),
    ]


def test_run_command_rejects_unsupported_job_option(spark, empty_dir, capsys):
    assert main(["run", "season_totals", empty_dir, "--season", "2020"]) == 2
    assert "season_totals takes no season" in capsys.readouterr().err


def test_configured_seasons_systems_and_conferences_apply_to_all_features(
    spark, tmp_path
):
    out_of_range_ranking = rank("AP", 3, 99, season=2009)
    archive_dir = write_archive(
        tmp_path / "in",
        tourney_games=[
            make_game(1, 2),
            make_game(1, 2, season=2009),
            make_game(1, 2, season=2023),
        ],
        regular_games=[make_game(8, 9, score=(90, 50), season=1999)],
        conf_games=[
            make_game(1, 8, conf_abbrev="sec"),
            make_game(2, 9, conf_abbrev="big_east"),
        ],
        team_coaches=[
            {"team_id": 1, "coach_name": "ada_x", "season": season}
            for season in (2005, 2020)
        ],
        rankings=[
            rank("BPI", 1, 2),
            rank("AP", 1, 6),
            rank("ap", 1, 50),
            rank("AP", 3, 9),
            out_of_range_ranking,
        ],
    )
    features_df = configured_feature_build(spark, archive_dir, str(tmp_path))
    assert collect_sorted_tuples(
        features_df.groupBy("feature_set", "season").count()
    ) == [("rank", 2020, 44), ("stats", 2020, 62)]
    team_1, team_2 = (
        collect_as_dict(
            features_df.where(f"team_id = {team_id}").drop("feature_set").distinct(),
            "feature",
            "value",
        )
        for team_id in "12"
    )
    assert [
        team_1[name]
        for name in ("major_conf", "bpi", "ap", "lrmc", "coach_tot_yrs", "oppg")
    ] == [1, 2, 6, 4, 2, 70]
    assert (team_2["major_conf"], team_2["bpi"], team_2["year_trend"]) == (
        0,
        9,
        pytest.approx(math.log(10.001)),
    )
    assert [
        len(read_csv_header(path)) for path in sorted(tmp_path.glob("raw_feats_*"))
    ] == [24, 33]


def test_omitted_options_use_feature_set_defaults(spark, awkward_dir, tmp_path):
    assert DEFAULT_SETTINGS.choosing() == DEFAULT_SETTINGS
    assert DEFAULT_SETTINGS.choosing(first_season=1990).stats_seasons == Seasons(
        2003, 2022
    )
    options = [
        "--last-season",
        "2016",
        "--systems",
        "BPI",
        "MOR ",
        "--output-dir",
        str(tmp_path),
    ]
    assert main(["features", awkward_dir, *options]) == 0
    ranks_df, stats_df = (
        spark.read.csv(str(path), header=True)
        for path in sorted(tmp_path.glob("raw_feats_*"))
    )
    assert ranks_df.columns[3:6] == ["bpi", "mor ", "avg_rank_c"]
    assert set(collect_sorted_tuples(ranks_df, "season")) == {
        ("2003",),
        ("2016",),
    } and min(collect_sorted_tuples(stats_df, "season")) == ("1985",)
    assert main(["features", awkward_dir, "--systems", "MOR", "mor"]) == 2


def test_teams_command_looks_up_ids_from_list_or_file(spark, tmp_path, capsys):
    archive_dir = write_archive(
        tmp_path,
        teams=[
            {"team_id": team_id, "team_name": f"Club{team_id}"} for team_id in (1, 2, 3)
        ],
    )
    (tmp_path / "games.csv").write_text("h_team_id,a_team_id\n1,3\n3,4\n")
    for options in (
        ["--ids", "3", "1", "3", "4"],
        ["--ids-from", str(tmp_path / "games.csv")],
    ):
        assert main(["teams", archive_dir, *options]) == 0
        assert re.findall(r"Club\d", capsys.readouterr().out) == ["Club1", "Club3"]


def test_catalog_command_prints_file_summary(spark, league_dir, capsys):
    assert main(["catalog", str(league_dir / "stage_1")]) == 0
    assert re.search(r"bracket_entries.csv *\|ok *\|3 *\|3", capsys.readouterr().out)


def test_list_command_and_readme_describe_every_job(capsys):
    assert main(["list"]) == 0
    job_descriptions = dict(
        re.findall(r"^  (\w+) +(\S.*\.)$", capsys.readouterr().out, re.MULTILINE)
    )
    assert job_descriptions.keys() == JOBS.keys()
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert (
        dict(re.findall(r"^- `(\w+)`: (.*)$", readme, re.MULTILINE)) == job_descriptions
    )
