"""Tests for team lookups in stored predictions."""

from __future__ import annotations

import pytest

from bracketloom.cli import main
from bracketloom.matchups.games import filter_by_teams
from bracketloom.models.team_chances import (
    MAX_FILTER_IDS,
    lookup_team_chances,
    write_team_chances,
)
from bracketloom.session import create_small_df
from bracketloom.sources.schemas import SourceError
from tests.comparing import collect_sorted_tuples
from tests.plan_checks import get_physical_plan, count_scanned_rows


def make_scored_matchups(spark, n_matchups: int, h_team_id_expr: str):
    matchups_df = spark.range(n_matchups).selectExpr(
        f"{h_team_id_expr} AS h_team_id", "id + 100000 AS a_team_id"
    )
    return matchups_df.selectExpr(
        "*",
        "2022 AS season",
        "concat(h_team_id, '_', a_team_id) AS match_id",
        "true AS played",
        "0.75D AS prediction",
    )


@pytest.fixture
def teams(spark):
    return create_small_df(
        spark, [(100000, " Hills ")], "team_id long, team_name string"
    )


def test_lookup_matches_either_team_and_write_overwrites_table(
    spark, teams, tmp_path, capsys
):
    for n_matchups in (5, 2):
        write_team_chances(
            make_scored_matchups(spark, n_matchups, "7L"),
            teams,
            path := str(tmp_path / "chances"),
        )
    assert collect_sorted_tuples(
        lookup_team_chances(spark, path, [7, 7, 404], teams)
    ) == [
        (7, "7_100000", 2022, 100000, " Hills ", True, 0.75),
        (7, "7_100001", 2022, 100001, None, True, 0.75),
        (100000, "7_100000", 2022, 7, None, True, 0.25),
    ]
    assert lookup_team_chances(spark, path).collect() == []
    assert (
        main(["chances", path, "--ids", "100001"]) == 0
        and "0.25" in capsys.readouterr().out
    )
    with pytest.raises(SourceError, match="No scored matchups"):
        lookup_team_chances(spark, str(tmp_path / "none"), [7])


def test_lookup_skips_pages_for_single_team_and_uses_join_for_many(
    spark, teams, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    write_team_chances(
        make_scored_matchups(spark, 150_000, "if(id % 3 = 0, id div 60, -1)"),
        teams,
        path := str(tmp_path / "chances"),
    )
    single_team_df = lookup_team_chances(spark, path, [1234])
    assert single_team_df.count() == 20 and count_scanned_rows(single_team_df) <= 2000
    assert lookup_team_chances(spark, path, range(MAX_FILTER_IDS + 1)).count() == 20 * (
        MAX_FILTER_IDS + 1
    )
    assert (
        spark.read.parquet(path)
        .where("team_id = -1")
        .select("_metadata.file_name")
        .distinct()
        .count()
        >= 3
    )


def test_filter_on_either_team_is_pushed_down(spark, tmp_path):
    make_scored_matchups(spark, 10, "id").write.parquet(
        path := str(tmp_path / "scored")
    )
    filtered_df = filter_by_teams(spark.read.parquet(path), 3, 100004)
    assert (
        filtered_df.count() == 2
        and "PushedFilters: [Or(In(h_team_id" in get_physical_plan(filtered_df)
    )
