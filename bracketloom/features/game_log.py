"""Regular-season game logs, with one row per team and game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketloom.features.results import unpivot_game_scores
from bracketloom.operators.timeline import Timeline
from bracketloom.sources.archive import read_table


def with_game_sequence(games_df: DataFrame) -> DataFrame:
    """Return one row per team and game, with the game's global chronological sequence number in ``game_seq``."""
    results_df = games_df.select(
        "row_id", "season", "day_num", "w_team_id", "w_score", "l_team_id", "l_score"
    )
    numbered_df = Timeline(results_df, ["season", "day_num", "row_id"]).numbered(
        "game_seq"
    )
    return unpivot_game_scores(numbered_df, "row_id", "game_seq", "day_num").select(
        "row_id",
        "win",
        "game_seq",
        "season",
        "day_num",
        "team_id",
        "opp_team_id",
        "points",
        "opp_points",
    )


def compute_pregame_stats(games_df: DataFrame) -> DataFrame:
    """Return one row per team and game, with the team's season-to-date statistics as of the previous day.

    These are the season's running totals minus the current day's. Both use the same sort order, so the
    rows are shuffled once and no self-join is needed.
    """
    sum_exprs = {
        "games": "1",
        "wins": "win",
        "points": "points",
        "scores": "int(points IS NOT NULL)",
        "opp_points": "opp_points",
        "opp_scores": "int(opp_points IS NOT NULL)",
    }
    team_games_df = unpivot_game_scores(games_df, "row_id", "day_num")
    timeline = Timeline(team_games_df, ["day_num", "row_id", "win"])
    for period, partition_keys in {
        "season": ["team_id", "season"],
        "day": ["team_id", "season", "day_num"],
    }.items():
        team_games_df = timeline.accumulate(
            team_games_df,
            partition_keys,
            {f"{period}_{name}": expr for name, expr in sum_exprs.items()},
        )

    def prior_total_sql(name: str) -> str:
        return f"season_{name} - day_{name}"

    return team_games_df.selectExpr(
        "row_id",
        "win",
        "season",
        "day_num",
        "team_id",
        f"{prior_total_sql('games')} AS games_before",
        f"try_divide({prior_total_sql('wins')}, {prior_total_sql('games')}) AS win_perc_before",
        f"try_divide({prior_total_sql('points')}, {prior_total_sql('scores')}) AS ppg_before",
        f"try_divide({prior_total_sql('opp_points')}, {prior_total_sql('opp_scores')}) AS oppg_before",
    )


def team_game_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regular-season game log: one row per team and game, with a chronological sequence number."""
    return with_game_sequence(read_table(spark, data_dir, "regular_games"))


def pregame_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time team features per regular-season game, using only earlier days to avoid leakage."""
    return compute_pregame_stats(read_table(spark, data_dir, "regular_games"))
