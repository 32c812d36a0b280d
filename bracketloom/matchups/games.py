"""Build labelled games for training and candidate games for prediction."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.basketball import match_id
from bracketloom.operators.joins import skew_safe_join
from bracketloom.operators.pairs import generate_pairs
from bracketloom.operators.reshape import explode_game_sides, replicate_rows
from bracketloom.operators.timeline import Timeline
from bracketloom.settings import PREDICTION_SEASON
from bracketloom.sources.archive import Archive, TableProvider, read_table

MATCHUP_COLUMNS = ["season", "match_id", "h_team_id", "a_team_id"]

# The label of a game that has not been played.
UNPLAYED_LABEL = -1.0


def exclude_self_matchups(games_df: DataFrame) -> DataFrame:
    """Keep only games between two different teams."""
    return games_df.where(F.col("w_team_id") != F.col("l_team_id"))


def label_games(games_df: DataFrame) -> DataFrame:
    """Drop self-matchups, then add the matchup columns and the label ``y`` (1 if team h won, otherwise 0)."""
    return exclude_self_matchups(games_df).withColumns(
        {
            "h_team_id": F.least("w_team_id", "l_team_id"),
            "a_team_id": F.greatest("w_team_id", "l_team_id"),
            "y": (F.col("w_team_id") < F.col("l_team_id")).cast("double"),
            "match_id": match_id("w_team_id", "l_team_id"),
        }
    )


def generate_possible_games(entries_df: DataFrame, season: int) -> DataFrame:
    """Return one row per pair of entrants in each league. ``copies`` exceeds 1 if a team has duplicate entries."""
    pairs_df = generate_pairs(
        entries_df.where(F.col("season") == season), ["league_id", "season"], "team_id"
    )
    return (
        pairs_df.withColumn("match_id", match_id("low", "high"))
        .withColumnsRenamed({"low": "h_team_id", "high": "a_team_id"})
        .select("league_id", *MATCHUP_COLUMNS, "copies")
    )


def list_matchups(tables: TableProvider, season: int) -> DataFrame:
    """Union all labelled tournament games with the possible games of ``season``, labelled ``UNPLAYED_LABEL``."""
    possible_df = replicate_rows(
        generate_possible_games(tables["bracket_entries"], season), "copies"
    )
    played_df = label_games(tables["tourney_games"])
    return played_df.select(*MATCHUP_COLUMNS, "y").unionByName(
        possible_df.select(*MATCHUP_COLUMNS, F.lit(UNPLAYED_LABEL).alias("y"))
    )


def team_id_columns(df: DataFrame) -> list[str]:
    """Return the names of the team id columns, excluding ``opp_team_id``."""
    return [
        name
        for name in df.columns
        if name.endswith("team_id") and name != "opp_team_id"
    ]


def filter_by_teams(df: DataFrame, *team_ids: int) -> DataFrame:
    """Filter matchups, predictions or features to rows with any of ``team_ids`` on either side, latest season first."""
    filtered_df = df.where(
        reduce(
            or_,
            [F.col(name).isin(*team_ids) for name in team_id_columns(df)],
            F.lit(False),
        )
    )
    return (
        filtered_df.orderBy(F.desc("season")) if "season" in df.columns else filtered_df
    )


def index_by_team(games_df: DataFrame, teams_df: DataFrame) -> DataFrame:
    """Return one row per team and game, excluding self-matchups, with both team names and ``recency`` (1 = latest)."""
    # Bitwise NOT reverses the order of integers and, unlike negation, cannot overflow.
    desc_sort_keys = {
        f"inverted_{name}": F.bitwise_not(name)
        for name in ("season", "day_num", "row_id")
    }
    sides_df = explode_game_sides(
        exclude_self_matchups(games_df), keep=["row_id", "day_num"]
    ).withColumns(desc_sort_keys)
    ranked_df = Timeline(sides_df, list(desc_sort_keys)).accumulate(
        sides_df, ["team_id"], {"recency": "1"}
    )
    names_df = teams_df.select("team_id", "team_name")
    joined_df = skew_safe_join(
        skew_safe_join(ranked_df, names_df, ["team_id"]),
        names_df.toDF("opp_team_id", "opp_team_name"),
        ["opp_team_id"],
    )
    return joined_df.select(
        "team_id",
        F.col("recency").cast("int"),
        "team_name",
        "row_id",
        "season",
        match_id("team_id", "opp_team_id").alias("match_id"),
        "opp_team_id",
        "opp_team_name",
        (F.col("win") == 1).alias("won"),
    )


def labelled_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tournament results as training examples, with teams ordered by id and a label for the winner.

    Duplicate rows are kept; self-matchups are dropped.
    """
    return label_games(read_table(spark, data_dir, "tourney_games"))


def candidate_pairs(
    spark: SparkSession, data_dir: str, season: int = PREDICTION_SEASON
) -> DataFrame:
    """Return the games to predict: every pair of entrants in each league's upcoming tournament.

    If a team is entered twice, each of its pairs appears twice.
    """
    return replicate_rows(
        generate_possible_games(read_table(spark, data_dir, "bracket_entries"), season),
        "copies",
    )


def all_matchups(
    spark: SparkSession, data_dir: str, season: int = PREDICTION_SEASON
) -> DataFrame:
    """Return the rows for the matchup files: labelled results, plus the upcoming season's pairs labelled -1."""
    return list_matchups(Archive(spark, data_dir), season)


def team_matchup_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's tournament history, ranked from the latest game, with team and opponent names."""
    tables = Archive(spark, data_dir)
    return index_by_team(tables["tourney_games"], tables["teams"])
