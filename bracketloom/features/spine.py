"""The feature spine: each season's tournament teams, to which every feature set is joined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from bracketloom.functions.basketball import season_trend
from bracketloom.functions.constants import sql_literal
from bracketloom.operators.reshape import explode_game_sides
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider


def extract_team_references(df: DataFrame) -> DataFrame:
    """Return a (season, team_id) row for each team a source row references: two for a game, otherwise one."""
    return (df if "team_id" in df.columns else explode_game_sides(df)).select(
        *TEAM_SEASON_KEYS
    )


def tournament_teams(
    tables: TableProvider, seasons: Seasons, include_entrants: bool = False
) -> DataFrame:
    """Return the distinct team-seasons with a tournament result or, if ``include_entrants``, a bracket entry."""
    teams = extract_team_references(tables["tourney_games"])
    if include_entrants:
        teams = teams.unionByName(extract_team_references(tables["bracket_entries"]))
    return teams.where(seasons.contain()).distinct()


def fill_null_features(
    teams: DataFrame, defaults: Mapping[str, str | float], settings: FeatureSettings
) -> DataFrame:
    """Fill nulls in each feature with its number or column from ``defaults``, unless ``settings.fills`` overrides it."""
    fill_values = {
        name: settings.fills.get(name, fill) for name, fill in defaults.items()
    }
    fill_exprs = {
        f"`{name}`": fill if isinstance(fill, str) else sql_literal(fill)
        for name, fill in fill_values.items()
    }
    coalesce_exprs = [
        f"coalesce({name}, {fill}) AS {name}" for name, fill in fill_exprs.items()
    ]
    return teams.selectExpr(f"* EXCEPT ({', '.join(fill_exprs)})", *coalesce_exprs)


def join_feature_block(
    teams: DataFrame, block: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join a feature block on season and team_id, filling nulls with 0 unless ``settings.fills`` overrides it.

    This can also be used to add custom features to an existing feature set.
    """
    features = [name for name in block.columns if name not in TEAM_SEASON_KEYS]
    return fill_null_features(
        teams.join(block, TEAM_SEASON_KEYS, "left"),
        dict.fromkeys(features, 0.0),
        settings,
    )


def with_season_trend(teams: DataFrame, seasons: Seasons) -> DataFrame:
    """Add ``year_trend``, relative to ``seasons.first``, unless the column already exists."""
    return (
        teams
        if "year_trend" in teams.columns
        else teams.withColumn("year_trend", season_trend(seasons.first))
    )


def team_spine(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the feature spine: one row per tournament team and season, with the season trend."""
    seasons = settings.stats_seasons
    return with_season_trend(
        tournament_teams(Archive(spark, data_dir), seasons, settings.include_entrants),
        seasons,
    )
