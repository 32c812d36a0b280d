"""The tournament seed feature, derived from bracket entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.spine import fill_null_features, tournament_teams
from bracketloom.functions.basketball import seed_number
from bracketloom.operators.joins import skew_safe_join, pad_missing_keys
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    WORST_SEED,
    FeatureSettings,
)
from bracketloom.sources.archive import Archive

_SEED_FILL_VALUES = {"tourn_seed": WORST_SEED}


def _parse_entry_seeds(entries: DataFrame) -> DataFrame:
    return entries.select(
        *TEAM_SEASON_KEYS, seed_number("bracket_code").alias("tourn_seed")
    )


def best_seeds(
    entries: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the best (lowest) ``tourn_seed`` for each team-season with a bracket entry."""
    seeds = fill_null_features(_parse_entry_seeds(entries), _SEED_FILL_VALUES, settings)
    return seeds.groupBy(*TEAM_SEASON_KEYS).agg(F.min("tourn_seed").alias("tourn_seed"))


def with_best_seeds(
    teams: DataFrame, seeds: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Left join the output of ``best_seeds``, defaulting to the worst seed for unmatched teams."""
    return fill_null_features(
        teams.join(seeds, TEAM_SEASON_KEYS, "left"), _SEED_FILL_VALUES, settings
    )


def join_seeds(
    spine: DataFrame, entries: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return ``tourn_seed`` for the spine's teams: one row per bracket entry, or the best seed if ``one_row_per_team``.

    Teams without an entry and entries with an unparseable code default to the worst seed.
    """
    if settings.one_row_per_team:
        return with_best_seeds(spine, best_seeds(entries, settings), settings)
    seeds = skew_safe_join(
        pad_missing_keys(_parse_entry_seeds(entries), spine),
        spine,
        TEAM_SEASON_KEYS,
        "left_semi",
    )
    return fill_null_features(seeds, _SEED_FILL_VALUES, settings)


def seed_feature(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each tournament team's seed, defaulting to 16 when unknown."""
    tables = Archive(spark, data_dir)
    spine = tournament_teams(tables, settings.rank_seasons, settings.include_entrants)
    return join_seeds(spine, tables["bracket_entries"], settings)
