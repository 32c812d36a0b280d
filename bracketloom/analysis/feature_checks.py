"""Data quality checks for the feature sets: distributions, missing data and duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.analysis.source_checks import team_references_by_source
from bracketloom.features.conferences import find_champions, find_memberships
from bracketloom.features.ranks import is_final_rank
from bracketloom.features.results import materialize_results_summary, with_scoring
from bracketloom.features.spine import tournament_teams
from bracketloom.operators.profile import profile_columns
from bracketloom.plans.feature_files import stats_feature_set
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive

PYTHAG_OUTLIER_THRESHOLD = 0.97


def _count_references_by_source(
    sources: Mapping[str, DataFrame], seasons: Seasons
) -> DataFrame:
    """Count references to each team-season, with one column per source. Uses a single shuffle and no joins."""
    counts = [F.count_if(F.col("source_table") == name).alias(name) for name in sources]
    return (
        team_references_by_source(sources)
        .where(seasons.contain())
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*counts)
    )


def feature_file_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the stats feature file, read it back and profile every column."""
    return profile_columns(
        stats_feature_set(spark, data_dir, output_dir, settings=settings)
    )


def pythag_outliers(
    spark: SparkSession,
    data_dir: str,
    above: float = PYTHAG_OUTLIER_THRESHOLD,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return tournament teams whose Pythagorean expectation exceeds ``above``, with their names and season totals."""
    tables = Archive(spark, data_dir)
    teams = tournament_teams(tables, settings.stats_seasons, settings.include_entrants)
    return (
        with_scoring(teams, materialize_results_summary(tables, settings), settings)
        .where(F.col("pythag_wins") > above)
        .join(tables["teams"], "team_id", "left")
        .select(
            *TEAM_SEASON_KEYS,
            "team_name",
            "pythag_wins",
            "games",
            "points",
            "opp_points",
        )
    )


def teams_per_season(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count teams per season in the tournament results and bracket entries, and those found in only one of them."""
    tables = Archive(spark, data_dir)
    sources = {"games": tables["tourney_games"], "entries": tables["bracket_entries"]}
    has_result = F.col("games") > 0
    has_entry = F.col("entries") > 0
    return (
        _count_references_by_source(sources, settings.stats_seasons)
        .groupBy("season")
        .agg(
            F.count_if(has_result).alias("n_teams"),
            F.count_if(has_entry).alias("n_entrants"),
            F.count_if(has_result & ~has_entry).alias("n_without_entry"),
            F.count_if(has_entry & ~has_result).alias("n_without_result"),
        )
    )


def feature_fill_audit(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the tournament teams missing from each source per season, to show where features are imputed."""
    tables = Archive(spark, data_dir)
    sources = {
        "conference": tables["conf_games"],
        "box_scores": tables["box_scores"],
        "results": tables["regular_games"],
        "coach": tables["team_coaches"],
        "entry": tables["bracket_entries"],
        "final_rank": tables["rankings"].where(
            is_final_rank(settings) & F.col("system_name").isin(*settings.systems)
        ),
    }
    return (
        _count_references_by_source(
            {"games": tables["tourney_games"], **sources}, settings.stats_seasons
        )
        .where(F.col("games") > 0)
        .groupBy("season")
        .agg(
            F.count("*").alias("n_teams"),
            *[F.count_if(F.col(name) == 0).alias(f"no_{name}") for name in sources],
        )
    )


def multiplied_feature_keys(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find feature keys duplicated by join fan-out on titles, conferences, coaching spells or bracket entries."""
    tables = Archive(spark, data_dir)
    sources = {
        "games": tables["tourney_games"],
        "n_titles": find_champions(tables["conf_games"]),
        "n_conferences": find_memberships(tables["conf_games"]),
        "n_spells": tables["team_coaches"],
        "n_entries": tables["bracket_entries"],
    }

    def fanout_factor(count_col: str) -> Column:
        return F.greatest(count_col, F.lit(1))

    row_counts = {
        "stats_rows": fanout_factor("n_titles")
        * fanout_factor("n_conferences")
        * fanout_factor("n_spells"),
        "rank_rows": F.when(
            settings.rank_seasons.contain(), fanout_factor("n_entries")
        ).otherwise(0),
    }
    return (
        _count_references_by_source(sources, settings.stats_seasons)
        .withColumns(row_counts)
        .where((F.col("games") > 0) & (F.greatest(*row_counts) > 1))
        .drop("games")
    )
