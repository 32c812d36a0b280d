"""Feature sets, built by joining the other modules' feature blocks to the spine of tournament teams."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.box_scores import RATES, box_score_rates
from bracketloom.features.coaches import (
    COACH_FEATURES,
    CoachSpells,
    get_first_spell_features,
)
from bracketloom.features.conferences import (
    CONFERENCE_FEATURES,
    with_conference_features,
)
from bracketloom.features.ranks import (
    TREND_FEATURES,
    materialize_rank_summary,
    system_columns,
    with_rank_features,
    with_unranked_fill,
)
from bracketloom.features.results import (
    RESULT_FEATURES,
    compute_recent_form,
    unpivot_game_outcomes,
    with_result_features,
)
from bracketloom.features.seeds import join_seeds
from bracketloom.features.spine import (
    fill_null_features,
    tournament_teams,
    join_feature_block,
    with_season_trend,
)
from bracketloom.operators.joins import skew_safe_join, pad_missing_keys
from bracketloom.session import run_concurrently
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.workspace import materialize

STATS_FEATURES = [*CONFERENCE_FEATURES, *RATES, *RESULT_FEATURES, *COACH_FEATURES]


def rank_feature_names(settings: FeatureSettings = DEFAULT_SETTINGS) -> list[str]:
    """Return the rank feature names in the column order of the output file."""
    return ["tourn_seed", *system_columns(settings), "avg_rank_c", *TREND_FEATURES]


def compared_features(features_df: DataFrame) -> list[str]:
    """Return the feature columns that can differ between two teams in the same season."""
    return [
        name
        for name in features_df.columns
        if name not in (*TEAM_SEASON_KEYS, "year_trend")
    ]


def _add_stats_features(
    spine_df: DataFrame, tables: TableProvider, settings: FeatureSettings
) -> DataFrame:
    teams_df = join_feature_block(
        spine_df, box_score_rates(tables["box_scores"]), settings
    )
    teams_df = with_result_features(teams_df, tables, settings)
    teams_df = with_conference_features(teams_df, tables["conf_games"], settings)
    spell_features_df = CoachSpells(tables["team_coaches"]).features(
        tables["tourney_games"]
    )
    if settings.one_row_per_team:
        return join_feature_block(
            teams_df, get_first_spell_features(spell_features_df), settings
        )
    teams_df = skew_safe_join(
        pad_missing_keys(spell_features_df, spine_df),
        teams_df,
        TEAM_SEASON_KEYS,
        "inner",
    )
    return fill_null_features(teams_df, dict.fromkeys(COACH_FEATURES, 0.0), settings)


def _add_seed_and_rank_features(
    spine_df: DataFrame, tables: TableProvider, settings: FeatureSettings
) -> DataFrame:
    return with_rank_features(
        join_seeds(spine_df, tables["bracket_entries"], settings),
        tables["rankings"],
        settings,
    )


def _finalize_features(
    teams_df: DataFrame, feature_names: list[str], seasons: Seasons
) -> DataFrame:
    return with_season_trend(
        teams_df.selectExpr(
            *TEAM_SEASON_KEYS, *[f"`{name}`" for name in feature_names]
        ),
        seasons,
    )


def build_stats_features(
    tables: TableProvider, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the thirty statistics features and the season trend for every tournament team.

    By default a team-season has one row per combination of its titles, conference codes and coaching
    spells. No value is null or NaN; a rate with a zero denominator can be infinite.
    """
    spine_df = tournament_teams(
        tables, settings.stats_seasons, settings.include_entrants
    )
    return _finalize_features(
        _add_stats_features(spine_df, tables, settings),
        STATS_FEATURES,
        settings.stats_seasons,
    )


def build_rank_features(
    tables: TableProvider, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build seed, rank and season trend features for tournament teams, by default one row per bracket entry."""
    spine_df = tournament_teams(
        tables, settings.rank_seasons, settings.include_entrants
    )
    return _finalize_features(
        _add_seed_and_rank_features(spine_df, tables, settings),
        rank_feature_names(settings),
        settings.rank_seasons,
    )


FEATURE_SETS = {"stats": build_stats_features, "rank": build_rank_features}


def build_combined_features(
    tables: TableProvider,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    season_filter: Seasons | None = None,
) -> DataFrame:
    """Build one row of all features per tournament team or entrant, for the seasons both feature sets cover.

    The two sets are built concurrently and materialized, so the result is cheap to reuse.
    ``season_filter`` excludes other seasons and skips their computation without changing any value.
    """
    settings = replace(settings, one_row_per_team=True)
    spine_df = tournament_teams(
        tables, settings.combined_seasons(season_filter), include_entrants=True
    )
    stats_df, ranks_df = run_concurrently(
        tables.spark,
        [
            lambda: materialize(
                _add_stats_features(spine_df, tables, settings), "stats-features"
            ),
            lambda: materialize(
                _add_seed_and_rank_features(spine_df, tables, settings), "rank-features"
            ),
        ],
    )
    feature_names = [*STATS_FEATURES, *rank_feature_names(settings)]
    return _finalize_features(
        stats_df.join(ranks_df, TEAM_SEASON_KEYS),
        feature_names,
        settings.combined_seasons(),
    )


def corrected_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute corrected recent form, final rank and longest rank trend for comparison with the defaults.

    Recent form is divided by games played, and missing ranks are filled with the season's worst rank.
    The trend uses the oldest rank, ``avg_rank_l91``, which is retained even if the final rank is missing.
    """
    settings = replace(
        settings, form_by_games_played=True, unranked_fill_by_season=True
    )
    tables = Archive(spark, data_dir)
    ranks_df = materialize_rank_summary(tables["rankings"], settings)
    teams_df = (
        tournament_teams(tables, settings.rank_seasons, settings.include_entrants)
        .join(
            compute_recent_form(
                unpivot_game_outcomes(tables["regular_games"]), settings
            ),
            TEAM_SEASON_KEYS,
            "left",
        )
        .join(ranks_df, TEAM_SEASON_KEYS, "left")
    )
    fill_values = {
        "win_perc_l10": 0.0,
        "avg_rank_c": "unranked",
        "avg_rank_l91": "unranked",
    }
    filled_df = fill_null_features(
        with_unranked_fill(teams_df, ranks_df, settings), fill_values, settings
    )
    return filled_df.select(
        *TEAM_SEASON_KEYS,
        *fill_values,
        F.try_divide("avg_rank_l91", "avg_rank_c").alias("rank_l91_delta"),
    )
