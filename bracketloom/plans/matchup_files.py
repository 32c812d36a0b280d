"""Build and save the wide tables that compare the two teams in each matchup.

The files have one row per matchup. The jobs return the same values in long format, with one row per
matchup and feature, so they can be filtered and aggregated without listing hundreds of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketloom.features.feature_sets import FEATURE_SETS
from bracketloom.matchups.comparison import (
    unpivot_comparison,
    compare_teams,
    with_expected_margins,
)
from bracketloom.matchups.games import list_matchups
from bracketloom.matchups.modelling import ModellingTables
from bracketloom.session import run_concurrently
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    PREDICTION_SEASON,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.csv_tables import save_csv
from bracketloom.sources.parquet_tables import save_parquet
from bracketloom.sources.workspace import materialize, resolve_output_folder

# A matchup takes up to 2 kB as text. Tables with more matchups than this are compressed.
MOST_PLAIN_MATCHUPS = 100_000


def save_matchup_file(
    matchups: DataFrame,
    stored_features: DataFrame,
    kind: str,
    output_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the CSV table ``<kind>_data`` and read it back. The statistics table also includes ``exp_score``.

    Part files are gzipped above ``MOST_PLAIN_MATCHUPS``. This check counts ``matchups``, so materialize it first.
    """
    comparison_df = compare_teams(matchups, stored_features, settings)
    if kind == "stats":
        comparison_df = with_expected_margins(comparison_df, "exp_score")
    return save_csv(
        comparison_df,
        f"{output_dir}/{kind}_data",
        compress=matchups.count() > MOST_PLAIN_MATCHUPS,
    )


def _build_matchup_file(
    tables: TableProvider,
    kind: str,
    output_dir: str | None,
    season: int,
    settings: FeatureSettings,
) -> DataFrame:
    matchups, features_df = run_concurrently(
        tables.spark,
        [
            lambda: materialize(list_matchups(tables, season), "matchups"),
            lambda: materialize(
                FEATURE_SETS[kind](tables, settings.reaching(season)),
                f"{kind}-features",
            ),
        ],
    )
    return save_matchup_file(
        matchups,
        features_df,
        kind,
        resolve_output_folder(tables.spark, output_dir),
        settings,
    )


def stats_matchup_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build ``stats_data``, which compares both teams' statistics for played and candidate games.

    Teams with no feature row get nulls; teams with multiple feature rows fan out in the join.
    """
    return unpivot_comparison(
        _build_matchup_file(
            Archive(spark, data_dir), "stats", output_dir, season, settings
        )
    )


def rank_matchup_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build ``rank_data``, which compares both teams' seeds and ranks for played and candidate games.

    Teams with no feature row get nulls; teams with multiple feature rows fan out in the join.
    """
    return unpivot_comparison(
        _build_matchup_file(
            Archive(spark, data_dir), "rank", output_dir, season, settings
        )
    )


def model_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the training dataset ``all_features``, with 197 features and a label per reported tournament game."""
    tables = ModellingTables(Archive(spark, data_dir), settings, store_dir=store_dir)
    return unpivot_comparison(
        save_csv(
            tables.played(), f"{resolve_output_folder(spark, output_dir)}/all_features"
        )
    )


def prediction_input(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    store_dir: str | None = None,
) -> DataFrame:
    """Build the inference dataset ``to_score``, with the 197 training features for every candidate game in a season."""
    tables = ModellingTables(
        Archive(spark, data_dir),
        settings.reaching(season),
        Seasons(season, season),
        store_dir,
    )
    return unpivot_comparison(
        save_parquet(
            tables.possible(season),
            f"{resolve_output_folder(spark, output_dir)}/to_score",
        )
    )
