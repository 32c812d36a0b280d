"""Build and save the team feature sets."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import (
    FEATURE_SETS,
    build_combined_features,
    build_rank_features,
    build_stats_features,
)
from bracketloom.operators.reshape import unpivot_numeric_columns
from bracketloom.session import run_concurrently
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    SHORTLISTED_SYSTEMS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
)
from bracketloom.sources.archive import Archive
from bracketloom.sources.csv_tables import save_csv
from bracketloom.sources.parquet_tables import save_by_season
from bracketloom.sources.workspace import resolve_output_folder

# The seasons since 2010, every shortlisted ranking system, and four major conferences.
RECENT_ERA_SETTINGS = DEFAULT_SETTINGS.choosing(
    2010, 2030, SHORTLISTED_SYSTEMS, ("big_ten", "big_twelve", "acc", "sec")
)


def save_feature_file(
    features_df: DataFrame,
    kind: str,
    output_dir: str | None = None,
    run_date: date | None = None,
) -> DataFrame:
    """Write the CSV table ``raw_feats_<kind>_YYYY_MM_DD`` and read it back. ``run_date`` defaults to today."""
    output_dir = resolve_output_folder(features_df.sparkSession, output_dir)
    return save_csv(
        features_df,
        f"{output_dir}/raw_feats_{kind}_{run_date or date.today():%Y_%m_%d}",
    )


def stats_feature_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    save: bool = True,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the 30 features used by the statistics matchup table and save them to a date-stamped file.

    A team-season repeats once per title, conference code and coaching tenure. With ``save=False`` no file is written.
    """
    features_df = build_stats_features(Archive(spark, data_dir), settings)
    return save_feature_file(features_df, "stats", output_dir) if save else features_df


def rank_feature_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    save: bool = True,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build the seed and rank features used by the rank matchup table and save them to a date-stamped file.

    A team-season repeats once per bracket entry. With ``save=False`` no file is written.
    """
    features_df = build_rank_features(Archive(spark, data_dir), settings)
    return save_feature_file(features_df, "rank", output_dir) if save else features_df


def combined_feature_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build all 49 model features with one row per team-season, including tournament entrants.

    The result is saved as ``combined_features``, partitioned by season.
    """
    features_df = build_combined_features(Archive(spark, data_dir), settings)
    return save_by_season(
        features_df, f"{resolve_output_folder(spark, output_dir)}/combined_features"
    )


def configured_feature_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = RECENT_ERA_SETTINGS,
) -> DataFrame:
    """Write both date-stamped feature files for the configured seasons, ranking systems and major conferences.

    Use ``FeatureSettings.choosing`` to create the settings. The result is in long format, one row per feature value.
    """
    tables, output_dir, run_date = (
        Archive(spark, data_dir),
        resolve_output_folder(spark, output_dir),
        date.today(),
    )

    def build_feature_set(kind: str) -> DataFrame:
        saved_df = save_feature_file(
            FEATURE_SETS[kind](tables, settings), kind, output_dir, run_date
        )
        feature_cols = [
            name for name in saved_df.columns if name not in TEAM_SEASON_KEYS
        ]
        return unpivot_numeric_columns(
            saved_df, feature_cols, "feature", TEAM_SEASON_KEYS
        ).select(F.lit(kind).alias("feature_set"), "*")

    stats_df, ranks_df = run_concurrently(
        spark, [partial(build_feature_set, kind) for kind in FEATURE_SETS]
    )
    return stats_df.unionByName(ranks_df)
