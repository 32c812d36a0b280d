"""Main pipeline: build both feature files and both matchup files from a stage directory of CSV sources."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import FEATURE_SETS, compared_features
from bracketloom.matchups.games import UNPLAYED_LABEL, list_matchups
from bracketloom.plans.feature_files import save_feature_file
from bracketloom.plans.matchup_files import save_matchup_file
from bracketloom.session import run_concurrently
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    FINAL_STAGE,
    PREDICTION_SEASON,
    FeatureSettings,
)
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SEASON_TABLES
from bracketloom.sources.stage import StageFolder
from bracketloom.sources.workspace import materialize, new_folder, resolve_output_folder


def _count_rows_by_season(
    output_df: DataFrame, output_name: str, always_filled: str | None = None
) -> DataFrame:
    """Count an output's rows by season. In a matchup file, a null ``always_filled`` feature marks an unmatched team."""
    is_candidate = is_unmatched = F.lit(False)
    if always_filled:
        is_candidate = F.col("y") == UNPLAYED_LABEL
        is_unmatched = F.isnull(f"h{always_filled}") | F.isnull(f"a{always_filled}")
    return output_df.groupBy(F.lit(output_name).alias("output_name"), "season").agg(
        F.count("*").alias("n_rows"),
        F.count_if(is_candidate).alias("n_candidates"),
        F.count_if(is_unmatched).alias("n_unmatched"),
        F.lit(len(output_df.columns)).alias("n_columns"),
    )


def build_all(
    sources: StageFolder,
    output_dir: str,
    season: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write the four outputs and return their row counts per season, computed from the written files.

    All sources are validated before anything is written, then parsed once into Parquet in the shared
    directory. Each output is fully overwritten, so an interrupted build is safe to rerun.

    Raises:
        SourceError: If a source or a required column is missing.
    """
    tables = sources.to_archive(new_folder(sources.spark, "parsed"), SEASON_TABLES)
    matchups_df = materialize(list_matchups(tables, season), "matchups")
    run_date = date.today()

    def build_outputs(kind: str) -> DataFrame:
        features_df = save_feature_file(
            FEATURE_SETS[kind](tables, settings.reaching(season)),
            kind,
            output_dir,
            run_date,
        )
        comparison_df = save_matchup_file(
            matchups_df, features_df, kind, output_dir, settings
        )
        return _count_rows_by_season(features_df, f"raw_feats_{kind}").unionByName(
            _count_rows_by_season(
                comparison_df,
                f"{kind}_data",
                always_filled=compared_features(features_df)[0],
            )
        )

    stats_counts_df, rank_counts_df = run_concurrently(
        sources.spark, [partial(build_outputs, kind) for kind in FEATURE_SETS]
    )
    return stats_counts_df.unionByName(rank_counts_df)


def build_stage(
    spark: SparkSession,
    data_dir: str,
    stage: int,
    season: int,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    **layout,
) -> DataFrame:
    """Run ``build_all`` on ``<data_dir>/stage_<n>``, writing to ``<data_dir>/training`` by default.

    Extra keyword arguments in ``layout`` are passed to ``StageFolder``.
    """
    sources = StageFolder(spark, data_dir, stage, **layout)
    return build_all(sources, output_dir or f"{data_dir}/training", season, settings)


def full_build_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stage: int = FINAL_STAGE,
    season: int = PREDICTION_SEASON,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the CSV pipeline end to end on an archive and return per-season row counts for its four outputs.

    The archive is first exported to a stage directory, so the run uses the same code path as a real delivery.
    """
    delivery_dir = new_folder(spark, "delivery")
    StageFolder(spark, delivery_dir, stage).export(
        Archive(spark, data_dir), SEASON_TABLES
    )
    # Archive strings may contain newlines. Exported files have bounded row counts, so they need not be splittable.
    return build_stage(
        spark,
        delivery_dir,
        stage,
        season,
        resolve_output_folder(spark, output_dir),
        settings,
        multi_line=True,
    )
