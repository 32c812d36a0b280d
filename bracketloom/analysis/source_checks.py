"""Reconciliation and referential integrity checks across the source tables."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.spine import extract_team_references
from bracketloom.settings import GAME_KEYS, TEAM_SEASON_KEYS
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SEASON_TABLES


def team_references_by_source(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Union the team references from all sources into rows of ``season``, ``team_id`` and ``source_table``."""
    reference_dfs = [
        extract_team_references(df).withColumn("source_table", F.lit(name))
        for name, df in sources.items()
    ]
    return reduce(DataFrame.unionByName, reference_dfs)


def reconcile_scores(results: DataFrame, box_scores: DataFrame) -> DataFrame:
    """Return games missing from either table or whose latest versions differ in score, for seasons with box scores.

    The tables are unioned and aggregated once by game, so partial aggregation collapses duplicates before the shuffle.
    """
    score_cols = ["w_score", "l_score"]
    versions = results.select(
        *GAME_KEYS, *score_cols, F.col("row_id").alias("result_row")
    ).unionByName(
        box_scores.select(*GAME_KEYS, *score_cols, F.col("row_id").alias("box_row")),
        allowMissingColumns=True,
    )
    games = versions.groupBy(*GAME_KEYS).agg(
        F.count("result_row").alias("n_results"),
        F.count("box_row").alias("n_box_scores"),
        *[
            F.max_by(score_col, "result_row").alias(score_col)
            for score_col in score_cols
        ],
        *[
            F.max_by(score_col, "box_row").alias(f"box_{score_col}")
            for score_col in score_cols
        ],
    )
    scores_match = F.equal_null("w_score", "box_w_score") & F.equal_null(
        "l_score", "box_l_score"
    )
    mismatch_type = (
        F.when(F.col("n_box_scores") == 0, "no_box_score")
        .when(F.col("n_results") == 0, "no_result")
        .when(~scores_match, "scores_differ")
    )
    box_score_seasons = box_scores.agg(F.collect_set("season")).scalar()
    return games.where(
        F.array_contains(box_score_seasons, F.col("season")) & mismatch_type.isNotNull()
    ).select(
        *GAME_KEYS,
        mismatch_type.alias("problem"),
        *score_cols,
        "box_w_score",
        "box_l_score",
    )


def box_score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile regular-season results with box scores, returning mismatched and missing games.

    Discrepancies matter because ppg is derived from one table and oppg from the other.
    """
    tables = Archive(spark, data_dir)
    return reconcile_scores(tables["regular_games"], tables["box_scores"])


def team_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count references, per source, to teams that are missing from the teams table or outside their active seasons."""
    tables = Archive(spark, data_dir)
    reference_counts = (
        team_references_by_source({name: tables[name] for name in SEASON_TABLES})
        .groupBy("source_table", *TEAM_SEASON_KEYS)
        .agg(F.count("*").alias("n_mentions"))
    )
    teams = tables["teams"].select(
        "team_id", "first_season", "last_season", F.lit(True).alias("registered")
    )
    season_out_of_range = (F.col("season") < F.col("first_season")) | (
        F.col("season") > F.col("last_season")
    )
    violation_type = F.when(F.col("registered").isNull(), "unknown_team").when(
        season_out_of_range, "outside_seasons"
    )
    return (
        reference_counts.join(teams, "team_id", "left")
        .where(violation_type.isNotNull())
        .select(
            "source_table",
            *TEAM_SEASON_KEYS,
            violation_type.alias("problem"),
            "n_mentions",
        )
    )
