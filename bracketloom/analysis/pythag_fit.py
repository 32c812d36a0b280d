"""Fit the Pythagorean exponent to each season.

Uses a two-pass, coarse-to-fine grid search. The first pass evaluates the MSE on a coarse grid. Its
curvature is bounded, which gives a lower bound on the MSE between adjacent coarse points, so the second
pass searches only the intervals that could contain the minimum. The MSE need not be convex or unimodal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketloom.features.ratings import valid_team_games
from bracketloom.operators.joins import skew_safe_join, repartition_evenly
from bracketloom.settings import PYTHAG_EXPONENT, TEAM_SEASON_KEYS
from bracketloom.sources.archive import read_table
from bracketloom.sources.workspace import materialize

# Exponents are expressed in hundredths, so the grid runs from 1 to 30.
LOWEST, HIGHEST, COARSE_STEP = 100, 3000, 50
DEFAULT_EXPONENT_HUNDREDTHS = int(PYTHAG_EXPONENT * 100)

# The second derivative of (sigmoid(z) - s)^2 is at most 2/16 + 2/(6 * sqrt(3)) for any win rate s.
CURVATURE_BOUND = 0.32


def _aggregate_team_records(games: DataFrame) -> DataFrame:
    """Compute the win rate and the log ratio of points scored to points allowed for each team-season."""
    return (
        valid_team_games(games)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.sum("points").alias("points"),
            F.sum("opp_points").alias("allowed"),
            F.avg("win").alias("win_share"),
        )
        .where((F.col("points") > 0) & (F.col("allowed") > 0))
        .select(
            "season",
            "win_share",
            F.log(F.col("points") / F.col("allowed")).alias("log_ratio"),
        )
    )


def _compute_mse_by_exponent(
    team_records: DataFrame, exponent_grid: Column
) -> DataFrame:
    """Compute the expected win rate's MSE per season and exponent. ``exponent_grid`` is an array in hundredths."""
    expected_win_rate = 1 / (1 + F.exp(-F.col("hundredths") / 100 * F.col("log_ratio")))
    return (
        team_records.withColumn("hundredths", F.explode(exponent_grid))
        .groupBy("season", "hundredths")
        .agg(
            F.count("*").alias("n_teams"),
            F.avg(F.pow(expected_win_rate - F.col("win_share"), 2)).alias("mse"),
            F.avg(CURVATURE_BOUND * F.pow("log_ratio", 2)).alias("curvature"),
        )
    )


def _select_candidate_exponents(team_records: DataFrame) -> DataFrame:
    """Return each season's candidate exponents: the default plus all grid points not pruned by the coarse pass."""
    season_window = Window.partitionBy("season")
    interval_start = F.col("hundredths")
    error_bound = F.col("curvature") * (COARSE_STEP / 100) ** 2 / 8
    mse_lower_bound = (
        F.least("mse", F.lead("mse").over(season_window.orderBy("hundredths")))
        - error_bound
    )
    fine_grid = F.sequence(
        interval_start, F.least(interval_start + COARSE_STEP, F.lit(HIGHEST))
    )
    return (
        _compute_mse_by_exponent(
            team_records, F.sequence(F.lit(LOWEST), F.lit(HIGHEST), F.lit(COARSE_STEP))
        )
        .withColumn("promising", mse_lower_bound <= F.min("mse").over(season_window))
        .where("promising")
        .groupBy("season")
        .agg(
            F.array_union(
                F.flatten(F.collect_list(fine_grid)),
                F.lit([DEFAULT_EXPONENT_HUNDREDTHS]),
            ).alias("candidates")
        )
    )


def fit_exponents(games: DataFrame) -> DataFrame:
    """Return each season's best exponent on the grid, its MSE and the MSE of the default exponent."""
    team_records = materialize(
        repartition_evenly(_aggregate_team_records(games)), "team-records"
    )
    candidates = skew_safe_join(
        team_records,
        materialize(_select_candidate_exponents(team_records), "exponents"),
        ["season"],
        "inner",
    )
    return (
        _compute_mse_by_exponent(candidates, F.col("candidates"))
        .groupBy("season", "n_teams")
        .agg(
            F.max(
                F.when(F.col("hundredths") == DEFAULT_EXPONENT_HUNDREDTHS, F.col("mse"))
            ).alias("default_mse"),
            (F.min(F.struct("mse", "hundredths"))["hundredths"] / 100).alias(
                "exponent"
            ),
            F.min("mse").alias("fitted_mse"),
        )
    )


def pythag_exponent_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Pythagorean exponent to each regular season and compare its MSE with that of the default (11.5)."""
    return fit_exponents(read_table(spark, data_dir, "regular_games"))
