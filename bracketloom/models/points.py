"""Log-log linear regression of the points a team scores in a tournament game."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.box_scores import box_score_rates
from bracketloom.features.results import unpivot_game_scores, summarize_results
from bracketloom.matchups.games import exclude_self_matchups
from bracketloom.operators.joins import skew_safe_join
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    HOLDOUT_SEASON,
    TEAM_SEASON_KEYS,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.workspace import materialize

# The two predictors are treated as collinear if 1 - r^2 is at most this value, where r is their correlation.
COLLINEARITY_TOLERANCE = 1e-12


def _load_tournament_sides(tables: TableProvider, seasons: Seasons) -> DataFrame:
    """Load one row per team per tournament game where ``points``, ``ppg`` and the opponent's ``oppg`` are positive."""
    team_ppg = box_score_rates(tables["box_scores"]).select(*TEAM_SEASON_KEYS, "ppg")
    opponent_oppg = summarize_results(tables["regular_games"]).selectExpr(
        "season", "team_id AS opp_team_id", "oppg"
    )
    team_games = unpivot_game_scores(
        exclude_self_matchups(tables["tourney_games"]).where(seasons.contain()),
        "row_id",
    )
    team_games = skew_safe_join(
        skew_safe_join(team_games, team_ppg, TEAM_SEASON_KEYS, "inner"),
        opponent_oppg,
        ["season", "opp_team_id"],
        "inner",
    )
    all_positive = (F.col("points") > 0) & (F.col("ppg") > 0) & (F.col("oppg") > 0)
    return team_games.where(all_positive).select(
        "season", "row_id", "team_id", "points", "ppg", "oppg"
    )


def fit_log_points(team_games: DataFrame) -> DataFrame:
    """Fit ln(points) = b0 + b1 ln(ppg) + b2 ln(oppg) by ordinary least squares.

    Returns one row of coefficients, which are null if the solution is not unique. With only two predictors, no
    solver is needed: the coefficients are computed in closed form from the covariances in a single aggregation.
    """
    log_ppg = F.log("ppg")
    log_oppg = F.log("oppg")
    log_points = F.log("points")
    ppg_var = F.var_pop(log_ppg)
    oppg_var = F.var_pop(log_oppg)
    predictor_cov = F.covar_pop(log_ppg, log_oppg)
    ppg_points_cov = F.covar_pop(log_ppg, log_points)
    oppg_points_cov = F.covar_pop(log_oppg, log_points)
    determinant = ppg_var * oppg_var - predictor_cov * predictor_cov
    safe_determinant = F.when(
        determinant > COLLINEARITY_TOLERANCE * ppg_var * oppg_var, determinant
    )
    b1 = (
        ppg_points_cov * oppg_var - oppg_points_cov * predictor_cov
    ) / safe_determinant
    b2 = (oppg_points_cov * ppg_var - ppg_points_cov * predictor_cov) / safe_determinant
    b0 = F.avg(log_points) - b1 * F.avg(log_ppg) - b2 * F.avg(log_oppg)
    return team_games.agg(b0.alias("b0"), b1.alias("b1"), b2.alias("b2"))


def log_points_regression(
    spark: SparkSession, data_dir: str, season: int = HOLDOUT_SEASON
) -> DataFrame:
    """Predict each team's points in a season's tournament games using a log-log regression.

    The model is fitted on earlier seasons. Rows are dropped unless points, ppg and the opponent's oppg are positive.
    """
    team_games = materialize(
        _load_tournament_sides(
            Archive(spark, data_dir),
            Seasons(DEFAULT_SETTINGS.combined_seasons().first, season),
        ),
        "sides",
    )
    coefficients = fit_log_points(team_games.where(F.col("season") < season)).select(
        F.struct("*")
    )
    log_prediction = (
        F.col("fit.b0")
        + F.col("fit.b1") * F.log("ppg")
        + F.col("fit.b2") * F.log("oppg")
    )
    return (
        team_games.where(F.col("season") == season)
        .withColumn("fit", coefficients.scalar())
        .select("row_id", "team_id", "points", log_prediction.alias("log_prediction"))
        .withColumn("predicted_points", F.exp("log_prediction"))
    )
