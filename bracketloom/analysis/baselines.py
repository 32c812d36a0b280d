"""Backtest simple forecasts and formulas against actual results to provide baselines for trained models."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.ranks import final_ranks, with_unranked_fill
from bracketloom.features.results import materialize_results_summary, with_scoring
from bracketloom.features.seeds import join_seeds
from bracketloom.features.spine import fill_null_features, tournament_teams
from bracketloom.functions.basketball import expected_margin, seed_number
from bracketloom.functions.constants import constant_array
from bracketloom.functions.scoring import negative_log_likelihood
from bracketloom.matchups.comparison import (
    games_with_scoring_features,
    join_team_features,
)
from bracketloom.matchups.games import label_games
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.workspace import materialize

# Baseline name -> (feature column, whether a smaller value means a stronger team).
BASELINES = {
    "seed": ("tourn_seed", True),
    "rank": ("avg_rank_c", True),
    "pythag": ("pythag_wins", False),
}

TIE_TOLERANCE = 1e-12
WEIGHT_PERCENTAGES = range(0, 101, 5)


def _winner_and_loser_values(feature: str) -> tuple[Column, Column]:
    h_won = F.col("y") == 1
    h_value = F.col(f"h{feature}")
    a_value = F.col(f"a{feature}")
    return F.when(h_won, h_value).otherwise(a_value), F.when(h_won, a_value).otherwise(
        h_value
    )


def _build_baseline_features(
    tables: TableProvider, settings: FeatureSettings
) -> DataFrame:
    """Build only the three features of the combined feature set that the baselines use."""
    settings = replace(settings, one_row_per_team=True)
    avg_ranks = final_ranks(tables["rankings"], settings).select(
        *TEAM_SEASON_KEYS, "avg_rank_c"
    )
    ranks, results = run_concurrently(
        tables.spark,
        [
            lambda: materialize(avg_ranks, "final-ranks"),
            lambda: materialize_results_summary(tables, settings),
        ],
    )
    teams = join_seeds(
        tournament_teams(tables, settings.combined_seasons()),
        tables["bracket_entries"],
        settings,
    )
    teams = with_unranked_fill(
        teams.join(ranks, TEAM_SEASON_KEYS, "left"), ranks, settings
    )
    teams = with_scoring(
        fill_null_features(teams, {"avg_rank_c": "unranked"}, settings),
        results,
        settings,
    )
    return teams.select(
        *TEAM_SEASON_KEYS, *[feature for feature, _ in BASELINES.values()]
    )


def _winner_probability(feature: str, smaller_is_stronger: bool) -> Column:
    """Return the winner's share of both teams' combined strength, or 0.5 if either value is null or non-positive."""
    winner_value, loser_value = _winner_and_loser_values(feature)
    share = F.try_divide(
        loser_value if smaller_is_stronger else winner_value, winner_value + loser_value
    )
    return F.when((winner_value > 0) & (loser_value > 0), share).otherwise(0.5)


def baseline_log_loss(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute per-season log loss and accuracy for the seed, rank and Pythagorean expectation baselines."""
    tables = Archive(spark, data_dir)
    games = label_games(tables["tourney_games"]).where(
        settings.combined_seasons().contain()
    )
    winner_prob = F.col("chance")
    accuracy_score = (
        F.when(F.abs(winner_prob - 0.5) <= TIE_TOLERANCE, 0.5)
        .when(winner_prob > 0.5, 1.0)
        .otherwise(0.0)
    )
    return (
        join_team_features(games, _build_baseline_features(tables, settings))
        .select(
            "season",
            *[
                _winner_probability(*baseline).alias(name)
                for name, baseline in BASELINES.items()
            ],
        )
        .unpivot("season", list(BASELINES), "baseline", "chance")
        .groupBy("season", "baseline")
        .agg(
            F.count("*").alias("n_games"),
            F.avg(negative_log_likelihood(winner_prob)).alias("log_loss"),
            F.avg(accuracy_score).alias("accuracy"),
        )
    )


def seed_matchup_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the better seed's win rate for each seed pairing that has been played.

    Games are excluded if either team's seed is missing or cannot be parsed.
    """
    tables = Archive(spark, data_dir)
    seeds = (
        tables["bracket_entries"]
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(F.min(seed_number("bracket_code")).alias("seed"))
    )
    winner_seed, loser_seed = _winner_and_loser_values("seed")
    win_rate = F.when(
        F.col("better_seed") < F.col("worse_seed"),
        F.col("better_wins") / F.col("n_games"),
    )
    return (
        join_team_features(label_games(tables["tourney_games"]), seeds)
        .dropna(subset=["hseed", "aseed"])
        .groupBy(
            F.least("hseed", "aseed").alias("better_seed"),
            F.greatest("hseed", "aseed").alias("worse_seed"),
        )
        .agg(
            F.count("*").alias("n_games"),
            F.count_if(winner_seed < loser_seed).alias("better_wins"),
        )
        .withColumn("better_win_rate", win_rate)
    )


def expected_score_backtest(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the MAE and RMSE of the expected margin for each candidate weight on a team's own scoring.

    The expected margin is linear in the weight, so all weights are evaluated in a single pass over the games.
    """
    games = games_with_scoring_features(
        Archive(spark, data_dir), settings.combined_seasons(), settings
    )
    actual_margin = F.expr("(double(w_score) - l_score) * if(y = 1, 1, -1)")
    weight = F.col("weight_pct") / 100
    error = (
        weight * expected_margin(own_weight=1)
        + (1 - weight) * expected_margin(own_weight=0)
        - actual_margin
    )
    metrics = (
        games.withColumn(
            "weight_pct", F.explode(constant_array(WEIGHT_PERCENTAGES, "int"))
        )
        .withColumn("error", error)
        .groupBy("weight_pct")
        .agg(
            F.count("error").alias("n_games"),
            F.avg(F.abs("error")).alias("mae"),
            F.sqrt(F.avg(F.pow("error", 2))).alias("rmse"),
        )
    )
    weight_grid = create_small_df(spark, zip(WEIGHT_PERCENTAGES), "weight_pct int")
    return weight_grid.join(metrics, "weight_pct", "left").fillna(0, ["n_games"])
