"""Evaluate ranking systems by coverage, prediction accuracy and pairwise agreement."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.ranks import is_final_rank
from bracketloom.ingest.merges import RANKINGS_CUTOFF, received_before
from bracketloom.matchups.games import exclude_self_matchups
from bracketloom.operators.correlation import pairwise_statistics
from bracketloom.operators.grouping import aggregate_with_distinct_counts
from bracketloom.operators.joins import skew_safe_join
from bracketloom.operators.profile import approximate_quartiles
from bracketloom.session import get_shuffle_partitions
from bracketloom.settings import (
    CANDIDATE_SYSTEMS,
    FINAL_RANKING_DAY,
    SHORTLISTED_SYSTEMS,
    TEAM_SEASON_KEYS,
)
from bracketloom.sources.archive import Archive, read_table
from bracketloom.sources.workspace import materialize

# Relative standard deviation for approx_count_distinct; a 5% error is five standard deviations.
SKETCH_RELATIVE_ERROR = 0.01

_RANGE_AGGREGATES = (
    ("min_day", F.min, "ranking_day_num"),
    ("max_day", F.max, "ranking_day_num"),
    ("min_rank", F.min, "ordinal_rank"),
    ("max_rank", F.max, "ordinal_rank"),
)


def profile_systems(rankings: DataFrame, is_included: Column) -> DataFrame:
    """Profile each system's day, rank and season ranges where ``is_included``, and count excluded rows and seasons."""
    season_stats = rankings.groupBy("system_name", "season").agg(
        *[
            agg_func(F.when(is_included, F.col(column))).alias(name)
            for name, agg_func, column in _RANGE_AGGREGATES
        ],
        F.bool_or(is_included).alias("counted"),
        F.count_if(~is_included).alias("n_later_rows"),
    )
    included_season = F.when(F.col("counted"), F.col("season"))
    return season_stats.groupBy("system_name").agg(
        *[agg_func(name).alias(name) for name, agg_func, _ in _RANGE_AGGREGATES],
        F.count(included_season).alias("n_seasons"),
        F.min(included_season).alias("min_season"),
        F.max(included_season).alias("max_season"),
        F.sum("n_later_rows").alias("n_later_rows"),
        F.count_if(~F.col("counted")).alias("n_new_seasons"),
    )


def get_latest_ranks(rankings: DataFrame) -> DataFrame:
    """Return the mean ``rank`` on the latest pre-tournament ranking day for each system and team-season.

    Grouping by day would shuffle nearly every row. Instead, the first pass leaves day out of the grouping
    keys and finds the best and worst rank on the latest day. These differ only if a correction was sent,
    and only those groups are averaged in a second pass.
    """
    group_keys = [*TEAM_SEASON_KEYS, "system_name"]
    day_col = "ranking_day_num"
    valid_ranks = rankings.where(
        F.col("ordinal_rank").isNotNull() & (F.col(day_col) <= FINAL_RANKING_DAY)
    )

    def latest_rank_by(tiebreaker: str) -> Column:
        return F.expr(
            f"max_by(ordinal_rank, shiftleft(bigint({day_col}), 32) + ({tiebreaker} + {2**31}))"
        )

    latest_ranks = valid_ranks.groupBy(*group_keys).agg(
        F.max(day_col).alias(day_col),
        latest_rank_by("~ordinal_rank").alias("best"),
        latest_rank_by("ordinal_rank").alias("worst"),
    )
    latest_ranks = materialize(latest_ranks, "last-ranks")
    corrected_ranks = materialize(
        latest_ranks.where("best != worst"), "corrected-ranks"
    )
    avg_ranks = (
        skew_safe_join(
            valid_ranks, corrected_ranks, [*group_keys, day_col], "left_semi"
        )
        .groupBy(*group_keys)
        .agg(F.avg("ordinal_rank"))
    )
    return (
        latest_ranks.where("best = worst")
        .selectExpr(*group_keys, "double(best) AS rank")
        .union(avg_ranks)
    )


def score_systems(rankings: DataFrame, tourney_games: DataFrame) -> DataFrame:
    """Compute how often each system ranks a tournament game's winner above its loser. Ties count as half correct."""
    ranks = get_latest_ranks(rankings)
    results = (
        exclude_self_matchups(tourney_games)
        .groupBy("season", "w_team_id", "l_team_id")
        .agg(F.count("*").alias("games"))
    )
    winner_keys = ["season", "w_team_id"]
    loser_keys = ["season", "l_team_id", "system_name"]
    predictions = skew_safe_join(
        results, ranks.toDF(*winner_keys, "system_name", "w_rank"), winner_keys, "inner"
    )
    predictions = skew_safe_join(
        predictions, ranks.toDF(*loser_keys, "l_rank"), loser_keys, "inner"
    )

    def count_games_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("games")).otherwise(0))

    return (
        predictions.groupBy("system_name")
        .agg(
            F.sum("games").alias("n_games"),
            count_games_if(F.col("w_rank") < F.col("l_rank")).alias("n_correct"),
            count_games_if(F.col("w_rank") == F.col("l_rank")).alias("n_tied"),
        )
        .withColumn(
            "accuracy", (F.col("n_correct") + F.col("n_tied") / 2) / F.col("n_games")
        )
    )


def ranking_system_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each ranking system's range of days, ranks and seasons.

    System names are matched exactly, so misspellings appear as separate systems.
    """
    return profile_systems(read_table(spark, data_dir, "rankings"), F.lit(True)).drop(
        "n_later_rows", "n_new_seasons"
    )


def prior_delivery_profile(
    spark: SparkSession, data_dir: str, cut_off: datetime = RANKINGS_CUTOFF
) -> DataFrame:
    """Profile the shortlisted systems on rows received before ``cut_off``, and count rows and seasons added since."""
    shortlisted = read_table(spark, data_dir, "rankings").where(
        F.col("system_name").isin(*SHORTLISTED_SYSTEMS)
    )
    return profile_systems(shortlisted, received_before(cut_off))


def final_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of ranked teams that have a final-day rank, per system and season."""
    has_rank = "ordinal_rank IS NOT NULL"
    coverage = aggregate_with_distinct_counts(
        read_table(spark, data_dir, "rankings"),
        ["system_name", "season"],
        "team_id",
        distinct={
            "n_teams": has_rank,
            "n_final_teams": f"{has_rank} AND ranking_day_num = {FINAL_RANKING_DAY}",
        },
        maxima={"last_day": "ranking_day_num"},
    )
    return coverage.withColumn("final_share", F.try_divide("n_final_teams", "n_teams"))


def rank_pivot_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of each candidate system's pivot column that would be populated before imputation."""
    system = F.col("system_name")
    presence_flags = (
        read_table(spark, data_dir, "rankings")
        .where(is_final_rank() & system.isin(*CANDIDATE_SYSTEMS))
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*[F.bool_or(system == name).alias(name) for name in CANDIDATE_SYSTEMS])
    )
    presence_counts = [F.count_if(name).alias(name) for name in CANDIDATE_SYSTEMS]
    return (
        presence_flags.agg(F.count("*").alias("n_team_seasons"), *presence_counts)
        .unpivot("n_team_seasons", list(CANDIDATE_SYSTEMS), "system_name", "n_present")
        .select("system_name", "n_team_seasons", "n_present")
        .withColumn("present_share", F.try_divide("n_present", "n_team_seasons"))
    )


def ranking_system_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's accuracy: the fraction of tournament games won by the team with the better latest rank."""
    tables = Archive(spark, data_dir)
    return score_systems(tables["rankings"], tables["tourney_games"])


def ranking_system_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute difference and correlation of final ranks for each pair of systems."""
    team_seasons = (
        read_table(spark, data_dir, "rankings")
        .where(is_final_rank())
        .groupBy(*TEAM_SEASON_KEYS, "system_name")
        .agg(F.avg("ordinal_rank").alias("rank"))
        # Duplicates were averaged above, so each team-season has one row per system.
        .repartition(get_shuffle_partitions(spark), *TEAM_SEASON_KEYS)
        .groupBy("team_id", "season")
        .agg(F.collect_list(F.struct("system_name", "rank")).alias("ranks"))
        .selectExpr("ranks.system_name AS names", "ranks.rank AS values")
    )
    return pairwise_statistics(team_seasons).withColumnsRenamed(
        {"name_a": "system_a", "name_b": "system_b", "n": "n_shared"}
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rank count and approximate rank quartiles per system and season."""
    return (
        read_table(spark, data_dir, "rankings")
        .where(F.col("ordinal_rank").isNotNull())
        .groupBy("system_name", "season")
        .agg(F.count("*").alias("n_ranks"), *approximate_quartiles("ordinal_rank"))
    )


def approx_system_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each system's row count and approximate distinct counts of teams and team-seasons."""
    return (
        read_table(spark, data_dir, "rankings")
        .groupBy("system_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("team_id", SKETCH_RELATIVE_ERROR).alias(
                "approx_teams"
            ),
            F.approx_count_distinct(
                F.xxhash64(*TEAM_SEASON_KEYS), SKETCH_RELATIVE_ERROR
            ).alias("approx_team_seasons"),
        )
    )
