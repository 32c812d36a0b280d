"""Team ratings adjusted for opponent strength."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.results import unpivot_game_scores
from bracketloom.operators.joins import skew_safe_join
from bracketloom.session import estimate_num_partitions
from bracketloom.settings import TEAM_SEASON_KEYS
from bracketloom.sources.archive import read_table
from bracketloom.sources.workspace import checkpointed, materialize, persisted

PASSES = 20

# Every checkpoint interval has the same plan, so its generated code is compiled only once.
PASSES_PER_CHECKPOINT = 5

# A team with more opponents than this has its schedule rows salted across tasks.
OPPONENTS_PER_PART = 100_000

# A season with more (team, opponent) pairs than this is split into blocks by opponent.
PAIRS_PER_BLOCK = 1 << 21

_CO_PARTITION_CONF_KEY = "spark.sql.requireAllClusterKeysForCoPartition"


def valid_team_games(games: DataFrame) -> DataFrame:
    """Return one row per team and game, for games with both scores and two distinct teams."""
    return unpivot_game_scores(
        games.dropna(subset=["w_score", "l_score"]).where(
            F.col("w_team_id") != F.col("l_team_id")
        )
    )


def _update_ratings(schedule: DataFrame) -> DataFrame:
    """Run one rating pass over a schedule that includes each opponent's current rating."""
    return schedule.groupBy(*TEAM_SEASON_KEYS).agg(
        F.expr("sum(meetings) AS games"),
        F.expr("sum(margin) / sum(meetings) AS avg_margin"),
        F.expr(
            "(sum(margin) + sum(meetings * opp_rating)) / (sum(meetings) + 1) AS rating"
        ),
        F.expr(f"ceil(count(*) / {OPPONENTS_PER_PART}) AS parts"),
    )


def _rename_as_opponent(ratings: DataFrame, *columns: str) -> DataFrame:
    return ratings.selectExpr("season", "team_id AS opp_team_id", *columns)


@contextmanager
def _allow_subset_key_co_partitioning(spark: SparkSession) -> Iterator[None]:
    """Temporarily allow tables co-partitioned on a subset of their join keys to join without another shuffle."""
    previous_value = spark.conf.get(_CO_PARTITION_CONF_KEY, None)
    spark.conf.set(_CO_PARTITION_CONF_KEY, "false")
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(_CO_PARTITION_CONF_KEY)
        else:
            spark.conf.set(_CO_PARTITION_CONF_KEY, previous_value)


def rate_teams(games: DataFrame, passes: int = PASSES) -> DataFrame:
    """Compute the game count, mean margin and rating for each team-season.

    Ratings start at 0. Each pass sets a team's rating to the sum of margin plus opponent rating
    over its games, divided by its game count plus one. The extra game damps oscillation for
    teams with few games.

    Games are pre-aggregated by team and opponent. This schedule is partitioned once into a few opponent
    blocks per season and persisted, and the ratings are repartitioned to match. Each pass then shuffles
    one partial sum per team and block, regardless of how many opponents the team has in that block.
    """
    spark = games.sparkSession
    schedule = materialize(
        valid_team_games(games)
        .groupBy(*TEAM_SEASON_KEYS, "opp_team_id")
        .agg(
            F.count("*").alias("meetings"),
            F.expr("sum(bigint(points) - opp_points) AS margin"),
        ),
        "schedule",
    )
    ratings = checkpointed(
        _update_ratings(schedule.withColumn("opp_rating", F.lit(0.0)))
    )
    pair_counts = schedule.groupBy("season").count()
    total_pairs, max_season_pairs = pair_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 1)"
    ).first()
    block_id = F.pmod(
        F.xxhash64("opp_team_id"), F.lit(math.ceil(max_season_pairs / PAIRS_PER_BLOCK))
    )
    partition_keys, opponent_exprs = ["season", "block"], ["rating AS opp_rating"]
    if not ratings.where(F.col("parts") > 1).isEmpty():
        schedule = skew_safe_join(
            schedule, _rename_as_opponent(ratings, "parts"), ["season", "opp_team_id"]
        )
        schedule = schedule.withColumn("part", F.pmod(F.xxhash64("team_id"), "parts"))
        partition_keys, opponent_exprs = [*partition_keys, "part"], [
            *opponent_exprs,
            "explode(sequence(0, parts - 1)) AS part",
        ]

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.withColumn("block", block_id).repartition(
            estimate_num_partitions(spark, total_pairs), *partition_keys
        )

    # Sort by opponent first so that the sort prefix resolves most comparisons.
    join_keys = ["opp_team_id", *partition_keys]
    with persisted(
        repartition_by_block(schedule).sortWithinPartitions(*join_keys)
    ) as cached_schedule, _allow_subset_key_co_partitioning(spark):
        for remaining_passes in reversed(range(passes - 1)):
            ratings = _update_ratings(
                cached_schedule.join(
                    repartition_by_block(_rename_as_opponent(ratings, *opponent_exprs)),
                    join_keys,
                    "left",
                )
            )
            if remaining_passes % PASSES_PER_CHECKPOINT == 0:
                ratings = checkpointed(ratings)
    return ratings.drop("parts")


def opponent_adjusted_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return team ratings in points, giving more credit for margins against strong opponents."""
    return rate_teams(read_table(spark, data_dir, "regular_games"))
