"""Tests for the physical plan properties that determine job performance at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bracketloom.features import ratings
from bracketloom.jobs import JOBS
from bracketloom.matchups.comparison import compare_teams
from bracketloom.operators.reshape import replicate_rows
from bracketloom.sources.workspace import checkpointed
from tests.comparing import collect_as_dict
from tests.plan_checks import (
    UNSCALABLE_PLAN_PATTERNS,
    max_partition_fraction,
    get_physical_plan,
    find_unscalable_steps,
)


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    """Return a function that gets a job's physical plan with automatic broadcast joins disabled."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )
    return lambda name: get_physical_plan(JOBS[name](spark, sample_dir))


def test_detects_unscalable_steps(spark):
    pairs = spark.range(3).crossJoin(spark.range(3).toDF("other"))
    df = pairs.select(
        F.udf(str, useArrow=False)("id"), F.row_number().over(Window.orderBy("id"))
    )
    assert find_unscalable_steps(df) == list(UNSCALABLE_PLAN_PATTERNS)


@pytest.mark.parametrize(
    "name", ["points_allowed", "close_game_rate", "recent_form", "current_rank_pivot"]
)
def test_one_scan_and_one_shuffle(plan_of, name):
    plan = plan_of(name)
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)


def test_scans_prune_unused_columns(plan_of):
    assert (
        "ReadSchema: struct<season:int,w_team_id:bigint,l_team_id:bigint>"
        in plan_of("team_spine")
    )
    assert "w_fgm" not in plan_of("expected_score")


def test_ranking_filters_are_pushed_down(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: (.*), ReadSchema", plan_of("current_rank_pivot")
    )[1]
    for condition in (
        "EqualTo(ranking_day_num,133)",
        "In(system_name",
        "GreaterThanOrEqual(season,2003)",
    ):
        assert condition in pushed_filters


def test_recent_form_limits_games_before_shuffle(plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*10, Partial", plan_of("recent_form")
    )


def test_box_scores_are_hash_aggregated_before_shuffle(plan_of):
    plan = plan_of("season_totals")
    assert plan.count("FileScan") == 1
    assert not re.search(
        r"Expand|SortAggregate|ObjectHashAggregate|hashpartitioning\([^)]*day_num", plan
    )


def test_rank_history_uses_broadcast_join_for_calendar(plan_of):
    plan = plan_of("rank_history")
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_sketch_aggregation_does_not_coalesce_scan_partitions(plan_of):
    assert "Coalesce" not in plan_of("approx_system_coverage")


def test_ratings_avoid_shuffled_hash_joins_and_limit_checkpoints(plan_of, monkeypatch):
    plans = []
    monkeypatch.setattr(
        ratings,
        "checkpointed",
        lambda df: plans.append(get_physical_plan(df)) or checkpointed(df),
    )
    plan_of("opponent_adjusted_margin")
    assert (
        len(plans) == 5
        and sum(plan.count("SortMergeJoin") for plan in plans) == ratings.PASSES - 1
    )
    assert not any(
        re.search(r"ShuffledHashJoin|Sort .*\n.*InMemoryTableScan", plan)
        for plan in plans
    )


def test_schedule_partitions_per_team_are_bounded_by_season_block_count(
    spark, configure, monkeypatch
):
    def recording_persisted(schedule):
        partition_counts = (
            schedule.select("team_id", F.spark_partition_id())
            .distinct()
            .groupBy("team_id")
            .count()
        )
        max_partition_counts.append(partition_counts.agg(F.max("count")).first()[0])
        return original_persisted(schedule)

    configure({"spark.sql.autoBroadcastJoinThreshold": -1})
    max_partition_counts = []
    original_persisted = ratings.persisted
    original_conf = spark.conf.getAll
    monkeypatch.setattr(ratings, "persisted", recording_persisted)
    team_exprs = ["id DIV 30 AS w_team_id", "id % 30 AS l_team_id"]
    score_exprs = ["int(61 + id % 7) AS w_score", "60 AS l_score"]
    games = spark.range(900).selectExpr("2020 AS season", *team_exprs, *score_exprs)
    single_block_ratings = collect_as_dict(
        ratings.rate_teams(games, passes=3), "team_id", "rating"
    )
    assert max_partition_counts == [1]
    monkeypatch.setattr(ratings, "PAIRS_PER_BLOCK", 300)
    assert collect_as_dict(
        ratings.rate_teams(games, passes=3), "team_id", "rating"
    ) == pytest.approx(single_block_ratings)
    assert 1 < max_partition_counts[1] <= 3 and spark.conf.getAll == original_conf


def test_heavily_replicated_row_is_distributed_across_partitions(spark):
    replicated = replicate_rows(
        spark.range(1).withColumn("times", F.lit(400_000)), "times"
    )
    assert max_partition_fraction(replicated) < 0.2


def test_lightly_replicated_rows_are_not_repartitioned(spark):
    replicated = replicate_rows(
        spark.range(0, 100, 1, 1).withColumn("times", F.lit(3)), "times"
    )
    assert max_partition_fraction(replicated) == 1


def test_matchups_are_repartitioned_before_feature_joins(spark):
    matchups = spark.range(0, 800, 1, 1).selectExpr(
        "2020 + id % 2 AS season", "id % 9 AS h_team_id", "id AS a_team_id"
    )
    features = spark.range(50).selectExpr(
        "2020 + id % 2 AS season", "id AS team_id", "double(id) AS ppg"
    )
    comparison_df = compare_teams(matchups, features)
    post_join_plan, _ = get_physical_plan(comparison_df).split("Join", 1)
    assert "Exchange" not in post_join_plan
    assert max_partition_fraction(comparison_df) < 0.2
