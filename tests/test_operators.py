"""Tests that operators match brute-force results and handle skew when one key holds a third of the rows."""

from __future__ import annotations

import itertools
from collections import Counter
from math import inf, nan
from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from bracketloom.matchups.comparison import join_team_features
from bracketloom.operators.correlation import pairwise_statistics
from bracketloom.operators.grouping import aggregate_with_distinct_counts
from bracketloom.operators.joins import skew_safe_join, pad_missing_keys
from bracketloom.operators.pairs import generate_pairs
from bracketloom.operators.profile import profile_columns
from bracketloom.operators.reshape import replicate_rows
from bracketloom.operators.timeline import SLICE_ROWS_SETTING, Timeline
from bracketloom.session import create_small_df
from bracketloom.sources.workspace import materialize
from tests.comparing import assert_same_rows, collect_as_dict, collect_sorted_tuples
from tests.plan_checks import max_partition_fraction, get_physical_plan

NO_COALESCE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 16,
}
SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": 32,
}


@pytest.fixture
def events(spark):
    rng = Random(3)
    names = ["hot"] * 40 + [None] * 20 + [f"name {i}" for i in range(60)]
    ids = rng.sample(range(-(2**61), 2**61), 3000)
    rows = [
        (rng.choice(names), rng.randrange(3), row_id, rng.choice([None, -2, 5]))
        for row_id in ids
    ]
    return materialize(
        create_small_df(
            spark, rows, "name string, season int, row_id bigint, value int"
        ),
        "events",
    )


@pytest.mark.parametrize("slice_rows", [1, 40, 2500, 10_000])
@pytest.mark.parametrize("by", [["name"], ["name", "value"]])
def test_timeline_matches_window_functions_for_any_slice_size(
    events, configure, slice_rows, by
):
    configure({SLICE_ROWS_SETTING: slice_rows})
    window = Window.partitionBy(*by).orderBy("season", "row_id")
    expected = events.select(
        "*",
        F.count("*").over(window).alias("number"),
        F.sum(F.zeroifnull("value")).over(window).alias("so_far"),
        F.lag("value").over(window).alias("before"),
    )
    timeline = Timeline(events, ["season", "row_id"])
    assert_same_rows(
        timeline.accumulate(
            events, by, {"number": "1", "so_far": "value"}, {"before": "value"}
        ),
        expected,
    )


def test_timeline_distributes_hot_key_across_partitions(events, configure):
    configure({SLICE_ROWS_SETTING: 40, **NO_COALESCE_CONF})
    running_counts = Timeline(events, ["season", "row_id"]).accumulate(
        events, ["name"], {"number": "1"}
    )
    assert max_partition_fraction(running_counts) < 0.2


@pytest.mark.parametrize("n_rows", [0, 1, 3000])
def test_timeline_assigns_global_row_numbers(events, configure, n_rows):
    configure({SLICE_ROWS_SETTING: 100})
    df = events.orderBy("row_id").limit(n_rows)
    numbered = collect_sorted_tuples(
        Timeline(df, ["season", "row_id"]).numbered("place"),
        "season",
        "row_id",
        "place",
    )
    assert [row_number for _, _, row_number in numbered] == list(range(n_rows))


@pytest.mark.parametrize("members_per_block", [1, 7, 1000])
def test_generate_pairs_matches_brute_force(spark, members_per_block):
    rng = Random(5)
    entries = [
        (rng.choice([1, 1, 2]), rng.choice([4, rng.randrange(-5, 30)]))
        for _ in range(90)
    ] + [(3, 1)]
    expected = Counter(
        (left_group, *sorted([left_team, right_team]))
        for (left_group, left_team), (
            right_group,
            right_team,
        ) in itertools.combinations(entries, 2)
        if left_group == right_group and left_team != right_team
    )
    pairs = generate_pairs(
        create_small_df(spark, entries, "league int, team bigint"),
        ["league"],
        "team",
        members_per_block,
    )
    assert collect_sorted_tuples(pairs) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_generate_pairs_distributes_large_group_across_partitions(spark):
    pairs = generate_pairs(
        spark.range(400).selectExpr("1 AS league", "id AS team"),
        ["league"],
        "team",
        members_per_block=25,
    )
    assert max_partition_fraction(pairs) < 0.2


def test_aggregate_with_distinct_counts_matches_builtin_aggregates(events):
    df = events.withColumn("member", F.expr("if(season = 0, row_id, row_id % 150)"))
    expected = df.groupBy("name").agg(
        F.max("season").alias("last"),
        F.count_distinct("member").alias("members"),
        F.expr("count(DISTINCT if(value > 0, member, NULL)) AS positive"),
        F.sum(F.zeroifnull("value")).alias("total"),
    )
    distinct_filters = {"members": "true", "positive": "value > 0"}
    assert_same_rows(
        aggregate_with_distinct_counts(
            df,
            ["name"],
            "member",
            distinct_filters,
            {"total": "value"},
            {"last": "season"},
        ),
        expected,
    )


def test_replicate_rows(spark):
    counts = {"once": 1, "one step": 4096, "two steps": 4097, "many": 20_000}
    replicated = replicate_rows(
        create_small_df(spark, counts.items(), "name string, times bigint"), "times"
    )
    assert (
        collect_as_dict(replicated.groupBy("name").count(), "name", "count") == counts
    )


def test_skew_safe_join_allows_aqe_to_split_skewed_partition(spark, configure):
    configure(SKEW_JOIN_CONF)
    facts = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    lookup_df = (
        spark.range(40_000).groupBy(F.col("id").cast("int").alias("key")).count()
    )
    joined = skew_safe_join(facts, lookup_df, ["key"])
    assert_same_rows(joined, facts.join(lookup_df, "key", "left"))
    assert "skew=true" in get_physical_plan(joined)


def test_join_team_features_distributes_skewed_team_across_partitions(spark, configure):
    configure(SKEW_JOIN_CONF)
    ids_df = spark.range(0, 60_000, numPartitions=8)
    features = ids_df.selectExpr(
        "1 AS season", "if(id % 3 = 0, 0, id) AS team_id", "id"
    )
    matchups = spark.range(30_000).selectExpr(
        "1 AS season", "2 * id AS h_team_id", "2 * id + 1 AS a_team_id"
    )
    joined = join_team_features(matchups, features, repeats=True)
    assert_same_rows(joined, join_team_features(matchups, features))
    assert get_physical_plan(joined).count("skew=true") == 2
    assert max_partition_fraction(joined) < 0.2


def test_padded_inner_join_matches_left_join(spark):
    keys = create_small_df(spark, [(1,), (2,)], "key int")
    df = create_small_df(spark, [(1, "a"), (1, "a"), (3, "c")], "key int, value string")
    assert collect_sorted_tuples(
        skew_safe_join(pad_missing_keys(df, keys), keys, ["key"], "inner")
    ) == [(1, "a"), (1, "a"), (2, None)]


@pytest.mark.parametrize("slice_rows", [20, 10_000])
def test_profile_matches_numpy(spark, configure, slice_rows):
    configure({SLICE_ROWS_SETTING: slice_rows})
    values = np.round(np.random.default_rng(1).normal(1e6, 3, 502), 1).tolist()
    rows = [(value, None, None) for value in [*values, inf, -inf, nan, None]] + [
        (None, None, 4)
    ]
    profile = profile_columns(
        create_small_df(spark, rows, "x double, nothing double, single int")
    )
    stats_by_column = {name: stats for name, *stats in profile.collect()}
    expected_stats = [
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    ]
    assert stats_by_column["x"] == pytest.approx([505, 2, *expected_stats], rel=1e-10)
    assert stats_by_column["nothing"] == [0, 0, *[None] * 7]
    assert stats_by_column["single"] == [1, 0, 4, None, *[4] * 5]


def test_pairwise_statistics_match_brute_force_across_batches_and_partitions(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 7})
    rng = Random(8)
    observations = []
    for _ in range(300):
        base = rng.gauss(0, 1)
        maybe_missing = rng.choice([inf, nan, None, -base])
        values = {
            "far": 1e6 + base,
            "near": rng.gauss(base, 1),
            "Z": 0.1,
            "é": maybe_missing,
        }
        observations.append(
            {name: value for name, value in values.items() if rng.random() < 0.7}
        )
    observations += [{}, {"alone": 1.0}]
    rows = [
        (list(observation), list(observation.values())) for observation in observations
    ]
    df = create_small_df(spark, rows, "names array<string>, values array<double>")
    statistics = pairwise_statistics(df.repartition(3))

    expected = []
    for names in itertools.combinations(["Z", "far", "near", "é"], 2):
        pair_values = np.array(
            [[observation.get(name) for name in names] for observation in observations],
            dtype=float,
        )
        a, b = pair_values[np.isfinite(pair_values).all(axis=1)].T
        correlation = (
            None if "Z" in names else pytest.approx(np.corrcoef(a, b)[0, 1], abs=1e-9)
        )
        expected.append(
            (*names, len(a), pytest.approx(np.abs(a - b).mean()), correlation)
        )
    assert collect_sorted_tuples(statistics) == expected
