"""Average ranks in selected ranking snapshots.

A snapshot is the ranking list that one system published on one day of a season. Snapshots are
selected from a small calendar of publication days and then joined to the rankings, so the largest
table is never sorted or shuffled by system, however skewed that key is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketloom.functions.constants import sql_literal
from bracketloom.operators.grouping import aggregate_with_distinct_counts
from bracketloom.operators.joins import skew_safe_join
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources.archive import read_table
from bracketloom.sources.workspace import materialize

RANK_LIST_KEYS = ["system_name", "season", "ranking_day_num"]
HISTORY_RANKS = ["avg_rank_l31", "avg_rank_l61", "avg_rank_l91"]
LOOKBACK_DAYS = (31, 61, 91)


def filter_trusted_ranks(
    rankings_df: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Filter rankings to the systems and seasons configured for the rank features."""
    return rankings_df.where(
        settings.rank_seasons.contain() & F.col("system_name").isin(*settings.systems)
    )


def with_list_positions(snapshots_df: DataFrame) -> DataFrame:
    """Add 1-based ``from_first`` and ``from_last`` positions per system and season. Expects one row per snapshot."""
    season_window = Window.partitionBy("system_name", "season").orderBy(
        "ranking_day_num"
    )
    full_season_window = season_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    from_first = F.row_number().over(season_window)
    from_last = (F.count("*").over(full_season_window) - from_first + 1).cast("int")
    return snapshots_df.withColumns({"from_first": from_first, "from_last": from_last})


def select_snapshot_lists(
    rankings_df: DataFrame, from_last: Sequence[int], opening: bool
) -> DataFrame:
    """Select the snapshots at the ``from_last`` positions per system and season, plus the first if ``opening``."""
    is_selected = F.col("from_last").isin(*from_last) | (
        F.lit(opening) & (F.col("from_first") == 1)
    )
    return with_list_positions(rankings_df.select(*RANK_LIST_KEYS).distinct()).where(
        is_selected
    )


def join_snapshot_lists(
    rankings_df: DataFrame,
    settings: FeatureSettings,
    from_last: Sequence[int],
    opening: bool,
    how: str = "inner",
) -> DataFrame:
    """Join the trusted systems' non-null ranks to the snapshot positions from ``select_snapshot_lists``.

    The broadcast size is bounded by the settings: one row per system, season and position.
    """
    trusted_df = filter_trusted_ranks(rankings_df, settings)
    snapshots_df = F.broadcast(select_snapshot_lists(trusted_df, from_last, opening))
    return trusted_df.where(F.col("ordinal_rank").isNotNull()).join(
        snapshots_df, RANK_LIST_KEYS, how
    )


def system_filter_sql(system: str) -> str:
    """Return a SQL predicate that matches rows from the given ranking system."""
    return f"system_name = {sql_literal(system)}"


def mean_rank(condition: str) -> Column:
    """Return an aggregate expression for the mean of the non-null ranks in rows matching a SQL condition."""
    return F.expr(f"avg(if({condition}, ordinal_rank, NULL))")


def historical_rank_aggregates(settings: FeatureSettings) -> list[Column]:
    """Return the aggregates for ``HISTORY_RANKS`` and ``avg_rank_pre`` over ranks with snapshot positions."""
    column_positions = zip(HISTORY_RANKS, settings.history_lists, strict=True)
    history_aggs = [
        mean_rank(f"from_last = {position}").alias(name)
        for name, position in column_positions
    ]
    return [*history_aggs, mean_rank("from_first = 1").alias("avg_rank_pre")]


def ranks_as_of(
    rankings_df: DataFrame,
    lookback_days: Sequence[int],
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compute each team's mean rank in the latest snapshots as of each lookback from the final day.

    The broadcast size is bounded by the settings: one row per system, season and lookback.
    """
    trusted_df = filter_trusted_ranks(rankings_df, settings)
    ranking_day = F.col("ranking_day_num")
    latest_day_structs = [
        F.struct(
            F.lit(days).alias("days_back"),
            F.max(F.when(ranking_day <= settings.final_day - days, ranking_day)).alias(
                "ranking_day_num"
            ),
        )
        for days in lookback_days
    ]
    snapshots_df = (
        trusted_df.groupBy("system_name", "season")
        .agg(F.array(*latest_day_structs).alias("standing"))
        .select("system_name", "season", F.inline("standing"))
    )
    system_count_expr = " + ".join(
        f"max(bigint({system_filter_sql(system)}))" for system in settings.systems
    )
    return (
        trusted_df.where(F.col("ordinal_rank").isNotNull())
        .join(F.broadcast(snapshots_df), RANK_LIST_KEYS)
        .groupBy(*TEAM_SEASON_KEYS, "days_back")
        .agg(
            F.avg("ordinal_rank").alias("avg_rank"),
            F.expr(system_count_expr).alias("n_systems"),
        )
    )


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ranking snapshot, with its size and its position from the season's start and end."""
    snapshots_df = aggregate_with_distinct_counts(
        read_table(spark, data_dir, "rankings"),
        RANK_LIST_KEYS,
        "team_id",
        {"n_teams": "true"},
        sums={"n_rows": "1"},
    )
    return with_list_positions(snapshots_df).select(
        *RANK_LIST_KEYS, "from_first", "from_last", "n_rows", "n_teams"
    )


def rank_history(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's mean rank in the trusted systems' 4th, 8th and 12th snapshots from the season's end.

    Column names refer to days, but the offsets count snapshots; ``rank_history_by_days`` uses calendar days.
    """
    ranks_df = join_snapshot_lists(
        read_table(spark, data_dir, "rankings"),
        settings,
        settings.history_lists,
        opening=False,
    )
    return (
        ranks_df.groupBy(*TEAM_SEASON_KEYS)
        .agg(*historical_rank_aggregates(settings))
        .select(*TEAM_SEASON_KEYS, *HISTORY_RANKS)
    )


def preseason_rank(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's mean preseason rank from each trusted system's first snapshot of the season."""
    ranks_df = join_snapshot_lists(
        read_table(spark, data_dir, "rankings"), settings, from_last=(), opening=True
    )
    return ranks_df.groupBy(*TEAM_SEASON_KEYS).agg(
        F.avg("ordinal_rank").alias("avg_rank_pre"), F.count("*").alias("n_ranks")
    )


def rank_history_by_days(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each team's mean rank as of 31, 61 and 91 days before the season's final day."""
    return ranks_as_of(read_table(spark, data_dir, "rankings"), LOOKBACK_DAYS, settings)


def all_system_rank_history(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute preseason and historical ranks across all systems, to validate the choice of trusted systems.

    Every team-season in the rankings is included, and missing values stay null.
    """
    rankings_df = read_table(spark, data_dir, "rankings")
    # The number of systems is unbounded, so materialize the calendar and broadcast it only if it is small enough.
    snapshots_df = materialize(
        select_snapshot_lists(rankings_df, settings.history_lists, opening=True),
        "landmark-lists",
    )
    return (
        skew_safe_join(rankings_df, snapshots_df, RANK_LIST_KEYS)
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(*historical_rank_aggregates(settings))
    )
