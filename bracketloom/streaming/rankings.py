"""Streaming ranking aggregations. The tables store sums and counts, which are additive across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.session import estimate_num_partitions
from bracketloom.settings import TEAM_SEASON_KEYS, TRUSTED_SYSTEMS
from bracketloom.streaming.runner import LiveTable, read_source_stream

TEAM_WEEK_KEYS = ["season", "week_num", "team_id"]


def _read_rank_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the non-null ranks, initializing each row as a partial aggregate of one rank."""
    rank = F.col("ordinal_rank")
    ranks = read_source_stream(spark, data_dir, "rankings").where(rank.isNotNull())
    return ranks.withColumns(
        {"n_ranks": F.lit(1), "rank_sum": rank, "best_rank": rank, "worst_rank": rank}
    )


def _aggregate_latest_ranks(ranks: DataFrame) -> DataFrame:
    """Average the systems' latest daily ranks per team-season, retaining each system's sum and count for that day."""
    system_keys = [*TEAM_SEASON_KEYS, "system_name"]
    day_col = "ranking_day_num"
    sum_cols = ("rank_sum", "n_ranks")
    daily_df = ranks.groupBy(*system_keys, day_col).agg(
        *[F.sum(name).alias(name) for name in sum_cols]
    )
    latest_df = daily_df.groupBy(*system_keys).agg(
        F.max(day_col).alias(day_col),
        *[F.max_by(name, day_col).alias(name) for name in sum_cols],
    )
    return latest_df.groupBy(*TEAM_SEASON_KEYS).agg(
        F.count("*").alias("n_systems"),
        F.avg(F.col("rank_sum") / F.col("n_ranks")).alias("avg_rank"),
        F.max(day_col).alias("last_day_num"),
        F.collect_list(F.struct("system_name", day_col, *sum_cols)).alias("systems"),
    )


def _summarize_ranks(ranks: DataFrame) -> DataFrame:
    """Aggregate a batch's latest ranks in a single shuffle, with the partition count scaled to the batch size.

    Most daily groups have only one rank, so map-side aggregation would hold an entire input split in memory.
    """
    return _aggregate_latest_ranks(
        ranks.repartition(
            estimate_num_partitions(ranks.sparkSession, ranks.count()),
            *TEAM_SEASON_KEYS,
        )
    )


def _merge_ranks(versions: DataFrame) -> DataFrame:
    return _aggregate_latest_ranks(
        versions.select(*TEAM_SEASON_KEYS, F.inline("systems"))
    )


def _aggregate_by_week(ranks: DataFrame) -> DataFrame:
    return ranks.groupBy(*TEAM_WEEK_KEYS).agg(
        F.sum("rank_sum").alias("rank_sum"),
        F.sum("n_ranks").alias("n_ranks"),
        (F.sum("rank_sum") / F.sum("n_ranks")).alias("avg_rank"),
        F.min("best_rank").alias("best_rank"),
        F.max("worst_rank").alias("worst_rank"),
    )


LATEST_RANKS = LiveTable("latest_ranks", _summarize_ranks, _merge_ranks)
WEEKLY_CONSENSUS = LiveTable("weekly_consensus", _aggregate_by_week, _aggregate_by_week)


def stream_latest_ranks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of each team's average rank across the trusted systems' latest rankings.

    Each row stores the latest ranking day per system, so late-arriving rankings never overwrite newer ones.
    """
    trusted_ranks = _read_rank_stream(spark, data_dir).where(
        F.col("system_name").isin(*TRUSTED_SYSTEMS)
    )
    return LATEST_RANKS.keep_current(trusted_ranks, output_dir).drop("systems")


def stream_weekly_consensus(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a live table of each team's mean, best and worst rank per publication week.

    Late-arriving rankings update the week in which they were published.
    """
    ranks = _read_rank_stream(spark, data_dir).withColumn(
        "week_num", F.floor(F.col("ranking_day_num") / 7).cast("int")
    )
    return WEEKLY_CONSENSUS.keep_current(ranks, output_dir).drop("rank_sum")
