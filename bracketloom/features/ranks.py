"""Rank features: each team's final ranks and its rank trends over the season."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketloom.features.rank_lists import (
    HISTORY_RANKS,
    system_filter_sql,
    historical_rank_aggregates,
    join_snapshot_lists,
    mean_rank,
    filter_trusted_ranks,
)
from bracketloom.features.spine import fill_null_features
from bracketloom.functions.arithmetic import mean_ignoring_nulls, safe_divide
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import read_table
from bracketloom.sources.workspace import materialize

TREND_FEATURES = [
    *HISTORY_RANKS,
    "rank_l31_delta",
    "rank_l61_delta",
    "rank_l91_delta",
    "avg_rank_pre",
    "avg_rank_exp",
]


def system_columns(settings: FeatureSettings = DEFAULT_SETTINGS) -> list[str]:
    """Return the final-rank column name for each trusted ranking system."""
    return [system.lower() for system in settings.systems]


def is_final_rank(settings: FeatureSettings = DEFAULT_SETTINGS) -> Column:
    """Return a predicate that matches non-null ranks on the final ranking day."""
    return F.expr(
        f"ranking_day_num = {settings.final_day} AND ordinal_rank IS NOT NULL"
    )


def _pivot_final_ranks(
    ranks: DataFrame, settings: FeatureSettings, *extra_aggs: Column
) -> DataFrame:
    """Pivot final ranks to one row per team-season and one column per system, filling nulls with their mean, avg_rank_c."""
    columns = system_columns(settings)
    final_rank_aggs = [
        mean_rank(
            f"ranking_day_num = {settings.final_day} AND {system_filter_sql(system)}"
        ).alias(name)
        for system, name in zip(settings.systems, columns)
    ]
    return (
        ranks.groupBy(*TEAM_SEASON_KEYS)
        .agg(*final_rank_aggs, *extra_aggs)
        .withColumn("avg_rank_c", mean_ignoring_nulls(columns))
        .withColumns(
            {name: F.expr(f"coalesce(`{name}`, avg_rank_c)") for name in columns}
        )
    )


def final_ranks(
    rankings: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one final-rank column per trusted system, for team-seasons ranked by at least one of them."""
    return _pivot_final_ranks(
        filter_trusted_ranks(rankings, settings).where(is_final_rank(settings)),
        settings,
    )


def summarize_ranks(
    rankings: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute final, historical and preseason ranks per team-season in one aggregation, with nulls where missing."""
    joined = join_snapshot_lists(
        rankings, settings, settings.history_lists, opening=True, how="left"
    )
    relevant_ranks = joined.where(
        is_final_rank(settings) | F.col("from_last").isNotNull()
    )
    return _pivot_final_ranks(
        relevant_ranks, settings, *historical_rank_aggregates(settings)
    )


def materialize_rank_summary(
    rankings: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize the rank summary so that computing the worst rank does not rescan the rankings."""
    return materialize(summarize_ranks(rankings, settings), "rank-summary")


def with_unranked_fill(
    df: DataFrame, summary: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``unranked``, the worst avg_rank_c in ``summary``, either overall or per season depending on the settings."""
    worst_rank = F.max("avg_rank_c").alias("unranked")
    if settings.unranked_fill_by_season:
        # Safe to broadcast: at most one row per configured rank season.
        return df.join(
            F.broadcast(summary.groupBy("season").agg(worst_rank)), "season", "left"
        )
    return df.withColumn("unranked", summary.agg(worst_rank).scalar())


def _with_trends(df: DataFrame, settings: FeatureSettings) -> DataFrame:
    """Fill missing historical ranks and add their ratios to the final rank. Teams without a final rank get nulls."""
    history_columns = [*HISTORY_RANKS, "avg_rank_pre"]
    numerators = {
        "rank_l31_delta": "avg_rank_l31",
        "rank_l61_delta": "avg_rank_l61",
        "rank_l91_delta": (
            "avg_rank_l91" if settings.true_oldest_trend else "avg_rank_l61"
        ),
        "avg_rank_exp": "avg_rank_pre",
    }
    return (
        fill_null_features(df, dict.fromkeys(history_columns, "unranked"), settings)
        .withColumns(
            {
                name: F.expr(f"if(avg_rank_c IS NULL, NULL, {name})")
                for name in history_columns
            }
        )
        .withColumns(
            {
                name: safe_divide(rank, "avg_rank_c", zero_by_zero="unranked")
                for name, rank in numerators.items()
            }
        )
    )


def with_rank_features(
    teams: DataFrame, rankings: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add the final ranks and ``TREND_FEATURES``.

    A team missing from the final rankings is treated as unranked even if it was ranked earlier, and
    gets the worst rank in every column, including the ratios.
    """
    summary = materialize_rank_summary(rankings, settings)
    return with_summarized_ranks(teams, summary, summary, settings)


def with_summarized_ranks(
    teams: DataFrame,
    summary: DataFrame,
    fill_from: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add rank features from a materialized ``summary``, filling nulls with the worst rank in ``fill_from``."""
    features = [*system_columns(settings), "avg_rank_c", *TREND_FEATURES]
    ranked = _with_trends(
        with_unranked_fill(
            teams.join(summary, TEAM_SEASON_KEYS, "left"), fill_from, settings
        ),
        settings,
    )
    return fill_null_features(
        ranked, dict.fromkeys(features, "unranked"), settings
    ).select(*teams.columns, *features)


def current_rank_pivot(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each team's final pre-tournament ranks: one column per trusted system, plus their mean.

    Duplicate and corrected ranks are averaged. If a system omits a team, the mean of the other systems is used.
    """
    return final_ranks(read_table(spark, data_dir, "rankings"), settings)


def rank_trends(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the ratios of each team's historical ranks to its final rank. A ratio above 1 means it improved.

    Only teams with a final rank are included. Missing historical ranks are filled with the worst rank.
    """
    summary = materialize_rank_summary(
        read_table(spark, data_dir, "rankings"), settings
    )
    ranked = with_unranked_fill(
        summary.where(F.col("avg_rank_c").isNotNull()), summary, settings
    )
    return _with_trends(ranked, settings).select(
        *TEAM_SEASON_KEYS, "avg_rank_c", *TREND_FEATURES
    )


def unranked_fill_by_season(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare the fill values for unranked teams: the worst rank per season and the worst rank overall."""
    ranked = final_ranks(read_table(spark, data_dir, "rankings"), settings)
    season_fills = materialize(
        ranked.groupBy("season").agg(
            F.count("*").alias("n_teams"), F.max("avg_rank_c").alias("season_fill")
        ),
        "worst-ranks",
    )
    return season_fills.withColumn(
        "overall_fill", season_fills.agg(F.max("season_fill")).scalar()
    )


def rank_trend_by_seasons(
    spark: SparkSession,
    data_dir: str,
    seasons_back: int = 3,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Compare each team's final rank with its mean final rank over the previous ``seasons_back`` seasons.

    Seasons in which the team was unranked are excluded, not filled. A delta above 1 means it improved.
    The lookback window can include seasons before ``settings.rank_seasons``.
    """
    lookback_window = (
        Window.partitionBy("team_id").orderBy("season").rangeBetween(-seasons_back, -1)
    )
    seasons = settings.rank_seasons
    lookback_settings = replace(
        settings, rank_seasons=Seasons(seasons.first - seasons_back, seasons.last)
    )
    return (
        final_ranks(read_table(spark, data_dir, "rankings"), lookback_settings)
        .select(
            *TEAM_SEASON_KEYS,
            "avg_rank_c",
            F.count("*").over(lookback_window).alias("n_seasons_before"),
            F.avg("avg_rank_c").over(lookback_window).alias("avg_rank_before"),
        )
        .where(seasons.contain())
        .withColumn("rank_before_delta", F.try_divide("avg_rank_before", "avg_rank_c"))
    )
