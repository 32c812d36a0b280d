"""Features from regular-season final scores: close games, recent form and points allowed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketloom.features.box_scores import box_score_rates
from bracketloom.features.spine import (
    fill_null_features,
    tournament_teams,
    join_feature_block,
)
from bracketloom.functions.arithmetic import safe_divide, total
from bracketloom.functions.basketball import pythagorean
from bracketloom.operators.reshape import is_countable_game, explode_game_sides
from bracketloom.settings import DEFAULT_SETTINGS, TEAM_SEASON_KEYS, FeatureSettings
from bracketloom.sources.archive import Archive, TableProvider, read_table
from bracketloom.sources.workspace import materialize

RESULT_FEATURES = [
    "close_win_perc",
    "win_perc_l10",
    "oppg",
    "pythag_wins",
    "ppg_oppg_ratio",
]


def unpivot_game_scores(games: DataFrame, *keep_columns: str) -> DataFrame:
    """Unpivot games to one row per team and game, with ``points`` and ``opp_points``."""
    return explode_game_sides(
        games, keep_columns, own={"points": "score"}, opposing={"opp_points": "score"}
    )


def _is_close_game(settings: FeatureSettings) -> Column:
    return F.expr(f"bigint(w_score) - l_score <= {settings.close_margin} OR num_ot > 0")


def summarize_results(
    games: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Aggregate scoring and close-game statistics per team-season in one pass. Null scores count as 0."""
    totals = (
        unpivot_game_scores(
            games.withColumn("close", _is_close_game(settings)), "close"
        )
        .groupBy(*TEAM_SEASON_KEYS)
        .agg(
            F.count_if(is_countable_game()).alias("games"),
            total("points").alias("points"),
            total("opp_points").alias("opp_points"),
            F.expr("count_if(close AND win = 1) AS close_wins"),
            F.expr("count_if(close AND win = 0) AS close_losses"),
        )
    )
    return totals.withColumns(
        {
            "oppg": F.expr("opp_points / games"),
            "pythag_wins": pythagorean(
                "points", "opp_points", settings.pythag_exponent
            ),
            "close_win_perc": F.expr(
                "try_divide(close_wins, close_wins + close_losses)"
            ),
        }
    )


def unpivot_game_outcomes(games: DataFrame) -> DataFrame:
    """Unpivot games to one row per team and game, keeping the sort keys. A team playing itself counts as one win."""
    return (
        explode_game_sides(games, keep=["day_num", "row_id"])
        .where(is_countable_game())
        .drop("opp_team_id")
    )


def compute_recent_form(
    team_games: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute each team-season's win record and any ``extra_aggs`` over its latest games.

    Spark applies the window limit before the shuffle, so each task emits at most ``settings.form_games`` rows per group.
    """
    # Put the hash first so that the sort prefix alone distinguishes nearly all team-seasons.
    partition_keys = ["team_hash", *TEAM_SEASON_KEYS]
    recency_window = Window.partitionBy(*partition_keys).orderBy(
        F.desc("day_num"), F.desc("row_id")
    )
    denominator = (
        F.col("games_l10")
        if settings.form_by_games_played
        else F.lit(settings.form_games)
    )
    return (
        team_games.withColumn("team_hash", F.xxhash64(*TEAM_SEASON_KEYS))
        .withColumn("recency", F.row_number().over(recency_window))
        .where(F.col("recency") <= settings.form_games)
        .groupBy(*partition_keys)
        .agg(
            F.count("*").alias("games_l10"), F.sum("win").alias("wins_l10"), *extra_aggs
        )
        .withColumn("win_perc_l10", F.col("wins_l10") / denominator)
        .drop("team_hash")
    )


def with_scoring(
    teams: DataFrame,
    summary: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    fill_from: DataFrame | None = None,
) -> DataFrame:
    """Join a results summary, filling nulls in oppg and pythag_wins with their overall means.

    The means are retained in the ``means`` struct and come from ``fill_from`` if it is provided.
    Otherwise ``summary`` is read twice, so materialize it first.
    """
    imputed_columns = ("oppg", "pythag_wins")
    fill_source = summary if fill_from is None else fill_from
    means = fill_source.agg(
        F.struct(
            *[F.expr(f"coalesce(avg({name}), 0) AS {name}") for name in imputed_columns]
        )
    )
    teams = teams.join(summary, TEAM_SEASON_KEYS, "left").withColumn(
        "means", means.scalar()
    )
    return fill_null_features(
        teams, {name: f"means.{name}" for name in imputed_columns}, settings
    )


def materialize_results_summary(
    tables: TableProvider, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Materialize the results summary for all seasons so that computing its means does not rescan the games."""
    return materialize(
        summarize_results(tables["regular_games"], settings), "results-summary"
    )


def with_result_features(
    teams: DataFrame,
    tables: TableProvider,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add ``RESULT_FEATURES``, with nulls filled, to team-seasons that already have ``ppg``.

    Following the established definition, a team without games gets the mean oppg as its ``win_perc_l10``,
    even though that is not a win rate. Override this in ``settings.fills``.
    """
    form = compute_recent_form(unpivot_game_outcomes(tables["regular_games"]), settings)
    joined = with_summarized_results(
        teams.join(form, TEAM_SEASON_KEYS, "left"),
        materialize_results_summary(tables, settings),
        settings,
    )
    return joined.select(*teams.columns, *RESULT_FEATURES)


def with_summarized_results(
    teams: DataFrame, summary: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``RESULT_FEATURES`` from a materialized all-season summary. One input must already have ``win_perc_l10``."""
    fill_values = {"close_win_perc": 0.0, "win_perc_l10": "means.oppg"}
    filled = fill_null_features(
        with_scoring(teams, summary, settings), fill_values, settings
    )
    return filled.withColumn("ppg_oppg_ratio", safe_divide("ppg", "oppg"))


def with_ppg(
    teams: DataFrame,
    tables: TableProvider,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add points per game from the box scores, defaulting to 0 for teams without any."""
    return join_feature_block(
        teams,
        box_score_rates(tables["box_scores"]).select(*TEAM_SEASON_KEYS, "ppg"),
        settings,
    )


def close_game_rate(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each team-season's record in games decided in overtime or by at most ``settings.close_margin`` points.

    Teams without a close game are omitted. Duplicate rows are counted.
    """
    close_games = read_table(spark, data_dir, "regular_games").where(
        _is_close_game(settings)
    )
    return summarize_results(close_games, settings).select(
        *TEAM_SEASON_KEYS, "close_wins", "close_losses", "close_win_perc"
    )


def recent_form(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each team-season's record over its last ``settings.form_games`` games. Duplicate rows are counted."""
    return compute_recent_form(
        unpivot_game_outcomes(read_table(spark, data_dir, "regular_games")), settings
    )


def points_allowed(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return points scored, points allowed and Pythagorean win expectation for each team-season."""
    summary = summarize_results(read_table(spark, data_dir, "regular_games"), settings)
    return summary.select(
        *TEAM_SEASON_KEYS, "games", "points", "opp_points", "oppg", "pythag_wins"
    )


def opponent_features(
    spark: SparkSession, data_dir: str, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the five final-score features for tournament teams, with nulls filled."""
    tables = Archive(spark, data_dir)
    teams = tournament_teams(tables, settings.stats_seasons, settings.include_entrants)
    return with_result_features(
        with_ppg(teams, tables, settings), tables, settings
    ).drop("ppg")
