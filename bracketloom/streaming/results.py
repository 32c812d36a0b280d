"""Streaming jobs for game results and box scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.box_scores import TOTALS, box_score_rates, unpivot_box_scores
from bracketloom.features.results import (
    compute_recent_form,
    unpivot_game_outcomes,
    summarize_results,
)
from bracketloom.functions.arithmetic import total
from bracketloom.matchups.comparison import join_team_features, with_expected_margins
from bracketloom.matchups.games import label_games
from bracketloom.matchups.modelling import EXAMPLE_COLUMNS
from bracketloom.operators.grouping import max_row_per_key
from bracketloom.settings import DEFAULT_SETTINGS, GAME_KEYS, TEAM_SEASON_KEYS
from bracketloom.sources.archive import Archive
from bracketloom.sources.workspace import materialize
from bracketloom.streaming.runner import (
    LiveTable,
    read_source_stream,
    run_available_batches,
    get_stream_folder,
)

_VERSION_COLUMNS = ["received_at", "row_id", "w_score", "l_score", "w_loc", "num_ot"]


def _compute_recent_form(played: DataFrame) -> DataFrame:
    """Compute recent form per team-season, retaining the games (up to ten) it is based on."""
    latest_games = F.collect_list(F.struct("day_num", "row_id", "win")).alias(
        "latest_games"
    )
    return compute_recent_form(
        played, DEFAULT_SETTINGS, F.max("day_num").alias("last_day_num"), latest_games
    )


def _merge_recent_form(versions: DataFrame) -> DataFrame:
    return _compute_recent_form(
        versions.select(*TEAM_SEASON_KEYS, F.inline("latest_games"))
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the full, most recently received row for each game, with ``n_versions`` summed across its rows."""
    return max_row_per_key(
        versions, GAME_KEYS, _VERSION_COLUMNS, F.sum("n_versions").alias("n_versions")
    )


def _aggregate_totals(
    df: DataFrame, winning_days: Column, losing_days: Column
) -> DataFrame:
    sum_exprs = [total(name).alias(name) for name in TOTALS]
    return df.groupBy(*TEAM_SEASON_KEYS).agg(
        winning_days.alias("winning_days"), losing_days.alias("losing_days"), *sum_exprs
    )


def _aggregate_side_totals(sides: DataFrame) -> DataFrame:
    return _aggregate_totals(
        sides,
        *[
            F.collect_set(F.when(F.col("win") == win, F.col("day_num")))
            for win in (1, 0)
        ],
    )


def _merge_totals(parts: DataFrame) -> DataFrame:
    distinct_days = [
        F.array_distinct(F.flatten(F.collect_list(name)))
        for name in ("winning_days", "losing_days")
    ]
    return _aggregate_totals(parts, *distinct_days)


SEASON_TOTALS = LiveTable("season_totals", _aggregate_side_totals, _merge_totals)
RECENT_FORM = LiveTable("recent_form", _compute_recent_form, _merge_recent_form)
CURRENT_GAMES = LiveTable("current_games", _get_latest_versions, _get_latest_versions)


def stream_season_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``season_totals`` table as box scores arrive.

    Each row stores a team-season's totals and its sets of winning and losing days, so repeated days count once.
    """
    totals_df = SEASON_TOTALS.keep_current(
        unpivot_box_scores(read_source_stream(spark, data_dir, "box_scores")),
        output_dir,
    )
    wins, losses = (
        F.size(name).cast("bigint") for name in ("winning_days", "losing_days")
    )
    return totals_df.select(
        *TEAM_SEASON_KEYS, (wins + losses).alias("games"), wins.alias("wins"), *TOTALS
    )


def stream_recent_form(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update the ``recent_form`` table as results arrive, even out of order.

    Each batch commits the team-seasons it changes, which can be read with the table's ``changed_since``. Each
    row stores its latest games, which is enough state to tell whether a late-arriving game falls in the window.
    """
    outcomes_df = unpivot_game_outcomes(
        read_source_stream(spark, data_dir, "regular_games")
    )
    return RECENT_FORM.keep_current(outcomes_df, output_dir).drop("latest_games")


def stream_game_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert games into a deduplicated live table, keeping the last received version and a version count."""
    versions = read_source_stream(spark, data_dir, "regular_games").withColumn(
        "n_versions", F.lit(1)
    )
    return CURRENT_GAMES.keep_current(versions, output_dir).drop("received_at")


def stream_labelled_matchups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append one labelled row of matchup features to the training table for each new tournament result.

    Team features are computed once per run, not once per batch. Missing feature values stay null.
    """
    archive = Archive(spark, data_dir)
    rates_df = box_score_rates(archive["box_scores"]).select(
        *TEAM_SEASON_KEYS, "win_perc", "ppg"
    )
    result_stats_df = summarize_results(archive["regular_games"]).select(
        *TEAM_SEASON_KEYS, "oppg", "pythag_wins"
    )
    team_features_df = materialize(
        rates_df.join(result_stats_df, TEAM_SEASON_KEYS, "full"), "key-features"
    )

    matchups_df = join_team_features(
        label_games(read_source_stream(spark, data_dir, "tourney_games")),
        team_features_df,
    )
    diff_exprs = [
        F.expr(f"h{name} - a{name} AS {name}_diff")
        for name in ("win_perc", "pythag_wins")
    ]
    examples_df = with_expected_margins(matchups_df, "exp_score").select(
        *EXAMPLE_COLUMNS, *diff_exprs, "exp_score"
    )

    folder = get_stream_folder(spark, output_dir, "labelled_matchups")
    run_available_batches(
        spark,
        examples_df.writeStream.format("parquet").option("path", f"{folder}/table"),
        folder,
    )
    return spark.read.schema(examples_df.schema).parquet(f"{folder}/table")
