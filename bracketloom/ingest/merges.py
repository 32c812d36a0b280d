"""Incrementally merge later deliveries into stored tables, writing only the incoming data.

A job runs the initial load only if its ``output_dir`` has no table yet. A rerun merges into the existing table,
so it never reverts an earlier merge, even if it fails partway through.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.results import unpivot_game_scores
from bracketloom.functions.arithmetic import total
from bracketloom.ingest.formats import GAME_FILES
from bracketloom.ingest.loading import load_stage
from bracketloom.operators.grouping import max_row_per_key
from bracketloom.operators.joins import repartition_by_range
from bracketloom.operators.reshape import is_countable_game
from bracketloom.session import run_concurrently
from bracketloom.settings import GAME_KEYS, TEAM_SEASON_KEYS
from bracketloom.sources.archive import read_table
from bracketloom.sources.season_table import MAX_PARTS, SeasonTable
from bracketloom.sources.workspace import resolve_output_folder

# Start dates of this year's deliveries.
RANKINGS_CUTOFF = datetime(2021, 7, 1)
RESULTS_CUTOFF = datetime(2022, 1, 1)

GAME_VALUES = ["w_score", "l_score", "num_ot"]
RANK_KEYS = ["season", "ranking_day_num", "system_name", "team_id"]
SCORING_SUMS = ["games", "points", "opp_points"]


def received_before(cut_off: datetime) -> Column:
    """Return whether a row was received before a UTC cutoff, regardless of the session time zone."""
    return F.col("received_at") < F.lit(cut_off.isoformat()).cast("timestamp_ntz")


def deduplicate_stage_games(games: DataFrame, stage: int, merge: int) -> DataFrame:
    """Deduplicate a stage's games, keeping the row with the greatest values, and convert to the stored schema."""
    report = F.struct(
        F.lit(stage).alias("stage"),
        F.lit(merge).alias("merge"),
        F.struct(*GAME_VALUES).alias("result"),
    )
    return max_row_per_key(games, GAME_KEYS, GAME_VALUES).select(
        *GAME_KEYS, F.array(report).alias("reports")
    )


def latest_reports(games: DataFrame) -> DataFrame:
    """Return each game's most recently merged report per stage, in descending stage order."""
    reports = F.sort_array(F.flatten(F.collect_list("reports")), asc=False).alias(
        "reports"
    )
    latest_per_stage = F.filter(
        "reports",
        lambda report, i: ~report.stage.eqNullSafe(F.get("reports", i - 1).stage),
    )
    return (
        games.groupBy(*GAME_KEYS).agg(reports).withColumn("reports", latest_per_stage)
    )


def merge_games(table: SeasonTable, updates: DataFrame, stage: int) -> DataFrame:
    """Upsert a stage's loaded rows into the games table; return all games with their change type for that stage."""
    table.merge(deduplicate_stage_games(updates, stage, table.version().number))
    table.compact(MAX_PARTS)
    latest = F.get("reports", 0)
    previous = F.get("reports", 1)
    change_type = (
        F.when(latest.stage != stage, "retained")
        .when(previous.isNull(), "inserted")
        .when(previous.result == latest.result, "unchanged")
        .otherwise("updated")
    )
    value_cols = [latest.result[name].alias(name) for name in GAME_VALUES]
    return table.read().select(
        *GAME_KEYS, *value_cols, change_type.alias("change_type")
    )


def newest_ranks(rankings: DataFrame) -> DataFrame:
    """Return the latest received version of each rank, breaking ties by the best non-null rank."""
    latest = max_row_per_key(
        rankings, RANK_KEYS, ["received_at", F.expr("~ordinal_rank AS inverted_rank")]
    )
    return latest.selectExpr(
        *RANK_KEYS, "~inverted_rank AS ordinal_rank", "received_at"
    )


def added_scoring(figures: DataFrame) -> DataFrame:
    """Sum the scoring metrics per team-season, keeping the latest ``received_at``."""
    sums = [total(name).alias(name) for name in SCORING_SUMS]
    return figures.groupBy(*TEAM_SEASON_KEYS).agg(
        *sums, F.max("received_at").alias("received_at")
    )


def _aggregate_scoring(games: DataFrame) -> DataFrame:
    return added_scoring(
        unpivot_game_scores(games, "received_at").withColumn(
            "games", is_countable_game().cast("int")
        )
    )


def stage_upsert_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the second delivery of results into the first, labelling each game with its change type.

    A game is ``inserted``, ``updated``, ``unchanged`` or, if absent from the second delivery, ``retained``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    files = read_table(spark, data_dir, "source_files")
    table = SeasonTable(spark, f"{output_dir}/games", latest_reports)
    stages = (2,) if table.version().number else (1, 2)
    *initial_loads, updates = run_concurrently(
        spark, [partial(load_stage, files, GAME_FILES, n, output_dir) for n in stages]
    )
    for games in initial_loads:
        table.merge(deduplicate_stage_games(games, stage=1, merge=0))
    return merge_games(table, updates, stage=2)


def ranking_corrections_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = RANKINGS_CUTOFF,
) -> DataFrame:
    """Maintain one current rank per list and team by upserting later rows into those received before a cutoff.

    A correction to null overwrites the stored rank. The merge is idempotent.
    """
    rankings = read_table(spark, data_dir, "rankings")
    table = SeasonTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/ranks", newest_ranks
    )

    def upsert_ranks(batch: DataFrame) -> None:
        # Duplicate keys are rare, so map-side aggregation gains nothing. One shuffle serves deduplication and the write.
        table.merge(
            newest_ranks(repartition_by_range(batch, RANK_KEYS)), is_placed=True
        )

    if not table.version().number:
        upsert_ranks(rankings.where(received_before(cut_off)))
    upsert_ranks(rankings.where(~received_before(cut_off)))
    table.compact(MAX_PARTS)
    return table.read().select(
        *RANK_KEYS,
        "ordinal_rank",
        (~received_before(cut_off)).alias("from_new_delivery"),
    )


def points_allowed_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cut_off: datetime = RESULTS_CUTOFF,
) -> DataFrame:
    """Incrementally refresh scoring metrics by adding new games to the stored totals.

    Games received before the cutoff form the initial load. ``refreshed`` flags team-seasons affected by later games.
    A game is new if the table hasn't processed its row id, regardless of when it was received.
    """
    games = read_table(spark, data_dir, "regular_games")
    table = SeasonTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/scoring", added_scoring
    )
    if not table.version().number:
        table.merge_unseen(games.where(received_before(cut_off)), _aggregate_scoring)
    table.merge_unseen(games, _aggregate_scoring)
    table.compact(MAX_PARTS)
    return table.read().select(
        *TEAM_SEASON_KEYS,
        *SCORING_SUMS,
        (F.col("opp_points") / F.col("games")).alias("oppg"),
        (~received_before(cut_off)).alias("refreshed"),
    )
