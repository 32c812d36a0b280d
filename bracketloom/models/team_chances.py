"""Store scored matchups once, clustered by team, so that team lookups avoid a full scan."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.analysis.register import get_distinct_team_ids
from bracketloom.features.seeds import best_seeds
from bracketloom.models.forecast import saved_model_scoring
from bracketloom.operators.joins import skew_safe_join
from bracketloom.settings import DEFAULT_SETTINGS, PREDICTION_SEASON, FeatureSettings
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.parquet_tables import write_clustered
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import resolve_output_folder

TEAM_CHANCES_TABLE = "team_chances"

# Default teams to look up in addition to the top seeds.
TRACKED_TEAM_IDS = (1124, 1228, 1417)

# Maximum number of ids to push down as a filter. More would touch most Parquet pages anyway, so they use a semi join.
MAX_FILTER_IDS = 1000

_CHANCES_SCHEMA = (
    "team_id bigint, match_id string, season int, opp_team_id bigint, opp_team_name string, played boolean, "
    "win_probability double"
)


def explode_by_team(scored_df: DataFrame, teams: DataFrame) -> DataFrame:
    """Explode each scored matchup into one row per team, with its win probability and opponent's registered name."""
    sides = scored_df.withColumn("is_h", F.explode(F.lit([True, False]))).selectExpr(
        "if(is_h, h_team_id, a_team_id) AS team_id",
        "match_id",
        "season",
        "if(is_h, a_team_id, h_team_id) AS opp_team_id",
        "played",
        "if(is_h, prediction, 1 - prediction) AS win_probability",
    )
    return skew_safe_join(
        sides,
        teams.selectExpr("team_id AS opp_team_id", "team_name AS opp_team_name"),
        ["opp_team_id"],
    )


def write_team_chances(scored_df: DataFrame, teams: DataFrame, path: str) -> None:
    """Overwrite ``path`` with all scored matchups, clustered by team. A team with many rows may span files."""
    write_clustered(explode_by_team(scored_df, teams), path, "team_id", "match_id")


def lookup_team_chances(
    spark: SparkSession, path: str, *id_sources: Iterable[int] | DataFrame
) -> DataFrame:
    """Read the stored matchups for the given teams without rescoring them.

    Ids come from iterables or DataFrame team columns and are deduplicated. An id without matchups returns no rows.
    """
    if not filesystem.is_output_complete(spark, path):
        raise SourceError(f"No scored matchups have been stored at {path}.")
    chances_df = spark.read.schema(_CHANCES_SCHEMA).parquet(path)
    ids_df = get_distinct_team_ids(spark, *id_sources)
    filter_ids = [team_id for (team_id,) in ids_df.take(MAX_FILTER_IDS + 1)]
    if len(filter_ids) > MAX_FILTER_IDS:
        return chances_df.join(ids_df, "team_id", "left_semi")
    return chances_df.where(F.col("team_id").isin(filter_ids))


def team_prediction_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    team_ids: Iterable[int] = TRACKED_TEAM_IDS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return win probabilities against each opponent for ``team_ids`` and the upcoming tournaments' top seeds.

    All ``saved_model_scoring`` output is stored as ``team_chances``; use ``lookup_team_chances`` to query other teams.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    path = f"{output_dir}/{TEAM_CHANCES_TABLE}"
    write_team_chances(
        saved_model_scoring(spark, data_dir, output_dir, settings),
        archive["teams"],
        path,
    )
    seeds = best_seeds(
        archive["bracket_entries"].where(F.col("season") == PREDICTION_SEASON), settings
    )
    return lookup_team_chances(
        spark, path, team_ids, seeds.where(F.col("tourn_seed") == 1)
    )
