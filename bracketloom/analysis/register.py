"""Look up team names for the team IDs in feature and prediction files."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.matchups.games import team_id_columns
from bracketloom.session import create_small_df
from bracketloom.settings import PREDICTION_SEASON
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SourceError

# Default team IDs to look up in addition to a season's entrants.
DEFAULT_TEAM_IDS = (1246, 1211, 1211)


def get_distinct_team_ids(
    spark: SparkSession, *id_sources: Iterable[int] | DataFrame
) -> DataFrame:
    """Return the distinct, non-null ``team_id`` values from iterables of IDs or the team ID columns of DataFrames."""

    def extract_ids(source: Iterable[int] | DataFrame) -> DataFrame:
        if not isinstance(source, DataFrame):
            return create_small_df(spark, zip(source), "team_id bigint")
        if not team_id_columns(source):
            raise SourceError(
                "The table of ids has no column whose name ends in team_id."
            )
        return source.select(
            F.explode(F.array(*team_id_columns(source)).cast("array<bigint>")).alias(
                "team_id"
            )
        )

    return (
        reduce(DataFrame.union, map(extract_ids, id_sources), extract_ids([]))
        .dropna()
        .distinct()
    )


def find_teams(teams: DataFrame, *id_sources: Iterable[int] | DataFrame) -> DataFrame:
    """Filter ``teams`` to the IDs that ``get_distinct_team_ids`` extracts from ``id_sources``."""
    return teams.join(
        get_distinct_team_ids(teams.sparkSession, *id_sources), "team_id", "left_semi"
    )


def team_lookup(
    spark: SparkSession,
    data_dir: str,
    team_ids: Iterable[int] = DEFAULT_TEAM_IDS,
    season: int = PREDICTION_SEASON,
) -> DataFrame:
    """Return the rows of the teams table for ``team_ids`` and for all tournament entrants in ``season``."""
    tables = Archive(spark, data_dir)
    return find_teams(
        tables["teams"],
        team_ids,
        tables["bracket_entries"].where(F.col("season") == season),
    )
