"""Fuzzy matching of team names by edit distance."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketloom.functions.csv_text import as_utf8
from bracketloom.ingest.formats import SPELLING_FILES, TEAM_FILES, FileFormat
from bracketloom.ingest.loading import load_files
from bracketloom.operators.edit_distance import edit_distance_join
from bracketloom.operators.joins import skew_safe_join
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.sources.archive import Archive
from bracketloom.sources.workspace import materialize, resolve_output_folder

MAX_EDIT_DISTANCE = 2
MAX_TEAM_MATCHES = 3

# Parse only the required fields, so that a name still loads when its league data is invalid.
_TEAM_NAME_FILES = replace(
    TEAM_FILES, fields=tuple(field for field in TEAM_FILES.fields if field.needed)
)


def _normalize_name(name_col: str) -> Column:
    """Lowercase and trim a name, returning null if it is blank. Accents are preserved."""
    return F.nullif(F.lower(F.trim(name_col)), F.lit(""))


def fuzzy_match_teams(
    spellings: DataFrame,
    team_names: DataFrame,
    max_distance: int = MAX_EDIT_DISTANCE,
    max_matches: int = MAX_TEAM_MATCHES,
) -> DataFrame:
    """Join each ``spelling`` to its closest teams in ``team_names`` (team_id, team_name), up to ``max_matches``.

    ``distance`` is the minimum edit distance over a team's names and is at most ``max_distance``. ``position`` ranks
    matches from 1, with ties broken by the lower team ID. An unmatched spelling keeps one row with position 0; null
    and blank spellings are dropped.
    """
    queries = spellings.withColumn("query", _normalize_name("spelling")).where(
        F.col("query").isNotNull()
    )
    name_lookup = (
        team_names.select("team_id", _normalize_name("team_name").alias("name"))
        .dropna()
        .distinct()
    )
    # When teams share a name, only the lowest max_matches IDs can be top matches through it, so prune the rest.
    rank_within_name = F.row_number().over(
        Window.partitionBy("name").orderBy("team_id")
    )
    name_lookup = materialize(
        name_lookup.withColumn("namesake", rank_within_name).where(
            F.col("namesake") <= max_matches
        ),
        "team-names",
    )

    candidates = edit_distance_join(
        queries.select("query"), name_lookup.select("name"), max_distance
    ).join(name_lookup, "name")
    distances = candidates.groupBy("query", "team_id").agg(
        F.min("distance").alias("distance")
    )
    match_rank = F.row_number().over(
        Window.partitionBy("query").orderBy("distance", "team_id")
    )
    top_matches = distances.withColumn("position", match_rank).where(
        F.col("position") <= max_matches
    )
    match_results = skew_safe_join(queries, top_matches, ["query"]).fillna(
        0, ["position"]
    )
    return match_results.select(*spellings.columns, "position", "team_id", "distance")


def _load_names(
    archive: Archive, file_format: FileFormat, output_dir: str
) -> DataFrame:
    """Load the files of ``file_format`` from all stages, transcoding non-UTF-8 files so their names are not lost."""
    files = archive["source_files"].withColumn("content", as_utf8(F.col("content")))
    return load_files(files, file_format, f"{output_dir}/names/{file_format.table}")


def known_names(archive: Archive, output_dir: str) -> DataFrame:
    """Return all (team_id, team_name) rows from the teams table and the raw team files."""
    ingested_names = _load_names(archive, _TEAM_NAME_FILES, output_dir).select(
        "team_id", "team_name"
    )
    return ingested_names.unionByName(archive["teams"].select("team_id", "team_name"))


def find_teams_by_name(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str],
    output_dir: str | None = None,
    max_distance: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Match each of ``names`` against the archive's teams using ``fuzzy_match_teams``."""
    team_names = known_names(
        Archive(spark, data_dir), resolve_output_folder(spark, output_dir)
    )
    return fuzzy_match_teams(
        create_small_df(spark, zip(dict.fromkeys(names)), "spelling string"),
        team_names,
        max_distance,
    )


def team_name_matching(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match each spelling in the source files to its three closest teams within an edit distance of two.

    The source's team ID is returned as ``given_team_id`` and is not used for matching. Non-UTF-8 files are decoded
    as Windows-1252. Skipped files and rejected lines are written to quarantine tables under ``names``.
    """
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    load_tasks = [
        partial(_load_names, archive, SPELLING_FILES, output_dir),
        partial(known_names, archive, output_dir),
    ]
    spellings, team_names = run_concurrently(spark, load_tasks)
    return fuzzy_match_teams(
        spellings.select(
            "spelling", F.col("team_id").alias("given_team_id")
        ).distinct(),
        team_names,
    )
