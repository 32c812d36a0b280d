"""Define the file formats that reporting desks deliver, and parse their lines into typed rows."""

from __future__ import annotations

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.functions.csv_text import (
    fields_of,
    is_utf8,
    split_lines,
    parse_integer,
)
from bracketloom.operators.joins import repartition_evenly


@dataclass(frozen=True)
class Field:
    """A column definition. Key fields must be non-empty in every line; other empty fields become null.

    A file missing a required (``needed``) column is skipped; a missing optional column is filled with nulls.
    """

    heading: str
    name: str
    data_type: str
    key: bool = True
    needed: bool = True

    def value(self, raw_value: Column) -> Column:
        """Parse a raw string as the field's type, returning null if it is empty or invalid."""
        return (
            F.nullif(raw_value, F.lit(""))
            if self.data_type == "string"
            else parse_integer(raw_value, self.data_type)
        )


@dataclass(frozen=True)
class FileFormat:
    """The declared schema for files of a given name. Columns may be in any order, and extra columns are allowed."""

    table: str
    fields: tuple[Field, ...]

    @property
    def file_name(self) -> str:
        return f"{self.table}.csv"

    @property
    def headings(self) -> list[str]:
        """The column names required in a file's header."""
        return [field.heading for field in self.fields if field.needed]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]


_SEASON = Field("Season", "season", "int")
_TEAM = Field("TeamID", "team_id", "bigint")
_LEAGUE = Field("LeagueID", "league_id", "bigint")

GAME_FILES = FileFormat(
    "regular_games",
    (
        _SEASON,
        Field("DayNum", "day_num", "int"),
        Field("WTeamID", "w_team_id", "bigint"),
        Field("WScore", "w_score", "int", key=False),
        Field("LTeamID", "l_team_id", "bigint"),
        Field("LScore", "l_score", "int", key=False),
        Field("NumOT", "num_ot", "int", key=False),
    ),
)
RANKING_FILES = FileFormat(
    "rankings",
    (
        _SEASON,
        Field("RankingDayNum", "ranking_day_num", "int"),
        Field("SystemName", "system_name", "string"),
        _TEAM,
        Field("OrdinalRank", "ordinal_rank", "int", key=False),
    ),
)
COACH_FILES = FileFormat(
    "team_coaches",
    (_SEASON, _TEAM, Field("CoachName", "coach_name", "string", key=False)),
)
BRACKET_FILES = FileFormat(
    "bracket_entries",
    (
        _SEASON,
        Field("BracketCode", "bracket_code", "string", key=False),
        _TEAM,
        _LEAGUE,
    ),
)
TEAM_FILES = FileFormat(
    "teams",
    (
        _TEAM,
        replace(_LEAGUE, key=False, needed=False),
        Field("TeamName", "team_name", "string", key=False),
    ),
)
SPELLING_FILES = FileFormat(
    "team_spellings",
    (Field("TeamNameSpelling", "spelling", "string", key=False), _TEAM),
)

# Formats that each stage must include to build the features and forecasts.
FILE_FORMATS = (GAME_FILES, RANKING_FILES, COACH_FILES, BRACKET_FILES, TEAM_FILES)

FILE_KEYS = ["file_id", "folder", "stage"]

LINES_PER_CHUNK = 2000


def split_file_contents(files: DataFrame) -> DataFrame:
    """Replace each file's content with its ``header`` fields, data ``lines`` and file-level error, ``fault``.

    ``fault`` is ``not_utf8``, ``empty`` or null. A file with an error has no header or lines.
    """
    lines = F.col("lines")
    is_empty = F.size(lines) == 0
    return (
        files.withColumn("lines", split_lines(F.col("content")))
        .withColumns(
            {
                "fault": F.when(~is_utf8(F.col("content")), "not_utf8").when(
                    is_empty, "empty"
                ),
                "header": F.when(is_empty, lines).otherwise(fields_of(F.get(lines, 0))),
                "lines": F.slice(lines, 2, F.size(lines)),
            }
        )
        .drop("content")
    )


def chunk_lines(lines: Column) -> Column:
    """Split lines into chunks of up to ``LINES_PER_CHUNK``. Empty input yields one empty chunk."""
    starts = F.sequence(
        F.lit(1), F.greatest(F.size(lines), F.lit(1)), F.lit(LINES_PER_CHUNK)
    )
    return F.transform(starts, lambda start: F.slice(lines, start, LINES_PER_CHUNK))


def parse_files(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Parse and validate the lines of the files that match the format's file name.

    Returns one row per data line, and one with a null ``raw_line`` for each skipped or header-only
    file. ``fault`` holds the reason a file is skipped and ``flaw`` the reason a line is rejected.
    Lines are repartitioned in chunks so that large files are parsed in parallel.
    """
    positions = F.array(
        *[
            F.array_position("header", field.heading).cast("int")
            for field in file_format.fields
        ]
    )
    has_missing_column = (
        F.size(F.array_except(F.lit(file_format.headings), "header")) > 0
    )
    chunks = (
        split_file_contents(files.where(F.col("file_name") == file_format.file_name))
        .withColumns({"positions": positions, "width": F.size("header")})
        .withColumn(
            "fault", F.coalesce("fault", F.when(has_missing_column, "missing_column"))
        )
        .withColumn(
            "chunk",
            F.explode_outer(F.when(F.isnull("fault"), chunk_lines(F.col("lines")))),
        )
        .select(*FILE_KEYS, "fault", "positions", "width", "chunk")
    )
    lines = repartition_evenly(chunks).withColumn("raw_line", F.explode_outer("chunk"))
    lines = lines.withColumn("texts", fields_of(F.col("raw_line")))
    raw_values = {
        field: F.get("texts", F.col("positions")[index] - 1)
        for index, field in enumerate(file_format.fields)
    }
    has_missing_key = reduce(
        operator.or_, [raw == "" for field, raw in raw_values.items() if field.key]
    )
    has_bad_number = reduce(
        operator.or_,
        [(raw != "") & F.col(field.name).isNull() for field, raw in raw_values.items()],
    )
    reject_reason = (
        F.when(F.array_size("texts") != F.col("width"), "field_count")
        .when(has_missing_key, "missing_key")
        .when(has_bad_number, "bad_number")
    )
    parsed = lines.withColumns(
        {field.name: field.value(raw) for field, raw in raw_values.items()}
    )
    return parsed.select(
        *FILE_KEYS,
        "fault",
        "raw_line",
        reject_reason.alias("flaw"),
        *file_format.columns,
    )


def _is_valid_line() -> Column:
    return F.col("raw_line").isNotNull() & F.col("flaw").isNull()


def loaded_rows(parsed: DataFrame, file_format: FileFormat) -> DataFrame:
    """Return the typed values of the valid lines, with their file_id."""
    return parsed.where(_is_valid_line()).select("file_id", *file_format.columns)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the skipped files and rejected lines, with the reason for each."""
    reason = F.coalesce("fault", "flaw")
    return parsed.where(reason.isNotNull()).select(
        "file_id", "stage", reason.alias("reason"), "raw_line"
    )


def build_load_log(parsed: DataFrame) -> DataFrame:
    """Return one row per file, with its status and counts of loaded and rejected lines."""
    return parsed.groupBy(
        *FILE_KEYS, F.coalesce("fault", F.lit("loaded")).alias("status")
    ).agg(
        F.count_if(_is_valid_line()).alias("n_loaded"),
        F.count("flaw").alias("n_rejected"),
    )
