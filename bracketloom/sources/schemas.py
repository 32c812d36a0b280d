"""Schema definitions for the source tables.

The prefixes ``w_`` and ``l_`` mean winner and loser. ``row_id`` is unique within a table and
is the tiebreaker in every ordering. Timestamps are in UTC, stored without a time zone.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
TEXT = StringType()
TIME = TimestampNTZType()

# Statistics recorded for each team in a box score.
BOX_SCORE_STATS = (
    "fgm",
    "fga",
    "fgm3",
    "fga3",
    "ftm",
    "fta",
    "or",
    "dr",
    "ast",
    "to",
    "stl",
    "blk",
    "pf",
)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_GAME_RESULT_FIELDS = {
    "row_id": BIGINT,
    "season": INT,
    "day_num": INT,
    "w_team_id": BIGINT,
    "w_score": INT,
    "l_team_id": BIGINT,
    "l_score": INT,
    "w_loc": TEXT,
    "num_ot": INT,
}

SCHEMAS = {
    "teams": _build_schema(
        team_id=BIGINT,
        league_id=BIGINT,
        team_name=TEXT,
        first_season=INT,
        last_season=INT,
    ),
    "regular_games": _build_schema(**_GAME_RESULT_FIELDS, received_at=TIME),
    "box_scores": _build_schema(
        **_GAME_RESULT_FIELDS,
        **{f"{side}_{stat}": INT for side in "wl" for stat in BOX_SCORE_STATS},
    ),
    "tourney_games": _build_schema(**_GAME_RESULT_FIELDS, league_id=BIGINT),
    "conf_games": _build_schema(
        row_id=BIGINT,
        season=INT,
        league_id=BIGINT,
        conf_abbrev=TEXT,
        day_num=INT,
        w_team_id=BIGINT,
        l_team_id=BIGINT,
    ),
    "bracket_entries": _build_schema(
        season=INT, league_id=BIGINT, bracket_code=TEXT, team_id=BIGINT
    ),
    "bracket_slots": _build_schema(
        slot_id=BIGINT,
        season=INT,
        league_id=BIGINT,
        round_num=INT,
        top_code=TEXT,
        top_slot_id=BIGINT,
        bottom_code=TEXT,
        bottom_slot_id=BIGINT,
    ),
    "team_coaches": _build_schema(
        row_id=BIGINT,
        season=INT,
        team_id=BIGINT,
        first_day_num=INT,
        last_day_num=INT,
        coach_name=TEXT,
    ),
    "rankings": _build_schema(
        season=INT,
        ranking_day_num=INT,
        system_name=TEXT,
        team_id=BIGINT,
        ordinal_rank=INT,
        received_at=TIME,
    ),
    "source_files": _build_schema(
        file_id=BIGINT, folder=TEXT, stage=INT, file_name=TEXT, content=BinaryType()
    ),
}

# Tables of per-season team data, used to build the features.
SEASON_TABLES = (
    "tourney_games",
    "conf_games",
    "box_scores",
    "regular_games",
    "team_coaches",
    "bracket_entries",
    "rankings",
)

# Schema columns that no feature depends on. A source may omit them.
OPTIONAL_COLUMNS = {
    "teams": {"league_id", "first_season", "last_season"},
    "regular_games": {"w_loc", "received_at"},
    "box_scores": {"row_id", "w_loc", "num_ot"},
    "tourney_games": {"w_score", "l_score", "w_loc", "num_ot", "league_id"},
    "team_coaches": {"first_day_num", "last_day_num"},
    "rankings": {"received_at"},
}


class SourceError(Exception):
    """Raised when a source or one of its required columns is missing."""

    @classmethod
    def missing(cls, name: str, path: str) -> SourceError:
        return cls(f"Source {name} is missing: there is no {path}.")


def require_columns(name: str, path: str, actual_columns: Iterable[str]) -> None:
    """Raise a ``SourceError`` if the source is missing any required column."""
    present_or_optional = {*actual_columns, *OPTIONAL_COLUMNS.get(name, ())}
    missing = [
        column for column in SCHEMAS[name].names if column not in present_or_optional
    ]
    if missing:
        raise SourceError(
            f"Source {name} at {path} lacks the columns {', '.join(missing)}."
        )
