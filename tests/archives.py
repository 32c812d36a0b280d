"""Helpers for building small test archives from inline rows."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from bracketloom.sources.schemas import SCHEMAS

_COLUMN_DEFAULTS = {
    "season": 2020,
    "league_id": 1,
    "received_at": datetime(2020, 3, 1),
    "folder": "desk",
    "stage": 2,
}


def make_game(
    winner: int, loser: int, day: int = 1, score: tuple = (70, 60), **overrides
) -> dict:
    """Build a row for any of the game tables."""
    return {
        "w_team_id": winner,
        "l_team_id": loser,
        "day_num": day,
        "w_score": score[0],
        "l_score": score[1],
        **overrides,
    }


def rank(
    system: str, team: int, position: int | None, day: int = 133, **overrides
) -> dict:
    """Build a row for the rankings table."""
    return {
        "system_name": system,
        "team_id": team,
        "ordinal_rank": position,
        "ranking_day_num": day,
        **overrides,
    }


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with a source table's schema. Missing columns get sequential ids, defaults or nulls."""
    rows_with_defaults = [
        {**_COLUMN_DEFAULTS, "row_id": row_number, "file_id": row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(rows_with_defaults, to_arrow_schema(SCHEMAS[name]))


def write_archive(folder: Path, **tables: list[dict]) -> str:
    """Write an archive and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
