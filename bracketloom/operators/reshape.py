"""Reshape DataFrames from wide to long format in a single scan."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.functions.constants import constant_array
from bracketloom.operators.joins import repartition_evenly

_COPIES_PER_STEP = 4096


def explode_game_sides(
    games: DataFrame,
    keep: Sequence[str] = (),
    own: Mapping[str, str] | None = None,
    opposing: Mapping[str, str] | None = None,
) -> DataFrame:
    """Explode each game into two rows: ``win`` is 1 for the winner and 0 for the loser.

    Every row has ``season``, ``team_id``, ``opp_team_id`` and the ``keep`` columns. ``own`` and
    ``opposing`` map additional output names to source columns without their ``w_`` or ``l_`` prefix.
    """
    own, opposing = {"team_id": "team_id", **(own or {})}, {
        "opp_team_id": "team_id",
        **(opposing or {}),
    }
    return games.selectExpr("*", "explode(array(1, 0)) AS win").selectExpr(
        "season",
        *keep,
        "win",
        *[
            f"if(win = 1, w_{source}, l_{source}) AS {name}"
            for name, source in own.items()
        ],
        *[
            f"if(win = 1, l_{source}, w_{source}) AS {name}"
            for name, source in opposing.items()
        ],
    )


def is_countable_game() -> Column:
    """Return a predicate that excludes the losing side of a team's game against itself, so the game counts once."""
    return F.expr("win = 1 OR team_id != opp_team_id")


def to_double_array(columns: Sequence[str]) -> Column:
    """Combine numeric columns into one array of doubles."""
    return F.expr(f"array({', '.join(f'double(`{name}`)' for name in columns)})")


def unpivot_numeric_columns(
    df: DataFrame,
    columns: Sequence[str],
    variable_column: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns to long format, with column names in ``variable_column`` and values in ``value``.

    Unlike ``DataFrame.unpivot``, this avoids per-column code generation, which matters with hundreds of columns.
    """
    long_df = df.select(
        *keep, F.posexplode(to_double_array(columns)).alias("_column", "value")
    )
    return long_df.select(
        *keep,
        constant_array(columns, "string")[F.col("_column")].alias(variable_column),
        "value",
    )


def replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive count in ``count_column``. Only rows with large counts are repartitioned."""
    is_large = F.col(count_column) > _COPIES_PER_STEP
    offsets = F.sequence(F.lit(0), F.col(count_column) - 1, F.lit(_COPIES_PER_STEP))
    chunks = repartition_evenly(
        df.where(is_large).withColumn("_start", F.explode(offsets))
    )
    chunks = chunks.withColumn(
        count_column,
        F.least(F.col(count_column) - F.col("_start"), F.lit(_COPIES_PER_STEP)),
    ).drop("_start")
    copies = F.explode(F.array_repeat(F.lit(0), F.col(count_column).cast("int")))
    return (
        df.where(~is_large)
        .unionByName(chunks)
        .withColumn("_copy", copies)
        .drop(count_column, "_copy")
    )
