"""Box-score season totals and the rate statistics used to compare teams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bracketloom.functions.arithmetic import safe_divide
from bracketloom.operators.grouping import aggregate_with_distinct_counts
from bracketloom.operators.reshape import explode_game_sides
from bracketloom.settings import TEAM_SEASON_KEYS
from bracketloom.sources.archive import read_table
from bracketloom.sources.schemas import BOX_SCORE_STATS

_TOTAL_NAMES = {
    "score": "total_score",
    "or": "orb",
    "dr": "drb",
    "to": "tov",
    "pf": "fouls",
}

# Maps each season total column to the box-score statistic it sums.
TOTALS = {_TOTAL_NAMES.get(stat, stat): stat for stat in ("score", *BOX_SCORE_STATS)}

# Maps each rate to its (numerator, denominator) SQL expressions over the season totals.
RATES = {
    "win_perc": ("wins", "games"),
    "ppg": ("total_score", "games"),
    "fg_perc": ("fgm", "fga"),
    "fg3_perc": ("fgm3", "fga3"),
    "ft_perc": ("ftm", "fta"),
    "rb_pg": ("orb + drb", "games"),
    "orb_pg": ("orb", "games"),
    "drb_pg": ("drb", "games"),
    "apg": ("ast", "games"),
    "ast_tov": ("ast", "tov"),
    "tov_pg": ("tov", "games"),
    "stl_pg": ("stl", "games"),
    "second_chance": ("stl + orb", "tov"),
    "p_fgm_ast": ("ast", "fgm"),
    "blk_pg": ("blk", "games"),
    "blk_to_fouls": ("blk", "fouls"),
    "fouls_pg": ("fouls", "games"),
    "tsp": ("total_score", "2 * (fga + 0.44D * fta)"),
}


def unpivot_box_scores(box_scores_df: DataFrame) -> DataFrame:
    """Unpivot box scores to one row per team and game, with the team's statistics named as in ``TOTALS``."""
    return explode_game_sides(box_scores_df, keep=["day_num"], own=TOTALS)


def sum_box_scores(box_scores_df: DataFrame) -> DataFrame:
    """Sum box scores per team-season. Wins and losses count distinct days, and ``games`` is their sum."""
    outcome_conditions = {"wins": "win = 1", "losses": "win = 0"}
    totals_df = aggregate_with_distinct_counts(
        unpivot_box_scores(box_scores_df),
        TEAM_SEASON_KEYS,
        "day_num",
        outcome_conditions,
        sums={name: name for name in TOTALS},
    )
    return totals_df.selectExpr(
        *TEAM_SEASON_KEYS, "wins + losses AS games", "wins", *TOTALS
    )


def box_score_rates(box_scores_df: DataFrame) -> DataFrame:
    """Compute the ``RATES`` per team-season. Division by zero gives infinity, or 0 if the numerator is also 0."""
    rate_cols = [
        safe_divide(numerator, denominator).alias(name)
        for name, (numerator, denominator) in RATES.items()
    ]
    return sum_box_scores(box_scores_df).select(*TEAM_SEASON_KEYS, *rate_cols)


def season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute games, wins and fourteen box-score totals per team-season, the inputs to the rates.

    Duplicate rows add to the totals but not to the game count. Nulls count as 0.
    """
    return sum_box_scores(read_table(spark, data_dir, "box_scores"))


def season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute eighteen rates per team-season, including shooting, rebounding and turnover rates."""
    return box_score_rates(read_table(spark, data_dir, "box_scores"))
