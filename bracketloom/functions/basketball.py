"""Column expressions for basketball metrics and identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seed_number(bracket_code: str) -> Column:
    """Parse the seed from a bracket code: 1 for ``W01``, 16 for ``X16a``, 7 for ``Y7``; null if there is none."""
    digits = F.substring(bracket_code, 2, 2)
    return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("int"))


def match_id(team_a: str, team_b: str) -> Column:
    """Build the ``season_smallerId_greaterId`` key, which is independent of team order."""
    return F.concat_ws(
        "_", "season", F.least(team_a, team_b), F.greatest(team_a, team_b)
    )


def pythagorean(points: str, points_allowed: str, exponent: float) -> Column:
    """Compute the Pythagorean win expectation from point totals: ``p^x / (p^x + a^x)``.

    Returns null if both totals are 0 or either is negative. Only their ratio is raised to the
    power, so large totals cannot overflow.
    """
    win_rate_expr = f"if({points} = 0, 0, 1 / (1 + pow(try_divide({points_allowed}, {points}), {exponent}D)))"
    return F.expr(
        f"if(least({points}, {points_allowed}) >= 0 AND greatest({points}, {points_allowed}) > 0, {win_rate_expr}, NULL)"
    )


def expected_margin(own_weight: float) -> Column:
    """Compute team h's expected margin over team a from the columns hppg, appg, hoppg and aoppg.

    Each team's expected score is a weighted average of its points per game, with weight ``own_weight``,
    and its opponent's points allowed per game.
    """
    own_weight_sql = f"{own_weight}D"
    opp_weight_sql = f"{1 - own_weight}D"
    return F.expr(
        f"({own_weight_sql} * hppg + {opp_weight_sql} * aoppg) - ({own_weight_sql} * appg + {opp_weight_sql} * hoppg)"
    )


def season_trend(first_season: int) -> Column:
    """Return the log of the number of seasons since ``first_season``. The 0.001 offset avoids log(0)."""
    return F.log(F.col("season") + 0.001 - first_season)
