"""Coaching experience features.

A coaching spell is one row of ``team_coaches``. Spells are ordered by season and then by row id, and all
cumulative features count spells, not distinct seasons. Placeholder names such as ``vacant`` heavily
skew ``coach_name``, so all running totals are computed with a ``Timeline``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.operators.joins import skew_safe_join
from bracketloom.operators.reshape import explode_game_sides
from bracketloom.operators.timeline import Timeline
from bracketloom.settings import TEAM_SEASON_KEYS
from bracketloom.sources.archive import Archive, read_table

COACH_FEATURES = [
    "n_yrs_at_school",
    "coach_tot_yrs",
    "prev_wins",
    "coach_cum_wp",
    "school_cum_wp",
]
SPELL_KEYS = ["row_id", *TEAM_SEASON_KEYS]


def count_tourney_results(tourney_games_df: DataFrame) -> DataFrame:
    """Count tournament wins and losses per team-season, each as a number of distinct days."""
    daily_results_df = (
        explode_game_sides(tourney_games_df, keep=["day_num"])
        .drop("opp_team_id")
        .distinct()
    )
    return daily_results_df.groupBy(*TEAM_SEASON_KEYS).agg(
        F.sum("win").alias("wins"),
        F.sum(1 - F.col("win")).alias("losses"),
        F.count("*").alias("total_games"),
    )


class CoachSpells:
    """Computes cumulative and lag features from a table of coaching spells."""

    def __init__(self, team_coaches: DataFrame):
        self._spells = team_coaches.select(*SPELL_KEYS, "coach_name")
        self._timeline = Timeline(self._spells, ["season", "row_id"])

    def tenure(self) -> DataFrame:
        """Add the coach's running spell counts, at the team and overall; both are 0 if the name is null."""
        return self._along_careers(self._spells)

    def prior_records(self, tourney_games_df: DataFrame) -> DataFrame:
        """Return the tournament record of the team's previous spell for each spell; null for its first."""
        return self._along_teams(tourney_games_df).select(
            *SPELL_KEYS, "prev_wins", "prev_losses", "prev_total"
        )

    def features(self, tourney_games_df: DataFrame) -> DataFrame:
        """Compute the ``COACH_FEATURES`` for every spell, filling nulls with 0.

        Both win rates accumulate the records of previous spells, so a spell's own result is excluded
        and a new coach is credited with the team's previous result.
        """
        spells_df = self._along_careers(
            self._along_teams(tourney_games_df),
            coach_wins="prev_wins",
            coach_games="prev_total",
        )
        rate_exprs = {
            "coach_cum_wp": "if(prev_total IS NULL OR coach_name IS NULL, 0, try_divide(coach_wins, coach_games))",
            "school_cum_wp": "try_divide(team_wins - wins, team_games - total_games)",
        }
        feature_exprs = [
            f"coalesce({rate_exprs.get(name, name)}, 0D) AS {name}"
            for name in COACH_FEATURES
        ]
        return spells_df.selectExpr(*SPELL_KEYS, *feature_exprs)

    def _along_teams(self, tourney_games_df: DataFrame) -> DataFrame:
        records_df = skew_safe_join(
            self._spells, count_tourney_results(tourney_games_df), TEAM_SEASON_KEYS
        )
        return self._timeline.accumulate(
            records_df.fillna(0, ["wins", "losses", "total_games"]),
            by=["team_id"],
            sums={"team_wins": "wins", "team_games": "total_games"},
            previous={
                "prev_wins": "wins",
                "prev_losses": "losses",
                "prev_total": "total_games",
            },
        )

    def _along_careers(self, spells_df: DataFrame, **career_sums: str) -> DataFrame:
        has_name_expr = "int(coach_name IS NOT NULL)"
        school_tenure_df = self._timeline.accumulate(
            spells_df, ["team_id", "coach_name"], {"n_yrs_at_school": has_name_expr}
        )
        return self._timeline.accumulate(
            school_tenure_df,
            ["coach_name"],
            {"coach_tot_yrs": has_name_expr, **career_sums},
        )


def get_first_spell_features(spell_features_df: DataFrame) -> DataFrame:
    """Return the features of each team-season's first spell. Later spells would leak that season's results."""
    return spell_features_df.groupBy(*TEAM_SEASON_KEYS).agg(
        *[F.min_by(name, "row_id").alias(name) for name in COACH_FEATURES]
    )


def tourney_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team-season's tournament record, counting distinct days with a win or a loss."""
    return count_tourney_results(read_table(spark, data_dir, "tourney_games"))


def coach_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coach tenure at each spell as running spell counts, at the team and overall."""
    return CoachSpells(read_table(spark, data_dir, "team_coaches")).tenure()


def prior_tourney_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tournament record of the team's previous spell for each coaching spell."""
    tables = Archive(spark, data_dir)
    return CoachSpells(tables["team_coaches"]).prior_records(tables["tourney_games"])


def coach_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute model features per coaching spell: tenure, previous wins, and coach and team win rates."""
    tables = Archive(spark, data_dir)
    return CoachSpells(tables["team_coaches"]).features(tables["tourney_games"])
