"""Domain constants and feature set configuration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

TEAM_SEASON_KEYS = ["season", "team_id"]
GAME_KEYS = ["season", "day_num", "w_team_id", "l_team_id"]

# Ranking systems: the shortlist, the candidates drawn from it, and those trusted for features.
SHORTLISTED_SYSTEMS = (
    "POM",
    "BPI",
    "RPI",
    "AP",
    "NET",
    "KPK",
    "MAS",
    "SAG",
    "LRMC",
    "USA",
    "MOR",
)
CANDIDATE_SYSTEMS = (
    "POM",
    "RPI",
    "AP",
    "NET",
    "KPK",
    "MAS",
    "SAG",
    "LRMC",
    "USA",
    "MOR",
)
TRUSTED_SYSTEMS = ("POM", "RPI", "AP", "NET", "KPK", "MAS", "SAG", "USA", "MOR")

# Codes of the conferences that count as major.
MAJOR_CONFERENCES = (
    "big_twelve",
    "pac_ten",
    "big_ten",
    "pac_twelve",
    "big_east",
    "acc",
    "sec",
)

FINAL_RANKING_DAY = 133
WORST_SEED = 16
PYTHAG_EXPONENT = 11.5
HOLDOUT_SEASON = 2021
PREDICTION_SEASON = 2022
FINAL_STAGE = 2


@dataclass(frozen=True)
class Seasons:
    """An inclusive range of seasons."""

    first: int
    last: int

    def contain(self, column: str = "season") -> Column:
        return F.col(column).between(self.first, self.last)

    def clamped_to(self, bounds: Seasons) -> Seasons:
        return Seasons(max(self.first, bounds.first), min(self.last, bounds.last))


@dataclass(frozen=True)
class FeatureSettings:
    """Configuration for computing and comparing team features.

    The defaults preserve the existing feature definitions, including known flaws, so that saved
    files and models stay comparable. Each boolean flag enables one fix.

    Attributes:
        stats_seasons: Season range of the statistics feature set.
        rank_seasons: Season range of the rank feature set, which also bounds the combined set.
        systems: Ranking systems used for the rank features, one column per system.
        final_day: Day of the final rankings before the tournaments.
        history_lists: Lookback offsets from a system's latest ranking, used for the three historical ranks.
        major_conferences: Conference codes that set ``major_conf``.
        close_margin: Maximum margin for a non-overtime game to count as close.
        form_games: Number of recent games used to compute a team's form.
        pythag_exponent: Exponent of the Pythagorean win expectation.
        form_by_games_played: Divide recent wins by games played instead of ``form_games``.
        unranked_fill_by_season: Impute missing ranks with the season's worst rank instead of the overall worst.
        true_oldest_trend: Compute ``rank_l91_delta`` from the oldest historical rank instead of the middle one.
        include_entrants: Include tournament entrants that have no results yet.
        one_row_per_team: Deduplicate team-seasons with multiple titles, conferences, seeds or coaches.
        infinite_ratios: Return infinity or NaN when a matchup ratio divides by zero, instead of the first team's value.
        fills: Overrides for the default missing-value fills, keyed by feature name.
    """

    stats_seasons: Seasons = Seasons(1985, 2022)
    rank_seasons: Seasons = Seasons(2003, 2022)
    systems: tuple[str, ...] = TRUSTED_SYSTEMS
    final_day: int = FINAL_RANKING_DAY
    history_lists: tuple[int, int, int] = (4, 8, 12)
    major_conferences: tuple[str, ...] = MAJOR_CONFERENCES
    close_margin: int = 10
    form_games: int = 10
    pythag_exponent: float = PYTHAG_EXPONENT
    form_by_games_played: bool = False
    unranked_fill_by_season: bool = False
    true_oldest_trend: bool = False
    include_entrants: bool = False
    one_row_per_team: bool = False
    infinite_ratios: bool = False
    fills: Mapping[str, float] = field(default_factory=dict)

    def combined_seasons(self, only: Seasons | None = None) -> Seasons:
        """Return the seasons with both statistics and rank features, restricted to ``only`` if given."""
        overlap = self.stats_seasons.clamped_to(self.rank_seasons)
        return overlap.clamped_to(only or overlap)

    def choosing(
        self,
        first_season: int | None = None,
        last_season: int | None = None,
        systems: Sequence[str] | None = None,
        major_conferences: Sequence[str] | None = None,
    ) -> FeatureSettings:
        """Return a copy with the given overrides applied to both feature sets. Omitted values are unchanged.

        Season overrides are clamped to the range that both sets support.
        """
        supported_seasons = self.combined_seasons()

        def override_seasons(current: Seasons) -> Seasons:
            first = (
                current.first
                if first_season is None
                else max(first_season, supported_seasons.first)
            )
            return Seasons(
                first,
                (
                    current.last
                    if last_season is None
                    else min(last_season, supported_seasons.last)
                ),
            )

        systems = tuple(dict.fromkeys(systems or self.systems))
        if len({system.lower() for system in systems}) < len(systems):
            raise ValueError(
                "Ranking systems that differ only in case would share a column."
            )
        return replace(
            self,
            stats_seasons=override_seasons(self.stats_seasons),
            rank_seasons=override_seasons(self.rank_seasons),
            systems=systems,
            major_conferences=(
                self.major_conferences
                if major_conferences is None
                else tuple(major_conferences)
            ),
        )

    def reaching(self, season: int) -> FeatureSettings:
        """Return a copy with both season ranges extended, if needed, to end no earlier than ``season``."""
        return replace(
            self,
            stats_seasons=Seasons(
                self.stats_seasons.first, max(self.stats_seasons.last, season)
            ),
            rank_seasons=Seasons(
                self.rank_seasons.first, max(self.rank_seasons.last, season)
            ),
        )


DEFAULT_SETTINGS = FeatureSettings()
