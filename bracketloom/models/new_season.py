"""Annual pipeline that ingests a new season's source files and forecasts its tournaments.

Providers deliver results, rankings and brackets but no box scores, so this model uses only features derived
from those sources. The same function builds the features for both historical games and the new season.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.ranks import materialize_rank_summary, with_summarized_ranks
from bracketloom.features.results import summarize_results, with_scoring
from bracketloom.features.seeds import join_seeds
from bracketloom.features.spine import fill_null_features, tournament_teams
from bracketloom.ingest.formats import BRACKET_FILES, GAME_FILES, RANKING_FILES
from bracketloom.ingest.loading import load_stage
from bracketloom.matchups.comparison import compare_teams
from bracketloom.matchups.games import (
    MATCHUP_COLUMNS,
    label_games,
    generate_possible_games,
)
from bracketloom.matchups.modelling import EXAMPLE_COLUMNS
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting, Examples, WinModel
from bracketloom.models.forecast import score_matchups
from bracketloom.session import run_concurrently
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    FINAL_STAGE,
    PREDICTION_SEASON,
    TEAM_SEASON_KEYS,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.workspace import materialize, resolve_output_folder

NEW_SEASON = PREDICTION_SEASON + 1

_FILE_FORMATS = (GAME_FILES, RANKING_FILES, BRACKET_FILES)
_RESULT_FEATURES = ["close_win_perc", "oppg", "pythag_wins"]


@dataclass(frozen=True)
class _TeamSummaries:
    """Per-team result summaries, rank summaries and bracket entries for a set of seasons."""

    results: DataFrame
    ranks: DataFrame
    entries: DataFrame

    @classmethod
    def of(
        cls,
        games: DataFrame,
        rankings: DataFrame,
        entries: DataFrame,
        settings: FeatureSettings,
    ) -> _TeamSummaries:
        results = materialize(summarize_results(games, settings), "results-summary")
        return cls(results, materialize_rank_summary(rankings, settings), entries)


class DeliverableFeatures:
    """Builds the matchup features available from delivered files. Imputation always uses the archive's fill values."""

    def __init__(
        self, archive: TableProvider, settings: FeatureSettings = DEFAULT_SETTINGS
    ):
        self._archive = archive
        self._settings = replace(settings, one_row_per_team=True)
        self._past = _TeamSummaries.of(
            *(archive[file_format.table] for file_format in _FILE_FORMATS), settings
        )

    def played(self) -> DataFrame:
        """Return the archive's labelled tournament games with their features."""
        seasons = self._settings.combined_seasons()
        games = (
            label_games(self._archive["tourney_games"])
            .where(seasons.contain())
            .select(*EXAMPLE_COLUMNS)
        )
        return self._compare(
            games, tournament_teams(self._archive, seasons), self._past
        )

    def possible(
        self, games: DataFrame, rankings: DataFrame, entries: DataFrame, season: int
    ) -> DataFrame:
        """Build features for every pair of entrants in a league, using only the rows delivered for ``season``."""
        season_dfs = (
            df.where(F.col("season") == season) for df in (games, rankings, entries)
        )
        summaries = _TeamSummaries.of(
            *season_dfs, replace(self._settings, rank_seasons=Seasons(season, season))
        )
        matchups = (
            generate_possible_games(summaries.entries, season)
            .select(*MATCHUP_COLUMNS)
            .distinct()
        )
        return self._compare(
            matchups, summaries.entries.select(*TEAM_SEASON_KEYS).distinct(), summaries
        )

    def _compare(
        self, matchups: DataFrame, teams: DataFrame, summaries: _TeamSummaries
    ) -> DataFrame:
        settings = self._settings
        scoring = with_scoring(
            teams, summaries.results, settings, fill_from=self._past.results
        )
        teams = fill_null_features(scoring, {"close_win_perc": 0.0}, settings).select(
            *TEAM_SEASON_KEYS, *_RESULT_FEATURES
        )
        rank_fill_source = (
            summaries.ranks if settings.unranked_fill_by_season else self._past.ranks
        )
        teams = with_summarized_ranks(
            join_seeds(teams, summaries.entries, settings),
            summaries.ranks,
            rank_fill_source,
            settings,
        )
        return compare_teams(
            matchups, materialize(teams, "deliverable-features"), settings
        )


def new_season_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = NEW_SEASON,
    stage: int = FINAL_STAGE,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest a stage's source files and predict team h's win probability for each possible game of the new season.

    The loaded tables, their quarantined records and the CSV table ``predictions`` are saved in ``output_dir``.
    """
    archive, output_dir = Archive(spark, data_dir), resolve_output_folder(
        spark, output_dir
    )
    load_tasks = [
        partial(load_stage, archive["source_files"], file_format, stage, output_dir)
        for file_format in _FILE_FORMATS
    ]
    *source_dfs, features = run_concurrently(
        spark, [*load_tasks, partial(DeliverableFeatures, archive, settings)]
    )
    model = WinModel.fit(
        Examples.of(features.played()).before(season).stored(), boosting
    )
    extra_cols = ("tourn_seed_diff", "avg_rank_c_diff", "pythag_wins_diff")
    return score_matchups(
        features.possible(*source_dfs, season), model, output_dir, *extra_cols
    )
