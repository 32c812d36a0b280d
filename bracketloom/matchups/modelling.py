"""Build the wide tables used for training and inference. Both have the same feature columns."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bracketloom.features.box_scores import RATES
from bracketloom.features.coaches import COACH_FEATURES
from bracketloom.features.conferences import CONFERENCE_FEATURES
from bracketloom.features.feature_sets import (
    STATS_FEATURES,
    build_combined_features,
    rank_feature_names,
)
from bracketloom.features.results import RESULT_FEATURES
from bracketloom.features.store import FeatureStore
from bracketloom.matchups.comparison import (
    compare_teams,
    comparison_columns,
    with_expected_margins,
)
from bracketloom.matchups.games import (
    MATCHUP_COLUMNS,
    label_games,
    generate_possible_games,
)
from bracketloom.settings import DEFAULT_SETTINGS, FeatureSettings, Seasons
from bracketloom.sources.archive import Archive, TableProvider
from bracketloom.sources.csv_tables import read_csv
from bracketloom.sources.workspace import materialize

# Schema of the non-feature columns of a played game.
EXAMPLE_TYPES = {
    "row_id": "bigint",
    "season": "int",
    "match_id": "string",
    "h_team_id": "bigint",
    "a_team_id": "bigint",
    "y": "double",
}
EXAMPLE_COLUMNS = list(EXAMPLE_TYPES)


def model_features(df: DataFrame) -> list[str]:
    """Return the feature columns of a modelling table: all but the ids, the season and the label."""
    return [name for name in df.columns if name not in EXAMPLE_COLUMNS]


def features_by_source(
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> dict[str, list[str]]:
    """Map each source table to its model features. Features that compare scoring with defence have two sources."""
    seed_feature, *rank_features = rank_feature_names(settings)
    return {
        "box_scores": [*comparison_columns([*RATES, "ppg_oppg_ratio"]), "exp_points"],
        "regular_games": [*comparison_columns(RESULT_FEATURES), "exp_points"],
        "conf_games": comparison_columns(CONFERENCE_FEATURES),
        "team_coaches": comparison_columns(COACH_FEATURES),
        "bracket_entries": comparison_columns([seed_feature]),
        "rankings": comparison_columns(rank_features),
    }


def with_model_features(
    matchups_df: DataFrame,
    features_df: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Add the model features to matchups from a combined feature set."""
    comparison_df = compare_teams(
        matchups_df, features_df, replace(settings, one_row_per_team=True)
    )
    return with_expected_margins(comparison_df, "exp_points")


def features_derived_from(team_feature: str) -> list[str]:
    """Return the model features derived from a single team feature."""
    return comparison_columns([team_feature]) + (
        ["exp_points"] if team_feature in ("ppg", "oppg") else []
    )


class ModellingTables:
    """Modelling tables for played and possible games that share one build of the combined feature set.

    If ``store_dir`` is set, features are read from the ``FeatureStore`` there, and only stale data is rebuilt.
    """

    def __init__(
        self,
        tables: TableProvider,
        settings: FeatureSettings = DEFAULT_SETTINGS,
        only: Seasons | None = None,
        store_dir: str | None = None,
    ):
        self._tables = tables
        self._settings = settings
        self._seasons = settings.combined_seasons(only)
        if store_dir:
            store = FeatureStore(tables.spark, store_dir, settings)
            features_df = store.features(store.refresh(tables).number).where(
                self._seasons.contain()
            )
        else:
            features_df = build_combined_features(tables, settings, only)
        # Spark estimates a join's size as the product of its inputs. Materialize to get accurate size statistics.
        self._features = materialize(features_df, "combined-features")

    def played(self) -> DataFrame:
        """Return one labelled row per reported tournament game."""
        games_df = label_games(self._tables["tourney_games"]).where(
            self._seasons.contain()
        )
        return self.compare(games_df.select(*EXAMPLE_COLUMNS))

    def possible(self, season: int) -> DataFrame:
        """Return one row per pair of teams that could meet in ``season``."""
        return self.compare(
            generate_possible_games(self._tables["bracket_entries"], season)
            .select(*MATCHUP_COLUMNS)
            .distinct()
        )

    def compare(self, matchups_df: DataFrame) -> DataFrame:
        """Add the model features to any matchups in the configured seasons."""
        return with_model_features(matchups_df, self._features, self._settings)


def load_modelling_table(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Read the played games with all features from the CSV table ``saved_table``, or build them if it is not given."""
    if saved_table is None:
        return ModellingTables(Archive(spark, data_dir), settings).played()
    features = [
        *comparison_columns([*STATS_FEATURES, *rank_feature_names(settings)]),
        "exp_points",
    ]
    column_types = {**EXAMPLE_TYPES, **dict.fromkeys(features, "double")}
    return read_csv(
        spark,
        saved_table,
        ", ".join(f"`{name}` {data_type}" for name, data_type in column_types.items()),
    )
