"""Versioned forecasts that incrementally rescore only the matchups a feature store refresh may have affected."""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import compared_features
from bracketloom.features.store import FeatureStore
from bracketloom.matchups.games import (
    MATCHUP_COLUMNS,
    label_games,
    generate_possible_games,
)
from bracketloom.matchups.modelling import (
    EXAMPLE_COLUMNS,
    features_derived_from,
    with_model_features,
)
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting, Examples, WinModel
from bracketloom.operators.joins import skew_safe_join
from bracketloom.plans.store_refresh import STORE_CUTOFF, get_or_create_store
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    PREDICTION_SEASON,
    TEAM_SEASON_KEYS,
    FeatureSettings,
)
from bracketloom.sources import filesystem
from bracketloom.sources.archive import Archive
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import materialize, resolve_output_folder

_FORECAST_SCHEMA = "season int, match_id string, h_team_id bigint, a_team_id bigint, prediction double, scored_in int"


def find_changed_teams(
    old_df: DataFrame, new_df: DataFrame, model: WinModel
) -> DataFrame:
    """Return the team-season keys that were added, removed, or changed in a feature that the model splits on.

    Values are compared exactly, since even the smallest difference can cross a split threshold.
    """
    used_features = [
        name
        for name in compared_features(new_df)
        if any(map(model.importances.get, features_derived_from(name)))
    ]
    values = F.struct(*TEAM_SEASON_KEYS, *[f"`{name}`" for name in used_features])
    before = old_df.select(*TEAM_SEASON_KEYS, values.alias("old"))
    after = new_df.select(*TEAM_SEASON_KEYS, values.alias("new"))
    return (
        before.join(after, TEAM_SEASON_KEYS, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(*TEAM_SEASON_KEYS)
    )


@dataclass(frozen=True)
class Revision:
    """Metadata for a forecast revision: its feature store version, model UID (``fit``) and data folder."""

    number: int = 0
    store_version: int = 0
    fit: str | None = None
    folder: str = ""


class VersionedForecast:
    """One season's versioned predictions, stored in ``<path>/<folder>`` with manifests in ``<path>/versions``.

    A revision is fully written before it is published, so an interrupted run leaves the previous one intact.
    Older revisions remain readable. Concurrent writers are not supported. Every revision must use the same
    feature store, and the store version used by the latest revision must not have been expired.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        store: FeatureStore,
        season: int,
        settings: FeatureSettings = DEFAULT_SETTINGS,
    ):
        self._spark = spark
        self._path = filesystem.qualify_path(spark, path)
        self._store = store
        self._in_season = F.col("season") == season
        self._settings = settings

    def revision(self, revision_number: int | None = None) -> Revision:
        """Return a revision by its 1-based number. Defaults to the latest, which is revision 0 if none exists yet."""
        manifest_json = filesystem.read_version(
            self._spark, self._path, revision_number
        )
        return Revision(**json.loads(manifest_json)) if manifest_json else Revision()

    def predictions(self, revision_number: int | None = None) -> DataFrame:
        """Read a revision's matchups. ``scored_in`` is the revision in which each ``prediction`` was computed."""
        if not (folder := self.revision(revision_number).folder):
            raise SourceError(f"No forecast has been stored at {self._path}.")
        return self._spark.read.schema(_FORECAST_SCHEMA).parquet(
            f"{self._path}/{folder}"
        )

    def revise(
        self, matchups: DataFrame, model: WinModel, store_version: int
    ) -> Revision:
        """Score the season's distinct ``matchups`` against ``store_version`` and publish a new revision.

        A stored prediction is reused if it came from the same model and neither team's relevant features have
        changed. Matchups that are no longer requested are dropped.
        """
        previous = self.revision()
        model_uid = model.trees.uid if model.trees else None
        revision = Revision(
            previous.number + 1,
            store_version,
            model_uid,
            f"v{previous.number + 1}-{uuid.uuid4().hex}",
        )
        requested_df = (
            matchups.where(self._in_season).select(*MATCHUP_COLUMNS).distinct()
        )
        if previous.number and previous.fit == model_uid:
            reusable_df = self._unmoved(previous, model, store_version)
            joined_df = materialize(
                requested_df.join(reusable_df, MATCHUP_COLUMNS, "left"),
                "standing-predictions",
            )
            scored_df = self._scored(
                joined_df.where("prediction IS NULL").select(*MATCHUP_COLUMNS),
                model,
                revision,
            )
            predictions = joined_df.where("prediction IS NOT NULL").unionByName(
                scored_df
            )
        else:
            predictions = self._scored(requested_df, model, revision)
        predictions.write.parquet(f"{self._path}/{revision.folder}")
        filesystem.publish_version(
            self._spark, self._path, revision.number, json.dumps(asdict(revision))
        )
        return revision

    def _features(self, store_version: int) -> DataFrame:
        return self._store.features(store_version).where(self._in_season)

    def _unmoved(
        self, previous: Revision, model: WinModel, store_version: int
    ) -> DataFrame:
        """Return the previous predictions that are still valid. The store versions are compared bucket by bucket."""
        reusable_df = self.predictions(previous.number)
        if previous.store_version == store_version:
            return reusable_df
        changed_teams = find_changed_teams(
            self._features(previous.store_version), self._features(store_version), model
        )
        changed_teams = materialize(
            changed_teams.withColumn("has_moved", F.lit(True)), "moved-teams"
        )
        for team_col in ("h_team_id", "a_team_id"):
            flagged_df = skew_safe_join(
                reusable_df,
                changed_teams.withColumnRenamed("team_id", team_col),
                ["season", team_col],
            )
            reusable_df = flagged_df.where("has_moved IS NULL").drop("has_moved")
        return reusable_df

    def _scored(
        self, matchups: DataFrame, model: WinModel, revision: Revision
    ) -> DataFrame:
        features = materialize(
            self._features(revision.store_version), "season-features"
        )
        scored_df = model.score(with_model_features(matchups, features, self._settings))
        return scored_df.select(
            *MATCHUP_COLUMNS, "prediction", F.lit(revision.number).alias("scored_in")
        )


def forecast_revision(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    cut_off: datetime = STORE_CUTOFF,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Apply late-arriving results and rankings, and return each possible game's initial and latest probability.

    The first run against ``output_dir`` trains a model on earlier seasons as of ``cut_off`` and saves it with its
    forecast as ``standing_forecast_<season>``. Every run then refreshes the ``feature_store`` and revises the
    forecast with the same model. Games added after the first revision have a null ``first_prediction``.
    """
    settings = settings.reaching(season)
    archive = Archive(spark, data_dir)
    output_dir = resolve_output_folder(spark, output_dir)
    store = get_or_create_store(cut_off, archive, output_dir, settings)
    path = f"{output_dir}/standing_forecast_{season}"
    forecast = VersionedForecast(spark, path, store, season, settings)
    matchups = generate_possible_games(archive["bracket_entries"], season)
    if not forecast.revision().number:
        labelled_games = (
            label_games(archive["tourney_games"])
            .where(settings.combined_seasons().contain())
            .select(*EXAMPLE_COLUMNS)
        )
        games = with_model_features(
            labelled_games,
            materialize(store.features(1), "combined-features"),
            settings,
        )
        model = WinModel.fit(Examples.of(games).before(season).stored(), boosting)
        model.save(spark, f"{path}/model")
        forecast.revise(matchups, model, store_version=1)
    forecast.revise(
        matchups, WinModel.load(spark, f"{path}/model"), store.refresh(archive).number
    )
    initial_df = forecast.predictions(1).select(
        *MATCHUP_COLUMNS, F.col("prediction").alias("first_prediction")
    )
    return (
        forecast.predictions()
        .join(initial_df, MATCHUP_COLUMNS, "left")
        .select(*MATCHUP_COLUMNS, "first_prediction", "prediction")
    )
