"""Forecast the upcoming tournaments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.matchups.games import MATCHUP_COLUMNS, UNPLAYED_LABEL, list_matchups
from bracketloom.matchups.modelling import ModellingTables
from bracketloom.models.calibration import CalibratedModel
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting, Examples, WinModel
from bracketloom.models.gap_fills import ImputingModel
from bracketloom.models.selection import TOP_FEATURE_MODEL_DIR, top_feature_refit
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    HOLDOUT_SEASON,
    PREDICTION_SEASON,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.archive import Archive
from bracketloom.sources.csv_tables import write_csv
from bracketloom.sources.workspace import materialize, resolve_output_folder

SCORED_SEASONS = Seasons(HOLDOUT_SEASON, PREDICTION_SEASON)

Forecaster = WinModel | CalibratedModel | ImputingModel


def load_model(spark: SparkSession, path: str) -> Forecaster:
    """Detect the type of the model saved at ``path`` and load it."""
    matching_classes = (
        model_cls
        for model_cls in (CalibratedModel, ImputingModel)
        if model_cls.is_saved(spark, path)
    )
    return next(matching_classes, WinModel).load(spark, path)


def score_matchups(
    matchups: DataFrame, model: Forecaster, output_dir: str, *extra_cols: str
) -> DataFrame:
    """Score a wide matchup table, resolving features by name, and write the CSV table ``predictions``."""
    predictions = materialize(
        model.score(matchups).select(*MATCHUP_COLUMNS, *extra_cols, "prediction"),
        "predictions",
    )
    write_csv(predictions.select("match_id", "prediction"), f"{output_dir}/predictions")
    return predictions


def score_with_saved_model(
    spark: SparkSession,
    model_path: str,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Seasons = SCORED_SEASONS,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score every matchup ``played`` in ``seasons`` or possible in the last of them, without retraining.

    The saved model can be a ``WinModel``, ``CalibratedModel`` or ``ImputingModel``.

    Raises:
        SourceError: If the model or a required feature is missing.
    """
    model = load_model(spark, model_path)
    archive = Archive(spark, data_dir)
    season_matchups = list_matchups(archive, seasons.last).where(seasons.contain())
    matchups = season_matchups.groupBy(*MATCHUP_COLUMNS).agg(
        F.bool_or(F.col("y") != UNPLAYED_LABEL).alias("played")
    )
    matchup_features = ModellingTables(
        archive, settings.reaching(seasons.last), only=seasons
    ).compare(matchups)
    return score_matchups(
        matchup_features, model, resolve_output_folder(spark, output_dir), "played"
    )


def saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Score recent and possible games with the 60-feature model saved by an earlier run.

    If the model does not exist in ``output_dir``, ``top_feature_refit`` runs first to train and save it.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    model_path = f"{output_dir}/{TOP_FEATURE_MODEL_DIR}"
    if not WinModel.is_saved(spark, model_path):
        top_feature_refit(spark, data_dir, output_dir, settings=settings)
    return score_with_saved_model(
        spark, model_path, data_dir, output_dir, settings=settings
    )


def candidate_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = PREDICTION_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train on earlier seasons and predict team h's win probability for each possible game in ``season``.

    The model is saved as ``win_model`` and the probabilities as the CSV table ``predictions``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    tables = ModellingTables(Archive(spark, data_dir), settings.reaching(season))
    WinModel.fit(Examples.of(tables.played()).before(season).stored(), boosting).save(
        spark, f"{output_dir}/win_model"
    )
    return score_matchups(
        tables.possible(season),
        WinModel.load(spark, f"{output_dir}/win_model"),
        output_dir,
    )
