"""Calibrate the classifier's probabilities with isotonic regression on out-of-fold predictions."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.scoring import log_loss
from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    Examples,
    WinModel,
    max_concurrent_fits,
    load_examples,
)
from bracketloom.models.scaling import LogitScaling
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings
from bracketloom.sources import filesystem
from bracketloom.sources.csv_tables import save_csv, write_csv
from bracketloom.sources.parquet_tables import save_parquet
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

CALIBRATED_MODEL_DIR = "calibrated_model"

NUM_FOLDS = 4
NUM_RELIABILITY_BINS = 10

_GAME_COLUMNS = ["row_id", "season", "match_id", "y"]


def raw_predictions(model: WinModel, examples: Examples) -> DataFrame:
    return model.predict(examples, "raw_prediction").rows.select(
        *_GAME_COLUMNS, "raw_prediction"
    )


def out_of_fold(
    training: Examples, boosting: Boosting = DEFAULT_BOOSTING, folds: int = NUM_FOLDS
) -> DataFrame:
    """Return each example's out-of-fold ``raw_prediction``. Folds are grouped by matchup to prevent leakage.

    The fits share the shuffle of their input, and all folds are scored in a single pass.
    """
    spark = training.rows.sparkSession
    fold = F.pmod(F.xxhash64("match_id"), F.lit(folds))
    subsets = training.placed_subsets(
        [fold != fold_id for fold_id in range(folds)], boosting.depth
    )
    parallelism = max_concurrent_fits(
        spark, max(subset.size for subset in subsets), len(training.features)
    )
    models = run_concurrently(
        spark,
        [partial(WinModel.fit, subset, boosting) for subset in subsets],
        parallelism,
    )
    scored = training
    for fold_id, model in enumerate(models):
        scored = model.predict(scored, f"_fold_{fold_id}")
    oof_prediction = F.coalesce(
        *[
            F.when(fold == fold_id, F.col(f"_fold_{fold_id}"))
            for fold_id in range(folds)
        ]
    )
    return materialize(
        scored.rows.select(*_GAME_COLUMNS, oof_prediction.alias("raw_prediction")),
        "out-of-fold",
    )


def cross_fit(
    training: Examples, boosting: Boosting = DEFAULT_BOOSTING
) -> tuple[DataFrame, WinModel]:
    """Compute the ``out_of_fold`` predictions and fit a model on all folds, concurrently if memory allows."""
    spark = training.rows.sparkSession
    can_parallelize = (
        max_concurrent_fits(spark, training.size, len(training.features)) >= NUM_FOLDS
    )
    jobs = [partial(fit, training, boosting) for fit in (out_of_fold, WinModel.fit)]
    return tuple(run_concurrently(spark, jobs, len(jobs) if can_parallelize else 1))


@dataclass(frozen=True)
class IsotonicCalibration:
    """A non-decreasing function of ``raw_prediction`` that minimizes the squared error against ``y``.

    It interpolates linearly between fitted values and is constant outside their range. With no training rows,
    it predicts 0.5.
    """

    curve: IsotonicRegressionModel | None

    @classmethod
    def fit(
        cls, predictions_df: DataFrame, assumed_upsets: int = 0
    ) -> IsotonicCalibration:
        """Fit the isotonic curve after aggregating equal predictions into weighted points.

        Each task runs pool adjacent violators (PAV) on its own range, and only the pools are sent to the driver.
        Their win rates are distinct fractions, so a task with n games produces at most about n ** (2/3) pools.

        Args:
            assumed_upsets: Pseudo-count of wins added at a raw prediction of 0, and of losses added at 1. This keeps
                the ends of the curve away from 0 and 1, and has less effect the more games there are at the extremes.
        """
        if predictions_df.isEmpty():
            return cls(None)
        games_df = predictions_df.select("raw_prediction", "y", F.lit(1).alias("games"))
        if assumed_upsets:
            upset_rows = [(0.0, 1.0, assumed_upsets), (1.0, 0.0, assumed_upsets)]
            games_df = games_df.union(
                create_small_df(games_df.sparkSession, upset_rows, games_df.schema)
            )
        win_rate = F.sum(F.col("y") * F.col("games")) / F.sum("games")
        points_df = games_df.groupBy("raw_prediction").agg(
            win_rate.alias("y"), F.sum("games").alias("games")
        )
        return cls(
            IsotonicRegression(
                featuresCol="raw_prediction", labelCol="y", weightCol="games"
            ).fit(points_df)
        )

    def apply(self, predictions_df: DataFrame) -> DataFrame:
        """Add the calibrated ``prediction`` to rows that have a ``raw_prediction``."""
        if self.curve is None:
            return predictions_df.withColumn("prediction", F.lit(0.5))
        clipped = F.least(F.greatest("prediction", F.lit(0.0)), F.lit(1.0))
        return self.curve.transform(predictions_df).withColumn("prediction", clipped)


@dataclass(frozen=True)
class CalibratedModel:
    """A classifier paired with a probability calibrator.

    Isotonic calibration predicts 0 or 1 beyond the most extreme upsets in its training data, and one such wrong
    prediction can outweigh all its gains in log loss. ``calibration_choice`` evaluates whether it helps.
    """

    classifier: WinModel
    calibration: IsotonicCalibration | LogitScaling

    def score(self, matchups_df: DataFrame) -> DataFrame:
        """Add the ``raw_prediction`` and the calibrated ``prediction`` to a wide table."""
        raw_df = self.classifier.score(matchups_df).withColumnRenamed(
            "prediction", "raw_prediction"
        )
        return self.calibration.apply(raw_df)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier and calibrator under ``path``, overwriting any existing model."""
        self.classifier.save(spark, f"{path}/classifier")
        if isinstance(self.calibration, IsotonicCalibration) and self.calibration.curve:
            filesystem.save_model(spark, self.calibration.curve, f"{path}/curve")
        filesystem.write_text(
            spark, f"{path}/calibration.json", json.dumps(self._fits(), indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return filesystem.exists(spark, f"{path}/calibration.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> CalibratedModel:
        if not cls.is_saved(spark, path):
            raise SourceError(f"No model has been saved at {path}.")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/calibration.json"))
        curve = (
            IsotonicRegressionModel.load(f"{path}/curve")
            if metadata.get("curve")
            else None
        )
        calibration = (
            LogitScaling(**metadata["scaling"])
            if "scaling" in metadata
            else IsotonicCalibration(curve)
        )
        model = cls(WinModel.load(spark, f"{path}/classifier"), calibration)
        if model._fits() != metadata:
            raise ValueError(
                f"The trees and the curve at {path} are from different fits; saving was interrupted."
            )
        return model

    def _fits(self) -> dict:
        trees_uid = self.classifier.trees.uid if self.classifier.trees else None
        if isinstance(self.calibration, LogitScaling):
            return {"trees": trees_uid, "scaling": asdict(self.calibration)}
        return {
            "trees": trees_uid,
            "curve": self.calibration.curve.uid if self.calibration.curve else None,
        }


def calibrate(
    training: Examples, holdout: Examples, boosting: Boosting = DEFAULT_BOOSTING
) -> tuple[CalibratedModel, DataFrame]:
    """Return the fitted model with raw and calibrated predictions for both sets. Raw predictions are out-of-sample."""
    oof_df, classifier = cross_fit(training, boosting)
    model = CalibratedModel(classifier, IsotonicCalibration.fit(oof_df))
    return model, model.calibration.apply(
        oof_df.union(raw_predictions(classifier, holdout))
    )


def _unpivot_calibration_stages(predictions_df: DataFrame) -> DataFrame:
    wide_df = predictions_df.select(
        "y", F.col("raw_prediction").alias("before"), F.col("prediction").alias("after")
    )
    return wide_df.unpivot("y", ["before", "after"], "calibration", "probability")


def reliability_curve(
    predictions_df: DataFrame, bands: int = NUM_RELIABILITY_BINS
) -> DataFrame:
    """Return game count, mean probability and win rate per bin, before and after calibration. The last bin includes 1."""
    bin_index = F.least(F.floor(bands * F.col("probability")), F.lit(bands - 1))
    bounds = (bin_index / bands).alias("band_from"), ((bin_index + 1) / bands).alias(
        "band_to"
    )
    means = F.avg("probability").alias("mean_probability"), F.avg("y").alias("win_rate")
    return (
        _unpivot_calibration_stages(predictions_df)
        .groupBy("calibration", *bounds)
        .agg(F.count("*").alias("n_games"), *means)
    )


def calibrated_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Return raw and calibrated win probabilities for games through the holdout season.

    The CSV tables ``reliability`` and ``calibration_losses`` compare the two on the holdout season. The classifier
    and calibrator are saved together as ``calibrated_model`` for scoring other games.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    model, calibrated_df = calibrate(
        examples.before(season), examples.during(season), boosting
    )
    model.save(spark, f"{output_dir}/{CALIBRATED_MODEL_DIR}")
    predictions_df = save_parquet(calibrated_df, f"{output_dir}/calibrated_predictions")
    holdout_df = predictions_df.where(F.col("season") == season)
    write_csv(reliability_curve(holdout_df), f"{output_dir}/reliability")
    metrics = F.count("*").alias("n_games"), log_loss(F.col("probability")).alias(
        "log_loss"
    )
    losses_df = (
        _unpivot_calibration_stages(holdout_df).groupBy("calibration").agg(*metrics)
    )
    for row in save_csv(losses_df, f"{output_dir}/calibration_losses").take(2):
        logger.info(
            "Season %d %s calibration: log loss %.4f",
            season,
            row.calibration,
            row.log_loss,
        )
    return predictions_df
