"""Select a probability calibration method for the classifier, or none, by cross-validated log loss."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.scoring import log_loss
from bracketloom.models.calibration import (
    NUM_FOLDS,
    CalibratedModel,
    IsotonicCalibration,
    cross_fit,
    raw_predictions,
)
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting, load_examples
from bracketloom.models.scaling import LogitScaling
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings
from bracketloom.sources.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

CORRECTED_MODEL_DIR = "corrected_model"

Correction = IsotonicCalibration | LogitScaling

# Ordered from simplest to most flexible, so ties go to the simpler method.
CORRECTION_METHODS: Mapping[str, Callable[[DataFrame], Correction]] = {
    "none": lambda predictions_df: LogitScaling(),
    "platt": LogitScaling.fit,
    "cautious_isotonic": partial(IsotonicCalibration.fit, assumed_upsets=1),
    "isotonic": IsotonicCalibration.fit,
}

_REPORT_SCHEMA = "method string, n_train bigint, validation_log_loss double, n_games bigint, log_loss double, chosen boolean"


def _log_loss_by_method(
    calibrated: list[tuple[str, DataFrame]],
) -> dict[str, tuple[int, float | None]]:
    """Return the game count and log loss for each calibration method."""
    tagged_dfs = [
        df.select(F.lit(method).alias("method"), "y", "prediction")
        for method, df in calibrated
    ]
    losses_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("method")
        .agg(F.count("*"), log_loss(F.col("prediction")))
    )
    return dict.fromkeys(CORRECTION_METHODS, (0, None)) | {
        method: (n_games, loss) for method, n_games, loss in losses_df.collect()
    }


def cross_validate_corrections(
    df: DataFrame, n_folds: int = NUM_FOLDS
) -> dict[str, tuple[int, float | None]]:
    """Cross-validate each method on raw predictions, with folds grouped by matchup. Return game counts and log losses."""
    fold = F.pmod(F.xxhash64("match_id"), F.lit(n_folds))

    def calibrate_fold(method: str, fold_id: int) -> tuple[str, DataFrame]:
        return method, CORRECTION_METHODS[method](df.where(fold != fold_id)).apply(
            df.where(fold == fold_id)
        )

    jobs = [
        partial(calibrate_fold, method, fold_id)
        for method in CORRECTION_METHODS
        for fold_id in range(n_folds)
    ]
    return _log_loss_by_method(run_concurrently(df.sparkSession, jobs))


def choose_correction(
    train_df: DataFrame, holdout_df: DataFrame
) -> tuple[Correction, DataFrame]:
    """Return the calibrator with the lowest validation loss, refitted on all of ``train_df``, and a per-method report.

    Both inputs need ``match_id``, ``y`` and ``raw_prediction``. The holdout loss is reported but does not affect
    selection. With no training rows, no calibration is applied. The loss on an empty dataset is null.
    """
    spark = train_df.sparkSession
    cv_metrics = cross_validate_corrections(train_df)
    best_method = min(
        CORRECTION_METHODS, key=lambda method: cv_metrics[method][1] or 0.0
    )
    fitted = dict(
        zip(
            CORRECTION_METHODS,
            run_concurrently(
                spark, [partial(fit, train_df) for fit in CORRECTION_METHODS.values()]
            ),
        )
    )
    holdout_metrics = _log_loss_by_method(
        [
            (method, calibrator.apply(holdout_df))
            for method, calibrator in fitted.items()
        ]
    )
    rows = [
        (method, *cv_metrics[method], *holdout_metrics[method], method == best_method)
        for method in CORRECTION_METHODS
    ]
    return fitted[best_method], create_small_df(spark, rows, _REPORT_SCHEMA)


def calibration_choice(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Select the best calibration method, if any, and report each method's validation and holdout loss.

    Calibrators are fitted on out-of-fold predictions for the seasons before ``season``. The classifier and the
    selected calibrator are saved together as ``corrected_model`` for scoring other games.
    """
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    oof_df, classifier = cross_fit(examples.before(season), boosting)
    holdout_df = materialize(
        raw_predictions(classifier, examples.during(season)), "hold-out"
    )
    calibrator, report_df = choose_correction(oof_df, holdout_df)
    path = f"{resolve_output_folder(spark, output_dir)}/{CORRECTED_MODEL_DIR}"
    CalibratedModel(classifier, calibrator).save(spark, path)
    logger.info("Saved the classifier and the chosen correction at %s", path)
    return report_df
