"""Learning curves and early stopping for the full-size win classifier."""

from __future__ import annotations

import logging
from dataclasses import replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    Examples,
    WinModel,
    is_long_fit,
    load_examples,
)
from bracketloom.models.tuning import VALIDATION_SEASONS
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import (
    DEFAULT_SETTINGS,
    HOLDOUT_SEASON,
    FeatureSettings,
    Seasons,
)
from bracketloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

FULL_BOOSTING = replace(DEFAULT_BOOSTING, trees=1000)


def stop_early(
    training: Examples, boosting: Boosting, seasons: Seasons = VALIDATION_SEASONS
) -> Boosting:
    """Return ``boosting`` with the number of trees selected by early stopping.

    Trains on games before ``seasons`` and stops at the first tree that does not reduce the validation loss on
    ``seasons``. If either split is empty, ``boosting`` is returned unchanged.
    """
    train_split = training.before(seasons.first)
    validation = training.where(seasons.contain())
    if not train_split.size or not validation.size:
        return boosting
    return replace(
        boosting,
        trees=WinModel.fit(
            train_split, boosting, validation=validation
        ).trees.getNumTrees,
    )


def learning_curve(
    model: WinModel, training: Examples, holdout: Examples, rounds: int, chosen: int
) -> DataFrame:
    """Compute training and holdout log loss per boosting round in one pass per dataset; null if a dataset is empty."""
    spark = training.rows.sparkSession
    losses = run_concurrently(
        spark,
        [partial(model.staged_losses, dataset) for dataset in (training, holdout)],
    )
    rows = [
        (*row, row[0] == chosen) for row in zip_longest(range(1, rounds + 1), *losses)
    ]
    return create_small_df(
        spark,
        rows,
        "n_rounds int, train_log_loss double, holdout_log_loss double, chosen boolean",
    )


def full_size_win_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = FULL_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Return training and holdout loss for each round (1000 by default), flagging the early stopping round.

    The full model is saved as ``full_size_model``. The hyperparameters selected by early stopping are saved as
    ``stopped_boosting.json``, for use with ``Boosting.load`` or the ``--tuned`` option.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    training = examples.before(season)
    fits = [partial(fit, training, boosting) for fit in (WinModel.fit, stop_early)]
    # A long fit's partitions stay on the executors that ran its first tasks. Run it alone, since a concurrent fit
    # would skew them onto a subset of the executors.
    model, tuned_params = run_concurrently(
        spark, fits, at_once=1 if is_long_fit(training.size, boosting) else len(fits)
    )
    logger.info(
        "Validation stops the fit after %d of %d rounds",
        tuned_params.trees,
        boosting.trees,
    )
    model.save(spark, f"{output_dir}/full_size_model")
    tuned_params.save(spark, f"{output_dir}/stopped_boosting.json")
    return learning_curve(
        model, training, examples.during(season), boosting.trees, tuned_params.trees
    )
