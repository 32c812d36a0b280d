"""Tune tree depth and number of trees on early seasons, so that later seasons remain unbiased test sets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from bracketloom.models.classifier import Boosting, Examples, WinModel, load_examples
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, FeatureSettings, Seasons
from bracketloom.sources.workspace import resolve_output_folder

VALIDATION_SEASONS = Seasons(2014, 2016)
CANDIDATE_DEPTHS = (3, 6, 10)
NUM_EVAL_STEPS = 10
TUNING_BOOSTING = Boosting(trees=50)


def tune(
    examples: Examples,
    validation_seasons: Seasons = VALIDATION_SEASONS,
    boosting: Boosting = TUNING_BOOSTING,
    depths: Sequence[int] = CANDIDATE_DEPTHS,
) -> tuple[Boosting, DataFrame]:
    """Return the hyperparameters with the lowest validation loss, and a table of all losses.

    Each depth is fitted once on the seasons before ``validation_seasons`` and evaluated after every 10% of its
    trees. Ties go to the smaller model.
    """
    spark = examples.rows.sparkSession
    training = examples.before(validation_seasons.first)
    validation = examples.where(validation_seasons.contain())
    split_sizes = training.size, validation.size

    def evaluate_depth(depth: int) -> list[tuple[int, int, int, float | None]]:
        losses = WinModel.fit(training, replace(boosting, depth=depth)).staged_losses(
            validation
        )
        eval_steps = [
            (step, math.ceil(step * boosting.trees / NUM_EVAL_STEPS))
            for step in range(1, NUM_EVAL_STEPS + 1)
        ]
        return [
            (depth, step, n_trees, losses[n_trees - 1] if losses else None)
            for step, n_trees in eval_steps
        ]

    trials = [
        row
        for rows in run_concurrently(
            spark, [partial(evaluate_depth, d) for d in sorted(depths)]
        )
        for row in rows
    ]
    best_trial = min(trials, key=lambda row: math.inf if row[3] is None else row[3])
    schema = "max_depth int, step int, n_rounds int, n_train bigint, n_valid bigint, log_loss double, chosen boolean"
    trials_df = create_small_df(
        spark,
        [(*row[:3], *split_sizes, row[3], row is best_trial) for row in trials],
        schema,
    )
    return replace(boosting, depth=best_trial[0], trees=best_trial[2]), trials_df


def win_model_tuning(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    boosting: Boosting = TUNING_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Tune tree depth and number of trees, validating on seasons that no holdout test uses.

    The best parameters are saved as ``tuned_boosting.json``, for ``Boosting.load`` or the ``--tuned`` option.
    """
    best_params, trials_df = tune(
        load_examples(spark, data_dir, settings, saved_table), boosting=boosting
    )
    best_params.save(
        spark, f"{resolve_output_folder(spark, output_dir)}/tuned_boosting.json"
    )
    return trials_df
