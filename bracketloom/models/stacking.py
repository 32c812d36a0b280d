"""Stacked ensemble: a statistics classifier and a rankings classifier, combined by a meta-learner."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.features.feature_sets import STATS_FEATURES, rank_feature_names
from bracketloom.matchups.comparison import comparison_columns
from bracketloom.matchups.modelling import EXAMPLE_COLUMNS
from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    Examples,
    WinModel,
    load_examples,
)
from bracketloom.session import run_concurrently
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings

NUM_FOLDS = 3

# The meta-learner's only features are a few probabilities, so shallow trees are enough.
META_LEARNER_DEPTH = 2


def _base_model_predictions(
    models: Mapping[str, WinModel], examples: Examples
) -> DataFrame:
    """Return the examples with their features replaced by each base model's predicted probability."""
    for name, model in models.items():
        examples = model.predict(examples, name)
    return examples.rows.select(*EXAMPLE_COLUMNS, *models)


def stack(
    training: Examples,
    holdout: Examples,
    feature_groups: Mapping[str, Sequence[str]],
    boosting: Boosting = DEFAULT_BOOSTING,
) -> DataFrame:
    """Predict ``holdout`` with one base model per named feature group, and a meta-learner over their predictions.

    The meta-learner is trained on out-of-fold predictions. Folds are assigned by matchup, so
    duplicate records of a game cannot leak across folds.
    """
    fold = F.pmod(F.xxhash64("match_id"), F.lit(NUM_FOLDS))
    subsets = [
        training,
        *[training.where(fold != fold_id) for fold_id in range(NUM_FOLDS)],
    ]
    fits = [
        partial(WinModel.fit, subset, boosting, features)
        for subset in subsets
        for features in feature_groups.values()
    ]
    fitted_models = iter(run_concurrently(training.rows.sparkSession, fits))
    base_models, *fold_models = [
        {name: next(fitted_models) for name in feature_groups} for _ in subsets
    ]

    out_of_fold_dfs = [
        _base_model_predictions(models, training.where(fold == fold_id))
        for fold_id, models in enumerate(fold_models)
    ]
    meta_learner = WinModel.fit(
        Examples.of(reduce(DataFrame.unionByName, out_of_fold_dfs)).stored(),
        replace(boosting, depth=META_LEARNER_DEPTH),
    )
    stacked_df = meta_learner.predict(
        Examples.of(_base_model_predictions(base_models, holdout))
    ).rows
    base_predictions = [
        F.col("values")[index].alias(name) for index, name in enumerate(feature_groups)
    ]
    return stacked_df.select(*EXAMPLE_COLUMNS, *base_predictions, "prediction")


def stacked_win_model(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Return holdout predictions from a statistics model, a rank model, and a meta-learner that combines them."""
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    feature_groups = {
        "stats_prediction": [*comparison_columns(STATS_FEATURES), "exp_points"],
        "rank_prediction": comparison_columns(rank_feature_names(settings)),
    }
    return stack(
        examples.before(season), examples.during(season), feature_groups, boosting
    )
