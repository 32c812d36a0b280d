"""Permutation feature importance on holdout games (Breiman, "Random Forests", 2001)."""

from __future__ import annotations

import statistics
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.constants import constant_array
from bracketloom.functions.scoring import log_loss
from bracketloom.matchups.modelling import features_by_source
from bracketloom.models.classifier import (
    DEFAULT_BOOSTING,
    Boosting,
    Examples,
    WinModel,
    load_examples,
)
from bracketloom.operators.joins import repartition_evenly
from bracketloom.operators.permutation import with_permuted_column
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings

NUM_REPEATS = 5

_FEATURE_IMPORTANCE_SCHEMA = "feature string, n_games bigint, base_log_loss double, permuted_log_loss double, loss_increase double"
_GROUP_IMPORTANCE_SCHEMA = (
    "group string, n_features int, n_used int, n_games bigint, "
    "base_log_loss double, loss_increase double, increase_stddev double"
)


class _PermutationScorer:
    """Scores a model with each feature group in turn permuted across games.

    Only features that the trees split on can affect a prediction, so groups with the same split features share
    one trial, and a group with none reuses the baseline.
    """

    def __init__(
        self, model: WinModel, examples: Examples, groups: Mapping[str, Sequence[str]]
    ):
        if unknown_features := sorted(
            {name for names in groups.values() for name in names} - set(model.features)
        ):
            raise ValueError(
                f"The model has no features called {', '.join(unknown_features)}."
            )
        split_features = (
            model.nodes(examples.rows.sparkSession)
            .select("feature_index")
            .dropna()
            .distinct()
        )
        # Safe to collect: there is at most one row per model feature.
        indices = sorted(index for (index,) in split_features.collect())
        self.used = {
            group: tuple(i for i in indices if model.features[i] in groups[group])
            for group in groups
        }
        self._model = model
        self._games = examples.rows.select(
            "row_id", "y", examples.values_of(model.features).alias("own")
        )

    def losses(self, seed: int) -> tuple[float, dict[str, float]]:
        """Return the baseline log loss and each group's permuted loss, using one shared permutation and one pass."""
        trials = list(dict.fromkeys([(), *self.used.values()]))
        paired_df = repartition_evenly(
            with_permuted_column(self._games, "row_id", "own", "other", seed)
        )
        trials_df = paired_df.select(
            "*",
            F.posexplode(constant_array(trials, "array<int>")).alias(
                "trial", "indices"
            ),
        )
        replace_expr = "(held, at) -> concat(slice(held, 1, at), array(other[at]), slice(held, at + 2, size(held)))"
        permuted_df = trials_df.selectExpr(
            "trial", "y", f"aggregate(indices, own, {replace_expr}) AS values"
        )
        scored_df = self._model.predict(
            Examples(permuted_df, self._model.features)
        ).rows
        loss_by_trial = dict(
            scored_df.groupBy("trial").agg(log_loss(F.col("prediction"))).collect()
        )
        return loss_by_trial[0], {
            group: loss_by_trial[trials.index(indices)]
            for group, indices in self.used.items()
        }


def permuted_losses(model: WinModel, examples: Examples, seed: int = 0) -> DataFrame:
    """Compute the log loss before and after permuting each model feature individually.

    The losses are null if ``examples`` is empty.
    """
    spark = examples.rows.sparkSession
    if not examples.size:
        return create_small_df(
            spark,
            [(feature, 0, None, None, None) for feature in model.features],
            _FEATURE_IMPORTANCE_SCHEMA,
        )
    base_loss, losses = _PermutationScorer(
        model, examples, {feature: [feature] for feature in model.features}
    ).losses(seed)
    rows = [
        (feature, examples.size, base_loss, loss, loss - base_loss)
        for feature, loss in losses.items()
    ]
    return create_small_df(spark, rows, _FEATURE_IMPORTANCE_SCHEMA)


def group_importance(
    model: WinModel,
    examples: Examples,
    groups: Mapping[str, Sequence[str]],
    seeds: Sequence[int] = range(NUM_REPEATS),
) -> DataFrame:
    """Compute the increase in log loss when all features in a group are permuted together. Groups may overlap.

    Correlated features compensate for each other when permuted individually, which understates their importance.
    Permuting them together avoids this.

    Returns:
        One row per group with n_features, n_used (features the trees split on), n_games, base_log_loss, and the
        mean loss_increase and its sample standard deviation over one permutation per seed. The loss metrics are
        null if ``examples`` is empty, and the standard deviation is also null for a single seed.
    """
    spark = examples.rows.sparkSession
    scorer = _PermutationScorer(model, examples, groups)
    runs = run_concurrently(
        spark, [partial(scorer.losses, seed) for seed in seeds if examples.size]
    )

    def summarize_losses(group: str) -> tuple[float | None, ...]:
        if not (increases := [losses[group] - base_loss for base_loss, losses in runs]):
            return None, None, None
        return (
            runs[0][0],
            statistics.fmean(increases),
            statistics.stdev(increases) if len(increases) > 1 else None,
        )

    rows = [
        (
            group,
            len(groups[group]),
            len(scorer.used[group]),
            examples.size,
            *summarize_losses(group),
        )
        for group in groups
    ]
    return create_small_df(spark, rows, _GROUP_IMPORTANCE_SCHEMA)


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Compute each feature's importance as the increase in holdout log loss when its values are permuted."""
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    model = WinModel.fit(examples.before(season), boosting)
    return permuted_losses(model, examples.during(season).stored(), boosting.seed)


def source_importance(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Compute each source's importance as the increase in holdout log loss when all its features are permuted."""
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    model = WinModel.fit(examples.before(season), boosting)
    importance_df = group_importance(
        model, examples.during(season).stored(), features_by_source(settings)
    )
    return importance_df.withColumnRenamed("group", "source")
