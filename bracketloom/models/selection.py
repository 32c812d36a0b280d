"""Feature selection for the win classifier."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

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
from bracketloom.models.evaluation import with_log_loss
from bracketloom.session import run_concurrently, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings
from bracketloom.sources.parquet_tables import save_parquet
from bracketloom.sources.workspace import resolve_output_folder, persisted

NUM_TOP_FEATURES = 60

# The sweep starts at this 1-based position in the importances, sorted ascending.
SWEEP_START_POSITION = 41

# The sweep fits about a hundred models. Fewer, deeper trees can use as many features in fewer passes.
SWEEP_BOOSTING = Boosting(depth=5, trees=6)

TOP_FEATURE_MODEL_DIR = "top_feature_model"


def sweep_thresholds(
    examples: Examples,
    season: int,
    importances: Mapping[str, float],
    boosting: Boosting = SWEEP_BOOSTING,
    first_position: int = SWEEP_START_POSITION,
    hard: bool = False,
) -> DataFrame:
    """For each importance threshold, fit on the features at or above it and return the log loss in ``season``.

    One model is fitted per distinct threshold. The training rows are shuffled and vectorized once for all
    fits. With ``hard``, predictions are rounded to 0 or 1 before they are scored.
    """
    spark = examples.rows.sparkSession
    ranked_thresholds = list(enumerate(sorted(importances.values()), start=1))[
        first_position - 1 :
    ]
    thresholds = sorted({threshold for _, threshold in ranked_thresholds})
    training = examples.before(season).placed(boosting.depth)
    holdout = examples.during(season)
    prediction = F.bround("prediction") if hard else F.col("prediction")
    # Only the fit at a threshold of 0 needs the zero-importance features, so those stay on disk.
    cached_features = [
        name for name in training.features if importances[name] > 0
    ] or training.features

    def evaluate_threshold(threshold: float, dataset: Examples) -> float | None:
        model = WinModel.fit(
            dataset,
            boosting,
            [name for name in dataset.features if importances[name] >= threshold],
        )
        return model.predict(holdout).rows.agg(log_loss(prediction)).first()[0]

    with training.narrowed(cached_features).in_memory() as cached, persisted(
        holdout.rows
    ):
        fits = [
            partial(
                evaluate_threshold, threshold, cached if threshold > 0 else training
            )
            for threshold in thresholds
        ]
        losses = dict(
            zip(
                thresholds,
                run_concurrently(
                    spark,
                    fits,
                    max_concurrent_fits(spark, training.size, len(cached_features)),
                ),
            )
        )
    rows = [
        (
            position,
            threshold,
            sum(importance >= threshold for importance in importances.values()),
            losses[threshold],
        )
        for position, threshold in ranked_thresholds
    ]
    return create_small_df(
        spark, rows, "position int, threshold double, n_features int, log_loss double"
    )


def refit_on_top_features(
    model: WinModel, training: Examples, boosting: Boosting = DEFAULT_BOOSTING
) -> WinModel:
    """Refit the classifier on the model's ``NUM_TOP_FEATURES`` most important features."""
    return WinModel.fit(training, boosting, list(model.importances)[:NUM_TOP_FEATURES])


def split_usage(spark: SparkSession, model: WinModel) -> DataFrame:
    """Return each feature's split count and ``cover``, the mean number of training rows reaching those splits."""
    nodes_by_feature = model.nodes(spark).groupBy("feature_index")
    split_stats = nodes_by_feature.agg(
        F.count("*").alias("n_splits"), F.avg("n_rows").alias("cover")
    )
    return (
        model.feature_table(spark)
        .join(split_stats, "feature_index", "left")
        .fillna(0)
        .drop("feature_index")
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Rank features by their share of the classifier's gain, flagging the top 60 that a refit would select."""
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    model = WinModel.fit(examples.before(season), boosting)
    rows = [
        (feature, importance, position, position <= NUM_TOP_FEATURES)
        for position, (feature, importance) in enumerate(
            model.importances.items(), start=1
        )
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, position int, selected boolean"
    )


def top_feature_refit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Compare holdout predictions from the full model and a model refitted on the top 60 features.

    The reduced model is saved as ``top_feature_model`` and reloaded before predicting. Both predictions
    are saved as ``holdout_predictions``; use ``matchups.games.filter_by_teams`` to select a team's rows.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    training = examples.before(season)
    full_model = WinModel.fit(training, boosting)
    refit_on_top_features(full_model, training, boosting).save(
        spark, f"{output_dir}/{TOP_FEATURE_MODEL_DIR}"
    )
    reduced_model = WinModel.load(spark, f"{output_dir}/{TOP_FEATURE_MODEL_DIR}")
    scored_df = reduced_model.predict(
        full_model.predict(examples.during(season)), "new_prediction"
    ).rows
    predictions = save_parquet(
        scored_df.drop("values"), f"{output_dir}/holdout_predictions"
    )
    return with_log_loss(predictions, "new_prediction", "new_log_loss")


def top_feature_cover(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Rank the features of the 60-feature classifier by cover, to show how many games their splits affect."""
    training = load_examples(
        spark, data_dir, settings.reaching(season), saved_table
    ).before(season)
    reduced_model = refit_on_top_features(
        WinModel.fit(training, boosting), training, boosting
    )
    return split_usage(spark, reduced_model).orderBy(F.desc("cover"), "feature")


def importance_threshold_sweep(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Compute holdout loss as the least important features are dropped, to find where pruning degrades the model.

    ``boosting`` applies to every fit. If omitted, importances are computed with ``DEFAULT_BOOSTING`` and the refits
    use ``SWEEP_BOOSTING``.
    """
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    model = WinModel.fit(examples.before(season), boosting or DEFAULT_BOOSTING)
    return sweep_thresholds(
        examples, season, model.importances, boosting or SWEEP_BOOSTING
    )
