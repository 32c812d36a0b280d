"""Evaluate the win classifier on holdout seasons."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.scoring import log_loss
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
from bracketloom.sources.csv_tables import save_csv
from bracketloom.sources.parquet_tables import save_parquet
from bracketloom.sources.workspace import resolve_output_folder

logger = logging.getLogger(__name__)

BACKTEST_SEASONS = range(HOLDOUT_SEASON - 4, HOLDOUT_SEASON + 1)


def with_log_loss(
    predictions: DataFrame,
    prediction_col: str = "prediction",
    output_col: str = "log_loss",
) -> DataFrame:
    """Add a column containing the overall log loss of all predictions."""
    return predictions.withColumn(
        output_col, predictions.agg(log_loss(F.col(prediction_col))).scalar()
    )


def hold_out(
    examples: Examples, season: int, boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Predict a season's games with a model trained on earlier seasons. ``n_train`` is the training set size."""
    training = examples.before(season)
    predicted = WinModel.fit(training, boosting).predict(examples.during(season))
    return predicted.rows.select(
        *EXAMPLE_COLUMNS,
        F.lit(training.size).cast("bigint").alias("n_train"),
        "prediction",
    )


def backtest(
    examples: Examples, seasons: Sequence[int], boosting: Boosting = DEFAULT_BOOSTING
) -> DataFrame:
    """Hold out each season using the same hyperparameters. ``predicted_y`` is 1 where team h is favoured."""
    holdout_tasks = [
        partial(hold_out, examples, season, boosting) for season in seasons
    ]
    predictions = reduce(
        DataFrame.unionByName,
        run_concurrently(examples.rows.sparkSession, holdout_tasks),
    )
    return predictions.withColumn(
        "predicted_y", (F.col("prediction") > 0.5).cast("double")
    )


def score_seasons(predictions: DataFrame) -> DataFrame:
    """Compute log loss and accuracy for each season of a backtest."""
    return predictions.groupBy("season", "n_train").agg(
        F.count("*").alias("n_games"),
        log_loss(F.col("prediction")).alias("log_loss"),
        F.avg((F.col("predicted_y") == F.col("y")).cast("double")).alias("accuracy"),
    )


def win_model_holdout(
    spark: SparkSession,
    data_dir: str,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Return the classifier's predicted probabilities and overall log loss for a holdout season."""
    examples = load_examples(spark, data_dir, settings.reaching(season), saved_table)
    return with_log_loss(hold_out(examples, season, boosting).drop("n_train"))


def season_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seasons: Sequence[int] = BACKTEST_SEASONS,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Run a walk-forward backtest (five seasons by default) to check that holdout performance is stable.

    Each season's log loss is logged and written to the CSV table ``backtest_scores``.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    examples = load_examples(
        spark, data_dir, settings.reaching(max(seasons)), saved_table
    )
    predictions = save_parquet(
        backtest(examples, seasons, boosting), f"{output_dir}/backtest_predictions"
    )
    scores = save_csv(score_seasons(predictions), f"{output_dir}/backtest_scores")
    for score in sorted(scores.take(len(seasons))):
        logger.info(
            "Season %d: log loss %.4f over %d games",
            score.season,
            score.log_loss,
            score.n_games,
        )
    return predictions
