"""A win model with missing value imputation, fitted and saved as a single Spark ML pipeline.

Null, NaN and infinite feature values count as missing. The pipeline uses only built-in stages, so any Spark
application can load it and score rows that contain missing values.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, ImputerModel, SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.functions.arithmetic import finite_or_null
from bracketloom.functions.scoring import log_loss
from bracketloom.matchups.modelling import model_features, load_modelling_table
from bracketloom.models.classifier import DEFAULT_BOOSTING, Boosting, in_fitting_order
from bracketloom.operators.reshape import unpivot_numeric_columns
from bracketloom.session import create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, HOLDOUT_SEASON, FeatureSettings
from bracketloom.sources import filesystem
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import (
    enable_checkpoints,
    materialize,
    resolve_output_folder,
)

GAP_FILLING_MODEL_DIR = "gap_filling_model"


def count_missing_values(
    matchups: DataFrame, features: Sequence[str]
) -> dict[str, int]:
    """Count the null, NaN and infinite values in each feature."""
    missing_df = unpivot_numeric_columns(matchups, features, "feature").where(
        finite_or_null("value").isNull()
    )
    return dict.fromkeys(features, 0) | dict(
        missing_df.groupBy("feature").count().collect()
    )


@dataclass(frozen=True)
class ImputingModel:
    """Pipeline that imputes missing values with the training means, adds missing indicators, and classifies."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, train_df: DataFrame, boosting: Boosting = DEFAULT_BOOSTING
    ) -> ImputingModel:
        """Fit the pipeline on a modelling table. Only features with missing training values get an indicator.

        A feature with no finite values is imputed with 0. An empty training set produces an empty pipeline,
        and every prediction is 0.5.
        """
        if not (n_rows := train_df.count()):
            return cls(PipelineModel([]))
        value_exprs, indicator_exprs = {}, {}
        for name, n_missing in count_missing_values(
            train_df, model_features(train_df)
        ).items():
            is_finite = f"abs(`{name}`) < double('inf')"
            value_exprs[f"{name}_finite"] = (
                f"if({is_finite}, double(`{name}`), {'0D' if n_missing == n_rows else 'NULL'})"
            )
            indicator_exprs |= (
                {f"{name}_gap": f"if({is_finite}, 0D, 1D)"} if n_missing else {}
            )
        projection = ", ".join(
            f"{expr} AS `{name}`"
            for name, expr in (value_exprs | indicator_exprs).items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {projection} FROM __THIS__"),
            Imputer(
                strategy="mean",
                inputCols=list(value_exprs),
                outputCols=[f"{name}_filled" for name in value_exprs],
            ),
            VectorAssembler(
                inputCols=[
                    *(f"{name}_filled" for name in value_exprs),
                    *indicator_exprs,
                ],
                outputCol="features",
            ),
            boosting.learner(),
        ]
        enable_checkpoints(train_df.sparkSession)
        return cls(
            Pipeline(stages=stages).fit(
                in_fitting_order(train_df, n_rows, boosting.depth)
            )
        )

    def fills(self) -> dict[str, float]:
        """Return the fill value for each feature, or an empty dict if there were no training rows."""
        means = [
            stage.surrogateDF.first()
            for stage in self.pipeline.stages
            if isinstance(stage, ImputerModel)
        ]
        return {
            name.removesuffix("_finite"): mean
            for row in means
            for name, mean in row.asDict().items()
        }

    def score(self, matchups: DataFrame) -> DataFrame:
        """Add ``prediction``, team h's win probability, to unimputed rows. Features are resolved by name."""
        if not self.pipeline.stages:
            return matchups.withColumn("prediction", F.lit(0.5))
        if missing_cols := sorted(self.fills().keys() - matchups.columns):
            raise SourceError(
                f"The matchups lack the features {', '.join(missing_cols)}."
            )
        probability = vector_to_array(F.col("probability"))[1].alias("prediction")
        return self.pipeline.transform(matchups).select(*matchups.columns, probability)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the pipeline to ``path``, overwriting any existing model."""
        filesystem.save_model(spark, self.pipeline, path)

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return filesystem.is_output_complete(spark, path) and filesystem.exists(
            spark, f"{path}/metadata"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ImputingModel:
        if not cls.is_saved(spark, path):
            raise SourceError(f"No model has been saved at {path}.")
        return cls(PipelineModel.load(path))


def fitted_gap_fills(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    season: int = HOLDOUT_SEASON,
    boosting: Boosting = DEFAULT_BOOSTING,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> DataFrame:
    """Fit an ``ImputingModel`` and report each feature's fill value and missing counts, plus the holdout log loss.

    The full pipeline is saved as ``gap_filling_model``, and the loss is computed with the reloaded model.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/{GAP_FILLING_MODEL_DIR}"
    games = materialize(
        load_modelling_table(spark, data_dir, settings.reaching(season), saved_table),
        "modelling-table",
    )
    train_df = games.where(F.col("season") < season)
    holdout_df = games.where(F.col("season") == season)
    ImputingModel.fit(train_df, boosting).save(spark, path)
    model = ImputingModel.load(spark, path)
    features = model_features(games)
    loss = model.score(holdout_df).agg(log_loss(F.col("prediction"))).first()[0]
    fill_values = model.fills()
    train_missing = count_missing_values(train_df, features)
    holdout_missing = count_missing_values(holdout_df, features)
    rows = [
        (
            name,
            fill_values.get(name, 0.0),
            train_missing[name],
            holdout_missing[name],
            loss,
        )
        for name in features
    ]
    schema = "feature string, fill_value double, n_train_gaps bigint, n_holdout_gaps bigint, log_loss double"
    return create_small_df(spark, rows, schema)
