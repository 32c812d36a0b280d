"""Gradient-boosted tree classifier for win probabilities, with distributed training in Spark ML."""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import cached_property

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketloom.matchups.modelling import model_features, load_modelling_table
from bracketloom.models.long_fit import fit_binned
from bracketloom.operators.reshape import to_double_array
from bracketloom.session import MAX_CONCURRENT_JOBS, create_small_df
from bracketloom.settings import DEFAULT_SETTINGS, FeatureSettings
from bracketloom.sources import filesystem
from bracketloom.sources.schemas import SourceError
from bracketloom.sources.workspace import (
    checkpointed,
    enable_checkpoints,
    materialize,
    new_folder,
    persisted,
)

# Spark's trees accept only finite values. These sentinels preserve ordering and can be isolated by a split.
INFINITY_SENTINEL = 1e30
MISSING_SENTINEL = -2e30

# Early stopping tolerance: stop at the first tree that reduces the validation loss by less than this fraction.
MIN_IMPROVEMENT = 1e-9

# Row count above which training uses a second task, and the approximate row limit per task (about 100 MB).
SINGLE_TASK_MAX_ROWS = 1 << 11
MAX_ROWS_PER_TASK = 1 << 16

# Deeper trees train on fewer tasks, each larger by up to the fill factor. Small fits keep their task count.
MAX_SHALLOW_DEPTH = 5
MAX_DEEP_FILL_FACTOR = 6
SMALL_FIT_TASKS = 3

# Estimated executor memory per training row, and the per-core memory budget shared by concurrent fits.
BYTES_PER_FEATURE = 4
BYTES_PER_GAME = 160
FITTING_BYTES_PER_CORE = 1 << 29

# Minimum numbers of shallow trees and rows at which the cheaper passes of ``fit_binned`` offset its startup cost.
LONG_FIT_TREES = 100
LONG_FIT_ROWS = 1 << 15

NODE_SCHEMA = (
    "tree int, node int, left_child int, right_child int, feature_index int, threshold double, "
    "n_rows bigint, value double"
)


@dataclass(frozen=True)
class Boosting:
    """Gradient boosting hyperparameters, independent of dataset size.

    The defaults are the smallest model within 0.001 of the best loss that ``win_model_tuning`` found on the
    sample archive, using no seasons after 2016. Run that job to tune for other data.
    """

    learning_rate: float = 0.08
    depth: int = 3
    least_leaf_rows: int = 20
    trees: int = 25
    seed: int = 1

    def learner(self) -> GBTClassifier:
        """Build a Spark ML estimator with these hyperparameters that predicts ``y`` from the ``features`` vector."""
        return GBTClassifier(
            labelCol="y",
            predictionCol="_predicted_class",
            stepSize=self.learning_rate,
            maxDepth=self.depth,
            minInstancesPerNode=self.least_leaf_rows,
            maxIter=self.trees,
            seed=self.seed,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.write_text(spark, path, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Boosting:
        if not filesystem.exists(spark, path):
            raise SourceError(f"No settings have been saved at {path}.")
        return cls(**json.loads(filesystem.read_text(spark, path)))


DEFAULT_BOOSTING = Boosting()


def num_fit_tasks(n_rows: int, depth: int = MAX_SHALLOW_DEPTH) -> int:
    """Return the number of training tasks, independent of the session's shuffle partition count.

    At each level of each tree, every task opens a shuffle block for every other task, so the task count grows with
    the square root of the row count until tasks reach their row limit. Every task also sends a histogram of all
    features for each node, however few of its rows reach that node, so each level beyond ``MAX_SHALLOW_DEPTH``
    halves the task count, within bounds.
    """
    n_tasks = max(
        1,
        math.ceil(math.sqrt(n_rows / SINGLE_TASK_MAX_ROWS)),
        math.ceil(n_rows / MAX_ROWS_PER_TASK),
    )
    fill_factor = min(2 ** (depth - MAX_SHALLOW_DEPTH), MAX_DEEP_FILL_FACTOR)
    return min(n_tasks, max(SMALL_FIT_TASKS, math.ceil(n_tasks / fill_factor)))


def max_concurrent_fits(spark: SparkSession, n_rows: int, n_features: int) -> int:
    """Return how many fits of this size can run in memory at once. Evicted rows would be reread at every tree level."""
    available_bytes = spark.sparkContext.defaultParallelism * FITTING_BYTES_PER_CORE
    bytes_per_fit = max(1, n_rows) * (BYTES_PER_GAME + BYTES_PER_FEATURE * n_features)
    return max(1, min(available_bytes // bytes_per_fit, MAX_CONCURRENT_JOBS))


def is_long_fit(n_rows: int, boosting: Boosting) -> bool:
    """Return whether a fit is large enough, and its trees shallow enough, to use binned training."""
    return (
        n_rows >= LONG_FIT_ROWS
        and boosting.trees >= LONG_FIT_TREES
        and boosting.depth <= MAX_SHALLOW_DEPTH
    )


def in_fitting_order(
    rows: DataFrame, n_rows: int, depth: int = MAX_SHALLOW_DEPTH
) -> DataFrame:
    """Partition and sort by ``row_id`` so Spark ML's order-dependent sampling and sums are reproducible on any cluster."""
    return rows.repartition(
        num_fit_tasks(n_rows, depth), "row_id"
    ).sortWithinPartitions("row_id")


@dataclass(frozen=True)
class Examples:
    """Matchups with their ``features`` assembled, in order, into a ``values`` array of finite doubles.

    When ``is_placed`` is set, the rows are partitioned and sorted for training and also hold the same values in
    a Spark ML ``vector`` column.
    """

    rows: DataFrame
    features: tuple[str, ...]
    is_placed: bool = False
    known_size: int | None = None

    @classmethod
    def of(
        cls,
        table: DataFrame,
        features: Sequence[str] | None = None,
        keep: Sequence[str] = (),
    ) -> Examples:
        """Assemble the given features of a wide table (all by default). Those in ``keep`` also remain separate columns.

        Null, NaN and infinite values are replaced with sentinels, so no rows are dropped.
        """

        def to_finite(value: Column) -> Column:
            clipped = F.greatest(
                F.least(value, F.lit(INFINITY_SENTINEL)), F.lit(-INFINITY_SENTINEL)
            )
            return F.when(value.isNull() | F.isnan(value), MISSING_SENTINEL).otherwise(
                clipped
            )

        features = features or model_features(table)
        if missing := [name for name in features if name not in table.columns]:
            raise SourceError(f"The matchups lack the features {', '.join(missing)}.")
        passthrough = [
            name for name in table.columns if name not in features or name in keep
        ]
        return cls(
            table.select(
                *passthrough,
                F.transform(to_double_array(features), to_finite).alias("values"),
            ),
            tuple(features),
        )

    @classmethod
    def _of_placed(
        cls, vectors_df: DataFrame, features: Sequence[str], size: int | None
    ) -> Examples:
        df = vectors_df.withColumn("values", vector_to_array(F.col("vector")))
        return cls(df, tuple(features), is_placed=True, known_size=size)

    @cached_property
    def size(self) -> int:
        return self.rows.count() if self.known_size is None else self.known_size

    def where(self, condition: Column) -> Examples:
        return replace(self, rows=self.rows.where(condition), known_size=None)

    def before(self, season: int) -> Examples:
        return self.where(F.col("season") < season)

    def during(self, season: int) -> Examples:
        return self.where(F.col("season") == season)

    def stored(self) -> Examples:
        """Materialize the examples to shared storage so that fits and executor failures don't recompute them."""
        return Examples(materialize(self.rows, "examples"), self.features)

    def placed(self, depth: int = MAX_SHALLOW_DEPTH) -> Examples:
        """Checkpoint the examples as partitioned, sorted vectors so that fits don't repeat the shuffle or conversion."""
        return self._of_placed(
            self._placed_vectors(self.size, depth), self.features, self.size
        )

    def placed_subsets(
        self, conditions: Sequence[Column], depth: int = MAX_SHALLOW_DEPTH
    ) -> list[Examples]:
        """Return a pre-partitioned subset per condition. Subsets with the same task count share a checkpoint."""
        checkpoints, subsets = {}, []
        for condition, size in zip(
            conditions, self.rows.agg(*map(F.count_if, conditions)).first()
        ):
            n_tasks = num_fit_tasks(size, depth)
            if n_tasks not in checkpoints:
                checkpoints[n_tasks] = self._placed_vectors(size, depth)
            subsets.append(
                self._of_placed(
                    checkpoints[n_tasks].where(condition), self.features, size
                )
            )
        return subsets

    def _placed_vectors(self, n_rows: int, depth: int) -> DataFrame:
        sorted_df = in_fitting_order(self.rows, n_rows, depth)
        return checkpointed(
            sorted_df.withColumn("vector", array_to_vector(F.col("values"))).drop(
                "values"
            )
        )

    def narrowed(self, features: Sequence[str]) -> Examples:
        """Select the given features, in order. Requires pre-partitioned examples (see ``placed``)."""
        if tuple(features) == self.features:
            return self
        indices = [self.features.index(name) for name in features]
        wide_df = self.rows.drop("values").withColumnRenamed("vector", "_wide")
        sliced_df = VectorSlicer(
            inputCol="_wide", outputCol="vector", indices=indices
        ).transform(wide_df)
        return self._of_placed(sliced_df.drop("_wide"), features, self.known_size)

    @contextmanager
    def in_memory(self) -> Iterator[Examples]:
        """Yield only the labels and vectors of pre-partitioned examples, persisted until the ``with`` block exits."""
        with persisted(self.rows.select("y", "vector")) as vectors_df:
            yield self._of_placed(vectors_df, self.features, vectors_df.count())

    def values_of(self, features: Sequence[str]) -> Column:
        """Return an array column of the given features, in order."""
        if tuple(features) == self.features:
            return F.col("values")
        indices_sql = ", ".join(str(self.features.index(name)) for name in features)
        return F.expr(
            f"transform(array({indices_sql}), position -> `values`[position])"
        )

    def labelled_vectors(
        self, features: Sequence[str], depth: int = MAX_SHALLOW_DEPTH
    ) -> DataFrame:
        """Return the ``y`` and ``features`` columns for Spark ML, partitioned and sorted for training."""
        if self.is_placed:
            return self.narrowed(features).rows.select(
                "y", F.col("vector").alias("features")
            )
        df = self.rows.select("row_id", "y", self.values_of(features).alias("values"))
        return in_fitting_order(df, self.size, depth).select(
            "y", array_to_vector(F.col("values")).alias("features")
        )

    def ready_to_fit(self, features: Sequence[str], depth: int) -> DataFrame:
        """Return checkpointed labelled vectors. Spark ML plans its input twice and would otherwise shuffle it twice."""
        vectors_df = self.labelled_vectors(features, depth)
        return vectors_df if self.is_placed else checkpointed(vectors_df)


def load_examples(
    spark: SparkSession,
    data_dir: str,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    saved_table: str | None = None,
) -> Examples:
    """Load completed tournament games as training examples."""
    return Examples.of(
        load_modelling_table(spark, data_dir, settings, saved_table)
    ).stored()


@dataclass(frozen=True)
class WinModel:
    """Predicts the probability that team h wins. With no training rows, it has no trees and predicts 0.5."""

    features: tuple[str, ...]
    trees: GBTClassificationModel | None

    @classmethod
    def fit(
        cls,
        training: Examples,
        boosting: Boosting = DEFAULT_BOOSTING,
        features: Sequence[str] | None = None,
        validation: Examples | None = None,
    ) -> WinModel:
        """Train a model to predict ``y`` from the given features (all by default).

        If ``validation`` is given, training stops early at the first tree that fails to reduce the validation loss.
        """
        features = tuple(features or training.features)
        if not training.size:
            return cls(features, None)
        enable_checkpoints(training.rows.sparkSession)
        estimator = boosting.learner()
        df = training.ready_to_fit(features, boosting.depth)
        validation_df = None
        if validation and validation.size:
            estimator.setParams(
                validationIndicatorCol="validates", validationTol=MIN_IMPROVEMENT
            )
            validation_df = validation.ready_to_fit(features, boosting.depth)
        if is_long_fit(training.size, boosting):
            validation_set = (
                None if validation_df is None else (validation_df, validation.size)
            )
            return cls(
                features,
                fit_binned(
                    estimator, len(features), (df, training.size), validation_set
                ),
            )
        if validation_df is not None:
            df = df.withColumn("validates", F.lit(False)).union(
                validation_df.withColumn("validates", F.lit(True))
            )
        return cls(features, estimator.fit(df))

    def predict(self, examples: Examples, output_col: str = "prediction") -> Examples:
        """Return the examples with the predicted win probability added as ``output_col``."""
        if self.trees is None:
            return replace(
                examples, rows=examples.rows.withColumn(output_col, F.lit(0.5))
            )
        vector = array_to_vector(examples.values_of(self.features))
        scored_df = self.trees.transform(examples.rows.withColumn("features", vector))
        probability = vector_to_array(F.col("probability"))[1].alias(output_col)
        return replace(
            examples, rows=scored_df.select(*examples.rows.columns, probability)
        )

    def score(self, matchups_df: DataFrame) -> DataFrame:
        """Add a ``prediction`` column to a wide table, resolving feature columns by name."""
        return self.predict(
            Examples.of(matchups_df, self.features, keep=self.features)
        ).rows.drop("values")

    def staged_losses(self, examples: Examples) -> list[float]:
        """Return the log loss after each boosting iteration, or an empty list if there are no trees or no examples."""
        if self.trees is None or not examples.size:
            return []
        # Spark's loss is twice the standard log loss.
        return [
            loss / 2
            for loss in self.trees.evaluateEachIteration(
                examples.labelled_vectors(self.features)
            )
        ]

    @cached_property
    def importances(self) -> dict[str, float]:
        """Each feature's share of the total split gain, in descending order with ties broken by name."""
        scores = (
            self.trees.featureImportances.toArray().tolist()
            if self.trees
            else [0.0] * len(self.features)
        )
        return dict(
            sorted(zip(self.features, scores), key=lambda item: (-item[1], item[0]))
        )

    def nodes(self, spark: SparkSession) -> DataFrame:
        """Return one row per tree node. Values at or below a split's threshold go left; leaves have null children."""
        if self.trees is None:
            return create_small_df(spark, [], NODE_SCHEMA)
        # Spark exposes tree nodes only through a saved model.
        model_dir = new_folder(spark, "trees")
        self.trees.save(model_dir)
        nodes_df = spark.read.parquet(f"{model_dir}/data").select(
            "treeID", "nodeData.*"
        )
        return nodes_df.selectExpr(
            "treeID AS tree",
            "id AS node",
            "nullif(leftChild, -1) AS left_child",
            "nullif(rightChild, -1) AS right_child",
            "nullif(split.featureIndex, -1) AS feature_index",
            "get(split.leftCategoriesOrThreshold, 0) AS threshold",
            "rawCount AS n_rows",
            "prediction AS value",
        )

    def feature_table(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from the trees' feature indices to feature names."""
        return create_small_df(
            spark, enumerate(self.features), "feature_index int, feature string"
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the trees and feature names under ``path``, overwriting any existing model."""
        if self.trees:
            filesystem.save_model(spark, self.trees, f"{path}/trees")
        metadata = {
            "features": self.features,
            "trees": self.trees.uid if self.trees else None,
        }
        filesystem.write_text(
            spark, f"{path}/model.json", json.dumps(metadata, indent=2)
        )

    @staticmethod
    def is_saved(spark: SparkSession, path: str) -> bool:
        return filesystem.exists(spark, f"{path}/model.json")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WinModel:
        if not cls.is_saved(spark, path):
            raise SourceError(f"No model has been saved at {path}.")
        metadata = json.loads(filesystem.read_text(spark, f"{path}/model.json"))
        trees = (
            GBTClassificationModel.load(f"{path}/trees") if metadata["trees"] else None
        )
        if trees and trees.uid != metadata["trees"]:
            raise ValueError(
                f"The trees and feature names at {path} are from different fits; saving was interrupted."
            )
        return cls(tuple(metadata["features"]), trees)
