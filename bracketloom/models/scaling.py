"""Platt scaling: probability calibration that is linear in the log-odds."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketloom.functions.scoring import negative_log_likelihood

# A log-odds range below this is only rounding error, so no slope can be fitted.
_MIN_SPREAD = 1e-9


def _raw_log_odds() -> Column:
    raw = F.col("raw_prediction")
    return negative_log_likelihood(1 - raw) - negative_log_likelihood(raw)


@dataclass(frozen=True)
class LogitScaling:
    """Calibrates log-odds as ``slope * raw_log_odds + intercept``. Defaults to the identity transform."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, predictions: DataFrame) -> LogitScaling:
        """Fit to ``raw_prediction`` and ``y`` by maximum likelihood, in a few passes that collect only aggregates.

        Labels are smoothed with one pseudo-count per outcome, so the slope is finite even if the classes are
        perfectly separable. Identical raw predictions give a constant model, and empty input gives the identity.
        """
        games = predictions.select("y", _raw_log_odds().alias("odds"))
        n_games, n_wins, spread = games.selectExpr(
            "count(*)", "count_if(y = 1)", "max(odds) - min(odds)"
        ).first()
        if not n_games:
            return cls()
        win_label = (n_wins + 1) / (n_wins + 2)
        loss_label = 1 / (n_games - n_wins + 2)
        if spread < _MIN_SPREAD or n_wins in (0, n_games):
            base_rate = loss_label + (win_label - loss_label) * n_wins / n_games
            return cls(0.0, math.log(base_rate / (1 - base_rate)))
        label = F.when(F.col("y") == 1, win_label).otherwise(loss_label).alias("label")
        training_df = games.select(
            label, array_to_vector(F.array("odds")).alias("features")
        )
        model = GeneralizedLinearRegression(family="binomial").fit(training_df)
        return cls(float(model.coefficients[0]), model.intercept)

    def apply(self, predictions: DataFrame) -> DataFrame:
        """Add a calibrated ``prediction`` column computed from ``raw_prediction``."""
        return predictions.withColumn(
            "prediction",
            1 / (1 + F.exp(-self.slope * _raw_log_odds() - self.intercept)),
        )
