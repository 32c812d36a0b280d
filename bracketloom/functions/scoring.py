"""Evaluation metrics for probabilistic predictions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_PROBABILITY = 1e-15


def negative_log_likelihood(outcome_probability: Column) -> Column:
    """Return the per-prediction loss: the negative log of the probability assigned to the observed outcome."""
    return -F.log(F.greatest(outcome_probability, F.lit(MIN_PROBABILITY)))


def log_loss(prediction: Column, label: str = "y") -> Column:
    """Return the mean log loss aggregate, where ``prediction`` is the probability that ``label`` is 1."""
    return F.avg(
        negative_log_likelihood(
            F.when(F.col(label) == 1, prediction).otherwise(1 - prediction)
        )
    )
